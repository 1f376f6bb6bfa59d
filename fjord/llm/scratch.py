"""Intermediate tables of a job, written once to storage that all executors share."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from fjord.session import checkpoint_root

# Frees a query's shuffle files when its result is written, so that the disk holds one
# step's shuffles and not those of the whole job.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Parquet tables under the cluster's checkpoint folder (spark.checkpoint.dir).

    A table written here cuts the lineage: a lost executor costs the tasks that read it,
    not the steps before it. Tables go when drop() is called or when Python ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
        atexit.register(self._remove, self.root)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write df and return it as read back."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that no later step reads."""
        for name in names:
            self._remove(f"{self.root}/{name}")

    def _remove(self, path: str) -> None:
        with contextlib.suppress(Exception):  # the session may have ended
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

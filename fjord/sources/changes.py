"""Stored tables that are kept current by adding changed rows.

Each write is a numbered folder, renamed into place when complete, and none is changed later, so
readers never meet half a write. A reader takes the latest row of each key. Now and then all
latest rows are written as a snapshot, from which readers start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.sources.sinks import delete_folder, path_exists, rename_folder

# Changes between two snapshots.
SNAPSHOT_EVERY = 50
WRITE = "write"
SNAPSHOT = "s"


def _writes(spark: SparkSession, path: str) -> list[str]:
    """Names of the writes that count: the newest snapshot and the changes after it."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    found = sorted(f.getPath().getName() for f in listed if f.getPath().getName().startswith(f"{WRITE}="))
    snapshots = [i for i, name in enumerate(found) if name.endswith(SNAPSHOT)]
    return found[snapshots[-1] if snapshots else 0:]


def _add(rows: DataFrame, path: str, number: int, kind: str) -> None:
    spark, fresh = rows.sparkSession, f"{path}/_{uuid.uuid4().hex}"  # readers skip names that begin so
    rows.write.parquet(fresh)
    if not rename_folder(spark, fresh, f"{path}/{WRITE}=n{number:012d}{kind}"):
        delete_folder(spark, fresh)


def add_changes(rows: DataFrame, path: str, keys: list[str], number: int) -> None:
    """Store rows that replace those with the same keys. A number that is stored already is left as it is."""
    _add(rows, path, number, "c")
    if number % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        _add(read_latest(rows.sparkSession, path, keys), path, number, SNAPSHOT)


def add_snapshot(rows: DataFrame, path: str) -> None:
    """Make `rows` the whole table. Of two jobs that do so at the same time, the first one's stay."""
    found = _writes(rows.sparkSession, path)
    _add(rows, path, int(found[-1].partition("=n")[2][:12]) + 1 if found else 0, SNAPSHOT)


def read_latest(spark: SparkSession, path: str, keys: list[str] | None = None) -> DataFrame:
    """The table as it is now; without keys, that of the newest snapshot."""
    stored = spark.read.option("basePath", path).parquet(*(f"{path}/{name}" for name in _writes(spark, path)))
    if not keys:
        return stored.drop(WRITE)
    others = [c for c in stored.columns if c not in (*keys, WRITE)]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*others), WRITE).alias("_row"))
    return latest.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in stored.columns if c != WRITE])

"""Table sinks: publish and snapshot.

Tables are Parquet folders registered as external tables in a database of their own
(DATABASE), so a rerun replaces the data and the catalog entry (comment and layer tag)
alike, and tables of other owners are never touched.
"""

from __future__ import annotations

import atexit
import contextlib
import datetime as _dt
import re
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.session import checkpoint_root

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
DATABASE = "fjord"
# Marks the catalog entries that this library made and may replace.
OWNER = "fjord.table"
# Jobs of one process that replace stored tables take turns.
TABLES_LOCK = threading.RLock()


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def plain_name(text: str) -> str:
    """A table name made from any text."""
    name = re.sub(r"[^A-Za-z0-9_]", "_", text)
    return name if _IDENT.match(name) else f"_{name}"


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def register_table(spark: SparkSession, name: str, path: str, comment: str | None = None,
                   layer: str | None = None, database: str = DATABASE) -> str:
    """Point catalog table `database.name` at the Parquet folder `path`; return its full name.

    Replaces an entry of this library; refuses to replace any other table of that name.
    """
    qualified = f"{_check_ident(database)}.{_check_ident(name)}"
    with TABLES_LOCK:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        if spark.catalog.tableExists(qualified):
            properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
            if OWNER not in properties:
                raise ValueError(f"{qualified} exists and was not made by this library")
            comment = comment or properties.get("comment.text")
            layer = layer or properties.get("layer")
            spark.sql(f"DROP TABLE {qualified}")
        tags = {OWNER: "true", "layer": layer, "comment.text": comment}
        listed = ", ".join(f"'{k}' = '{_sql_text(v)}'" for k, v in tags.items() if v)
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{_sql_text(path)}' "
                  f"COMMENT '{_sql_text(comment or '')}' TBLPROPERTIES ({listed})")
        refresh_partitions(spark, qualified)
    return qualified


def refresh_partitions(spark: SparkSession, qualified: str) -> None:
    """Make the catalog see the table's present files and partitions."""
    if any(c.isPartition for c in spark.catalog.listColumns(qualified)):
        spark.catalog.recoverPartitions(qualified)
    spark.catalog.refreshTable(qualified)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or replace the table at `path` with the rows of `df`.

    Rows are dealt by partition value, so that a partition gets few files; a value with
    many rows is split over several tasks.
    """
    writer = _dealt(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _dealt(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


def rename_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; False if something is at `target` already."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    before, after = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = after.getFileSystem(conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    try:
        context.rename(fs.makeQualified(before), fs.makeQualified(after), options)
    except Exception:
        if not path_exists(spark, target):
            raise
        return False
    return True


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str, layer: str,
                  comment: str, partition_by: list[str] | None = None,
                  database: str = DATABASE) -> int:
    """Store `df` as the table at `path`, register it with comment and layer tag; return its row count.

    Each run writes a numbered folder of its own in `path`, renamed into place when complete. Readers
    of the table's predecessor go on undisturbed, and a run that fails leaves it as it was.
    """
    fresh = f"{path}/_{uuid.uuid4().hex}"  # readers skip names that begin so
    overwrite_table(df, fresh, partition_by)
    while True:
        folder = f"{path}/{max(_numbers(spark, path), default=0) + 1:06d}"
        if rename_folder(spark, fresh, folder):
            break
    register_table(spark, name, folder, comment=comment, layer=layer, database=database)
    return spark.read.parquet(folder).count()


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete folders in a published table's folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(int(f.getPath().getName()) for f in listed if f.getPath().getName().isdigit())


def published(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest rows of the published table at `path`."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/{_numbers(spark, path)[-1]:06d}")


def replaced(spark: SparkSession, path: str) -> list[str]:
    """Folders that hold the predecessors of the published table at `path`."""
    return [f"{path}/{number:06d}" for number in _numbers(spark, path)[:-1]]


def filter_observed(df: DataFrame, rules: dict[str, object], name: str) -> tuple[DataFrame, Observation]:
    """Keep rows meeting every named rule; count, per rule, the rows it drops.

    The counts are collected as the rows stream through the job (no extra pass);
    read them with `observation.get` after an action on the returned frame.
    """
    observation = Observation(name)
    metrics = [F.count_if(~F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in rules.items()]
    observed = df.observe(observation, *metrics)
    keep = F.lit(True)
    for cond in rules.values():
        keep = keep & F.coalesce(cond, F.lit(False))
    return observed.filter(keep), observation


def log_quality(spark: SparkSession, store: str, table: str, counts: dict[str, int]) -> DataFrame:
    """Append the per-rule drop counts of one table load to the quality log in `store`."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(table, rule, int(value or 0), now) for rule, value in counts.items()]
    log = spark.createDataFrame(rows, "table_name string, rule string, dropped_rows bigint, logged_at timestamp")
    log.write.mode("append").parquet(f"{store}/_quality")
    return log


def logged_drops(spark: SparkSession, store: str, table: str, rule: str) -> int:
    """Rows that a rule has dropped from a table in all logged loads."""
    if not path_exists(spark, f"{store}/_quality"):
        return 0
    log = spark.read.parquet(f"{store}/_quality").filter((F.col("table_name") == table) & (F.col("rule") == rule))
    return log.agg(F.sum("dropped_rows")).first()[0] or 0


def snapshot_table(spark: SparkSession, rows: DataFrame, target: str, name: str, comment: str,
                   partition_by: list[str] | None = None) -> int:
    """Publish a full copy of a table's rows as table `name` at `target`; return their number."""
    return publish_table(spark, rows, name, target, "snapshot", comment, partition_by)


def keep_table(df: DataFrame) -> DataFrame:
    """Store df once for the steps after it, in the checkpoint folder until Python ends; return it as read back.

    Unlike a checkpoint, it is read by column, so each step reads only what it uses.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/kept-{uuid.uuid4().hex}"
    atexit.register(_delete_kept, spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _delete_kept(spark: SparkSession, path: str) -> None:
    with contextlib.suppress(Exception):  # the session may have ended
        delete_folder(spark, path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    jsc = spark.sparkContext._jsc
    if jsc is not None and not jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


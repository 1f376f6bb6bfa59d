"""Suspected-fraud call stream: raw and cleaned append tables, all-time metrics, customer facts.

Files land in a folder; each stage is a Structured Streaming query with its own
checkpoint, so a stopped run resumes where it left off without losing or counting
a file twice. `availableNow` processes everything present and stops, which suits
a scheduled job; a continuously running job passes a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.functions.clean import normalize_columns
from fjord.sources.changes import add_changes
from fjord.sources.tables import SCHEMAS

TIME_COLUMNS = ("start_time", "end_time", "event_timestamp", "eventprocessedutctime", "eventenqueuedutctime")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CALL_COLUMNS = ["call_id", "receiver_number", "suspected_reason", "user_reported", *TIME_COLUMNS]


def call_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream call files (Parquet) from a folder or glob with the declared schema; names normalised."""
    reader = spark.readStream.schema(SCHEMAS["fraud_calls"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_columns(reader.parquet(source))


def clean_calls(calls: DataFrame) -> DataFrame:
    """Parse the five time columns as UTC instants (text that does not fit gives NULL); drop calls without id.

    Works on a stream or a batch DataFrame alike.
    """
    fmt = F.lit(TIME_FORMAT)
    parsed = calls.withColumns({c: F.try_to_timestamp(F.col(c), fmt) for c in TIME_COLUMNS})
    return parsed.filter(F.col("call_id").isNotNull()).select(*CALL_COLUMNS)


def fraud_metrics(calls: DataFrame) -> DataFrame:
    """All-time metrics per (receiver, reason): calls, user reports, total call seconds.

    The group has no event-time column, so the state holds one row per (receiver,
    reason) for all time and late calls always count; a watermark would not bound it.
    """
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return calls.groupBy("receiver_number", "suspected_reason").agg(
        F.count("receiver_number").alias("count_of_suspected_reasons"),
        F.count_if(F.col("user_reported")).alias("times_user_reported"),
        F.sum(seconds).alias("total_call_duration_seconds"))


def fraud_facts(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Metrics joined to every customer row whose phone received the calls."""
    c = customers.filter(F.col("customer_phone").isNotNull()).select(
        "customer_phone", "full_name", "customer_email", "connection_type", "value_segment")
    j = metrics.join(c, metrics["receiver_number"] == c["customer_phone"])
    return j.select("customer_phone", "full_name", "customer_email", "connection_type", "value_segment",
                    "suspected_reason", "count_of_suspected_reasons", "total_call_duration_seconds",
                    "times_user_reported")


def append_to_table(stream: DataFrame, path: str, checkpoint: str, name: str, available_now: bool = True):
    """Append a stream to a Parquet table; returns the finished (or running) query."""
    writer = (stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(path)
    if available_now:
        query.awaitTermination()
    return query


def merge_each_batch(stream: DataFrame, path: str, checkpoint: str, name: str, keys: list[str], available_now: bool = True):
    """Keep a table equal to an aggregated stream's result; each micro-batch stores only the groups that it changed.

    The table is read with `fjord.sources.changes.read_latest`. A batch that is run again after a
    stop is stored once.
    """
    def store(batch: DataFrame, number: int) -> None:
        add_changes(batch, path, keys, number)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).queryName(name).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

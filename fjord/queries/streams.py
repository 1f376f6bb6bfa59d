"""Fraud call stream queries: each takes (spark, data_dir) and returns the stored result.

Call files are picked up from `data_dir` (files named fraud_calls*.parquet). The
raw and cleaned tables, the metrics and the facts are written under the store
folder, each with its stream checkpoint beside it.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from fjord.plans import subscriber as sub
from fjord.session import configure, store_root
from fjord.sources import sinks
from fjord.sources.changes import add_snapshot, read_latest
from fjord.sources.tables import read_table
from fjord.streaming import fraud

METRIC_KEYS = ["receiver_number", "suspected_reason"]
# Queries of one process that feed the same tables take turns, as a checkpoint serves one at a time.
STREAM_LOCK = threading.RLock()


def _locations(spark: SparkSession, root: str) -> dict[str, str]:
    """Table and checkpoint folders of the call stream; a checkpoint lives beside its table,
    so the two are kept, moved or removed together."""
    store = store_root(spark, root)
    names = ("fraud_raw", "fraud_clean", "fraud_rejected", "fraud_metric_changes", "fraud_fact_snapshots")
    out = {n: f"{store}/stream/{n}" for n in names}
    out.update({f"{n}_checkpoint": f"{store}/stream/_checkpoints/{n}" for n in names})
    out["store"] = store
    return out


def call_source(root: str) -> str:
    """Glob of the call files under a data folder."""
    return f"{root.rstrip('/')}/fraud_calls*.parquet"


def run_clean_stream(spark: SparkSession, source: str, loc: dict[str, str],
                     max_files_per_trigger: int | None = None) -> int:
    """Land raw call files, then clean them from the raw table; returns rows dropped by the id rule.

    Dropped rows are kept in a table of their own.
    """
    raw = fraud.call_stream(spark, source, max_files_per_trigger)
    fraud.append_to_table(raw, loc["fraud_raw"], loc["fraud_raw_checkpoint"], "fraud_raw")
    landed = spark.readStream.schema(raw.schema).parquet(loc["fraud_raw"])
    fraud.append_to_table(fraud.clean_calls(landed), loc["fraud_clean"], loc["fraud_clean_checkpoint"], "fraud_clean")
    fraud.append_to_table(landed.filter("call_id IS NULL"), loc["fraud_rejected"], loc["fraud_rejected_checkpoint"], "fraud_rejected")
    # Calls without an id so far, less those that earlier runs have logged.
    dropped = spark.read.schema(raw.schema).parquet(loc["fraud_rejected"]).count()
    dropped -= sinks.logged_drops(spark, loc["store"], "fraud_clean", "call_id_not_null")
    sinks.log_quality(spark, loc["store"], "fraud_clean", {"call_id_not_null": dropped})
    return dropped


def clean_fraud_calls_stream(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned call tables fed by the stream; returns the cleaned table."""
    loc = _locations(configure(spark), root)
    with STREAM_LOCK:
        run_clean_stream(spark, call_source(root), loc)
    return spark.read.parquet(loc["fraud_clean"]).select(*fraud.CALL_COLUMNS)


def fraud_call_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All-time metrics per receiver and reason, kept current from the cleaned call stream."""
    loc = _locations(configure(spark), root)
    with STREAM_LOCK:
        run_clean_stream(spark, call_source(root), loc)
        cleaned = spark.readStream.schema(spark.read.parquet(loc["fraud_clean"]).schema).parquet(loc["fraud_clean"])
        fraud.merge_each_batch(fraud.fraud_metrics(cleaned), loc["fraud_metric_changes"], loc["fraud_metric_changes_checkpoint"],
                               "fraud_metrics", METRIC_KEYS)
    return read_latest(spark, loc["fraud_metric_changes"], METRIC_KEYS)


def fraud_facts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Fraud metrics joined to cleaned customers, stored as the fraud fact table.

    The join is made anew on each run, so changed customers show without new calls.
    """
    customers = sub.clean_customers(read_table(configure(spark), root, "customer_information"))
    facts = fraud.fraud_facts(fraud_call_metrics(spark, root), customers)
    path = _locations(spark, root)["fraud_fact_snapshots"]
    add_snapshot(facts, path)
    return read_latest(spark, path)


def unprotected_call_receivers(spark: SparkSession, root: str) -> DataFrame:
    """Customers who received suspected fraud calls while their plan lacks fraud prevention."""
    customers = sub.clean_customers(read_table(configure(spark), root, "customer_information"))
    return sub.unprotected_call_receivers(fraud_call_metrics(spark, root), customers, sub.clean_plans(read_table(spark, root, "plans")))

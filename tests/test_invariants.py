"""Invariants: conservation, row counts, reruns, partitioning, plan shape, stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fjord.plans.delivery import events as ev
from fjord.queries import delivery, incremental, streams, subscriber
from fjord.sources.tables import read_table
from fjord.streaming import fraud

D = dt.date


def test_allocated_trip_pay_adds_up(spark, sf001):
    d = delivery.DeliveryData(spark, sf001)
    shares = delivery.allocate_trip_pay(spark, sf001)
    per = shares.groupBy("trip_id", "courier_id").agg(F.sum(F.col("base_pay") + F.col("bonus_pay")).alias("s"))
    totals = (d.payments.filter(F.col("kind") == "trip_pay").dropDuplicates(["payment_id"])
              .groupBy("trip_id", "courier_id").agg(F.sum("amount").cast("double").alias("t")))
    bad = per.join(totals, ["trip_id", "courier_id"]).filter(F.abs(F.col("s") - F.col("t")) > 1e-6)
    assert bad.count() == 0 and per.count() > 0


def test_enrichment_keeps_the_row_count(spark, sf001):
    rows = delivery.delivery_milestones(spark, sf001).count()
    for fn in (delivery.service_slot, delivery.on_time_arrival, delivery.late_assignment,
               delivery.localize_milestones, delivery.stage_durations, delivery.on_time_delivery):
        out = fn(spark, sf001)
        assert out.count() == rows
        assert out.select("order_id", "trip_id", "shipment_id").distinct().count() == rows


def test_results_do_not_depend_on_partitioning(spark, sf001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, delivery.courier_rolling_orders(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


ONE_ROW_CROSS_JOINS = {"above_average_buyers", "courier_utilization", "reporting_extracts"}


@pytest.mark.parametrize("name", ["delivery_milestones", "service_slot", "eligible_sessions", "courier_utilization",
                                  "courier_rolling_orders", "zone_risk", "weekly_incentives", "active_minutes",
                                  "above_average_buyers", "bill_history", "dominant_cancel_reason"])
def test_plans_have_no_python_or_cartesian_operators(spark, sf001, name):
    fn = getattr(delivery, name, None) or getattr(subscriber, name)
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert operator not in plan
    if name not in ONE_ROW_CROSS_JOINS:
        assert "BroadcastNestedLoopJoin" not in plan


def test_pick_time_fill_is_idempotent(spark, sf001):
    first = sorted(map(tuple, incremental.fill_missing_pick_times(spark, sf001).collect()))
    second = sorted(map(tuple, incremental.fill_missing_pick_times(spark, sf001).collect()))
    assert first == second
    lines = read_table(spark, sf001, "order_lines").dropDuplicates()
    assert len(first) == lines.count()


def test_layer_refresh_rerun_gives_the_same_tables(spark, tiny):
    a = sorted(map(tuple, subscriber.refresh_subscriber_layers(spark, tiny).collect()))
    b = sorted(map(tuple, subscriber.refresh_subscriber_layers(spark, tiny).collect()))
    assert a == b
    layers = {t: layer for t, layer, _ in a}
    assert layers["billing"] == "raw" and layers["clean_billing"] == "clean" and layers["customer_facts"] == "fact"
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES fjord.customer_facts").collect()}
    assert props.get("layer") == "fact"


def test_stream_restart_gives_the_batch_answer(spark, sf001, scratch):
    landing = f"{scratch}/landing_{uuid.uuid4().hex}"
    os.makedirs(landing)
    table = pq.read_table(os.path.join(sf001, "fraud_calls.parquet"))
    chunk = (table.num_rows + 3) // 4
    parts = [table.slice(i * chunk, chunk) for i in range(4)]
    loc = {n: f"{scratch}/{uuid.uuid4().hex}/{n}" for n in (
        "fraud_raw", "fraud_clean", "fraud_rejected", "fraud_raw_checkpoint", "fraud_clean_checkpoint", "fraud_rejected_checkpoint")}
    loc["store"] = f"{scratch}/store_{uuid.uuid4().hex}"
    for i in range(2):
        pq.write_table(parts[i], f"{landing}/fraud_calls_{i}.parquet")
    streams.run_clean_stream(spark, f"{landing}/fraud_calls*.parquet", loc, max_files_per_trigger=1)
    for i in range(2, 4):
        pq.write_table(parts[i], f"{landing}/fraud_calls_{i}.parquet")
    streams.run_clean_stream(spark, f"{landing}/fraud_calls*.parquet", loc, max_files_per_trigger=1)
    streams.run_clean_stream(spark, f"{landing}/fraud_calls*.parquet", loc, max_files_per_trigger=1)
    streamed = spark.read.parquet(loc["fraud_clean"]).select(*fraud.CALL_COLUMNS)
    batch = fraud.clean_calls(read_table(spark, sf001, "fraud_calls"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    log = spark.read.parquet(f"{loc['store']}/_quality").filter(F.col("table_name") == "fraud_clean")
    dropped = log.agg(F.sum("dropped_rows")).first()[0]
    assert dropped == read_table(spark, sf001, "fraud_calls").filter(F.col("call_id").isNull()).count()


def test_repeat_free_pivot_equals_pivot_with_repeats(spark, sf001):
    raw = read_table(spark, sf001, "delivery_events")
    with_repeats = ev.delivery_rows(ev.normalize_events(raw, dedupe=False))
    without = ev.delivery_rows(ev.normalize_events(raw))
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(with_repeats) == rows(without)

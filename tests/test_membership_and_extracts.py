"""NOT IN over a table, ties among modes, labels and measures, and the trailing extracts of the wide fact."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fjord.functions.clean import cast_measures, clean_label
from fjord.operators.aggregates import modes_per_group
from fjord.operators.membership import not_in
from fjord.plans.delivery import cancellations, extracts
from fjord.queries import incremental
from fjord.session import store_root
from fjord.sources import sinks


@pytest.mark.parametrize("listed", [[], ["a"], ["a", "a", "x"], ["a", None], [None]])
def test_not_in_is_what_sql_says(spark, listed):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "name string, n int")
    excluded = spark.createDataFrame([(v,) for v in listed], "name string")
    rows.createOrReplaceTempView("not_in_rows")
    excluded.createOrReplaceTempView("not_in_list")
    expected = spark.sql("SELECT * FROM not_in_rows WHERE name NOT IN (SELECT name FROM not_in_list)")
    got = not_in(rows, "name", excluded)
    assert got.columns == rows.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_not_in_needs_no_nested_loop_over_the_list(spark):
    rows, listed = spark.range(100).toDF("n"), spark.range(50).toDF("m")
    plan = not_in(rows, "n", listed)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti, (" in plan and "isnull((" not in plan


def test_modes_keep_ties(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, "b"), (1, "c"), (2, None), (3, "z"), (None, "y")],
                                 "k int, v string")
    got = {tuple(r) for r in modes_per_group(rows, ["k"], "v", "n").collect()}
    assert got == {(1, "a", 2), (1, "b", 2), (3, "z", 1), (None, "y", 1)}


def test_labels_and_measures(spark):
    names = spark.createDataFrame([("Harbor City #12", None), ("[Kiosk] Sunvale  9", "Partner"), ("#7", "Partner"), (None, None)],
                                  "name string, suffix string")
    labels = names.select(clean_label(F.ltrim(F.replace("name", F.lit("[Kiosk]"), F.lit(""))), suffix=F.col("suffix")).alias("l"),
                          clean_label("name", tag="[Kiosk]").alias("t")).collect()
    assert [r.l for r in labels] == ["Harbor City", "Sunvale Partner", None, None]
    assert [r.t for r in labels] == ["Harbor City", "Sunvale", None, None]
    amounts = spark.sql("SELECT CAST(NULL AS decimal(18,2)) AS pay, CAST(NULL AS int) AS minutes, 'x' AS name")
    out = cast_measures(amounts, ["pay"], ["minutes"])
    assert tuple(out.first()) == (0.0, None, "x")
    assert out.dtypes[:2] == [("pay", "double"), ("minutes", "double")]


def test_lost_shipments(spark):
    ship = spark.createDataFrame([("o1", "s1", "cancelled"), ("o1", "s2", "shipped"), ("o2", "s3", "cancelled"), ("o3", "s4", "cancelled"),
                                  (None, "s5", "cancelled")], "order_id string, shipment_id string, status string")
    events = spark.createDataFrame([("o1", "s2", "DELIVERED", "staff"), ("o2", "s9", "DELIVERED", " Courier"), ("o3", "s4", "DELIVERED", None),
                                    (None, "s8", "DELIVERED", "courier"), ("o1", "s1", "CANCELLED", "courier")],
                                   "order_id string, shipment_id string, status string, picker_type string")
    got = {tuple(r) for r in cancellations.lost_shipments(ship, events).collect()}
    assert got == {("o1", "s1", 1), ("o1", "s2", 0), ("o3", "s4", 0)}


def test_dashboard_extracts_cover_their_days_and_are_published(spark, tiny):
    rows = incremental.dashboard_extracts(spark, tiny)
    path = f"{store_root(spark, tiny)}/delivery"
    facts = incremental.read_days(spark, f"{path}/days/wide_fact", "service_date").select(
        "order_id", "trip_id", "shipment_id", "service_date", F.col("returned_ts").isNotNull().alias("returned"), "base_pay").collect()
    newest = max(r.service_date for r in facts if r.service_date)

    def sunday(day):
        return day - dt.timedelta(days=(day.weekday() + 1) % 7)

    expected = {}
    for r in facts:
        if r.service_date:
            back = (sunday(newest) - sunday(r.service_date)).days // 7
            flags = ((newest - r.service_date).days < 14, back < 3, r.returned and back < 12)
            if any(flags):
                expected[r.order_id, r.trip_id, r.shipment_id] = (*flags, r.base_pay or 0.0)
    got = {(r.order_id, r.trip_id, r.shipment_id): (r.in_days, r.in_weeks, r.in_returns, r.base_pay) for r in rows.collect()}
    assert got == expected and rows.count() == len(expected)
    for at, name in enumerate(("dashboard_days", "dashboard_weeks", "dashboard_returns")):
        assert sinks.published(spark, f"{path}/{name}").count() == sum(v[at] for v in expected.values())
    assert {c for c, t in rows.dtypes if t == "double"} == {*extracts.PAY, *extracts.MEASURES}

"""Joins on validity and overlap against plain comparisons of all rows, and days replaced under readers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fjord.functions.time import time_bucket
from fjord.operators.intervals import overlapping_pairs, valid_at
from fjord.plans.delivery import courier_time as ct
from fjord.plans.delivery import scorecards as sc
from fjord.sources import versions

D, T = dt.date, dt.datetime


def test_facts_get_the_version_valid_on_their_day(spark):
    draw, day = random.Random(3), D(2024, 1, 1)
    history = [(draw.choice("abc"), draw.choice("XYZ"), day + dt.timedelta(days=draw.randrange(60)), None) for _ in range(30)]
    history = [(k, m, a, draw.choice([None, a + dt.timedelta(days=draw.randrange(-1, 25))])) for k, m, a, _ in history] + [("d", "X", None, None)]
    facts = [(i, draw.choice(["a", "b", "c", "d", None]), day + dt.timedelta(days=draw.randrange(-5, 90))) for i in range(200)]
    found = valid_at(spark.createDataFrame(facts, "id int, k string, at date"),
                     spark.createDataFrame(history * 2, "k string, market string, valid_from date, valid_to date"),
                     ["k"], "at", "valid_from", "valid_to", ["market"])
    want = {i: max(((a, m) for own, m, a, b in history if own == k and a and a <= at and (b is None or at <= b)), default=(0, None))[1]
            for i, k, at in facts}
    assert {r.id: r.market for r in found.collect()} == want
    assert found.count() == len(facts) and None in want.values()


def test_overlapping_pairs_match_a_comparison_of_all_spans(spark):
    draw, start = random.Random(4), T(2024, 1, 1, 22)
    minute = dt.timedelta(minutes=1)
    spans = []
    for i in range(120):
        begin = start + draw.randrange(0, 600, 10) * minute
        spans.append((draw.choice("ab"), f"t{i:03d}", begin, begin + draw.choice([-10, 0, 10, 50, 130, 300]) * minute))
    found = overlapping_pairs(spark.createDataFrame(spans, "k string, trip string, start timestamp, end timestamp"),
                              ["k"], "trip", "start", "end").collect()
    want = {(k, a, b): (s2, min(e1, e2)) for k, a, s1, e1 in spans for k2, b, s2, e2 in spans
            if k == k2 and (s1, a) < (s2, b) and e1 > s1 and e2 > s2 and max(s1, s2) < min(e1, e2)}
    assert len(found) == len(want) > 100
    assert {(r.k, r.first, r.second): (r.overlap_start, r.overlap_end) for r in found} == want


def test_time_of_day_steps(spark):
    at = spark.range(1).select(F.lit(T(2024, 1, 1, 9, 47)).alias("at"))
    assert list(at.select(*[time_bucket("at", n).alias(str(n)) for n in (15, 30, 60)]).first()) == [945, 930, 900]


def test_offer_load_in_each_step(spark):
    eligible = spark.createDataFrame(
        [("a", T(2024, 1, 1, 17, 47), T(2024, 1, 1, 19), 2, 1, 1), ("a", T(2024, 1, 1, 17, 10), T(2024, 1, 1, 19), 0, 3, 0),
         ("b", T(2024, 1, 1, 17, 40), T(2024, 1, 1, 19), 1, 0, 1), ("c", T(2024, 1, 1, 17, 40), T(2024, 1, 1, 19), 1, 0, 1)],
        "courier_id string, start_ts timestamp, end_ts timestamp, direct_offers long, broadcasts long, accepted long")
    history = spark.createDataFrame([("a", "East", D(2023, 1, 1), None), ("b", "West", D(2023, 1, 1), D(2024, 1, 1)), ("c", None, D(2023, 1, 1), None)],
                                    "courier_id string, market string, valid_from date, valid_to date")
    stores = spark.createDataFrame([("East", "America/New_York", True), ("West", "America/New_York", False)],
                                   "metro string, time_zone string, is_current boolean")
    got = {(r.market, r.step, r.time_of_day): tuple(r)[3:] for r in ct.market_offer_load(eligible, history, stores).collect()}
    assert got == {("East", 15, 1245): (1, 2, 1, 1), ("East", 15, 1200): (1, 0, 3, 0), ("East", 30, 1230): (1, 2, 1, 1),
                   ("East", 30, 1200): (1, 0, 3, 0), ("East", 60, 1200): (2, 2, 4, 1),
                   ("West", 15, 930): (1, 1, 0, 1), ("West", 30, 930): (1, 1, 0, 1), ("West", 60, 900): (1, 1, 0, 1)}


def test_supply_counts_a_courier_once_a_week(spark):
    def on(day, minutes, courier="a", store=1):
        return (courier, "online", T(2024, 1, day, 10), T(2024, 1, day, 10) + dt.timedelta(minutes=minutes), store)

    sessions = spark.createDataFrame([on(6, 16), on(7, 60), on(8, 60), on(8, 20), on(8, 15, "b"), on(9, 30, "c"), on(9, 30, "d", 2)],
                                     "courier_id string, activity string, start_ts timestamp, end_ts timestamp, store_id long")
    zones = spark.createDataFrame([(1, "UTC")], "store_id long, time_zone string")
    store_zone = spark.createDataFrame([(1, "Z")], "store_id long, zone string")
    got = {tuple(r) for r in ct.courier_supply_periods(sessions, zones, store_zone).collect()}
    assert got == {("day", "Z", D(2024, 1, 6), 1), ("day", "Z", D(2024, 1, 7), 1), ("day", "Z", D(2024, 1, 8), 1), ("day", "Z", D(2024, 1, 9), 1),
                   ("week", "Z", D(2023, 12, 31), 1), ("week", "Z", D(2024, 1, 7), 2)}


def test_retention_has_a_row_for_every_week(spark):
    days = {"a": [1, 8, 22], "b": [2], "c": [15, 16]}
    rows = [(f"{c}{d}", "t", None, c, 1, T(2024, 1, d)) for c, own in days.items() for d in own] + [("x", "t", None, "p", 0, T(2024, 1, 1))]
    frame = spark.createDataFrame(rows, "order_id string, trip_id string, shipment_id string, courier_id string, own_fleet int, delivered_ts timestamp")
    slot = frame.select("order_id", "trip_id", "shipment_id", F.to_date("delivered_ts").alias("service_date"))
    got = [tuple(r) for r in sc.courier_retention(frame, slot).orderBy("cohort_week", "week_no").collect()]
    assert got == [(D(2023, 12, 31), 0, 2, 2, 1.0), (D(2023, 12, 31), 1, 2, 1, 0.5), (D(2023, 12, 31), 2, 2, 0, 0.0), (D(2023, 12, 31), 3, 2, 1, 0.5),
                   (D(2024, 1, 14), 0, 1, 1, 1.0), (D(2024, 1, 14), 1, 1, 0, 0.0)]


def test_replaced_days_leave_readers_and_other_days_alone(spark, scratch):
    path = f"{scratch}/replaced"

    def rows(**days):
        return spark.createDataFrame([(k, d and D(2024, 5, d)) for k, d in days.items()], "k string, day date")

    def stored():
        return {r.k for r in versions.read_days(spark, path, "day", rows(x=1).schema).collect()}

    versions.create_days(rows(a=1, b=10, c=12, n=None), path, "day")
    versions.create_days(rows(late=1), path, "day")
    reader = versions.read_days(spark, path, "day")
    for _ in range(2):
        versions.write_days(rows(b2=10, outside=1), path, "day", D(2024, 5, 5), D(2024, 5, 19))
        assert stored() == {"a", "b2", "n"}
    assert len(versions.superseded(spark, path)) == 1
    versions.write_days(rows(x=11).limit(0), path, "day", D(2024, 5, 10), D(2024, 5, 11))
    assert stored() == {"a", "n"}
    versions.write_days(versions.read_days(spark, path, "day"), path, "day")
    assert stored() == {"a", "n"} and len(versions.superseded(spark, path)) == 4
    assert {r.k for r in reader.collect()} == {"a", "b", "c", "n"}

"""Checks for delivery jobs without reference SQL: invariants, reruns, hand-computed calendar and spans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fjord.plans.delivery import courier_time as ct
from fjord.plans.delivery import dimensions as dim
from fjord.plans.delivery import pay
from fjord.queries import delivery, incremental
from fjord.queries.delivery import DeliveryData

T = dt.datetime
D = dt.date


def test_wide_fact_keeps_one_row_per_delivery_row(spark, sf001):
    rows = delivery.delivery_milestones(spark, sf001).count()
    fact = incremental.delivery_facts(spark, sf001)
    assert fact.count() == rows
    assert fact.select("order_id", "trip_id", "shipment_id").distinct().count() == rows


def test_evening_refresh_rerun_changes_nothing(spark, tiny):
    first = sorted(map(tuple, incremental.delivery_evening_refresh(spark, tiny).collect()))
    second = sorted(map(tuple, incremental.delivery_evening_refresh(spark, tiny).collect()))
    assert first == second
    assert dict(first)["delivery_fact_snapshot"] == dict(first)["delivery_fact"]


def test_per_row_pay_keeps_rows_and_incentives_add_up(spark, sf001):
    rows = delivery.delivery_milestones(spark, sf001).count()
    assert delivery.order_pay(spark, sf001).count() == rows
    shares = delivery.trip_incentives(spark, sf001)
    assert shares.select("order_id", "trip_id", "shipment_id", "courier_id").distinct().count() == shares.count()
    d = delivery.DeliveryData(spark, sf001)
    awards = (d.payments.filter((F.col("kind") == "trip_incentive") & F.col("trip_id").isNotNull())
              .dropDuplicates(["payment_id"]))
    paid_trips = awards.select("trip_id", "courier_id").distinct()
    covered = (shares.filter(F.col("incentive_total") != 0).select("trip_id", "courier_id").distinct()
               .join(paid_trips, ["trip_id", "courier_id"], "left_anti"))
    assert covered.count() == 0


def test_fiscal_weeks_follow_the_calendar(spark):
    calendar = spark.createDataFrame(
        [(D(2024, 2, 3), 53, D(2023, 1, 29)), (D(2024, 2, 4), 1, D(2024, 2, 4)), (D(2024, 2, 4), 1, D(2024, 2, 4)),
         (D(2024, 2, 11), 2, D(2024, 2, 4))], "cal_date date, week_of_year int, year_start date")
    out = {r.cal_date: r for r in dim.fiscal_weeks(calendar).collect()}
    assert [out[d].fiscal_week for d in sorted(out)] == ["202353", "202401", "202402"]
    assert [out[d].week_id - out[D(2024, 2, 3)].week_id for d in sorted(out)] == [0, 1, 2]
    assert dim.fiscal_weeks(calendar).count() == 3


def test_overnight_own_fleet_trip_gets_a_fixed_length(spark):
    start = T(2024, 1, 1, 22, 0)
    schema = ("order_id string, trip_id string, shipment_id string, courier_id string, own_fleet int, "
              "requested_ts timestamp, accepted_ts timestamp, at_store_ts timestamp, handover_ts timestamp, "
              "dispatched_ts timestamp, at_destination_ts timestamp, delivered_ts timestamp, "
              "returned_ts timestamp, cancelled_ts timestamp")
    rows = spark.createDataFrame([
        ("o1", "t1", "s", "DR1", 1, start, start + dt.timedelta(minutes=5), None, None, None, None,
         start + dt.timedelta(hours=3), None, None),
        ("o2", "t2", "s", "P1", 0, start, start + dt.timedelta(minutes=5), None, None, None, None,
         start + dt.timedelta(hours=3), None, None),
    ], schema)
    heads = spark.createDataFrame([("o1", "s", "express"), ("o2", "s", "express")],
                                  "order_id string, shipment_id string, fulfilment string")
    got = {r.trip_id: (r.trip_start, r.trip_min) for r in ct.trip_spans(rows, heads).collect()}
    assert got == {"t1": (start, 60.0), "t2": (start + dt.timedelta(minutes=5), 175.0)}


def test_active_minutes_equals_a_plain_interval_merge(spark, sf001):
    from collections import defaultdict

    d = delivery.DeliveryData(spark, sf001)
    got = {(r.courier_id, r.work_date): (r.online_min, r.overrun_min, r.offline_work_min)
           for r in delivery.active_minutes(spark, sf001).collect()}
    sessions = {(r.courier_id, r.start_ts, r.end_ts) for r in d.sessions.collect()
                if r.activity is not None and r.activity.strip().lower() == "online"
                and r.end_ts is not None and r.end_ts > r.start_ts}
    spans = [(r.courier_id, r.span_start, r.span_end) for r in d.spans.collect()]
    merged = defaultdict(list)
    for courier, start, end in sorted(sessions):
        runs = merged[courier]
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    want = defaultdict(lambda: [0.0, 0.0, 0.0])
    minute = dt.timedelta(minutes=1)
    for courier in {*merged, *(c for c, _, _ in spans)}:
        runs, trips = merged[courier], [(s, e) for c, s, e in spans if c == courier]
        taken = []
        for i, (start, end) in enumerate(runs):
            ends = [e for s, e in trips if start <= s <= end]
            following = [runs[i + 1][0]] if i + 1 < len(runs) else []
            covered = max(end, min([max([end, *ends]), end + 90 * minute, *following]))
            taken.append((start, covered))
            want[(courier, start.date())][0] += (end - start) / minute
            want[(courier, start.date())][1] += (covered - end) / minute
        reached = None
        for s, e in sorted(t for t in trips if not any(a <= t[0] <= b for a, b in runs)):
            s = max([s, *(b for a, b in taken if a < s)])
            e = min([e, *(a for a, _ in taken if a >= s)])
            if e <= s:
                continue
            if reached is None or s > reached:
                day, reached = s.date(), s
            want[(courier, day)][2] += max((e - reached) / minute, 0)
            reached = max(reached, e)
    assert set(got) == set(want)
    for key, values in want.items():
        assert all(abs(a - b) < 1e-6 for a, b in zip(got[key], values)), key


def test_trip_award_is_split_over_trips_then_rows(spark):
    from fjord.plans.delivery import pay
    from fjord.sources.tables import SCHEMAS

    rows = spark.createDataFrame([("o1", "t1", "a", "DR1"), ("o2", "t1", "b", "DR1"), ("o3", "t2", "c", "DR1"),
                                  ("o4", "t3", "d", "DR1")],
                                 "order_id string, trip_id string, shipment_id string, courier_id string")
    slot = spark.createDataFrame([(o, t, s, D(2024, 1, 2)) for o, t, s in
                                  (("o1", "t1", "a"), ("o2", "t1", "b"), ("o3", "t2", "c"), ("o4", "t3", "d"))],
                                 "order_id string, trip_id string, shipment_id string, service_date date")
    award = [(i, "DR1", t, None, "trip_incentive", 10, None, None, D(2024, 1, 9), "g1", "Peak Hour Boost")
             for i, t in ((1, "t1"), (2, "t2"), (3, "t3"))]
    award += [(4, "DR1", "t1", None, "trip_incentive", 5, None, None, D(2024, 1, 9), "g2", "Rain Bonus")]
    payments = spark.createDataFrame(award, SCHEMAS["payments"].simpleString()
                                     .replace("amount:decimal(18,2)", "amount:int")
                                     .replace("struct<", "").rstrip(">").replace(":", " "))
    payments = payments.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {r.order_id: (r.incentive_total, r.peak, r.rain) for r in pay.trip_incentives(payments, rows, slot).collect()}
    # award g1 (30 over three trips) gives 10 per trip; g2 (5) goes to trip t1 alone
    assert got == {"o1": (7.5, 5.0, 2.5), "o2": (7.5, 5.0, 2.5), "o3": (10.0, 10.0, 0.0), "o4": (10.0, 10.0, 0.0)}


def test_active_minutes_count_shared_time_once(spark):
    def at(hour, minute=0):
        return T(2024, 1, 1, hour, minute)

    sessions = spark.createDataFrame(
        [("a", "online", at(9), at(10)), ("a", "online", at(10, 30), at(12)), ("b", "online", at(9), at(10))],
        "courier_id string, activity string, start_ts timestamp, end_ts timestamp")
    spans = spark.createDataFrame(
        [("a", "t1", at(9, 30), at(11)), ("b", "t2", at(9, 50), at(10, 20)), ("b", "t3", at(10, 10), at(10, 40)),
         ("b", "t4", at(8, 30), at(9, 30)), ("c", "t5", at(8), at(9)), ("c", "t6", at(8, 30), at(9, 15))],
        "courier_id string, trip_id string, span_start timestamp, span_end timestamp")
    got = {r.courier_id: (r.online_min, r.overrun_min, r.offline_work_min, r.active_min)
           for r in ct.active_minutes(sessions, spans).collect()}
    assert got == {"a": (150, 30, 0, 180), "b": (60, 20, 50, 130), "c": (0, 0, 75, 75)}


def test_order_pay_gives_shopping_pay_to_picked_rows_and_adds_up(spark):
    rows = spark.createDataFrame(
        [("o1", "t1", "s1", "c1", "courier_picked"), ("o2", "t1", "s2", "c1", "store_picked"),
         ("o3", "t2", "s3", "c1", "store_picked"), ("o4", "t2", "s4", "c2", "store_picked")],
        "order_id string, trip_id string, shipment_id string, courier_id string, channel string")
    reported = spark.createDataFrame([("t1", 6.0, 0.0, 0.0, 4.0, 0.0, 0.0, 0.0, None)], "trip_id string, base double, "
                                     "distance double, wait double, shop double, heavy double, toll double, "
                                     "adjustment double, peak double")
    ledger = spark.createDataFrame(
        [(*key, courier, share, 0.0) for key in (("o3", "t2", "s3"), ("o4", "t2", "s4")) for courier, share in
         (("c1", 5.0), ("c2", 2.0))],
        "order_id string, trip_id string, shipment_id string, courier_id string, base_pay double, bonus_pay double")
    none = rows.limit(0).select("order_id", "trip_id", "shipment_id", "courier_id", F.lit(0.0).alias("incentive_total"),
                                F.lit(0.0).alias("adjustment"))
    slot = rows.select("order_id", "trip_id", "shipment_id", F.lit(D(2024, 1, 1)).alias("service_date"))
    got = {r.order_id: r.total_pay for r in pay.order_pay(rows, reported, ledger, none, none, slot).collect()}
    assert got == {"o1": 7, "o2": 3, "o3": 7, "o4": 7}


def test_adjustments_count_on_both_sides_of_the_cutoff(spark):
    days = [pay.INCENTIVE_CUTOFF, pay.INCENTIVE_CUTOFF + dt.timedelta(days=1)]
    rows = spark.createDataFrame([(f"o{i}", f"t{i}", "s", "c", "partner") for i in range(2)],
                                 "order_id string, trip_id string, shipment_id string, courier_id string, channel string")
    slot = spark.createDataFrame([(f"o{i}", f"t{i}", "s", day) for i, day in enumerate(days)],
                                 "order_id string, trip_id string, shipment_id string, service_date date")
    keys = rows.drop("channel")
    parts = {c: F.lit(None).cast("double").alias(c) for c in ("base", "distance", "wait", "shop", "heavy", "toll", "adjustment", "peak")}
    got = {r.order_id: r.incentive_pay for r in pay.order_pay(
        rows, rows.limit(0).select("trip_id", *parts.values()),
        keys.limit(0).select("*", F.lit(0.0).alias("base_pay"), F.lit(0.0).alias("bonus_pay")),
        keys.withColumn("incentive_total", F.lit(5.0)),
        keys.withColumns({"incentive_total": F.lit(7.0), "adjustment": F.lit(-2.0)}), slot).collect()}
    assert got == {"o0": 3.0, "o1": 5.0}


def test_only_awards_without_a_category_are_uncategorised(spark):
    rows = spark.createDataFrame([("o", "t", "s", "c")], "order_id string, trip_id string, shipment_id string, courier_id string")
    slot = rows.select("order_id", "trip_id", "shipment_id", F.lit(D(2024, 4, 2)).alias("service_date"))
    payments = spark.createDataFrame(
        [(1, "trip_incentive", 4.0, "Peak weekend challenge"), (2, "trip_incentive", 3.0, "Welcome"), (3, "adjustment", -1.0, None)],
        "payment_id long, kind string, amount double, promo_name string").select(
        "*", F.lit("c").alias("courier_id"), F.lit("t").alias("trip_id"), F.lit(None).cast("string").alias("trigger_id"),
        F.lit(D(2024, 4, 3)).alias("paid_on"))
    got = pay.trip_incentives(payments, rows, slot).first()
    assert (got.incentive_total, got.peak, got.weekend, got.uncategorised, got.adjustment) == (7, 4, 4, 3, -1)


def test_weekly_earnings_by_kind_of_pay(spark):
    keys = spark.createDataFrame([("o1", "t1", "s", "c"), ("o2", "t2", None, "c"), ("o3", "t3", "s", "d")],
                                 "order_id string, trip_id string, shipment_id string, courier_id string")
    slot = spark.createDataFrame([("o1", "t1", "s", D(2024, 1, 6)), ("o2", "t2", None, D(2024, 1, 7)), ("o3", "t3", "s", None)],
                                 "order_id string, trip_id string, shipment_id string, service_date date")
    active = spark.createDataFrame([("c", D(2024, 1, 7), 30.0), ("c", D(2024, 1, 13), 90.0)],
                                   "courier_id string, work_date date, active_min double")
    got = {r.week_start: r for r in pay.courier_weekly_earnings(
        keys.withColumns({"base_pay": F.lit(10.0), "bonus_pay": F.lit(1.0)}), keys.withColumn("tip_share", F.lit(2.0)),
        keys.limit(0).withColumn("incentive_total", F.lit(0.0)),
        keys.filter("order_id = 'o2'").withColumns({"incentive_total": F.lit(4.0), "adjustment": F.lit(-1.0)}), slot, active).collect()}
    assert set(got) == {D(2023, 12, 31), D(2024, 1, 7)}
    assert tuple(got[D(2024, 1, 7)])[2:] == (10, 1, 2, 4, -1, 16, 2, 8)
    assert tuple(got[D(2023, 12, 31)])[2:] == (10, 1, 2, 0, 0, 13, 0, None)


def test_jobs_of_one_run_share_its_delivery_data(spark, tiny, scratch, monkeypatch):
    spark.conf.set("spark.fjord.store", f"{scratch}/shared-run")
    try:
        data = DeliveryData(spark, tiny).materialize()
        monkeypatch.setattr(incremental, "DeliveryData", None)  # nothing reads the event log again
        assert incremental.daily_fact_backup(spark, tiny, data=data).count() > 0
        assert incremental.nps_rollup(spark, tiny, data=data).count() > 0
    finally:
        spark.conf.unset("spark.fjord.store")


def test_one_line_per_shipment_stands_for_all_its_lines(spark, tiny):
    lines, events = DeliveryData(spark, tiny).lines, DeliveryData(spark, tiny).events_any
    fewer = dim.shipment_lines(lines)
    assert fewer.count() == lines.select("order_id", "shipment_id").distinct().count() < lines.count()
    for table in (lambda t: dim.order_headers(t, events), dim.shipment_status, dim.on_time_pick):
        assert sorted(table(fewer).collect(), key=repr) == sorted(table(lines).collect(), key=repr)


def test_data_of_an_earlier_day_are_taken_from_later_ones(spark, tiny, monkeypatch):
    later, day = DeliveryData(spark, tiny).materialize(), D(2024, 4, 1)
    own = DeliveryData(spark, tiny, ingested_before=day).materialize()
    monkeypatch.setattr(DeliveryData, "lines", None)  # nothing reads the order lines again
    shared = DeliveryData(spark, tiny, ingested_before=day).materialize(later)
    assert 0 < shared.events_any.count() < later.events_any.count()
    for name in ("events_any", "headers", "rows", "zones"):
        assert sorted(getattr(shared, name).collect(), key=repr) == sorted(getattr(own, name).collect(), key=repr)

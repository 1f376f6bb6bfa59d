"""Hand-computed cases for the delivery analyses, and the range join against a brute-force join."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fjord.operators.intervals import count_points_in_spans
from fjord.plans.delivery import courier_time as ct
from fjord.plans.delivery import dimensions as dim
from fjord.plans.delivery import events as ev
from fjord.plans.delivery import pay
from fjord.plans.delivery import scorecards as sc
from fjord.sources.tables import SCHEMAS

T = dt.datetime
D = dt.date
EVENT_FIELDS = [f.name for f in SCHEMAS["delivery_events"].fields]


def events(spark, rows):
    """Event rows from dicts; unspecified columns are NULL, channel defaults to first_party."""
    full = []
    for i, r in enumerate(rows):
        base = {"event_id": i + 1, "store_id": 1, "channel": "first_party", "ingested_at": r.get("ts")}
        base.update(r)
        full.append(tuple(base.get(name) for name in EVENT_FIELDS))
    return spark.createDataFrame(full, SCHEMAS["delivery_events"])


def test_first_and_latest_milestones_and_fallbacks(spark):
    e = events(spark, [
        dict(order_id="o1", trip_id="t1", shipment_id="s1", status="DELIVERED", ts=T(2024, 1, 1, 10, 5)),
        dict(order_id="o1", trip_id="t1", shipment_id="s1", status="delivered ", ts=T(2024, 1, 1, 10, 0)),
        dict(order_id="o1", trip_id="t1", shipment_id="s1", status="AT_STORE", ts=T(2024, 1, 1, 9, 0)),
        dict(order_id="o1", trip_id="t1", shipment_id="s1", status="AT_STORE", ts=T(2024, 1, 1, 9, 10)),
        dict(order_id="o1", trip_id="t1", shipment_id="s1", status="OFFER_ACCEPTED", ts=T(2024, 1, 1, 8, 50),
             courier_id="DR1", carrier="OWN FLEET"),
        dict(order_id="o1", trip_id="t1", shipment_id="s1", status="BARCODE_SCANNED", ts=T(2024, 1, 1, 9, 20)),
        dict(order_id="o1", trip_id="t0", shipment_id="s1", status="CREATED", ts=T(2023, 12, 31, 8, 0)),
        dict(order_id="o1-b", trip_id="t1", shipment_id="s1", status="NUDGE_SENT", ts=T(2024, 1, 1, 9, 30)),
    ])
    rows = ev.delivery_rows(ev.normalize_events(e)).filter(F.col("trip_id") == "t1").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.delivered_ts == T(2024, 1, 1, 10, 0) and r.at_store_ts == T(2024, 1, 1, 9, 10)
    assert r.requested_ts == T(2024, 1, 1, 8, 50)
    assert r.handover_ts == T(2024, 1, 1, 9, 20)
    assert r.order_created_ts == T(2023, 12, 31, 8, 0)
    assert r.reminder_sent == 1 and r.auto_rebooked == 0
    assert (r.courier_id, r.carrier, r.own_fleet) == ("DR1", "OWN FLEET", 1)


def test_normalisation_drops_and_rewrites(spark):
    e = events(spark, [
        dict(order_id=None, trip_id="t1", status="NUDGE_SENT", ts=T(2024, 1, 1)),
        dict(order_id=None, trip_id="t1", status="CANCELLED", ts=T(2024, 1, 1)),
        dict(order_id="o2", trip_id="t2", status="trip_dropped_v2", ts=T(2024, 1, 1)),
        dict(order_id="o3", trip_id="t3", status="CREATED", ts=T(2024, 1, 1), client_id=" test-qa"),
        dict(order_id="o4-B", trip_id="t4", status="CREATED", ts=T(2024, 1, 1), weight=2.0, weight_unit="kgs"),
        dict(order_id="o5", trip_id=None, status="CREATED", ts=T(2024, 1, 1)),
        dict(order_id="o6", trip_id="t6", status="CREATED", ts=T(2024, 1, 1), weight=32.0, weight_unit="oz"),
        dict(order_id="o7", trip_id="t7", status="CREATED", ts=T(2024, 1, 1), weight=3.0, weight_unit="g"),
    ])
    got = {r.order_id: r.weight_lbs for r in ev.normalize_events(e).collect()}
    assert got == {"0": None, "o4": 4.41, "o6": 2.0, "o7": None}


def test_partner_courier_without_carrier(spark):
    e = events(spark, [
        dict(order_id="o1", trip_id="t1", status="DELIVERED", ts=T(2024, 1, 1), channel="partner",
             courier_id="a@b.example"),
        dict(order_id="o2", trip_id="t2", status="DELIVERED", ts=T(2024, 1, 1), channel="partner", courier_id="DR7"),
        dict(order_id="o3", trip_id="t3", status="DELIVERED", ts=T(2024, 1, 1), courier_id="DR8",
             carrier=" Swift Courier "),
    ])
    got = {r.order_id: (r.carrier, r.own_fleet) for r in ev.resolve_courier(ev.delivery_rows(e)).collect()}
    assert got == {"o1": (None, 1), "o2": (None, 0), "o3": ("Swift Courier", 0)}


def test_supply_hours_round_the_end_up(spark):
    sessions = spark.createDataFrame([
        ("c1", "online", T(2024, 1, 1, 9, 30), T(2024, 1, 1, 11, 0), 1),
        ("c2", "online", T(2024, 1, 1, 9, 30), T(2024, 1, 1, 11, 1), 1),
        ("c3", "online", T(2024, 1, 1, 23, 30), T(2024, 1, 2, 0, 30), 1),
        ("c4", "offline", T(2024, 1, 1, 9, 30), T(2024, 1, 1, 11, 1), 1),
    ], SCHEMAS["courier_sessions"])
    zones = spark.createDataFrame([(1, "UTC", "store")], "store_id long, time_zone string, source string")
    store_zone = spark.createDataFrame([(1, "Z")], "store_id long, zone string")
    got = {(r.hour, r.couriers) for r in ct.courier_supply(sessions, zones, store_zone).collect()}
    assert got == {(9, 2), (10, 2), (11, 1), (23, 1)}


def test_circuit_gap_of_exactly_180_minutes_stays(spark):
    base = T(2024, 1, 1, 6, 0)

    def trip(tid, start, end):
        return ("o" + tid, tid, "s", "first_party", start, start, end, "DR1", 1)

    rows = spark.createDataFrame([
        trip("t1", base, base + dt.timedelta(minutes=30)),
        trip("t2", base + dt.timedelta(minutes=210), base + dt.timedelta(minutes=240)),
        trip("t3", base + dt.timedelta(minutes=421), base + dt.timedelta(minutes=450)),
    ], "order_id string, trip_id string, shipment_id string, channel string, accepted_ts timestamp, "
       "requested_ts timestamp, delivered_ts timestamp, courier_id string, own_fleet int")
    for c in ("returned_ts", "cancelled_ts", "at_destination_ts", "dispatched_ts"):
        rows = rows.withColumn(c, F.lit(None).cast("timestamp"))
    got = sorted((r.circuit_no, r.trips, r.busy_min, r.elapsed_min) for r in ct.work_circuits(rows).collect())
    assert got == [(1, 2, 60.0, 240.0), (2, 1, 29.0, 29.0)]


def test_three_ignored_broadcasts_keep_a_session(spark):
    start = T(2024, 1, 1, 9, 0)
    sessions = spark.createDataFrame([("c1", "online", start, start + dt.timedelta(hours=1), 1),
                                      ("c2", "online", start, start + dt.timedelta(hours=1), 1),
                                      ("c3", "online", start, start + dt.timedelta(minutes=4), 1)],
                                     SCHEMAS["courier_sessions"])
    offers = [dict(order_id="o", trip_id="t", status="OFFER_BROADCAST", courier_id=c,
                   ts=start + dt.timedelta(minutes=i)) for c, n in (("c1", 3), ("c2", 4)) for i in range(n)]
    got = {r.courier_id: r.broadcasts for r in ct.eligible_sessions(sessions, events(spark, offers)).collect()}
    assert got == {"c1": 3}


def test_outsourced_average_always_divides_by_four(spark):
    weeks = spark.createDataFrame([(1, D(2024, 1, 7), 20, 10), (1, D(2024, 1, 14), 20, 6), (1, D(2024, 1, 21), 5, 5)],
                                  "store_id long, week_start date, delivered long, own long")
    zone = spark.createDataFrame([(1, "Z")], "store_id long, zone string")
    got = {(r.grain, r.week_start): r.avg_outsourced for r in sc.outsourced_average(weeks, zone).collect()}
    assert got[("store", D(2024, 1, 21))] == 6 and got[("zone", D(2024, 1, 21))] == 6
    assert got[("store", D(2024, 1, 7))] == 0


def test_store_risk_thresholds(spark):
    history = spark.createDataFrame([(i, D(2024, 1, 7), w) for i, (w, _) in enumerate([(3, 29), (3, 30), (0, 100),
                                                                                       (4, 0)])],
                                    "store_id long, week_start date, weeks_under_target int")
    averages = spark.createDataFrame([("store", str(i), D(2024, 1, 7), a) for i, (_, a) in
                                      enumerate([(3, 29), (3, 30), (0, 100), (4, 0)])],
                                     "grain string, grain_id string, week_start date, avg_outsourced long")
    got = {r.store_id: r.risk for r in sc.store_risk(history, averages).collect()}
    assert got == {0: "low", 1: "medium", 2: "high", 3: "high"}


def test_weekly_incentive_moves_to_latest_worked_week(spark):
    rows = spark.createDataFrame([(f"o{i}", "t", None, "DR1") for i in range(3)],
                                 "order_id string, trip_id string, shipment_id string, courier_id string")
    slot = spark.createDataFrame([(f"o{i}", "t", None, D(2024, 1, 16)) for i in range(3)],
                                 "order_id string, trip_id string, shipment_id string, service_date date")
    payments = spark.createDataFrame([(1, "DR1", None, None, "weekly_incentive", 30, None, None, D(2024, 1, 31),
                                       None, "Weekend Streak")],
                                     SCHEMAS["payments"].simpleString().replace("amount:decimal(18,2)", "amount:int")
                                     .replace("struct<", "").rstrip(">").replace(":", " "))
    payments = payments.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = pay.weekly_incentives(payments, rows, slot).collect()
    assert sorted((r.order_id, r.incentive_total, r.weekend, r.streak, r.peak) for r in got) == [
        (f"o{i}", 10.0, 10.0, 10.0, 0.0) for i in range(3)]


def test_time_zone_falls_back_to_observed_then_default(spark):
    stores = spark.createDataFrame([(1, "s", "Z", "M", None, 0.0, 0.0, None, True, T(2024, 1, 1)),
                                    (2, "s", "Z", "M", "America/Chicago", 0.0, 0.0, None, True, T(2024, 1, 1)),
                                    (2, "s", "Z-OLD", "M", "America/Denver", 0.0, 0.0, None, False, T(2023, 1, 1))],
                                   SCHEMAS["stores"])
    e = events(spark, [dict(order_id="o", trip_id="t", status="X", ts=T(2024, 1, 1), store_id=1, tz_abbrev=a)
                       for a in ("EST", "EST", "MST")]
               + [dict(order_id="o", trip_id="t", status="X", ts=T(2024, 1, 1), store_id=3, tz_abbrev=None)])
    got = {r.store_id: (r.time_zone, r.source) for r in dim.store_time_zones(stores, e).collect()}
    assert got == {1: ("America/New_York", "observed"), 2: ("America/Chicago", "store"),
                   3: ("America/Los_Angeles", "default")}


def test_bucketed_range_join_equals_brute_force(spark):
    rng = random.Random(7)
    base = T(2024, 1, 1)
    spans = [(f"c{rng.randint(1, 4)}", base + dt.timedelta(minutes=a), base + dt.timedelta(minutes=a + rng.randint(0, 400)))
             for a in (rng.randint(0, 2000) for _ in range(60))]
    spans.append(("c1", base + dt.timedelta(minutes=50), base + dt.timedelta(minutes=10)))
    points = [(f"c{rng.randint(1, 4)}", base + dt.timedelta(minutes=rng.randint(0, 2500))) for _ in range(300)]
    s = spark.createDataFrame(spans, "courier_id string, start_ts timestamp, end_ts timestamp").distinct()
    p = spark.createDataFrame(points, "courier_id string, ts timestamp")
    got = count_points_in_spans(s, p, ["courier_id"], "start_ts", "end_ts", "ts", {"n": F.count(F.lit(1))})
    brute = (s.join(p, "courier_id", "left")
             .groupBy("courier_id", "start_ts", "end_ts")
             .agg(F.count_if((F.col("ts") >= F.col("start_ts")) & (F.col("ts") <= F.col("end_ts"))).alias("n")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def test_exact_percentile_equals_spark_percentile(spark):
    from fjord.operators.windows import exact_percentile
    rng = random.Random(11)
    # made-up minutes with repeated values, a NULL and an outlier
    values = [float(rng.randint(0, 60)) for _ in range(500)] + [None, 9999.0]
    df = spark.createDataFrame([(v,) for v in values], "m double")
    for p in (0.0, 0.5, 0.995, 1.0):
        got = exact_percentile(df, "m", p, "q", partitions=5).first()["q"]
        want = df.agg(F.percentile("m", F.lit(p))).first()[0]
        assert abs(got - want) < 1e-9
    empty = df.filter(F.col("m") < 0)
    assert exact_percentile(empty, "m", 0.5, "q").first()["q"] is None


def test_stacked_exact_percentiles_match_per_column(spark):
    from fjord.operators.windows import exact_percentiles
    rng = random.Random(5)
    # made-up pairs of minutes; the second column has NULLs
    rows = [(float(rng.randint(0, 300)), None if i % 7 == 0 else rng.random() * 50) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_percentiles(df, ["a", "b"], 0.995, partitions=6).first()
    want = df.agg(F.percentile("a", F.lit(0.995)), F.percentile("b", F.lit(0.995))).first()
    assert abs(got["_p_a"] - want[0]) < 1e-9 and abs(got["_p_b"] - want[1]) < 1e-9


def test_orders_that_return_in_later_weeks_count_once_per_window(spark):
    first = dt.date(2024, 1, 7)
    # made-up orders of one courier and the weeks they fall in
    weeks = {"o1": [0, 1], "o2": [0, 3, 20], "o3": [2, 2], "o4": [0, 16], "o5": [1, 18], "o6": [4]}
    served = [(order, f"{order}-{i}", first + dt.timedelta(days=7 * w + i)) for order, ws in weeks.items()
              for i, w in enumerate(ws)]
    keys = ", ".join(f"{k} string" for k in ev.ROW_KEY)
    key = [[order if k == "order_id" else part for k in ev.ROW_KEY] for order, part, _ in served]
    rows = spark.createDataFrame([(*k, "c1", 1, None) for k in key],
                                 f"{keys}, courier_id string, store_id long, delivered_ts timestamp")
    slot = spark.createDataFrame([(*k, None, day) for k, (_, _, day) in zip(key, served, strict=True)],
                                 f"{keys}, service_ts timestamp, service_date date")
    roster = spark.createDataFrame([("c1", first + dt.timedelta(days=7 * w)) for w in range(40)],
                                   "courier_id string, week_start date")
    got = {(r.week_start - first).days // 7: r for r in sc.courier_rolling_orders(roster, rows, slot).collect()}

    def distinct(low, high):
        return sum(any(low <= w <= high for w in ws) for ws in weeks.values())

    for w in range(40):
        assert (got[w].orders_week, got[w].orders_2w) == (distinct(w, w), distinct(w - 1, w))
        for n in sc.TRAILING_WEEKS:
            assert got[w][f"orders_prev_{n}"] == distinct(w - n, w - 1), (w, n)

"""Hand-computed cases for on-time verdicts, cancellation causes and reason classes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fjord.functions.rules import MAX_RULES, read_rules
from fjord.plans.delivery import service_rules as rules

T = dt.datetime
ROW_SCHEMA = ("order_id string, trip_id string, shipment_id string, store_id long, channel string, client_id string, "
              "order_created_ts timestamp, released_ts timestamp, requested_ts timestamp, first_offer_ts timestamp, "
              "accepted_ts timestamp, at_store_ts timestamp, handover_ts timestamp, dispatched_ts timestamp, "
              "delivered_ts timestamp, cancelled_ts timestamp, returned_ts timestamp, pick_incomplete int, "
              "cold_chain_breach int, own_fleet int, _planned_miles double, _breach_ts timestamp, "
              "_cancel_reason string")
RULE_SCHEMA = ("rule_no long, kind string, channel string, fulfilment string, client_id string, basis string, minutes int, "
               "phrase string, subcategory string, cause string")
# Made-up rules; several fit some rows.
RULES = [
    (30, "deadline", None, None, None, "slot_end", 0, "", "", ""), (40, "deadline", None, None, None, "promise_date", 0, "", "", ""),
    (10, "deadline", "partner", None, "CL-A", "slot_start", 45, "", "", ""), (20, "deadline", None, "return", None, "promise_date", 0, "", "", ""),
    (50, "reason", "partner", None, None, "", 0, "weather", "weather", "carrier"), (60, "reason", None, None, None, "", 0, "weather", "weather", "not_carrier"),
    (55, "reason", None, None, None, "", 0, "no courier", "none", "no_courier"), (70, "reason", None, None, None, "", 0, "courier", "courier", "carrier"),
]
HEAD_SCHEMA = ("order_id string, shipment_id string, slot_start timestamp, slot_end timestamp, fulfilment string, "
               "promise_date date, placed_ts timestamp, release_ts timestamp")
FIELDS = [f.split(" ")[0] for f in ROW_SCHEMA.split(", ")]


def row(order, **kw):
    base = {"order_id": order, "trip_id": "t" + order, "shipment_id": "s", "store_id": 1, "channel": "first_party",
            "pick_incomplete": 0, "cold_chain_breach": 0, "own_fleet": 1}
    base.update(kw)
    return tuple(base.get(f) for f in FIELDS)


def zones(spark):
    return spark.createDataFrame([(1, "UTC", "store")], "store_id long, time_zone string, source string")


def read(spark, kind, rows=RULES):
    return read_rules(spark.createDataFrame(rows, RULE_SCHEMA), kind)


def test_first_fitting_deadline_rule_counts(spark):
    slot = T(2024, 1, 1, 10, 0)
    end, late, day = slot + dt.timedelta(hours=1), slot + dt.timedelta(minutes=46), dt.date(2024, 1, 1)
    cases = {  # channel, client, fulfilment, slot start and end, promised date: rule and verdict for a delivery at 10:46
        "client": ("partner", "CL-A", "express", slot, end, None, 10, "N"), "other client": ("partner", "CL-B", "express", slot, end, None, 30, "Y"),
        "no client": ("partner", None, "express", slot, end, None, 30, "Y"), "no start": ("partner", "CL-A", "express", None, end, None, 30, "Y"),
        "return": ("first_party", None, "return", slot, end, day, 20, "Y"), "return without date": ("first_party", None, "return", slot, end, None, 30, "Y"),
        "promise": ("first_party", None, "scheduled", None, None, day, 40, "Y"), "nothing": ("first_party", None, "scheduled", None, None, None, None, None)}
    rows = spark.createDataFrame([row(n, channel=c[0], client_id=c[1], delivered_ts=late) for n, c in cases.items()], ROW_SCHEMA)
    heads = spark.createDataFrame([(n, "s", c[3], c[4], c[2], c[5], None, None) for n, c in cases.items()], HEAD_SCHEMA)

    def verdicts(rules_):
        return {r.order_id: (r.deadline_rule, r.on_time_exception)
                for r in rules.on_time_delivery(rows, heads, zones(spark), read(spark, "deadline", rules_)).collect()}

    assert verdicts(RULES) == {n: c[6:] for n, c in cases.items()}
    changed = [(*r[:6], 46, *r[7:]) if r[0] == 10 else r for r in RULES]
    assert verdicts(changed)["client"] == (10, "Y")


def test_later_day_delivery_under_the_three_policies(spark):
    slot = T(2024, 1, 1, 23, 0)
    late = T(2024, 1, 2, 0, 30)
    grace = (5, "deadline", "courier_picked", "express", None, "slot_end", 90, "", "", "")
    rows = spark.createDataFrame([row("staff", delivered_ts=late),
                                  row("courier", channel="courier_picked", delivered_ts=late),
                                  row("never")], ROW_SCHEMA)
    fulfilment = {"staff": "scheduled", "courier": "express", "never": "scheduled"}
    heads = spark.createDataFrame([(o, "s", slot, slot + dt.timedelta(minutes=30), f, None, None, None)
                                   for o, f in fulfilment.items()], HEAD_SCHEMA)
    got = {r.order_id: (r.on_time_exception, r.on_time_defect, r.on_time_standard)
           for r in rules.on_time_delivery(rows, heads, zones(spark), read(spark, "deadline", [*RULES, grace])).collect()}
    assert got == {"staff": ("N", None, "N"), "courier": ("N", None, "Y"), "never": (None, None, None)}


def test_first_phrase_in_a_reason_counts(spark):
    df = spark.createDataFrame([("partner", "Bad Weather"), ("first_party", "bad weather"), (None, " No courier, weather"),
                                ("partner", "courier cancelled"), ("partner", "something else"), ("partner", None), ("partner", " ")],
                               "channel string, reason string")
    got = [tuple(r) for r in df.select(*rules.classify_reason(F.col("reason"), F.col("channel"), read(spark, "reason"))).collect()]
    assert got == [("weather", "carrier"), ("weather", "not_carrier"), ("none", "no_courier"), ("courier", "carrier"),
                   ("other", "not_carrier"), (None, None), (None, None)]


def test_a_rule_table_that_grows_without_bound_is_refused(spark):
    many = spark.range(MAX_RULES + 1).select(F.col("id").alias("rule_no"), F.lit("deadline").alias("kind"))
    with pytest.raises(ValueError, match="more than"):
        read_rules(many, "deadline")


def test_every_root_cause(spark):
    slot, cancelled = T(2024, 1, 1, 10, 0), T(2024, 1, 1, 12, 0)
    cases = {
        "cancelled after delivery": {"delivered_ts": slot}, "goods spoiled": {"cold_chain_breach": 1, "dispatched_ts": slot},
        "lost on the way": {"dispatched_ts": slot, "at_store_ts": slot},
        "courier late at store": {"at_store_ts": slot + dt.timedelta(minutes=16)},
        "order not handed over": {"at_store_ts": slot + dt.timedelta(minutes=15)},
        "courier never arrived": {"accepted_ts": slot, "requested_ts": slot}, "no courier found": {"first_offer_ts": slot},
        "courier not requested": {"released_ts": slot}, "order not prepared": {},
        "customer": {"_cancel_reason": "Customer changed mind", "delivered_ts": slot},
        "stock": {"_cancel_reason": "Out of stock"}, "duplicate order": {"_cancel_reason": "Duplicate order"},
        "weather": {"_cancel_reason": "Weather delay"},
    }
    rows = spark.createDataFrame([row(name, cancelled_ts=cancelled, **kw) for name, kw in cases.items()] + [row("fine")],
                                 ROW_SCHEMA)
    heads = spark.createDataFrame([(o, "s", slot, slot + dt.timedelta(hours=1), "scheduled", None, None, None)
                                   for o in [*cases, "fine"]], HEAD_SCHEMA)
    ship = spark.createDataFrame([("s", "x", None, None, None, None)],
                                 "shipment_id string, order_id string, record_ts timestamp, status string, "
                                 "cancel_reason string, pick_due timestamp_ntz")
    got = {r.order_id: (r.root_cause, r.cause_source) for r in rules.cancellation_root_cause(rows, heads, ship).collect()}
    assert got == {name: (name, "stated" if "_cancel_reason" in kw else "inferred") for name, kw in cases.items()}


def test_every_defect_class(spark):
    slot = T(2024, 1, 1, 10, 0)
    end, late, early = slot + dt.timedelta(hours=1), slot + dt.timedelta(hours=2), slot - dt.timedelta(hours=3)
    cases = {
        "1": {"delivered_ts": late, "at_store_ts": slot, "handover_ts": slot + dt.timedelta(minutes=21)},
        "2": {"delivered_ts": late, "requested_ts": slot + dt.timedelta(minutes=1)},
        "3": {"delivered_ts": late, "requested_ts": early},
        "4": {"delivered_ts": late, "requested_ts": early, "own_fleet": 0},
        "5": {"cancelled_ts": slot, "own_fleet": 0},
        "on time": {"delivered_ts": end, "own_fleet": 0},
        "under way": {"requested_ts": slot},
    }
    rows = spark.createDataFrame([row(name, **kw) for name, kw in cases.items()], ROW_SCHEMA)
    heads = spark.createDataFrame([(o, "s", slot, end, "scheduled", None, None, None) for o in cases], HEAD_SCHEMA)
    got = {r.order_id: (r.defect_class, r.defect_date) for r in rules.defect_class(rows, heads, zones(spark), read(spark, "deadline")).collect()}
    assert got == {str(n): (n, dt.date(2024, 1, 1)) for n in range(1, 6)}


def test_returns_keep_their_promised_date(spark):
    slot, day = T(2024, 1, 1, 10, 0), dt.date(2024, 1, 3)
    rows = spark.createDataFrame([row("back", delivered_ts=T(2024, 1, 3, 9, 0))], ROW_SCHEMA)
    heads = spark.createDataFrame([("back", "s", slot, slot + dt.timedelta(hours=1), "return", day, None, None)], HEAD_SCHEMA)
    got = rules.on_time_delivery(rows, heads, zones(spark), read(spark, "deadline")).first()
    assert (got.deadline_rule, got.on_time_exception, got.on_time_defect) == (20, "Y", "Y")

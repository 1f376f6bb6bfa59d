"""Carrier event log: normalisation and the per-delivery-row pivot.

A delivery row is one (order_id, trip_id, shipment_id); a NULL shipment id is a
value of its own. The pivot is a single groupBy with conditional aggregates, so
Spark combines map-side and shuffles one partial row per delivery row and task
instead of every event.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjord.functions.geo import in_range_lat, in_range_lon
from fjord.operators.aggregates import pivot_conditional

ROW_KEY = ["order_id", "trip_id", "shipment_id"]

AS_OF = _dt.date(2024, 5, 19)
LOOKBACK_DAYS = 20

# Status dropped from the log, and statuses whose missing order id becomes '0'.
DROPPED_STATUS = "TRIP_DROPPED_V2"
ORDERLESS_STATUSES = ("NUDGE_SENT", "TASK_CANCELLED")

# Weight units and their factor to pounds.
WEIGHT_TO_LBS = {"L": 1.0, "LB": 1.0, "LBS": 1.0, "KG": 2.205, "KGS": 2.205, "OZ": 1 / 16, "OZS": 1 / 16}

# Statuses that show a courier working on a delivery.
PROGRESS_STATUSES = ("OFFER_ACCEPTED", "AT_STORE", "PIN_VERIFIED", "BARCODE_SCANNED", "DISPATCHED",
                     "AT_DESTINATION", "DELIVERED", "RETURNING", "RETURNED")

# Exception flags: output column and the status that raises it.
EXCEPTION_FLAGS = {
    "reminder_sent": "NUDGE_SENT",
    "auto_rebooked": "AUTO_REBOOKED",
    "cold_chain_item": "COLD_CHAIN_ITEM",
    "cold_chain_breach": "COLD_CHAIN_BREACH",
    "pick_incomplete": "PICK_INCOMPLETE",
}

# Milestones taken as the latest event of a status.
LATEST_MILESTONES = {
    "released_ts": "RELEASED",
    "accepted_ts": "OFFER_ACCEPTED",
    "at_store_ts": "AT_STORE",
    "dispatched_ts": "DISPATCHED",
    "at_destination_ts": "AT_DESTINATION",
    "cancelled_ts": "CANCELLED",
    "returned_ts": "RETURNED",
}

OWN_FLEET = "OWN FLEET"

MILESTONE_COLUMNS = [
    "order_id", "trip_id", "shipment_id", "store_id", "channel", "client_id", "order_created_ts",
    "released_ts", "requested_ts", "first_offer_ts", "accepted_ts", "at_store_ts", "handover_ts",
    "dispatched_ts", "at_destination_ts", "delivered_ts", "cancelled_ts", "returned_ts",
    "reminder_sent", "auto_rebooked", "cold_chain_item", "cold_chain_breach", "pick_incomplete",
]

# Extra per-row aggregates kept beside the milestones for downstream analyses.
HELPER_COLUMNS = ["_min_lon", "_max_lat", "_last_event_ts", "_planned_miles", "_breach_ts", "_cancel_reason"]

NORMALIZED_COLUMNS = [
    "event_id", "order_id", "trip_id", "shipment_id", "status", "ts", "ingested_at", "courier_id", "carrier",
    "store_id", "channel", "client_id", "picker_type", "fulfilment", "reason", "weight_lbs", "planned_miles",
    "lat", "lon", "tz_abbrev", "pay_component", "pay_amount",
]


def window_filter(events: DataFrame, as_of: _dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Events whose UTC date lies in [as_of - lookback_days, as_of]; a range on `ts` reaches the scan."""
    lo = _dt.datetime.combine(as_of - _dt.timedelta(days=lookback_days), _dt.time())
    hi = _dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time())
    return events.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))


def weight_in_lbs(weight: Column, unit: Column) -> Column:
    u = F.upper(unit)
    expr = None
    for factor in sorted(set(WEIGHT_TO_LBS.values()), reverse=True):
        names = [k for k, v in WEIGHT_TO_LBS.items() if v == factor]
        value = weight if factor == 1.0 else weight * F.lit(factor)
        expr = (F.when(u.isin(*names), value) if expr is None else expr.when(u.isin(*names), value))
    return expr


def without_repeats(events: DataFrame) -> DataFrame:
    """Each event once; rows with the same event_id are copies."""
    return events.dropDuplicates(["event_id"])


def normalize_events(events: DataFrame, as_of: _dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS,
                     full: bool = True, dedupe: bool = True) -> DataFrame:
    """Run-window filter, repeat removal, status / order key / weight normalisation.

    Repeated rows are copies with the same event_id, so removing repeats shuffles on
    event_id only. Consumers that only take minima, maxima or existence flags are
    insensitive to repeats and may pass dedupe=False to skip that shuffle.
    """
    src = events if full else window_filter(events, as_of, lookback_days)
    if dedupe:
        src = without_repeats(src)
    status = F.upper(F.trim("status"))
    order = F.col("order_id")
    order = F.when(F.right(order, F.lit(2)).isin("-B", "-b"), F.left(order, F.length(order) - 2)).otherwise(order)
    order = F.when(order.isNull() & status.isin(*ORDERLESS_STATUSES), F.lit("0")).otherwise(order)
    client_test = F.coalesce(F.upper(F.trim("client_id")).startswith("TEST"), F.lit(False))
    out = (src.withColumns({"status": status, "order_id": order,
                            "weight_lbs": weight_in_lbs(F.col("weight"), F.col("weight_unit"))})
           .filter((F.col("status") != DROPPED_STATUS) & ~client_test)
           .filter(F.col("order_id").isNotNull() & (F.col("order_id") != "") & F.col("trip_id").isNotNull()))
    return out.select(*NORMALIZED_COLUMNS)


def _first(status: str | tuple) -> Column:
    statuses = (status,) if isinstance(status, str) else status
    return F.min(F.when(F.col("status").isin(*statuses), F.col("ts")))


def _last(status: str | tuple) -> Column:
    statuses = (status,) if isinstance(status, str) else status
    return F.max(F.when(F.col("status").isin(*statuses), F.col("ts")))


def _any(status: str) -> Column:
    return F.max(F.when(F.col("status") == status, 1).otherwise(0))


def delivery_rows(events: DataFrame) -> DataFrame:
    """One row per delivery row with milestones, exception flags, courier and position.

    `events` are normalised events. Besides the milestone columns it returns
    courier_id, carrier and own_fleet (the courier of the latest progress event,
    ties to the largest id) and `_min_lon`/`_max_lat` (in-range courier position
    extremes). The order's creation time is joined from a per-order aggregate.
    """
    progress = F.col("status").isin(*PROGRESS_STATUSES) & F.col("courier_id").isNotNull()
    latest_progress = F.max(F.when(progress, F.struct(F.col("ts"), F.col("courier_id"), F.col("carrier"))))
    aggs = [
        F.max("store_id").alias("store_id"), F.max("channel").alias("channel"),
        F.max("client_id").alias("client_id"),
        _first(("OFFER_DIRECT", "OFFER_BROADCAST")).alias("first_offer_ts"),
        _first("DELIVERED").alias("delivered_ts"),
        _last("TRIP_REQUESTED").alias("_requested"),
        _last("PIN_VERIFIED").alias("_pin"), _last("BARCODE_SCANNED").alias("_scan"),
        *[_last(s).alias(c) for c, s in LATEST_MILESTONES.items()],
        *[_any(s).alias(c) for c, s in EXCEPTION_FLAGS.items()],
        latest_progress.alias("_progress"),
        F.max("courier_id").alias("_any_courier"), F.max("carrier").alias("_any_carrier"),
        F.min(in_range_lon(F.col("lon"))).alias("_min_lon"),
        F.max(in_range_lat(F.col("lat"))).alias("_max_lat"),
        F.max("ts").alias("_last_event_ts"),
        F.max("planned_miles").alias("_planned_miles"),
        _last("COLD_CHAIN_BREACH").alias("_breach_ts"),
        F.max(F.when(F.col("status") == "CANCELLED", F.trim("reason"))).alias("_cancel_reason"),
    ]
    rows = events.groupBy(*ROW_KEY).agg(*aggs)
    created = (events.filter(F.col("status") == "CREATED").groupBy("order_id")
               .agg(F.min("ts").alias("order_created_ts")))
    rows = rows.join(created, "order_id", "left")
    courier = F.coalesce(F.col("_progress.courier_id"), F.col("_any_courier"))
    carrier = F.trim(F.coalesce(F.col("_progress.carrier"), F.col("_any_carrier")))
    rows = rows.withColumns({
        "requested_ts": F.coalesce("_requested", "accepted_ts"),
        "handover_ts": F.coalesce("_pin", "_scan", "dispatched_ts"),
        "courier_id": courier,
        "carrier": carrier,
    })
    own = (F.when(F.upper(F.col("carrier")) == OWN_FLEET, 1)
           .when(F.col("carrier").isNotNull(), 0)
           .when(F.col("channel") == "partner",
                 F.when(F.col("courier_id").isNull() | F.col("courier_id").contains("@"), 1).otherwise(0))
           .otherwise(1))
    rows = rows.withColumn("own_fleet", own)
    return rows.select(*MILESTONE_COLUMNS, "courier_id", "carrier", "own_fleet", *HELPER_COLUMNS)


def milestones(rows: DataFrame) -> DataFrame:
    return rows.select(*MILESTONE_COLUMNS)


def resolve_courier(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW_KEY, "courier_id", "carrier", "own_fleet")


# Pay components reported on the event log, and the one taken as a minimum.
PAY_COMPONENTS = ("base", "distance", "wait", "shop", "peak", "heavy", "toll", "adjustment")
MIN_COMPONENTS = ("adjustment",)


def pay_components(events: DataFrame) -> DataFrame:
    """Per trip, each pay component's maximum (minimum for adjustments); missing is 0."""
    pay = events.filter(F.col("status") == "PAY_UPDATE")
    return pivot_conditional(pay, ["trip_id"], F.lower(F.trim("pay_component")), F.col("pay_amount"),
                             PAY_COMPONENTS, agg=F.max, default=0,
                             overrides={name: F.min for name in MIN_COMPONENTS})


OFFER_STATUSES = {"broadcast": "OFFER_BROADCAST", "direct": "OFFER_DIRECT",
                  "declined": "OFFER_DECLINED", "accepted": "OFFER_ACCEPTED"}


def offer_funnel(events: DataFrame) -> DataFrame:
    """Offer events per status for each (order, trip); a status without events is NULL."""
    offers = (events.filter(F.col("status").isin(*OFFER_STATUSES.values()))
              .select("order_id", "trip_id", "courier_id", "status", "ts").distinct())
    return offers.groupBy("order_id", "trip_id").agg(
        *[F.sum(F.when(F.col("status") == s, 1)).cast("bigint").alias(n) for n, s in OFFER_STATUSES.items()])

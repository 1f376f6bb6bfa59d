"""Cancellations: final status, rolled attempts, no-courier outcomes, dominant reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjord.functions.rules import flag
from fjord.operators.aggregates import mode_per_group
from fjord.operators.membership import not_in
from fjord.plans.delivery.dimensions import join_headers
from fjord.plans.delivery.events import ROW_KEY


def reconcile_status(ship: DataFrame, rows: DataFrame) -> DataFrame:
    """Final shipment status from the order system and the courier events of the order.

    Order-level facts (channel, any delivered or returned row, shipments with a
    courier-picked arrival) and shipment-level facts are two small aggregates joined
    to the shipments; no row-level self-join.
    """
    shipment = F.struct("shipment_id")
    order_level = rows.groupBy("order_id").agg(
        F.max("channel").alias("_channel"),
        F.max(flag(F.col("delivered_ts").isNotNull() | F.col("returned_ts").isNotNull())).alias("_done"),
        F.count_distinct(F.when((F.col("channel") == "courier_picked") & F.col("at_store_ts").isNotNull(),
                                shipment)).alias("_cp_arrived"))
    ship_level = rows.filter(F.col("shipment_id").isNotNull()).groupBy("shipment_id").agg(
        F.max(flag(F.col("delivered_ts").isNotNull())).alias("_delivered"),
        F.max(flag((F.col("channel") == "courier_picked") & F.col("at_store_ts").isNotNull()))
        .alias("_self_cp_arrived"))
    s = ship.select("shipment_id", "order_id", "status")
    j = s.join(ship_level, "shipment_id", "left").join(order_level, "order_id", "left")
    has_rows = F.col("_delivered").isNotNull()
    ch = F.col("_channel")
    rule1 = ((ch.isin("courier_picked", "partner") & (F.col("_done") == 1))
             | ((ch == "courier_picked") & (F.col("status") == "shipped")))
    others_arrived = (F.col("_cp_arrived") - F.col("_self_cp_arrived")) > 0
    rule2 = (F.col("status") == "cancelled") & (F.col("_delivered") == 0) & ~others_arrived
    final = (F.when(~has_rows, F.col("status"))
             .when(rule1, "shipped")
             .when(rule2, "cancelled")
             .when(F.col("status") == "cancelled", "shipped")
             .otherwise(F.col("status")))
    return j.select("order_id", "shipment_id", final.alias("final_status"))


def lost_shipments(ship: DataFrame, events: DataFrame) -> DataFrame:
    """Whether each shipment was cancelled for good: cancelled in the order system and never delivered.

    Orders of which a courier picked and delivered anything are left out, as the courier replaced
    the cancelled shipments; so are shipments whose order is unknown.
    """
    delivered = events.filter("status = 'DELIVERED'")
    rescued = delivered.filter((F.lower(F.trim("picker_type")) == "courier") & F.col("order_id").isNotNull())
    open_orders = not_in(ship.select("order_id", "shipment_id", "status"), "order_id", rescued.select("order_id").distinct())
    arrived = delivered.select("shipment_id", F.lit(1).alias("_arrived")).distinct()
    return open_orders.join(arrived, "shipment_id", "left").select(
        "order_id", "shipment_id", flag((F.col("status") == "cancelled") & F.col("_arrived").isNull()).alias("lost"))


def rolled_orders(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Attempt numbers and rolled flags of slotted shipments (attempts are few per shipment)."""
    r = join_headers(rows, headers, ["slot_start"]).filter(F.col("h_slot_start").isNotNull())
    ship = ["order_id", "shipment_id"]
    order = Window.partitionBy(*ship).orderBy(F.col("requested_ts").asc_nulls_last(), F.col("trip_id"))
    later = order.rowsBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy(*ship)
    delivered = F.col("delivered_ts").isNotNull()
    r = r.withColumns({
        "attempt_no": F.row_number().over(order),
        "first_delivered_request_ts": F.min(F.when(delivered, F.col("requested_ts"))).over(whole),
        "first_delivered_ts": F.min("delivered_ts").over(whole),
        "rolled": flag(~delivered & (F.max(flag(delivered)).over(later) == 1)),
    })
    r = r.withColumn("roll_count", F.sum("rolled").over(whole).cast("bigint"))
    return r.select(*ROW_KEY, "attempt_no", "first_delivered_request_ts", "first_delivered_ts", "rolled",
                    "roll_count")


def no_courier_cancellation(rows: DataFrame) -> DataFrame:
    no_courier = ((F.col("first_offer_ts").isNotNull() & F.col("accepted_ts").isNull())
                  | (F.col("accepted_ts").isNotNull() & F.col("at_store_ts").isNull()
                     & F.col("dispatched_ts").isNull()))
    agg = rows.groupBy("order_id", "shipment_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(no_courier).alias("no_courier_attempts"),
        F.max(flag(F.col("delivered_ts").isNotNull() | F.col("returned_ts").isNotNull())).alias("_done"),
        F.max(flag(F.col("cancelled_ts").isNotNull() | (F.col("channel") == "partner"))).alias("_eligible"))
    out = agg.filter((F.col("_done") == 0) & (F.col("_eligible") == 1))
    return out.select("order_id", "shipment_id", "attempts", "no_courier_attempts",
                      flag(F.col("no_courier_attempts") >= F.col("attempts") - F.col("no_courier_attempts"))
                      .alias("no_courier"))


def dominant_cancel_reason(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Most frequent trimmed reason per shipment (any trip) and per trip, for undelivered rows."""
    ev = events.withColumn("_reason", F.trim("reason"))
    by_ship = mode_per_group(ev, ["order_id", "shipment_id"], "_reason", "shipment_reason")
    by_trip = mode_per_group(ev, ["trip_id"], "_reason", "trip_reason")
    undelivered = rows.filter(F.col("delivered_ts").isNull() & F.col("returned_ts").isNull()).select(*ROW_KEY)
    bs = by_ship.select(F.col("order_id").alias("_o"), F.col("shipment_id").alias("_s"), "shipment_reason")
    j = undelivered.join(bs, (undelivered["order_id"] == bs["_o"])
                         & undelivered["shipment_id"].eqNullSafe(bs["_s"]), "left").drop("_o", "_s")
    j = j.join(by_trip, "trip_id", "left")
    return j.select(*ROW_KEY, "shipment_reason", "trip_reason")

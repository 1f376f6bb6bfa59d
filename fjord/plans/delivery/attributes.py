"""Order and trip attributes: basket, flags, fulfilment type, batching, survey pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjord.functions.rules import classify, flag
from fjord.plans.delivery.dimensions import join_headers, join_slot
from fjord.plans.delivery.events import ROW_KEY

# Line statuses that count toward units and value (exact text).
COUNTED_LINE_STATUSES = ("fulfilled", "substituted")
# Departments whose items are restricted.
RESTRICTED_DEPARTMENTS = ("alcohol", "tobacco")


def newest_snapshot(lines: DataFrame) -> DataFrame:
    """Lines of each shipment's newest snapshot, each line once (repeats are copies).

    The lines are shuffled once, by shipment, and what follows per shipment needs no further shuffle.
    """
    newest = F.max("record_ts").over(Window.partitionBy("shipment_id"))
    dated = lines.filter(F.col("shipment_id").isNotNull()).withColumn("_newest", newest)
    return dated.filter(F.col("record_ts") == F.col("_newest")).drop("_newest").distinct()


def basket_metrics(lines: DataFrame) -> DataFrame:
    cur = newest_snapshot(lines.select("shipment_id", "line_no", "record_ts", "line_status", "item_id", "qty", "unit_price"))
    counted = F.col("line_status").isin(*COUNTED_LINE_STATUSES)
    money = "decimal(18,2)"
    zero = F.lit(0).cast(money)
    return cur.groupBy("shipment_id").agg(
        F.count_distinct(F.when(F.col("qty") > 0, F.col("item_id"))).alias("distinct_items"),
        F.coalesce(F.sum(F.when(counted, F.col("qty"))), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(counted, F.col("unit_price"))).cast(money), zero).alias("price_sum"),
        F.coalesce(F.sum(F.when(counted, F.col("qty") * F.col("unit_price"))).cast(money), zero)
        .alias("gross_value"))


def order_flags(lines: DataFrame, rows: DataFrame) -> DataFrame:
    fulfil = F.lower(F.trim("fulfilment"))
    flags = {"restricted_item": F.lower("department").isin(*RESTRICTED_DEPARTMENTS), "campaign": fulfil == "campaign",
             "return_order": fulfil == "return"}
    # Lines are first brought down to a few rows per shipment, as distinct counts repeat their input.
    shipments = lines.groupBy("order_id", "shipment_id", "address_type").agg(
        *[F.max(flag(condition)).alias(name) for name, condition in flags.items()])
    per_order = shipments.groupBy("order_id").agg(
        *[F.max(name).alias(name) for name in flags],
        F.count_distinct("shipment_id").alias("_shipments"),
        F.count_distinct("address_type").alias("_addr_n"),
        F.max("address_type").alias("_addr"))
    trips = rows.groupBy("order_id").agg(F.count_distinct("trip_id").alias("_trips"))
    out = per_order.join(trips, "order_id", "left")
    return out.select(
        "order_id", "restricted_item", "campaign", "return_order",
        flag(F.col("_trips") > 1).alias("multi_trip"), flag(F.col("_shipments") > 1).alias("multi_shipment"),
        F.when(F.col("_addr_n") > 1, "both").when(F.col("_addr_n") == 1, F.col("_addr")).alias("address_type"))


def fulfilment_type(headers: DataFrame, keep: list[str] = ("order_id", "shipment_id")) -> DataFrame:
    """Final fulfilment type of each header, beside the columns `keep`."""
    f = F.col("fulfilment")
    value = classify([
        (f == "campaign", "campaign"),
        (F.col("channel") == "partner", F.when(f == "express", "express").otherwise("scheduled")),
        (f == "return", "return"), (f == "express", "express"), (f == "scheduled", "scheduled"),
        (f == "in_home", "in_home"),
    ], default="unscheduled")
    return headers.select(*keep, value.alias("fulfilment_type"))


def trip_batching(rows: DataFrame, headers: DataFrame) -> DataFrame:
    r = join_headers(rows, headers, ["fulfilment"])
    shipment = F.struct("order_id", "shipment_id")
    agg = r.groupBy("trip_id").agg(
        F.count_distinct(shipment).alias("shipments"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct(F.when(F.col("h_fulfilment") == "scheduled", shipment)).alias("_scheduled"),
        F.max(flag(F.col("own_fleet") == 0)).alias("_outsourced"))
    return agg.select(
        "trip_id", "shipments", "stores", flag(F.col("shipments") > 1).alias("batched"),
        flag(F.col("_scheduled") == 3).alias("three_scheduled"), flag(F.col("stores") > 1).alias("chained"),
        F.when(F.col("_outsourced") == 1, F.col("shipments")).alias("outsourced_batch_size"))


def delivery_csat(answers: DataFrame) -> DataFrame:
    """Shipment survey answers pivoted into satisfied, on-time, friendliness flags and a comment."""
    a = answers.filter(F.col("shipment_id").isNotNull()).dropDuplicates()
    ans = F.lower(F.trim("answer"))
    q, form = F.col("question"), F.col("form")
    short_sat = (form == "short") & (q == "satisfied")
    long_sat = (form == "long") & (q == "csat_score")
    sat = (F.when(short_sat & (ans == "2"), 1).when(long_sat & ans.isin("4", "5"), 1)
           .when((short_sat | long_sat) & ans.isNotNull(), 0))

    def yes_no(question: str):
        v = F.max(F.when((q == question) & (ans == "yes"), 2).when((q == question) & (ans == "no"), 1))
        return F.when(v == 2, 1).when(v == 1, 0)

    return a.groupBy("shipment_id").agg(
        F.max(sat).alias("satisfied"), yes_no("on_time").alias("on_time"),
        yes_no("courier_friendly").alias("courier_friendly"),
        F.max(F.when(q == "comment", F.col("answer"))).alias("comment"))


# Net promoter bands of a 0-10 answer.
PROMOTER_MIN, PASSIVE_MIN = 9, 7


def nps_rollup(answers: DataFrame, rows: DataFrame, slot: DataFrame, headers: DataFrame) -> DataFrame:
    """Promoter, passive and detractor counts attached to each order's latest delivery row."""
    nps = answers.filter(F.col("question") == "nps").dropDuplicates()
    text = F.trim("answer")
    score = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))
    nps = nps.select("order_id", score.alias("score")).filter(F.col("score").between(0, 10))
    r = join_headers(join_slot(rows, slot, ["service_ts", "service_date"], "left"), headers, ["fulfilment"])
    latest = r.groupBy("order_id").agg(F.max(F.struct(
        "service_ts", "trip_id", "shipment_id", "store_id", "service_date", "carrier", "own_fleet", "channel",
        "h_fulfilment")).alias("_l"))
    attached = nps.join(latest, "order_id")
    keys = [F.col("_l.store_id").alias("store_id"), F.col("_l.service_date").alias("service_date"),
            F.col("_l.carrier").alias("carrier"), F.col("_l.own_fleet").alias("own_fleet"),
            F.col("_l.channel").alias("channel"), F.col("_l.h_fulfilment").alias("fulfilment")]
    return attached.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("score") >= PROMOTER_MIN).alias("promoters"),
        F.count_if((F.col("score") >= PASSIVE_MIN) & (F.col("score") < PROMOTER_MIN)).alias("passives"),
        F.count_if(F.col("score") < PASSIVE_MIN).alias("detractors"))


ORDER_FORM = "order_nps"


def order_survey_flags(answers: DataFrame) -> DataFrame:
    """Order-level survey form per order: score, promoter / passive / detractor flags, comment.

    Answers are the order-level form's rows, exact repeats ignored; the score is the
    largest answer that is a whole number 0-10 after trimming.
    """
    a = answers.filter(F.col("form") == ORDER_FORM).dropDuplicates()
    text = F.trim("answer")
    score = F.when((F.col("question") == "nps") & text.rlike(r"^[0-9]+$"), text.try_cast("int"))
    per = a.groupBy("order_id").agg(
        F.max(F.when(score.between(0, 10), score)).alias("nps_score"),
        F.max(F.when(F.col("question") == "comment", F.col("answer"))).alias("comment"),
        F.max("answered_on").alias("answered_on"))
    s = F.col("nps_score")
    return per.select("order_id", "nps_score",
                      F.when(s.isNull(), F.lit(None)).when(s >= PROMOTER_MIN, 1).otherwise(0).alias("promoter"),
                      F.when(s.isNull(), F.lit(None)).when((s >= PASSIVE_MIN) & (s < PROMOTER_MIN), 1).otherwise(0)
                      .alias("passive"),
                      F.when(s.isNull(), F.lit(None)).when(s < PASSIVE_MIN, 1).otherwise(0).alias("detractor"),
                      "comment", "answered_on")

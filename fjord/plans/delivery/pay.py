"""Courier pay allocated to delivery rows: trip pay, tips, weekly and per-trip incentives."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjord.functions.time import week_start
from fjord.operators.aggregates import allocate_evenly, asof_latest
from fjord.plans.delivery.dimensions import join_on_row_key, join_slot
from fjord.plans.delivery.events import ROW_KEY

# Incentive categories found as case-insensitive substrings of the promotion name.
INCENTIVE_CATEGORIES = ("peak", "weekend", "streak", "rain", "holiday")

# Date from which per-trip incentives replace weekly incentives in order pay.
INCENTIVE_CUTOFF = _dt.date(2024, 3, 1)


def ledger(payments: DataFrame, kind: str) -> DataFrame:
    """Payments of one kind, one row per payment id (repeats are copies)."""
    return payments.filter(F.col("kind") == kind).dropDuplicates(["payment_id"])


def allocate_trip_pay(payments: DataFrame, rows: DataFrame, components: DataFrame) -> DataFrame:
    """Split each (trip, courier)'s pay, bonus and shopping pay equally over the trip's rows.

    Shopping pay goes only to courier-picked rows. Amounts are summed exactly as
    decimals before the division.
    """
    pay = ledger(payments, "trip_pay").groupBy("trip_id", "courier_id").agg(
        F.sum("amount").alias("_total"), F.sum(F.coalesce("bonus", F.lit(0))).alias("_bonus"))
    trip_rows = rows.select("order_id", "trip_id", "shipment_id", "channel")
    counts = trip_rows.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("channel") == "courier_picked").alias("_n_cp"))
    shop = components.select("trip_id", F.col("shop").alias("_shop"))
    j = trip_rows.join(counts, "trip_id").join(pay, "trip_id").join(shop, "trip_id", "left")
    n = F.col("_n").cast("double")
    shop_share = F.when(F.col("channel") == "courier_picked",
                        F.coalesce(F.col("_shop"), F.lit(0)).cast("double") / F.col("_n_cp")).otherwise(0.0)
    return j.select(*ROW_KEY, "courier_id",
                    ((F.col("_total") - F.col("_bonus")).cast("double") / n).alias("base_pay"),
                    (F.col("_bonus").cast("double") / n).alias("bonus_pay"),
                    shop_share.alias("shop_pay"))


def allocate_tips(payments: DataFrame, rows: DataFrame) -> DataFrame:
    """Split tips per (order, courier) over that courier's rows of the order."""
    tips = (ledger(payments, "trip_pay").filter(F.col("order_id").isNotNull())
            .groupBy("order_id", "courier_id").agg(F.sum(F.coalesce("tip", F.lit(0))).alias("tip_share")))
    r = rows.filter(F.col("courier_id").isNotNull()).select(*ROW_KEY, "courier_id")
    shares = allocate_evenly(tips, r, ["order_id", "courier_id"], ["tip_share"])
    return shares.select(*ROW_KEY, "courier_id", "tip_share")


def worked_rows(rows: DataFrame, slot: DataFrame) -> DataFrame:
    """Delivery rows with a courier and the Sunday week of their service date."""
    r = join_slot(rows.filter(F.col("courier_id").isNotNull()), slot, ["service_date"])
    return r.select(*ROW_KEY, "courier_id", "service_date", week_start(F.col("service_date")).alias("week_start"))


def _category_sums() -> list:
    name = F.lower(F.coalesce(F.col("promo_name"), F.lit("")))
    return [F.sum("amount").alias("incentive_total")] + [
        F.sum(F.when(name.contains(c), F.col("amount")).otherwise(F.lit(0))).alias(c)
        for c in INCENTIVE_CATEGORIES]


def weekly_incentives(payments: DataFrame, rows: DataFrame, slot: DataFrame) -> DataFrame:
    """Move each weekly incentive to the courier's latest worked week at or before its pay week.

    The as-of lookup unions paid weeks with worked weeks per courier and carries the
    latest worked week forward with an ordered window over weeks and payments (not
    deliveries). Amounts are then split over that week's rows.
    """
    pay = ledger(payments, "weekly_incentive").withColumn("_pay_week", week_start(F.col("paid_on")))
    worked = worked_rows(rows, slot)
    weeks = worked.select("courier_id", "week_start").distinct()
    assigned = asof_latest(pay, weeks, ["courier_id"], "_pay_week", "week_start", "week_start", "_target")
    assigned = assigned.filter(F.col("_target").isNotNull())
    per_week = assigned.groupBy("courier_id", F.col("_target").alias("week_start")).agg(
        *_category_sums())
    counts = worked.groupBy("courier_id", "week_start").agg(F.count(F.lit(1)).alias("_n"))
    j = worked.join(per_week, ["courier_id", "week_start"]).join(counts, ["courier_id", "week_start"])
    amounts = ["incentive_total", *INCENTIVE_CATEGORIES]
    return j.select(*ROW_KEY, "courier_id",
                    *[(F.col(a).cast("double") / F.col("_n")).alias(a) for a in amounts])


def trip_incentives(payments: DataFrame, rows: DataFrame, slot: DataFrame) -> DataFrame:
    """Per-trip incentive awards split over their trips and then over the trips' rows.

    An award (trigger) paid to a courier is split equally over the distinct trips it
    names, rounded to cents, the rest going to the first; per trip, each category takes its largest share and the
    total is the sum over awards; `uncategorised` is the sum of the awards that fit no category.
    Per-trip totals are split over the trip's rows. Adjustments of the same courier are added
    per worked week (latest worked week at or before the pay week) and split over that week's rows.
    """
    awards = ledger(payments, "trip_incentive").filter(F.col("trip_id").isNotNull())
    award_key = F.coalesce(F.col("trigger_id"), F.col("payment_id").cast("string"))
    awards = awards.withColumn("_award", award_key)
    per_award = awards.groupBy("courier_id", "_award").agg(
        F.sum("amount").alias("_amount"), F.max("promo_name").alias("promo_name"),
        F.count_distinct("trip_id").alias("_trips"), F.min("trip_id").alias("_first"))
    trips = awards.select("courier_id", "_award", "trip_id").distinct()
    share = F.round(F.col("_amount") / F.col("_trips"), 2)
    shares = trips.join(per_award, ["courier_id", "_award"]).withColumn(
        "amount", share + F.when(F.col("trip_id") == F.col("_first"), F.col("_amount") - share * F.col("_trips")).otherwise(0))
    name = F.lower(F.coalesce(F.col("promo_name"), F.lit("")))
    categorised = reduce(Column.__or__, [name.contains(c) for c in INCENTIVE_CATEGORIES])
    per_trip = shares.groupBy("courier_id", "trip_id").agg(
        F.sum("amount").alias("incentive_total"),
        F.sum(F.when(~categorised, F.col("amount"))).alias("uncategorised"),
        *[F.max(F.when(name.contains(c), F.col("amount"))).alias(c) for c in INCENTIVE_CATEGORIES])
    r = rows.filter(F.col("courier_id").isNotNull()).select(*ROW_KEY, "courier_id")
    counts = r.groupBy("trip_id", "courier_id").agg(F.count(F.lit(1)).alias("_n"))
    j = r.join(counts, ["trip_id", "courier_id"]).join(per_trip, ["trip_id", "courier_id"])
    cats = ["incentive_total", *INCENTIVE_CATEGORIES, "uncategorised"]
    trip_part = j.select(*ROW_KEY, "courier_id",
                         *[(F.coalesce(F.col(c), F.lit(0)).cast("double") / F.col("_n")).alias(c) for c in cats])
    adjust = weekly_adjustments(payments, rows, slot)
    keys = ROW_KEY + ["courier_id"]
    adj = adjust.select(*[F.col(k).alias(f"_a_{k}") for k in keys], "adjustment")
    out = trip_part.join(adj, [trip_part[k].eqNullSafe(adj[f"_a_{k}"]) for k in keys], "full")
    for k in keys:
        out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_a_{k}"))).drop(f"_a_{k}")
    return out.fillna(0.0, subset=cats + ["adjustment"])


def weekly_adjustments(payments: DataFrame, rows: DataFrame, slot: DataFrame) -> DataFrame:
    """Adjustment payments moved to the latest worked week and split over its rows."""
    adj = payments.filter(F.col("kind") == "adjustment")
    renamed = adj.withColumn("kind", F.lit("weekly_incentive"))
    split = weekly_incentives(renamed, rows, slot)
    return split.select(*ROW_KEY, "courier_id", F.col("incentive_total").alias("adjustment"))


def order_pay(rows: DataFrame, components: DataFrame, trip_pay: DataFrame, weekly: DataFrame,
              per_trip: DataFrame, slot: DataFrame, cutoff: _dt.date = INCENTIVE_CUTOFF) -> DataFrame:
    """Base pay, bonus and incentives per delivery row.

    Base pay is the row's share of the sum of reported components when the core
    component (base) is reported, else its share of ledger pay; bonus is its share
    of peak pay when reported, else of the ledger bonus. Reported shopping pay goes to
    courier-picked rows, or to all rows of a trip without any. Ledger pay counts every
    courier paid for the trip, so that the rows add up to the ledger. Incentives come from weekly
    incentives up to `cutoff` (service date) and from per-trip incentives after it; adjustments
    count on both sides of it.
    """
    picked = F.col("channel").eqNullSafe("courier_picked")
    r = join_slot(rows, slot, ["service_date"], "left").select(*ROW_KEY, "courier_id", "service_date", picked.alias("_picked"))
    n = rows.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if(picked).alias("_n_picked"))
    comp_sum = sum((F.col(c) for c in ("base", "distance", "wait", "heavy", "toll", "adjustment")), F.lit(0))
    comp = components.select("trip_id", F.col("base").alias("_base"), comp_sum.alias("_comp"), F.col("shop").alias("_shop"),
                             F.col("peak").alias("_peak"))
    j = r.join(n, "trip_id").join(comp, "trip_id", "left")
    # All pay of a delivery row in one table of sums, so that the rows are joined once.
    parts = [trip_pay.select(*ROW_KEY, "base_pay", "bonus_pay"),
             weekly.select(*ROW_KEY, F.col("incentive_total").alias("_weekly")),
             per_trip.select(*ROW_KEY, F.col("incentive_total").alias("_per_trip"), F.col("adjustment").alias("_adjustment"))]
    paid = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    amounts = [F.sum(c).alias(c) for c in paid.columns if c not in ROW_KEY]
    j = join_on_row_key(j, paid.groupBy(*ROW_KEY).agg(*amounts), "left")
    shop_share = F.when(F.col("_n_picked") == 0, F.col("_shop").cast("double") / F.col("_n")).when(
        F.col("_picked"), F.col("_shop").cast("double") / F.col("_n_picked")).otherwise(0.0)
    comp_share = F.col("_comp").cast("double") / F.col("_n") + shop_share
    base = F.when(F.col("_base").isNotNull() & (F.col("_base") != 0), comp_share).otherwise(
        F.coalesce(F.col("base_pay"), F.lit(0.0)))
    bonus = F.coalesce(F.when(F.col("_peak") != 0, F.col("_peak").cast("double") / F.col("_n")),
                       F.col("bonus_pay"), F.lit(0.0))
    award = F.when(F.col("service_date") <= F.lit(cutoff), F.col("_weekly")).otherwise(F.col("_per_trip"))
    incentive = F.coalesce(award, F.lit(0.0)) + F.coalesce("_adjustment", F.lit(0.0))
    return j.select(*ROW_KEY, "courier_id", base.alias("base_pay"), bonus.alias("bonus_pay"),
                    incentive.alias("incentive_pay"), (base + bonus + incentive).alias("total_pay"))


def courier_weekly_earnings(trip_pay: DataFrame, tips: DataFrame, weekly: DataFrame, per_trip: DataFrame,
                            slot: DataFrame, active: DataFrame) -> DataFrame:
    """What each courier earned per week worked, by kind of pay, and per active hour.

    The first four tables hold shares of pay by delivery row and courier; a share counts in the week of
    its row's service date, not of its payment. Rows without that date are left out.
    """
    kinds = ["trip_pay", "bonus", "tips", "incentives", "adjustments"]
    shares = [table.select(*ROW_KEY, "courier_id", *[F.col(c).alias(kind) for c, kind in columns.items()])
              for table, columns in ((trip_pay, {"base_pay": "trip_pay", "bonus_pay": "bonus"}), (tips, {"tip_share": "tips"}),
                                     (weekly, {"incentive_total": "incentives"}),
                                     (per_trip, {"incentive_total": "incentives", "adjustment": "adjustments"}))]
    paid = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), shares)
    dated = join_on_row_key(paid, slot.select(*ROW_KEY, "service_date").filter("service_date IS NOT NULL"))
    sums = dated.groupBy("courier_id", week_start("service_date").alias("week_start")).agg(
        *[F.coalesce(F.sum(kind), F.lit(0.0)).alias(kind) for kind in kinds])
    hours = active.groupBy("courier_id", week_start("work_date").alias("week_start")).agg(
        (F.sum("active_min") / 60).alias("active_hours"))
    total = sum((F.col(kind) for kind in kinds), F.lit(0.0))
    return (sums.withColumn("total_pay", total).join(hours, ["courier_id", "week_start"], "left")
            .fillna(0.0, subset=["active_hours"])
            .withColumn("pay_per_hour", F.when(F.col("active_hours") != 0, F.col("total_pay") / F.col("active_hours"))))

"""Weekly scorecards: courier roster, rolling orders and segments; store and zone risk.

Weeks run Sunday to Saturday. For distinct orders in trailing
windows, orders are counted by courier, week and the weeks until the courier has the order
again; only these counts are spread over the weeks that they affect.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjord.functions.rules import flag
from fjord.functions.time import week_start
from fjord.plans.delivery.dimensions import join_on_row_key, join_slot
from fjord.plans.delivery.events import ROW_KEY

FIRST_WEEK = _dt.date(2023, 12, 3)
AS_OF = _dt.date(2024, 5, 19)
OPEN_END = _dt.date(9999, 12, 31)
TRAILING_WEEKS = (1, 2, 4, 8, 16)
OWN_FLEET_TARGET = 0.9
HISTORY_WEEKS = 9
AVERAGE_WEEKS = 4
HIGH_VOLUME = 100
MEDIUM_VOLUME = 30
HIGH_RISK_WEEKS = 4
DEACTIVATED_AFTER_WEEKS = 16
ACTIVE_WITHIN_WEEKS = 4
ENGAGED_ORDERS = 25
SUPER_ENGAGED_ORDERS = 40


def _sunday(d: _dt.date) -> _dt.date:
    return d - _dt.timedelta(days=(d.weekday() + 1) % 7)


def courier_rows(rows: DataFrame, slot: DataFrame) -> DataFrame:
    """Delivery rows with courier, store, service instant and date, and the week."""
    r = join_slot(rows.filter(F.col("courier_id").isNotNull()), slot, ["service_ts", "service_date"])
    return r.select(*ROW_KEY, "courier_id", "store_id", "delivered_ts", "service_ts", "service_date").withColumn("week_start", week_start(F.col("service_date")))


def courier_week_roster(history: DataFrame, rows: DataFrame, slot: DataFrame,
                        first_week: _dt.date = FIRST_WEEK, as_of: _dt.date = AS_OF) -> DataFrame:
    """One row per courier and week overlapping an enrolment version."""
    h = history.dropDuplicates().withColumn("_to", F.coalesce("valid_to", F.lit(OPEN_END)))
    lo, hi = F.lit(first_week), F.lit(_sunday(as_of))
    wk_from = F.greatest(week_start(F.col("valid_from")), lo)
    wk_to = F.least(week_start(F.col("_to")), hi)
    weeks = F.when(wk_from <= wk_to, F.sequence(wk_from, wk_to, F.expr("INTERVAL 7 DAYS")))
    v = h.select("courier_id", "store_id", "valid_from", "_to", "deactivation", F.explode(weeks).alias("week_start"))
    earliest = h.groupBy("courier_id").agg(F.min("valid_from").alias("_earliest"))
    week_end = F.date_add("week_start", 6)
    manual = (F.lower("deactivation") == "manual") & F.col("_to").between(F.col("week_start"), week_end)
    roster = v.groupBy("courier_id", "week_start").agg(
        F.min("valid_from").alias("first_start"),
        F.max(flag(manual)).alias("deactivated"),
        F.max(F.struct("valid_from", "store_id")).alias("_newest"))
    roster = roster.join(earliest, "courier_id")
    tenure = F.greatest(F.floor(F.datediff(F.date_sub("week_start", 1), "_earliest") / 7), F.lit(0)).cast("int")
    is_new = flag(F.col("_earliest").between(F.col("week_start"), week_end))
    latest = (courier_rows(rows, slot).groupBy("courier_id", "week_start")
              .agg(F.max(F.struct("service_ts", "store_id")).alias("_latest")))
    roster = roster.join(latest, ["courier_id", "week_start"], "left")
    return roster.select("courier_id", "week_start", "first_start", tenure.alias("tenure_weeks"),
                         is_new.alias("is_new"), F.col("deactivated").cast("int").alias("deactivated"),
                         F.coalesce("_latest.store_id", "_newest.store_id").alias("home_store"))


def courier_rolling_orders(roster: DataFrame, rows: DataFrame, slot: DataFrame) -> DataFrame:
    """Distinct orders this week, last week and in trailing windows, per roster row."""
    cr = courier_rows(rows, slot)
    horizon = max(TRAILING_WEEKS)
    later = Window.partitionBy("courier_id", "order_id").orderBy("week_start")
    # _gap: weeks until the courier has the order again; beyond that, the later week counts it.
    per_order = (cr.filter(F.col("week_start").isNotNull()).groupBy("courier_id", "order_id", "week_start")
                 .agg(F.max(flag(F.col("delivered_ts").isNotNull())).alias("_delivered"))
                 .withColumn("_gap", F.datediff(F.lead("week_start").over(later), "week_start") / 7)
                 .withColumn("_gap", F.least(F.coalesce("_gap", F.lit(horizon)), F.lit(horizon)).cast("int")))
    weekly = per_order.groupBy("courier_id", "week_start", "_gap").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_delivered").alias("_delivered"))
    spread = weekly.withColumn("_d", F.explode(F.sequence(F.lit(0), F.col("_gap"))))

    def total(condition: Column, column: str = "_orders") -> Column:
        return F.sum(F.when(condition, F.col(column)))

    weeks_back = F.col("_d")
    counts = spread.groupBy("courier_id", F.date_add("week_start", weeks_back * 7).alias("week_start")).agg(
        total(weeks_back == 0).alias("orders_week"), total(weeks_back == 0, "_delivered").alias("delivered_week"),
        total((weeks_back == 0) | ((weeks_back == 1) & (F.col("_gap") > 1))).alias("orders_2w"),
        *[total(weeks_back.between(1, n)).alias(f"orders_prev_{n}") for n in TRAILING_WEEKS])
    first = cr.groupBy("courier_id", "week_start").agg(F.min("service_date").alias("first_service_date"))
    out = (roster.select("courier_id", "week_start").join(counts, ["courier_id", "week_start"], "left")
           .join(first, ["courier_id", "week_start"], "left"))
    count_cols = ["orders_week", "delivered_week", "orders_2w"] + [f"orders_prev_{n}" for n in TRAILING_WEEKS]
    out = out.select("courier_id", "week_start",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols],
                     "first_service_date")
    return out


def courier_segments(roster: DataFrame, rolling: DataFrame) -> DataFrame:
    j = roster.join(rolling, ["courier_id", "week_start"])
    segment = (F.when((F.col("orders_week") + F.col("orders_prev_16") == 0)
                      & (F.col("tenure_weeks") > DEACTIVATED_AFTER_WEEKS), "deactivated")
               .when(F.col("orders_week") + F.col(f"orders_prev_{ACTIVE_WITHIN_WEEKS}") > 0, "active")
               .otherwise("inactive"))
    engagement = (F.when(F.col("orders_2w") >= SUPER_ENGAGED_ORDERS, "super engaged")
                  .when(F.col("orders_2w") >= ENGAGED_ORDERS, "engaged").otherwise("none"))
    return j.select("courier_id", "week_start", segment.alias("segment"), engagement.alias("engagement"))


def delivered_store_weeks(rows: DataFrame, slot: DataFrame) -> DataFrame:
    """Delivered rows per (store, week) and how many of them the own fleet delivered."""
    j = join_slot(rows.filter(F.col("delivered_ts").isNotNull()), slot, ["service_date"])
    j = j.withColumn("week_start", week_start(F.col("service_date")))
    return j.groupBy("store_id", "week_start").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("own_fleet") == 1).alias("own"))


def own_fleet_share_history(store_weeks: DataFrame, target: float = OWN_FLEET_TARGET) -> DataFrame:
    """Own-fleet share of each store's previous nine observed weeks; how many fell under target."""
    s = store_weeks.withColumn("_share", F.col("own") / F.col("delivered"))
    order = Window.partitionBy("store_id").orderBy("week_start")
    s = s.withColumns({f"share_{k}": F.lag("_share", k).over(order) for k in range(1, HISTORY_WEEKS + 1)})
    under = sum((F.coalesce((F.col(f"share_{k}") < target).cast("int"), F.lit(0))
                 for k in range(1, HISTORY_WEEKS + 1)), F.lit(0))
    return s.select("store_id", "week_start", *[f"share_{k}" for k in range(1, HISTORY_WEEKS + 1)],
                    under.cast("int").alias("weeks_under_target"))


def outsourced_average(store_weeks: DataFrame, store_zone: DataFrame) -> DataFrame:
    """Outsourced deliveries of the previous four observed weeks / 4, per store and per zone."""
    per_store = store_weeks.select(F.lit("store").alias("grain"), F.col("store_id").cast("string").alias("grain_id"),
                                   "week_start", (F.col("delivered") - F.col("own")).alias("_out"))
    per_zone = (store_weeks.join(store_zone.select("store_id", "zone"), "store_id")
                .groupBy("zone", "week_start").agg(F.sum(F.col("delivered") - F.col("own")).alias("_out"))
                .select(F.lit("zone").alias("grain"), F.col("zone").alias("grain_id"), "week_start", "_out"))
    both = per_store.unionByName(per_zone)
    order = Window.partitionBy("grain", "grain_id").orderBy("week_start")
    prev = sum((F.coalesce(F.lag("_out", k).over(order), F.lit(0)) for k in range(1, AVERAGE_WEEKS + 1)), F.lit(0))
    avg = F.round(prev.cast("decimal(38,2)") / F.lit(AVERAGE_WEEKS), 0).cast("bigint")
    return both.select("grain", "grain_id", "week_start", avg.alias("avg_outsourced"))


def store_risk(history: DataFrame, averages: DataFrame, high_volume: int = HIGH_VOLUME,
               medium_volume: int = MEDIUM_VOLUME) -> DataFrame:
    avg = averages.filter(F.col("grain") == "store").select(
        F.col("grain_id").alias("_sid"), F.col("week_start").alias("_wk"), "avg_outsourced")
    h = history.select(F.col("store_id").cast("string").alias("_key"), "store_id", "week_start",
                       "weeks_under_target")
    j = h.join(avg, (F.col("_key") == F.col("_sid")) & (F.col("week_start") == F.col("_wk")), "left")
    j = j.select("store_id", "week_start", "weeks_under_target",
                 F.coalesce("avg_outsourced", F.lit(0)).cast("bigint").alias("avg_outsourced"))
    w = F.col("weeks_under_target")
    status = F.when(w == 0, "0").when(w <= 3, "1-3").when(w <= 6, "4-6").otherwise("7+")
    a = F.col("avg_outsourced")
    risk = (F.when((w >= HIGH_RISK_WEEKS) | (a >= high_volume), "high")
            .when(a >= medium_volume, "medium").otherwise("low"))
    return j.withColumns({"status": status, "risk": risk})


def zone_risk(risk: DataFrame, averages: DataFrame, store_zone: DataFrame,
              high_volume: int = HIGH_VOLUME) -> DataFrame:
    r = risk.join(store_zone.select("store_id", "zone"), "store_id")
    avg = averages.filter(F.col("grain") == "zone").select(F.col("grain_id").alias("zone"), "week_start",
                                                          F.col("avg_outsourced").alias("_zavg"))
    per_zone = r.groupBy("zone", "week_start").agg(
        F.max(flag(F.col("risk") == "high")).alias("_high"), F.max(flag(F.col("risk") == "medium")).alias("_med"))
    per_zone = per_zone.join(avg, ["zone", "week_start"], "left")
    za = F.coalesce("_zavg", F.lit(0))
    value = (F.when(F.col("_high") == 1, "high")
             .when(F.col("_med") == 1, F.when(za >= high_volume, "medium-high").otherwise("medium-low"))
             .otherwise("low"))
    per_zone = per_zone.select("zone", "week_start", value.alias("zone_risk"))
    return r.join(per_zone, ["zone", "week_start"]).select(
        "store_id", "week_start", "zone", F.col("risk").alias("store_risk"), "zone_risk")


def store_tenure(rows: DataFrame, slot: DataFrame) -> DataFrame:
    r = join_on_row_key(rows.select(*ROW_KEY, "store_id"), slot.select(*ROW_KEY, "service_date"))
    weeks = r.select("store_id", week_start(F.col("service_date")).alias("week_start")).distinct()
    weeks = weeks.filter(F.col("week_start").isNotNull())
    first = Window.partitionBy("store_id")
    return weeks.select("store_id", "week_start",
                        (F.datediff("week_start", F.min("week_start").over(first)) / 7 + 1).cast("int")
                        .alias("tenure_weeks"))


def store_week_report(facts: DataFrame) -> DataFrame:
    """Weekly store scorecard from the wide delivery fact.

    Volume, own-fleet share, punctuality, mean dwell and cost are over delivered rows (the cost includes what
    undelivered ones cost); defects and cancellations count all rows. Ratios over nothing are NULL.
    """
    delivered = F.col("delivered_ts").isNotNull()
    deliveries = F.count_if(delivered)
    judged = F.count_if(delivered & F.col("standard").isin("Y", "N"))
    cost = F.sum(F.col("base_pay") + F.col("bonus_pay") + F.col("incentive_pay"))
    causes = {"carrier_cancellations": "carrier", "no_courier_cancellations": "no_courier", "other_cancellations": "not_carrier"}
    return facts.groupBy("store_id", "fiscal_week").agg(
        deliveries.alias("deliveries"),
        F.try_divide(F.count_if(delivered & (F.col("own_fleet") == 1)), deliveries).alias("own_fleet_share"),
        F.try_divide(F.count_if(delivered & (F.col("standard") == "Y")), judged).alias("on_time_share"),
        F.count("defect_class").alias("defects"),
        *[F.count_if(F.col("cause") == cause).alias(name) for name, cause in causes.items()],
        F.avg(F.when(delivered, F.col("dwell_min"))).cast("double").alias("mean_dwell_min"),
        F.try_divide(cost, deliveries).alias("cost_per_delivery"))


def courier_retention(rows: DataFrame, slot: DataFrame) -> DataFrame:
    """Own-fleet couriers still delivering each week after their first delivery, by the week they began.

    One row per starting week and week from it to the latest one, also where nobody was active. The weeks are
    few, so the grid of all of them is made from two small tables.
    """
    own = rows.filter((F.col("own_fleet") == 1) & F.col("delivered_ts").isNotNull() & F.col("courier_id").isNotNull())
    dated = join_on_row_key(own.select(*ROW_KEY, "courier_id"), slot.select(*ROW_KEY, "service_date").filter("service_date IS NOT NULL"))
    weeks = dated.select("courier_id", week_start("service_date").alias("week")).distinct()
    first = weeks.groupBy("courier_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    number = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = first.select("cohort_week", F.explode("weeks").alias("week")).withColumn("week_no", number).groupBy("cohort_week", "week_no").agg(F.count("*").alias("active"))
    latest = F.max(F.date_add("cohort_week", F.col("week_no") * 7)).over(Window.partitionBy())
    cohorts = (active.withColumn("_latest", latest).filter("week_no = 0").select(
        "cohort_week", F.col("active").alias("couriers"),
        F.explode(F.sequence(F.lit(0), (F.datediff("_latest", "cohort_week") / 7).cast("int"))).alias("week_no")))
    return cohorts.join(active, ["cohort_week", "week_no"], "left").select(
        "cohort_week", "week_no", "couriers", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("couriers")).alias("retention"))

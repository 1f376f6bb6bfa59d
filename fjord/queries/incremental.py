"""Stored delivery tables: the wide fact, its incremental range replace, backups and extracts.

Tables live under the store folder (`fjord.session.store_root`). The first run of
a range-replaced table stores the full history; later runs replace only the days of a
trailing window. Such tables can be read while a run replaces their days, also by
other processes (`fjord.sources.versions`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.functions.time import week_start
from fjord.plans.delivery import attributes as attr
from fjord.plans.delivery import cancellations as canc
from fjord.plans.delivery import courier_time as ct
from fjord.plans.delivery import dimensions as dim
from fjord.plans.delivery import events as ev
from fjord.plans.delivery import extracts as ext
from fjord.plans.delivery import pay
from fjord.plans.delivery import scorecards as sc
from fjord.plans.delivery import service as svc
from fjord.plans.delivery import service_rules as rules
from fjord.plans.delivery.dimensions import join_on_row_key
from fjord.plans.delivery.events import ROW_KEY
from fjord.queries.delivery import AS_OF, DeliveryData
from fjord.session import configure, store_root
from fjord.sources import sinks
from fjord.sources.versions import create_days, read_days, versions, write_days, write_own_days

DAY = "service_date"
REPLACE_DAYS = 18
NPS_REPLACE_DAYS = 7
EXTRACT_DAYS = 14
EXTRACT_WEEKS = 3
RETURN_WEEKS = 12

SLOT_FACT_COLUMNS = ["order_id", "trip_id", "shipment_id", "service_ts", "service_date", "service_hour",
                     "released_late", "converted_to_pickup"]


def _paths(spark: SparkSession, root: str) -> dict[str, str]:
    base = f"{store_root(spark, root)}/delivery"
    names = ["extract_days", "extract_weeks", "extract_returns", "courier_segments", "store_risk",
             "zone_risk", "fact_snapshot", "dashboard_days", "dashboard_weeks", "dashboard_returns"]
    by_day = ["fact", "fact_backup", "nps_rollup", "wide_fact", "order_lines"]
    return {n: f"{base}/{n}" for n in names} | {n: f"{base}/days/{n}" for n in by_day}


def slot_fact(d: DeliveryData) -> DataFrame:
    """The stored delivery fact: one row per delivery row with its service slot."""
    return d.slot.select(*SLOT_FACT_COLUMNS)


def _ensure_fact(spark: SparkSession, root: str, as_of: _dt.date, data: DeliveryData | None = None) -> str:
    """Store the full-history fact if the table does not exist yet; return its path."""
    path = _paths(spark, root)["fact"]
    if not versions(spark, path):
        create_days(slot_fact(data or DeliveryData(spark, root, as_of=as_of)), path, DAY)
    return path


def delivery_fact_range_replace(spark: SparkSession, root: str, as_of: _dt.date = AS_OF,
                                replace_days: int = REPLACE_DAYS,
                                lookback_days: int = ev.LOOKBACK_DAYS) -> DataFrame:
    """Recompute the last 18 service days from 20 days of events and replace those days."""
    configure(spark)
    path = _ensure_fact(spark, root, as_of)
    recent = slot_fact(DeliveryData(spark, root, as_of=as_of, full=False, lookback_days=lookback_days))
    lo = as_of - _dt.timedelta(days=replace_days)
    write_days(recent, path, DAY, lo, as_of)
    stored = read_days(spark, path, DAY, recent.schema).filter(F.col(DAY).between(lo, as_of))
    return stored.select(*ROW_KEY, DAY, "service_hour")


def daily_fact_backup(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, data: DeliveryData | None = None) -> DataFrame:
    """Copy the newest service day of the stored fact into the backup, replacing that day.

    data, here and below: the run's data over the whole event log, materialized, if the caller has it.
    """
    configure(spark)
    backup = _paths(spark, root)["fact_backup"]
    fact = read_days(spark, _ensure_fact(spark, root, as_of, data), DAY)
    newest = fact.agg(F.max(DAY)).first()[0]
    write_days(fact, backup, DAY, newest, newest)
    stored = read_days(spark, backup, DAY, fact.schema).filter(F.col(DAY) == newest)
    return stored.select(*ROW_KEY, DAY, "service_hour")


def extract_flags(slot: DataFrame, rows: DataFrame) -> DataFrame:
    """Membership of each delivery row in the trailing day, week and returns extracts."""
    j = join_on_row_key(slot.select(*ROW_KEY, "service_date"), rows.select(*ROW_KEY, "returned_ts"))
    j = j.withColumn("week_start", week_start(F.col("service_date")))
    bounds = j.agg(F.max("service_date").alias("_d"), F.max("week_start").alias("_w"))
    j = j.crossJoin(F.broadcast(bounds))
    flags = j.select(
        *ROW_KEY, "service_date",
        F.coalesce(F.col("service_date") > F.date_sub("_d", EXTRACT_DAYS), F.lit(False)).alias("in_days"),
        F.coalesce(F.col("week_start") > F.date_sub("_w", 7 * EXTRACT_WEEKS), F.lit(False)).alias("in_weeks"),
        F.coalesce(F.col("returned_ts").isNotNull() & (F.col("week_start") > F.date_sub("_w", 7 * RETURN_WEEKS)),
                   F.lit(False)).alias("in_returns"))
    return flags.filter(F.col("in_days") | F.col("in_weeks") | F.col("in_returns"))


def reporting_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 14-day, 3-week and 12-week-returns extracts, each written as its own table."""
    d = DeliveryData(spark, root)
    paths = _paths(spark, root)
    sinks.ensure_checkpoint_dir(spark)
    flags = extract_flags(d.slot, d.rows).checkpoint(eager=True)
    for name, col in (("extract_days", "in_days"), ("extract_weeks", "in_weeks"),
                      ("extract_returns", "in_returns")):
        sinks.publish_table(spark, flags.filter(F.col(col)).select(*ROW_KEY, "service_date"), name,
                            paths[name], "extract", f"Delivery rows of the {name.split('_')[1]} extract")
    return flags


def fill_missing_pick_times(spark: SparkSession, root: str) -> DataFrame:
    """Fill NULL pick times of the stored order lines from the shipment's other snapshots.

    Lines that are not stored yet are added first. Only days on which a line is new or a NULL
    can be filled are written again; cells with a value never change. Returns the pick times
    of the lines in `order_lines`.
    """
    lines = DeliveryData(spark, root).lines
    return update_order_lines(lines, _paths(spark, root)["order_lines"])


# Where lines without a time of their own are stored.
NO_DAY = _dt.date(1970, 1, 1)


def update_order_lines(lines: DataFrame, path: str) -> DataFrame:
    """Bring the order lines stored at `path` up to date with `lines`."""
    spark = lines.sparkSession
    day = "record_day"
    stored = read_days(spark, path, day).drop(day) if versions(spark, path) else None
    merged = dim.merge_order_lines(lines, stored).withColumn(day, F.coalesce(F.to_date("record_ts"), F.lit(NO_DAY)))
    days = [r[day] for r in merged.filter("changed").select(day).distinct().collect()]
    if days:
        write_own_days(merged.filter(F.col(day).isin(days)).drop("given", "changed"), path, day)
    return merged.filter("given").select("shipment_id", "line_no", "record_ts", *dim.PICK_COLUMNS)


def nps_rollup(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, data: DeliveryData | None = None) -> DataFrame:
    """Net-promoter counts; the stored roll-up is replaced for the last 7 service days."""
    d = data or DeliveryData(spark, root, as_of=as_of)
    roll = attr.nps_rollup(d.table("survey_answers"), d.rows, d.slot, d.headers)
    path = _paths(spark, root)["nps_rollup"]
    if versions(spark, path):
        write_days(roll, path, DAY, as_of - _dt.timedelta(days=NPS_REPLACE_DAYS), as_of)
    else:
        create_days(roll, path, DAY)
    return roll


HEADER_FACTS = ["fulfilment", "slot_start", "slot_end", "promise_date", "fulfilment_type"]


def _shared_features(d: DeliveryData) -> DataFrame:
    """What delivery rows share with others of their trip, order or shipment, by row key.

    Only the keys travel through these joins, not the wide rows.
    """
    ship = (d.ship_status.select("shipment_id", F.col("status").alias("shipment_status"))
            .join(d.picks.select("shipment_id", "on_time_pick"), "shipment_id", "full")
            .join(attr.basket_metrics(d.lines), "shipment_id", "full")
            .join(attr.delivery_csat(d.table("survey_answers")), "shipment_id", "left")
            .join(canc.reconcile_status(d.ship_status, d.rows).select("shipment_id", "final_status"),
                  "shipment_id", "left"))
    keys = d.rows.select(*ROW_KEY)
    shared = keys.join(ship, "shipment_id", "left")
    shared = shared.join(attr.order_flags(d.lines, d.rows), "order_id", "left")
    shared = shared.join(ev.offer_funnel(d.events_any), ["order_id", "trip_id"], "left")
    return shared.join(attr.trip_batching(d.rows, d.headers), "trip_id", "left")


def wide_fact(d: DeliveryData) -> DataFrame:
    """The wide delivery fact: one row per delivery row with every feature table attached.

    Every feature table is unique on its join key, so each left join keeps the row
    count. Row-level features are joined on the row key; shipment, order and trip
    features on those keys. `d` is materialized. in_service_period tells whether the own fleet served the
    store at that time.
    """
    fact = dim.join_slot(d.rows, slot_fact(d), SLOT_FACT_COLUMNS[3:], "left")
    fact = dim.join_headers(fact, d.headers, HEADER_FACTS)
    fact = svc.on_time_arrival(fact, d.headers, d.picks, d.zones, fact.columns)
    fact = svc.late_assignment(fact, d.headers, d.picks, fact.columns)
    fact = svc.stage_durations(fact, fact.columns)
    fact = svc.courier_to_store_distance(fact, d.stores, fact.columns)
    fact = rules.service_levels(fact, d.headers, d.zones, d.deadlines, fact.columns).withColumnRenamed("on_time_standard", "standard")
    known = [*ev.MILESTONE_COLUMNS, "courier_id", "carrier", "own_fleet", *SLOT_FACT_COLUMNS[3:]]
    computed = fact.columns[fact.columns.index("on_time_arrival"):]
    fact = fact.select(*known, *computed, *[f"h_{c}" for c in HEADER_FACTS])
    reasons = d.events_any.filter(F.col("reason").isNotNull()).select("event_id", *ROW_KEY, "reason").distinct()
    per_row = [
        canc.rolled_orders(d.rows, d.headers).select(*ROW_KEY, "attempt_no", "rolled", "roll_count"),
        canc.dominant_cancel_reason(d.rows, reasons),
        rules.cancellation_root_cause(d.rows, d.headers, d.ship_status),
        rules.cancellation_taxonomy(d.rows, d.ship_status, d.reasons).select(*ROW_KEY, "subcategory", "cause"),
        ct.spread_daily_time(d.rows).select(*ROW_KEY, F.col("busy_share").alias("courier_min")),
        pay.order_pay(d.rows, d.components, pay.allocate_trip_pay(d.payments, d.rows, d.components),
                      pay.weekly_incentives(d.payments, d.rows, d.slot),
                      pay.trip_incentives(d.payments, d.rows, d.slot), d.slot).drop("courier_id"),
        pay.allocate_tips(d.payments, d.rows).drop("courier_id"),
        _shared_features(d),
    ]
    for table in per_row:
        fact = join_on_row_key(fact, table, "left")
    weeks = dim.fiscal_weeks(d.table("calendar")).select(F.col("cal_date").alias(DAY), "fiscal_week")
    fact = fact.join(weeks, DAY, "left")
    fact = fact.join(dim.store_service_periods(d.slot, d.rows, d.stores), "store_id", "left")
    served = F.col(DAY).between(F.col("first_service_date"), F.coalesce("last_service_date", F.lit(_dt.date.max)))
    return fact.withColumn("in_service_period", F.coalesce(served, F.lit(False))).drop(
        "first_service_date", "last_service_date")


def delivery_facts(spark: SparkSession, root: str) -> DataFrame:
    """The wide delivery fact over the whole event log."""
    return wide_fact(DeliveryData(spark, root).materialize())


def store_week_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly store scorecard: volume, punctuality, defects, cancellations, dwell and cost per delivery."""
    return sc.store_week_report(delivery_facts(spark, root))


REFRESHED_COLUMNS = [*ROW_KEY, DAY, "courier_id", "at_store_ts", "dispatched_ts", "delivered_ts", "cancelled_ts", "standard",
                     "final_status", "cause", "defect_class", "base_pay", "bonus_pay", "incentive_pay"]


def refresh_delivery_facts(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, data: DeliveryData | None = None) -> DataFrame:
    """Keep the stored wide fact: replace its last 18 service days, leave older ones as they were.

    The first run stores the facts as they were known at the start of `as_of`, from the events that had
    arrived by then. Returns the whole stored table.
    """
    path = _paths(configure(spark), root)["wide_fact"]
    data = data or DeliveryData(spark, root, as_of).materialize()
    if not versions(spark, path):
        create_days(wide_fact(DeliveryData(spark, root, as_of, ingested_before=as_of).materialize(data)), path, DAY)
    facts = wide_fact(data)
    write_days(facts, path, DAY, as_of - _dt.timedelta(days=REPLACE_DAYS), as_of)
    return read_days(spark, path, DAY, facts.schema).select(REFRESHED_COLUMNS)


def dashboard_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Trailing extracts with measures from the stored wide fact, each published as its own table.

    Only the days that an extract covers are read. Returns the rows of all extracts, each once.
    """
    path = _paths(configure(spark), root)["wide_fact"]
    if not versions(spark, path):
        refresh_delivery_facts(spark, root)
    return publish_dashboards(read_days(spark, path, DAY), DeliveryData(spark, root).stores, _paths(spark, root))


def publish_dashboards(facts: DataFrame, stores: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Publish the extracts of `facts` as tables dashboard_days, dashboard_weeks and dashboard_returns."""
    spark = facts.sparkSession
    sinks.ensure_checkpoint_dir(spark)
    newest = facts.agg(F.max(DAY)).first()[0] or _dt.date.min + _dt.timedelta(weeks=ext.RETURN_WEEKS + 1)
    rows = ext.trailing_extracts(facts, stores, newest).checkpoint()
    flags = ["in_days", "in_weeks", "in_returns"]
    for flag in flags:
        name = flag.replace("in_", "dashboard_")
        sinks.publish_table(spark, rows.filter(flag).drop(*flags), name, paths[name], "extract",
                            f"Delivery rows with measures, {name.split('_')[1]} extract")
    return rows


def delivery_evening_refresh(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The evening run: backup, fact range replace, published snapshot, roll-up, extracts and scorecards.

    Returns one row per table written, with its stored row count.
    """
    configure(spark)
    paths = _paths(spark, root)
    report = []
    d = DeliveryData(spark, root, as_of=as_of).materialize()
    backup = daily_fact_backup(spark, root, as_of, d)
    report.append(("fact_backup", backup.count()))
    replaced = delivery_fact_range_replace(spark, root, as_of)
    report.append(("delivery_fact", read_days(spark, paths["fact"], DAY).count()))
    report.append(("delivery_fact_replaced_days", replaced.count()))
    report.append(("delivery_fact_snapshot", sinks.snapshot_table(
        spark, read_days(spark, paths["fact"], DAY), paths["fact_snapshot"], "delivery_fact_snapshot",
        "Published copy of the delivery fact after the refresh", ["service_date"])))
    nps_rollup(spark, root, as_of, d)
    report.append(("nps_rollup", read_days(spark, paths["nps_rollup"], DAY).count()))
    report.append(("wide_fact", refresh_delivery_facts(spark, root, as_of, d).count()))
    dashboard_extracts(spark, root)
    for name in ("dashboard_days", "dashboard_weeks", "dashboard_returns"):
        report.append((name, sinks.published(spark, paths[name]).count()))
    tables = {
        "courier_segments": sc.courier_segments(d.roster, d.rolling),
        "store_risk": d.risk,
        "zone_risk": sc.zone_risk(d.risk, d.averages, d.store_zone),
    }
    for name, df in tables.items():
        report.append((name, sinks.publish_table(spark, df, name, paths[name], "scorecard",
                                                 f"Weekly {name.replace('_', ' ')}")))
    return spark.createDataFrame(report, "table_name string, rows bigint")


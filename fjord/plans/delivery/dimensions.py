"""Delivery dimensions: stores and their zones, order headers, shipments, service slot.

Store-level tables are bounded by the number of stores; Spark broadcasts them on
its own (planner or AQE size check) when they are small enough, with a shuffle
join otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.functions.rules import classify, map_codes
from fjord.functions.time import to_local
from fjord.operators.aggregates import mode_per_group, modes_per_group
from fjord.plans.delivery.events import ROW_KEY

DEFAULT_TIME_ZONE = "America/Los_Angeles"

# Observed zone abbreviations and the IANA zone each stands for.
ZONE_BY_ABBREVIATION = {
    "ET": "America/New_York", "EST": "America/New_York", "EDT": "America/New_York",
    "CT": "America/Chicago", "CST": "America/Chicago", "CDT": "America/Chicago",
    "MT": "America/Denver", "MDT": "America/Denver",
    "MST": "America/Phoenix",
    "PT": "America/Los_Angeles", "PST": "America/Los_Angeles", "PDT": "America/Los_Angeles",
}

TEST_ZONE_MARK = "TEST"


def current_stores(stores: DataFrame) -> DataFrame:
    """The newest is_current record of each store."""
    cur = stores.filter(F.col("is_current"))
    newest = cur.groupBy("store_id").agg(F.max(F.struct(
        "updated_at", "zone", "metro", "time_zone", "launch_date", "lat", "lon", "store_name")).alias("_r"))
    return newest.select("store_id", "_r.zone", "_r.metro", "_r.time_zone", "_r.launch_date", "_r.lat",
                         "_r.lon", "_r.store_name")


def store_time_zones(stores: DataFrame, events: DataFrame) -> DataFrame:
    """Zone of each store in `stores` or `events`: its record, else most observed, else default."""
    cur = current_stores(stores).select("store_id", F.col("time_zone").alias("_store_tz"))
    observed = mode_per_group(events, ["store_id"], "tz_abbrev", "_abbrev")
    ids = stores.select("store_id").unionByName(events.select("store_id")).distinct()
    out = ids.join(cur, "store_id", "left").join(observed, "store_id", "left")
    mapped = map_codes(F.col("_abbrev"), ZONE_BY_ABBREVIATION, DEFAULT_TIME_ZONE)
    return out.select(
        "store_id",
        F.coalesce("_store_tz", F.when(F.col("_abbrev").isNotNull(), mapped), F.lit(DEFAULT_TIME_ZONE))
        .alias("time_zone"),
        F.when(F.col("_store_tz").isNotNull(), "store").when(F.col("_abbrev").isNotNull(), "observed")
        .otherwise("default").alias("source"))


def store_zone_check(stores: DataFrame, events: DataFrame) -> DataFrame:
    """Each store's recorded time zone beside the one that most of its events report.

    A wrong zone moves deliveries to other hours and days. A store has a row for each zone
    that is reported most often; agrees is NULL where the record has no zone or the
    abbreviation is unknown.
    """
    observed = modes_per_group(events, ["store_id"], "tz_abbrev", "events")
    recorded = current_stores(stores).select("store_id", F.col("time_zone").alias("recorded_zone"))
    zone = map_codes(F.col("tz_abbrev"), ZONE_BY_ABBREVIATION)
    return observed.join(recorded, "store_id", "left").select(
        "store_id", "recorded_zone", "tz_abbrev", zone.alias("observed_zone"), "events",
        (F.col("recorded_zone") == zone).alias("agrees"))


def zoned_stores(stores: DataFrame) -> DataFrame:
    """Current store records outside test zones."""
    cur = current_stores(stores)
    return cur.filter(~F.upper("zone").contains(TEST_ZONE_MARK))


def store_zones(stores: DataFrame, events: DataFrame) -> DataFrame:
    """Served stores (with events) with their current, non-test zone."""
    served = events.select("store_id").distinct()
    return zoned_stores(stores).join(served, "store_id", "left_semi").select(
        "store_id", "zone", "metro", "launch_date")


def shipment_lines(lines: DataFrame) -> DataFrame:
    """One order line for each (order, shipment) that stands for all of its lines.

    `order_headers`, `shipment_status` and `on_time_pick` return the same from these as from all lines, so a
    job that needs several of them reads the lines once.
    """
    latest = ["store_id", "channel", "client_id", "slot_start", "slot_end", "promise_date", "pick_end", "pick_due"]
    newest = {c: F.max(F.struct("record_ts", c)).alias(f"_{c}") for c in ("shipment_status", "cancel_reason")}
    grouped = lines.groupBy("order_id", "shipment_id").agg(
        *[F.max(c).alias(c) for c in latest], *[F.min(c).alias(c) for c in ("placed_ts", "pick_start")],
        F.max(F.lower(F.trim("fulfilment"))).alias("fulfilment"), *newest.values())
    return grouped.select("*", "_shipment_status.*", F.col("_cancel_reason.cancel_reason").alias("cancel_reason")).drop(
        *[f"_{c}" for c in newest])


def order_headers(lines: DataFrame, events: DataFrame) -> DataFrame:
    """One header per (order, shipment); release time is the order's earliest CREATED event."""
    heads = lines.groupBy("order_id", "shipment_id").agg(
        F.max("store_id").alias("store_id"), F.max("channel").alias("channel"),
        F.max("client_id").alias("client_id"), F.max(F.lower(F.trim("fulfilment"))).alias("fulfilment"),
        F.min("placed_ts").alias("placed_ts"), F.max("slot_start").alias("slot_start"),
        F.max("slot_end").alias("slot_end"), F.max("promise_date").alias("promise_date"))
    release = (events.filter(F.col("status") == "CREATED").groupBy("order_id")
               .agg(F.min("ts").alias("release_ts")))
    return heads.join(release, "order_id", "left").select(
        "order_id", "shipment_id", "store_id", "channel", "client_id", "fulfilment", "placed_ts",
        "slot_start", "slot_end", "promise_date", "release_ts")


def shipment_status(lines: DataFrame) -> DataFrame:
    """Newest snapshot status of each shipment, its cancel reason, the latest pick deadline."""
    agg = lines.groupBy("shipment_id").agg(
        F.max(F.struct("record_ts", "shipment_status", "order_id")).alias("_newest"),
        F.max(F.struct("record_ts", "cancel_reason")).alias("_reason"),
        F.max("pick_due").alias("pick_due"))
    text = F.lower(F.col("_newest.shipment_status"))
    status = classify([(text.contains("cancel"), "cancelled"), (text.contains("ship"), "shipped"),
                       (text.contains("creat"), "created")])
    return agg.select("shipment_id", F.col("_newest.order_id").alias("order_id"),
                      F.col("_newest.record_ts").alias("record_ts"), status.alias("status"),
                      F.col("_reason.cancel_reason").alias("cancel_reason"), "pick_due")


def on_time_pick(lines: DataFrame) -> DataFrame:
    """Picking finished by its deadline, to the minute; NULL while unfinished."""
    agg = lines.groupBy("shipment_id").agg(F.max("pick_end").alias("pick_end"),
                                           F.max("pick_due").alias("pick_due"),
                                           F.min("pick_start").alias("pick_start"))
    late = F.date_trunc("minute", "pick_end") > F.date_trunc("minute", "pick_due")
    flag = F.when(F.col("pick_end").isNull(), F.lit(None)).when(late, 0).otherwise(1)
    return agg.withColumn("on_time_pick", flag.cast("int"))


PICK_COLUMNS = ("pick_start", "pick_end", "pick_due")


# In the stored order lines: the pick times as they arrived, a struct.
ARRIVED = "arrived"


def merge_order_lines(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each distinct order line of both tables, its NULL pick times filled from the shipment's latest ones.

    lines: order lines as they arrive. stored: an earlier result; its pick times stay as they are,
    unless NULL. Adds `arrived` (the pick times before they were filled), `given` (the line is
    among `lines`) and `changed` (the line is not stored yet, or a NULL was filled just now).

    Lines are told apart by all their columns, NULL equal to NULL. The latest times are partial
    aggregates joined back, so a shipment with very many lines is split across tasks.
    """
    columns = lines.columns
    kept = [f"_stored_{c}" for c in PICK_COLUMNS]
    rows = lines.withColumns({k: F.lit(None).cast(lines.schema[c].dataType) for k, c in zip(kept, PICK_COLUMNS)})
    rows = rows.withColumns({"given": F.lit(True), "_known": F.lit(False)})
    if stored is not None:
        before = stored.withColumns(dict(zip(kept, map(F.col, PICK_COLUMNS))) | {"given": F.lit(False), "_known": F.lit(True)})
        before = before.withColumns({c: F.col(ARRIVED)[c] for c in PICK_COLUMNS})
        rows = rows.unionByName(before.select(rows.columns))
    distinct = rows.groupBy(columns).agg(*[F.max(c).alias(c) for c in [*kept, "given", "_known"]])
    latest = distinct.groupBy(F.col("shipment_id").alias("_ship")).agg(
        *[F.max(c).alias(f"_max_{c}") for c in PICK_COLUMNS])
    joined = distinct.join(latest, distinct["shipment_id"].eqNullSafe(latest["_ship"]), "left")
    changed = ~F.col("_known")
    for c, k in zip(PICK_COLUMNS, kept):
        changed = changed | (F.col(k).isNull() & F.col(f"_max_{c}").isNotNull())
    filled = {c: F.coalesce(k, c, f"_max_{c}") for c, k in zip(PICK_COLUMNS, kept)}
    return (joined.withColumns({ARRIVED: F.struct(*PICK_COLUMNS), "changed": changed}).withColumns(filled)
            .select(*columns, ARRIVED, "given", "changed"))


def with_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach each row's store time zone (default zone for unknown stores), unless it has one."""
    if "time_zone" in df.columns:
        return df
    z = zones.select("store_id", F.col("time_zone").alias("_tz"))
    return df.join(z, "store_id", "left").withColumn(
        "time_zone", F.coalesce("_tz", F.lit(DEFAULT_TIME_ZONE))).drop("_tz")


def join_headers(rows: DataFrame, headers: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join delivery rows to header columns on (order_id, shipment_id), NULL matching NULL.

    Column c comes as h_c. Those that the rows have already are not joined again.
    """
    cols = [c for c in cols if f"h_{c}" not in rows.columns]
    if not cols:
        return rows
    h = headers.select(F.col("order_id").alias("_h_order"), F.col("shipment_id").alias("_h_ship"),
                       *[F.col(c).alias(f"h_{c}") for c in cols])
    cond = (rows["order_id"] == h["_h_order"]) & rows["shipment_id"].eqNullSafe(h["_h_ship"])
    return rows.join(h, cond, "left").drop("_h_order", "_h_ship")


def join_shipments(rows: DataFrame, shipments: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join delivery rows to columns of their shipment; c comes as s_c, unless the rows have it already."""
    cols = [c for c in cols if f"s_{c}" not in rows.columns]
    if not cols:
        return rows
    s = shipments.select(F.col("shipment_id").alias("_s_ship"), *[F.col(c).alias(f"s_{c}") for c in cols])
    return rows.join(s, rows["shipment_id"] == s["_s_ship"], "left").drop("_s_ship")


def join_slot(rows: DataFrame, slot: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join delivery rows to columns of their service slot, unless the rows have them already."""
    cols = [c for c in cols if c not in rows.columns]
    return join_on_row_key(rows, slot.select(*ROW_KEY, *cols), how) if cols else rows


def with_order_facts(rows: DataFrame, headers: DataFrame, ship_status: DataFrame, picks: DataFrame,
                     zones: DataFrame) -> DataFrame:
    """Delivery rows with what the order system knows of them (h_ and s_ columns), time zone and service slot.

    Functions that take delivery rows and these tables find the columns in the rows and join nothing,
    so a job that stores this table once joins each delivery row to its order once. `headers` have
    their fulfilment_type.
    """
    known = join_headers(rows, headers, ["fulfilment", "fulfilment_type", "slot_start", "slot_end", "promise_date", "release_ts"])
    shipments = ship_status.select("shipment_id", "status", "cancel_reason").join(
        picks.select("shipment_id", "pick_start", "pick_end"), "shipment_id", "full")
    known = with_zone(join_shipments(known, shipments, shipments.columns[1:]), zones)
    return service_slot(known, headers, zones, ship_status, known.columns)


def service_slot(rows: DataFrame, headers: DataFrame, zones: DataFrame, ship_status: DataFrame,
                 keep: list[str] = ROW_KEY) -> DataFrame:
    """Service instant, local date and hour; released-late and converted-to-pickup flags, beside the columns `keep`."""
    r = join_headers(rows, headers, ["slot_start", "release_ts"])
    r = with_zone(r, zones)
    r = join_shipments(r, ship_status, ["status"])
    service_ts = F.coalesce("h_slot_start", "requested_ts", "first_offer_ts", "accepted_ts", "at_store_ts",
                            "dispatched_ts", "delivered_ts", "cancelled_ts", "order_created_ts")
    r = r.withColumn("service_ts", service_ts)
    local = to_local(F.col("service_ts"), F.col("time_zone"))
    release_local = to_local(F.col("h_release_ts"), F.col("time_zone"))
    return r.select(
        *keep, "service_ts", F.to_date(local).alias("service_date"), F.hour(local).alias("service_hour"),
        F.when(release_local.isNull(), F.lit(None)).when(F.hour(release_local) >= 16, 1).otherwise(0)
        .cast("int").alias("released_late"),
        F.when((F.col("s_status") == "shipped") & F.col("at_store_ts").isNull(), 1).otherwise(0)
        .alias("converted_to_pickup"))


LOCAL_MILESTONES = ("requested", "accepted", "at_store", "handover", "dispatched", "delivered", "cancelled")


def localize_milestones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    r = with_zone(rows, zones)
    return r.select(*ROW_KEY, "time_zone",
                    *[to_local(F.col(f"{m}_ts"), F.col("time_zone")).alias(f"{m}_local")
                      for m in LOCAL_MILESTONES])


def store_service_periods(slot: DataFrame, rows: DataFrame, stores: DataFrame) -> DataFrame:
    """First and last own-fleet service date per zoned store; open period when never served."""
    dated = join_slot(rows.filter(F.col("own_fleet") == 1), slot, ["service_date"])
    served = dated.groupBy("store_id").agg(F.min("service_date").alias("_first"),
                                           F.max("service_date").alias("_last"))
    z = zoned_stores(stores).select("store_id", "launch_date")
    out = z.join(served, "store_id", "left")
    return out.select("store_id", F.coalesce("_first", "launch_date").alias("first_service_date"),
                      F.col("_last").alias("last_service_date"))


def join_on_row_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two per-delivery-row tables on the row key (NULL shipment matching NULL)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in ROW_KEY else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in ROW_KEY]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in ROW_KEY])


# A Sunday, from which weeks are counted.
WEEK_ZERO = _dt.date(1970, 1, 4)


def fiscal_weeks(calendar: DataFrame) -> DataFrame:
    """Fiscal week of each date of the company's calendar, each date once.

    calendar: cal_date, week_of_year and year_start. fiscal_week is the year in which the fiscal
    year began with the week's number in two digits; week_id counts weeks without a gap over the years.
    """
    week_id = F.floor(F.datediff("cal_date", F.lit(WEEK_ZERO)) / 7).cast("int")
    label = F.concat(F.year("year_start").cast("string"), F.lpad(F.col("week_of_year").cast("string"), 2, "0"))
    return calendar.dropDuplicates(["cal_date"]).select(
        "cal_date", label.alias("fiscal_week"), "week_of_year", week_id.alias("week_id"),
        F.col("year_start").alias("fiscal_year_start"))

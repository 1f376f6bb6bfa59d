"""Courier time: online sessions, supply, engagement spans, utilisation and work circuits.

Session-to-event and span-to-session matches are range joins done on hourly
buckets (see `fjord.operators.intervals`), never a per-courier Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjord.functions.rules import flag
from fjord.functions.time import minutes_between, time_bucket, to_local, utc_date, week_start
from fjord.operators.intervals import count_points_in_spans, join_points_in_spans, overlapping_pairs, valid_at
from fjord.operators.windows import exact_percentiles, lag_in_ranges, range_partitioned, running_sum_in_ranges
from fjord.plans.delivery.dimensions import DEFAULT_TIME_ZONE, join_on_row_key, with_zone
from fjord.plans.delivery.events import ROW_KEY
from fjord.sources.sinks import ensure_checkpoint_dir

# Local day bounds of counted online time.
DAY_START_HOUR = 5
DAY_END_HOUR = 22
MIN_SESSION_MINUTES = 5
MAX_BROADCASTS_IGNORED = 3
SPAN_CAP_MINUTES = 180
CIRCUIT_GAP_MINUTES = 180
OUTLIER_PERCENTILE = 0.995
# Overrun past a session end that still counts as online time.
MAX_OVERRUN_MINUTES = 90


def _on_the_hour(local):
    return local == F.date_trunc("hour", local)


def normalize_sessions(sessions: DataFrame, zones: DataFrame) -> DataFrame:
    """Online sessions in store time; starts no earlier than 05:00, ends rounded up, at most 22:00."""
    s = (sessions.filter((F.lower(F.trim("activity")) == "online") & F.col("store_id").isNotNull()
                         & F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
         .dropDuplicates())
    s = with_zone(s, zones)
    ls, le = to_local(F.col("start_ts"), F.col("time_zone")), to_local(F.col("end_ts"), F.col("time_zone"))
    s = s.withColumns({"_ls": ls, "_le": le})
    early = F.hour("_ls") < DAY_START_HOUR
    day_start = F.timestamp_add("HOUR", F.lit(DAY_START_HOUR), F.date_trunc("day", "_ls"))
    local_start = F.when(early, day_start).otherwise(F.col("_ls"))
    start_hour = F.when(early, DAY_START_HOUR).otherwise(F.hour("_ls"))
    raw_end_hour = F.hour("_le") + F.when(_on_the_hour(F.col("_le")), 0).otherwise(1)
    late = raw_end_hour > DAY_END_HOUR
    day_end = F.timestamp_add("HOUR", F.lit(DAY_END_HOUR), F.date_trunc("day", "_le"))
    return s.select("courier_id", "store_id", "start_ts", "end_ts",
                    local_start.cast("timestamp_ntz").alias("local_start"),
                    F.when(late, day_end).otherwise(F.col("_le")).cast("timestamp_ntz").alias("local_end"),
                    start_hour.cast("int").alias("start_hour"),
                    F.when(late, DAY_END_HOUR).otherwise(raw_end_hour).cast("int").alias("end_hour"))


def supplied_sessions(sessions: DataFrame, zones: DataFrame, store_zone: DataFrame) -> DataFrame:
    """Online sessions of zoned stores: zone, local start date, first hour and the hour after the last (unclamped)."""
    s = (sessions.filter((F.col("activity") == "online") & F.col("store_id").isNotNull()
                         & F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
         .dropDuplicates())
    s = with_zone(s, zones).join(store_zone.select("store_id", "zone"), "store_id")
    ls, le = to_local(F.col("start_ts"), F.col("time_zone")), to_local(F.col("end_ts"), F.col("time_zone"))
    s = s.withColumns({"_ls": ls, "_le": le})
    end_hour = F.when(F.to_date("_le") > F.to_date("_ls"), 24).otherwise(
        F.hour("_le") + F.when(_on_the_hour(F.col("_le")), 0).otherwise(1))
    return s.select("zone", "courier_id", "start_ts", "end_ts", F.to_date("_ls").alias("local_date"),
                    F.hour("_ls").alias("start_hour"), end_hour.alias("end_hour")).filter("start_hour < end_hour")


def courier_supply(sessions: DataFrame, zones: DataFrame, store_zone: DataFrame) -> DataFrame:
    """Distinct couriers online per zone, local date and hour."""
    hours = F.explode(F.sequence("start_hour", F.col("end_hour") - 1))
    covered = supplied_sessions(sessions, zones, store_zone).select("zone", "local_date", "courier_id", hours.alias("hour"))
    return covered.groupBy("zone", "local_date", "hour").agg(F.count_distinct("courier_id").alias("couriers"))


# Sessions up to this length do not count as a day's or a week's supply.
SHORT_SESSION_MINUTES = 15


def courier_supply_periods(sessions: DataFrame, zones: DataFrame, store_zone: DataFrame) -> DataFrame:
    """Distinct couriers online per zone and local day, and per zone and week from Sunday.

    Both grains come from one pass with grouping sets; a courier on several days of a week counts once in it.
    """
    s = supplied_sessions(sessions, zones, store_zone).filter(minutes_between("start_ts", "end_ts") > SHORT_SESSION_MINUTES)
    s = s.select("zone", "courier_id", F.col("local_date").alias("day"), week_start("local_date").alias("week")).distinct()
    zone, day, week = F.col("zone"), F.col("day"), F.col("week")
    counted = s.groupingSets([[zone, day], [zone, week]], zone, day, week).agg(
        F.grouping("day").alias("_weekly"), F.count_distinct("courier_id").alias("couriers"))
    weekly = F.col("_weekly") == 1
    return counted.select(F.when(weekly, "week").otherwise("day").alias("grain"), "zone",
                          F.when(weekly, week).otherwise(day).alias("period_start"), "couriers")


OFFER_COUNTS = {"direct_offers": "OFFER_DIRECT", "broadcasts": "OFFER_BROADCAST", "accepted": "OFFER_ACCEPTED"}


def eligible_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Online sessions of 5+ minutes with their offer counts, minus those that ignored offers."""
    s = (sessions.filter((F.col("activity") == "online") & F.col("end_ts").isNotNull()
                         & (minutes_between("start_ts", "end_ts") >= MIN_SESSION_MINUTES))
         .select("courier_id", "start_ts", "end_ts").distinct())
    offers = (events.filter(F.col("status").isin(*OFFER_COUNTS.values()) & F.col("courier_id").isNotNull())
              .select("courier_id", "status", F.col("ts")))
    measures = {n: F.count_if(F.col("status") == st) for n, st in OFFER_COUNTS.items()}
    counted = count_points_in_spans(s, offers, ["courier_id"], "start_ts", "end_ts", "ts", measures)
    ignored = (((F.col("direct_offers") > 0) & (F.col("accepted") == 0))
               | ((F.col("direct_offers") == 0) & (F.col("broadcasts") > MAX_BROADCASTS_IGNORED)
                  & (F.col("accepted") == 0)))
    return counted.filter(~ignored).select("courier_id", "start_ts", "end_ts", "direct_offers", "broadcasts",
                                           "accepted")


# Steps of the time of day, in minutes.
TIME_STEPS = (15, 30, 60)


def market_offer_load(eligible: DataFrame, history: DataFrame, stores: DataFrame) -> DataFrame:
    """Sessions, offers and acceptances by market and local time of day in steps of 15, 30 and 60 minutes.

    A session belongs to the market where its courier was enrolled on its UTC date; sessions without one are
    left out. The longer steps are summed from the shortest one's few rows.
    """
    enrolled = history.filter(F.col("market").isNotNull())
    dated = eligible.withColumn("_day", utc_date("start_ts"))
    placed = valid_at(dated, enrolled, ["courier_id"], "_day", "valid_from", "valid_to", ["market"]).filter("market IS NOT NULL")
    zones = stores.filter("is_current").groupBy(F.col("metro").alias("market")).agg(F.max("time_zone").alias("time_zone"))
    local = to_local(F.col("start_ts"), F.coalesce("time_zone", F.lit(DEFAULT_TIME_ZONE)))
    counts = [F.sum(c).alias(c) for c in ("sessions", *OFFER_COUNTS)]
    quarters = (placed.join(zones, "market", "left").withColumn("sessions", F.lit(1))
                .groupBy("market", time_bucket(local, TIME_STEPS[0]).alias("_time")).agg(*counts))
    steps = quarters.withColumn("step", F.explode(F.array(*[F.lit(n) for n in TIME_STEPS])))
    time = (F.col("_time") - F.col("_time") % 100 % F.col("step")).cast("int")
    return steps.groupBy("market", "step", time.alias("time_of_day")).agg(*counts)


SPAN_START_COLS = ("requested_ts", "accepted_ts", "at_store_ts", "handover_ts", "dispatched_ts")
SPAN_END_COLS = SPAN_START_COLS + ("at_destination_ts", "delivered_ts", "returned_ts", "cancelled_ts")


def engagement_spans(rows: DataFrame) -> DataFrame:
    """Per (trip, courier): engaged span capped at three hours, and the end of the pickup phase.

    `rows` are delivery rows with courier and `_last_event_ts` (from `delivery_rows`).
    """
    r = rows.filter(F.col("courier_id").isNotNull())
    trip_last = rows.groupBy("trip_id").agg(F.max("_last_event_ts").alias("_trip_last"))
    cp = F.col("channel") == "courier_picked"
    agg = r.groupBy("trip_id", "courier_id").agg(
        F.min(F.least(*SPAN_START_COLS)).alias("_start"),
        F.max(F.greatest(*SPAN_END_COLS)).alias("_end"),
        F.max(flag(cp)).alias("_has_cp"),
        F.min(F.when(cp, F.col("dispatched_ts"))).alias("_cp_dispatch"),
        F.max(F.greatest("handover_ts", "dispatched_ts")).alias("_handover"))
    agg = agg.filter(F.col("_start").isNotNull() & F.col("_end").isNotNull()).join(trip_last, "trip_id", "left")
    end = F.when(F.col("_end") == F.col("_start"), F.col("_trip_last")).otherwise(F.col("_end"))
    capped = F.timestamp_add("MINUTE", F.lit(SPAN_CAP_MINUTES), F.col("_start"))
    agg = agg.withColumn("_e", end).withColumn(
        "span_end", F.when(minutes_between("_start", "_e") > SPAN_CAP_MINUTES, capped).otherwise(F.col("_e")))
    pickup = F.when(F.col("_has_cp") == 1, F.coalesce("_cp_dispatch", "span_end")).otherwise(F.col("_handover"))
    return agg.select("trip_id", "courier_id", F.col("_start").alias("span_start"), "span_end",
                      pickup.alias("pickup_end"))




def courier_utilization(eligible: DataFrame, spans: DataFrame) -> DataFrame:
    """Work and online minutes per courier and UTC day from sessions stretched by matched trips.

    The per-session table is checkpointed once, because both the outlier limits and
    the daily sums read it. The 99.5th percentiles are exact rank-based percentiles
    (no task gathers all values), one row, attached with a broadcast cross join
    instead of an unpartitioned window.
    """
    sess = eligible.select("courier_id", F.col("start_ts").alias("s_start"), F.col("end_ts").alias("s_end"))
    pts = spans.select("courier_id", "trip_id", "span_start", "span_end", "pickup_end")
    matched = join_points_in_spans(sess, pts, ["courier_id"], "s_start", "s_end", "span_start")
    first = matched.groupBy("courier_id", "trip_id").agg(F.min(F.struct("s_start", "s_end")).alias("_s"),
                                                         F.first("span_start").alias("span_start"),
                                                         F.first("span_end").alias("span_end"),
                                                         F.first("pickup_end").alias("pickup_end"))
    per_session = first.groupBy("courier_id", F.col("_s.s_start").alias("s_start"),
                                F.col("_s.s_end").alias("s_end")).agg(
        F.max("span_end").alias("_ext"),
        F.sum(minutes_between("span_start", "span_end")).alias("work_min"),
        F.sum(minutes_between("span_start", "pickup_end")).alias("_pickup"))
    s = sess.join(per_session, ["courier_id", "s_start", "s_end"], "left")
    s = s.select("courier_id", "s_start",
                 minutes_between(F.col("s_start"), F.greatest("s_end", F.coalesce("_ext", "s_end")))
                 .alias("online_min"),
                 F.coalesce("work_min", F.lit(0.0)).alias("work_min"),
                 F.least(F.coalesce("_pickup", F.lit(0.0)), F.coalesce("work_min", F.lit(0.0))).alias("pickup_min"))
    s = s.filter(F.col("work_min") >= 0)
    ensure_checkpoint_dir(s.sparkSession)
    s = s.checkpoint(eager=True)
    limits = exact_percentiles(s, ["online_min", "work_min"], OUTLIER_PERCENTILE)
    s = s.crossJoin(F.broadcast(limits)).filter(
        ~((F.col("online_min") > F.col("_p_online_min")) & (F.col("work_min") > F.col("_p_work_min"))))
    daily = s.groupBy("courier_id", utc_date("s_start").alias("work_date")).agg(
        F.sum("online_min").alias("online_min"), F.sum("work_min").alias("work_min"),
        F.sum("pickup_min").alias("pickup_min"))
    return daily.withColumn("utilization", F.try_divide(F.col("work_min"),
                                                        F.when(F.col("online_min") != 0, F.col("online_min"))))


def trip_spans_own_fleet(rows: DataFrame) -> DataFrame:
    """Own-fleet trip spans per (courier, trip): start at acceptance (else request), end at the last milestone."""
    r = rows.filter((F.col("own_fleet") == 1) & F.col("courier_id").isNotNull())
    agg = r.groupBy("courier_id", "trip_id").agg(
        F.coalesce(F.min("accepted_ts"), F.min("requested_ts")).alias("start"),
        F.max(F.greatest("delivered_ts", "returned_ts", "cancelled_ts", "at_destination_ts", "dispatched_ts"))
        .alias("end"))
    return agg.filter(F.col("start").isNotNull() & F.col("end").isNotNull()).withColumn(
        "work_date", utc_date("end"))


def work_circuits(rows: DataFrame) -> DataFrame:
    """Trips per courier and day split into circuits by gaps of more than 180 minutes.

    The previous trip's end and the running circuit count are computed over range
    partitions of (courier, day, end, trip), so even a courier-day holding a large
    share of all trips is spread over many tasks.
    """
    keys, order = ["courier_id", "work_date"], ["end", "trip_id"]
    ranged = range_partitioned(trip_spans_own_fleet(rows), keys, order)
    t = lag_in_ranges(ranged, keys, order, "end", "_prev_end")
    gap = minutes_between(F.col("_prev_end"), F.col("start"))
    t = t.withColumn("_new", F.when(F.col("_prev_end").isNull(), 0).when(gap > CIRCUIT_GAP_MINUTES, 1).otherwise(0))
    t = running_sum_in_ranges(t, keys, order, "_new", "_circuits")
    t = t.withColumn("circuit_no", (F.col("_circuits") + 1).cast("int"))
    return t.groupBy("courier_id", "work_date", "circuit_no").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(minutes_between("start", "end")).alias("busy_min"),
        minutes_between(F.min("start"), F.max("end")).alias("elapsed_min"))


def overlapping_trips(rows: DataFrame) -> DataFrame:
    """Pairs of own-fleet trips that one courier worked at the same time, each pair once."""
    pairs = overlapping_pairs(trip_spans_own_fleet(rows), ["courier_id"], "trip_id", "start", "end")
    return pairs.select("courier_id", F.col("first").alias("first_trip"), F.col("second").alias("second_trip"),
                        "overlap_start", "overlap_end", minutes_between("overlap_start", "overlap_end").alias("overlap_min"))


def spread_daily_time(rows: DataFrame) -> DataFrame:
    """Each courier-day's busy minutes divided evenly over the delivery rows of its trips."""
    circuits = work_circuits(rows)
    busy = circuits.groupBy("courier_id", "work_date").agg(F.sum("busy_min").alias("_busy"))
    spans = trip_spans_own_fleet(rows).select("courier_id", "trip_id", "work_date")
    r = rows.filter((F.col("own_fleet") == 1) & F.col("courier_id").isNotNull()).select(*ROW_KEY, "courier_id")
    r = r.join(spans, ["courier_id", "trip_id"])
    n = r.groupBy("courier_id", "work_date").agg(F.count(F.lit(1)).alias("_n"))
    j = r.join(n, ["courier_id", "work_date"]).join(busy, ["courier_id", "work_date"])
    share = F.round((F.col("_busy") / F.col("_n")).cast("decimal(38,10)"), 3).cast("double")
    return j.select(*ROW_KEY, "courier_id", "work_date", share.alias("busy_share"))


def productivity_deciles(rows: DataFrame, slot: DataFrame, store_zone: DataFrame) -> DataFrame:
    """Dense rank of delivered orders per worked day within zone and week, in tenths of the max rank."""
    r = rows.filter((F.col("own_fleet") == 1) & F.col("delivered_ts").isNotNull()
                    & F.col("courier_id").isNotNull()).select(*ROW_KEY, "courier_id", "store_id")
    r = join_on_row_key(r, slot.select(*ROW_KEY, "service_date"))
    r = r.join(store_zone.select("store_id", "zone"), "store_id")
    r = r.withColumn("week_start", week_start(F.col("service_date")))
    per = r.groupBy("zone", "week_start", "courier_id").agg(
        F.count_distinct("order_id").alias("delivered_orders"), F.count_distinct("service_date").alias("_days"))
    per = per.withColumn("ratio", F.round(F.col("delivered_orders") / F.col("_days"), 2))
    grp = Window.partitionBy("zone", "week_start")
    per = per.withColumn("rank", F.dense_rank().over(grp.orderBy(F.col("ratio").desc())).cast("int"))
    per = per.withColumn("decile", F.ceil(10 * F.col("rank") / F.max("rank").over(grp)).cast("int"))
    return per.select("zone", "week_start", "courier_id", "delivered_orders", "ratio", "rank", "decile")


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Merge overlapping or touching intervals per key with a running maximum of ends."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    running = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    d = df.withColumn("_new", F.when(running.isNull() | (F.col(start) > running), 1).otherwise(0))
    d = d.withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return d.groupBy(*keys, "_grp").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_grp")


def active_minutes(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """Per courier and worked day: merged online minutes plus bounded overruns and offline work.

    Online sessions are merged per courier first. A trip span that ends after the
    merged session it started in adds its overrun, up to 90 minutes; a trip that
    starts outside every session adds its own minutes (work done offline). Both
    count only until the next session starts and only where nothing else is counted,
    so active minutes never exceed the time that passed. Worked days are UTC dates
    of the session's or the offline work's start.
    """
    s = (sessions.filter((F.lower(F.trim("activity")) == "online") & F.col("end_ts").isNotNull()
                         & (F.col("end_ts") > F.col("start_ts")))
         .select("courier_id", F.col("start_ts").alias("s_start"), F.col("end_ts").alias("s_end")).distinct())
    merged = merge_intervals(s, ["courier_id"], "s_start", "s_end")
    pts = spans.select("courier_id", "trip_id", "span_start", "span_end")
    inside = join_points_in_spans(merged, pts, ["courier_id"], "s_start", "s_end", "span_start")
    overrun = inside.groupBy("courier_id", "s_start", "s_end").agg(
        F.max("span_end").alias("_last_end"))
    by_start = Window.partitionBy("courier_id").orderBy("s_start")
    latest = F.timestamp_add("MINUTE", F.lit(MAX_OVERRUN_MINUTES), F.col("s_end"))
    covered = (merged.join(overrun, ["courier_id", "s_start", "s_end"], "left")
               .withColumn("_next", F.lead("s_start").over(by_start))
               .withColumn("covered_end", F.greatest("s_end", F.least(F.coalesce("_last_end", "s_end"), latest, "_next"))))
    online = covered.groupBy("courier_id", utc_date("s_start").alias("work_date")).agg(
        F.sum(minutes_between("s_start", "s_end")).alias("online_min"),
        F.sum(minutes_between("s_end", "covered_end")).alias("overrun_min"))

    outside = pts.join(inside.select("courier_id", "trip_id").distinct(), ["courier_id", "trip_id"], "left_anti")
    marks = outside.select("courier_id", F.col("span_start").alias("at"), "span_end").unionByName(
        covered.select("courier_id", F.col("s_start").alias("at"), "s_start", "covered_end"), allowMissingColumns=True)
    by_time = Window.partitionBy("courier_id").orderBy("at")
    before = F.max("covered_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("s_start", ignorenulls=True).over(by_time.rowsBetween(1, Window.unboundedFollowing))
    free = (marks.select("courier_id", "span_end", F.greatest("at", before).alias("w_start"),
                         F.least("span_end", after).alias("w_end"))
            .filter(F.col("span_end").isNotNull() & (F.col("w_end") > F.col("w_start"))))
    offline = merge_intervals(free.select("courier_id", "w_start", "w_end"), ["courier_id"], "w_start", "w_end").groupBy(
        "courier_id", utc_date("w_start").alias("work_date")).agg(
        F.sum(minutes_between("w_start", "w_end")).alias("offline_work_min"))
    out = online.join(offline, ["courier_id", "work_date"], "full").fillna(
        0.0, subset=["online_min", "overrun_min", "offline_work_min"])
    return out.withColumn("active_min", F.col("online_min") + F.col("overrun_min") + F.col("offline_work_min"))


# Length given to an own-fleet trip that ends on a later date than it started, by fulfilment.
OVERNIGHT_TRIP_MINUTES = {"scheduled": 90, "express": 60, "other": 300}


def trip_spans(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Start, end and minutes of each (trip, courier).

    A trip runs from acceptance (setting off for the store) to its last milestone;
    own-fleet trips start at the request instead. An own-fleet trip that ends on a
    later UTC date than it started is given a fixed length by its fulfilment
    (scheduled 90, express 60, other 300 minutes), as such spans are not real work.
    """
    from fjord.plans.delivery.dimensions import join_headers
    r = join_headers(rows.filter(F.col("courier_id").isNotNull()), headers, ["fulfilment"])
    last = F.greatest(*SPAN_END_COLS)
    agg = r.groupBy("trip_id", "courier_id").agg(
        F.max("own_fleet").alias("own_fleet"),
        F.min("accepted_ts").alias("_accepted"), F.min("requested_ts").alias("_requested"),
        F.max(last).alias("_end"), F.max("h_fulfilment").alias("_fulfilment"))
    own = F.col("own_fleet") == 1
    start = F.when(own, F.coalesce("_requested", "_accepted")).otherwise(F.coalesce("_accepted", "_requested"))
    agg = agg.withColumn("trip_start", start).filter(F.col("trip_start").isNotNull() & F.col("_end").isNotNull())
    fixed = (F.when(F.col("_fulfilment") == "scheduled", OVERNIGHT_TRIP_MINUTES["scheduled"])
             .when(F.col("_fulfilment") == "express", OVERNIGHT_TRIP_MINUTES["express"])
             .otherwise(OVERNIGHT_TRIP_MINUTES["other"]))
    overnight = own & (F.to_date("_end") > F.to_date("trip_start"))
    end = F.when(overnight, F.timestamp_add("MINUTE", fixed, F.col("trip_start"))).otherwise(F.col("_end"))
    agg = agg.withColumn("trip_end", end)
    return agg.select("trip_id", "courier_id", "own_fleet", "trip_start", "trip_end",
                      minutes_between("trip_start", "trip_end").alias("trip_min"))

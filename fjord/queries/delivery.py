"""Delivery queries: each takes (spark, data_dir) and returns a DataFrame.

`DeliveryData` assembles the shared building blocks of one run lazily (normalised
events, the per-row pivot, dimensions, service slot), so a query only plans what
it uses and Catalyst prunes every scan to the columns that reach the result.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fjord.functions.rules import read_rules
from fjord.plans.delivery import attributes as attr
from fjord.plans.delivery import cancellations as canc
from fjord.plans.delivery import courier_time as ct
from fjord.plans.delivery import dimensions as dim
from fjord.plans.delivery import events as ev
from fjord.plans.delivery import pay
from fjord.plans.delivery import scorecards as sc
from fjord.plans.delivery import service as svc
from fjord.plans.delivery import service_rules as rules
from fjord.session import configure
from fjord.sources.sinks import keep_table
from fjord.sources.tables import read_table

AS_OF = _dt.date(2024, 5, 19)


class DeliveryData:
    """Lazily built inputs and intermediate tables of one delivery run."""

    def __init__(self, spark: SparkSession, root: str, as_of: _dt.date = AS_OF, full: bool = True,
                 lookback_days: int = ev.LOOKBACK_DAYS, ingested_before: _dt.date | None = None):
        self.spark = configure(spark)
        self.root = root
        self.as_of = as_of
        self.full = full
        self.lookback_days = lookback_days
        self.ingested_before = ingested_before

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def materialize(self, later: DeliveryData | None = None) -> DeliveryData:
        """Write the shared base tables once before a job that derives many outputs from them.

        Normalised events (with repeats), zones, headers, shipment status, picks and the delivery
        rows are written in dependency order to the cluster's checkpoint folder: each is
        computed once from the tables before it, a lost executor does not force a recompute
        from the raw log, and later plans read only the columns that they use. The rows
        hold what their order's header, shipment and service slot say
        (`dimensions.with_order_facts`), so the plans after them do not join these again.
        later: materialized data of the whole event log, if the caller has it. Data with `ingested_before`
        then take their events from it, and what comes from order lines alone.
        """
        def keep(name: str, df: DataFrame) -> None:
            self.__dict__[name] = keep_table(df)

        if later:
            self.__dict__.update({name: getattr(later, name) for name in ("shipment_lines", "ship_status", "picks")})
            self.__dict__["events_any"] = self.known(later.events_any)
        else:
            keep("events_any", self.events_any)
            keep("shipment_lines", self.shipment_lines)
            keep("ship_status", dim.shipment_status(self.shipment_lines))
            keep("picks", dim.on_time_pick(self.shipment_lines))
        self.__dict__["events"] = ev.without_repeats(self.events_any)
        keep("zones", self.zones)
        headers = dim.order_headers(self.shipment_lines, self.events_any)
        keep("headers", attr.fulfilment_type(headers, headers.columns))
        keep("rows", dim.with_order_facts(ev.delivery_rows(self.events_any), self.headers, self.ship_status, self.picks, self.zones))
        return self

    def known(self, events: DataFrame) -> DataFrame:
        """Events that had arrived at the start of the day `ingested_before`; all of them without that day."""
        return events.filter(F.col("ingested_at") < F.lit(self.ingested_before).cast("timestamp")) if self.ingested_before else events

    @cached_property
    def log(self) -> DataFrame:
        """The event log, as it was at the start of the day `ingested_before` if that is given."""
        return self.known(self.table("delivery_events"))

    @cached_property
    def raw_events(self) -> DataFrame:
        e = self.log
        return e if self.full else ev.window_filter(e, self.as_of, self.lookback_days)

    @cached_property
    def events(self) -> DataFrame:
        """Normalised events without repeats (for counting consumers)."""
        return ev.normalize_events(self.log, self.as_of, self.lookback_days, self.full)

    @cached_property
    def events_any(self) -> DataFrame:
        """Normalised events with repeats kept (for min / max / existence consumers)."""
        return ev.normalize_events(self.log, self.as_of, self.lookback_days, self.full,
                                   dedupe=False)

    @cached_property
    def rows(self) -> DataFrame:
        return ev.delivery_rows(self.events_any)

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return dim.shipment_lines(self.lines)

    @cached_property
    def zones(self) -> DataFrame:
        return dim.store_time_zones(self.stores, self.raw_events)

    @cached_property
    def store_zone(self) -> DataFrame:
        return dim.store_zones(self.stores, self.raw_events)

    @cached_property
    def headers(self) -> DataFrame:
        return dim.order_headers(self.lines, self.events_any)

    @cached_property
    def ship_status(self) -> DataFrame:
        return dim.shipment_status(self.lines)

    @cached_property
    def picks(self) -> DataFrame:
        return dim.on_time_pick(self.lines)

    @cached_property
    def slot(self) -> DataFrame:
        return dim.service_slot(self.rows, self.headers, self.zones, self.ship_status)

    @cached_property
    def components(self) -> DataFrame:
        return ev.pay_components(self.events_any)

    @cached_property
    def sessions(self) -> DataFrame:
        return self.table("courier_sessions")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def deadlines(self) -> list[Row]:
        return read_rules(self.table("delivery_rules"), "deadline")

    @cached_property
    def reasons(self) -> list[Row]:
        return read_rules(self.table("delivery_rules"), "reason")

    @cached_property
    def spans(self) -> DataFrame:
        return ct.engagement_spans(self.rows)

    @cached_property
    def eligible(self) -> DataFrame:
        return ct.eligible_sessions(self.sessions, self.events)

    @cached_property
    def store_weeks(self) -> DataFrame:
        return sc.delivered_store_weeks(self.rows, self.slot)

    @cached_property
    def share_history(self) -> DataFrame:
        return sc.own_fleet_share_history(self.store_weeks)

    @cached_property
    def averages(self) -> DataFrame:
        return sc.outsourced_average(self.store_weeks, self.store_zone)

    @cached_property
    def roster(self) -> DataFrame:
        return sc.courier_week_roster(self.table("courier_history"), self.rows, self.slot, as_of=self.as_of)

    @cached_property
    def rolling(self) -> DataFrame:
        return sc.courier_rolling_orders(self.roster, self.rows, self.slot)

    @cached_property
    def risk(self) -> DataFrame:
        return sc.store_risk(self.share_history, self.averages)


# ---------------------------------------------------------------- events and dimensions

def normalize_delivery_events(spark: SparkSession, root: str) -> DataFrame:
    """The event log without repeats and test clients, with normalised status, order key and weight."""
    return DeliveryData(spark, root).events


def delivery_milestones(spark: SparkSession, root: str) -> DataFrame:
    """One row per (order, trip, shipment) with status milestones and exception flags."""
    return ev.milestones(DeliveryData(spark, root).rows)


def resolve_courier(spark: SparkSession, root: str) -> DataFrame:
    """Courier, carrier and own-fleet flag of each delivery row."""
    return ev.resolve_courier(DeliveryData(spark, root).rows)


def pay_components(spark: SparkSession, root: str) -> DataFrame:
    """Pay components reported on the event log, one wide row per trip."""
    return DeliveryData(spark, root).components


def offer_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Offer events per status for each (order, trip)."""
    return ev.offer_funnel(DeliveryData(spark, root).events)


def store_time_zones(spark: SparkSession, root: str) -> DataFrame:
    """Time zone of every store: its record, else the most observed abbreviation, else a default."""
    return DeliveryData(spark, root).zones


def store_zone_check(spark: SparkSession, root: str) -> DataFrame:
    """Recorded time zone of each store beside the zones that most of its events report."""
    d = DeliveryData(spark, root)
    return dim.store_zone_check(d.stores, d.raw_events)


def store_zones(spark: SparkSession, root: str) -> DataFrame:
    """Served stores with their current zone, metro and launch date."""
    return DeliveryData(spark, root).store_zone


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header per (order, shipment) from order-line snapshots, with release time."""
    return DeliveryData(spark, root).headers


def shipment_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest status, cancel reason and pick deadline per shipment."""
    return DeliveryData(spark, root).ship_status


def on_time_pick(spark: SparkSession, root: str) -> DataFrame:
    """Whether picking finished by its deadline, per shipment."""
    return DeliveryData(spark, root).picks.select("shipment_id", "pick_end", "pick_due", "on_time_pick")


def service_slot(spark: SparkSession, root: str) -> DataFrame:
    """Service date and hour in store time, with released-late and converted-to-pickup flags."""
    return DeliveryData(spark, root).slot


def localize_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Milestones as store wall-clock times."""
    d = DeliveryData(spark, root)
    return dim.localize_milestones(d.rows, d.zones)


def store_service_periods(spark: SparkSession, root: str) -> DataFrame:
    """First and last own-fleet service date per zoned store."""
    d = DeliveryData(spark, root)
    return dim.store_service_periods(d.slot, d.rows, d.stores)


def fiscal_week_labels(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal week label and sequential week id of every date in the company's calendar."""
    return dim.fiscal_weeks(read_table(configure(spark), root, "calendar"))


# ---------------------------------------------------------------- service levels

def on_time_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Whether the courier reached the store in time, per delivery row."""
    d = DeliveryData(spark, root)
    return svc.on_time_arrival(d.rows, d.headers, d.picks, d.zones)


def late_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled delivery rows whose courier was requested too close to the slot start."""
    d = DeliveryData(spark, root)
    return svc.late_assignment(d.rows, d.headers, d.picks)


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per delivery stage, and dwell, kerb, lag and net wait at the store."""
    return svc.stage_durations(DeliveryData(spark, root).rows)


def lateness_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows bucketed by minutes between delivery and slot end."""
    d = DeliveryData(spark, root)
    return svc.lateness_bucket(d.rows, d.headers)


def courier_to_store_distance(spark: SparkSession, root: str) -> DataFrame:
    """Miles between each delivery row's courier position and its store."""
    d = DeliveryData(spark, root)
    return svc.courier_to_store_distance(d.rows, d.stores)


# ---------------------------------------------------------------- attributes

def basket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Items, units and value per shipment from its newest order-line snapshot."""
    return attr.basket_metrics(DeliveryData(spark, root).lines)


def order_flags(spark: SparkSession, root: str) -> DataFrame:
    """Restricted items, campaign, return, multi-trip, multi-shipment and address type per order."""
    d = DeliveryData(spark, root)
    return attr.order_flags(d.lines, d.rows)


def fulfilment_type(spark: SparkSession, root: str) -> DataFrame:
    """Final fulfilment type of each (order, shipment) by ordered rules."""
    return attr.fulfilment_type(DeliveryData(spark, root).headers)


def trip_batching(spark: SparkSession, root: str) -> DataFrame:
    """Shipments, stores, batching flags and outsourced batch size per trip."""
    d = DeliveryData(spark, root)
    return attr.trip_batching(d.rows, d.headers)


def delivery_csat(spark: SparkSession, root: str) -> DataFrame:
    """Shipment survey answers pivoted into satisfaction, on-time and friendliness flags."""
    return attr.delivery_csat(DeliveryData(spark, root).table("survey_answers"))


def order_survey_flags(spark: SparkSession, root: str) -> DataFrame:
    """Order-level survey answers per order: score, promoter / passive / detractor flags, comment."""
    return attr.order_survey_flags(DeliveryData(spark, root).table("survey_answers"))


# ---------------------------------------------------------------- cancellations

def reconcile_status(spark: SparkSession, root: str) -> DataFrame:
    """Final shipment status from the order system and the courier events of the order."""
    d = DeliveryData(spark, root)
    return canc.reconcile_status(d.ship_status, d.rows)


def lost_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Whether each shipment was cancelled for good, for orders that no courier picked and delivered."""
    d = DeliveryData(spark, root)
    return canc.lost_shipments(d.ship_status, d.events_any)


def rolled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Attempt numbers and rolled flags of slotted shipments."""
    d = DeliveryData(spark, root)
    return canc.rolled_orders(d.rows, d.headers)


def no_courier_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """Undelivered shipments whose most frequent attempt outcome was no courier."""
    return canc.no_courier_cancellation(DeliveryData(spark, root).rows)


def dominant_cancel_reason(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent exception reason per shipment and per trip for undelivered rows."""
    d = DeliveryData(spark, root)
    return canc.dominant_cancel_reason(d.rows, d.events)


# ---------------------------------------------------------------- pay

def allocate_trip_pay(spark: SparkSession, root: str) -> DataFrame:
    """Trip pay, bonus and shopping pay split equally over the trip's delivery rows."""
    d = DeliveryData(spark, root)
    return pay.allocate_trip_pay(d.payments, d.rows, d.components)


def allocate_tips(spark: SparkSession, root: str) -> DataFrame:
    """Tips per order and courier split over that courier's rows of the order."""
    d = DeliveryData(spark, root)
    return pay.allocate_tips(d.payments, d.rows)


def weekly_incentives(spark: SparkSession, root: str) -> DataFrame:
    """Weekly incentives moved to the latest worked week and split over its rows."""
    d = DeliveryData(spark, root)
    return pay.weekly_incentives(d.payments, d.rows, d.slot)


def trip_incentives(spark: SparkSession, root: str) -> DataFrame:
    """Per-trip incentive awards split over trips and rows, with categories and adjustments."""
    d = DeliveryData(spark, root)
    return pay.trip_incentives(d.payments, d.rows, d.slot)


def order_pay(spark: SparkSession, root: str) -> DataFrame:
    """Base pay, bonus and incentives per delivery row."""
    d = DeliveryData(spark, root)
    return pay.order_pay(d.rows, d.components, pay.allocate_trip_pay(d.payments, d.rows, d.components),
                         pay.weekly_incentives(d.payments, d.rows, d.slot),
                         pay.trip_incentives(d.payments, d.rows, d.slot), d.slot)


def courier_weekly_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Pay of each courier by week worked and kind of pay, and per active hour."""
    d = DeliveryData(spark, root)
    return pay.courier_weekly_earnings(
        pay.allocate_trip_pay(d.payments, d.rows, d.components), pay.allocate_tips(d.payments, d.rows),
        pay.weekly_incentives(d.payments, d.rows, d.slot), pay.trip_incentives(d.payments, d.rows, d.slot), d.slot,
        ct.active_minutes(d.sessions, d.spans))


# ---------------------------------------------------------------- courier time

def normalize_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Online sessions in store time, clamped to 05:00-22:00 with ends rounded up."""
    d = DeliveryData(spark, root)
    return ct.normalize_sessions(d.sessions, d.zones)


def courier_supply(spark: SparkSession, root: str) -> DataFrame:
    """Distinct couriers online per zone, local date and hour."""
    d = DeliveryData(spark, root)
    return ct.courier_supply(d.sessions, d.zones, d.store_zone)


def courier_supply_periods(spark: SparkSession, root: str) -> DataFrame:
    """Distinct couriers online per zone and day, and per zone and week."""
    d = DeliveryData(spark, root)
    return ct.courier_supply_periods(d.sessions, d.zones, d.store_zone)


def market_offer_load(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, offers and acceptances by market and time of day in steps of 15, 30 and 60 minutes."""
    d = DeliveryData(spark, root)
    return ct.market_offer_load(d.eligible, d.table("courier_history"), d.stores)


def overlapping_trips(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of trips that one own-fleet courier worked at the same time."""
    return ct.overlapping_trips(DeliveryData(spark, root).rows)


def eligible_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Online sessions of five minutes or more with offer counts, without ignored offers."""
    return DeliveryData(spark, root).eligible


def engagement_spans(spark: SparkSession, root: str) -> DataFrame:
    """Engaged span and pickup end per trip and courier."""
    return DeliveryData(spark, root).spans


def courier_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Work and online minutes per courier and day, outliers removed."""
    d = DeliveryData(spark, root)
    return ct.courier_utilization(d.eligible, d.spans)


def work_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Own-fleet trips per courier and day grouped into work circuits."""
    return ct.work_circuits(DeliveryData(spark, root).rows)


def spread_daily_time(spark: SparkSession, root: str) -> DataFrame:
    """Each courier-day's busy minutes spread evenly over its delivery rows."""
    return ct.spread_daily_time(DeliveryData(spark, root).rows)


def productivity_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Own-fleet couriers ranked by delivered orders per worked day, in tenths."""
    d = DeliveryData(spark, root)
    return ct.productivity_deciles(d.rows, d.slot, d.store_zone)


def trip_spans(spark: SparkSession, root: str) -> DataFrame:
    """Start, end and minutes of each trip and courier, with overnight own-fleet trips bounded."""
    d = DeliveryData(spark, root)
    return ct.trip_spans(d.rows, d.headers)


def active_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Online minutes plus bounded overruns and offline work per courier and day."""
    d = DeliveryData(spark, root)
    return ct.active_minutes(d.sessions, d.spans)


# ---------------------------------------------------------------- scorecards

def courier_week_roster(spark: SparkSession, root: str) -> DataFrame:
    """One row per courier and week overlapping an enrolment period."""
    return DeliveryData(spark, root).roster


def courier_rolling_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per roster week and in trailing windows."""
    return DeliveryData(spark, root).rolling


def courier_segments(spark: SparkSession, root: str) -> DataFrame:
    """Weekly activity segment and engagement level per courier."""
    d = DeliveryData(spark, root)
    return sc.courier_segments(d.roster, d.rolling)


def own_fleet_share_history(spark: SparkSession, root: str) -> DataFrame:
    """Own-fleet share of each store's previous nine observed weeks."""
    return DeliveryData(spark, root).share_history


def outsourced_average(spark: SparkSession, root: str) -> DataFrame:
    """Average outsourced deliveries of the previous four observed weeks, per store and zone."""
    return DeliveryData(spark, root).averages


def store_risk(spark: SparkSession, root: str) -> DataFrame:
    """Store risk level per week."""
    return DeliveryData(spark, root).risk


def zone_risk(spark: SparkSession, root: str) -> DataFrame:
    """Zone risk per week, joined back to each store."""
    d = DeliveryData(spark, root)
    return sc.zone_risk(d.risk, d.averages, d.store_zone)


def courier_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of own-fleet couriers still delivering each week after their first delivery, by starting week."""
    d = DeliveryData(spark, root)
    return sc.courier_retention(d.rows, d.slot)


def store_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Weeks since each store's first delivery week."""
    d = DeliveryData(spark, root)
    return sc.store_tenure(d.rows, d.slot)


# ---------------------------------------------------------------- rule-driven service levels

def on_time_delivery(spark: SparkSession, root: str) -> DataFrame:
    """On-time verdict per delivery row under the exception, defect and standard policies."""
    d = DeliveryData(spark, root)
    return rules.on_time_delivery(d.rows, d.headers, d.zones, d.deadlines)


def defect_class(spark: SparkSession, root: str) -> DataFrame:
    """Defect class of each late or failed delivery row and the date it is booked on."""
    d = DeliveryData(spark, root)
    return rules.defect_class(d.rows, d.headers, d.zones, d.deadlines)


def cancellation_root_cause(spark: SparkSession, root: str) -> DataFrame:
    """Root cause of each cancelled delivery row."""
    d = DeliveryData(spark, root)
    return rules.cancellation_root_cause(d.rows, d.headers, d.ship_status)


def cancellation_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Cancel reasons mapped to a subcategory and to carrier, not_carrier or no_courier as the cause."""
    d = DeliveryData(spark, root)
    return rules.cancellation_taxonomy(d.rows, d.ship_status, d.reasons)

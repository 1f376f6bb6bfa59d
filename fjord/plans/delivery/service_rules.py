"""Rule-driven analyses: on-time delivery under three policies, defect classes, cancellations.

Deadlines and the meaning of cancel reasons come from a table of ordered rules. Each rule list is
folded into one Column expression, so every row is classified inside whole-stage code
generation with no UDF and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fjord.functions.rules import classify, flag, rule_applies
from fjord.functions.time import add_minutes, minutes_between, to_local
from fjord.plans.delivery.dimensions import join_headers, join_shipments, with_zone
from fjord.plans.delivery.events import ROW_KEY

# A courier who waits longer than this at the store was held up by the order.
LONG_DWELL_MINUTES = 20
# A trip requested closer than this to the end of its slot leaves a carrier too little time.
SHORT_LEAD_MINUTES = 60


def _local_date(ts: Column) -> Column:
    return F.to_date(to_local(ts, F.col("time_zone")))


def _met(rule: Row) -> Column:
    """Whether a delivery met the rule's deadline; exactly on time is on time. NULL without a deadline."""
    if rule["basis"] == "promise_date":
        return _local_date(F.col("delivered_ts")) <= F.col("h_promise_date")
    return F.col("delivered_ts") <= add_minutes(f"h_{rule['basis']}", rule["minutes"])


def service_levels(rows: DataFrame, headers: DataFrame, zones: DataFrame, deadlines: list[Row],
                   keep: list[str] = ROW_KEY) -> DataFrame:
    """Delivery rows with their deadline's rule, on-time verdicts, defect class and the day it is booked on.

    The first deadline rule counts that fits the row and whose basis is known. The policies differ
    on slotted orders, other than those with a promised date, that are delivered on a later local day
    than the slot ends: on_time_exception is N, on_time_defect NULL, and on_time_standard N only for
    scheduled orders of the first-party channel. Undelivered rows are NULL.

    defect_class tells who or what a late (by on_time_exception) or failed row is put down to. 1:
    the courier waited long at the store; 2: the trip was requested too shortly before the slot's
    end; 3: the own fleet for neither reason; 4: a partner for neither reason; 5: never
    delivered. It is booked on the day of its slot's end, else of its delivery, cancellation or request.
    The columns `keep` of the rows come first.
    """
    r = with_zone(join_headers(rows, headers, ["slot_start", "slot_end", "fulfilment", "promise_date"]), zones)
    values = {"channel": F.col("channel"), "fulfilment": F.col("h_fulfilment"), "client_id": F.trim("client_id")}
    fitting = [(rule_applies(rule, values) & F.col(f"h_{rule['basis']}").isNotNull(), rule) for rule in deadlines]
    r = r.withColumns({
        "deadline_rule": classify([(fits, rule["rule_no"]) for fits, rule in fitting]).cast("long"),
        "_promised": classify([(fits, rule["basis"] == "promise_date") for fits, rule in fitting]).cast("boolean"),
        "_verdict": classify([(fits, F.when(_met(rule), "Y").when(~_met(rule), "N")) for fits, rule in fitting]).cast("string")})
    later_day = F.coalesce(~F.col("_promised") & (_local_date(F.col("delivered_ts")) > _local_date(F.col("h_slot_end"))),
                           F.lit(False))
    staff_scheduled = (F.col("channel") == "first_party") & (F.col("h_fulfilment") == "scheduled")
    r = r.withColumns({
        "on_time_exception": F.when(later_day, "N").otherwise(F.col("_verdict")),
        "on_time_defect": F.when(~later_day, F.col("_verdict")),
        "on_time_standard": F.when(later_day & staff_scheduled, "N").otherwise(F.col("_verdict"))})
    failed = F.col("delivered_ts").isNull() & F.col("cancelled_ts").isNotNull()
    defect = F.when(failed | (F.col("on_time_exception") == "N"), classify([
        (failed, F.lit(5)),
        (minutes_between(F.col("at_store_ts"), F.col("handover_ts")) > LONG_DWELL_MINUTES, F.lit(1)),
        (minutes_between(F.col("requested_ts"), F.col("h_slot_end")) < SHORT_LEAD_MINUTES, F.lit(2)),
        (F.col("own_fleet") == 1, F.lit(3)),
    ], default=F.lit(4)))
    day = _local_date(F.coalesce("h_slot_end", "delivered_ts", "cancelled_ts", "requested_ts"))
    return r.select(*keep, "deadline_rule", "on_time_exception", "on_time_defect", "on_time_standard",
                    defect.cast("int").alias("defect_class"), F.when(defect.isNotNull(), day).alias("defect_date"))


def on_time_delivery(rows: DataFrame, headers: DataFrame, zones: DataFrame, deadlines: list[Row]) -> DataFrame:
    """Y, N or NULL per delivery row under the exception, defect and standard policies, and the rule applied."""
    return service_levels(rows, headers, zones, deadlines).drop("defect_class", "defect_date")


def defect_class(rows: DataFrame, headers: DataFrame, zones: DataFrame, deadlines: list[Row]) -> DataFrame:
    """Late and failed delivery rows with their defect class and date."""
    return service_levels(rows, headers, zones, deadlines).filter("defect_class IS NOT NULL").select(
        *ROW_KEY, "defect_class", "defect_date")


# What a stated reason says about the cause (lower-case part of the text).
STATED_CAUSES = (
    ("customer", "customer"), ("changed mind", "customer"), ("not home", "customer"), ("address", "customer"),
    ("payment", "customer"), ("stock", "stock"), ("duplicate", "duplicate order"), ("weather", "weather"),
)
# How far past the slot's start a courier may arrive, in minutes.
ARRIVAL_GRACE_MINUTES = 15


def cancellation_root_cause(rows: DataFrame, headers: DataFrame, ship_status: DataFrame) -> DataFrame:
    """Root cause of each cancelled delivery row, and whether it was stated or inferred.

    A reason that names the customer, stock, weather or a duplicate is taken at its word. Else the
    cause lies where the delivery got stuck: the milestones are followed from the last one back.
    """
    r = join_shipments(join_headers(rows, headers, ["slot_start"]), ship_status, ["status", "cancel_reason"])
    r = r.filter(F.col("cancelled_ts").isNotNull() | (F.col("s_status") == "cancelled"))
    text = F.lower(F.concat_ws(" ", "s_cancel_reason", "_cancel_reason"))
    stated = classify([(text.contains(part), cause) for part, cause in STATED_CAUSES])
    late = minutes_between(F.col("h_slot_start"), F.col("at_store_ts")) > ARRIVAL_GRACE_MINUTES
    inferred = classify([
        (F.col("delivered_ts").isNotNull(), "cancelled after delivery"),
        (F.col("cold_chain_breach") == 1, "goods spoiled"),
        (F.col("dispatched_ts").isNotNull(), "lost on the way"),
        (F.col("at_store_ts").isNotNull() & late, "courier late at store"),
        (F.col("at_store_ts").isNotNull(), "order not handed over"),
        (F.col("accepted_ts").isNotNull(), "courier never arrived"),
        (F.col("requested_ts").isNotNull() | F.col("first_offer_ts").isNotNull(), "no courier found"),
        (F.col("released_ts").isNotNull(), "courier not requested"),
    ], default="order not prepared")
    return r.select(*ROW_KEY, F.when(stated.isNotNull(), "stated").otherwise("inferred").alias("cause_source"),
                    F.coalesce(stated, inferred).alias("root_cause"))


# A stated reason that no rule knows.
OTHER_REASON = ("other", "not_carrier")


def classify_reason(text: Column, channel: Column, reasons: list[Row]) -> tuple[Column, Column]:
    """Subcategory and cause of a reason text: those of the first rule whose phrase is in it; NULL without a text."""
    low = F.lower(F.trim(text))
    fitting = [(rule_applies(rule, {"channel": channel}) & low.contains(rule["phrase"]), rule) for rule in reasons]
    return tuple(F.when(low != "", F.coalesce(classify([(fits, rule[name]) for fits, rule in fitting]).cast("string"), F.lit(other)))
                 for name, other in zip(("subcategory", "cause"), OTHER_REASON, strict=True))


def cancellation_taxonomy(rows: DataFrame, ship_status: DataFrame, reasons: list[Row]) -> DataFrame:
    """What the reasons of cancelled rows mean: a subcategory, and carrier, not_carrier or no_courier as its cause.

    The courier log's reason is read first and the order system's second (first-party rows read
    the order system first). The indicators tell what either text says. Without any text,
    subcategory and cause are NULL.
    """
    r = join_shipments(rows, ship_status, ["status", "cancel_reason"])
    r = r.filter(F.col("cancelled_ts").isNotNull() | (F.col("s_status") == "cancelled"))
    channel = F.col("channel")
    first = F.when(channel == "first_party", F.coalesce("s_cancel_reason", "_cancel_reason")).otherwise(
        F.coalesce("_cancel_reason", "s_cancel_reason"))
    subcategory, cause = classify_reason(first, channel, reasons)
    causes = [classify_reason(F.col(c), channel, reasons)[1] for c in ("_cancel_reason", "s_cancel_reason")]

    def either(name: str) -> Column:
        return flag((causes[0] == name) | (causes[1] == name))

    return r.select(*ROW_KEY, "channel", first.alias("reason_text"), subcategory.alias("subcategory"), cause.alias("cause"),
                    either("carrier").alias("carrier_caused"), either("not_carrier").alias("not_carrier_caused"),
                    either("no_courier").alias("no_courier"))

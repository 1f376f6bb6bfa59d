"""Trailing extracts of the wide delivery fact, as dashboards load them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.functions.clean import cast_measures, clean_label
from fjord.functions.rules import map_codes
from fjord.plans.delivery.dimensions import current_stores
from fjord.plans.delivery.events import ROW_KEY

DAYS = 14
WEEKS = 3
RETURN_WEEKS = 12

LABELS = [*ROW_KEY, "service_date", "fiscal_week", "store_id", "channel", "courier_id", "carrier", "h_fulfilment_type",
          "final_status", "standard", "defect_class", "cause", "subcategory", "returned_ts"]
# Sums over these have to work without a NULL; a missing duration or distance stays unknown.
PAY = ["base_pay", "bonus_pay", "incentive_pay", "tip_share", "courier_min"]
MEASURES = ["search_min", "to_store_min", "dwell_min", "drive_min", "total_min", "distance_miles", "distinct_items",
            "units", "gross_value"]

# What a store's name is followed by where it sells through another channel than its own.
CHANNEL_SUFFIXES = {"partner": "Partner", "courier_picked": "Courier Picked"}


def trailing_extracts(facts: DataFrame, stores: DataFrame, newest: _dt.date) -> DataFrame:
    """Delivery rows of the last 14 days, of the last 3 weeks, and returns of the last 12 weeks.

    A row that belongs to several extracts comes once; in_days, in_weeks and in_returns tell which.
    newest is the latest service day; weeks begin on Sunday and the last one may be incomplete. As the bounds are
    plain dates, only the folders of these days are read. `client` names the chain a store belongs to.
    """
    week = newest - _dt.timedelta(days=newest.isoweekday() % 7)
    after = newest - _dt.timedelta(days=DAYS)
    weeks, returns = (week - _dt.timedelta(weeks=n - 1) for n in (WEEKS, RETURN_WEEKS))
    day = F.col("service_date")
    recent = facts.filter((day > after) | (day >= weeks) | ((day >= returns) & F.col("returned_ts").isNotNull()))
    chain = current_stores(stores).select("store_id", "store_name")
    named = recent.join(chain, "store_id", "left").withColumn(
        "client", clean_label("store_name", suffix=map_codes(F.col("channel"), CHANNEL_SUFFIXES)))
    measured = cast_measures(named, PAY, MEASURES)
    return measured.select(*LABELS, "client", *PAY, *MEASURES, (day > after).alias("in_days"),
                           (day >= weeks).alias("in_weeks"),
                           ((day >= returns) & F.col("returned_ts").isNotNull()).alias("in_returns"))

"""Declared schemas of the raw input tables and the reader for them.

Inputs are stored one table per folder or file (`<root>/<name>.parquet`). Reading
with a declared schema avoids inference and lets Parquet prune to the columns a
plan uses; filters on the columns reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.DateType()
_TS, _NTZ, _MONEY = T.TimestampType(), T.TimestampNTZType(), T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "billing": _schema(
        ("billing_id", _S), ("customer_id", _S), ("billing_date", _DT), ("due_date", _DT),
        ("payment_date", _DT), ("bill_amount", _S)),
    "customer_information": _schema(
        ("customer_id", _S), ("full_name", _S), ("customer_email", _S), ("customer_phone", _L),
        ("dob", _DT), ("system_status", _S), ("connection_type", _S), ("value_segment", _S)),
    "customer_rating": _schema(
        ("customer_id", _S), ("rating", _I), ("feedback", _S), ("rated_at", _TS)),
    "device_information": _schema(
        ("customer_id", _S), ("brand_name", _S), ("model_name", _S), ("os_name", _S), ("os_vendor", _S)),
    "fraud_calls": _schema(
        ("call_id", _S), ("receiver_number", _L), ("suspected_reason", _S), ("user_reported", _B),
        ("start_time", _S), ("end_time", _S), ("event_timestamp", _S), ("eventprocessedutctime", _S),
        ("eventenqueuedutctime", _S)),
    "plans": _schema(
        ("tier", _S), ("voiceservice", _S), ("mobiledata", _S), ("message", _S), ("spamdetection", _S),
        ("fraudprevention", _S), ("ott", _S), ("emergency", _S)),
    "archives": _schema(("path", _S), ("content", T.BinaryType())),
    "stores": _schema(
        ("store_id", _L), ("store_name", _S), ("zone", _S), ("metro", _S), ("time_zone", _S),
        ("lat", _D), ("lon", _D), ("launch_date", _DT), ("is_current", _B), ("updated_at", _TS)),
    "delivery_events": _schema(
        ("event_id", _L), ("order_id", _S), ("trip_id", _S), ("shipment_id", _S), ("status", _S),
        ("ts", _TS), ("ingested_at", _TS), ("courier_id", _S), ("carrier", _S), ("store_id", _L),
        ("channel", _S), ("client_id", _S), ("picker_type", _S), ("fulfilment", _S), ("reason", _S),
        ("weight", _D), ("weight_unit", _S), ("planned_miles", _D), ("lat", _D), ("lon", _D),
        ("tz_abbrev", _S), ("pay_component", _S), ("pay_amount", _MONEY)),
    "order_lines": _schema(
        ("order_id", _S), ("shipment_id", _S), ("line_no", _I), ("store_id", _L), ("channel", _S),
        ("client_id", _S), ("fulfilment", _S), ("placed_ts", _TS), ("slot_start", _TS), ("slot_end", _TS),
        ("promise_date", _DT), ("item_id", _L), ("department", _S), ("qty", _I), ("unit_price", _MONEY),
        ("line_status", _S), ("address_type", _S), ("shipment_status", _S), ("cancel_reason", _S),
        ("pick_start", _NTZ), ("pick_end", _NTZ), ("pick_due", _NTZ), ("record_ts", _TS)),
    "payments": _schema(
        ("payment_id", _L), ("courier_id", _S), ("trip_id", _S), ("order_id", _S), ("kind", _S),
        ("amount", _MONEY), ("bonus", _MONEY), ("tip", _MONEY), ("paid_on", _DT), ("trigger_id", _S),
        ("promo_name", _S)),
    "courier_sessions": _schema(
        ("courier_id", _S), ("activity", _S), ("start_ts", _TS), ("end_ts", _TS), ("store_id", _L)),
    "courier_history": _schema(
        ("courier_id", _S), ("market", _S), ("store_id", _L), ("valid_from", _DT), ("valid_to", _DT),
        ("deactivation", _S), ("enrolled_at", _TS)),
    "calendar": _schema(("cal_date", _DT), ("week_of_year", _I), ("year_start", _DT)),
    "delivery_rules": _schema(
        ("rule_no", _L), ("kind", _S), ("channel", _S), ("fulfilment", _S), ("client_id", _S), ("basis", _S),
        ("minutes", _I), ("phrase", _S), ("subcategory", _S), ("cause", _S)),
    "survey_answers": _schema(
        ("order_id", _S), ("shipment_id", _S), ("form", _S), ("question", _S), ("answer", _S),
        ("answered_on", _DT)),
}

# Records of the CSV exports that arrive in zip archives.
EXPORTED_RECORD = _schema(("record_id", _L), ("customer_id", _S), ("logged_on", _DT), ("amount", _MONEY), ("note", _S))

SUBSCRIBER_SOURCES = ("billing", "customer_information", "customer_rating", "device_information")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under `root` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))

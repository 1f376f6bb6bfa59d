"""Subscriber queries: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the raw input tables. Queries that publish a table write it under
the store folder (see `fjord.session.store_root`) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.functions.clean import normalize_columns
from fjord.plans import subscriber as sub
from fjord.session import configure, store_root
from fjord.sources import files, sinks
from fjord.sources.tables import EXPORTED_RECORD, SCHEMAS, SUBSCRIBER_SOURCES, read_table

CLEAN_OUTPUTS = {
    "clean_customer_information": ("customer_information", ["system_status", "connection_type"],
                                   "Customers with short phone numbers nulled, repeats and rows without id removed"),
    "clean_billing": ("billing", None,
                      "Bills with numeric amounts, missing amounts imputed with the customer mean, repeats removed"),
    "clean_customer_rating": ("customer_rating", ["rating"], "Ratings with repeats and rows without id removed"),
    "clean_device_information": ("device_information", ["brand_name"],
                                 "Devices with repeats and sparse rows removed and missing OS filled from vendor"),
}


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return normalize_columns(read_table(spark, root, name))


def _cleaned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The cleaned version of one subscriber source, computed from the raw table."""
    raw = _raw(spark, root, name)
    if name == "customer_information":
        return sub.clean_customers(raw)
    if name == "billing":
        return sub.clean_billing(raw)
    if name == "customer_rating":
        return sub.clean_ratings(raw)
    if name == "device_information":
        return sub.clean_devices(raw)
    raise KeyError(name)


def _before_rule(raw: DataFrame, name: str) -> DataFrame:
    if name == "customer_information":
        return sub.customers_before_id_rule(raw)
    if name == "customer_rating":
        return sub.ratings_before_id_rule(raw)
    if name == "device_information":
        return sub.devices_before_id_rule(raw)
    raise KeyError(name)


def store_cleaned(spark: SparkSession, raw: DataFrame, query: str, store: str) -> tuple[DataFrame, dict]:
    """Clean one raw source, store it (partitioned as configured) and log rule drops."""
    source, partition_by, comment = CLEAN_OUTPUTS[query]
    path = f"{store}/clean/{query}"
    counts: dict[str, int] = {}
    if source == "billing":
        cleaned = sub.clean_billing(raw)
        sinks.publish_table(spark, cleaned, query, path, "clean", comment, partition_by)
    else:
        kept, observation = sinks.filter_observed(_before_rule(raw, source), sub.customer_id_rule(), query)
        sinks.publish_table(spark, kept, query, path, "clean", comment, partition_by)
        counts = {k: int(v) for k, v in observation.get.items()}
        sinks.log_quality(spark, store, query, counts)
        cleaned = kept
    stored = sinks.published(spark, path).select(*cleaned.columns)
    return stored, counts


def _clean_query(spark: SparkSession, root: str, query: str) -> DataFrame:
    configure(spark)
    source = CLEAN_OUTPUTS[query][0]
    stored, _ = store_cleaned(spark, _raw(spark, root, source), query, store_root(spark, root))
    return stored


def clean_customer_information(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers, stored partitioned by status and connection type."""
    return _clean_query(spark, root, "clean_customer_information")


def clean_billing(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned bills with imputed amounts, stored."""
    return _clean_query(spark, root, "clean_billing")


def clean_customer_rating(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ratings, stored partitioned by rating."""
    return _clean_query(spark, root, "clean_customer_rating")


def clean_device_information(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned devices, stored partitioned by brand."""
    return _clean_query(spark, root, "clean_device_information")


def clean_plans(spark: SparkSession, root: str) -> DataFrame:
    """Plan tiers with one boolean per service."""
    configure(spark)
    return sub.clean_plans(read_table(spark, root, "plans"))


def _stored_exports(spark: SparkSession, root: str) -> DataFrame:
    """Unpack all archived CSV exports into a raw table partitioned by the exported table."""
    records = files.ingest_archives(read_table(configure(spark), root, "archives"), EXPORTED_RECORD)
    path = f"{store_root(spark, root)}/raw/exported_records"
    sinks.publish_table(spark, records, "exported_records", path, "raw", "Records of archived CSV exports", ["table_name"])
    return sinks.published(spark, path, records.schema).select(*records.columns)


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    """Records of all archived CSV exports, stored as a raw table; an archive that cannot be read is a row with its error."""
    return _stored_exports(spark, root)


def segment_complaint_report(spark: SparkSession, root: str) -> DataFrame:
    """Complaints and top-ups per customer value segment, from the archived exports.

    Stores each kind of record, and the archives that could not be read, as raw tables.
    """
    stored, folder = _stored_exports(spark, root), f"{store_root(spark, root)}/raw"
    fields = stored.select("table_name", *EXPORTED_RECORD.fieldNames()).filter(stored["error"].isNull())
    for kind in ("complaints", "topups"):
        sinks.publish_table(spark, fields.filter(F.col("table_name") == kind).drop("table_name"), kind, f"{folder}/{kind}", "raw",
                            f"Archived records of kind {kind}")
    sinks.publish_table(spark, stored.filter("error IS NOT NULL").select("archive", "member", "error"), "unreadable_archives",
                        f"{folder}/unreadable_archives", "raw", "Archives, or files in them, that could not be read")
    return sub.segment_complaint_report(fields, _cleaned(spark, root, "customer_information"))


def overdue_balances(spark: SparkSession, root: str) -> DataFrame:
    """What each customer owes past the due date, by age of the debt."""
    return sub.overdue_balances(_cleaned(spark, root, "billing"))


def customer_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer payment, plan, device and billing-frequency facts, stored as a fact table."""
    facts = sub.customer_facts(_cleaned(spark, root, "customer_information"),
                               _cleaned(spark, root, "billing"),
                               _cleaned(spark, root, "device_information"))
    path = f"{store_root(spark, root)}/fact/customer_facts"
    sinks.publish_table(spark, facts, "customer_facts", path, "fact",
                        "Payment behaviour, plan, devices and bill frequency per customer")
    return sinks.published(spark, path).select(*facts.columns)


def customer_facts_plan(spark: SparkSession, root: str) -> DataFrame:
    """The customer fact table as a plan, without storing it."""
    return sub.customer_facts(_cleaned(spark, root, "customer_information"),
                              _cleaned(spark, root, "billing"),
                              _cleaned(spark, root, "device_information"))


def value_segment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per value segment revenue, customers, ratings and billed customers, stored as a fact table."""
    facts = sub.value_segment_facts(_cleaned(spark, root, "customer_information"),
                                    _cleaned(spark, root, "billing"),
                                    _cleaned(spark, root, "customer_rating"))
    path = f"{store_root(spark, root)}/fact/value_segment_facts"
    sinks.publish_table(spark, facts, "value_segment_facts", path, "fact",
                        "Revenue, customers, ratings and billed customers per value segment")
    return sinks.published(spark, path).select(*facts.columns)


def value_segment_facts_plan(spark: SparkSession, root: str) -> DataFrame:
    """The value-segment fact table as a plan, without storing it."""
    return sub.value_segment_facts(_cleaned(spark, root, "customer_information"),
                                   _cleaned(spark, root, "billing"),
                                   _cleaned(spark, root, "customer_rating"))


def customer_csat(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per customer from the cleaned ratings."""
    return sub.customer_csat(_cleaned(spark, root, "customer_rating"))


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sum of all cleaned bill amounts, one row."""
    return sub.total_revenue(_cleaned(spark, root, "billing"))


def top_paying_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the largest billed totals."""
    return sub.top_paying_customers(_cleaned(spark, root, "billing"))


def lowest_paying_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the smallest billed totals; customers without amounts first."""
    return sub.lowest_paying_customers(_cleaned(spark, root, "billing"))


def average_bill(spark: SparkSession, root: str) -> DataFrame:
    """Mean cleaned bill per customer."""
    return sub.average_bill(_cleaned(spark, root, "billing"))


def payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned bill labelled Late or On-Time."""
    return sub.payment_status(_cleaned(spark, root, "billing"))


def revenue_by_connection(spark: SparkSession, root: str) -> DataFrame:
    """Billed revenue per connection type."""
    return sub.revenue_by_connection(_cleaned(spark, root, "billing"),
                                     _cleaned(spark, root, "customer_information"))


def customer_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Age and age band of every cleaned customer row."""
    return sub.customer_age_group(_cleaned(spark, root, "customer_information"))


def email_domains(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows per e-mail domain."""
    return sub.email_domains(_cleaned(spark, root, "customer_information"))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows per connection type and system status."""
    return sub.status_counts(_cleaned(spark, root, "customer_information"))


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with more than one distinct bill, with count and total."""
    return sub.repeat_customers(_cleaned(spark, root, "billing"))


def average_rating(spark: SparkSession, root: str) -> DataFrame:
    """Overall mean of the cleaned ratings, one row."""
    return sub.average_rating(_cleaned(spark, root, "customer_rating"))


def best_worst_segment(spark: SparkSession, root: str) -> DataFrame:
    """Value segments with the highest and the lowest mean rating."""
    return sub.best_worst_segment(_cleaned(spark, root, "customer_information"),
                                  _cleaned(spark, root, "customer_rating"))


def popular_devices(spark: SparkSession, root: str) -> DataFrame:
    """Most common device brand and most common model."""
    return sub.popular_devices(_cleaned(spark, root, "device_information"))


def billing_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    """Total billed and mean rating per customer having both."""
    return sub.billing_vs_rating(_cleaned(spark, root, "billing"), _cleaned(spark, root, "customer_rating"))


def feedback_issues(spark: SparkSession, root: str) -> DataFrame:
    """Ratings whose feedback contains a complaint word as a whole token."""
    return sub.feedback_issues(_cleaned(spark, root, "customer_rating"))


def billing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bill count, total and mean bill per customer."""
    return sub.billing_summary(_cleaned(spark, root, "billing"))


def os_brand_counts(spark: SparkSession, root: str) -> DataFrame:
    """Devices per operating system and brand, for known operating systems."""
    return sub.os_brand_counts(_cleaned(spark, root, "device_information"))


def bill_history(spark: SparkSession, root: str) -> DataFrame:
    """Each bill with the customer's previous amount and running mean to date."""
    return sub.bill_history(_cleaned(spark, root, "billing"))


def above_average_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with more bills than the mean bill count, with their mean bill."""
    return sub.above_average_buyers(_cleaned(spark, root, "billing"))


# ---------------------------------------------------------------- layered refresh

def land_raw_subscriber_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the four raw sources with declared schemas and normalised names, one table each."""
    configure(spark)
    store = store_root(spark, root)
    rows = []
    for name in SUBSCRIBER_SOURCES:
        raw = normalize_columns(spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet"))
        n = sinks.publish_table(spark, raw, name, f"{store}/raw/{name}", "raw",
                                f"Raw {name.replace('_', ' ')} as delivered, names normalised")
        rows.append((name, n))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def refresh_subscriber_layers(spark: SparkSession, root: str) -> DataFrame:
    """Publish raw, cleaned and fact tables in dependency order; one row per table.

    Each cleaned table reads the stored raw table, and the fact tables read the
    stored cleaned tables, so a failure leaves the earlier layers in place and a
    rerun replaces every table.
    """
    configure(spark)
    store = store_root(spark, root)
    report: list[tuple[str, str, int]] = []
    for name, n in land_raw_subscriber_tables(spark, root).collect():
        report.append((name, "raw", n))
    for query, (source, _, _) in CLEAN_OUTPUTS.items():
        raw = sinks.published(spark, f"{store}/raw/{source}")
        stored, _ = store_cleaned(spark, raw, query, store)
        report.append((query, "clean", sinks.published(spark, f"{store}/clean/{query}").count()))

    def clean(q: str) -> DataFrame:
        cols = read_table_columns(source_of(q))
        return sinks.published(spark, f"{store}/clean/{q}").select(*cols)

    facts = {
        "customer_facts": (sub.customer_facts(clean("clean_customer_information"), clean("clean_billing"),
                                              clean("clean_device_information")),
                           "Payment behaviour, plan, devices and bill frequency per customer"),
        "value_segment_facts": (sub.value_segment_facts(clean("clean_customer_information"),
                                                        clean("clean_billing"), clean("clean_customer_rating")),
                                "Revenue, customers, ratings and billed customers per value segment"),
    }
    for name, (df, comment) in facts.items():
        n = sinks.publish_table(spark, df, name, f"{store}/fact/{name}", "fact", comment)
        report.append((name, "fact", n))
    return spark.createDataFrame(report, "table_name string, layer string, rows bigint")


def source_of(query: str) -> str:
    """Raw source table a cleaning query reads."""
    return CLEAN_OUTPUTS[query][0]


def read_table_columns(source: str) -> list[str]:
    """Column order of a cleaned table."""
    if source == "device_information":
        return list(sub.DEVICE_COLUMNS)
    return [f.name for f in SCHEMAS[source].fields]


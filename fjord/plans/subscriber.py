"""Subscriber analytics: cleaning, per-customer and per-segment facts, insights.

Every function takes and returns DataFrames. Aggregates are computed per customer
first and joined afterwards, so no join multiplies bill rows, and hot customers
(one id may hold a large share of the bills) are reduced by partial aggregation
before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjord.functions.clean import count_non_null, fill_from_mapping, null_if_short, text_to_double
from fjord.operators.windows import lag_over_ranges

# Operating-system names filled in from the vendor when the name is missing.
OS_BY_VENDOR = {"Norva Labs": "NorvaOS", "Helix Group": "Helix"}

# Complaint words looked for as whole, case-sensitive tokens of the feedback text.
COMPLAINT_TERMS = ("issue", "Not happy", "facing", "trouble")

DEVICE_COLUMNS = ["customer_id", "brand_name", "model_name", "os_name", "os_vendor"]

ID_RULE = "customer_id_not_null"


# ---------------------------------------------------------------- cleaning

def clean_customers(raw: DataFrame) -> DataFrame:
    """NULL phone numbers under ten digits, drop exact repeats, then rows without id.

    Use `customer_id_rule()` with `fjord.sources.sinks.filter_observed` to count the
    rows the id rule drops; this function applies the rule directly.
    """
    fixed = raw.withColumn("customer_phone", null_if_short("customer_phone", 10))
    return fixed.dropDuplicates().filter(F.col("customer_id").isNotNull())


def customers_before_id_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("customer_phone", null_if_short("customer_phone", 10)).dropDuplicates()


def customer_id_rule() -> dict[str, Column]:
    return {ID_RULE: F.col("customer_id").isNotNull()}


def clean_billing(raw: DataFrame) -> DataFrame:
    """Amount text to double, impute the customer's mean, then drop exact repeats.

    The mean is taken over all rows of the customer before repeats are removed, so
    repeated bills weigh in; NULL customer ids form one group; a group without any
    amount stays NULL. The per-customer means are a partial aggregate joined back
    null-safely, which splits a hot customer across tasks instead of buffering it
    in one window partition.
    """
    parsed = raw.withColumn("bill_amount", text_to_double("bill_amount"))
    means = parsed.groupBy("customer_id").agg(F.avg("bill_amount").alias("_mean_amount"))
    joined = parsed.join(means.withColumnRenamed("customer_id", "_cid"),
                         parsed["customer_id"].eqNullSafe(F.col("_cid")), "left")
    filled = joined.withColumn("bill_amount", F.coalesce("bill_amount", "_mean_amount"))
    return filled.select("billing_id", "customer_id", "billing_date", "due_date", "payment_date",
                         "bill_amount").dropDuplicates()


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Drop exact repeats, then rows without a customer id."""
    return raw.dropDuplicates().filter(F.col("customer_id").isNotNull())


def ratings_before_id_rule(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates()


def devices_before_id_rule(raw: DataFrame) -> DataFrame:
    deduped = raw.select(*DEVICE_COLUMNS).dropDuplicates()
    dense = deduped.filter(count_non_null(DEVICE_COLUMNS) >= 3)
    return dense.withColumn("os_name", fill_from_mapping("os_name", "os_vendor", OS_BY_VENDOR))


def clean_devices(raw: DataFrame) -> DataFrame:
    """Drop repeats, rows with under three values, fill the OS from the vendor, drop rows without id.

    Rows that become equal through the OS fill are kept, as the fill runs after the
    duplicate removal.
    """
    return devices_before_id_rule(raw).filter(F.col("customer_id").isNotNull())


def clean_plans(raw: DataFrame) -> DataFrame:
    """Plan tiers: normalised column names, Yes/No flags as booleans, repeats dropped."""
    from fjord.functions.clean import normalize_columns
    # Exports run the words of a header together.
    named = normalize_columns(raw, {name.replace("_", ""): name for name in (
        "voice_service", "mobile_data", "spam_detection", "fraud_prevention")})
    flags = [c for c in named.columns if c != "tier"]
    typed = named.select(
        F.trim("tier").alias("tier"),
        *[F.when(F.lower(F.trim(c)) == "yes", True).when(F.lower(F.trim(c)) == "no", False).alias(c)
          for c in flags])
    return typed.dropDuplicates()


# ---------------------------------------------------------------- customer facts

def billing_per_customer(billing: DataFrame) -> DataFrame:
    """One pass over cleaned bills: every per-customer billing measure of the fact table.

    The mean gap between bills, with the first bill counting 1 day, telescopes to
    (last date - first date + 1) / number of bills, so it needs no window.
    """
    return (billing.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_if(F.col("payment_date") > F.col("due_date")).alias("total_delayed_payments"),
                 F.count_if(F.col("due_date") > F.col("billing_date")).alias("total_ontime_payments"),
                 F.avg("bill_amount").alias("avg_bill_value"),
                 ((F.datediff(F.max("billing_date"), F.min("billing_date")) + 1)
                  / F.count("billing_date")).alias("avg_frequency_rate"),
                 F.max("billing_date").alias("_latest")))


def customer_tier(customers: DataFrame) -> DataFrame:
    """Smallest value segment per customer (a total order instead of an arbitrary pick)."""
    return customers.groupBy("customer_id").agg(F.min("value_segment").alias("customer_plan"))


def customer_devices(devices: DataFrame) -> DataFrame:
    """brand,model of each device, sorted by code point and joined by commas; repeats kept."""
    pair = F.concat_ws(",", "brand_name", "model_name")
    return (devices.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.concat_ws(",", F.array_sort(F.collect_list(pair))).alias("devices")))


def customer_facts(customers: DataFrame, billing: DataFrame, devices: DataFrame) -> DataFrame:
    """Payment behaviour, plan, devices, bill value and frequency per customer.

    Only customers present in all three inputs appear. Each input is reduced to one
    row per customer before the two joins.
    """
    b = billing_per_customer(billing)
    out = b.join(customer_tier(customers), "customer_id").join(customer_devices(devices), "customer_id")
    return out.select(
        "customer_id", "total_delayed_payments", "total_ontime_payments", "customer_plan", "devices",
        "avg_bill_value", "avg_frequency_rate",
        (F.col("avg_bill_value") * F.col("avg_frequency_rate")).alias("average_product"),
        F.month("_latest").alias("latest_month"), F.year("_latest").alias("latest_year"))


def customer_csat(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("customer_id").agg(F.avg("rating").alias("csat_score"))


# ---------------------------------------------------------------- segment facts

def value_segment_facts(customers: DataFrame, billing: DataFrame, ratings: DataFrame) -> DataFrame:
    """Revenue, customer rows, mean rating (twice) and billed customers per value segment.

    Joins are inner on customer id, so an id on several customer rows counts once per
    row. Bills and ratings are first reduced to one row per customer; the sums over
    the joins are then sums of those per-customer totals. Segments missing from any
    part are left out, and a NULL segment never appears.
    """
    bills = (billing.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.sum("bill_amount").alias("_amount"), F.count(F.lit(1)).alias("_bills")))
    rates = (ratings.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.sum("rating").alias("_rating_sum"), F.count("rating").alias("_rating_n")))
    seg = customers.select("customer_id", "value_segment")
    revenue = (seg.join(bills, "customer_id").groupBy("value_segment")
               .agg(F.sum("_amount").alias("total_revenue"),
                    F.count_distinct("customer_id").alias("inactive_customers")))
    counted = seg.groupBy("value_segment").agg(F.count("customer_id").alias("num_customers"))
    rated = (seg.join(rates, "customer_id").groupBy("value_segment")
             .agg((F.sum("_rating_sum") / F.sum("_rating_n")).alias("rating_by_value_segments")))
    out = revenue.join(counted, "value_segment").join(rated, "value_segment")
    return out.select("value_segment", "total_revenue", "num_customers", "rating_by_value_segments",
                      "inactive_customers", F.col("rating_by_value_segments").alias("csat_score"))


# ---------------------------------------------------------------- insights

def total_revenue(billing: DataFrame) -> DataFrame:
    return billing.agg(F.sum("bill_amount").alias("total_revenue"))


def customer_totals(billing: DataFrame) -> DataFrame:
    return billing.groupBy("customer_id").agg(F.sum("bill_amount").alias("total"))


def top_paying_customers(billing: DataFrame, k: int = 10) -> DataFrame:
    """The k largest totals; NULL totals last, ties by customer id (NULL first)."""
    return (customer_totals(billing)
            .orderBy(F.col("total").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
            .limit(k))


def lowest_paying_customers(billing: DataFrame, k: int = 10) -> DataFrame:
    """The k smallest totals; customers without any amount come first."""
    return (customer_totals(billing)
            .orderBy(F.col("total").asc_nulls_first(), F.col("customer_id").asc_nulls_first())
            .limit(k))


def average_bill(billing: DataFrame) -> DataFrame:
    return billing.groupBy("customer_id").agg(F.avg("bill_amount").alias("average_bill_amount"))


def payment_status(billing: DataFrame) -> DataFrame:
    """'Late' when paid after the due date, otherwise 'On-Time' (unpaid bills too)."""
    late = F.coalesce(F.col("payment_date") > F.col("due_date"), F.lit(False))
    return billing.select("billing_id", "customer_id", "due_date", "payment_date",
                          F.when(late, "Late").otherwise("On-Time").alias("payment_status"))


def revenue_by_connection(billing: DataFrame, customers: DataFrame) -> DataFrame:
    bills = billing.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("bill_amount").alias("_amount"))
    return (customers.select("customer_id", "connection_type").join(bills, "customer_id")
            .groupBy("connection_type").agg(F.sum("_amount").alias("total_bill_amount")))


def customer_age_group(customers: DataFrame, as_of: _dt.date = _dt.date(2024, 5, 19)) -> DataFrame:
    """Age in calendar years (birthday ignored) and its band; under 16 and NULL fall in '60+'."""
    age = (F.lit(as_of.year) - F.year("dob")).cast("int")
    band = (F.when((age >= 16) & (age < 26), "16-25")
            .when((age >= 26) & (age <= 40), "26-40")
            .when((age >= 41) & (age <= 60), "41-60")
            .otherwise("60+"))
    return customers.select("customer_id", "dob", age.alias("age"), band.alias("age_group"))


def email_domains(customers: DataFrame) -> DataFrame:
    """Customer rows per e-mail domain (text between the first and any second '@')."""
    domain = F.get(F.split("customer_email", "@"), 1)
    return customers.groupBy(domain.alias("email_domain")).agg(F.count(F.lit(1)).alias("count"))


def status_counts(customers: DataFrame) -> DataFrame:
    return customers.groupBy("connection_type", "system_status").agg(F.count(F.lit(1)).alias("count"))


def repeat_customers(billing: DataFrame) -> DataFrame:
    return (billing.groupBy("customer_id")
            .agg(F.count_distinct("billing_id").alias("num_purchases"),
                 F.sum("bill_amount").alias("total_bill_amount"))
            .filter(F.col("num_purchases") > 1))


def average_rating(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.avg("rating").alias("average_rating"))


def best_worst_segment(customers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Segments with the highest and the lowest mean rating; ties to the smallest segment."""
    rates = ratings.groupBy("customer_id").agg(F.sum("rating").alias("_s"), F.count("rating").alias("_n"))
    means = (customers.select("customer_id", "value_segment").join(rates, "customer_id")
             .groupBy("value_segment").agg((F.sum("_s") / F.sum("_n")).alias("average_rating"))
             .filter(F.col("average_rating").isNotNull()))
    seg = F.col("value_segment").asc_nulls_first()
    best = means.orderBy(F.col("average_rating").desc(), seg).limit(1).withColumn("rank", F.lit("best"))
    worst = means.orderBy(F.col("average_rating").asc(), seg).limit(1).withColumn("rank", F.lit("worst"))
    return best.unionByName(worst).select("rank", "value_segment", "average_rating")


def popular_devices(devices: DataFrame) -> DataFrame:
    """Most common brand and model; NULL is a value and can win; ties to the smallest value."""
    def top(col: str, label: str) -> DataFrame:
        counts = devices.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
        return (counts.orderBy(F.col("count").desc(), F.col("value").asc_nulls_first()).limit(1)
                .select(F.lit(label).alias("attribute"), "value", "count"))
    return top("brand_name", "brand").unionByName(top("model_name", "model"))


def billing_vs_rating(billing: DataFrame, ratings: DataFrame) -> DataFrame:
    """Total billed and mean rating per customer having both; each side aggregated first."""
    bills = billing.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("bill_amount").alias("total_bill_amount"))
    rates = ratings.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.avg("rating").alias("average_rating"))
    return bills.join(rates, "customer_id")


def feedback_issues(ratings: DataFrame, terms=COMPLAINT_TERMS) -> DataFrame:
    """Ratings whose feedback, split on single spaces, has a token equal to a term."""
    tokens = F.split("feedback", " ")
    wanted = F.array(*[F.lit(t) for t in terms])
    return ratings.filter(F.coalesce(F.arrays_overlap(tokens, wanted), F.lit(False))).select(
        "customer_id", "feedback")


def billing_summary(billing: DataFrame) -> DataFrame:
    return billing.groupBy("customer_id").agg(
        F.count("billing_id").alias("number_of_bills"),
        F.sum("bill_amount").alias("total_bill_amount"),
        F.avg("bill_amount").alias("average_bill_amount"))


def os_brand_counts(devices: DataFrame) -> DataFrame:
    return (devices.filter(F.col("os_name").isNotNull())
            .groupBy("os_name", "brand_name").agg(F.count(F.lit(1)).alias("device_count"))
            .orderBy("os_name", F.col("brand_name").asc_nulls_first()))


def bill_history(billing: DataFrame) -> DataFrame:
    """Each bill with the previous amount and the running mean of bills up to its date.

    The running mean is computed on one row per (customer, date) and joined back, so
    the ordered window touches dates rather than bills and rows on the same date share
    one value. The previous amount (ordered by date, id, amount) comes from a lag over
    range partitions, so a customer holding a large share of all bills is spread over
    many tasks.
    """
    daily = billing.groupBy("customer_id", "billing_date").agg(
        F.sum("bill_amount").alias("_s"), F.count("bill_amount").alias("_n"))
    upto = Window.partitionBy("customer_id").orderBy("billing_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        F.col("customer_id").alias("_cid"), F.col("billing_date").alias("_bd"),
        (F.sum("_s").over(upto) / F.sum("_n").over(upto)).alias("avg_bill_amount"))
    with_prev = lag_over_ranges(billing, ["customer_id"], ["billing_date", "billing_id", "bill_amount"],
                                "bill_amount", "previous_bill_amount")
    joined = with_prev.join(
        running, with_prev["customer_id"].eqNullSafe(running["_cid"])
        & (with_prev["billing_date"] == running["_bd"]), "left")
    return joined.select("customer_id", "billing_id", "billing_date", "bill_amount", "avg_bill_amount",
                         "previous_bill_amount")


def above_average_buyers(billing: DataFrame) -> DataFrame:
    """Customers with more bills than the mean bill count, with their mean bill.

    The mean over groups is one row, attached with a broadcast cross join.
    """
    per = billing.groupBy("customer_id").agg(
        F.count("billing_id").alias("purchase_count"), F.avg("bill_amount").alias("avg_purchase_amount"))
    mean = per.agg(F.avg("purchase_count").alias("_m"))
    return (per.crossJoin(F.broadcast(mean)).filter(F.col("purchase_count") > F.col("_m"))
            .select("customer_id", "purchase_count", "avg_purchase_amount"))


def overdue_balances(billing: DataFrame, as_of: _dt.date = _dt.date(2024, 5, 19)) -> DataFrame:
    """What each customer owes past the due date, by age of the debt.

    A bill counts if it was billed by `as_of`, due before it and not paid by then. Bills without a customer
    form one row.
    """
    day = F.lit(as_of)
    unpaid = F.col("payment_date").isNull() | (F.col("payment_date") > day)
    overdue = billing.filter((F.col("billing_date") <= day) & (F.col("due_date") < day) & unpaid)
    age, amount = F.datediff(day, "due_date"), F.coalesce("bill_amount", F.lit(0.0))
    ages = {"owed_30": age <= 30, "owed_60": age.between(31, 60), "owed_90": age.between(61, 90), "owed_older": age > 90}
    sums = overdue.groupBy("customer_id").agg(
        F.count("*").alias("bills"), *[F.sum(F.when(inside, amount).otherwise(0.0)).alias(name) for name, inside in ages.items()],
        F.min("due_date").alias("oldest_due"))
    return sums.select("customer_id", "bills", *ages, sum((F.col(name) for name in ages), F.lit(0.0)).alias("owed"), "oldest_due")


def _tier_name(text: Column) -> Column:
    return F.replace(F.lower(F.trim(text)), F.lit(" "), F.lit("_"))


def unprotected_call_receivers(metrics: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers whose phone received suspected fraud calls and none of whose rows has a plan with fraud prevention.

    One row per customer and phone; calls and user_reported are summed over all reasons.
    """
    received = metrics.groupBy(F.col("receiver_number").alias("customer_phone")).agg(
        F.sum("count_of_suspected_reasons").alias("calls"), F.sum("times_user_reported").alias("user_reported"))
    safe = plans.filter("fraud_prevention").select(_tier_name(F.col("tier")).alias("_tier")).distinct()
    protected = customers.join(safe, _tier_name(F.col("value_segment")) == F.col("_tier"), "left_semi").select("customer_id")
    return (customers.select("customer_id", "customer_phone").distinct().join(protected, "customer_id", "left_anti")
            .join(received, "customer_phone").select("customer_id", "customer_phone", "calls", "user_reported"))


def segment_complaint_report(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Complaints and top-ups per customer value segment.

    records: table_name (complaints or topups), customer_id, amount and the other exported fields; equal ones of
    a kind count once. Records of unknown customers count in the row without a segment. They are summed by
    customer before the join, so that many records without one stay together in a single row.
    """
    complaint = F.col("table_name") == "complaints"
    sums = records.filter(F.col("table_name").isin("complaints", "topups")).dropDuplicates().groupBy("customer_id").agg(
        F.count_if(complaint).alias("complaints"), F.sum(F.when(~complaint, F.col("amount"))).alias("topup_amount"))
    known = customers.groupBy("customer_id").agg(F.max("value_segment").alias("value_segment"), F.lit(1).alias("_known"))
    return known.join(sums, "customer_id", "full").groupBy("value_segment").agg(
        F.count("_known").alias("customers"), F.coalesce(F.sum("complaints"), F.lit(0)).alias("complaints"),
        F.count_if(F.col("_known").isNotNull() & (F.col("complaints") > 0)).alias("complainers"),
        F.coalesce(F.sum("topup_amount"), F.lit(0)).cast("decimal(18,2)").alias("topup_amount"))

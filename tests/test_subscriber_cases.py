"""Hand-computed cases for subscriber cleaning, facts and insights."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest

from fjord.functions.clean import normalize_columns
from fjord.plans import subscriber as sub
from fjord.sources.tables import SCHEMAS

D = dt.date


def bills(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["billing"])


def test_imputation_uses_mean_before_repeats_are_removed(spark):
    # one customer: a bill of 10 twice (identical rows), 40, and an unreadable '?'
    raw = bills(spark, [("b1", "c1", D(2024, 1, 1), D(2024, 1, 10), None, "10"),
                        ("b1", "c1", D(2024, 1, 1), D(2024, 1, 10), None, "10"),
                        ("b2", "c1", D(2024, 2, 1), D(2024, 2, 10), None, " 40 "),
                        ("b3", "c1", D(2024, 3, 1), D(2024, 3, 10), None, "?")])
    got = sorted(r.bill_amount for r in sub.clean_billing(raw).collect())
    assert got == [10.0, 20.0, 40.0]


def test_null_customers_form_one_group_and_all_null_group_stays_null(spark):
    raw = bills(spark, [("b1", None, D(2024, 1, 1), None, None, "4"),
                        ("b2", None, D(2024, 1, 2), None, None, None),
                        ("b3", "c9", D(2024, 1, 3), None, None, "?")])
    got = {r.billing_id: r.bill_amount for r in sub.clean_billing(raw).collect()}
    assert got == {"b1": 4.0, "b2": 4.0, "b3": None}


def test_short_phone_is_nulled_and_row_kept(spark):
    raw = spark.createDataFrame([("c1", None, None, 123456789, None, None, None, None),
                                 ("c2", None, None, 1234567890, None, None, None, None),
                                 (None, None, None, 1234567890, None, None, None, None)],
                                SCHEMAS["customer_information"])
    got = {r.customer_id: r.customer_phone for r in sub.clean_customers(raw).collect()}
    assert got == {"c1": None, "c2": 1234567890}


def test_device_fill_after_dedupe_keeps_new_duplicates(spark):
    raw = spark.createDataFrame([("c1", "B", "M", None, "Norva Labs"), ("c1", "B", "M", "NorvaOS", "Norva Labs"),
                                 ("c2", None, None, None, "x"), ("c3", "B", None, None, "Helix Group")],
                                SCHEMAS["device_information"])
    got = sorted((r.customer_id, r.os_name) for r in sub.clean_devices(raw).collect())
    assert got == [("c1", "NorvaOS"), ("c1", "NorvaOS"), ("c3", "Helix")]


def test_delayed_and_on_time_counts_and_frequency(spark):
    cust = spark.createDataFrame([("c1", "n", "e@x", 1234567890, D(1990, 1, 1), "Active", "Prepaid", "Tier 2"),
                                  ("c1", "n", "e@x", 1234567890, D(1990, 1, 1), "Active", "Prepaid", "Tier 1")],
                                 SCHEMAS["customer_information"])
    bill = spark.createDataFrame([("b1", "c1", D(2024, 1, 1), D(2024, 1, 15), D(2024, 1, 20), 100.0),
                                  ("b2", "c1", D(2024, 1, 31), D(2024, 1, 31), None, 200.0)],
                                 "billing_id string, customer_id string, billing_date date, due_date date, "
                                 "payment_date date, bill_amount double")
    dev = spark.createDataFrame([("c1", "b", "m", None, None), ("c1", "a", None, None, None),
                                 ("c1", None, None, "os", None)], SCHEMAS["device_information"])
    row = sub.customer_facts(cust, bill, dev).collect()[0]
    assert (row.total_delayed_payments, row.total_ontime_payments) == (1, 1)
    assert row.avg_bill_value == 150.0 and row.avg_frequency_rate == 15.5 and row.average_product == 2325.0
    assert row.customer_plan == "Tier 1" and row.devices == ",a,b,m"
    assert (row.latest_month, row.latest_year) == (1, 2024)


@pytest.mark.parametrize("born, band", [(2009, "60+"), (2008, "16-25"), (1964, "41-60"), (1963, "60+"),
                                        (None, "60+"), (1998, "26-40"), (1999, "16-25")])
def test_age_bands(spark, born, band):
    dob = D(born, 12, 31) if born else None
    df = spark.createDataFrame([("c", None, None, None, dob, None, None, None)], SCHEMAS["customer_information"])
    assert sub.customer_age_group(df, D(2024, 5, 19)).collect()[0].age_group == band


def test_running_mean_shares_a_date(spark):
    df = spark.createDataFrame([("b1", "c", D(2024, 1, 1), None, None, 10.0),
                                ("b2", "c", D(2024, 1, 1), None, None, 30.0),
                                ("b3", "c", D(2024, 1, 2), None, None, 50.0)],
                               "billing_id string, customer_id string, billing_date date, due_date date, "
                               "payment_date date, bill_amount double")
    got = {r.billing_id: (r.avg_bill_amount, r.previous_bill_amount) for r in sub.bill_history(df).collect()}
    assert got == {"b1": (20.0, None), "b2": (20.0, 10.0), "b3": (30.0, 30.0)}


def test_complaint_terms_match_whole_case_sensitive_tokens(spark):
    df = spark.createDataFrame([("c1", 1, "an issue here", None), ("c2", 1, "Issue", None),
                                ("c3", 1, "issues", None), ("c4", 1, "Not happy", None), ("c5", 1, None, None)],
                               SCHEMAS["customer_rating"])
    assert [r.customer_id for r in sub.feedback_issues(df).collect()] == ["c1"]


def test_top_k_orders_nulls_and_ties(spark):
    df = spark.createDataFrame([("b", "c2", D(2024, 1, 1), None, None, 5.0), ("b", "c1", D(2024, 1, 1), None, None, 5.0),
                                ("b", None, D(2024, 1, 1), None, None, None), ("b", "c3", D(2024, 1, 1), None, None, 9.0)],
                               "billing_id string, customer_id string, billing_date date, due_date date, "
                               "payment_date date, bill_amount double")
    assert [r.customer_id for r in sub.top_paying_customers(df, 3).collect()] == ["c3", "c1", "c2"]
    assert [r.customer_id for r in sub.lowest_paying_customers(df, 2).collect()] == [None, "c1"]


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Full Name` int, full_name int")
    with pytest.raises(ValueError):
        normalize_columns(df)
    assert normalize_columns(spark.createDataFrame([(1,)], "`Voice Service` int")).columns == ["voice_service"]


def test_range_partitioned_lag_equals_window_lag_with_a_hot_key(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from fjord.operators.windows import lag_over_ranges
    rng = random.Random(3)
    # made-up bills: customer 'hot' holds most rows, NULL customers form one group
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), f"b{i:04d}", rng.randint(0, 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "customer_id string, billing_id string, amount int")
    got = lag_over_ranges(df, ["customer_id"], ["billing_id"], "amount", "prev", partitions=7)
    w = Window.partitionBy("customer_id").orderBy("billing_id")
    want = df.withColumn("prev", F.lag("amount").over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_range_partitioned_running_sum_equals_window_sum(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from fjord.operators.windows import range_partitioned, running_sum_in_ranges
    rng = random.Random(9)
    # made-up flags: key 'hot' holds most rows
    rows = [(rng.choice(["hot"] * 6 + ["a", "b"]), i, rng.randint(0, 1)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, pos int, flag int")
    got = running_sum_in_ranges(range_partitioned(df, ["k"], ["pos"], 6), ["k"], ["pos"], "flag", "n").drop("_pid")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.sum("flag").over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_plan_tiers_from_a_csv_with_a_byte_order_mark(spark, scratch):
    import os
    import uuid

    from fjord.sources.files import csv_scan
    folder = f"{scratch}/plans_{uuid.uuid4().hex}"
    os.makedirs(folder)
    # made-up plan tiers; the header has spaces and the file starts with a byte-order mark
    with open(f"{folder}/Plans.csv", "w", encoding="utf-8-sig") as fh:
        fh.write("tier,Voice Service,Mobile Data\ntier_1,Yes,Yes\ntier_2,Yes,No\ntier_2,Yes,No\n")
    plans = sub.clean_plans(csv_scan(spark, folder))
    assert plans.columns == ["tier", "voice_service", "mobile_data"]
    assert sorted(map(tuple, plans.collect())) == [("tier_1", True, True), ("tier_2", True, False)]


def test_archived_records_keep_quoted_line_breaks(spark):
    from fjord.sources.files import ingest_archives
    from fjord.sources.tables import EXPORTED_RECORD
    # made-up exports: a byte-order mark, both kinds of line end, quotes, an odd column order and a broken number
    members = {
        "export/complaints.csv": '\ufeffRecord Id,Customer Id,Logged On,Amount,Note\r\n'
                                 '1,c1,2024-05-02,12.58,"slow, then\n""gone"""\r\n\r\n2,,,,\r\n',
        "export/complaints.2.csv": "Note,Record Id\nlate,3\nearly,x\n",
        "export/readme.txt": "no table\n", "export/empty.csv": ""}
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    files = spark.createDataFrame([("a.zip", bytearray(data.getvalue())), ("b.zip", None)], "path string, content binary")
    got = ingest_archives(files, EXPORTED_RECORD).drop("archive", "member").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("complaints", None, 1, "c1", D(2024, 5, 2), Decimal("12.58"), 'slow, then\n"gone"'),
        ("complaints", None, 2, None, None, None, None),
        ("complaints", None, 3, None, None, None, "late"), ("complaints", None, None, None, None, None, "early")], key=repr)


def test_all_archived_records_arrive(spark, tiny):
    from fjord.queries.subscriber import clean_plans, ingest_archives
    from fjord.sources.tables import read_table
    want = []
    for row in read_table(spark, tiny, "archives").collect():
        with zipfile.ZipFile(io.BytesIO(row.content)) as archive:
            for name in archive.namelist():
                if name.endswith(".csv"):
                    text = archive.read(name).decode("utf-8-sig")
                    want += [(name, r["Record Id"], r["Note"]) for r in csv.DictReader(io.StringIO(text, newline=""))]
    got = ingest_archives(spark, tiny).select("member", "record_id", "note").collect()
    assert sorted((r.member, str(r.record_id), r.note or "") for r in got) == sorted(want)
    plans = clean_plans(spark, tiny)
    assert plans.count() == plans.select("tier").distinct().count() == 5
    assert dict(plans.dtypes)["voice_service"] == "boolean"

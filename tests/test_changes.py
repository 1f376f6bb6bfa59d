"""Tables kept by changed rows, archives that cannot be read, and the complaint report."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from fjord.plans import subscriber as sub
from fjord.sources import changes
from fjord.sources.files import ingest_archives
from fjord.sources.tables import EXPORTED_RECORD

D = dt.date


def test_latest_rows_with_repeated_batches_and_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(changes, "SNAPSHOT_EVERY", 3)
    path, want = f"{scratch}/changes", {}
    for number in range(8):
        rows = [(k, None if k % 2 else "x", number * 10 + k) for k in range(number % 4, 5)]
        want |= {(k, x): n for k, x, n in rows}
        frame = spark.createDataFrame(rows, "k int, reason string, n int")
        changes.add_changes(frame, path, ["k", "reason"], number)
        changes.add_changes(frame.limit(0), path, ["k", "reason"], number)  # the same batch again after a stop
        found = changes.read_latest(spark, path, ["k", "reason"])
        assert found.columns == ["k", "reason", "n"]
        assert {(r.k, r.reason): r.n for r in found.collect()} == want
    assert len(changes._writes(spark, path)) == 3


def test_snapshots_replace_each_other_under_readers(spark, scratch):
    path = f"{scratch}/snapshots"
    changes.add_snapshot(spark.range(3), path)
    reader = changes.read_latest(spark, path)
    changes.add_snapshot(spark.range(5), path)
    assert (reader.count(), changes.read_latest(spark, path).count()) == (3, 5)


def archive(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, content in members.items():
            file.writestr(f"in/{name}.csv", content)
    return out.getvalue()


def test_damaged_archives_are_reported(spark):
    # Made-up exports: one whole, one cut short, one that is no archive, one with bytes that are no text.
    head = b"record_id,customer_id\n1,c\n"
    good = archive(complaints=head)
    frame = spark.createDataFrame([("good", good), ("short", good[:-30]), ("none", b"hello"), ("bytes", archive(topups=head + b"2,\xff\n")),
                                   ("empty", None)], "path string, content binary")
    found = ingest_archives(frame, EXPORTED_RECORD).collect()
    assert [(r.archive, r.record_id, r.customer_id) for r in found if not r.error] == [("good", 1, "c")]
    assert {r.archive for r in found if r.error} == {"short", "none", "bytes"}


def test_complaints_add_up_over_segments(spark):
    records = spark.createDataFrame(
        [("complaints", 1, "a", None), ("complaints", 1, "a", None), ("topups", 1, "a", 5.0), ("topups", 2, "b", None), ("complaints", 2, "gone", None),
         ("complaints", 3, None, None), ("complaints", 4, "d", None), ("notes", 5, "a", 9.0)],
        "table_name string, record_id long, customer_id string, amount double")
    customers = spark.createDataFrame([("a", "Tier 1"), ("a", "Tier 2"), ("b", "Tier 2"), ("c", "Tier 3"), ("d", None)],
                                      "customer_id string, value_segment string")
    got = {r.value_segment: tuple(r)[1:] for r in sub.segment_complaint_report(records, customers).collect()}
    assert got == {"Tier 2": (2, 1, 1, 5), "Tier 3": (1, 0, 0, 0), None: (1, 3, 1, 0)}


def test_balances_by_age(spark):
    as_of, rows = D(2024, 5, 19), []
    for days, paid, amount in ((0, None, 1.0), (1, None, 2.0), (30, as_of, 4.0), (30, D(2024, 5, 20), 8.0), (31, None, 16.0), (90, None, None), (91, None, 32.0)):
        rows.append(("c", D(2024, 1, 1), as_of - dt.timedelta(days=days), paid, amount))
    rows += [("c", D(2024, 5, 20), D(2024, 5, 1), None, 64.0), (None, D(2024, 1, 1), D(2024, 5, 1), None, 3.0), ("d", D(2024, 1, 1), None, None, 5.0)]
    billing = spark.createDataFrame(rows, "customer_id string, billing_date date, due_date date, payment_date date, bill_amount double")
    got = {r.customer_id: tuple(r)[1:] for r in sub.overdue_balances(billing).collect()}
    assert got == {"c": (5, 10, 16, 0, 32, 58, D(2024, 2, 18)), None: (1, 3, 0, 0, 0, 3, D(2024, 5, 1))}

"""Landing folders of CSV files, and updating stored order lines where they have gaps."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from fjord.queries.incremental import update_order_lines
from fjord.queries.landing import ingest_folder
from fjord.sources.versions import read_days, versions


def _write(folder: str, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)


def test_folder_becomes_a_table_for_each_file_name(spark, scratch):
    folder, store = f"{scratch}/csv-{uuid.uuid4().hex}", f"{scratch}/landed-{uuid.uuid4().hex}"
    # Made-up exports with changing headers, odd texts and a deliberately damaged file.
    _write(folder, {
        "tiers.1.csv": '﻿Tier,Voice Service,code\ntier_1," a, ""b""\nc ",007\n\ntier_2,,1\n'.encode(),
        "deep/er/tiers.2.csv": "code,Tier,since\n12,größe,2024-05-01\n".encode(),
        "deep/long.csv": b"a\n1\n2,x\n\n",
        "deep/empty.csv": b"k,v\n",
        "deep/damaged.csv": b"k,v\n1,\xff\xfe\n",
        "notes.txt": b"no table",
    })
    report = {tuple(r) for r in ingest_folder(spark, folder, store).collect()}
    assert report == {
        ("tiers", "tier", 3, 3), ("tiers", "voice_service", 3, 1), ("tiers", "code", 3, 3), ("tiers", "since", 3, 1),
        ("long", "a", 3, 2), ("long", "column_2", 3, 1), ("empty", "k", 0, 0), ("empty", "v", 0, 0),
        ("unreadable_files", "path", 1, 1), ("unreadable_files", "error", 1, 1)}
    tiers = spark.table("fjord_landed.tiers")
    assert dict(tiers.dtypes) == {"tier": "string", "voice_service": "string", "code": "string", "since": "date"}
    assert {(r.tier, r.voice_service, r.code, r.since) for r in tiers.collect()} == {
        ("tier_1", ' a, "b"\nc ', "007", None), ("tier_2", None, "1", None), ("größe", None, "12", dt.date(2024, 5, 1))}

    before = spark.read.parquet(tiers.inputFiles()[0].rsplit("/", 1)[0])
    _write(folder, {"deep/er/tiers.2.csv": b"tier\nnew\n"})
    ingest_folder(spark, folder, store)
    assert {r.tier for r in spark.table("fjord_landed.tiers").collect()} == {"tier_1", "tier_2", "new"}
    assert before.count() == 3  # who reads the old files can go on


def test_an_empty_folder_lands_nothing(spark, scratch):
    folder = f"{scratch}/csv-{uuid.uuid4().hex}"
    _write(folder, {"notes.txt": b"no table"})
    assert ingest_folder(spark, folder, f"{scratch}/landed").count() == 0


def test_only_days_with_new_lines_or_filled_gaps_are_written_again(spark, scratch):
    path = f"{scratch}/lines-{uuid.uuid4().hex}"

    def hour(h):
        return h if h is None else dt.datetime(2024, 5, 1, h)

    def lines(*rows):
        rows = [(s, n, d and dt.datetime(2024, 5, d), hour(a), hour(b), None) for s, n, d, a, b in rows]
        return spark.createDataFrame(rows, "shipment_id string, line_no int, record_ts timestamp, pick_start timestamp_ntz, "
                                           "pick_end timestamp_ntz, pick_due timestamp_ntz")

    def stored():
        return {(r.shipment_id, r.line_no, r.record_ts and r.record_ts.day, r.pick_start and r.pick_start.hour,
                 r.pick_end and r.pick_end.hour) for r in read_days(spark, path, "record_day").collect()}

    first = [("a", 1, 1, None, 9), ("a", 1, 2, 7, None), ("b", 1, 3, None, None), ("b", 1, 3, None, None), (None, 1, None, 5, None)]
    assert update_order_lines(lines(*first), path).count() == 4
    assert stored() == {("a", 1, 1, 7, 9), ("a", 1, 2, 7, 9), ("b", 1, 3, None, None), (None, 1, None, 5, None)}

    update_order_lines(lines(*first), path)
    assert len(versions(spark, path)) == 1

    # A later snapshot fills the gaps of shipment b; the filled cells of shipment a stay as they are.
    later = [("b", 1, 4, 6, None), ("a", 2, 4, 8, None)]
    found = update_order_lines(lines(*later), path)
    assert {(r.shipment_id, r.pick_start.hour) for r in found.collect()} == {("b", 6), ("a", 8)}
    assert stored() == {("a", 1, 1, 7, 9), ("a", 1, 2, 7, 9), ("b", 1, 3, 6, None), (None, 1, None, 5, None),
                        ("b", 1, 4, 6, None), ("a", 2, 4, 8, 9)}
    newest = versions(spark, path)[-1]
    assert newest.days == [(dt.date(2024, 5, 3), dt.date(2024, 5, 4))]


def test_types_are_tried_only_on_text_that_can_have_them(spark):
    from fjord.sources.files import describe_records
    values = {"boolean": ["true", "false"], "bigint": ["-12", "0"], "double": ["1.5", "1.0E10", "-Infinity", "NaN"],
              "date": ["2024-05-02"], "string": ["007", "1.50", "yes", "12 "]}
    rows = [("t", [kind], [value]) for kind, texts in values.items() for value in texts]
    found = describe_records(spark.createDataFrame(rows, "table_name string, names array<string>, cells array<string>"))
    assert {r["column_name"]: r["data_type"] for r in found.collect()} == {kind: kind for kind in values}
    assert "RLIKE" in found._jdf.queryExecution().analyzed().toString().upper()

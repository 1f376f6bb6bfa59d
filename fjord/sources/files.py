"""File sources: CSV with a header, folder trees, and CSV members of zip archives."""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.functions.clean import normalize_columns, normalize_name


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header; a declared schema skips inference (a byte-order mark is stripped)."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def table_name_of(path_col) -> F.Column:
    """Table name of a file: the text of its file name before the first dot."""
    return F.split(F.regexp_extract(path_col, r"([^/]+)$", 1), r"\.").getItem(0)


# Records passed on at a time, so that memory does not grow with a member's size.
CHUNK_RECORDS = 20_000
# What damaged, encrypted or wrongly encoded archives raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, csv.Error, UnicodeDecodeError, EOFError, RuntimeError)


def _members(content: bytes) -> Iterator[tuple[str, list[str], Iterator[list[str]]]]:
    """Path in the archive, column names and records of each CSV member."""
    csv.field_size_limit(sys.maxsize)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for info in archive.infolist():
            if info.filename.lower().endswith(".csv"):
                with archive.open(info) as member:
                    records = csv.reader(io.TextIOWrapper(member, encoding="utf-8-sig", newline=""))
                    yield info.filename, [normalize_name(name) for name in next(records, [])], records


def ingest_archives(archives: DataFrame, schema: T.StructType) -> DataFrame:
    """Records of the CSV members of zip archives, unpacked on the executors.

    archives: path and content, as Spark's binaryFile source gives them. The members' columns
    are matched with `schema` by their normalised names; a column that a member lacks, an empty
    field and a value that does not fit its type are NULL. Quoted commas, quotes and line
    breaks are kept. Returns archive, member, table_name (the member's file name up to the
    first dot), error and the schema's columns. An archive without content has no records. One
    that cannot be read, wholly or from some record on, adds a row that holds only its path and the error.
    """
    names = schema.fieldNames()
    text = pa.schema([(name, pa.string()) for name in ["archive", "member", "error", *names]])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                if not content.is_valid:
                    continue
                try:
                    yield from unpack_one(path.as_py(), content.as_py())
                except UNREADABLE as error:
                    yield pa.RecordBatch.from_pylist([{"archive": path.as_py(), "error": f"{type(error).__name__}: {error}"}], text)

    def unpack_one(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        for member, header, records in _members(content):
            places = [header.index(name) if name in header else None for name in names]
            while chunk := list(islice(records, CHUNK_RECORDS)):
                columns = [[r[at] or None if at is not None and at < len(r) else None for r in chunk if r] for at in places]
                n = sum(map(bool, chunk))  # a blank line is no record
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string()) for c in ([path] * n, [member] * n, [None] * n, *columns)], schema=text)

    fields = ", ".join(f"`{name}` string" for name in text.names)
    return archives.select("path", "content").mapInArrow(unpack, fields).select(
        "archive", "member", table_name_of(F.col("member")).alias("table_name"), "error",
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


# Types that a column of text can turn out to have, the first that fits counts.
INFERRED = ("boolean", "bigint", "date", "timestamp_ntz", "double")
# How Spark writes values of these types. Casting any other text to them raises an exception inside Spark,
# which takes about ten times as long as this test.
WRITTEN_AS = {"boolean": "^(true|false)$", "bigint": "^-?[0-9]+$", "double": "^(-?[0-9]+[.][0-9]+(E-?[0-9]+)?|NaN|-?Infinity)$"}
UNREADABLE_FILES = "unreadable_files"


def _unique(names: list[str]) -> list[str]:
    """Names with a number added where they repeat or are empty."""
    out: list[str] = []
    for place, name in enumerate(names, 1):
        name = name or f"column_{place}"
        while name in out:
            name = f"{name}_{place}"
        out.append(name)
    return out


def csv_records(files: DataFrame) -> DataFrame:
    """Records of CSV files of any shapes: table_name, names (the file's columns) and cells.

    files: path and content, as Spark's binaryFile source gives them. Quoted commas, quotes, line
    breaks and outer spaces are kept; an empty field is NULL. A record with more fields than the header
    gets columns named by their place. Each file also gives one row without cells, so that a
    file without records still shows its columns. Files that cannot be read as CSV are records
    (path, error) of the table `unreadable_files`. A file is read by one task, in chunks.
    """
    schema = pa.schema([("table_name", pa.string()), ("names", pa.list_(pa.string())), ("cells", pa.list_(pa.string()))])

    def batch(table: str, names: list[str], cells: list[list[str | None] | None]) -> pa.RecordBatch:
        n = len(cells)
        return pa.RecordBatch.from_arrays(
            [pa.array([table] * n, pa.string()), pa.array([names] * n, schema.field(1).type), pa.array(cells, schema.field(2).type)],
            schema=schema)

    def read(table: str, content: bytes) -> Iterator[pa.RecordBatch]:
        records = csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline=""), strict=True)
        header = [normalize_name(name) for name in next(records, [])]
        yield batch(table, _unique(header), [None])
        while chunk := list(islice(records, CHUNK_RECORDS)):
            if len(header) > 1:  # a blank line is no record, but for a single column it is an empty field
                chunk = [r for r in chunk if r]
            width = max([len(header), *map(len, chunk)])
            yield batch(table, _unique(header + [""] * (width - len(header))),
                        [[cell or None for cell in r] + [None] * (width - len(r)) for r in chunk])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for rows in batches:
            for path, table, content in zip(*(rows.column(i) for i in range(3)), strict=True):
                try:
                    yield from read(table.as_py(), content.as_py())
                except UNREADABLE as error:
                    yield batch(UNREADABLE_FILES, ["path", "error"], [[path.as_py(), f"{type(error).__name__}: {error}"]])

    return files.select("path", table_name_of(F.col("path")).alias("table_name"), "content").mapInArrow(
        parse, "table_name string, names array<string>, cells array<string>")


def describe_records(records: DataFrame) -> DataFrame:
    """Columns of each table in `records`: table_name, column_name, row_count, filled, data_type.

    A column has a type other than string only if each of its values reads the same when
    turned back into text, so numbers with leading zeros, for instance, stay text.
    """
    rows = records.groupBy("table_name").agg(F.count("cells").alias("row_count"))
    cells = records.select("table_name", F.posexplode("names").alias("place", "column_name"), "cells").withColumn(
        "value", F.get("cells", F.col("place")))
    value = F.col("value")
    typed = {kind: F.when(value.rlike(WRITTEN_AS[kind]), value) if kind in WRITTEN_AS else value for kind in INFERRED}
    fits = [F.bool_and(F.coalesce(text.try_cast(kind).cast("string") == value, value.isNull())).alias(kind) for kind, text in typed.items()]
    columns = cells.groupBy("table_name", "column_name").agg(F.min("place").alias("place"), F.count(value).alias("filled"), *fits)
    kind = F.when(F.col("filled") == 0, "string")
    for name in INFERRED:
        kind = kind.when(F.col(name), name)
    return columns.join(rows, "table_name").select("table_name", "column_name", "row_count", "filled", "place",
                                                   kind.otherwise("string").alias("data_type"))

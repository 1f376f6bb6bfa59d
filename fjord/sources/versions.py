"""Stored tables whose days are replaced while others read them.

Each write adds a folder of its own, renamed into place when complete; its name tells its
number and which days it replaces. No file of an earlier write is changed or deleted. A reader
takes each day from the newest folder that replaces it, so it sees a write as a whole or not at
all, and goes on undisturbed by later ones. A day that was replaced by nothing is empty.

Folders that no reader needs any more are listed by `superseded`; they are for the table's
owner to delete when no job reads them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.sources.sinks import delete_folder, path_exists, rename_folder

# Partition column of the folders; not part of the table.
VERSION = "version"
ALL_DAYS = (_dt.date.min, _dt.date.max)


# In a folder's name: the write replaces exactly the days that it has rows of.
OWN_DAYS = "own"


class Version(NamedTuple):
    """One write, its folder's name and the ranges of days that it replaces."""

    number: int
    name: str
    days: list[tuple[_dt.date, _dt.date]]


def versions(spark: SparkSession, path: str) -> list[Version]:
    """All complete writes, the oldest first."""
    if not path_exists(spark, path):
        return []
    found = []
    for name in _partitions(spark, path, VERSION):
        number, _, days = name[1:].partition("_")
        if days == OWN_DAYS:
            own = [_dt.date.fromisoformat(d) for d in _partitions(spark, f"{path}/{VERSION}={name}")]
            ranges = _merge([(d, d) for d in own])
        else:
            first, last = map(_dt.date.fromisoformat, days.split("_"))
            ranges = [(first, last)]
        found.append(Version(int(number), name, ranges))
    return sorted(found)


def _partitions(spark: SparkSession, path: str, column: str | None = None) -> list[str]:
    """Values of the partition folders in a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName().partition("=") for f in listed]
    return [value for key, equals, value in names if equals and column in (None, key)]


def _merge(days: list[tuple[_dt.date, _dt.date]]) -> list[tuple[_dt.date, _dt.date]]:
    """The same days as ranges that neither overlap nor touch."""
    merged: list[tuple[_dt.date, _dt.date]] = []
    for first, last in sorted(days):
        if merged and first.toordinal() <= merged[-1][1].toordinal() + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def _current(found: list[Version]) -> list[tuple[Version, list[tuple[_dt.date, _dt.date]]]]:
    """Writes with rows that count, and the days of each that later writes replace."""
    replaced: list[tuple[_dt.date, _dt.date]] = []
    current = []
    for version in reversed(found):
        if not all(any(a <= first and last <= b for a, b in replaced) for first, last in version.days):
            current.append((version, replaced))
            replaced = _merge([*replaced, *version.days])
    return current


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders without any row that counts."""
    found = versions(spark, path)
    needed = {version.name for version, _ in _current(found)}
    return [f"{path}/{VERSION}={v.name}" for v in found if v.name not in needed]


def write_days(df: DataFrame, path: str, date_col: str, first: _dt.date | None = None,
               last: _dt.date | None = None) -> None:
    """Make df's rows of the days from `first` to `last` the table's only ones of these days.

    Without bounds they become the whole table, rows without a date included. df may be
    computed from the table itself. Writes at the same time both count, the later one last.
    """
    _write(df, path, date_col, (first, last) if first else ALL_DAYS, None)


def write_own_days(df: DataFrame, path: str, date_col: str) -> None:
    """Make df's rows the table's only ones of the days that df has rows of; each row needs a date."""
    _write(df, path, date_col, None, None)


def create_days(df: DataFrame, path: str, date_col: str) -> None:
    """Store df as the table's first write unless it has one, also if another job is just making it."""
    if not versions(df.sparkSession, path):
        _write(df, path, date_col, ALL_DAYS, 1)


def _write(df: DataFrame, path: str, date_col: str, days: tuple[_dt.date, _dt.date] | None, number: int | None) -> None:
    spark = df.sparkSession
    rows = df if days in (None, ALL_DAYS) else df.filter(F.col(date_col).between(*days))
    fresh = f"{path}/_{uuid.uuid4().hex}"  # readers skip names that begin so
    rows.hint("rebalance", date_col).write.partitionBy(date_col).parquet(fresh)
    replaced = "_".join(day.isoformat() for day in days) if days else OWN_DAYS
    while True:
        found = versions(spark, path)
        at = number or (found[-1].number + 1 if found else 1)
        if rename_folder(spark, fresh, f"{path}/{VERSION}=v{at:06d}_{replaced}"):
            return
        if number:
            delete_folder(spark, fresh)
            return


def read_days(spark: SparkSession, path: str, date_col: str, schema: T.StructType | None = None) -> DataFrame:
    """The table as it is now; conditions on the date reach the folders.

    schema: the table's columns; if None, they are read from a file, which has to exist.
    """
    current = _current(versions(spark, path))
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())]))
    stored = reader.parquet(*(f"{path}/{VERSION}={v.name}" for v, _ in current))
    counts: Column = F.lit(False)
    for version, replaced in current:
        own = F.col(VERSION) == version.name
        for first, last in replaced:
            own = own & ~F.coalesce(F.col(date_col).between(first, last), F.lit(False))
        counts = counts | own
    return stored.filter(counts).drop(VERSION)

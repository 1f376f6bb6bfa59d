"""Rows whose value is absent from a list that is itself a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, column: str, excluded: DataFrame) -> DataFrame:
    """Rows for which SQL's `column NOT IN (excluded)` is true; `excluded` has one column.

    As in SQL, a NULL in the list leaves no row, as it could be any value; an empty list leaves
    every row; and a row without a value stays only if the list is empty. The list may be large:
    it is matched by an anti-join, and only its two counts are broadcast.
    """
    listed = excluded.toDF("_listed")
    counts = listed.agg(F.count("*").alias("_all"), F.count("_listed").alias("_known"))
    absent = df.join(listed, F.col(column) == F.col("_listed"), "left_anti")
    sure = (F.col("_all") == 0) | ((F.col("_all") == F.col("_known")) & F.col(column).isNotNull())
    return absent.crossJoin(F.broadcast(counts)).filter(sure).drop("_all", "_known")

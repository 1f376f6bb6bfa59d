"""Aggregation operators: mode, even allocation, conditional pivot, as-of lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mode_per_group(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Most frequent non-NULL `value` per group of `keys`; ties go to the smallest value.

    Two aggregations with map-side combine: counts per (keys, value), then the
    winner per key. A hot key is spread over the first aggregation's partial
    aggregates and reduced to one row per distinct value before the second shuffle.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("_n")))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
                                     .alias("_best"))
    return best.select(*keys, F.col("_best._v").alias(name))


def modes_per_group(df: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Every most frequent non-NULL `value` per group of `keys`, all of them in a tie, with its `count`.

    Spark keeps only the leading rows of each group before the window's shuffle.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias(count))
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(count).desc()))
    return counts.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def pivot_conditional(df: DataFrame, keys: list[str], name_col: Column, value_col: Column,
                      names: Sequence[str], agg=F.max, default=None, overrides: dict | None = None) -> DataFrame:
    """Long to wide over a fixed list of names in one aggregation.

    `overrides` maps a name to a different aggregate function (for example min).
    A name without rows gives `default`.
    """
    overrides = overrides or {}
    value_type = df.select(value_col).schema[0].dataType
    cols = []
    for n in names:
        fn = overrides.get(n, agg)
        c = fn(F.when(name_col == F.lit(n), value_col))
        if default is not None:
            c = F.coalesce(c, F.lit(default).cast(value_type))
        cols.append(c.alias(n))
    return df.groupBy(*keys).agg(*cols)


def allocate_evenly(totals: DataFrame, rows: DataFrame, keys: list[str], amounts: list[str],
                    count_name: str = "_children") -> DataFrame:
    """Split each parent's amounts equally over its child rows.

    `totals` holds one row per parent (keys + amounts); `rows` holds the children
    (keys + their own columns). Parents without children disappear. The shares of
    a parent add up to its amounts (as doubles).
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    joined = rows.join(counts, keys).join(totals, keys)
    return joined.withColumns({a: F.col(a).cast("double") / F.col(count_name) for a in amounts}).drop(count_name)


def asof_latest(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
                value: str, name: str) -> DataFrame:
    """For each left row, `value` of the latest right row of the same keys at or before left_time.

    Both sides are unioned and ordered per key; `last(ignorenulls)` over the running
    frame carries the latest right value forward. Right rows sort before left rows
    at equal times, so an equal time matches.
    """
    lcols = left.columns
    l = left.select(*keys, F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                    F.lit(None).cast(right.schema[value].dataType).alias("_v"),
                    F.struct(*[F.col(c) for c in lcols]).alias("_row"))
    r = right.select(*keys, F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                     F.col(value).alias("_v"), F.lit(None).cast(l.schema["_row"].dataType).alias("_row"))
    w = (Window.partitionBy(*keys).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = l.unionByName(r).withColumn("_carried", F.last("_v", ignorenulls=True).over(w))
    out = both.filter(F.col("_side") == 1).select("_row.*", F.col("_carried").alias(name))
    return out

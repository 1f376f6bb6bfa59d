"""Ordered window operators that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_first(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def range_partitioned(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """`df` range-partitioned on (keys, order) with its partition number in `_pid`, checkpointed.

    Range boundaries come from a sample, so the result is checkpointed once and every
    later branch reads the same assignment; a key holding a large share of the rows
    spans many partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    jsc = spark.sparkContext._jsc
    if not jsc.sc().getCheckpointDir().isDefined():
        from fjord.session import checkpoint_root
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return (df.repartitionByRange(n, *[_null_first(c) for c in keys + order])
            .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))


def lag_in_ranges(ranged: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """`lag(value)` per key over a `range_partitioned` frame; keeps `_pid`.

    `lag` runs within (partition, key); the first row of each such segment takes the
    value of the last row of the same key in the nearest earlier non-empty partition,
    looked up in one summary row per partition (bounded by the partition count).
    """
    within = Window.partitionBy("_pid", *keys).orderBy(*[_null_first(c) for c in order])
    local = ranged.withColumns({name: F.lag(value).over(within), "_seq": F.row_number().over(within)})
    key_struct = F.struct(*[F.col(k) for k in keys])
    order_struct = F.struct(*[F.col(c) for c in order])
    last_of_part = ranged.groupBy("_pid").agg(
        F.max_by(F.struct(key_struct.alias("k"), F.col(value).alias("v")),
                 F.struct(key_struct, order_struct)).alias("_last"))
    previous = Window.orderBy("_next_pid")
    carried = last_of_part.select(
        F.col("_pid").alias("_next_pid"), F.col("_last.k").alias("_pk"), F.col("_last.v").alias("_pv"))
    chain = carried.select(
        "_next_pid",
        F.lag("_pk").over(previous).alias("_prev_key"),
        F.lag("_pv").over(previous).alias("_prev_value"))
    first_rows = local.filter(F.col("_seq") == 1)
    rest = local.filter(F.col("_seq") > 1)
    patched = first_rows.join(F.broadcast(chain), first_rows["_pid"] == chain["_next_pid"], "left")
    same_key = F.coalesce(F.col("_prev_key").eqNullSafe(key_struct), F.lit(False))
    patched = patched.withColumn(name, F.when(same_key, F.col("_prev_value")).otherwise(F.lit(None)))
    columns = [c for c in local.columns if c != "_seq"]
    return patched.select(*columns).unionByName(rest.select(*columns))


def running_sum_in_ranges(ranged: DataFrame, keys: list[str], order: list[str], value: str,
                          name: str) -> DataFrame:
    """Running sum of `value` per key (current row included) over a `range_partitioned` frame.

    Sums run within (partition, key); each segment adds the totals of the same key in
    earlier partitions, from one row per (partition, key) segment. Keeps `_pid`.
    """
    within = (Window.partitionBy("_pid", *keys).orderBy(*[_null_first(c) for c in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn(name, F.sum(value).over(within))
    segments = ranged.groupBy("_pid", *keys).agg(F.sum(value).alias("_seg"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_pid").alias("_o_pid"),
                              F.coalesce(F.sum("_seg").over(earlier), F.lit(0)).alias("_offset"))
    cond = [local["_pid"] == offsets["_o_pid"]] + [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys]
    joined = local.join(offsets, cond, "left")
    return joined.withColumn(name, F.col(name) + F.coalesce(F.col("_offset"), F.lit(0))).drop(
        "_offset", "_o_pid", *[f"_o_{k}" for k in keys])


def lag_over_ranges(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                    partitions: int | None = None) -> DataFrame:
    """`lag(value)` over rows of the same `keys` ordered by `order` (ascending, NULLs first).

    A plain window puts every row of a key in one task. Here the rows are range-
    partitioned on (keys, order) (`range_partitioned`) and the lag is computed per
    partition and patched across partition borders (`lag_in_ranges`). The order must
    be total (ties broken) for a deterministic result.
    """
    return lag_in_ranges(range_partitioned(df, keys, order, partitions), keys, order, value, name).drop("_pid")


def exact_percentiles(df: DataFrame, cols: list[str], p: float, prefix: str = "_p_",
                      partitions: int | None = None) -> DataFrame:
    """One-row DataFrame with the exact, linearly interpolated `p` percentile of each column.

    Same definition as Spark's `percentile` (position p * (n - 1) among the sorted
    non-NULL values of a column), computed without gathering the values in one task:
    the columns are stacked as (column index, value) rows, range-partitioned and
    checkpointed once; global ranks come from per-partition counts (one row per
    partition and column), and only the two values next to each position are kept.
    A column without values gives NULL. Output columns are `prefix + column`.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    jsc = spark.sparkContext._jsc
    if not jsc.sc().getCheckpointDir().isDefined():
        from fjord.session import checkpoint_root
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(cols)
    ])).alias("_s")).select("_s._c", "_s._v").filter(F.col("_v").isNotNull())
    ranged = (stacked.repartitionByRange(n, "_c", "_v").withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_c", "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_c").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy("_c")
    offsets = counts.select(
        "_c", "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        (F.lit(p) * (F.sum("_n").over(totals) - 1)).alias("_pos"))
    local = Window.partitionBy("_c", "_pid").orderBy("_v")
    ranked = (ranged.withColumn("_r", F.row_number().over(local) - 1)
              .join(F.broadcast(offsets), ["_c", "_pid"])
              .withColumn("_rank", F.col("_before") + F.col("_r")))
    lo, hi = F.floor("_pos"), F.ceil("_pos")
    picked = ranked.filter((F.col("_rank") == lo) | (F.col("_rank") == hi)).groupBy("_c").agg(
        F.max(F.when(F.col("_rank") == lo, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_rank") == hi, F.col("_v"))).alias("_hi"),
        F.max("_pos").alias("_pos"))
    value = F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))
    return picked.agg(*[F.max(F.when(F.col("_c") == i, value)).alias(prefix + c) for i, c in enumerate(cols)])


def exact_percentile(df: DataFrame, col: str, p: float, name: str, partitions: int | None = None) -> DataFrame:
    """One-row DataFrame with the exact `p` percentile of one column (see `exact_percentiles`)."""
    return exact_percentiles(df, [col], p, partitions=partitions).select(F.col(f"_p_{col}").alias(name))

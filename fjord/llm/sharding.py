"""Shards that can be pruned by several metadata columns, cut along a Hilbert curve.

Each column is quantised into cells with about equally many rows. The Hilbert curve visits
neighbouring cells one after the other, so a run of rows along it spans a narrow range of
every column, and a reader's filter on any of them skips most shards.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.llm.scratch import Scratch

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the curve of each row of cells (non-negative, below 2**bits, one column per dimension)."""
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit & 1).astype(bool)
            exchange = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ exchange)
            x[i] = x[i] ^ exchange if i else x[i]
    x = list(accumulate(x, np.bitwise_xor))
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis ^ turn) >> bit & 1
    return index


def _as_number(df: DataFrame, name: str) -> Column:
    """A double in the column's order; of a string, its first six bytes count."""
    if isinstance(df.schema[name].dataType, T.StringType):
        start = F.hex(F.substring(F.encode(F.col(name), "UTF-8"), 1, 6))
        return F.conv(F.rpad(start, 12, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def along_curve(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """Each row's position on the Hilbert curve through 2**bits quantiles of each column.

    The quantiles are those of all rows. A null lies in the lowest cell.
    """
    numbers = [_as_number(df, c) for c in columns]
    steps = [i / 2**bits for i in range(1, 2**bits)]
    row = df.agg(*[F.percentile_approx(n, steps).alias(f"q{i}") for i, n in enumerate(numbers)]).first()
    cuts = [np.array(q or []) for q in row]

    @F.pandas_udf("long")
    def position(values: pd.DataFrame) -> pd.Series:
        cells = [np.where(np.isnan(v), 0, np.searchsorted(q, v))
                 for q, v in zip(cuts, values.to_numpy("float64", na_value=np.nan).T, strict=True)]
        return pd.Series(hilbert_index(np.stack(cells, 1), bits))

    return position(F.struct(*[n.alias(f"n{i}") for i, n in enumerate(numbers)]))


def shard(df: DataFrame, columns: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (from 0, gapless in each shard) to df.

    Rows are ordered along the curve through `columns` and cut into runs whose row counts
    differ by one at most. Repeated rows are rows of their own; with fewer rows than shards
    some shards stay empty. df's partitions must come out the same when computed again, as
    those read from files do. Columns named shard or slot are replaced.
    """
    df = df.drop("shard", "slot")
    scratch = Scratch(df.sparkSession)
    # The row number parts rows that lie in one cell, so that a common cell is no single task.
    keyed = df.withColumns({"_curve": along_curve(df, columns, bits), "_row": F.monotonically_increasing_id()})
    ordered = keyed.repartitionByRange("_curve", "_row").sortWithinPartitions("_curve", "_row")
    stored = scratch.table(ordered.drop("_curve", "_row").withColumns({
        "_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id() % F.lit(1 << 33)}), "ordered")

    sizes = sorted((r["_part"], r["count"]) for r in stored.groupBy("_part").count().collect())  # one per partition
    before = list(accumulate((n for _, n in sizes), initial=0))
    offsets = df.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sizes, before, strict=False)], "_part int, _before long")
    total = max(1, before[-1])
    return (stored.join(F.broadcast(offsets), "_part")
            .withColumn("shard", F.expr(f"cast((_before + _at) * {shards} div {total} as int)"))
            .withColumn("slot", F.expr(f"_before + _at - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("_part", "_at", "_before"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder of Parquet files for each shard, rows in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

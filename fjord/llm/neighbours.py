"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by a pseudo-random rotation (three rounds of random signs and a fast
Hadamard transform) and hashed to the signed axis it then lies closest to. Near vectors often
share that axis. Several rotations give several tables; a query looks under its few closest
axes in each, and what it finds there is ranked by the exact inner product. Long vectors reach
a large product from further directions too, so every query is also compared with the longest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjord.llm.scratch import Scratch

# On random unit vectors of 64 dimensions, where neighbours are hardest to tell from others,
# these find 96 % of the 20 nearest and compare a query with 40 % of all vectors.
TABLES = 6
PROBES = 12
# Share of the vectors that counts as the longest.
LONGEST = 0.05
# Vectors, or queries, of one axis that a task compares at a time.
BLOCK = 20_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation; pads the dimension to a power of two."""
    size = 1 << max(0, math.ceil(math.log2(vectors.shape[1])))
    x = np.zeros((len(vectors), size))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for row in signs:
        x *= row
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
    return x


def closest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The `count` closest signed axes of each vector, the closest first."""
    x = rotate(vectors, table)
    both = np.concatenate([x, -x], axis=1)
    count = min(count, both.shape[1])
    top = np.argpartition(-both, count - 1, axis=1)[:, :count]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(both, top, 1), axis=1, kind="stable"), 1)


def _hashed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each vector, table and axis: id, vector, dim, axis."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, own in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(own["vector"].to_numpy()).astype(np.float64)
                for table in range(tables):
                    axes = closest_axes(vectors, table, probes)
                    out = own.loc[own.index.repeat(axes.shape[1])]
                    yield out.assign(dim=dim, axis=axes.ravel() + table * 4 * dim)

    kind = rows.schema["id"].dataType.simpleString()
    vector = rows.schema["vector"].dataType.simpleString()
    return rows.mapInPandas(spread, f"id {kind}, vector {vector}, dim int, axis long")


def _long(vectors: DataFrame) -> DataFrame:
    """The longest vectors of each dimension: id, vector, dim. Of vectors of one length there are none."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    measured = vectors.select("id", "vector", F.size("vector").alias("dim"), length.alias("length"))
    limits = measured.groupBy("dim").agg(F.percentile_approx("length", [0.5, 1 - LONGEST]).alias("at"))
    # Lengths that differ from the median by rounding only are no reason to look further.
    return (measured.join(F.broadcast(limits), "dim")
            .filter((F.col("length") >= F.col("at")[1]) & (F.col("length") > 1.001 * F.col("at")[0]))
            .select("id", "vector", "dim"))


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k nearest of the vectors, by exact inner products; its own id does not count."""
    out = []
    for i in range(0, len(queries), 500):
        part, own = queries[i:i + 500], query_ids[i:i + 500]
        rough = part @ vectors.T
        rough[own[:, None] == ids] = -np.inf
        n = min(k, len(ids))
        floor = np.partition(rough, len(ids) - n, axis=1)[:, len(ids) - n]
        # Products of a matrix can differ in the last digits; those that may be among the best are redone.
        q, v = np.nonzero((rough >= (floor - 1e-9 * (1 + np.abs(floor)))[:, None]) & (rough > -np.inf))
        out.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[v], "score": (part[q] * vectors[v]).sum(axis=1)}))
    found = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id", sort=False).head(k)


def _search(vectors: DataFrame, queries: DataFrame, k: int, tables: int, probes: int,
            always: DataFrame | None = None) -> DataFrame:
    """query_id, vec_id, score of the k best found for each query, unranked.

    always: vectors (id, vector, dim) that each query is compared with, whatever their axes.
    """
    index, wanted = _hashed(vectors, tables, 1), _hashed(queries, tables, probes)
    if always is not None:  # they share an axis that no table has
        index = index.unionByName(always.withColumn("axis", F.lit(-1).cast("long")))
        wanted = wanted.unionByName(queries.select("id", "vector", F.size("vector").alias("dim"),
                                                   F.lit(-1).cast("long").alias("axis")))
    key = ["dim", "axis"]
    # An axis with many vectors or queries is cut into blocks, and each pair of blocks is a group.
    sizes = (index.groupBy(key).agg(F.count("*").alias("n")).join(wanted.groupBy(key).agg(F.count("*").alias("m")), key)
             .select(*key, F.ceil(F.col("n") / BLOCK).alias("n"), F.ceil(F.col("m") / BLOCK).alias("m")))
    sizes = F.broadcast(sizes)  # a row per table and signed axis

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(sizes, key).withColumn(own, F.pmod(F.xxhash64("id"), own).cast("long"))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        a, b = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (left, right))
        return best(b, right["id"].to_numpy(), a, left["id"].to_numpy(), k)

    kind = vectors.schema["id"].dataType.simpleString()
    found = (dealt(index, "n", "m").groupBy(*key, "n", "m").cogroup(dealt(wanted, "m", "n").groupBy(*key, "n", "m"))
             .applyInPandas(compare, f"query_id {kind}, vec_id {kind}, score double"))
    return _top(found.distinct(), k).drop("rank")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The k vectors with the largest inner product found for each query row.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id. A query's own id
    is no candidate. Rows whose id or vector is null and vectors that are empty, zero or hold
    null or non-finite values take no part; vectors of other lengths are not compared. Of
    several vectors under one id the smallest counts. Queries that find fewer than k look through all vectors.
    """
    scratch = Scratch(table.sparkSession)
    vector = F.col("vector")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
            .filter(F.col("id").isNotNull() & vector.isNotNull()).filter(~odd & F.exists(vector, lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    rows = scratch.table(rows, "vectors")
    # Of equal vectors only those with the smallest ids can be among a query's k best.
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = scratch.table(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
                            .select("id", "vector"), "distinct")
    queries = rows.filter("asks").select("id", "vector")
    found = scratch.table(_search(vectors, queries, k, tables, probes, _long(vectors)), "found")
    full = found.groupBy("query_id").count().filter(F.col("count") >= k)
    short = scratch.table(queries.join(full, queries["id"] == full["query_id"], "left_anti"), "short")
    if not short.isEmpty():
        every = _search(vectors, short, k, 1, 1 << 30)
        found = found.join(short, found["query_id"] == short["id"], "left_anti").unionByName(every)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")

"""Range joins between intervals and points, without a Cartesian product.

Spark has no range-join strategy: an inequality join on a key degenerates into a
nested loop over each key's rows. Here each interval is exploded into the fixed
time buckets it touches and each point falls in exactly one bucket, so the join is
an equi-join on (keys, bucket) followed by the exact range test. The work grows
with the number of buckets an interval spans, not with rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def explode_buckets(spans: DataFrame, start: str, end: str, seconds: int, name: str = "_bucket") -> DataFrame:
    """One row per (span, bucket) for every bucket the closed span [start, end] touches.

    Spans with a NULL bound or an end before the start touch no bucket.
    """
    lo, hi = _bucket(F.col(start), seconds), _bucket(F.col(end), seconds)
    buckets = F.when(F.col(start).isNotNull() & F.col(end).isNotNull() & (hi >= lo),
                     F.sequence(lo, hi))
    return spans.withColumn(name, F.explode(buckets))


def join_points_in_spans(spans: DataFrame, points: DataFrame, keys: list[str], start: str, end: str,
                         ts: str, seconds: int = 3600) -> DataFrame:
    """Inner-join each point to every span of the same keys with start <= ts <= end.

    Column names of the two sides must not clash apart from `keys`.
    """
    exploded = explode_buckets(spans, start, end, seconds)
    bucketed = points.withColumn("_bucket", _bucket(F.col(ts), seconds))
    joined = exploded.join(bucketed, keys + ["_bucket"])
    return joined.filter((F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end))).drop("_bucket")


def count_points_in_spans(spans: DataFrame, points: DataFrame, keys: list[str], start: str, end: str,
                          ts: str, measures: dict[str, Column], seconds: int = 3600) -> DataFrame:
    """Left-join spans to aggregates of the points inside them (both ends inclusive).

    `spans` must be unique on keys + [start, end]; `measures` are aggregate columns
    over the matched points; spans without points get 0 for counts (NULL otherwise).
    """
    span_keys = keys + [start, end]
    matched = join_points_in_spans(spans.select(*span_keys).distinct(), points, keys, start, end, ts, seconds)
    aggs = matched.groupBy(*span_keys).agg(*[m.alias(n) for n, m in measures.items()])
    out = spans.join(aggs, span_keys, "left")
    return out.fillna(0, subset=list(measures))


def valid_at(facts: DataFrame, versions: DataFrame, keys: list[str], day: str, first: str, last: str,
             values: list[str]) -> DataFrame:
    """Left-join each fact to the version of its keys that is valid on its day.

    A version is valid from `first` to `last`, both included; a NULL `last` is open, a NULL
    `first` never valid. Of several, the latest `first` counts, then the largest `values`. A fact
    without a valid version gets NULLs, also if an earlier version has expired.

    Each key's days are looked up once, so that many facts on one day do not multiply with versions.
    """
    names = {c: f"_{c}" for c in (first, last, *values)}
    known = versions.select(*keys, *[F.col(c).alias(name) for c, name in names.items()]).distinct()
    inside = (F.col(day) >= F.col(names[first])) & (F.col(names[last]).isNull() | (F.col(day) <= F.col(names[last])))
    found = (facts.select(*keys, day).distinct().join(known, keys).filter(inside).groupBy(*keys, day)
             .agg(F.max(F.struct(names[first], *[names[c] for c in values])).alias("_valid")))
    return facts.join(found, [*keys, day], "left").select(
        *facts.columns, *[F.col(f"_valid.{names[c]}").alias(c) for c in values])


def overlapping_pairs(spans: DataFrame, keys: list[str], name: str, start: str, end: str) -> DataFrame:
    """Pairs of spans of the same keys that share more than an instant, each pair once.

    `name` tells spans of one key apart. Of a pair, the later start lies within the other span, so it is
    enough to look up each start in the spans. Returns keys, first (with the earlier start; ties:
    the smaller name), second, overlap_start and overlap_end.
    """
    long = spans.filter(F.col(end) > F.col(start)).select(*keys, F.struct(start, name, end).alias("_span"))
    first = long.select(*keys, F.col("_span").alias("_a"), F.col(f"_span.{start}").alias("_a_start"),
                        F.col(f"_span.{end}").alias("_a_end"))
    second = long.select(*keys, F.col("_span").alias("_b"), F.col(f"_span.{start}").alias("_b_start"))
    pairs = join_points_in_spans(first, second, keys, "_a_start", "_a_end", "_b_start")
    # By start, then name; a span that starts when another ends shares only an instant with it.
    later = F.struct(f"_a.{start}", f"_a.{name}") < F.struct(f"_b.{start}", f"_b.{name}")
    return pairs.filter(later & (F.col("_b_start") < F.col("_a_end"))).select(
        *keys, F.col(f"_a.{name}").alias("first"), F.col(f"_b.{name}").alias("second"),
        F.col("_b_start").alias("overlap_start"), F.least("_a_end", f"_b.{end}").alias("overlap_end"))

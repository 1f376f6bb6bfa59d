"""Groups of documents whose word shingle sets are similar, given keys that similar sets share.

A caller lists each set under some keys; similar sets have to share at least one. What is
done with them here never compares all sets under a key:

1. Verification. The hashes of all shingles form one global order, cut into fragments.
   Overlaps are counted for each pair and fragment and summed by pair.
2. Groups. Equal sets count as one. Of the others under a common key, each is first
   compared with one partner.
3. Rare keys. Sets not connected by that are compared in pairs under keys of few sets.
4. Families. Under the other keys they are described by their differences from what most
   of their family shares. Two similar sets either both lie close to that common core, and
   then so does the set closest to it, which links them; or they share differences, and the
   rarest of these bring them together.

Before whole sets are compared, short marks tell most pairs that differ too much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.llm.components import components
from fjord.llm.scratch import Scratch
from fjord.llm.words import mix, slices, split_words

# Keys, overlaps and differences of many documents are matched in shares one after the other,
# so that the disk holds the shuffles of one share at a time: one more for so many documents.
SHARES = 4
DOCUMENTS_A_SHARE = 75_000
# Sets under a key up to which all of them are compared in pairs.
FEW = 32
# Least bits of a set's marks: each tells whether the set has an odd number of the shingles that fall on it.
MARKS = 512

# Takes the sorted shingle hashes of several sets and where each set begins; returns keys
# and the number of the set that each key belongs to, ordered by set.
KeyFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def sorted_sets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each run first[i]:first[i + 1] in ascending order."""
    hashes = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[first[:-1][first[:-1] < len(hashes)]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def set_hashes(items: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set; 0 for an empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items + np.uint64(1)), dtype=np.uint64)])
    return np.where(np.diff(first) > 0, mix(total[first[1:]] - total[first[:-1]]), np.uint64(0)).astype(np.int64)


def set_marks(items: np.ndarray, first: np.ndarray, bits: int = MARKS) -> np.ndarray:
    """Marks of each set, as rows of 64-bit words. Two sets differ in at least as many shingles as marks."""
    n = len(first) - 1
    at = np.repeat(np.arange(n) * bits, np.diff(first)) + (mix(items) >> np.uint64(32)).astype(np.int64) % bits
    return np.packbits((np.bincount(at, minlength=n * bits) & 1).astype(bool)).view(np.int64).reshape(n, bits // 64)


def sized_marks(items: np.ndarray) -> np.ndarray:
    """Marks of one set, a power of two and at least as many as shingles, as fewer are half set in any large set."""
    return set_marks(items, np.array([0, len(items)]), max(MARKS, 1 << (len(items) - 1).bit_length()))[0]


def _sets(docs: DataFrame, width: int, set_keys: KeyFunction) -> DataFrame:
    """id, n_shingles, set_hash (0: empty) and, once for each set in a task, its keys."""
    schema = T.StructType([T.StructField("id", docs.schema[0].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_hash", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for i, j in slices(batch.column(1)):
                items, first = sorted_sets(*split_words(batch.column(1).slice(i, j - i)).shingles(width))
                n = np.diff(first)
                whole = set_hashes(items, first)
                values, owners = set_keys(items, first)
                new = np.array([h not in seen and not seen.add(h) for h in whole.tolist()])
                seen = seen if len(seen) < 500_000 else set()
                values = values[new[owners]] if len(values) else values
                counts = np.bincount(owners, minlength=len(n)) * new
                keys = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                                pa.array(values.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(n, pa.int64()), pa.array(whole), keys],
                    names=schema.names)

    return docs.mapInArrow(summarise, schema)


def _keys_of_share(listed: DataFrame, n: int, turn: int) -> DataFrame:
    """A row for each set and key of one of n shares: set_hash, n_shingles, key. No rows are made for other keys."""
    return listed.select("set_hash", "n_shingles", F.explode(F.expr(f"filter(keys, key -> pmod(key, {n}) = {turn})")).alias("key"))


def _members(listed: DataFrame, n: int, scratch: Scratch) -> DataFrame:
    """Sets under the keys that several sets share: key, set_hash, n_shingles. Matched in n shares."""
    shares = []
    for turn in range(n):
        own = _keys_of_share(listed, n, turn)
        shared = (own.groupBy("key").agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("high"))
                  .filter("low < high").select("key"))
        shares.append(scratch.table(own.join(shared, "key").distinct(), f"members{turn}"))
    return reduce(DataFrame.unionByName, shares)


def _parts(docs: DataFrame, width: int, n: int) -> DataFrame:
    """Shingle hashes of the sets named by set_hash, by fragment of the order: set_hash, fragment, items, marks.

    There are n fragments; the first one has the whole set's marks.
    """
    bounds = np.array([i * (1 << 64) // n for i in range(1, n)], dtype=np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                items, first = sorted_sets(*split_words(batch.column(1).slice(i, j - i)).shingles(width))
                wanted = np.asarray(batch.column(0).slice(i, j - i))
                own = np.flatnonzero(set_hashes(items, first) == wanted)  # an id can stand for several texts
                cuts = [np.concatenate([[a], a + np.searchsorted(items[a:b], bounds), [b]])
                        for a, b in zip(first[own], first[own + 1], strict=True)]
                parts = [pa.array(items[a:b].astype(np.int64)) for c in cuts for a, b in zip(c[:-1], c[1:], strict=True)]
                marks = [sized_marks(items[first[s]:first[s + 1]]) if i == 0 else None for s in own for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(wanted[own], n), pa.int64()), pa.array(np.tile(np.arange(n), len(own)), pa.int32()),
                     pa.array(parts, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
                    names=["set_hash", "fragment", "items", "marks"])

    return docs.mapInArrow(cut, "set_hash long, fragment int, items array<long>, marks array<long>")


def _maybe_similar(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, sizes) without those whose marks tell that they differ too much.

    If one set has twice as many marks, its halves are laid over each other. Sets with a larger
    difference in size are left to the comparison of whole sets.
    """
    marks = parts.filter("fragment = 0")
    words = "least(size(marks_a), size(marks_b))"
    a, b = (f"if(size({m}) > {words}, zip_with(slice({m}, 1, {words}), slice({m}, {words} + 1, {words}), (x, y) -> x ^ y), {m})"
            for m in ("marks_a", "marks_b"))
    differing = f"aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (total, n) -> total + n)"
    return (pairs.join(marks.select(F.col("set_hash").alias("a"), F.col("marks").alias("marks_a")), "a")
            .join(marks.select(F.col("set_hash").alias("b"), F.col("marks").alias("marks_b")), "b")
            .filter(f"greatest(size(marks_a), size(marks_b)) > 2 * {words} OR {100 + percent} * {differing} <= {100 - percent} * sizes")
            .select("a", "b", "sizes"))


def _similar(pairs: DataFrame, parts: DataFrame, n: int, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """Those of the pairs (a, b, sizes) that are similar enough, written as table `name`."""
    overlaps = []
    for fragment in range(n):
        own = parts.filter(F.col("fragment") == fragment)
        left = own.select(F.col("set_hash").alias("a"), F.col("items").alias("items_a"))
        right = own.select(F.col("set_hash").alias("b"), F.col("items").alias("items_b"))
        overlaps.append(scratch.table(pairs.join(left, "a").join(right, "b").select(
            "a", "b", "sizes", F.size(F.array_intersect("items_a", "items_b")).alias("common")), f"{name}-{fragment}"))
    counted = reduce(DataFrame.unionByName, overlaps).groupBy("a", "b", "sizes").agg(F.sum("common").alias("common"))
    return scratch.table(counted.filter(F.expr(f"100 * common >= {percent} * (sizes - common)")).select("a", "b"), name)


def _sizes_fit(a: str, b: str, percent: int) -> str:
    return f"100 * least({a}.n_shingles, {b}.n_shingles) >= {percent} * greatest({a}.n_shingles, {b}.n_shingles)"


def _partners(members: DataFrame, percent: int) -> DataFrame:
    """One pair (a, b, sizes) for each set: with the least of those that are the least under one of its keys."""
    one = members.groupBy("key").agg(F.min(F.struct("set_hash", "n_shingles")).alias("one"))
    pairs = one.join(members.alias("m"), "key").filter("one.set_hash < m.set_hash").filter(_sizes_fit("one", "m", percent))
    return pairs.groupBy(F.col("m.set_hash").alias("b")).agg(F.min(F.struct(
        F.col("one.set_hash").alias("a"), (F.col("one.n_shingles") + F.col("m.n_shingles")).alias("sizes"))).alias("p")).select(
            "p.a", "b", "p.sizes")


def _apart(members: DataFrame, grouped: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """Members with their components and number, `sets`, under those keys that can still link two components.

    A key of only two sets cannot if these were compared or differ too much in size.
    """
    rows = members.join(grouped, members["set_hash"] == grouped["node"], "left").select(
        members["*"], F.coalesce("component", "set_hash").alias("component"))
    one = F.struct("set_hash", "n_shingles")
    keys = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                   F.count("*").alias("sets"), F.min(one).alias("x"), F.max(one).alias("y")).filter(
        f"low < high AND (sets > 2 OR {_sizes_fit('x', 'y', percent)})")
    settled = F.expr("sets = 2 AND x.set_hash = a AND y.set_hash = b")
    return rows.join(keys.join(tested.select("a", "b"), settled, "left_anti").select("key", "sets"), "key")


def _under_rare_keys(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b, sizes) of sets of different components that share a key of few sets."""
    rare = rows.filter(F.col("sets") <= FEW).select("key", "set_hash", "n_shingles", "component")
    pairs = rare.alias("x").join(rare.alias("y"), F.expr(f"""
        x.key = y.key AND x.set_hash < y.set_hash AND x.component <> y.component AND {_sizes_fit("x", "y", percent)}"""))
    return pairs.select(F.col("x.set_hash").alias("a"), F.col("y.set_hash").alias("b"),
                        (F.col("x.n_shingles") + F.col("y.n_shingles")).alias("sizes")).distinct()


def _differences(rows: DataFrame, parts: DataFrame, n: int, scratch: Scratch) -> DataFrame:
    """Each set's differences from its family's core, by fragment.

    A family is what common keys connect; its core are the shingles in more than half of
    its sets, so the core is at most twice as large as their mean. Returns family, set_hash,
    n_shingles, component and differences, a row for each set and fragment.
    """
    low = rows.groupBy("key").agg(F.min("set_hash").alias("a"))
    near = components(rows.join(low, "key").select("a", F.col("set_hash").alias("b")), scratch, "families")
    sets = rows.select("set_hash", "n_shingles", "component").distinct()
    sets = scratch.table(sets.join(near, sets["set_hash"] == near["node"], "left")
                         .select(sets["*"], F.coalesce(near["component"], "set_hash").alias("family")), "family")
    half = sets.groupBy("family").agg((F.count("*") / 2).alias("half"))
    core_items = F.coalesce("core", F.array().cast("array<long>"))
    found = []
    for fragment in range(n):
        own = sets.join(parts.filter(F.col("fragment") == fragment), "set_hash")
        core = scratch.table(own.select("family", F.explode("items").alias("item")).groupBy("family", "item").count()
                             .join(half, "family").filter("count > half")
                             .groupBy("family").agg(F.collect_list("item").alias("core")), f"core{fragment}")
        found.append(scratch.table(own.join(core, "family", "left").select(
            "family", "set_hash", "n_shingles", "component",
            F.concat(F.array_except("items", core_items), F.array_except(core_items, "items")).alias("differences")),
            f"differences{fragment}"))
    return reduce(DataFrame.unionByName, found)


def _within_families(differences: DataFrame, n: int, percent: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that need no comparison, and the pairs (a, b, sizes) to compare.

    Sets are similar if they differ in at most (100 - percent) / (100 + percent) of their
    summed sizes. A set's excess is what its differences from the core exceed its own share
    of that by, times 100 + percent. Two sets whose excesses sum to 0 or less are similar,
    and each is also similar to the set of the family with the least excess. Any other
    similar pair has at least half the sum, over 100 + percent, of its differences in common.
    With the rarest first, the first common one is followed by the others in both sets.
    """
    whole = 100 + percent
    sets = differences.groupBy("family", "set_hash", "n_shingles", "component").agg(
        F.sum(F.size("differences")).alias("total")).withColumn(
        "excess", F.expr(f"{whole} * total - {100 - percent} * n_shingles"))
    least = sets.groupBy("family").agg(F.min(F.struct("excess", "set_hash")).alias("least"))
    sets = scratch.table(sets.join(least, "family").withColumn("close", F.expr("excess + least.excess <= 0")), "excess")
    linked = sets.filter("close").select(F.col("least.set_hash").alias("a"), F.col("set_hash").alias("b"))

    items = differences.select("family", "set_hash", F.explode("differences").alias("item"))
    repeated = []
    for turn in range(n):
        own = items.filter(F.pmod("item", F.lit(n)) == turn)
        common = own.groupBy("family", "item").count().filter("count > 1")
        repeated.append(scratch.table(own.join(common, ["family", "item"]).select("set_hash", "count", "item"), f"repeated{turn}"))
    ordered = (reduce(DataFrame.unionByName, repeated).groupBy("set_hash")
               .agg(F.sort_array(F.collect_list(F.struct("count", "item"))).alias("shared")))
    # left: how many of the set's differences, this one included, can still be common ones
    enough = F.expr(f"filter(shared, (one, at) -> {2 * whole} * (size(shared) - at) >= excess + least.excess)")
    listed = (sets.join(ordered, "set_hash").select("*", F.posexplode(enough).alias("at", "one"))
              .withColumn("left", F.size("shared") - F.col("at"))
              .select("family", F.col("one.item").alias("item"), F.struct(
                  "set_hash", "n_shingles", "component", "excess", "close", "left").alias("x")))
    listed = scratch.table(listed, "listed")
    pairs = listed.alias("l").join(listed.withColumnRenamed("x", "y").alias("r"), F.expr(f"""
        l.family = r.family AND l.item = r.item AND x.set_hash < y.set_hash AND x.component <> y.component
        AND NOT (x.close AND y.close) AND {2 * whole} * least(x.left, y.left) >= x.excess + y.excess
        AND {_sizes_fit("x", "y", percent)}"""))
    return linked, pairs.select(F.col("x.set_hash").alias("a"), F.col("y.set_hash").alias("b"),
                                (F.col("x.n_shingles") + F.col("y.n_shingles")).alias("sizes")).distinct()


def group_similar(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int,
                  set_keys: KeyFunction) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if the intersection of their sets of `width`-word shingles is at
    least `percent` percent of the union. Returns one row per input row: id, n_shingles,
    set_hash and component_id, the smallest id that links reach, its own included.

    A text with fewer words than `width` is one shingle; a null text or one without words is
    linked with nothing. Repeated rows and equal texts share a component. A null id gets the
    smallest other id of its component, if there is one. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    listed = scratch.table(_sets(texts, width, set_keys), "listed_sets")
    sets = scratch.table(listed.drop("keys"), "sets")
    classes = scratch.table(sets.filter("n_shingles > 0").groupBy("set_hash").agg(F.min("id").alias("id")), "classes")
    n = min(SHARES, 1 + sets.count() // DOCUMENTS_A_SHARE)
    members = _members(listed.filter(F.size("keys") > 0), n, scratch)
    scratch.drop("listed_sets")

    wanted = classes.join(members.select("set_hash").distinct(), "set_hash")
    chosen = (texts.join(wanted, texts["id"].eqNullSafe(wanted["id"])).select("set_hash", "text").distinct())
    parts = scratch.table(_parts(chosen, width, n), "parts")

    tested = scratch.table(_partners(members, percent), "partners")
    links = _similar(_maybe_similar(tested, parts, percent), parts, n, percent, scratch, "partner_links")
    rows = scratch.table(_apart(members, components(links, scratch, "partner_groups"), tested, percent), "apart")
    scratch.drop(*(f"members{turn}" for turn in range(n)))

    pairs, common = _under_rare_keys(rows, percent), rows.filter(F.col("sets") > FEW)
    if not common.isEmpty():
        linked, others = _within_families(_differences(common, parts, n, scratch), n, percent, scratch)
        links, pairs = links.unionByName(linked), pairs.unionByName(others).distinct()
    pairs = scratch.table(_maybe_similar(pairs, parts, percent), "pairs")
    grouped = components(links.unionByName(_similar(pairs, parts, n, percent, scratch, "links")), scratch, "groups")
    scratch.drop("parts", "apart", "listed", *(f"{name}{i}" for name in ("core", "differences", "repeated") for i in range(n)))

    joined = classes.join(grouped, classes["set_hash"] == grouped["node"], "left").select(
        "set_hash", "id", F.coalesce("component", "set_hash").alias("component"))
    heads = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(heads, "component").select("set_hash", "component_id")
    return sets.join(named, "set_hash", "left").select(
        F.col("id").alias(id_col), "n_shingles", "set_hash", F.coalesce("component_id", "id").alias("component_id"))

"""Documents that contain benchmark items, whole or slightly changed.

A window as long as the item slides over each document. The SimHash of its shingles is looked
up among the items' fingerprints: these are indexed by blocks of bits in such a way that all
within a given Hamming distance are found. The exact similarity of the shingles decides.
Items too short for a shingle are found where their words stand in a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.llm.words import Words, slices, split_words

WIDTH = 5
SIMILARITY = 0.8
# At a similarity of 0.8 fingerprints differ in 10 of 64 bits on average, and in more than 23
# less often than once in 100,000 cases.
RADIUS = 23
BLOCKS = 8
# Items looked for in one pass over the documents.
ITEMS = 20_000
FILTER_BITS = 22


def _bits(shingles: np.ndarray) -> np.ndarray:
    """A row of 64 values 1 or -1 for each hash."""
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def simhash(totals: np.ndarray) -> np.ndarray:
    """Fingerprints as 8 bytes, from sums of _bits."""
    return np.packbits(totals > 0, axis=1)


class Index:
    """Fingerprints of items with equally many words, by block."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        flips = RADIUS // BLOCKS  # in some block, no more bits than these differ
        near = [sum(1 << b for b in c) for n in range(flips + 1) for c in combinations(range(8), n)]
        self.tables: list[dict[int, list[int]]] = [{} for _ in range(BLOCKS)]
        for item, own in enumerate(prints):
            for table, value in zip(self.tables, own.tolist(), strict=True):
                for change in near:
                    table.setdefault(value ^ change, []).append(item)

    def within_radius(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(row of prints, item) for all pairs whose distance is at most RADIUS."""
        for row, own in enumerate(prints):
            items = {i for table, value in zip(self.tables, own.tolist(), strict=True) for i in table.get(value, ())}
            near = np.fromiter(items, np.int64, len(items))
            distance = np.bitwise_count(self.prints[near] ^ own).sum(axis=1)
            for item in near[distance <= RADIUS].tolist():
                yield row, item


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    values, n = np.unique(a, return_counts=True)
    others, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j]).sum()
    return float(common / (len(a) + len(b) - common))


class Searcher:
    """Finds given items in texts."""

    def __init__(self, texts: list[str]) -> None:
        found = split_words(pa.array(texts, pa.string()))
        shingles, first = found.shingles(WIDTH)
        self.items = [shingles[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        long = found.counts >= WIDTH
        sizes = np.where(long, np.diff(first), 0)
        self.by_size = {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes[long])}
        self.short = {int(n): self._by_hash(found.shingles(int(n))[0], found.shingles(int(n))[1], np.flatnonzero(found.counts == n))
                      for n in np.unique(found.counts[~long]) if n}
        # Which sizes of items have a shingle, in the order of the shingles.
        of_long = np.repeat(long, np.diff(first))
        known = np.unique(np.array([*zip(shingles[of_long].tolist(), np.repeat(sizes, sizes).tolist(), strict=True)],
                                   dtype=[("shingle", np.uint64), ("size", np.int64)]))
        self.known, self.sizes = known["shingle"], known["size"]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - FILTER_BITS)] = True
        self.indexes = {n: Index(simhash(np.stack([_bits(self.items[i]).sum(axis=0) for i in own])))
                        for n, own in self.by_size.items()}

    @staticmethod
    def _by_hash(hashes: np.ndarray, first: np.ndarray, items: np.ndarray) -> dict[int, list[int]]:
        found: dict[int, list[int]] = {}
        for item in items.tolist():
            found.setdefault(int(hashes[first[item]]), []).append(item)
        return found

    def search_short(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Items of fewer than WIDTH words: text, item, its first word there and its number of words."""
        for width, items in self.short.items():
            hashes, first = words.shingles(width)
            at = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))))
            texts, seen = np.searchsorted(first, at, "right") - 1, set()
            for text, place in zip(texts.tolist(), at.tolist(), strict=True):
                for item in items[int(hashes[place])]:
                    if (text, item) not in seen:
                        seen.add((text, item))
                        yield text, item, place - int(first[text]), width

    def search(self, shingles: np.ndarray) -> dict[int, tuple[float, int]]:
        """The best window of one text for each item in it: similarity and first word.

        A window is fingerprinted only where enough of its shingles occur in items of its size;
        no other could be similar.
        """
        best: dict[int, tuple[float, int]] = {}
        hits = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.known, shingles[hits], side) for side in ("left", "right"))
        if not (high - low).any():
            return best
        hits = np.repeat(hits, high - low)
        sizes = self.sizes[np.arange(len(hits)) + np.repeat(high - np.cumsum(high - low), high - low)]
        for size in np.unique(sizes).tolist():
            own = hits[sizes == size]
            for run in np.split(own, np.flatnonzero(np.diff(own) > size) + 1):
                if len(run) >= SIMILARITY * size:
                    self._search_near(shingles, run, size, best)
        return best

    def _search_near(self, shingles: np.ndarray, run: np.ndarray, size: int, best: dict[int, tuple[float, int]]) -> None:
        low = max(0, int(run[0]) - size + 1)
        near = shingles[low:int(run[-1]) + size]
        length = min(size, len(near))
        covered = np.concatenate([[0], np.cumsum(np.bincount(run - low, minlength=len(near)))])
        starts = np.arange(len(near) - length + 1)
        starts = starts[covered[starts + length] - covered[starts] >= SIMILARITY * size]
        totals = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_bits(near), axis=0, dtype=np.int32)])
        prints = simhash(totals[starts + length] - totals[starts])
        for row, candidate in self.indexes[size].within_radius(prints):
            item, start = int(self.by_size[size][candidate]), int(starts[row])
            score = similarity(near[start:start + length], self.items[item])
            known = best.get(item, (0.0, 0))
            if score >= SIMILARITY and (-score, low + start) < (-known[0], known[1]):
                best[item] = score, low + start


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id") -> DataFrame:
    """Benchmark items in documents: id, item id, similarity, first_word and n_words of the best window.

    An item is found where a window of its length has a weighted Jaccard similarity of 0.8 or
    more over five-word shingles; one of fewer than five words, where exactly its words follow each
    other. Items without words and null texts are found nowhere. Repeated documents and items give
    a row each. The benchmark may be of any size: it is searched in blocks.
    """
    items = benchmark.select(item_col, text_col)
    blocks = max(1, math.ceil(items.count() / ITEMS))
    item_type = benchmark.schema[item_col].dataType
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField(item_col, item_type),
        T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType()),
        T.StructField("n_words", T.LongType())])
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == block).toArrow()
        part = docs.select(id_col, text_col).mapInArrow(_finder(rows, schema.names), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _finder(rows: pa.Table, names: list[str]):
    ids, texts = rows.column(0).combine_chunks(), rows.column(1).to_pylist()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(texts) if texts else None
        for batch in batches if searcher else ():
            for i, j in slices(batch.column(1)):
                words = split_words(batch.column(1).slice(i, j - i))
                shingles, first = words.shingles(WIDTH)
                found = [(i + k, item, score, start, len(searcher.items[item]) + WIDTH - 1)
                         for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True))
                         for item, (score, start) in sorted(searcher.search(shingles[a:b]).items())]
                found += [(i + k, item, 1.0, start, width) for k, item, start, width in searcher.search_short(words)]
                docs, items, scores, starts, lengths = zip(*found, strict=True) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(docs, pa.int64())), ids.take(pa.array(items, pa.int64())),
                     pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                    names=names)

    return find

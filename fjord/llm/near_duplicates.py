"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The 64-bit hashes of all shingles form one global order. It is cut into fragments, and so
each document's set is cut into parts that can be compared separately. Similar sets differ in
a bounded number of shingles, so with more fragments than that some fragment is equal in both.
Each document is listed under a hash of every part; documents that share one are candidates.
A part holds several shingles, so a passage, line or phrase that many documents share does not
bring them together.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fjord.llm.similar_sets import group_similar
from fjord.llm.words import mix

# Largest set sizes of the classes in which parts are matched, each half as large again.
SIZES = np.unique((1.5 ** np.arange(4, 80)).astype(np.int64))


def part_keys(items: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under which each set is listed, as values and the set of each value.

    Two sets whose intersection is at least `percent` of their union share a hash. Sets of
    size class c have more fragments than two of them can differ in, by a spare of at least
    two. Only sets with more empty fragments than the spare could meet in empty ones alone;
    these are also listed under single shingles, enough of them for similar sets to share one.
    """
    n = np.diff(first)
    own, last = np.searchsorted(SIZES, n), np.searchsorted(SIZES, 100 * n // percent)
    values, owners = [], []
    for step in range(int((last - own).max(initial=-1)) + 1):
        sets = np.flatnonzero((n > 0) & (own + step <= last))
        size_class = own[sets] + step
        differing = (100 - percent) * 2 * SIZES[size_class] // (100 + percent)
        spare = 1 + differing // 16
        count, length = (differing + 1 + spare).astype(np.uint64), n[sets]
        if not len(sets):
            continue
        at = np.arange(length.sum()) + np.repeat(first[sets] - np.cumsum(length) + length, length)
        begins = np.concatenate([[0], np.cumsum(length)[:-1]])
        fragment = ((items[at] >> np.uint64(32)) * np.repeat(count, length)) >> np.uint64(32)
        new = np.ones(len(at), bool)
        new[1:] = fragment[1:] != fragment[:-1]
        new[begins] = True
        run = np.flatnonzero(new)
        owner = np.repeat(sets, length)[run]
        salt = mix(fragment[run] + (np.repeat(size_class, length)[run].astype(np.uint64) << np.uint64(40)))
        values.append(mix(np.add.reduceat(mix(items[at]), run) ^ salt))
        owners.append(owner)
        filled = np.add.reduceat(new.astype(np.int64), begins)
        for i in np.flatnonzero(count.astype(np.int64) - filled > spare):
            a, k = first[sets[i]], length[i]
            prefix = items[a:a + k - (percent * k + 99) // 100 + 1]
            values.append(mix(prefix ^ mix(np.full(1, size_class[i], np.uint64))))
            owners.append(np.full(len(prefix), sets[i]))
    if not values:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return values[order], owners[order]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of `width`-word shingles; see group_similar."""
    return group_similar(docs, id_col, text_col, width, percent, partial(part_keys, percent=percent))

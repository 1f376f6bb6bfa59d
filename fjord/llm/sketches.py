"""Near-duplicate documents by fast similarity sketches of their word shingles.

A sketch has a fixed number of coordinates. In each round every shingle is hashed to one
coordinate and to a value; a coordinate keeps the least value of the first round that reaches it.
Large sets fill all coordinates in a round or two. After as many rounds as there are
coordinates, round k sends every shingle to coordinate k, so that none stays empty, whatever the
set. Two sets agree in a coordinate with a probability of their Jaccard similarity, and the
share of equal coordinates is concentrated as if each coordinate were drawn by itself.

Coordinates are joined to bands. Documents that share a band are candidates; these are verified
on their full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fjord.llm.similar_sets import group_similar
from fjord.llm.words import mix

# Sets with a similarity of 0.8 share none of the bands with a probability of 4 in 10^9, those
# with a similarity of 0.3 share one with a probability of 5 %.
BANDS = 64
BAND_WIDTH = 6
# Sets sketched at a time.
BLOCK = 2_000
EMPTY = np.uint64((1 << 64) - 1)


def sketch(items: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """`size` coordinates for each non-empty set items[first[i]:first[i + 1]].

    A value begins with its round, so the least one is of the first round that reaches the
    coordinate. Several rounds are done at once where sets are small.
    """
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = np.full((len(first) - 1, size), EMPTY)
    turn, left = 0, np.arange(len(found))
    while len(left) and turn < 2 * size:
        turns = np.arange(turn, min(2 * size, turn + max(1, size * len(left) // len(items))), dtype=np.uint64)
        hashes = mix(items[:, None] ^ mix(turns + np.uint64(1)))
        place = np.where(turns < size, ((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32), turns - np.uint64(size))
        # Hashed again, as the upper halves are alike for all shingles of a coordinate.
        values = (turns << np.uint64(48)) | (mix(hashes) >> np.uint64(16))
        np.minimum.at(found.reshape(-1), ((owner * size)[:, None] + place.astype(np.int64)).ravel(), values.ravel())
        turn += len(turns)
        still = (found[left] == EMPTY).any(1)
        if not still.all():
            left = left[still]
            kept = np.isin(owner, left)
            items, owner = items[kept], owner[kept]
    return found


def band_keys(items: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each set's bands, and the set of each hash; an empty set has none."""
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    filled = np.flatnonzero(np.diff(first) > 0)
    salt = mix(np.arange(1, BANDS * BAND_WIDTH + 1, dtype=np.uint64)).reshape(BANDS, BAND_WIDTH)
    for i in range(0, len(filled), BLOCK):
        own = filled[i:i + BLOCK]
        # Empty sets hold no items, so those of the others lie side by side.
        bounds = np.append(first[own], first[own[-1] + 1])
        coordinates = sketch(items[bounds[0]:bounds[-1]], bounds - bounds[0], BANDS * BAND_WIDTH)
        bands = mix(mix(coordinates.reshape(len(own), BANDS, BAND_WIDTH) ^ salt).sum(2, dtype=np.uint64))
        keys.append(bands.ravel())
        owners.append(np.repeat(own, BANDS))
    return np.concatenate(keys), np.concatenate(owners)


def sketched_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                        percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of `width`-word shingles; see group_similar.

    Bands are set for a similarity of 80 % or more; for less, raise BANDS.
    """
    if percent < 80:
        raise ValueError(f"similarity of {percent} %: bands find pairs from 80 % on")
    return group_similar(docs, id_col, text_col, width, percent, band_keys)

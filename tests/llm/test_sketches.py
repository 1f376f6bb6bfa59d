"""Sketches, and the groups found with them, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fjord.llm import sketches
from tests.llm.test_corpus_operators import SCHEMA, groups, shingles


def test_equal_coordinates_tell_the_similarity():
    draw = np.random.default_rng(3)
    for common, apart in ((8, 1), (80, 10), (900, 100), (30, 30)):
        shares = []
        for _ in range(60):
            both, a, b = (draw.integers(0, 1 << 63, n).astype(np.uint64) for n in (common, apart, apart))
            pair = sketches.sketch(np.concatenate([both, a, both, b]), np.array([0, common + apart, 2 * (common + apart)]), 256)
            assert (pair != sketches.EMPTY).all()
            shares.append((pair[0] == pair[1]).mean())
        assert abs(np.mean(shares) - common / (common + 2 * apart)) < 0.02
        assert np.std(shares) < 0.05


def test_a_sketch_does_not_depend_on_the_sets_beside_it():
    items = np.random.default_rng(4).integers(0, 1 << 63, 500).astype(np.uint64)
    together = sketches.sketch(items, np.array([0, 1, 8, 500]), 128)
    for i, (a, b) in enumerate(((0, 1), (1, 8), (8, 500))):
        assert (sketches.sketch(items[a:b], np.array([0, b - a]), 128)[0] == together[i]).all()


@pytest.mark.parametrize("width", [4, 1])
def test_groups_match_a_comparison_of_all_pairs(spark, width):
    draw, rows = random.Random(8), []
    for size in [1, 2, 3, 5, 9, 14, 30, 60, 120, 300] * 2:
        words = [f"w{draw.randrange(70)}" for _ in range(size)]
        for _ in range(5):
            rows.append((len(rows), " ".join(words), "x"))
            for _ in range(draw.randrange(2 + size // 25)):
                words[draw.randrange(size)] = f"V{draw.randrange(1000)}"
    rows += [(len(rows), None, "x"), (len(rows) + 1, "", "x"), (len(rows) + 2, "\t \x0b", "x")]
    found = {r["doc_id"]: r for r in sketches.sketched_duplicates(
        spark.createDataFrame(rows, SCHEMA), width=width).collect()}
    expected = groups(rows, width, 80)
    assert 5 < len(set(expected.values())) < len(rows) - 5
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(found[i]["n_shingles"] == len(shingles(text, width)) for i, text, _ in rows)


def test_no_documents_and_low_thresholds(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert sketches.sketched_duplicates(docs).count() == 0
    with pytest.raises(ValueError, match="80 %"):
        sketches.sketched_duplicates(docs, percent=70)

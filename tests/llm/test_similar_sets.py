"""Steps of the grouping of similar sets that depend on how many documents there are."""

from __future__ import annotations

import random

import numpy as np

from fjord.llm import near_duplicates, similar_sets
from fjord.llm.scratch import Scratch
from tests.llm.test_corpus_operators import SCHEMA, groups


def changed_copies(seed: int) -> list[tuple]:
    """Made-up texts: copies of one text, changed more and more, so that not all of them are similar."""
    draw, rows = random.Random(seed), []
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    for i in range(90):
        words = list(base)
        for _ in range(i % 9):
            words[draw.randrange(120)] = f"v{draw.randrange(10_000)}"
        rows.append((i, " ".join(words), "x"))
    return rows


def test_marks_never_tell_of_more_differences_than_there_are():
    draw = np.random.default_rng(5)
    both, a, b = (draw.integers(0, 1 << 63, n).astype(np.uint64) for n in (300, 40, 25))
    marks = similar_sets.set_marks(np.concatenate([both, a, both, b]), np.array([0, 340, 340, 665])).view(np.uint64)
    assert not marks[1].any()
    assert 50 < np.bitwise_count(marks[0] ^ marks[2]).sum() <= 65


def test_marks_tell_large_sets_apart(spark):
    draw = np.random.default_rng(6)
    common, *others = (draw.integers(0, 1 << 63, n).astype(np.uint64) for n in (3000, 1000, 1200, 100, 1500))
    sets = [np.concatenate([common, own]) for own in others]  # of 4,000, 4,200, 3,100 and 4,500 shingles
    sets.append(np.concatenate([sets[0], others[2]]))  # 4,100: similar to the first, with twice as many marks
    parts = spark.createDataFrame([(i, 0, similar_sets.sized_marks(s).tolist()) for i, s in enumerate(sets)],
                                  "set_hash long, fragment int, marks array<long>")
    pairs = spark.createDataFrame([(a, b, len(sets[a]) + len(sets[b])) for a in range(5) for b in range(a + 1, 5)],
                                  "a long, b long, sizes long")
    left = {(r["a"], r["b"]) for r in similar_sets._maybe_similar(pairs, parts, 80).collect()}
    assert (0, 4) in left
    assert not left & {(0, 1), (0, 3), (1, 3), (1, 4)}


def test_each_key_is_listed_in_one_share_only(spark):
    keys = list(range(-50, 50))
    listed = spark.createDataFrame([(1, 5, keys), (2, 5, keys), (3, 5, [1000])], "set_hash long, n_shingles long, keys array<long>")
    made = [similar_sets._keys_of_share(listed, 4, turn) for turn in range(4)]
    assert sorted(r["key"] for share in made for r in share.collect()) == sorted([*keys, *keys, 1000])
    for share in made:  # rows that a later filter would drop are not made at all
        plan = share._jdf.queryExecution().optimizedPlan().toString()
        assert "Filter" not in plan.split("Generate")[0]


def test_groups_do_not_depend_on_shares_or_on_how_keys_are_compared(spark, monkeypatch):
    rows = changed_copies(6)
    expected = groups(rows, 3, 80)
    assert 3 < len(set(expected.values())) < 80
    for few, share in ((similar_sets.FEW, 75_000), (1, 40), (1_000, 25)):
        monkeypatch.setattr(similar_sets, "FEW", few)
        monkeypatch.setattr(similar_sets, "DOCUMENTS_A_SHARE", share)
        found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3)
        assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_few_documents_take_few_steps(spark, monkeypatch):
    written, table = [], Scratch.table
    monkeypatch.setattr(Scratch, "table", lambda self, df, name: written.append(name) or table(self, df, name))
    near_duplicates.near_duplicates(spark.createDataFrame(changed_copies(7), SCHEMA), width=3).count()
    assert len(written) <= 36

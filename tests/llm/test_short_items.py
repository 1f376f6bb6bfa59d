"""Benchmark items of few words against a plain search for their words."""

from __future__ import annotations

import random

from fjord.llm.decontamination import find_items


def test_short_items_are_found_where_their_words_stand_in_a_row(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choices(["Who", "wrote", "it", "then", "now"], k=n)) for n in [0, 1, 2, 3, 4, 5, 9, 12] * 4] + [None, " \t"]
    items = ["who wrote it", "Now", "then  now\tit who", "who wrote", "WHO WROTE", "absent", "", None, "it it it it"]
    found = find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    want = {}
    for d, text in enumerate(texts):
        words = (text or "").lower().split()
        for i, item in enumerate(items):
            own = (item or "").lower().split()
            places = [k for k in range(len(words) - len(own) + 1) if own and words[k:k + len(own)] == own]
            if places:
                want[d, i] = (1.0, places[0], len(own))
    assert len(found) == len(want) > 20
    assert {(r.doc_id, r.item_id): (r.similarity, r.first_word, r.n_words) for r in found} == want

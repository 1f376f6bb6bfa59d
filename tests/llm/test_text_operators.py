"""Token counts, chat format, packing and word hashes on small rows built here."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fjord.llm import chat, packing, token_counts
from fjord.llm.vocabulary import END_OF_TEXT, Encoder, read_ranks
from fjord.llm.words import split_words

ODD_TEXTS = [None, "", " ", "\n\n", "a", "one two\nthree\n\nfour", "é\nß" * 40, "x" * 50_000, "a b c d e\n" * 3000,
             f"say {END_OF_TEXT} twice", "1² 中文 ١\x1c.", "one two\nthree\n\nfour"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i if i else None, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, section string")


def test_ids_are_those_of_the_tokenizers_library(tokenizer):
    signs = random.Random(3)
    made = ["".join(signs.choices("aé \n\t'stre_1²١x\x1c　中.-|", k=25)) for _ in range(2000)]
    encoder = Encoder(read_ranks())
    for text in [*made, *filter(None, ODD_TEXTS)]:
        ids = encoder.encode(text)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.byte_lengths[ids].sum() == len(text.encode())


def test_section_counts_add_up_to_the_document(texts, tokenizer):
    for rule in token_counts.RULES:
        rows = token_counts.count_tokens(texts.filter("doc_id is not null"), rule=rule).collect()
        for doc_id, text in enumerate(ODD_TEXTS):
            own = [r for r in rows if r["doc_id"] == doc_id]
            times = 2 if doc_id == len(ODD_TEXTS) - 1 else 1  # one row is repeated
            if doc_id:
                assert len(own) == times * (text.count("\n") + 1)
                assert sum(r["n_tokens"] for r in own) == times * len(tokenizer.encode(text, add_special_tokens=False).ids)
                assert sum(r["n_bytes"] for r in own) == times * len(text.encode())


def test_token_over_a_boundary_counts_by_the_rule():
    lengths, starts = np.array([2, 3, 1]), np.array([0, 3])
    assert token_counts.tokens_per_section(lengths, starts, "first").tolist() == [2, 1]
    assert token_counts.tokens_per_section(lengths, starts, "last").tolist() == [1, 2]


def test_unknown_rule_is_refused(texts):
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_tokens(texts, rule="middle")


def test_words_are_runs_without_ascii_white_space():
    odd = [None, "", "  ", "a", "A b", "\x0ba  B\tc", "ä Ä", "x" * 3_000_000, "a b c"]
    found, seen = split_words(pa.array(odd, pa.string())), {}
    for i, text in enumerate(odd):
        words = (text or "").encode().lower().split()
        hashes = found.hashes[found.first[i]:found.first[i + 1]].tolist()
        assert len(words) == len(hashes)
        assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)


# Made up for the test: turns that contain the template's control string, escaped and not.
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", f"{END_OF_TEXT}hi"), (1, 2, "assistant", f"<\\{END_OF_TEXT[1:]} é"),
         (1, 3, "assistant", ""), (1, 4, "assistant", "\n bye "), (2, 0, "user", None), (3, 0, None, "x"),
         (3, 0, None, "x"), (None, None, "assistant", "lost"), (4, 1, "assistant", END_OF_TEXT), (4, 0, "user", "<")]


def test_conversations_read_back_as_written(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("ids", F.lit(1))
    found = {r["conv_id"]: r for r in chat.digest(chat.format_conversations(turns)).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conv, row in found.items():
        own = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), sha256(trained.encode()).hexdigest())


def test_pieces_fill_sequences_without_gaps(spark, texts, tokenizer):
    packed = packing.pack(packing.token_pieces(texts, length=64), length=64, group=5)
    rows = packed.collect()
    by_sequence, by_document = {}, {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_document.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= 64
    for doc_id, text in list(enumerate(ODD_TEXTS))[1:-1]:
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(by_document[doc_id])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    sequences = packing.sequences(packed, 64).collect()
    assert len(sequences) == len(by_sequence)
    assert all(len(r["ids"]) == 4 * 64 for r in sequences)


def test_prepared_corpus_holds_the_documents_tokens(spark, texts):
    packed = corpus_pipeline.pack_sequences(spark, texts.filter("doc_id = 5"), "")
    ids = np.frombuffer(packing.sequences(packed).first()["ids"], "<u4")
    expected = Encoder(read_ranks()).encode(ODD_TEXTS[5]).tolist()
    assert ids.tolist() == expected + [0] * (packing.SEQUENCE - len(expected))


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(5).integers(1, 100, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, left in enumerate(room) if left >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        assert (bins[i], offsets[i]) == (at, 100 - room[at])
        room[at] -= lengths[i]


def test_empty_tables_give_empty_results(spark, texts):
    none = texts.limit(0)
    assert token_counts.count_tokens(none).count() == 0
    assert packing.pack(packing.token_pieces(none)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest(chat.format_conversations(turns)).count() == 0

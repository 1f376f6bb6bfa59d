"""Token alignment against a plain version, and long white space against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fjord.llm import alignment
from fjord.llm.vocabulary import END_OF_TEXT, Encoder, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with white space, signs of several bytes, control strings and invented words.
TEXTS = ["The cat sat on the mat.", "the cat sat", "", None, "  two  spaces\nand lines\t", "straße – naïve 東京 🙂🙂",
         f"a {END_OF_TEXT} <s> </s> <0x41> b", "▁ is not a space", "x", " ", "a" * 3000, "the cat sat", "x" + " " * 30000 + "y"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def byte_of_character() -> dict[str, int]:
    """The byte that each character in the byte-level vocabulary file stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_groups(text: str | None, tokenizer: Tokenizer, model: sentencepiece.SentencePieceProcessor) -> list:
    if not text:
        return []
    characters = byte_of_character()
    a = [(i, bytes(characters[c] for c in tokenizer.id_to_token(i)))
         for i in tokenizer.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
          else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
        return []
    groups, left, right = [], b"", b""
    a, b, own_a, own_b = a[::-1], b[::-1], [], []
    while a or b:
        if len(left) <= len(right):
            own_a.append(a[-1][0])
            left += a.pop()[1]
        else:
            own_b.append(b[-1][0])
            right += b.pop()[1]
        if len(left) == len(right):
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


def test_rated_alignment_matches_a_plain_version(spark, library):
    draw = random.Random(2)
    words = ["the", "cat", "sat", "unbelievable", "tokenization", "42", "3.14", "Überraschung", "не", "знаю", "\n"]
    texts = TEXTS + [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(60)]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    groups = [plain_groups(text, library, model) for text in texts]
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n_a int")
    found = {r["doc_id"]: r for r in alignment.rate_alignment(alignment.align_tokens(docs)).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in own]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert found[i].asDict() == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in own), "n_b": sum(len(b) for _, b in own), "n_groups": len(own),
            "n_links": len(links), "n_best": sum(counts[x] == most[x[1]] for x in links),
            "count_sum": sum(counts[x] for x in links),
            "groups_sha256": sha256(written.encode()).hexdigest() if own else ""}
    assert found[7]["n_a"] == 0 and found[6]["n_a"] > 0


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_alignment(alignment.align_tokens(docs)).count() == 0


@pytest.mark.parametrize("text", [
    " " * 1_200_000, "a" + " " * 1_200_000 + "b", "a" + "\n" * 20_000 + " b" + "　" * 15_000, "\t" * 9_999 + "x" + " " * 10_000 + "\n.",
])
def test_long_white_space_is_encoded_like_in_the_library(library, text):
    assert Encoder(read_ranks()).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_white_space_between_control_strings(library):
    encoder, space = Encoder(read_ranks()), " " * 20_000
    control = len(encoder.byte_lengths) - 1
    expected = [library.encode(x, add_special_tokens=False).ids for x in ("a" + space, space + "b", "")]
    assert encoder.encode(f"a{space}{END_OF_TEXT}{space}b{END_OF_TEXT}", control=True).tolist() == [
        *expected[0], control, *expected[1], control]

"""Conversations as token sequences with a loss mask over the assistant's words.

A turn is written as END_OF_TEXT, role, END_OF_TEXT, text. The tokenizer keeps this control
string apart from what is around it, so no token reaches over a turn's edge. A whole
conversation is rendered and encoded once; the tokens of a turn are found by binary search for
its span among the tokens' offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.llm.vocabulary import END_OF_TEXT, Encoder, read_ranks

NAME = re.escape(END_OF_TEXT[1:])
PLAIN = re.compile(rf"<(\\*){NAME}")
ESCAPED = re.compile(rf"<\\(\\*){NAME}")


def escape(text: str) -> str:
    """Put a backslash (more) into each control string, so that none is left."""
    return PLAIN.sub(lambda m: f"<\\{m[1]}{END_OF_TEXT[1:]}", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: f"<{m[1]}{END_OF_TEXT[1:]}", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation's text, and where in its bytes each turn's text begins and ends."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{END_OF_TEXT}{escape(role)}{END_OF_TEXT}", escape(text)
        begin = at + len(head.encode())
        at = begin + len(body.encode())
        parts += [head, body]
        spans.append((begin, at))
    return "".join([*parts, END_OF_TEXT]), np.array(spans, np.int64).reshape(-1, 2)


def token_ranges(lengths: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """First token of each span and the one after its last, given the tokens' byte lengths."""
    ends = np.cumsum(lengths)
    return np.stack([np.searchsorted(ends, spans[:, 0], "right"), np.searchsorted(ends - lengths, spans[:, 1])], 1)


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, formatted, ids and loss.

    turns: conv_id, turn, role, text. Turns are ordered by turn, ties by role and text; repeated
    rows are turns of their own. A null role or text is empty; null ids are one conversation.
    loss holds, for each turn of the role "assistant", its range of token positions.
    A conversation is one training example and has to fit a task's memory.
    """
    ranks = read_ranks(vocabulary)
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, texts, ids, loss = batch.slice(i, 500), [], [], []
                for said in part.column(1).to_pylist():
                    text, spans = render([(t["role"], t["text"]) for t in said])
                    tokens = encoder.encode(text, control=True)
                    own = spans[[t["role"] == "assistant" for t in said]]
                    texts.append(text)
                    ids.append(tokens.astype(np.int32))
                    loss.append([{"first": a, "end": b}
                                 for a, b in token_ranges(encoder.byte_lengths[tokens], own).tolist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(loss, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))],
                    names=["conv_id", "formatted", "ids", "loss"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"conv_id {kind}, formatted string, ids array<int>, loss array<struct<first:int,end:int>>")


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    fields = [unescape(x) for x in formatted.split(END_OF_TEXT)[1:-1]]
    return list(zip(fields[::2], fields[1::2], strict=True))


def digest(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Read formatted conversations back and fingerprint what they say and what is trained on.

    conv_id, n_turns, turns_sha256 (of role, line end, text, line end of each turn), loss_chars,
    loss_sha256 (of the text under the loss mask) and formatted_chars.
    """
    ranks = read_ranks(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            rows = []
            for text, ids, loss in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                turns, tokens = parse(text.as_py()), np.asarray(ids.values)
                trained = "".join(unescape(encoder.decode(tokens[x["first"]:x["end"]])) for x in loss.as_py())
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), sha256(said.encode()).hexdigest(), len(trained),
                             sha256(trained.encode()).hexdigest(), len(text.as_py())))
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "ids", "loss").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

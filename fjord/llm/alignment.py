"""Alignment of two tokenizers' tokens on the same texts.

One is the byte-level BPE of `vocabulary`, the other a sentencepiece model. Both encode a text
with a space before it. Where a token of each ends at the same byte, the texts' tokens are cut
into groups, the smallest runs of tokens that stand for the same bytes in both. The last
tokens of a group end together and are linked; how often two ids are linked in the whole corpus
tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.llm.scratch import Scratch
from fjord.llm.vocabulary import Encoder, read_ranks

IDS = pa.list_(pa.int32())
ROWS = 200


def read_model(path: str | None = None) -> bytes:
    """A sentencepiece model, to be sent to the executors (under 1 MB, whatever the corpus).

    path: piece_bpe_32k.model in TOKENIZER_DIR if None.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def token_bytes(encoder: Encoder) -> list[bytes]:
    """What each id of the byte-level vocabulary stands for."""
    return [encoder.encoding.decode_single_token_bytes(i) for i in range(encoder.encoding.n_vocab)]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece of a sentencepiece model stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end in two lists of tokens, given the tokens' byte lengths.

    Returns, for each common end, the number of tokens up to it in each list.
    """
    after_a = dict(zip(np.cumsum(a).tolist(), range(1, len(a) + 1), strict=True))
    after_b = dict(zip(np.cumsum(b).tolist(), range(1, len(b) + 1), strict=True))
    shared = sorted(after_a.keys() & after_b.keys())
    return np.array([after_a[x] for x in shared], np.int32), np.array([after_b[x] for x in shared], np.int32)


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                 model: str | None = None) -> DataFrame:
    """Both tokenizers' ids of each text and where groups end: id, a_ids, b_ids, a_ends and b_ends.

    Group i holds the ids from a_ends[i - 1] to a_ends[i] of a_ids, and so for b. Control strings in
    a text are plain text. A text that is null or empty, or that one of the tokenizers does not
    give back byte for byte, has empty lists. Repeated rows are aligned one by one.
    """
    ranks, proto = read_ranks(vocabulary), read_model(model)
    names = ["a_ids", "b_ids", "a_ends", "b_ends"]
    schema = T.StructType([docs.schema[id_col], *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in names)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = Encoder(ranks), sentencepiece.SentencePieceProcessor(model_proto=proto)
        of_a, of_b = token_bytes(encoder), piece_bytes(pieces)
        lengths = np.array([len(x) for x in of_b], np.int64)
        nothing = (np.empty(0, np.int32),) * 4
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part, rows = batch.slice(i, ROWS), []
                for text in part.column(1).to_pylist():
                    if not text:
                        rows.append(nothing)
                        continue
                    a, b, whole = encoder.encode(f" {text}"), pieces.encode(text), f" {text}".encode()
                    if b"".join([of_a[x] for x in a.tolist()]) != whole or b"".join([of_b[x] for x in b]) != whole:
                        rows.append(nothing)
                        continue
                    b = np.array(b, np.int32)
                    rows.append((a.astype(np.int32), b, *common_ends(encoder.byte_lengths[a], lengths[b])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(column, IDS) for column in zip(*rows, strict=True))],
                    names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(align, schema)


def decimal_digits(n: int) -> np.ndarray:
    """Row i holds the decimal digits of i, after zero bytes, and room for one more character."""
    width = len(str(n))
    text = b"".join(str(i).encode().rjust(width, b"\0") + b"\0" for i in range(n))
    return np.frombuffer(text, np.uint8).reshape(n, width + 1)


def write_groups(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, digits: np.ndarray) -> bytes:
    """Groups as text: ids with commas between them, a bar between a's and b's, a semicolon between groups."""
    group = np.concatenate([np.searchsorted(a_ends, np.arange(len(a)), "right"),
                            np.searchsorted(b_ends, np.arange(len(b)), "right")])
    separators = np.full(len(group), ord(","), np.uint8)
    separators[a_ends - 1] = ord("|")
    separators[len(a) + b_ends - 1] = ord(";")
    order = np.argsort(group, kind="stable")
    text = digits[np.concatenate([a, b])[order]]
    text[:, -1] = separators[order]
    return text[text != 0].tobytes()[:-1]


def _summaries(aligned: DataFrame) -> DataFrame:
    """Counts and a digest of each row's groups, and its linked ids with how often they are linked in it."""
    key = aligned.schema[0]
    schema = f"{key.name} {key.dataType.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, " \
             "links array<struct<a:int,b:int,times:int>>"
    links = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = decimal_digits(1 << 16)
        for batch in batches:
            counts, digests, pairs, sizes = [], [], [np.empty((0, 3), np.int32)], [0]
            for row in zip(*(batch.column(i) for i in range(1, 5)), strict=True):
                a, b, a_ends, b_ends = (np.asarray(x.values) for x in row)
                if max(a.max(initial=0), b.max(initial=0)) >= len(digits):
                    digits = decimal_digits(2 * int(max(a.max(), b.max())))
                counts.append((len(a), len(b), len(a_ends)))
                digests.append(sha256(write_groups(a, b, a_ends, b_ends, digits)).hexdigest() if len(a) else "")
                keys, times = np.unique((a[a_ends - 1].astype(np.int64) << 32) | b[b_ends - 1], return_counts=True)
                pairs.append(np.stack([keys >> 32, keys & 0xFFFFFFFF, times], 1).astype(np.int32))
                sizes.append(len(keys))
            n, linked = np.array(counts, np.int64).reshape(-1, 3), np.concatenate(pairs)
            structs = pa.StructArray.from_arrays([pa.array(linked[:, i]) for i in range(3)], fields=list(links.value_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(n[:, i]) for i in range(3)), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), structs)],
                names=["id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return aligned.mapInArrow(summarise, schema)


def link_counts(links: DataFrame) -> DataFrame:
    """How often ids are linked: a, b, count, and whether b is linked with no other a more often.

    links: a, b and times.
    """
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def rate_alignment(aligned: DataFrame) -> DataFrame:
    """How well each text's tokens fit, judged by what is linked in the whole corpus.

    aligned: as align_tokens returns it. One row per input row: its id, n_a, n_b, n_groups,
    n_links, n_best (links whose b has no a that it is linked with more often), count_sum (of
    the links' counts) and groups_sha256 (see write_groups; empty without tokens).
    """
    scratch, id_col = Scratch(aligned.sparkSession), aligned.columns[0]
    # The row number is stored before it is used, so that a repeated task sees the same one.
    rows = scratch.table(_summaries(aligned).withColumn("_row", F.monotonically_increasing_id()), "summaries")
    counts = scratch.table(link_counts(rows.select(F.inline("links"))), "counts")
    rated = rows.select("_row", F.inline("links")).join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.join(rated, "_row", "left").select(id_col, "n_a", "n_b", "n_groups", *sums, "groups_sha256")

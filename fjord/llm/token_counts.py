"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one gives other tokens at their edges and so other totals.
Here a document is encoded once; each token's byte span is laid over the sections' spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.llm.vocabulary import Encoder, read_ranks

RULES = ("first", "last")


def section_starts(text: bytes, separator: bytes) -> np.ndarray:
    """Where sections begin. A separator belongs to the section that it ends."""
    starts, at = [0], text.find(separator)
    while at >= 0:
        starts.append(at + len(separator))
        at = text.find(separator, starts[-1])
    return np.array(starts)


def tokens_per_section(lengths: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the tokens' byte lengths and the sections' starts.

    A token over a boundary counts for the section that holds its first byte (rule
    "first") or its last one ("last"), so that the sections' counts add up to the document's.
    """
    ends = np.cumsum(lengths)
    at = ends - lengths if rule == "first" else ends - 1
    return np.diff(np.append(np.searchsorted(at, starts), len(at)))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", separator: str = "\n",
                 rule: str = "first", vocabulary: str | None = None) -> DataFrame:
    """One row per section of each document: its id, section (from 0), n_bytes and n_tokens.

    Sections end with the separator. A null or empty text has one empty section. Rows are
    independent of each other: repeated rows and null ids give rows of their own, and other
    columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}, not {rule!r}")
    ranks, cut = read_ranks(vocabulary), separator.encode()
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind), T.StructField("section", T.IntegerType()),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                sections, sizes, tokens = [], [], []
                for text in part.column(1).to_pylist():
                    data = (text or "").encode()
                    starts = section_starts(data, cut)
                    sections.append(len(starts))
                    sizes.append(np.diff(np.append(starts, len(data))))
                    tokens.append(tokens_per_section(encoder.byte_lengths[encoder.encode(text)], starts, rule))
                rows = np.repeat(np.arange(part.num_rows), sections)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)),
                     pa.array(np.concatenate([np.arange(n) for n in sections]), pa.int32()),
                     pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(tokens), pa.int64())],
                    names=[id_col, "section", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, schema)

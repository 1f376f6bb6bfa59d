"""Packing of documents into token sequences of a fixed length.

Documents are cut into pieces of the full length and a rest. A full piece is a sequence
by itself. The rests are dealt at random into groups and packed in each group first-fit
decreasing: the longest piece first, each into the first sequence with room, which a
tournament tree over the sequences' free room finds in logarithmic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.llm.scratch import Scratch
from fjord.llm.vocabulary import Encoder, read_ranks

SEQUENCE = 1024
END_OF_DOCUMENT = 0
# Pieces packed together. More of them waste less room; a group has to fit one task.
GROUP = 20_000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; ties in length keep their order."""
    leaves = 1 << max(0, math.ceil(math.log2(max(1, len(lengths)))))
    room = [capacity] * (2 * leaves)  # node i has the most room below it; its children are 2i and 2i + 1
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int32)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE,
                 vocabulary: str | None = None) -> DataFrame:
    """Cut the documents' token ids, each document closed by id 0, into pieces of at most `length`.

    Returns the id, start (the document's ids before the piece), length, ids (little-endian
    unsigned 32-bit integers) and doc_tokens. A null or empty text is its closing id alone.
    """
    ranks, kind = read_ranks(vocabulary), docs.schema[id_col].dataType
    names = [id_col, "start", "length", "ids", "doc_tokens"]
    schema = T.StructType([T.StructField(n, t) for n, t in zip(
        names, (kind, T.LongType(), T.LongType(), T.BinaryType(), T.LongType()), strict=True)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                rows, starts, sizes, ids, totals = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.append(encoder.encode(text), END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(tokens), length):
                        piece = tokens[start:start + length]
                        rows.append(row)
                        starts.append(start)
                        sizes.append(len(piece))
                        ids.append(piece.tobytes())
                        totals.append(len(tokens))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                    names=names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)


def pack(pieces: DataFrame, length: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset to pieces of at most `length` tokens.

    Takes any columns beside `length`; repeated rows are packed one by one. Sequence ids are
    unique but not gapless. No sequence is longer than `length`, and pieces in it leave no gap.
    """
    spark = pieces.sparkSession
    # The row number is stored before it is used, so that a repeated task sees the same groups.
    stored = Scratch(spark).table(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    rests = stored.filter(F.col("length") < length)
    groups = max(1, math.ceil(rests.count() / group))
    schema = T.StructType([*stored.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), length)
        # The row number of a sequence's first piece names the sequence.
        names = rows["_row"].to_numpy()[np.unique(bins, return_index=True)[1]]
        return rows.drop(columns="_group").assign(sequence_id=names[bins], offset=offsets.astype(np.int64))

    packed = (rests.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
              .groupBy("_group").applyInPandas(fill, schema))
    whole = (stored.filter(F.col("length") >= length)
             .withColumns({"sequence_id": F.col("_row"), "offset": F.lit(0).cast("long")}))
    return packed.unionByName(whole).drop("_row")


def sequences(packed: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """The packed sequences: sequence_id, ids (as in the pieces, padded with id 0) and n_tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return (packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("n_tokens"))
            .withColumn("ids", F.rpad("ids", F.lit(4 * length), F.lit(b"\0"))))

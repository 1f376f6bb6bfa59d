"""Preparation of a training corpus from raw documents, in stages.

Each stage takes (spark, docs, data_dir) and returns the documents it leaves; the last one
returns the packed token sequences' pieces. Ids can repeat or be null, so the removal of
repeated lines also gives each row a key, and the stages after it drop rows by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.llm import decontamination, near_duplicates, packing, quality, repeated_lines
from fjord.llm.scratch import Scratch
from fjord.session import configure
from fjord.sources.tables import read_table

# Stored with a stage's result before it is used, so that a repeated task sees the same keys.
ROW = "row_key"


def drop_rejected(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality filter keeps."""
    scorer = quality.train(docs, read_table(spark, data_dir, "labels"))
    return scorer.score(docs).filter("reject_score <= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that stand earlier, with row keys; what has no text left by that goes."""
    left = repeated_lines.remove_repeats(docs).filter((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(
                               *docs.columns, F.monotonically_increasing_id().alias(ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near duplicates; a null id comes last."""
    groups = near_duplicates.near_duplicates(docs, ROW).select(ROW, "component_id")
    named = Scratch(spark).table(groups.join(docs.select(ROW, "doc_id"), ROW), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = named.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).filter("n > 1")
    others = named.join(kept, "component_id").filter(F.col(ROW) != F.col("kept")).select(ROW)
    return docs.join(others, ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"), ROW).select(ROW).distinct()
    return docs.join(leaks, ROW, "left_anti").drop(ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents' token ids with their places in sequences of 1,024."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality", drop_rejected),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next begins."""
    docs, scratch = read_table(configure(spark), data_dir, "documents"), Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, data_dir), name)
    return docs

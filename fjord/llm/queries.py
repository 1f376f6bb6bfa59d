"""The corpus operators applied to the corpus tables; each function takes (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.llm import (alignment, chat, decontamination, near_duplicates, neighbours, packing, quality, repeated_lines,
                       sharding, sketches, token_counts, web_archive)
from fjord.session import checkpoint_root, configure
from fjord.sources.tables import read_table

SHARDS = 40
CURVE = ["lang", "source", "n_chars"]


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in each line of each document."""
    return token_counts.count_tokens(read_table(configure(spark), data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in shards cut along language, source and length, with equal row counts."""
    sharded = sharding.shard(read_table(configure(spark), data_dir, "documents"), CURVE, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being rubbish or abuse, and whether to keep it."""
    docs = read_table(configure(spark), data_dir, "documents")
    scorer = quality.train(docs, read_table(spark, data_dir, "labels"))
    return scorer.score(docs).select("doc_id", "reject_score", (F.col("reject_score") <= 0.5).alias("keep"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % or more common three-word shingles."""
    return near_duplicates.near_duplicates(read_table(configure(spark), data_dir, "documents"), width=3, percent=90)


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that stand earlier in the corpus."""
    return repeated_lines.remove_repeats(read_table(configure(spark), data_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations formatted for training, as read back from the output."""
    return chat.digest(chat.format_conversations(turns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.find_items(read_table(configure(spark), data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(configure(spark), data_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    path = f"{checkpoint_root(configure(spark))}/archive-{uuid.uuid4().hex}"
    web_archive.write_archive(read_table(spark, data_dir, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        web_archive.page_in("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        web_archive.field("WARC-Type").alias("record_type"), web_archive.page_in("WARC-Refers-To").alias("refers_to"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where all documents' tokens lie in packed sequences of 1,024, with a checksum of each packed piece."""
    packed = packing.pack(packing.token_pieces(read_table(configure(spark), data_dir, "documents")))
    return packed.select("doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def sketched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 80 % or more common four-word shingles, and which of each group to keep."""
    found = sketches.sketched_duplicates(read_table(configure(spark), data_dir, "documents"), width=4)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies fit together in each document."""
    return alignment.rate_alignment(alignment.align_tokens(read_table(configure(spark), data_dir, "documents")))

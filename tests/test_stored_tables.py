"""Stored tables: names, partitions, concurrent creation and tables of other owners."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fjord.queries import incremental
from fjord.session import store_root
from fjord.sources import sinks


def test_partitioned_tables_have_all_rows_by_name(spark, scratch):
    rows = spark.range(100).withColumn("part", F.col("id") % 3)
    assert sinks.publish_table(spark, rows, "parted", f"{scratch}/parted", "raw", "made up", ["part"]) == 100
    assert spark.table("fjord.parted").count() == 100


def test_readers_and_failed_runs_leave_a_published_table_whole(spark, scratch):
    path = f"{scratch}/published"
    sinks.publish_table(spark, spark.range(10), "republished", path, "raw", "made up")
    reader = sinks.published(spark, path)
    with pytest.raises(Exception, match="made up failure"):
        broken = spark.range(20).select(F.when(F.col("id") < 15, F.col("id")).otherwise(F.raise_error(F.lit("made up failure"))).alias("id"))
        sinks.publish_table(spark, broken, "republished", path, "raw", "made up")
    assert sinks.published(spark, path).count() == 10 and sinks.replaced(spark, path) == []
    sinks.publish_table(spark, sinks.published(spark, path).filter("id < 3"), "republished", path, "raw", "made up")
    assert reader.count() == 10
    assert sinks.published(spark, path).count() == spark.table("fjord.republished").count() == 3
    assert sinks.replaced(spark, path) == [f"{path}/000001"]


def test_tables_of_other_owners_stay(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS fjord")
    spark.range(5).write.mode("overwrite").saveAsTable("fjord.foreign_rows")
    with pytest.raises(ValueError, match="not made by this library"):
        sinks.publish_table(spark, spark.range(1), "foreign_rows", f"{scratch}/foreign", "raw", "")
    assert spark.table("fjord.foreign_rows").count() == 5


def test_folders_with_one_name_have_stores_of_their_own(spark):
    assert store_root(spark, "/a/day") != store_root(spark, "/b/day")
    assert store_root(spark, "/a/day/") == store_root(spark, "/a/day")


def test_a_large_partition_value_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(1).alias("part"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        sinks.overwrite_table(rows, f"{scratch}/large", ["part"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(spark.read.parquet(f"{scratch}/large").inputFiles()) > 1


def test_fact_jobs_can_start_together_on_an_empty_store(spark, tiny, scratch):
    spark.conf.set("spark.fjord.store", f"{scratch}/together")
    try:
        with ThreadPoolExecutor(2) as pool:
            jobs = [pool.submit(lambda f=f: f(spark, tiny).count())
                    for f in (incremental.daily_fact_backup, incremental.delivery_fact_range_replace)]
            assert all(job.result() > 0 for job in jobs)
    finally:
        spark.conf.unset("spark.fjord.store")

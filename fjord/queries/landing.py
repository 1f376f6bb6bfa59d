"""Landing folders of CSV exports in the raw layer."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fjord.functions.clean import normalize_name
from fjord.session import checkpoint_root, configure
from fjord.sources import sinks
from fjord.sources.files import csv_records, describe_records

# Catalog database of the landed tables.
LANDED = "fjord_landed"
# Tables written at the same time.
WRITERS = 4


def ingest_folder(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Store the CSV files anywhere under `folder` as one table for each file name up to its first dot.

    All files are parsed in one job, whatever their columns; a new kind of file needs no change here.
    A table has the columns of all its files' headers, typed where every value allows it
    (`describe_records`), replaces its predecessor in `store`, and is `fjord_landed.<name>` in the catalog.
    Returns table_name, column_name, row_count and filled (values that are not NULL).
    """
    configure(spark)
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder))
    parsed = f"{checkpoint_root(spark)}/parsed-{uuid.uuid4().hex}"
    sinks.overwrite_table(csv_records(found), parsed, ["table_name"])
    records = spark.read.schema("names array<string>, cells array<string>, table_name string").parquet(parsed)
    columns = describe_records(records).orderBy("table_name", "place", "column_name").collect()
    tables: dict[str, list[Row]] = {}
    for column in columns:
        tables.setdefault(column["table_name"], []).append(column)

    def store_table(name: str) -> None:
        rows = records.filter((F.col("table_name") == name) & F.col("cells").isNotNull())
        cells = F.map_from_arrays("names", "cells")
        typed = rows.select(cells.alias("cells")).select(
            *[F.col("cells")[c["column_name"]].cast(c["data_type"]).alias(c["column_name"]) for c in tables[name]])
        table = sinks.plain_name(normalize_name(name))
        sinks.publish_table(spark, typed, table, f"{store.rstrip('/')}/{table}", "raw", f"Landed CSV files named {name}",
                            database=LANDED)

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(store_table, tables))
    sinks.delete_folder(spark, parsed)
    return spark.createDataFrame([(c["table_name"], c["column_name"], c["row_count"], c["filled"]) for c in columns],
                                 "table_name string, column_name string, row_count bigint, filled bigint")

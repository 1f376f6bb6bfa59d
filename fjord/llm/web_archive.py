"""A web archive that stores each payload once.

The archive has two tables. `payloads` holds the distinct payloads under their SHA-256 digest,
`records` each record's header, byte for byte, and the digest of its payload. Joining the two
gives back the WARC records. Digests are checked when payloads are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
RECORD_ID = "urn:page:"
# Payloads from this many bytes on are referred to by later captures.
REVISIT_BYTES = 1000


def _header(*fields: tuple[str, Column | str]) -> Column:
    """WARC header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(LINE * 2))


def _uri(page: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_ID}"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Archive pages (page_id, url, html) as HTTP responses in a new folder.

    Of captures with equal payloads of at least 1,000 bytes, that with the largest page_id is the
    response and the others are revisits of it; all smaller ones are responses. A null html is an
    empty payload. A null page_id loses to any other and leaves the record without an id; rows
    repeated under the largest page_id are all responses. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha256", F.sha2("payload", 256))
    rows.select("sha256", "payload").distinct().write.parquet(f"{path}/payloads")

    captures = rows.select("page_id", "url", "sha256", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("n"))
    latest = captures.filter(F.col("n") >= REVISIT_BYTES).groupBy("sha256").agg(F.max("page_id").alias("latest"))
    captures = captures.join(latest, "sha256", "left")
    revisit = F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("page_id"))
    http = F.concat_ws(LINE, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                       F.concat(F.lit("Content-Length: "), F.col("n")), F.lit(LINE))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", _uri(F.col("page_id"))),
        ("WARC-Date", captured), ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, _uri(F.col("latest")))), ("WARC-Profile", F.when(revisit, F.lit(profile))),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", length.cast("string")))
    captures.select(F.encode(F.concat(header, http), "UTF-8").alias("header"), "sha256").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records with their payloads, those of revisits included: header, payload and record.

    record is the WARC record as it stands in a file: a revisit's has no payload. Fails if a
    payload is missing or no longer matches its digest.
    """
    payloads = spark.read.schema("sha256 string, payload binary").parquet(f"{path}/payloads")
    records = spark.read.schema("header binary, sha256 string").parquet(f"{path}/records")
    sound = F.sha2("payload", 256).eqNullSafe(F.col("sha256"))
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary")
    whole = records.join(payloads, "sha256", "left").select(
        "header", F.when(sound, F.col("payload")).otherwise(wrong).alias("payload"))
    body = F.when(field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return whole.withColumn("record", F.concat("header", body, F.lit((LINE * 2).encode())))


def field(name: str) -> Column:
    """Value of a header field; null if the header lacks it."""
    found = F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def page_in(name: str) -> Column:
    """The page_id in a header field that names a record."""
    return F.regexp_extract(field(name), rf"<{RECORD_ID}(-?\d+)>", 1).try_cast("long")

"""Session settings the jobs rely on, and where they store their tables."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

# Settings every job expects. Time zone UTC makes dates of instants UTC dates;
# AQE re-plans joins and coalesces partitions at run time and splits skewed join
# partitions (one store or courier may hold a large share of the rows). Python
# call-site capture for error messages inspects the stack on every Column call,
# which dominates the construction of large plans, so the jobs turn it off.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

STORE_CONF = "spark.fjord.store"


def build_session(master: str | None = None, app: str = "fjord", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings.

    On a cluster, pass master=None and let spark-submit decide; size
    spark.sql.shuffle.partitions for the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session.

    Only settings that can change at run time are applied; static ones (fixed when
    the session was built) are left as they are.
    """
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def _slug(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]+", "_", text).strip("_") or "data"


def store_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder where published tables are written.

    It is the session setting spark.fjord.store if present, else a folder in the
    warehouse (spark.sql.warehouse.dir), which is shared storage on a cluster.
    Each input path has a sub-folder of its own, named after its last part and a hash.
    """
    base = spark.conf.get(STORE_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fjord"
    if data_dir:
        path = os.path.normpath(data_dir)
        tail = f"{_slug(os.path.basename(path))}_{hashlib.sha256(path.encode()).hexdigest()[:10]}"
        return f"{base.rstrip('/')}/{tail}"
    return base.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (spark.checkpoint.dir), else one in the store."""
    jsc = spark.sparkContext._jsc
    directory = None
    if jsc is not None:
        opt = jsc.sc().getCheckpointDir()
        if opt.isDefined():
            directory = opt.get()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = store_root(spark) + "/_checkpoints"
    return directory.rstrip("/")

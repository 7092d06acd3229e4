"""Spark session settings and shared job folders.

Every job in this library computes calendar days, hours and months in UTC, so the
session time zone is pinned to UTC before any DataFrame is built. Jobs that write
tables (reports, ingests, streams) place them under a folder of their own inside the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job on this library expects; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pulseboard", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so dates, hours and months are UTC periods."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session. Only a local session that names none gets a private
    folder, registered as its checkpoint folder; on a cluster that is an error, since
    executors would write to disks the others cannot read.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pulseboard-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job: str, tables: str) -> str:
    """Where ``job`` keeps its tables for the input folder ``tables`` when its caller names no place.

    With ``spark.pulseboard.outputDir`` set, every run of a job on the same input uses the same
    folder there, so it continues where the last one ended. Otherwise each run gets a fresh folder.
    """
    lasting = spark.conf.get("spark.pulseboard.outputDir", None)
    if not lasting:
        return job_dir(spark, job)
    return f"{lasting.rstrip('/')}/{job}/{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:16]}"

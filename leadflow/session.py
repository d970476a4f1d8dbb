"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every funnel job wants: UTC session time (only used when rendering
# instants; the jobs' own arithmetic does not depend on it), ANSI errors on bad
# casts, and adaptive execution, which coalesces small shuffles, splits skewed
# join partitions and turns joins with a small runtime side into broadcasts.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply JOB_SETTINGS to a running session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "leadflow", cores: int | str = "*", scratch: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and timing runs.

    ``scratch`` is a folder for the warehouse, checkpoints and event logs; the
    web UI stays off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if scratch:
        builder = (
            builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
            .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and streaming checkpoints.

    It is read from ``spark.checkpoint.dir``; when that is unset (a local test
    session) a folder under the warehouse is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return folder.rstrip("/")


def stored_midway(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and return it without its lineage."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def unsorted_writes(files: int, *sessions: SparkSession) -> Iterator[None]:
    """Tasks that write partitioned tables keep up to ``files`` files open, one for each partition that they meet.

    Otherwise each task first sorts all of its rows by partition, to write one file after the other.  It still
    sorts those that belong to further partitions.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = [session.conf.get(name) for session in sessions]
    for session in sessions:
        session.conf.set(name, str(files))
    try:
        yield
    finally:
        for session, value in zip(sessions, before):
            session.conf.set(name, value)


def run_id() -> str:
    """A short unique token for names of one run's staging objects."""
    return uuid.uuid4().hex[:12]

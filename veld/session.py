"""Spark session helpers shared by every job.

Jobs never hard-code storage locations.  Two folders come from the session:

* ``work_dir(spark)`` holds lineage cuts, streaming checkpoints and stand-in
  inputs.  It is the folder the cluster names in ``spark.checkpoint.dir``; a
  local session that has none gets its own under the warehouse folder.
* ``output_dir(spark)`` holds the tables the jobs write.  It is
  ``veld.output.dir`` when set, otherwise ``<spark.sql.warehouse.dir>/veld``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app: str = "veld", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC wall clock, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Checkpoint files of DataFrames that are no longer referenced are removed.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone: all source times are zone-less wall-clock values."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` as configured (the root, not
    the per-application folder Spark adds beneath it, so streaming checkpoints
    survive a restart of the application).  Only when the setting is absent (a
    bare local session) is a folder under the warehouse chosen and set.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    base = f"{_warehouse(spark)}/_veld_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def output_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write (``veld.output.dir`` or under the warehouse)."""
    configured = spark.conf.get("veld.output.dir", None)
    return (configured or f"{_warehouse(spark)}/veld").rstrip("/")


def source_key(path: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(path) if "://" not in path else path
    return hashlib.sha1(norm.encode()).hexdigest()[:12]


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a job over ``source_dir`` stores its table ``name``."""
    return f"{output_dir(spark)}/{source_key(source_dir)}/{name}"


def scratch_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a job over ``source_dir`` keeps checkpoints or staged input ``name``."""
    return f"{work_dir(spark)}/{source_key(source_dir)}/{name}"


def stream_checkpoint(spark: SparkSession, target: str) -> str:
    """Checkpoint folder of the stream that writes ``target``: ``<target>/_checkpoint``.

    It lives inside the sink (readers skip ``_`` folders), so the two cannot
    drift apart: a removed or new sink starts from the beginning instead of
    resuming a checkpoint that fed another table.
    """
    return f"{target.rstrip('/')}/_checkpoint"

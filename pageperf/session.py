"""Session settings the jobs rely on, and where they keep durable state.

Jobs never invent storage locations.  Tables go where the caller says; when
a caller passes no location, jobs fall back to the session's own settings:
``spark.sql.warehouse.dir`` for tables and ``spark.checkpoint.dir`` for
lineage cuts and streaming progress.  On a cluster both name shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job expects; they are set at session build time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(
    app_name: str = "pageperf",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``master`` is left to ``spark-submit`` when not given.  The session time
    zone is UTC so that hourly windows and timestamp arithmetic do not depend
    on the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, from ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder under the session's
    warehouse is used, which every executor reaches just as it reaches the
    tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{table_root(spark)}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """Default folder for fact and dashboard tables: the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job writes table ``name`` when the caller names no location."""
    return f"{table_root(spark)}/pageperf/{name}"


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder
    and return a DataFrame reading it.

    Use it for an intermediate that several branches of a plan consume: each
    branch then reads only the columns it needs from the written table
    instead of recomputing the upstream scan and shuffles.  The table has no
    lineage to recompute, so a lost executor costs nothing but a re-read.
    """
    path = f"{checkpoint_root(df.sparkSession)}/staged/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

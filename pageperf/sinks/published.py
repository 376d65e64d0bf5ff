"""Published tables: one stable name, a new version per run, earlier ones kept.

A published table is a folder.  ``versions/`` holds every version's rows;
``log/`` holds one small row per finished version.  A version is written in
full before its row is added, and readers go by the log, so they never see half
a version: until the row is there, they read the version before.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = "version date, folder string, published_at timestamp"


def write_version(df: DataFrame, table: str, version: dt.date) -> str:
    """Write ``df`` as a version that readers don't see yet; returns its folder within ``table``."""
    folder = f"versions/version={version.isoformat()}/run={uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{folder}")
    return folder


def release_version(spark: SparkSession, table: str, version: dt.date, folder: str) -> None:
    """Make a written version the one that readers of ``table`` get.

    Releasing a version again replaces it for readers; its former rows stay in
    their own folder, so that readers already at work can finish.
    """
    row = spark.createDataFrame([(version, folder)], "version date, folder string")
    row.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{table}/log")


def published_versions(spark: SparkSession, table: str) -> dict[dt.date, str]:
    """Folder of every released version of ``table``, oldest version first."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log")
    latest = log.groupBy("version").agg(F.max_by("folder", F.struct("published_at", "folder")).alias("folder"))
    return {row.version: row.folder for row in latest.orderBy("version").collect()}


def read_published(spark: SparkSession, table: str, schema: T.StructType, version: dt.date | None = None) -> DataFrame:
    """The newest version of ``table``, or the given one."""
    versions = published_versions(spark, table)
    chosen = max(versions) if version is None else version
    if chosen not in versions:
        raise ValueError(f"{table} has no version {chosen}")
    return spark.read.schema(schema).parquet(f"{table}/{versions[chosen]}").select(*schema.fieldNames())


def read_all_versions(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows of every released version in one scan, with their ``version``."""
    folders = [f"{table}/{folder}" for folder in published_versions(spark, table).values()]
    with_version = T.StructType([*schema.fields, T.StructField("version", T.DateType())])
    rows = spark.read.schema(with_version).option("basePath", f"{table}/versions").parquet(*folders)
    return rows.select("version", *schema.fieldNames())

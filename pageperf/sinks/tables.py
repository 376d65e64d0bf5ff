"""Parquet table writes and the output contract of fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Apply an output contract: names, order and types of ``schema``.

    A column the schema marks as required fails the job at run time, naming
    the column, when it holds a NULL.  (Parquet ignores ``NOT NULL``, so the
    check has to run on the data.)
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            c = F.coalesce(c, F.raise_error(F.lit(f"required column {field.name} holds a NULL")).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def create_if_missing(spark: SparkSession, path: str, schema: T.StructType,
                      partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with ``schema`` unless one exists at ``path``.

    An existing table is left untouched.
    """
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path`` with ``df``; reruns never add rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by these sinks, columns in ``schema`` order if given."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def stage_profile(df: DataFrame, stage: str) -> DataFrame:
    """Row count, and type and non-null count of every column, in one pass.

    Returns one row per column: ``stage``, ``column_name``, ``data_type``
    (Spark's simple type name), ``rows`` and ``non_null``.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn_{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        F.lit(stage).alias("stage"), "column_name", "data_type", "rows", "non_null"
    )

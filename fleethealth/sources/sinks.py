"""Writing tables: replace, append with schema alignment, additive schema upgrades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns in the schema's order and types; columns absent from ``df`` become NULL."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                schema: T.StructType | None = None, partition_by: list[str] | None = None) -> str:
    """Write Parquet: ``overwrite`` replaces the table, ``append`` adds rows."""
    out = align_to_schema(df, schema) if schema is not None else df
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def add_missing_columns(df: DataFrame, fields: T.StructType | list[T.StructField]) -> DataFrame:
    """Add each field that ``df`` lacks as an all-NULL column; existing ones are untouched.

    Idempotent: applying it to its own output changes nothing.
    """
    out = df
    for f in (fields.fields if isinstance(fields, T.StructType) else fields):
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet table with the columns of all its files; rows of older files have NULL in newer ones."""
    return spark.read.option("mergeSchema", True).parquet(path)


def upgrade_table_schema(spark: SparkSession, path: str, fields: list[T.StructField]) -> None:
    """Give the stored Parquet table those of ``fields`` that it lacks, for readers through :func:`read_table`.

    Adds one file that has the whole schema and no rows. Existing files stay as they are, and a
    table that has all the fields is not touched.
    """
    current = read_table(spark, path).schema
    missing = [f for f in fields if f.name not in current.names]
    if missing:
        spark.createDataFrame([], T.StructType([*current.fields, *missing])).write.mode("append").parquet(path)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Name DataFrames as temporary views so callers can query them with SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

"""Positional CSV loads of the raw tables, with NULL tokens and load stamping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleethealth.functions.expressions import as_of_literal

DEFAULT_NULL_TOKENS = ("", "NULL")


def load_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_if: Sequence[str] = DEFAULT_NULL_TOKENS, header: bool = True) -> DataFrame:
    """Load CSV files by position into ``schema``; listed tokens become NULL.

    Fields are read as text (one header line, optional ``"`` quoting), the
    tokens are mapped to NULL by the engine itself (so a quoted empty field is
    NULL too) and values are then cast to the declared types; a value that
    does not fit its type becomes NULL.
    """
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text).option("header", str(header).lower()).option("quote", '"')
           .option("escape", '"').option("nullValue", "\u0000").option("emptyValue", "")
           .csv(path))

    def typed(f: T.StructField) -> Column:
        c = F.trim(F.col(f.name))
        c = F.when(c.isin(*null_if), F.lit(None).cast("string")).otherwise(c)
        return c.try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType) \
            else c.alias(f.name)

    return raw.select(*[typed(f) for f in schema.fields])


def stamp_ingest(df: DataFrame, as_of=None, column: str = "ingested_at") -> DataFrame:
    """Fill ``ingested_at`` (load time): a fixed ``as_of`` or the current time."""
    stamp = as_of_literal(as_of) if as_of is not None else \
        F.current_timestamp().cast("timestamp_ntz")
    if column in df.columns:
        return df.withColumn(column, F.coalesce(F.col(column), stamp))
    return df.withColumn(column, stamp)

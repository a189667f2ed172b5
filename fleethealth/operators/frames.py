"""Frame utilities: unions of differently shaped tables, numeric coercion and scalar aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_tables(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; columns missing from a frame are NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast to double for reporting.

    Named columns convert value by value, bad values becoming NULL. Without
    names, each text column converts only if every non-NULL value parses; one
    aggregate counts the failures of all candidate columns at once.
    """
    if columns is not None:
        return df.select(*[F.col(c).try_cast("double").alias(c) if c in columns else F.col(c)
                           for c in df.columns])
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    if not text:
        return df.select(*[F.col(c).cast("double").alias(c) if c in numeric else F.col(c)
                           for c in df.columns])
    fails = df.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull())
                     .alias(c) for c in text]).first().asDict()
    convert = set(numeric) | {c for c in text if fails[c] == 0}
    return df.select(*[F.col(c).try_cast("double").alias(c) if c in convert else F.col(c)
                       for c in df.columns])


def scalar_fields(one_row: DataFrame) -> dict[str, Column]:
    """The columns of a global aggregate as scalar-subquery expressions.

    ``one_row`` must return exactly one row (a global ``agg``). Spark runs it
    once as a subquery and uses the values as constants, so attaching them to
    a large frame needs neither a join nor a shuffle.
    """
    s = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    return {c: s.getField(c) for c in one_row.columns}


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with every column of the global aggregate ``one_row`` added."""
    return df.withColumns(scalar_fields(one_row))

"""Joins on keys that a large share of all rows may have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(left: DataFrame, right: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """Join by a key and its hash. Neither side is dealt by both yet, so Spark deals them anew
    and can split a key that very many rows have."""
    deal = F.xxhash64(column).alias("__deal")
    return left.select("*", deal).join(right.select("*", deal), ["__deal", column], how).drop("__deal")

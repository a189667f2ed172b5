"""Joining points in time with the spans that they fall into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.operators.frames import union_tables

EPOCH = "1970-01-01 00:00:00"


def join_within(points: DataFrame, at: str, spans: DataFrame, start: Column, end: Column, on: str,
                hours: int) -> DataFrame:
    """Every point with each span of the same ``on`` that holds it; ``start`` and ``end`` both count.

    Time is cut into buckets of ``hours``. A span is listed under each bucket that it touches and a point
    under its own, so the join has equal keys, and rows only meet if they are close in time. Buckets about
    as long as the spans keep the lists at two. Rows with a NULL key or time meet nothing.
    """
    def bucket(time: Column) -> Column:
        return F.floor(F.timestamp_diff("HOUR", F.lit(EPOCH).cast("timestamp_ntz"), time) / hours)

    listed = (spans.withColumns({"_start": start, "_end": end})
              .withColumn("_bucket", F.explode(F.sequence(bucket(F.col("_start")), bucket(F.col("_end"))))))
    return (points.withColumn("_bucket", bucket(F.col(at))).join(listed, [on, "_bucket"])
            .where(F.col(at).between(F.col("_start"), F.col("_end"))).drop("_bucket", "_start", "_end"))


def totals_before(points: DataFrame, at: str, value: str, moments: DataFrame, when: str, on: str) -> DataFrame:
    """``moments`` with ``n_before`` and ``sum_before``: number of points of the same ``on`` before ``when``, and the sum of ``value``.

    What lies between two moments is the difference of their totals, so points are read once however many
    spans hold them. Each hour of a key is added up by itself and starts from the sum of the hours before it,
    so a key with very many points is dealt out by hour. Moments with a NULL key or time are left out.
    """
    hour = F.timestamp_diff("HOUR", F.lit(EPOCH).cast("timestamp_ntz"), F.col("_at"))
    asked = moments.select(on, F.col(when).alias("_at"), F.struct(*moments.columns).alias("_moment"))
    both = (union_tables(points.select(on, F.col(at).alias("_at"), F.col(value).alias("_value"), F.lit(1).alias("_n")), asked)
            .where(F.col(on).isNotNull() & F.col("_at").isNotNull()).withColumn("_hour", hour))
    earlier = Window.partitionBy(on).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(on, "_hour").agg(F.count("_n").alias("_n"), F.sum("_value").alias("_value")).select(
        on, "_hour", F.sum("_n").over(earlier).alias("_n_hours"), F.sum("_value").over(earlier).alias("_value_hours"))
    # A moment comes before the points of the same time.
    within = Window.partitionBy(on, "_hour").orderBy("_at", F.col("_n").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    sums = (both.withColumns({"_n_within": F.count("_n").over(within), "_value_within": F.sum("_value").over(within)})
            .where(F.col("_moment").isNotNull()).join(hours, [on, "_hour"]))
    total = lambda c: F.coalesce(f"_{c}_hours", F.lit(0)) + F.coalesce(f"_{c}_within", F.lit(0))
    return sums.select("_moment.*", total("n").alias("n_before"), total("value").alias("sum_before"))

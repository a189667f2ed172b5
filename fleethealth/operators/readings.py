"""Reshaping and combining sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.functions import expressions as X
from fleethealth.schemas import READING_FIELDS, WIDE_SENSOR_COLUMNS

READING_COLUMNS = tuple(n for n, _ in READING_FIELDS)


def readings_long_from_wide(readings: DataFrame) -> DataFrame:
    """One row per reading and measured sensor, without NULL values.

    Copies of a reading (same reading_id) count once; the de-duplication
    shuffles on the uniformly spread reading id, so a hot asset does not skew it.
    """
    once = readings.dropDuplicates(["reading_id"])
    typed = once.select("reading_id", "equipment_id", F.col("timestamp").alias("reading_ts"),
                        *[F.col(c).cast("decimal(12,4)").alias(c) for c in WIDE_SENSOR_COLUMNS])
    long = typed.unpivot(["reading_id", "equipment_id", "reading_ts"], list(WIDE_SENSOR_COLUMNS),
                         "sensor_type", "value")
    return long.filter(F.col("value").isNotNull()).select(
        "reading_id", "equipment_id", "sensor_type", "value", "reading_ts")


def all_readings(history: DataFrame, realtime: DataFrame) -> DataFrame:
    """History and realtime readings together, each reading once.

    A reading is (equipment_id, reading_id, timestamp). The history row wins;
    otherwise the realtime row loaded first, then the smallest values in
    column order (NULL first). One partial aggregation on the reading key.
    """
    value_cols = [c for c in READING_COLUMNS if c not in ("reading_id", "equipment_id", "timestamp")]
    h = history.select(*READING_COLUMNS, F.lit(0).alias("_src"),
                       F.lit(None).cast("timestamp_ntz").alias("_loaded"))
    r = realtime.select(*READING_COLUMNS, F.lit(1).alias("_src"),
                        F.col("ingested_at").alias("_loaded"))
    both = h.unionByName(r).filter(F.col("equipment_id").isNotNull()
                                   & F.col("timestamp").isNotNull())
    keys = ["equipment_id", "reading_id", "timestamp"]
    best = both.groupBy(*keys).agg(F.min(F.struct("_src", "_loaded", *value_cols)).alias("b"))
    return best.select(
        *[(F.col(c) if c in keys else F.col(f"b.{c}")).alias(c) for c in READING_COLUMNS],
        F.when(F.col("b._src") == 0, "history").otherwise("realtime").alias("source"))


def hourly_series(readings: DataFrame, value: str = "vibration_mm_s") -> DataFrame:
    """Hourly mean of one measurement per asset as ``(series, ds, y)``; gaps stay gaps.

    Copies of a reading count once: a first partial aggregation on (asset,
    hour, reading) removes them, a second averages per (asset, hour).
    """
    r = readings.filter(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull())
    r = r.select("equipment_id", "reading_id", X.hour_start("timestamp").alias("ds"), value)
    once = r.groupBy("equipment_id", "ds", "reading_id").agg(F.max(value).alias("v"))
    g = once.groupBy("equipment_id", "ds").agg(F.avg(F.col("v").cast("double")).alias("y"))
    return g.select(F.col("equipment_id").alias("series"), "ds", "y")

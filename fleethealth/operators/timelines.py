"""Sensor time lines: silent assets, stretches past an alarm limit and fleet health day by day.

One asset may send a third of all readings, so readings are first worked through by asset and day. What
is left of a day is a few rows, and only these come together for a whole asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.functions import expressions as X
from fleethealth.operators.health import alarm_level, sensor_bands, usable_readings
from fleethealth.schemas import SENSOR_TYPES
from fleethealth.sources.tables import registry


def telemetry_gaps(equipment: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    """Per registered asset: readings, hours since the last one, and the longest time between two.

    ``readings`` holds each reading once. Assets without readings have a row too; the silence since the
    last reading is not a gap, and of equally long gaps the earliest is named.
    """
    day = Window.partitionBy("equipment_id", "_day").orderBy("timestamp")
    gap = lambda start, end: F.when(end.isNotNull(), F.struct((-F.timestamp_diff("MICROSECOND", start, end)).alias("size"), start.alias("start")))
    at = F.col("timestamp")
    days = (readings.select("equipment_id", "timestamp", F.to_date("timestamp").alias("_day"))
            .withColumn("_gap", gap(at, F.lead(at).over(day))).groupBy("equipment_id", "_day")
            .agg(F.count(F.lit(1)).alias("_n"), F.min(at).alias("_first"), F.max(at).alias("_last"), F.min("_gap").alias("_gap")))
    asset = Window.partitionBy("equipment_id").orderBy("_day")
    seen = (days.withColumn("_between", gap(F.col("_last"), F.lead("_first").over(asset))).groupBy("equipment_id")
            .agg(F.sum("_n").alias("readings"), F.max("_last").alias("last_reading_at"),
                 F.min(F.least("_gap", "_between")).alias("_gap")))
    assets = registry(equipment).select("equipment_id", "equipment_name", "criticality", "location")
    return assets.join(seen, "equipment_id", "left").select(
        *assets.columns, F.coalesce("readings", F.lit(0)).alias("readings"), "last_reading_at",
        X.hours_between("last_reading_at", X.as_of_literal(as_of)).alias("silent_hours"),
        (-F.col("_gap.size").cast("double") / 3.6e9).alias("longest_gap_hours"), F.col("_gap.start").alias("gap_started_at"))


def breach_episodes(readings_long: DataFrame, limits: DataFrame) -> DataFrame:
    """Every unbroken run of readings outside the alarm band, per asset and sensor.

    Runs are found within each day. Those that reach the end or the beginning of a day are then joined up
    with their neighbours; a day that begins within the band leaves a mark that ends the run before it.
    """
    sensor = ["equipment_id", "sensor_type"]
    value, high, low = F.col("value"), F.col("alarm_high"), F.col("alarm_low")
    excess = F.when(value > high, value - high).when(value < low, low - value)
    rows = (usable_readings(readings_long).dropDuplicates([*sensor, "reading_id"]).join(F.broadcast(sensor_bands(limits)), "sensor_type", "left")
            .select(*sensor, "reading_id", "reading_ts", F.to_date("reading_ts").alias("_day"), excess.cast("decimal(13,4)").alias("_excess")))
    day = Window.partitionBy(*sensor, "_day").orderBy("reading_ts", "reading_id")
    out = F.col("_excess").isNotNull()
    # Readings of one run have equally many readings within the band before them.
    runs = (rows.withColumns({"_out": out, "_before": F.count_if(~out).over(day), "_next": F.lead("reading_ts").over(day),
                              "_place": F.row_number().over(day)})
            .where("_out OR _place = 1").groupBy(*sensor, "_day", "_before", "_out")
            .agg(F.min(F.struct("reading_ts", "reading_id")).alias("_first"), F.max(F.struct("reading_ts", "reading_id", "_next")).alias("_last"),
                 F.min("_place").alias("_place"), F.count(F.lit(1)).alias("readings"), F.max("_excess").alias("worst_excess"))
            .withColumns({"_end": F.col("_last._next"), "_opens": F.col("_place") == 1}))

    def episodes(found: DataFrame) -> DataFrame:
        return found.select(
            F.col("_first.reading_id").alias("first_reading_id"), *sensor, F.col("_first.reading_ts").alias("started_at"),
            F.col("_last.reading_ts").alias("last_out_at"), "readings", "worst_excess", F.col("_end").alias("ended_at"),
            X.hours_between("_first.reading_ts", F.coalesce("_end", "_last.reading_ts")).alias("hours_out"))

    within_day = F.col("_out") & ~F.col("_opens") & F.col("_end").isNotNull()
    line = Window.partitionBy(*sensor).orderBy("_first")
    goes_on = F.col("_out") & F.col("_opens") & F.coalesce(F.lag(F.col("_out") & F.col("_end").isNull()).over(line), F.lit(False))
    edges = (runs.where(~within_day).withColumn("_new", (~goes_on).cast("int"))
             .withColumns({"_episode": F.sum("_new").over(line), "_stops": F.lead("_new").over(line) == 1,
                           "_following": F.lead("_first.reading_ts").over(line)})
             .where("_out").withColumn("_end", F.coalesce("_end", F.when(F.col("_stops"), F.col("_following")))))
    joined = edges.groupBy(*sensor, "_episode").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("readings").alias("readings"),
        F.max("worst_excess").alias("worst_excess"), F.max("_end").alias("_end"))
    return episodes(runs.where(within_day)).unionByName(episodes(joined))


def fleet_health_history(equipment: DataFrame, readings_long: DataFrame, limits: DataFrame) -> DataFrame:
    """Fleet health as it stood at the end of each day with readings of registered assets.

    A sensor keeps its level until its next reading, so an asset's score changes only on days with readings.
    These changes are added up per day and then over the days; no row is made for an asset's quiet days.
    """
    newest = F.max(F.struct("reading_ts", "reading_id", "value"))
    latest = (usable_readings(readings_long).groupBy("equipment_id", "sensor_type", F.to_date("reading_ts").alias("day"))
              .agg(newest.alias("_newest")).join(F.broadcast(sensor_bands(limits)), "sensor_type", "left")
              .withColumn("_level", alarm_level(F.col("_newest.value"), F.col("alarm_low"), F.col("alarm_high"))))
    known = registry(equipment).select("equipment_id")
    days = latest.join(known, "equipment_id").groupBy("equipment_id", "day").agg(
        *[F.max(F.when(F.col("sensor_type") == s, F.col("_level"))).alias(s) for s in SENSOR_TYPES])
    asset = Window.partitionBy("equipment_id").orderBy("day")
    held = days.select("equipment_id", "day", *[F.last(s, ignorenulls=True).over(asset).alias(s) for s in SENSOR_TYPES])
    count = lambda level: sum(F.when(F.col(s) == level, 1).otherwise(0) for s in SENSOR_TYPES)
    state = held.select("equipment_id", "day", F.lit(1).alias("assets"), count("CRITICAL").alias("critical_sensors"),
                        count("WARNING").alias("warning_sensors"))
    state = state.withColumn("score", F.greatest(F.lit(0), 100 - 20 * F.col("critical_sensors") - 10 * F.col("warning_sensors")))
    figures = ["assets", "score", "critical_sensors", "warning_sensors"]
    changes = state.select("day", *[(F.col(c) - F.coalesce(F.lag(c).over(asset), F.lit(0))).alias(c) for c in figures])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    return changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in figures]).select(
        "day", *[F.sum(c).over(so_far).alias(c) for c in figures]).select(
        "day", "assets", (F.col("score") / F.col("assets")).alias("avg_health_score"), "critical_sensors", "warning_sensors")

"""Asset health, per-sensor state, fleet health scores and limit-breach alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleethealth.functions import expressions as X
from fleethealth.operators.keys import latest_per_key, top_n_per_key
from fleethealth.schemas import SENSOR_TYPES
from fleethealth.sources.tables import registry

LEVELS = ("CRITICAL", "WARNING", "OK")


def equipment_health(equipment: DataFrame, readings: DataFrame,
                     critical_first: bool = False) -> DataFrame:
    """Current health of each registered asset from its newest reading.

    The newest reading has the greatest timestamp, ties to the greatest
    reading_id. Readings with a NULL or unregistered asset id are ignored and
    assets without readings give no row. Status and percent headroom come from
    the asset's own vibration and temperature thresholds.
    """
    latest = latest_per_key(
        readings.filter(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull()),
        ["equipment_id"], ["timestamp", "reading_id"],
        ["vibration_mm_s", "temperature_c", "pressure_bar"])
    reg = registry(equipment).select(
        "equipment_id", "equipment_name", "equipment_type", "criticality", "location",
        "vibration_threshold", "temperature_threshold", "pressure_threshold")
    j = reg.join(latest, "equipment_id")
    return j.select(
        "equipment_id", "equipment_name", "equipment_type", "criticality", "location",
        F.col("vibration_mm_s").alias("current_vibration"), "vibration_threshold",
        F.col("temperature_c").alias("current_temperature"), "temperature_threshold",
        F.col("pressure_bar").alias("current_pressure"), "pressure_threshold",
        X.health_status("vibration_mm_s", "vibration_threshold", "temperature_c",
                        "temperature_threshold", critical_first).alias("health_status"),
        X.health_score_pct("vibration_mm_s", "vibration_threshold", "temperature_c",
                           "temperature_threshold").alias("health_score_pct"))


# Watch list entries: (equipment_id, alert_type, current_value, trend, hours_to_breach).
DEFAULT_WATCHLIST = (
    ("CRANE-0000007", "VIBRATION", "5.6", "INCREASING", 26),
    ("REEF-0000012", "TEMPERATURE", "-15.8", "INCREASING", 57),
)

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("current_value", T.DecimalType(4, 1)),
    T.StructField("trend", T.StringType()),
    T.StructField("hours_to_breach", T.IntegerType()),
])


def watchlist_frame(spark: SparkSession, entries=DEFAULT_WATCHLIST) -> DataFrame:
    """A watch list of known sensor concerns as a DataFrame."""
    from decimal import Decimal
    rows = [(e, a, Decimal(v), t, h) for e, a, v, t, h in entries]
    return spark.createDataFrame(rows, WATCHLIST_SCHEMA)


def watchlist_alerts(equipment: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One alert row per watch-list entry whose asset is registered.

    The threshold is the asset's vibration threshold for VIBRATION alerts, its
    temperature threshold for TEMPERATURE alerts, otherwise NULL. The watch list
    is a short hand-kept table, so it is broadcast to the registry.
    """
    reg = registry(equipment)
    j = reg.join(F.broadcast(watchlist), "equipment_id")
    return j.select(
        "equipment_id", "equipment_name", "equipment_type", "criticality", "alert_type",
        "current_value",
        F.when(F.col("alert_type") == "VIBRATION", F.col("vibration_threshold"))
         .when(F.col("alert_type") == "TEMPERATURE", F.col("temperature_threshold"))
         .cast("decimal(5,2)").alias("threshold_value"),
        "trend", "hours_to_breach")


def sensor_bands(limits: DataFrame) -> DataFrame:
    """Alarm band per sensor type: (sensor_type, alarm_low, alarm_high, description).

    The limits table names pressure ``oil_pressure_bar``; it serves
    ``pressure_bar`` unless a row of that exact name exists. The result has at
    most one row per known sensor type (five rows), so it is safe to broadcast.
    """
    name = F.col("property_name")
    cand = limits.select(
        F.when(name == "oil_pressure_bar", F.lit("pressure_bar")).otherwise(name)
         .alias("sensor_type"),
        F.when(name == "oil_pressure_bar", F.lit(1)).otherwise(F.lit(0)).alias("_pref"),
        "alarm_low", "alarm_high", "description")
    cand = cand.filter(F.col("sensor_type").isin(*SENSOR_TYPES))
    best = cand.groupBy("sensor_type").agg(
        F.min(F.struct("_pref", "alarm_low", "alarm_high", "description")).alias("b"))
    return best.select("sensor_type", "b.alarm_low", "b.alarm_high", "b.description")


def usable_readings(readings_long: DataFrame) -> DataFrame:
    """Readings of known sensors that have an asset and a value."""
    return readings_long.filter(
        F.col("equipment_id").isNotNull() & F.col("value").isNotNull()
        & F.col("sensor_type").isin(*SENSOR_TYPES))


def alarm_level(value: Column, low: Column, high: Column) -> Column:
    """CRITICAL outside the band, WARNING within 10 % of a limit, else OK."""
    tenth = F.lit(0.1).cast("decimal(2,1)")
    return (F.when((value > high) | (value < low), "CRITICAL")
            .when((value > high - tenth * F.abs(high)) | (value < low + tenth * F.abs(low)), "WARNING")
            .otherwise("OK"))


def sensor_state(readings_long: DataFrame, limits: DataFrame, last_n: int = 6) -> DataFrame:
    """Latest value, recent slope, trend and alarm level per asset and sensor.

    Uses each (asset, sensor)'s newest ``last_n`` readings (ties to the greater
    reading_id; exact copies count once). The slope is a least-squares fit of
    value on hours relative to the newest reading; NULL with fewer than two
    distinct times. Trend is INCREASING / DECREASING when the slope exceeds
    0.0002 x band width, else STABLE. Level is CRITICAL outside the band,
    WARNING within 10 % of a limit, else OK.
    """
    rl = usable_readings(readings_long)
    keys = ["equipment_id", "sensor_type"]
    recent = top_n_per_key(rl, keys, [F.desc("reading_ts"), F.desc("reading_id")], last_n)
    # Copies share a rank; count each reading once (same partitioning, no new shuffle).
    recent = recent.dropDuplicates([*keys, "reading_id"])
    newest_ts = F.max("reading_ts").over(Window.partitionBy(*keys))
    recent = recent.withColumn("_x", X.hours_between(newest_ts, F.col("reading_ts")))
    agg = recent.groupBy(*keys).agg(
        F.max(F.struct("reading_ts", "reading_id", "value")).alias("_newest"),
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.regr_slope(F.col("value").cast("double"), F.col("_x")).alias("slope_per_hour"))
    bands = sensor_bands(limits)
    s = agg.join(F.broadcast(bands), "sensor_type", "left")
    cur = F.col("_newest.value")
    hi, lo = F.col("alarm_high"), F.col("alarm_low")
    tol = F.lit(0.0002) * (hi - lo).cast("double")
    trend = (F.when(F.col("slope_per_hour") > tol, "INCREASING")
             .when(F.col("slope_per_hour") < -tol, "DECREASING").otherwise("STABLE"))
    level = alarm_level(cur, lo, hi)
    return s.select(
        "equipment_id", "sensor_type", cur.cast("double").alias("current_value"),
        F.col("_newest.reading_ts").alias("reading_ts"), "n_points", "slope_per_hour",
        trend.alias("trend"), level.alias("level"),
        lo.cast("double").alias("alarm_low"), hi.cast("double").alias("alarm_high"))


def fleet_health(equipment: DataFrame, state: DataFrame) -> DataFrame:
    """Per registered asset with sensor state: critical/warning counts and a 0-100 score.

    ``health_score = max(0, 100 - 20 x critical - 10 x warning)``. Name, type,
    location, status and criticality are the registry's; status is never
    derived from readings.
    """
    counts = state.groupBy("equipment_id").agg(
        F.count_if(F.col("level") == "CRITICAL").cast("int").alias("critical_sensors"),
        F.count_if(F.col("level") == "WARNING").cast("int").alias("warning_sensors"))
    reg = registry(equipment)
    j = reg.join(counts, "equipment_id")
    score = F.greatest(F.lit(0), F.lit(100) - F.lit(20) * F.col("critical_sensors")
                       - F.lit(10) * F.col("warning_sensors")).cast("int")
    return j.select(
        "equipment_id", "equipment_name", "equipment_type", "location", "status",
        "criticality", score.alias("health_score"), "critical_sensors", "warning_sensors",
        F.col("last_service_date").alias("last_maintenance"))


def breach_alerts(equipment: DataFrame, state: DataFrame) -> DataFrame:
    """Sensors at or near a limit, with hours to breach and percent of the upper limit.

    ``margin = min(high - value, value - low)``. Hours are ``margin / |slope|``
    when already breached (negative) or when the trend heads for the nearer
    limit; NULL for a zero or unknown slope or a trend heading away.
    """
    reg = registry(equipment).select("equipment_id", "equipment_name", "equipment_type")
    a = state.filter(F.col("level") != "OK").join(reg, "equipment_id")
    cur = F.col("current_value").cast("decimal(12,4)")
    hi = F.col("alarm_high").cast("decimal(8,2)")
    lo = F.col("alarm_low").cast("decimal(8,2)")
    up_m, low_m = (hi - cur), (cur - lo)
    margin = F.least(up_m, low_m).cast("double")
    slope = F.col("slope_per_hour")
    trend = F.col("trend")
    towards = (((trend == "INCREASING") & (up_m <= low_m))
               | ((trend == "DECREASING") & (low_m < up_m)))
    hours = (F.when(slope.isNull() | (slope == 0), F.lit(None).cast("double"))
             .when((margin < 0) | towards, margin / F.abs(slope)))
    pct = X.to_double_rounded(X.safe_ratio(F.lit(100) * cur, hi), 1)
    return a.select(
        "equipment_id", "equipment_name", "equipment_type", "sensor_type", "current_value",
        F.col("alarm_high").alias("threshold_high"), F.col("alarm_low").alias("threshold_low"),
        trend.alias("trend_direction"), hours.alias("hours_to_breach_estimate"),
        pct.alias("pct_to_threshold"))


def critical_equipment(fleet: DataFrame, below: int = 20) -> DataFrame:
    """Assets scoring under ``below`` whose status is exactly CRITICAL or OFFLINE."""
    return fleet.filter((F.col("health_score") < below)
                        & F.col("status").isin("CRITICAL", "OFFLINE")).select(
        "equipment_id", "equipment_name", "status", "health_score")


DEFAULT_ALERT_SUBJECT = "CRITICAL: Equipment Health Alert"


def critical_alert(critical: DataFrame, subject: str = DEFAULT_ALERT_SUBJECT) -> DataFrame:
    """One notification payload naming every critical asset, or no row at all.

    Items read ``NAME (health N, STATUS)``, ordered by score then id, joined
    with ', '. Assets without a name give no item but count in ``n_assets``.
    The payload is a single message by design; partial lists are merged per
    task before the final concatenation.
    """
    item = F.concat(F.col("equipment_name"), F.lit(" (health "),
                    F.col("health_score").cast("int").cast("string"), F.lit(", "),
                    F.col("status"), F.lit(")"))
    keyed = F.when(item.isNotNull(), F.struct(F.col("health_score").alias("s"),
                                              F.col("equipment_id").alias("k"),
                                              item.alias("t")))
    agg = critical.agg(F.count(F.lit(1)).alias("n_assets"),
                       F.sort_array(F.collect_list(keyed)).alias("_items"))
    return agg.filter(F.col("n_assets") > 0).select(
        F.lit(subject).alias("subject"),
        F.array_join(F.transform("_items", lambda x: x["t"]), ", ").alias("message"),
        "n_assets")

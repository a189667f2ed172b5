"""Remaining-useful-life features, training labels and rule-based predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.functions import expressions as X
from fleethealth.sources.tables import registry

# Long-form sensor type -> feature column name, in model order.
PIVOT_COLUMNS = (("vibration_mm_s", "vibration"), ("temperature_c", "temperature"),
                 ("pressure_bar", "pressure"), ("current_a", "current_a"), ("rpm", "rpm"))

# The eleven model features, in the model's order.
FEATURES = ("vibration", "temperature", "pressure", "current_a", "rpm", "equipment_age_days",
            "days_since_maintenance", "failure_count", "avg_downtime", "avg_failure_cost",
            "days_since_last_failure")


def sensor_pivot(readings_long: DataFrame, how: str = "max") -> DataFrame:
    """Five sensors as columns per asset, plus the time of the asset's last reading.

    ``how='max'`` keeps each sensor's all-time maximum (what the remaining-life
    model reads); ``how='latest'`` keeps the newest non-NULL value (ties to
    the greater reading_id). One partial aggregation per asset, skew-safe.
    """
    rl = readings_long.filter(F.col("equipment_id").isNotNull())
    st = F.col("sensor_type")
    aggs = []
    for sensor, name in PIVOT_COLUMNS:
        if how == "max":
            aggs.append(F.max(F.when(st == sensor, F.col("value"))).alias(name))
        elif how == "latest":
            pick = F.when((st == sensor) & F.col("value").isNotNull(),
                          F.struct("reading_ts", "reading_id", "value"))
            aggs.append(F.max(pick)["value"].alias(name))
        else:
            raise ValueError(f"unknown pivot {how!r}")
    aggs.append(F.max("reading_ts").alias("last_reading_ts"))
    return rl.groupBy("equipment_id").agg(*aggs)


def failure_stats(failures: DataFrame, as_of) -> DataFrame:
    """Per asset: failure count, mean downtime, mean cost impact, last failure, days since.

    Copies of a failure (same failure_id) count once: a first aggregation on
    (asset, failure) removes them, a second summarises per asset. Both are
    partial aggregations, so a hot asset does not land whole in one task.
    """
    f = failures.filter(F.col("equipment_id").isNotNull())
    once = f.groupBy("equipment_id", "failure_id").agg(
        F.max("downtime_hours").alias("downtime_hours"),
        F.max("total_impact").alias("total_impact"),
        F.max("failure_date").alias("failure_date"))
    s = once.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("failure_count"),
        F.avg(F.col("downtime_hours").cast("double")).alias("avg_downtime"),
        F.avg(F.col("total_impact")).cast("double").alias("avg_failure_cost"),
        F.max("failure_date").alias("last_failure_date"))
    return s.withColumn("days_since_last_failure",
                        X.days_between("last_failure_date", X.as_of_literal(as_of)).cast("int"))


def rul_features(equipment: DataFrame, readings_long: DataFrame, failures: DataFrame,
                 as_of) -> DataFrame:
    """The eleven remaining-life features per registered asset with readings.

    Missing sensors and failure figures become 0 and days since the last
    failure 365; the two age columns stay NULL when their date is unknown.
    """
    pivot = sensor_pivot(readings_long, "max")
    reg = registry(equipment).select("equipment_id", "install_date", "last_service_date")
    stats = failure_stats(failures, as_of)
    today = X.as_of_date(as_of)
    j = pivot.join(reg, "equipment_id").join(stats, "equipment_id", "left")
    return j.select(
        "equipment_id",
        *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for _, n in PIVOT_COLUMNS],
        F.datediff(today, F.col("install_date")).cast("int").alias("equipment_age_days"),
        F.datediff(today, F.col("last_service_date")).cast("int").alias("days_since_maintenance"),
        F.coalesce("failure_count", F.lit(0)).cast("bigint").alias("failure_count"),
        F.coalesce("avg_downtime", F.lit(0.0)).alias("avg_downtime"),
        F.coalesce("avg_failure_cost", F.lit(0.0)).alias("avg_failure_cost"),
        F.coalesce("days_since_last_failure", F.lit(365)).cast("int")
         .alias("days_since_last_failure"))


def rul_training_data(features: DataFrame, fleet: DataFrame, seed: int = 42) -> DataFrame:
    """Features plus a noisy days-to-failure label clamped to 5..365.

    ``base`` is days since the last failure (200 for an asset that never
    failed) minus the status penalty from the fleet health table (0 without a
    health row); the noise is an integer in [-30, 30] fixed by id and seed.
    """
    status = fleet.select("equipment_id", "status")
    j = features.join(status, "equipment_id", "left")
    since = F.when(F.col("failure_count") > 0, F.col("days_since_last_failure"))
    label = X.rul_label(since, F.col("status"), F.col("equipment_id"), seed)
    return j.select(*features.columns, label.alias("days_to_failure"))


def rul_predictions(features: DataFrame, fleet: DataFrame, as_of) -> DataFrame:
    """Rule-based remaining life and risk band for assets with features and health."""
    h = fleet.select("equipment_id", "equipment_name", "equipment_type", "status",
                     "health_score")
    j = features.join(h, "equipment_id")
    days = X.rul_days("days_since_last_failure", "status", "health_score")
    return j.select(
        "equipment_id", "equipment_name", "equipment_type", "status", "health_score",
        "vibration", "temperature", "pressure", "current_a", "failure_count",
        days.alias("predicted_days_to_failure"), X.risk_band(days).alias("failure_risk"),
        X.as_of_literal(as_of).alias("prediction_ts"))

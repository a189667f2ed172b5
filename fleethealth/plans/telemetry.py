"""Telemetry jobs: reshaping, combining, hourly series, anomaly models, file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleethealth.operators import anomaly as A
from fleethealth.operators import readings as RD
from fleethealth.sources.landing import load_sensor_lines
from fleethealth.sources.tables import Tables


def readings_long_from_wide(spark: SparkSession, root: str) -> DataFrame:
    return RD.readings_long_from_wide(Tables(spark, root).sensor_readings)


def all_readings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RD.all_readings(t.sensor_readings, t.sensor_readings_realtime)


def hourly_series(spark: SparkSession, root: str) -> DataFrame:
    return RD.hourly_series(Tables(spark, root).sensor_readings, "vibration_mm_s")


def fit_anomaly_models(spark: SparkSession, root: str) -> DataFrame:
    return A.fit_anomaly(hourly_series(spark, root))


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    series = hourly_series(spark, root)
    return A.detect_anomalies(series, A.fit_anomaly(series))


def load_sensor_files(spark: SparkSession, root: str) -> DataFrame:
    good, _ = load_sensor_lines(Tables(spark, root).sensor_landing)
    return good


def sensor_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    _, bad = load_sensor_lines(Tables(spark, root).sensor_landing)
    return bad


def anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    from fleethealth.plans.fleet import AS_OF
    return A.anomaly_counts(detect_anomalies(spark, root), AS_OF)

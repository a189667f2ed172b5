"""Publishing jobs: write the derived tables that other systems read.

Each function runs a job from the table folder ``root`` and stores its result:
the plant hierarchy, the asset-model table (replaced whole), the notification
outbox (one payload per evaluation, appended) and the readings history
(good landed lines appended, bad ones to the quarantine).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleethealth import schemas
from fleethealth.plans import fleet, telemetry
from fleethealth.sources.sinks import write_table


def write_hierarchy(spark: SparkSession, root: str, target: str) -> str:
    """Round-robin plant hierarchy, replacing the previous table."""
    return write_table(fleet.assign_lines(spark, root), target, "overwrite",
                       schemas.PLANT_HIERARCHY)


def replace_asset_model(spark: SparkSession, root: str, target: str) -> str:
    """The asset-model table, replaced whole."""
    return write_table(fleet.asset_model_snapshot(spark, root), target, "overwrite",
                       schemas.ASSET_MODEL)


def write_alert_outbox(spark: SparkSession, root: str, outbox: str) -> str:
    """Append the critical-asset payload (if any) with its evaluation time."""
    payload = fleet.critical_alert(spark, root).select(
        F.current_timestamp().cast("timestamp_ntz").alias("evaluated_at"), "subject", "message",
        "n_assets")
    return write_table(payload, outbox, "append")


def append_readings_history(spark: SparkSession, root: str, history: str,
                            quarantine: str) -> tuple[str, str]:
    """Append good landed lines to the readings history; bad lines to the quarantine."""
    write_table(telemetry.load_sensor_files(spark, root), history, "append",
                schemas.SENSOR_READINGS)
    write_table(telemetry.sensor_file_quarantine(spark, root), quarantine, "append")
    return history, quarantine

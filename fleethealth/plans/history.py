"""Jobs over the past of the fleet: failures, repairs, costs, training rows and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.operators import hierarchy as HI
from fleethealth.operators import history as H
from fleethealth.operators import reports as R
from fleethealth.operators import timelines as TL
from fleethealth.plans import fleet, search, telemetry
from fleethealth.plans.fleet import AS_OF
from fleethealth.session import scratch_path
from fleethealth.sources import landing
from fleethealth.sources.sinks import write_table
from fleethealth.sources.tables import Tables


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as written to a new table below the checkpoint folder."""
    return spark.read.parquet(write_table(rows, scratch_path(spark, name)))


def rul_history_training(spark: SparkSession, root: str) -> DataFrame:
    """The stored training table: one row per asset and day, labelled by what happened later."""
    t = Tables(spark, root)
    return _stored(spark, H.training_history(t.equipment, t.readings_long, t.failure_history), "training-history")


def anomaly_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Do we find out before the failure, or after?"""
    return H.anomaly_lead_times(Tables(spark, root).failure_history, telemetry.detect_anomalies(spark, root))


def repair_effect(spark: SparkSession, root: str) -> DataFrame:
    """Did the repair help?"""
    t = Tables(spark, root)
    return H.repair_effect(t.work_orders, t.sensor_readings)


def asset_repair_history(spark: SparkSession, root: str) -> DataFrame:
    """What a technician should know of an asset's past."""
    t = Tables(spark, root)
    return H.repair_history(t.failure_history, t.work_orders, t.maintenance_docs)


def asset_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Which equipment needs attention now, and what is my exposure?"""
    return R.asset_exposure(fleet.fleet_health(spark, root), fleet.breach_alerts(spark, root), fleet.rul_predictions(spark, root),
                            fleet.maintenance_schedule(spark, root), fleet.failure_stats(spark, root))


def downtime_costs(spark: SparkSession, root: str) -> DataFrame:
    """What is unplanned downtime costing us?"""
    t = Tables(spark, root)
    return H.downtime_costs(t.failure_history, t.equipment)


def reliability_by_line(spark: SparkSession, root: str) -> DataFrame:
    """How reliable was each production line over the past year?"""
    t = Tables(spark, root)
    return H.reliability_by_line(t.plant_hierarchy, t.failure_history, AS_OF)


def landed_file_history(spark: SparkSession, root: str) -> DataFrame:
    """What came of each landed sensor file."""
    return landing.load_history(landing.file_summaries(Tables(spark, root).sensor_landing))


def fleet_work_order_context(spark: SparkSession, root: str) -> DataFrame:
    """Work-order context of every monitored asset, with whether the plant hierarchy places it."""
    hierarchy = Tables(spark, root).plant_hierarchy
    by_line = HI.fleet_by_line(hierarchy, fleet.fleet_health(spark, root))
    rollup = _stored(spark, HI.sensor_rollup(by_line, fleet.breach_alerts(spark, root)), "sensor-rollup")
    places = HI.hierarchy_once(hierarchy).select(F.col("equipment_id").alias("asset_id"), F.lit(True).alias("placed"))
    return (HI.work_order_context(rollup).join(places, "asset_id", "left")
            .select("asset_id", F.coalesce("placed", F.lit(False)).alias("placed"), "context"))


def fleet_asset_model(spark: SparkSession, root: str) -> DataFrame:
    """The stored asset model of a fleet without a plant hierarchy."""
    return _stored(spark, HI.fleet_asset_model(fleet.fleet_health(spark, root), AS_OF), "asset-model")


def document_search_page(spark: SparkSession, root: str) -> DataFrame:
    """Ten results per logged query, with attributes and the beginning of each document."""
    docs = Tables(spark, root).maintenance_docs.select(
        "doc_id", "title", "category", "equipment_type", "equipment_id", "author", "doc_date",
        F.substring("content", 1, 2000).alias("preview"))
    return search.hybrid_search(spark, root).join(docs, "doc_id").select("query_id", "rank", *docs.columns)


def telemetry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Which assets have gone silent?"""
    return TL.telemetry_gaps(Tables(spark, root).equipment, telemetry.all_readings(spark, root), AS_OF)


def breach_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long has each sensor been past its limit?"""
    t = Tables(spark, root)
    return TL.breach_episodes(t.readings_long, t.sensor_limits)


def fleet_health_history(spark: SparkSession, root: str) -> DataFrame:
    """Is the fleet getting better or worse?"""
    t = Tables(spark, root)
    return TL.fleet_health_history(t.equipment, t.readings_long, t.sensor_limits)


def predictive_savings(spark: SparkSession, root: str) -> DataFrame:
    """What did repairs made in time save us?"""
    t = Tables(spark, root)
    return H.predictive_savings(t.work_orders, t.failure_history, t.sensor_readings, t.equipment)


def dispatch_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the technician sent to each alert should read."""
    return search.dispatch_documents(spark, root, fleet.breach_alerts(spark, root))

"""Fleet health, alerts, schedule, remaining-life and report jobs over a table folder.

Each job takes ``(spark, root)`` where ``root`` holds the raw tables as
``<name>.parquet`` and returns a lazy DataFrame; nothing runs until the caller
acts on it. ``AS_OF`` is the evaluation time the tables were captured for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleethealth.operators import dashboards as dash
from fleethealth.operators import health as H
from fleethealth.operators import hierarchy as HI
from fleethealth.operators import reports as R
from fleethealth.operators import rul as RUL
from fleethealth.operators import schedule as SCH
from fleethealth.operators import semantic as SEM
from fleethealth.sources.tables import Tables

AS_OF = "2024-04-01 00:00:00"
SEED = 42


# ---- curated tables ---------------------------------------------------------------------

def equipment_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.equipment_health(t.equipment, t.sensor_readings)


def sensor_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.sensor_state(t.readings_long, t.sensor_limits)


def fleet_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.fleet_health(t.equipment, H.sensor_state(t.readings_long, t.sensor_limits))


def breach_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.breach_alerts(t.equipment, H.sensor_state(t.readings_long, t.sensor_limits))


def maintenance_schedule(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SCH.maintenance_schedule(t.work_orders, t.equipment, AS_OF)


def rul_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RUL.rul_features(t.equipment, t.readings_long, t.failure_history, AS_OF)


def rul_training_data(spark: SparkSession, root: str) -> DataFrame:
    return RUL.rul_training_data(rul_features(spark, root), fleet_health(spark, root), SEED)


def rul_predictions(spark: SparkSession, root: str) -> DataFrame:
    return RUL.rul_predictions(rul_features(spark, root), fleet_health(spark, root), AS_OF)


# ---- alerts -----------------------------------------------------------------------------

def watchlist_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.watchlist_alerts(t.equipment, H.watchlist_frame(spark))


def critical_equipment(spark: SparkSession, root: str) -> DataFrame:
    return H.critical_equipment(fleet_health(spark, root))


def critical_alert(spark: SparkSession, root: str) -> DataFrame:
    return H.critical_alert(critical_equipment(spark, root))


def nearest_breaches(spark: SparkSession, root: str) -> DataFrame:
    return R.nearest_breaches(breach_alerts(spark, root))


def alert_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.alert_kpis(breach_alerts(spark, root))


def alert_listing(spark: SparkSession, root: str) -> DataFrame:
    return R.alert_listing(breach_alerts(spark, root))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.overview_kpis(fleet_health(spark, root), breach_alerts(spark, root))


def fleet_headline(spark: SparkSession, root: str) -> DataFrame:
    return R.fleet_headline(fleet_health(spark, root), breach_alerts(spark, root),
                            maintenance_schedule(spark, root))


# ---- fleet reports ----------------------------------------------------------------------

def asset_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.distribution(fleet_health(spark, root), "status", "n_assets")


def worst_assets(spark: SparkSession, root: str) -> DataFrame:
    return R.worst_assets(fleet_health(spark, root))


def dispatch_candidates(spark: SparkSession, root: str) -> DataFrame:
    return R.dispatch_candidates(fleet_health(spark, root))


def health_by_type(spark: SparkSession, root: str) -> DataFrame:
    return R.health_by_type(fleet_health(spark, root))


def fleet_kpi_tiles(spark: SparkSession, root: str) -> DataFrame:
    return dash.kpi_tiles(fleet_health(spark, root), dash.FLEET_SPEC.tiles)


def fleet_status_donut(spark: SparkSession, root: str) -> DataFrame:
    return dash.donut_data(fleet_health(spark, root), dash.FLEET_SPEC.donut, "n_assets")


def fleet_score_bars(spark: SparkSession, root: str) -> DataFrame:
    return dash.bar_data(fleet_health(spark, root), dash.FLEET_SPEC.bar, "avg_health_score")


# ---- business questions -----------------------------------------------------------------

def lowest_health_equipment(spark: SparkSession, root: str) -> DataFrame:
    return SEM.lowest_health(equipment_health(spark, root))


def most_critical_equipment(spark: SparkSession, root: str) -> DataFrame:
    return SEM.most_critical(equipment_health(spark, root))


def overdue_order_count(spark: SparkSession, root: str) -> DataFrame:
    return SEM.overdue_order_count(maintenance_schedule(spark, root))


def active_alert_count(spark: SparkSession, root: str) -> DataFrame:
    return SEM.active_alert_count(breach_alerts(spark, root))


# ---- schedule reports -------------------------------------------------------------------

def most_overdue_orders(spark: SparkSession, root: str) -> DataFrame:
    return R.most_overdue(maintenance_schedule(spark, root))


def backlog_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.backlog_kpis(maintenance_schedule(spark, root))


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.distribution(maintenance_schedule(spark, root), "wo_status", "n_orders")


def priority_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.distribution(maintenance_schedule(spark, root), "priority", "n_orders")


def backlog_by_line(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.backlog_by_line(maintenance_schedule(spark, root), t.plant_hierarchy)


# ---- remaining life ---------------------------------------------------------------------

def sensor_pivot_max(spark: SparkSession, root: str) -> DataFrame:
    return RUL.sensor_pivot(Tables(spark, root).readings_long, "max")


def sensor_pivot_latest(spark: SparkSession, root: str) -> DataFrame:
    return RUL.sensor_pivot(Tables(spark, root).readings_long, "latest")


def failure_stats(spark: SparkSession, root: str) -> DataFrame:
    return RUL.failure_stats(Tables(spark, root).failure_history, AS_OF)


def rul_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.rul_kpis(rul_predictions(spark, root))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.distribution(rul_predictions(spark, root), "failure_risk", "n_assets")


def prediction_listing(spark: SparkSession, root: str) -> DataFrame:
    return R.prediction_listing(rul_predictions(spark, root))


def rul_kpi_tiles(spark: SparkSession, root: str) -> DataFrame:
    return dash.kpi_tiles(rul_predictions(spark, root), dash.RUL_SPEC.tiles)


def rul_risk_donut(spark: SparkSession, root: str) -> DataFrame:
    return dash.donut_data(rul_predictions(spark, root), dash.RUL_SPEC.donut, "n_assets")


def rul_days_bars(spark: SparkSession, root: str) -> DataFrame:
    return dash.bar_data(rul_predictions(spark, root), dash.RUL_SPEC.bar, "avg_days_to_failure")


# ---- plant hierarchy --------------------------------------------------------------------

def assign_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return HI.assign_lines(t.equipment, t.plant_hierarchy, AS_OF, SEED)


def asset_health_by_line(spark: SparkSession, root: str) -> DataFrame:
    return HI.asset_health_by_line(Tables(spark, root).plant_hierarchy, fleet_health(spark, root))


def hierarchy_counts(spark: SparkSession, root: str) -> DataFrame:
    return HI.hierarchy_counts(asset_health_by_line(spark, root))


def latest_ingested(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_ingested(Tables(spark, root).sensor_readings_realtime)


def hierarchy_kpis(spark: SparkSession, root: str) -> DataFrame:
    return HI.hierarchy_kpis(asset_health_by_line(spark, root), latest_ingested(spark, root))


def asset_listing_by_plant(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F
    by_line = asset_health_by_line(spark, root)
    out = R.listing(by_line, [F.asc("plant_name"), F.asc("production_line"),
                              F.asc_nulls_last("equipment_name"), F.asc("equipment_id")])
    return out.select("position", *by_line.columns)


def sensor_rollup(spark: SparkSession, root: str) -> DataFrame:
    return HI.sensor_rollup(asset_health_by_line(spark, root), breach_alerts(spark, root))


def asset_model_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return HI.asset_model_snapshot(asset_health_by_line(spark, root), AS_OF)


def new_assets(spark: SparkSession, root: str) -> DataFrame:
    return HI.new_assets(assign_lines(spark, root), Tables(spark, root).plant_hierarchy)


def work_order_context(spark: SparkSession, root: str) -> DataFrame:
    return HI.work_order_context(sensor_rollup(spark, root))


def line_health_rollup(spark: SparkSession, root: str) -> DataFrame:
    return HI.line_health_rollup(asset_health_by_line(spark, root))

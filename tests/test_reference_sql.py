"""Each job equals its DuckDB reference SQL on the sample tables and the odd tables."""

import os

import pytest

from fleethealth.plans import documents, search, telemetry
from fleethealth.plans import model as model_jobs
from fleethealth.plans import fleet as fleet_jobs
from fleethealth.plans import reference_sql as ref
from tests.compare import assert_same, duck_connection

CASES = [
    "equipment_health", "sensor_state", "fleet_health", "breach_alerts", "maintenance_schedule",
    "nearest_breaches", "alert_kpis", "overview_kpis", "fleet_headline", "alert_listing",
    "critical_equipment", "critical_alert", "watchlist_alerts", "asset_status_distribution",
    "worst_assets", "dispatch_candidates", "health_by_type", "fleet_kpi_tiles",
    "fleet_status_donut", "fleet_score_bars", "lowest_health_equipment", "overdue_order_count",
    "active_alert_count", "most_overdue_orders", "backlog_kpis", "order_status_distribution",
    "priority_distribution", "backlog_by_line", "sensor_pivot_max", "sensor_pivot_latest",
    "failure_stats", "rul_features", "rul_predictions", "rul_kpis", "risk_distribution",
    "prediction_listing", "rul_kpi_tiles", "rul_risk_donut", "rul_days_bars",
    "asset_health_by_line", "hierarchy_counts", "latest_ingested", "hierarchy_kpis",
    "asset_listing_by_plant", "sensor_rollup", "work_order_context",
    "readings_long_from_wide", "all_readings", "hourly_series", "fit_anomaly_models",
    "detect_anomalies", "upgrade_doc_schema", "build_search_index", "search_documents",
    "agent_document_search", "vector_search", "hybrid_search", "rul_training_data",
    "rul_train_split", "rul_rule_metrics", "assign_lines", "new_assets", "anomaly_counts",
    "line_health_rollup",
]

MODULES = (fleet_jobs, telemetry, search, documents, model_jobs)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck_connection(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference(spark, data_dir, connections, name, folder):
    df = job(name)(spark, os.path.join(data_dir, folder))
    assert_same(df, connections[folder], ref.REFERENCE_SQL[name], rel=1e-7, abs_=1e-7)

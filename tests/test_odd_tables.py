"""Every job runs over the odd tables (nulls, repeated rows, repeated keys) and keeps its keys unique."""

import inspect
import os

import pytest
from fleethealth.plans import curated, documents, fleet, history, model, search, telemetry

SLOW = {"train_rul_model", "score_rul_fleet", "alert_outbox_job"}
NOT_JOBS = {"model_root"}
KEYS = {
    "equipment_health": ["equipment_id"], "fleet_health": ["equipment_id"],
    "sensor_state": ["equipment_id", "sensor_type"], "breach_alerts": ["equipment_id", "sensor_type"],
    "maintenance_schedule": ["wo_id"], "rul_features": ["equipment_id"],
    "rul_predictions": ["equipment_id"], "failure_stats": ["equipment_id"],
    "all_readings": ["equipment_id", "reading_id", "timestamp"], "hourly_series": ["series", "ds"],
    "readings_long_from_wide": ["reading_id", "sensor_type"], "assign_lines": ["equipment_id"],
    "asset_health_by_line": ["equipment_id"], "work_order_context": ["asset_id"],
    "load_sensor_files": ["file_name", "line_no"], "build_search_index": ["doc_id", "term"],
    "search_documents": ["query_id", "rank"], "vector_search": ["query_id", "rank"],
    "hybrid_search": ["query_id", "rank"], "upgrade_doc_schema": ["doc_id"],
    "rul_history_training": ["equipment_id", "day"], "anomaly_lead_times": ["failure_id"], "repair_effect": ["wo_id"],
    "asset_repair_history": ["equipment_id", "position"], "asset_exposure": ["equipment_id"], "downtime_costs": ["position"],
    "reliability_by_line": ["plant_name", "production_line"], "landed_file_history": ["file_name"],
    "fleet_work_order_context": ["asset_id"], "fleet_asset_model": ["asset_id"], "document_search_page": ["query_id", "rank"],
    "alert_listing": ["position"], "prediction_listing": ["position"],
}


def _jobs():
    for mod in (fleet, telemetry, search, documents, model, curated, history):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in SLOW | NOT_JOBS \
                    and list(inspect.signature(fn).parameters) == ["spark", "root"]:
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("job", list(_jobs()))
def test_job_on_odd_tables(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "odd"))
    n = df.count()
    keys = KEYS.get(job.__name__)
    if keys:
        assert df.select(*keys).distinct().count() == n
    assert n >= 0

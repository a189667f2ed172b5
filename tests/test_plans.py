"""Plan shape: Python only where text or vectors need it, no single-task pass over readings,
and results that do not depend on partitioning."""

import os

import pytest

from fleethealth.operators import health as H
from fleethealth.plans import documents, fleet, search, telemetry
from fleethealth.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")

JVM_ONLY = [fleet.equipment_health, fleet.sensor_state, fleet.fleet_health, fleet.breach_alerts,
            fleet.maintenance_schedule, fleet.rul_predictions, fleet.work_order_context,
            telemetry.hourly_series, telemetry.detect_anomalies, telemetry.load_sensor_files,
            search.build_search_index, documents.generate_work_orders]

OVER_READINGS = [fleet.equipment_health, fleet.sensor_state, fleet.sensor_pivot_max,
                 telemetry.readings_long_from_wide, telemetry.all_readings,
                 telemetry.hourly_series]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    assert not any(n in plan for n in PYTHON_NODES)


@pytest.mark.parametrize("job", OVER_READINGS, ids=lambda f: f.__name__)
def test_no_single_partition_exchange_over_readings(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    assert "SinglePartition" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(fleet.sensor_state(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(equipment_id), IsNotNull(value), In(sensor_type" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    a = {tuple(r) for r in H.sensor_state(t.readings_long, t.sensor_limits).collect()}
    b = {tuple(r) for r in H.sensor_state(t.readings_long.repartition(11, "reading_id"),
                                          t.sensor_limits).collect()}
    assert a == b
    e1 = {tuple(r) for r in H.equipment_health(t.equipment, t.sensor_readings).collect()}
    e2 = {tuple(r) for r in H.equipment_health(t.equipment.repartition(5),
                                               t.sensor_readings.repartition(13)).collect()}
    assert e1 == e2


def test_hot_keys_are_combined_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    latest = _plan(fleet.equipment_health(spark, root))
    assert "partial_max(struct(timestamp" in latest
    state = fleet.sensor_state(spark, root)
    state.collect()
    final = state._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final and "Partial" in final


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    utc = {tuple(r) for r in telemetry.hourly_series(spark, root).collect()}
    sched_utc = {tuple(r) for r in fleet.maintenance_schedule(spark, root).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = {tuple(r) for r in telemetry.hourly_series(spark, root).collect()}
        sched_ny = {tuple(r) for r in fleet.maintenance_schedule(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == ny and sched_utc == sched_ny


WITH_GLOBAL_AGGREGATES = [fleet.overview_kpis, fleet.fleet_headline, fleet.hierarchy_kpis,
                          fleet.assign_lines, search.search_documents, telemetry.fit_anomaly_models]


@pytest.mark.parametrize("job", WITH_GLOBAL_AGGREGATES, ids=lambda f: f.__name__)
def test_global_aggregates_attach_without_pair_joins(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in final and "CartesianProduct" not in final


def test_anomaly_fit_needs_no_per_series_window(spark, data_dir):
    plan = _plan(telemetry.fit_anomaly_models(spark, os.path.join(data_dir, "sf0.01")))
    assert "Window" not in plan

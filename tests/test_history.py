"""Jobs over the fleet's past: equal to their reference SQL, and right at the edges of their windows."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from fleethealth import schemas
from fleethealth.operators import history as H
from fleethealth.operators import reports as R
from fleethealth.operators.keys import number_within, with_ordinal, with_running_total
from fleethealth.plans import curated, history
from fleethealth.plans.history_sql import HISTORY_SQL
from pyspark.sql import functions as F
from tests.compare import assert_same, duck_connection

NOON = dt.datetime(2024, 3, 10, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(HISTORY_SQL))
def test_job_matches_reference(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    job = curated.anomaly_stream_job if name == "realtime_anomaly_stream" else getattr(history, name)
    assert_same(job(spark, root), duck_connection(root), HISTORY_SQL[name], rel=1e-7, abs_=1e-7)


def failure(n, asset, when, hours=None, impact=None, cause=None):
    impact = None if impact is None else Decimal(impact)
    return (f"F{n}", asset, when, "WEAR", cause, hours, None, None, impact, None)


def failures(spark, *rows):
    """Made-up failures for the test."""
    return spark.createDataFrame(list(rows), schemas.FAILURE_HISTORY)


def assets(spark, *ids, kind="PUMP"):
    return spark.createDataFrame([(i, i, kind, None, dt.date(2024, 1, 1), None, "Yard", "HIGH", "WARNING", None, None, None)
                                  for i in ids], schemas.EQUIPMENT)


def test_training_features_never_see_the_future(spark):
    days = [dt.datetime(2024, 3, d, 5) for d in (9, 10, 11)]
    readings = spark.createDataFrame([(f"r{d}", "A", "rpm", Decimal(d.day), d) for d in days], schemas.READINGS_LONG)
    known = failures(spark, failure(1, "A", NOON - dt.timedelta(days=5), 4, 100), failure(1, "A", NOON - dt.timedelta(days=5), 4, 100))
    later = known.unionAll(failures(spark, failure(2, "A", NOON, 8, 300)))
    before, after = ({r.day.day: r for r in H.training_history(assets(spark, "A"), readings, f).collect()} for f in (known, later))
    assert [before[d].days_to_failure for d in (9, 10, 11)] == [None] * 3
    assert [after[d].days_to_failure for d in (9, 10, 11)] == [1, 0, None]
    for d in (9, 10):  # a failure on the day itself is not a past one
        assert before[d][:-1] == after[d][:-1] and after[d].failure_count == 1
    assert (after[11].failure_count, after[11].avg_downtime, after[11].avg_failure_cost, after[11].days_since_last_failure) == (2, 6, 200, 1)


def test_lead_time_counts_both_edges_of_the_week(spark):
    hour, week = dt.timedelta(hours=1), dt.timedelta(days=7)
    times = {"early": NOON - week - hour, "first": NOON - week, "last": NOON - hour, "running": NOON}
    scored = spark.createDataFrame([("A", t, 9.0, 1.0, 0.0, 2.0, True) for t in times.values()],
                                   "series string, ds timestamp_ntz, y double, forecast double, lower_bound double, upper_bound double, is_anomaly boolean")
    found = H.anomaly_lead_times(failures(spark, failure(1, "A", NOON), failure(2, "B", NOON), failure(3, None, NOON)), scored)
    rows = found.collect()
    assert [(r.failure_id, r.scored_hours, r.anomalous_hours, r.first_anomaly_ds, r.lead_hours) for r in rows] == \
        [("F1", 2, 2, times["first"], 168.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_numbering_and_running_totals_cross_tasks(spark):
    rows = spark.range(900).select(F.when(F.col("id") < 600, "hot").otherwise("cold").alias("k"), "id", F.floor(F.col("id") / 7).alias("chunk"))
    got = number_within(rows, ["k"], F.col("chunk"), [F.desc("id")]).collect()
    assert {r.id: r.position for r in got} == {i: (600 if i < 600 else 900) - i for i in range(900)}
    summed = with_running_total(with_ordinal(rows, [F.asc("id")], "position", 1), "id", "total", rows=40)
    assert {r.id: r.total for r in summed.collect()} == {i: i * (i + 1) // 2 for i in range(900)}


def test_alerts_and_orders_of_an_asset_dont_multiply(spark):
    fleet = spark.createDataFrame([("A", "a", "CRITICAL", "HIGH", 10), ("B", None, None, None, 90)],
                                  "equipment_id string, equipment_name string, status string, criticality string, health_score int")
    alerts = spark.createDataFrame([("A", -1.0), ("A", 0.0), ("A", None)], "equipment_id string, hours_to_breach_estimate double")
    orders = spark.createDataFrame([("A", n, Decimal(10)) for n in (-1, 0, 1, 2)], "equipment_id string, days_overdue bigint, cost_usd decimal(10,2)")
    none = spark.createDataFrame([], "equipment_id string, predicted_days_to_failure int, failure_risk string, avg_failure_cost double")
    a, b = R.asset_exposure(fleet, alerts, none, orders, none).orderBy("equipment_id").collect()
    assert (a.breached_sensors, a.next_breach_hours, a.active_orders, a.overdue_orders, a.backlog_cost) == (1, 0.0, 4, 2, 40)
    assert (b.breached_sensors, b.next_breach_hours, b.active_orders, b.backlog_cost, b.health_score) == (0, None, 0, 0, 90)


def test_costs_add_up_and_can_be_unknown(spark):
    some = failures(spark, failure(1, "A", NOON, 1, 30, "x"), failure(2, "Z", NOON, None, 70, "x"), failure(3, None, NOON, 2, None, None))
    rows = H.downtime_costs(some, assets(spark, "A")).orderBy("position").collect()
    assert [(r.equipment_type, r.root_cause, r.failures, r.pct_of_total, r.cumulative_pct) for r in rows] == \
        [(None, "x", 1, 70.0, 70.0), ("PUMP", "x", 1, 30.0, 100.0), (None, None, 1, 0.0, 100.0)]
    free = H.downtime_costs(failures(spark, failure(1, "A", NOON)), assets(spark, "A")).first()
    assert (free.total_impact, free.pct_of_total, free.cumulative_pct) == (0, None, None)


def test_line_without_failures_has_full_availability(spark):
    places = spark.createDataFrame([("P", "L1", "A", "PUMP", "a", None), ("P", "L2", "B", "PUMP", "b", None)], schemas.PLANT_HIERARCHY)
    end = dt.datetime(2024, 4, 1)
    events = failures(spark, failure(1, "A", end - dt.timedelta(days=365), 10), failure(2, "A", end, 10), failure(3, "C", NOON, 10))
    one, two = H.reliability_by_line(places, events, end).orderBy("production_line").collect()
    assert (one.failures, one.mtbf_hours, one.mttr_hours, one.availability_pct) == (1, 8750.0, 10.0, 100 * 8750 / 8760)
    assert (two.failures, two.downtime_hours, two.mtbf_hours, two.mttr_hours, two.availability_pct) == (0, 0, None, None, 100.0)


def test_every_landed_line_is_counted(spark, data_dir):
    t = curated.Tables(spark, os.path.join(data_dir, "sf0.01"))
    rows = history.landed_file_history(spark, os.path.join(data_dir, "sf0.01"))
    total = rows.agg(F.sum(F.col("loaded_rows") + F.col("bad_lines"))).first()[0]
    data = t.sensor_landing.where((F.col("line_no") > 1) & (F.trim(F.regexp_replace("line", "\\r$", "")) != ""))
    assert total == data.count() and rows.count() == t.sensor_landing.select("file_name").distinct().count()


def test_asset_model_without_a_hierarchy(spark, data_dir):
    import json
    root = os.path.join(data_dir, "odd")
    fleet = {r.equipment_id: r for r in history.fleet.fleet_health(spark, root).collect()}
    rows = history.fleet_asset_model(spark, root).collect()
    assert len(rows) == len(fleet)
    for r in rows:
        h = fleet[r.asset_id]
        props = {"health_score": h.health_score, "critical_sensors": h.critical_sensors, "warning_sensors": h.warning_sensors,
                 "criticality": h.criticality, "last_maintenance": h.last_maintenance and h.last_maintenance.isoformat()}
        assert json.loads(r.properties) == {k: v for k, v in props.items() if v is not None} and r.parent_asset == h.location


def test_repairs_of_a_busy_asset_share_readings_without_copies(spark):
    noon = dt.datetime(2024, 1, 10, 12)
    readings = spark.createDataFrame([(f"R{n}", "A", noon + dt.timedelta(hours=n), Decimal(4 if n < 0 else 2)) for n in range(-168, 169)],
                                     "reading_id string, equipment_id string, timestamp timestamp_ntz, vibration_mm_s decimal(6,3)")
    orders = spark.createDataFrame([(f"W{n}", "A", "REPAIR", noon) for n in range(50)],
                                   "wo_id string, equipment_id string, wo_type string, completed_date timestamp_ntz")
    effect = H.repair_effect(orders, readings)
    found = effect.collect()
    assert len(found) == 50
    # The reading a week before counts, the one a week after doesn't.
    assert {tuple(r)[4:] for r in found} == {(168, 168, 4.0, 2.0, 50.0)}
    # No join pairs orders with readings: the only one adds up the hours of an asset.
    joins = [line for line in effect._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 1 and "_hour" in joins[0]

"""Time lines of sensors: runs across days, gaps, fleet health day by day and back-tests."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from fleethealth import schemas
from fleethealth.operators import health, timelines
from fleethealth.operators import model as M
from fleethealth.plans import history, model
from fleethealth.sources.tables import Tables
from tests.test_history import assets

START = dt.datetime(2024, 3, 1, 22)


def vibration(spark, *values, asset="A"):
    """Made-up readings, one an hour from 22:00 on."""
    rows = [(f"{asset}{i:02}", asset, "vibration_mm_s", Decimal(v), START + dt.timedelta(hours=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.READINGS_LONG)


def limits(spark):
    return spark.createDataFrame([("vibration_mm_s", "mm/s", "DOUBLE", Decimal(1), Decimal(6), "Vibration")], schemas.SENSOR_LIMITS)


def test_episodes_run_across_midnight_and_end_with_the_next_reading(spark):
    found = {}
    for name, values in {"across": [3, 7, 9, 3], "ends_at_midnight": [3, 7, 3, 3], "begins_at_midnight": [3, 3, 0, 3],
                         "still_out": [7, 7, 8], "twice": [7, 3, 7, 3, 8], "three_days": [7] * 30 + [3]}.items():
        rows = timelines.breach_episodes(vibration(spark, *values), limits(spark)).orderBy("started_at").collect()
        found[name] = [(r.first_reading_id, r.readings, float(r.worst_excess), r.hours_out, r.ended_at is None) for r in rows]
    assert found == {
        "across": [("A01", 2, 3.0, 2.0, False)], "ends_at_midnight": [("A01", 1, 1.0, 1.0, False)],
        "begins_at_midnight": [("A02", 1, 1.0, 1.0, False)], "still_out": [("A00", 3, 2.0, 2.0, True)],
        "twice": [("A00", 1, 1.0, 1.0, False), ("A02", 1, 1.0, 1.0, False), ("A04", 1, 2.0, 0.0, True)],
        "three_days": [("A00", 30, 1.0, 30.0, False)]}


def test_sensors_still_out_are_the_critical_ones(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    still = history.breach_episodes(spark, root).where("ended_at IS NULL").select("equipment_id", "sensor_type").collect()
    critical = health.sensor_state(t.readings_long, t.sensor_limits).where("level = 'CRITICAL'").select("equipment_id", "sensor_type").collect()
    assert len(still) > 0 and sorted(still) == sorted(critical)


def test_gaps_count_silent_and_single_reading_assets(spark):
    hours = {"A": [0, 1, 5, 9], "B": [3], "C": [2, 2]}
    rows = [(a, START + dt.timedelta(hours=h)) for a, hs in hours.items() for h in hs]
    readings = spark.createDataFrame(rows, "equipment_id string, timestamp timestamp_ntz")
    got = {r.equipment_id: r for r in timelines.telemetry_gaps(assets(spark, "A", "B", "C", "D"), readings, START).collect()}
    assert (got["A"].longest_gap_hours, got["A"].gap_started_at, got["A"].silent_hours) == (4.0, START + dt.timedelta(hours=1), -9.0)
    assert [(got[a].readings, got[a].longest_gap_hours) for a in "BCD"] == [(1, None), (2, 0.0), (0, None)]


def test_a_day_of_fleet_health_ignores_what_comes_later(spark):
    early, all_ = vibration(spark, 3, 7), vibration(spark, 3, 7, 3, 3)
    both = all_.unionAll(vibration(spark, 3, 3, 3, asset="B").where(F.col("reading_ts") > START + dt.timedelta(hours=1)))
    rows = timelines.fleet_health_history(assets(spark, "A", "B"), both, limits(spark)).orderBy("day").collect()
    assert rows[0] == timelines.fleet_health_history(assets(spark, "A", "B"), early, limits(spark)).first()
    assert [(r.assets, r.avg_health_score, r.critical_sensors) for r in rows] == [(1, 80.0, 1), (2, 100.0, 0)]


def test_backtest_trains_only_on_what_had_happened_by_the_cutoff(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = history.rul_history_training(spark, root)
    train, test = M.backtest_rows(rows, "2024-03-01")
    assert train.where("date_add(day, days_to_failure) >= DATE '2024-03-01'").count() == 0
    assert test.where("day < DATE '2024-03-01'").count() == 0
    one, again = (model.rul_backtest(spark, root, max_iter=3) for _ in range(2))
    assert sorted(one.collect()) == sorted(again.collect()) and one.count() == (test.count() if train.count() else 0)
    assert model.rul_backtest(spark, root, cutoff="1990-01-01").count() == 0

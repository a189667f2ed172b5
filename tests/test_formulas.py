"""Hand-computed cases for the health, alert, schedule and remaining-life rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleethealth.functions import expressions as X
from fleethealth.operators import health as H
from fleethealth.operators import reports as R
from fleethealth.operators import rul as RUL
from fleethealth.operators import schedule as SCH
from fleethealth.schemas import EQUIPMENT, READINGS_LONG, SENSOR_LIMITS, SENSOR_READINGS, WORK_ORDERS

D = Decimal
T0 = dt.datetime(2024, 3, 1, 0, 0)


def equipment_rows(*rows):
    """Registry rows: (id, status, vib threshold, temp threshold), other fields filled in."""
    return [(i, f"Asset {i}", "PUMP", "maker", dt.date(2020, 1, 1), dt.date(2024, 1, 1), "Yard",
             "HIGH", status, vt, tt, D("12.00")) for i, status, vt, tt in rows]


def limits(spark):
    rows = [("vibration_mm_s", "mm/s", "DOUBLE", D("0"), D("6")),
            ("temperature_c", "C", "DOUBLE", D("-20"), D("85")),
            ("oil_pressure_bar", "bar", "DOUBLE", D("2"), D("12")),
            ("current_a", "A", "DOUBLE", D("0"), D("50")),
            ("operational_hours", "h", "INTEGER", D("0"), D("50000")),
            ("rpm", "rpm", "DOUBLE", D("0"), D("3600"))]
    return spark.createDataFrame([(*r, "band") for r in rows], SENSOR_LIMITS)


@pytest.mark.parametrize("vib,temp,status,score,crit_first", [
    ("3.000", "34.00", "HEALTHY", 50.0, "HEALTHY"),
    ("5.400", "34.00", "HEALTHY", 10.0, "HEALTHY"),
    ("7.200", "34.00", "WARNING", -20.0, "CRITICAL"),
])
def test_health_status_and_score(spark, vib, temp, status, score, crit_first):
    df = spark.createDataFrame([(D(vib), D("6.00"), D(temp), D("85.00"))],
                               "v decimal(6,3), vt decimal(5,2), t decimal(6,2), tt decimal(5,2)")
    r = df.select(X.health_status("v", "vt", "t", "tt").alias("s"),
                  X.health_status("v", "vt", "t", "tt", critical_first=True).alias("c"),
                  X.health_score_pct("v", "vt", "t", "tt").alias("p")).first()
    assert (r.s, r.p, r.c) == (status, score, crit_first)


def test_score_is_null_for_zero_threshold_or_missing_reading(spark):
    df = spark.createDataFrame([(D("3.000"), D("0.00"), D("34.00"), D("85.00")),
                                (None, D("6.00"), D("34.00"), D("85.00"))],
                               "v decimal(6,3), vt decimal(5,2), t decimal(6,2), tt decimal(5,2)")
    got = [r.p for r in df.select(X.health_score_pct("v", "vt", "t", "tt").alias("p")).collect()]
    assert got == [None, None]


def test_newest_reading_ties_go_to_greater_reading_id(spark):
    eq = spark.createDataFrame(equipment_rows(("A", "OPERATIONAL", D("6.00"), D("85.00"))), EQUIPMENT)
    rd = spark.createDataFrame([("r1", "A", T0, D("1.000"), D("10.00"), None, None, 1),
                                ("r2", "A", T0, D("2.000"), D("10.00"), None, None, 1),
                                ("r0", "A", T0 - dt.timedelta(hours=1), D("5.000"), None, None, None, 1),
                                ("x", "UNKNOWN", T0, D("1.000"), None, None, None, 1)], SENSOR_READINGS)
    rows = H.equipment_health(eq, rd).collect()
    assert [(r.equipment_id, r.current_vibration) for r in rows] == [("A", D("2.000"))]


def test_sensor_pivot_max_and_latest(spark):
    rl = spark.createDataFrame([("a", "E", "vibration_mm_s", D("9"), T0),
                                ("b", "E", "vibration_mm_s", D("2"), T0 + dt.timedelta(hours=1))],
                               READINGS_LONG)
    assert RUL.sensor_pivot(rl, "max").first().vibration == D("9")
    assert RUL.sensor_pivot(rl, "latest").first().vibration == D("2")


def test_days_overdue_counts_date_boundaries(spark):
    eq = spark.createDataFrame(equipment_rows(("A", "OPERATIONAL", D("6.00"), D("85.00"))), EQUIPMENT)
    wo = spark.createDataFrame([("W1", "A", "CORRECTIVE", "HIGH", T0, dt.datetime(2024, 3, 31, 23, 59),
                                 None, "OPEN", D("10.00"), "d", None),
                                ("W2", "A", "CORRECTIVE", "HIGH", T0, dt.datetime(2024, 3, 31, 23, 59),
                                 None, "open ", D("10.00"), "d", None)], WORK_ORDERS)
    rows = SCH.maintenance_schedule(wo, eq, "2024-04-01 00:01:00").collect()
    assert [(r.wo_id, r.days_overdue) for r in rows] == [("W1", 1)]


@pytest.mark.parametrize("since,status,score,days,band", [
    (100, "OFFLINE", 10, 5, "IMMINENT"),
    (29, "OPERATIONAL", 51, 31, "MONITOR"),
    (365, "OPERATIONAL", 50, 365, "HEALTHY"),
])
def test_rule_based_remaining_life(spark, since, status, score, days, band):
    df = spark.createDataFrame([(since, status, score)], "d int, s string, h int")
    r = df.select(X.rul_days("d", "s", "h").alias("x")).select(
        "x", X.risk_band("x").alias("b")).first()
    assert (r.x, r.b) == (days, band)


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(d,) for d in (7, 8, 30, 31, 90, 91)], "d int")
    got = [r.b for r in df.select(X.risk_band("d").alias("b")).collect()]
    assert got == ["IMMINENT", "SOON", "SOON", "MONITOR", "MONITOR", "HEALTHY"]


def test_label_of_never_failed_asset_is_200_plus_noise(spark):
    df = spark.createDataFrame([(f"E{i}",) for i in range(200)], "k string")
    got = [r.y for r in df.select(X.rul_label(F.lit(None).cast("int"), F.lit("OPERATIONAL"),
                                              F.col("k"), 42).alias("y")).collect()]
    assert min(got) >= 170 and max(got) <= 230 and len(set(got)) > 20
    again = [r.y for r in df.select(X.rul_label(F.lit(None).cast("int"), F.lit("OPERATIONAL"),
                                                F.col("k"), 42).alias("y")).collect()]
    assert got == again


def _state_for(spark, temps):
    rows = [(f"r{i}", "A", "temperature_c", D(str(t)), T0 + dt.timedelta(hours=i))
            for i, t in enumerate(temps)]
    return H.sensor_state(spark.createDataFrame(rows, READINGS_LONG), limits(spark))


@pytest.mark.parametrize("temps,hours", [((78, 79, 80), 5.0), ((85, 86, 87), -2.0)])
def test_hours_to_breach(spark, temps, hours):
    eq = spark.createDataFrame(equipment_rows(("A", "OPERATIONAL", D("6.00"), D("85.00"))), EQUIPMENT)
    a = H.breach_alerts(eq, _state_for(spark, temps)).first()
    assert a.trend_direction == "INCREASING"
    assert a.hours_to_breach_estimate == pytest.approx(hours)


def test_copies_count_once_in_sensor_state(spark):
    rows = [(f"r{i}", "A", "vibration_mm_s", D(str(i)), T0 + dt.timedelta(hours=i)) for i in range(8)]
    rows += rows[-3:]  # exact repeated rows
    s = H.sensor_state(spark.createDataFrame(rows, READINGS_LONG), limits(spark)).first()
    assert s.n_points == 6 and s.current_value == 7.0 and s.slope_per_hour == pytest.approx(1.0)


def test_alert_counts_differ_between_overview_and_alert_page(spark):
    hours = [-1.0, 0.0, 3.0, 6.0, None]
    alerts = spark.createDataFrame(
        [(f"A{i}", "n", "PUMP", "temperature_c", 80.0, 85.0, -20.0, "INCREASING", h, 94.1)
         for i, h in enumerate(hours)],
        "equipment_id string, equipment_name string, equipment_type string, sensor_type string, "
        "current_value double, threshold_high double, threshold_low double, "
        "trend_direction string, hours_to_breach_estimate double, pct_to_threshold double")
    fleet = spark.createDataFrame([("A0", "CRITICAL", 50)], "equipment_id string, status string, "
                                                           "health_score int")
    k = R.alert_kpis(alerts).first()
    o = R.overview_kpis(fleet, alerts).first()
    assert (k.already_breached, k.breach_within_6h) == (1, 3)
    assert (o.breached, o.within_6h) == (1, 1)


def test_no_payload_without_critical_low_health_assets(spark):
    fleet = spark.createDataFrame([("A", "a", "CRITICAL", 20), ("B", "b", "WARNING", 10)],
                                  "equipment_id string, equipment_name string, status string, "
                                  "health_score int")
    assert H.critical_alert(H.critical_equipment(fleet)).count() == 0
    fleet2 = spark.createDataFrame([("B", "b", "OFFLINE", 10), ("A", None, "CRITICAL", 0),
                                    ("C", "c", "CRITICAL", 10)],
                                   "equipment_id string, equipment_name string, status string, "
                                   "health_score int")
    p = H.critical_alert(H.critical_equipment(fleet2)).first()
    assert p.message == "b (health 10, OFFLINE), c (health 10, CRITICAL)" and p.n_assets == 3


def test_watchlist_takes_the_matching_threshold(spark):
    eq = spark.createDataFrame(equipment_rows(("CRANE-0000007", "OPERATIONAL", D("7.00"), D("85.00")),
                                              ("REEF-0000012", "OPERATIONAL", D("6.00"), D("-10.00"))),
                               EQUIPMENT)
    rows = {r.equipment_id: r for r in H.watchlist_alerts(eq, H.watchlist_frame(spark)).collect()}
    assert rows["CRANE-0000007"].threshold_value == D("7.00")
    assert rows["REEF-0000012"].threshold_value == D("-10.00")

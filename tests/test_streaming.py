"""Streams equal batch: ingest restarts, out-of-order health updates, alert outbox."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from fleethealth.operators.health import equipment_health
from fleethealth.plans import curated
from fleethealth.schemas import EQUIPMENT, SENSOR_READINGS_REALTIME
from fleethealth.streaming import alerts, anomalies, health, versions

HEADER = "READING_ID,EQUIPMENT_ID,TIMESTAMP,VIBRATION_MM_S,TEMPERATURE_C,PRESSURE_BAR,CURRENT_A,OPERATIONAL_HOURS"


def _land(folder, name, lines, when):
    path = os.path.join(folder, "realtime", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    ts = when.timestamp()
    os.utime(path, (ts, ts))


def _reading(rid, eq, ts, vib):
    return (rid, eq, ts, Decimal(vib), Decimal("20.00"), Decimal("8.00"), Decimal("10.00"), 1,
            ts + dt.timedelta(minutes=1))


def _registry(spark, vibration_threshold):
    return spark.createDataFrame(
        [(e, f"Asset {e}", "PUMP", None, None, None, "Yard", "HIGH", "OPERATIONAL",
          Decimal(vibration_threshold), Decimal("85.00"), Decimal("12.00")) for e in ("A", "B", "C")], EQUIPMENT)


def _land_readings(spark, src, name, rows):
    spark.createDataFrame(rows, SENSOR_READINGS_REALTIME).coalesce(1).write.parquet(f"{src}/{name}")


def _readings(spark, src):
    return (spark.readStream.schema(SENSOR_READINGS_REALTIME).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1").parquet(src))


def test_health_stream_equals_batch_and_ignores_late_rows(spark):
    base = tempfile.mkdtemp(prefix="health-test-")
    src, state, ckpt = (os.path.join(base, p) for p in ("src", "state", "ck"))
    t = dt.datetime(2024, 3, 1, 8, 0)
    # Made-up realtime readings for the test.
    batches = [
        [_reading("a1", "A", t, "1.000"), _reading("b1", "B", t, "2.000")],
        [_reading("a2", "A", t + dt.timedelta(hours=2), "3.000"),
         _reading("a2", "A", t + dt.timedelta(hours=2), "3.000")],          # loaded twice
        [_reading("a0", "A", t + dt.timedelta(hours=1), "9.000"),           # late, older
         _reading("b2", "B", t + dt.timedelta(hours=3), "4.000"),
         _reading("zz", None, t + dt.timedelta(hours=9), "5.000")],
    ]
    all_rows = [r for b in batches for r in b]
    # Files land out of event-time order; each trigger takes one file.
    for i, rows in enumerate(reversed(batches)):
        spark.createDataFrame(rows, SENSOR_READINGS_REALTIME).coalesce(1).write.parquet(
            f"{src}/part{i}")
    stream = (spark.readStream.schema(SENSOR_READINGS_REALTIME)
              .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1")
              .parquet(src))
    eq = _registry(spark, "6.00")
    health.health_stream(stream, lambda: eq, state, ckpt, available_now=True).awaitTermination()
    got = {tuple(r) for r in health.current_health(spark, state, eq).collect()}
    batch = spark.createDataFrame(all_rows, SENSOR_READINGS_REALTIME)
    want = {tuple(r) for r in equipment_health(eq, batch).collect()}
    assert got == want
    assert {r[0]: r[5] for r in got} == {"A": Decimal("3.000"), "B": Decimal("4.000")}
    assert {tuple(r) for r in health.written_health(spark, state).collect()} == want


def test_alert_outbox_writes_payload_while_condition_holds(spark, data_dir):
    out = curated.alert_outbox_job(spark, os.path.join(data_dir, "sf0.01"))
    rows = out.collect()
    fleet = curated.FL.fleet_health(spark, os.path.join(data_dir, "sf0.01"))
    expected = alerts.evaluate_payload(fleet).collect()
    assert len(rows) == len(expected)
    if rows:
        assert rows[0].message == expected[0].message and rows[0].n_assets == expected[0].n_assets


def test_health_stream_job_matches_batch_over_realtime(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {tuple(r) for r in curated.health_stream_job(spark, root).collect()}
    t = curated.Tables(spark, root)
    want = {tuple(r) for r in equipment_health(t.equipment, t.sensor_readings_realtime).collect()}
    assert got == want


def test_health_stream_goes_on_after_a_stop_with_the_new_registry(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="health-restart-")
    src, path, progress = (os.path.join(base, p) for p in ("src", "health", "progress"))
    monkeypatch.setattr(health, "WHOLE_EVERY", 3)
    t = dt.datetime(2024, 3, 1, 8, 0)
    current = {"registry": _registry(spark, "6.00")}

    def run():
        health.health_stream(_readings(spark, src), lambda: current["registry"], path, progress, available_now=True).awaitTermination()
        return {r.equipment_id: (r.current_vibration, r.health_status) for r in health.written_health(spark, path).collect()}

    # Made-up readings for the test, one file per trigger.
    _land_readings(spark, src, "p0", [_reading("a0", "A", t, "5.000"), _reading("b0", "B", t, "5.000")])
    assert run() == {"A": (Decimal("5.000"), "HEALTHY"), "B": (Decimal("5.000"), "HEALTHY")}
    triggers = len(os.listdir(f"{path}/readings"))
    assert run()["A"][1] == "HEALTHY" and len(os.listdir(f"{path}/readings")) == triggers  # nothing is read twice
    current["registry"] = _registry(spark, "5.10")
    for i in range(1, 5):
        _land_readings(spark, src, f"p{i}", [_reading(f"a{i}", "A", t + dt.timedelta(hours=i), "5.000")])
    # The last whole table was written since, so the new registry shows for B too.
    assert run() == {"A": (Decimal("5.000"), "WARNING"), "B": (Decimal("5.000"), "WARNING")}
    now = health.current_health(spark, path, current["registry"])
    assert {r.equipment_id: r.health_status for r in now.collect()} == {"A": "WARNING", "B": "WARNING"}
    assert health.current_state(spark, path).where("equipment_id = 'A'").first().reading_id == "a4"


def test_newest_versions_start_at_the_last_whole_folder(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch, rows in enumerate([[(1, "a"), (2, "a")], [(1, "b")], [(3, "c")], [(1, "d")]]):
        versions.write_versions(spark.createDataFrame(rows, "k int, v string"), path, batch, ["k"], whole_every=2)
    newest = versions.newest_versions(spark, path, ["k"])
    assert sorted(map(tuple, newest.collect())) == [(1, "d"), (2, "a"), (3, "c")]
    assert spark.read.parquet(path).where("batch_id = 2").count() == 3
    scan = newest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in scan and "ubquery" in scan
    versions.write_versions(spark.createDataFrame([(3, "e")], "k int, v string"), path, 2, ["k"], whole_every=2)  # repeated
    assert sorted(map(tuple, versions.newest_versions(spark, path, ["k"]).collect())) == [(1, "d"), (2, "a"), (3, "e")]


def test_anomaly_stream_corrects_hours_that_it_has_scored(spark):
    base = tempfile.mkdtemp(prefix="anomaly-test-")
    src, path, progress = (os.path.join(base, p) for p in ("src", "scores", "progress"))
    t = dt.datetime(2024, 3, 1, 8, 0)
    models = spark.createDataFrame([(e, 0.0, 1.0, 1.0, t) for e in ("A", "B")],
                                   "series string, slope double, intercept double, resid_sd double, last_ds timestamp_ntz")

    def run():
        anomalies.anomaly_stream(_readings(spark, src), models, path, progress, available_now=True).awaitTermination()
        return {(r.series, r.ds.day, r.ds.hour): (r.y, r.is_anomaly) for r in anomalies.scored_hours(spark, path).collect()}

    # Made-up readings for the test.
    loaded = lambda row, hours: row[:-1] + (t + dt.timedelta(hours=hours),)
    _land_readings(spark, src, "p0", [_reading("a0", "A", t, "1.000"), _reading("b0", "B", t, "2.000"), _reading("x", "X", t, "2.000"),
                                      _reading("n", None, t, "2.000"), loaded(_reading("a1", "A", t + dt.timedelta(hours=1), "1.500"), 5)])
    first = run()
    assert first == {("A", 1, 8): (1.0, False), ("B", 1, 8): (2.0, False), ("A", 1, 9): (1.5, False)}
    assert run() == first
    _land_readings(spark, src, "p1", [_reading("a0", "A", t, "1.000")])  # loaded twice
    _land_readings(spark, src, "p2", [_reading("b9", "B", t + dt.timedelta(days=3), "1.000")])
    late = [_reading("a2", "A", t + dt.timedelta(minutes=59), "9.000"), loaded(_reading("a1", "A", t + dt.timedelta(hours=1), "1.500"), 4)]
    late[1] = late[1][:3] + (None,) + late[1][4:]  # loaded first, but without a value
    _land_readings(spark, src, "p3", late)
    assert run() == {("A", 1, 8): (5.0, True), ("B", 1, 8): (2.0, False), ("B", 4, 8): (1.0, False)}

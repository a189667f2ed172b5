"""Rebuilding the curated tables from one snapshot, and current health from a stream."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.operators import health as H
from fleethealth.operators import rul as RUL
from fleethealth.operators import schedule as SCH
from fleethealth.plans import fleet as FL
from fleethealth.plans.telemetry import fit_anomaly_models
from fleethealth.session import scratch_path
from fleethealth.sources.sinks import write_table
from fleethealth.sources.tables import Tables, stream_table
from fleethealth.streaming import anomalies as AN
from fleethealth.streaming import health as HS

CURATED_TABLES = ("equipment_health", "sensor_state", "fleet_health", "breach_alerts",
                  "maintenance_schedule", "rul_features", "rul_predictions")


def refresh_curated(spark: SparkSession, raw_root: str, target: str, as_of) -> dict[str, str]:
    """Write health, sensor state, fleet health, alerts, schedule and remaining life.

    Every table is derived from the same raw snapshot. Sensor state is written
    first and read back, so fleet health, alerts and predictions share one
    computation of it and the later plans start from stored data.
    """
    t = Tables(spark, raw_root)
    out = {n: f"{target.rstrip('/')}/{n}" for n in CURATED_TABLES}

    def run_all(jobs: dict) -> None:
        # Independent tables are written as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            for f in [pool.submit(write_table, make(), out[name]) for name, make in jobs.items()]:
                f.result()

    run_all({
        "equipment_health": lambda: H.equipment_health(t.equipment, t.sensor_readings),
        "sensor_state": lambda: H.sensor_state(t.readings_long, t.sensor_limits),
        "maintenance_schedule": lambda: SCH.maintenance_schedule(t.work_orders, t.equipment,
                                                                 as_of),
        "rul_features": lambda: RUL.rul_features(t.equipment, t.readings_long,
                                                 t.failure_history, as_of),
    })
    state = spark.read.parquet(out["sensor_state"])
    run_all({
        "fleet_health": lambda: H.fleet_health(t.equipment, state),
        "breach_alerts": lambda: H.breach_alerts(t.equipment, state),
    })
    fleet = spark.read.parquet(out["fleet_health"])
    feats = spark.read.parquet(out["rul_features"])
    write_table(RUL.rul_predictions(feats, fleet, as_of), out["rul_predictions"])
    return out


def refresh_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count per written curated table."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_curated_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh into a fresh folder below the shared checkpoint root; report row counts."""
    paths = refresh_curated(spark, root, scratch_path(spark, "curated"), FL.AS_OF)
    return refresh_summary(spark, paths)


def health_stream_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the current-health stream over the realtime table's files, then read health.

    The run processes everything present and stops. Tables and progress lie in ``folder``, where the
    next run goes on; without one, it starts anew. Health is worked out with the registry as it is when read.
    """
    folder = folder or scratch_path(spark, "health-stream")
    registry = lambda: Tables(spark, root).equipment
    HS.health_stream(stream_table(spark, root, "sensor_readings_realtime"), registry, folder,
                     f"{folder}/progress", available_now=True).awaitTermination()
    return HS.current_health(spark, folder, registry())


def anomaly_stream_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Score the realtime table's files as a stream, by the models fitted on history, then read the scores.

    ``folder`` is as in :func:`health_stream_job`; the models are fitted anew in every run.
    """
    folder = folder or scratch_path(spark, "anomaly-stream")
    models = spark.read.parquet(write_table(fit_anomaly_models(spark, root), scratch_path(spark, "anomaly-models")))
    AN.anomaly_stream(stream_table(spark, root, "sensor_readings_realtime"), models, folder,
                      f"{folder}/progress", available_now=True).awaitTermination()
    return AN.scored_hours(spark, folder)


def alert_outbox_job(spark: SparkSession, root: str, triggers: int = 1,
                     timeout_s: float = 300.0) -> DataFrame:
    """Run the five-minute alert evaluation for ``triggers`` ticks and read the outbox.

    Fleet health is stored first; every tick reads the stored table, not the readings.
    """
    import time

    from fleethealth.streaming import alerts as AL
    outbox = scratch_path(spark, "alert-outbox")
    health = write_table(FL.fleet_health(spark, root), scratch_path(spark, "fleet-health"))
    q = AL.alert_outbox_stream(spark, lambda: spark.read.parquet(health), outbox,
                               scratch_path(spark, "alert-checkpoint"))
    deadline = time.time() + timeout_s
    try:
        while time.time() < deadline:
            done = [p for p in q.recentProgress if p.get("batchId") is not None]
            if len(done) >= triggers or q.exception() is not None:
                break
            time.sleep(0.2)
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    try:
        return AL.read_outbox(spark, outbox)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no alert has been written yet
            raise
        return spark.createDataFrame([], "evaluated_at timestamp_ntz, subject string, "
                                         "message string, n_assets bigint, batch_id int")

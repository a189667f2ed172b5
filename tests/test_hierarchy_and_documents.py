"""Line assignment, rollups, asset model, new assets and document requests."""

import json
import os

from pyspark.sql import functions as F

from fleethealth.operators import documents as D
from fleethealth.plans import fleet
from fleethealth.schemas import EQUIPMENT, PLANT_HIERARCHY


def _equipment(spark, n, types=("PUMP",)):
    rows = [(f"E{i:04d}", f"Asset {i}", types[i % len(types)], None, None, None, None, None,
             "OPERATIONAL", None, None, None) for i in range(n)]
    return spark.createDataFrame(rows, EQUIPMENT)


def _hierarchy(spark, lines=8):
    rows = [(f"Plant {i // 3}", f"Line-{i}", f"X{i}", "PUMP", f"X{i}-PUMP", None)
            for i in range(lines)]
    return spark.createDataFrame(rows, PLANT_HIERARCHY)


def test_context_without_alerts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ctx = {r.asset_id: r.context for r in fleet.work_order_context(spark, root).collect()}
    rollup = fleet.sensor_rollup(spark, root)
    quiet = [r.asset_id for r in rollup.filter("anomaly_type IS NULL").collect()]
    assert quiet
    text = ctx[quiet[0]]
    assert "Anomaly: NONE (severity NONE)" in text and "Sensor value: n/a / threshold n/a" in text
    assert len(text.split("\n")) == 9


def test_asset_model_properties_drop_nulls(spark, data_dir):
    snap = fleet.asset_model_snapshot(spark, os.path.join(data_dir, "odd")).collect()
    for r in snap:
        props = json.loads(r.properties)
        assert all(v is not None for v in props.values())
        assert {"health_score", "critical_sensors", "warning_sensors"} <= set(props)


def test_hierarchy_counts_add_up(spark, data_dir):
    rows = fleet.hierarchy_counts(spark, os.path.join(data_dir, "sf0.01")).collect()
    plants = {r.plant_name: r.n_assets for r in rows if r.level == "plant"}
    for p, n in plants.items():
        assert n == sum(r.n_assets for r in rows if r.level == "line" and r.plant_name == p)


def test_each_subject_and_topic_gets_one_request(spark):
    types = ("PUMP", "CRANE", "CONVEYOR", "COMPRESSOR", "GENERATOR", "REEFER_UNIT")
    limits = spark.createDataFrame([("rpm", 0, 9, "1/min")], "property_name string, alarm_low int, alarm_high int, unit string")
    req = D.document_requests(_equipment(spark, 120, types=types), limits).toPandas()
    assert req["doc_id"].is_unique and req["prompt"].str.contains("rpm 0 to 9 1/min").all()
    assert req["category"].value_counts().to_dict() == {
        kind.category: len(kind.topics) * (20 if kind.per_asset else 6) for kind in D.DOCUMENT_SETS}


def test_generated_documents_are_appended_to_the_table(spark, data_dir):
    from fleethealth.plans import documents as jobs
    root = os.path.join(data_dir, "sf0.001")
    before = spark.read.parquet(f"{root}/maintenance_docs.parquet").count()
    assert jobs.generate_documents(spark, root).count() == before + jobs.document_requests(spark, root).count()


def test_field_note_sample_is_stable(spark):
    eq = _equipment(spark, 50)
    a = [tuple(r) for r in D.sample_field_note_assets(eq, 20, 42).collect()]
    b = [tuple(r) for r in D.sample_field_note_assets(eq.repartition(7), 20, 42).collect()]
    assert a == b and len(a) == 20 and len({r[1] for r in a}) == 20


def test_generator_runs_on_executors(spark):
    df = spark.createDataFrame([("a", "p1"), ("b", None)], "k string, prompt string")
    out = D.generate_text(df, "prompt", lambda s: s.str.upper()).collect()
    assert {r.k: r.generated for r in out} == {"a": "P1", "b": None}


def test_work_orders_have_all_sections(spark, data_dir):
    from fleethealth.operators.documents import WORK_ORDER_SECTIONS
    from fleethealth.plans import documents as jobs
    rows = jobs.generate_work_orders(spark, os.path.join(data_dir, "sf0.01")).collect()
    need = fleet.fleet_health(spark, os.path.join(data_dir, "sf0.01")).filter(
        F.col("status").isin("CRITICAL", "WARNING", "OFFLINE")).select("equipment_id")
    placed = fleet.work_order_context(spark, os.path.join(data_dir, "sf0.01")).filter(
        "context IS NOT NULL").select(F.col("asset_id").alias("equipment_id"))
    assert len(rows) == need.join(placed, "equipment_id").count() > 0
    for r in rows:
        assert all(f"## {s}" in r.work_order for s in WORK_ORDER_SECTIONS)
        assert "Asset: " in r.prompt


def test_dashboard_spec_builds_every_visual(spark, data_dir):
    from fleethealth.operators import dashboards as dash
    fh = fleet.fleet_health(spark, os.path.join(data_dir, "sf0.01"))
    out = dash.dashboard(fh, dash.FLEET_SPEC, value_name="avg_health_score")
    assert set(out) == {"dataset", "tiles", "donut", "bar"}
    assert [r.tile for r in out["tiles"].collect()] == ["Assets", "Critical", "Warning", "Avg health"]
    assert abs(sum(r.pct for r in out["donut"].collect()) - 100.0) < 1e-9
    assert out["bar"].select("equipment_type").distinct().count() <= 20

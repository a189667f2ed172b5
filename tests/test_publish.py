"""Published tables are written where asked and read back whole."""

import os
import tempfile

from fleethealth.plans import fleet, publish, telemetry


def test_publishing_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="publish-")
    h = publish.write_hierarchy(spark, root, os.path.join(out, "hierarchy"))
    assert spark.read.parquet(h).count() == fleet.assign_lines(spark, root).count()
    m = publish.replace_asset_model(spark, root, os.path.join(out, "asset_model"))
    m = publish.replace_asset_model(spark, root, os.path.join(out, "asset_model"))
    assert spark.read.parquet(m).count() == fleet.asset_model_snapshot(spark, root).count()
    o = publish.write_alert_outbox(spark, root, os.path.join(out, "outbox"))
    o = publish.write_alert_outbox(spark, root, os.path.join(out, "outbox"))
    assert spark.read.parquet(o).count() == 2 * fleet.critical_alert(spark, root).count()
    hist, bad = publish.append_readings_history(spark, root, os.path.join(out, "history"),
                                                os.path.join(out, "quarantine"))
    assert spark.read.parquet(hist).count() == telemetry.load_sensor_files(spark, root).count()
    assert spark.read.parquet(hist).columns[:3] == ["reading_id", "equipment_id", "timestamp"]
    assert spark.read.parquet(bad).count() == telemetry.sensor_file_quarantine(spark, root).count()

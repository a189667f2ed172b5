"""Structured questions over the business model."""

import os

from pyspark.sql import functions as F

from fleethealth.operators import semantic as SEM
from fleethealth.plans import fleet


def test_metric_query_groups_filters_orders_and_limits(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    health = fleet.equipment_health(spark, root)
    out = SEM.metric_query(health, "equipment", dimensions=["equipment_type"],
                           measures=[("n", "count", "*"), ("worst", "min", "health_score")],
                           filters=[F.col("health_status") == "WARNING"],
                           order=[F.asc("worst")], limit=3).collect()
    want = (health.filter("health_status = 'WARNING'").groupBy("equipment_type")
            .agg(F.count(F.lit(1)).alias("n"), F.min("health_score_pct").alias("worst"))
            .orderBy("worst").limit(3).collect())
    assert [tuple(r) for r in out] == [tuple(r) for r in want]


def test_business_view_renames_columns(spark, data_dir):
    alerts = fleet.breach_alerts(spark, os.path.join(data_dir, "sf0.01"))
    view = SEM.business_view(alerts, "alerts")
    assert {"alert_type", "current_reading", "threshold", "hours_remaining"} <= set(view.columns)
    assert view.count() == alerts.count()

"""A business model over the curated tables, and structured metric queries on it.

Business users ask questions with friendly column names (``health_score``,
``hours_remaining``); the model maps them onto the curated tables' columns. A
metric query is a projection, filter, grouping and ordering expressed in those
names, run as an ordinary DataFrame plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.operators.reports import listing

# Business name -> column of the curated table, per business table.
BUSINESS_MODEL: dict[str, dict[str, str]] = {
    "equipment": {
        "equipment_id": "equipment_id",
        "equipment_name": "equipment_name",
        "equipment_type": "equipment_type",
        "criticality": "criticality",
        "health_status": "health_status",
        "health_score": "health_score_pct",
        "vibration": "current_vibration",
        "vibration_limit": "vibration_threshold",
        "temperature": "current_temperature",
        "temperature_limit": "temperature_threshold",
    },
    "alerts": {
        "equipment_id": "equipment_id",
        "equipment_name": "equipment_name",
        "alert_type": "sensor_type",
        "current_reading": "current_value",
        "threshold": "threshold_high",
        "trend_direction": "trend_direction",
        "hours_remaining": "hours_to_breach_estimate",
    },
    "work_orders": {
        "wo_id": "wo_id",
        "equipment_name": "equipment_name",
        "work_order_type": "wo_type",
        "priority": "priority",
        "status": "wo_status",
        "days_overdue": "days_overdue",
    },
}


def business_view(df: DataFrame, table: str,
                  model: Mapping[str, Mapping[str, str]] = BUSINESS_MODEL) -> DataFrame:
    """The curated table seen under its business names (columns it lacks are skipped)."""
    mapping = model[table]
    return df.select(*[F.col(src).alias(alias) for alias, src in mapping.items()
                       if src in df.columns])


_AGGS = {"count": F.count, "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max,
         "count_distinct": F.count_distinct}


def metric_query(df: DataFrame, table: str, dimensions: Sequence[str] = (),
                 measures: Sequence[tuple[str, str, str]] = (),
                 filters: Sequence[Column] = (), order: Sequence[Column] = (),
                 limit: int | None = None) -> DataFrame:
    """A structured question over a business table.

    ``measures`` are ``(output_name, aggregate, business_column)`` with
    aggregates count, sum, avg, min, max or count_distinct (``*`` counts rows).
    Without measures the query returns the dimensions row by row.
    """
    view = business_view(df, table)
    for f in filters:
        view = view.filter(f)
    if measures:
        aggs = [(_AGGS[a](F.lit(1)) if c == "*" else _AGGS[a](F.col(c))).alias(name)
                for name, a, c in measures]
        out = view.groupBy(*dimensions).agg(*aggs) if dimensions else view.agg(*aggs)
    else:
        out = view.select(*dimensions) if dimensions else view
    if order:
        out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    return out


def lowest_health(health: DataFrame) -> DataFrame:
    """'Which equipment has the lowest health score?': every asset tied at the minimum."""
    view = business_view(health, "equipment")
    low = metric_query(health, "equipment", measures=[("_min", "min", "health_score")])
    # The minimum is a scalar subquery, so the view is filtered without a join.
    return view.filter(F.col("health_score") == low.scalar()).select(
        "equipment_id", "equipment_name", "equipment_type", "criticality", "health_status",
        "health_score", "vibration", "temperature")


def most_critical(health: DataFrame) -> DataFrame:
    """'Which equipment is most critical?': CRITICAL-criticality assets, weakest first.

    Assets whose business criticality is CRITICAL, ranked by health score
    (unknown last) then id, with their health status and readings.
    """
    view = business_view(health, "equipment").filter(F.col("criticality") == "CRITICAL")
    return listing(view.select("equipment_id", "equipment_name", "equipment_type",
                               "criticality", "health_status", "health_score", "vibration",
                               "temperature"),
                   [F.asc_nulls_last("health_score"), F.asc("equipment_id")], "rank")


def overdue_order_count(schedule: DataFrame) -> DataFrame:
    """'How many work orders are overdue?': orders with days_overdue > 0, any status."""
    return metric_query(schedule, "work_orders", measures=[("overdue_orders", "count", "*")],
                        filters=[F.col("days_overdue") > 0])


def active_alert_count(alerts: DataFrame) -> DataFrame:
    """'How many anomaly alerts are active right now?': every alert row is active."""
    return metric_query(alerts, "alerts", measures=[("active_alerts", "count", "*")])

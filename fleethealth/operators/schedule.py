"""Maintenance schedule: active work orders with signed days overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.functions import expressions as X
from fleethealth.sources.tables import registry

ACTIVE_STATUSES = ("OPEN", "IN_PROGRESS", "OVERDUE")


def maintenance_schedule(work_orders: DataFrame, equipment: DataFrame, as_of) -> DataFrame:
    """Active orders of registered assets with name, cost and days overdue.

    Active means status exactly OPEN, IN_PROGRESS or OVERDUE. ``days_overdue``
    counts calendar-day boundaries from the scheduled date to ``as_of``
    (negative when scheduled later, NULL without a date). Copies of an order
    (same wo_id) count once; the de-duplication shuffles on the uniform order id.
    """
    wo = (work_orders.filter(F.col("status").isin(*ACTIVE_STATUSES)
                             & F.col("equipment_id").isNotNull())
          .dropDuplicates(["wo_id"]))
    reg = registry(equipment).select("equipment_id", "equipment_name")
    j = wo.join(reg, "equipment_id")
    return j.select(
        "wo_id", "equipment_id", "equipment_name", "wo_type", "priority", "scheduled_date",
        F.col("status").alias("wo_status"),
        X.days_between("scheduled_date", X.as_of_literal(as_of)).cast("bigint")
         .alias("days_overdue"),
        F.col("cost").alias("cost_usd"), "description")

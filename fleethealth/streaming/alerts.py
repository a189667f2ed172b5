"""Periodic critical-asset notification into an outbox table.

A rate source acts as the clock, so the condition is evaluated on every
trigger (default every five minutes) even when no new data arrived. Each
evaluation recomputes the payload over the whole current health table and,
while the condition holds, writes it under the trigger's batch id, which keeps
a replayed trigger from sending twice. Delivery to e-mail or SMS reads the
outbox; it is outside this job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleethealth.operators.health import critical_alert, critical_equipment


def evaluate_payload(fleet: DataFrame, below: int = 20) -> DataFrame:
    """The notification payload over a fleet health table (no row when nothing qualifies)."""
    return critical_alert(critical_equipment(fleet, below))


def alert_outbox_stream(spark: SparkSession, current_fleet: Callable[[], DataFrame],
                        outbox: str, checkpoint: str, interval: str = "5 minutes",
                        below: int = 20) -> StreamingQuery:
    """Every ``interval``, write the payload over ``current_fleet()`` to ``outbox``."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def evaluate(tick: DataFrame, batch_id: int) -> None:
        payload = evaluate_payload(current_fleet(), below).select(
            F.current_timestamp().cast("timestamp_ntz").alias("evaluated_at"),
            "subject", "message", "n_assets")
        payload.write.mode("overwrite").parquet(f"{outbox}/batch_id={batch_id}")

    return (clock.writeStream.foreachBatch(evaluate).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.parquet(outbox)

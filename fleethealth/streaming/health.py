"""Current asset health kept up to date from a stream of realtime readings.

State is one row per asset: its newest reading, as ``max(struct(timestamp,
reading_id, values))``. A late reading only wins if it is newer, a reading
loaded twice changes nothing, and the result does not depend on arrival order
or trigger sizes. The state store is bounded by the fleet size. Each trigger
writes the newest readings that changed and the health that follows from them.
``current_health`` joins the readings with the registry as it is when read, so
registry edits reach assets that sent nothing new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleethealth.operators.health import equipment_health
from fleethealth.streaming.versions import newest_versions, write_versions

STATE_VALUES = ("vibration_mm_s", "temperature_c", "pressure_bar")
ASSET = ["equipment_id"]
#: Triggers between two that store the whole fleet again, from where readers then start.
WHOLE_EVERY = 100


def newest_readings(readings: DataFrame) -> DataFrame:
    """Newest reading per asset; works on a streaming or a static DataFrame."""
    r = readings.filter(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull())
    agg = r.groupBy("equipment_id").agg(
        F.max(F.struct("timestamp", "reading_id", *STATE_VALUES)).alias("_n"))
    return agg.select("equipment_id", *[F.col(f"_n.{c}").alias(c)
                                        for c in ("timestamp", "reading_id", *STATE_VALUES)])


def health_stream(readings_stream: DataFrame, registry: Callable[[], DataFrame], path: str, checkpoint: str,
                  interval: str | None = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Keep the newest reading and the health of each asset in tables below ``path``.

    ``registry`` is called at every trigger and returns the registry as it is then. A stream that starts
    again with the same ``path`` and ``checkpoint`` goes on where it stopped, without repeating readings.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = write_versions(batch, f"{path}/readings", batch_id, ASSET, WHOLE_EVERY)
        write_versions(equipment_health(registry(), changed), f"{path}/health", batch_id, ASSET, WHOLE_EVERY)

    w = (newest_readings(readings_stream).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def current_state(spark: SparkSession, path: str) -> DataFrame:
    """The newest reading of every asset."""
    return newest_versions(spark, f"{path}/readings", ASSET)


def written_health(spark: SparkSession, path: str) -> DataFrame:
    """Health as it was written when each asset's newest reading came in."""
    return newest_versions(spark, f"{path}/health", ASSET)


def current_health(spark: SparkSession, path: str, equipment: DataFrame) -> DataFrame:
    """Health of every registered asset from the stream's newest readings."""
    return equipment_health(equipment, current_state(spark, path))

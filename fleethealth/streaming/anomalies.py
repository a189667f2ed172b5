"""Live anomaly scores: hourly vibration of streamed readings against models fitted on history.

A reading may arrive any time later, or twice, and then changes an hour that has been scored already.
Readings are therefore stored by day as they come. Each trigger takes the hours that its readings fall
into, works them out anew from all stored readings of those days, and stores their corrected scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleethealth.functions import expressions as X
from fleethealth.operators.anomaly import score_points
from fleethealth.streaming.versions import newest_versions, write_versions

HOUR = ["series", "ds"]
STORED = ("series string, reading_id string, timestamp timestamp_ntz, ingested_at timestamp_ntz, "
          "vibration_mm_s decimal(6,3), batch_id int, day date")


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean vibration per ``series`` and hour ``ds``, NULL where no reading has any.

    Rows equal in asset, reading_id and time are one reading: the one loaded first counts, ties going to
    the smallest value and NULL last. Values add up as decimals, so their order doesn't matter.
    """
    value = F.col("vibration_mm_s")
    first = F.min(F.struct("ingested_at", value.isNull().alias("unknown"), value.alias("v")))["v"]
    once = readings.groupBy("series", "reading_id", "timestamp").agg(first.alias("v"))
    return once.groupBy("series", X.hour_start("timestamp").alias("ds")).agg(
        F.try_divide(F.sum("v").cast("double"), F.count("v")).alias("y"))


def anomaly_stream(readings: DataFrame, models: DataFrame, path: str, checkpoint: str,
                   interval: str | None = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Score a stream of realtime readings by ``models`` (of ``fit_anomaly``) into tables below ``path``.

    Scores are written after each trigger; :func:`scored_hours` reads them. A stream that starts again
    with the same ``path`` and ``checkpoint`` goes on where it stopped. Readings without asset or time
    are passed over, as are assets without a model.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.where(F.col("equipment_id").isNotNull() & F.col("timestamp").isNotNull())
         .select(F.col("equipment_id").alias("series"), "reading_id", "timestamp", "ingested_at", "vibration_mm_s",
                 F.to_date("timestamp").alias("day"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{path}/readings/batch_id={batch_id}"))
        # Later triggers' rows are there already if this one is repeated.
        stored = spark.read.schema(STORED).parquet(f"{path}/readings").where(F.col("batch_id") <= batch_id)
        new = stored.where(F.col("batch_id") == batch_id)
        days = [row.day for row in new.select("day").distinct().collect()]  # calendar days, to read only their folders
        hours = new.select("series", X.hour_start("timestamp").alias("ds")).distinct()
        touched = (stored.where(F.col("day").isin(days)).withColumn("ds", X.hour_start("timestamp"))
                   .join(hours, HOUR, "left_semi").drop("ds"))
        # An hour that has lost its value is stored too, to take the place of its earlier score.
        write_versions(score_points(hourly_means(touched), models), f"{path}/scores", batch_id, HOUR)

    writer = readings.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def scored_hours(spark: SparkSession, path: str) -> DataFrame:
    """The scores as corrected by the last finished trigger, one row per series and hour."""
    return newest_versions(spark, f"{path}/scores", HOUR).where(F.col("y").isNotNull())

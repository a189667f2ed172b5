"""Tables that a stream corrects: each trigger stores only the rows that it changes.

A trigger's rows lie in a folder of its own, so that a repeated trigger replaces its own rows and
nothing else. Readers take the newest version of every key. Folders are never removed while someone may
read them; from time to time a trigger also stores all unchanged rows, and readers start from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.operators.keys import latest_per_key


def write_versions(rows: DataFrame, path: str, batch_id: int, keys: Sequence[str], whole_every: int | None = None) -> DataFrame:
    """Store ``rows`` as what trigger ``batch_id`` changed, and return what is stored for it.

    Every ``whole_every``-th trigger stores the whole table.
    """
    whole = bool(whole_every) and batch_id > 0 and batch_id % whole_every == 0
    if whole:
        try:
            earlier = newest_versions(rows.sparkSession, path, keys, before=batch_id)
            rows = rows.unionByName(earlier.join(rows.select(*keys), [*keys], "left_anti"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # nothing has been stored yet
                raise
    folder = f"{path}/batch_id={batch_id}/whole={str(whole).lower()}"
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def newest_versions(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest row of every key, among those stored before trigger ``before`` if it is given."""
    stored = spark.read.parquet(path)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    # A subquery on folder names alone: older folders than the last whole one aren't read.
    last_whole = stored.where(F.col("whole").cast("boolean")).agg(F.coalesce(F.max("batch_id"), F.lit(0)).alias("b")).scalar()
    values = [c for c in stored.columns if c not in (*keys, "batch_id", "whole")]
    return latest_per_key(stored.where(F.col("batch_id") >= last_whole), keys, ["batch_id"], values).drop("batch_id")

"""Keyed selection operators that stay skew-safe on hot keys.

A single asset may send a third of all readings, so nothing here collects a
key's rows into one task: the newest row per key is a ``max`` of a struct (a
partial aggregate combined map-side), and the newest n rows per key are a rank
filter that Spark plans as a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.session import checkpoint_root


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Newest row per key: greatest ``order`` tuple, returning keys + order + values.

    Implemented as ``max(struct(order..., values...))`` per key, which Spark
    aggregates partially on each map task, so a hot key costs one row per task
    in the shuffle. Rows whose order columns are NULL lose to any non-NULL one.
    """
    packed = F.max(F.struct(*[F.col(c) for c in (*order, *values)])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in (*order, *values)])


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "_rank") -> DataFrame:
    """Rows whose dense rank within their key is at most ``n``.

    Exact copies share a rank, so callers that must count a copy once drop
    duplicates afterwards (cheap: at most ``n`` distinct rows per key). The
    rank filter becomes a partial per-task limit ahead of the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= n)


def with_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal",
                 start: int = 0, partitions: int | None = None) -> DataFrame:
    """Gap-free global numbering by ``order`` without a single-task window.

    Rows are range-partitioned by the order, sorted there and pinned with a
    reliable checkpoint together with their partition and place, so numbering
    needs no second shuffle: the partitions' row counts (one row each) give
    every partition its offset. The order must be total (end it with a unique
    key) for a stable result.
    """
    checkpoint_root(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id has the partition above its lowest 33 bits, and the row's place there in them.
    placed = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_part", F.shiftright("_at", 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + place + F.lit(start))
            .drop("_part", "_offset", "_at"))


def number_within(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column],
                  name: str = "position") -> DataFrame:
    """Number the rows of each key from 1 by ``order``, newest chunk first, over several tasks.

    ``chunk`` is a coarser form of what ``order`` begins with (the day of a time, say), and both run
    downwards. Tasks number the chunks of a key by themselves; the chunks' row counts tell how many
    rows come before each. So a key with a third of all rows is dealt out by chunk.
    """
    rows = df.withColumn("_chunk", chunk)
    later = Window.partitionBy(*keys).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_chunk", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*order))
    return (rows.withColumn("_place", place).join(before, [*keys, "_chunk"])
            .withColumn(name, F.col("_before") + F.col("_place")).drop("_chunk", "_before", "_place"))


def with_running_total(df: DataFrame, value: str, name: str, ordinal: str = "position", rows: int = 100_000) -> DataFrame:
    """Add the sum of ``value`` up to each row of a frame numbered by ``ordinal``.

    Runs of ``rows`` rows are added up by themselves and start from the sum of the runs before them,
    so no task holds more than one run. NULLs add nothing.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(ordinal) / rows))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)  # one row for each run
    before = chunked.groupBy("_chunk").agg(F.sum(value).alias("_sum")).select(
        "_chunk", F.sum("_sum").over(earlier).alias("_before"))
    upto = F.sum(value).over(Window.partitionBy("_chunk").orderBy(ordinal))
    return (chunked.withColumn("_upto", upto).join(before, "_chunk")
            .withColumn(name, F.coalesce("_before", F.lit(0)) + F.coalesce("_upto", F.lit(0)))
            .drop("_chunk", "_before", "_upto"))


def sample_n(df: DataFrame, key: str, n: int, seed: int, name: str = "ordinal") -> DataFrame:
    """Exactly ``min(n, rows)`` rows in a random order fixed by the key and seed.

    A top-n by ``xxhash64(key, seed)`` (planned as a partial top-k per task),
    numbered 1..n. The result depends only on the keys and the seed.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    picked = df.withColumn("_draw", h).orderBy("_draw", key).limit(n)
    w = Window.orderBy("_draw", key)  # at most n rows, so one task is fine
    return picked.withColumn(name, F.row_number().over(w)).drop("_draw")

"""Bounded samples of labelled documents for fitting scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Text and label of about ``limit`` documents, picked by a hash of their id.

    Rows without id or label take no part; a document labelled twice keeps its higher label.
    The picked ids are at most ``limit``, so they are broadcast.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("__label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("__label").alias("label")))


def held_out() -> Column:
    """True for the fifth of documents, by the checksum of their id, that no score is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))

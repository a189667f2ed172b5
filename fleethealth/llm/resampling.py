"""Importance resampling: draw documents that look like a target text collection.

Documents are bags of hashed word runs. A first pass counts the buckets of the corpus and of the
target; the log ratio of the two is one array of gains, and a document's weight is the sum over its
features. With Gumbel noise added, the highest scores are a draw without replacement in proportion to
the weights. Only the place of the cutoff is looked for: a quantile sketch brackets it, exact counts
outside confirm or widen the bracket, and just the rows inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.llm.words import ALPHANUMERIC, word_places
from fleethealth.operators.keys import with_ordinal
from fleethealth.session import scratch_path

_LONGEST = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_STEP = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def _next(sums: np.ndarray, data: np.ndarray | int = 0) -> np.ndarray:
    """Inner state of CRC-32 after one more byte."""
    return _STEP[(sums ^ data) & np.uint32(255)] ^ (sums >> np.uint32(8))


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """For up to ``_LONGEST + 1`` bytes: what each byte of a checksum adds to it once so many bytes follow."""
    out = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(_LONGEST + 1):
        out.append(_next(out[-1]))
    return np.stack(out)


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each data[start:end]."""
    sizes, sums = ends - starts, np.full(len(starts), 0xFFFFFFFF, np.uint32)
    at = np.flatnonzero(sizes <= _LONGEST)
    for k in range(_LONGEST):
        at = at[sizes[at] > k]
        if not len(at):
            break
        sums[at] = _next(sums[at], data[starts[at] + k])
    sums ^= np.uint32(0xFFFFFFFF)
    for w in np.flatnonzero(sizes > _LONGEST):
        sums[w] = zlib.crc32(data[starts[w]:ends[w]])
    return sums


def _joined(left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of texts put together, from those of their parts and the right parts' sizes."""
    t = _shifts()
    for k in range(4):
        right = right ^ t[size, k, (left >> np.uint32(8 * k)) & np.uint32(255)]
    return right


def feature_buckets(texts: pa.Array, buckets: int, longest: int = 3
                    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yields for runs of texts the buckets of all their features, each feature's row in the run and the
    number of words of each text.

    Features are runs of 1 to ``longest`` words with one space between, A-Z taken as a-z; a feature's
    bucket is its CRC-32 modulo ``buckets``.
    """
    for _, part, starts, ends, bounds in word_places(texts, ALPHANUMERIC):
        data, sizes = _LOWER[part], ends - starts
        words = _checksums(data, starts, ends)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        capped = np.minimum(sizes, _LONGEST)
        spaced = _joined(np.full(len(words), zlib.crc32(b" "), np.uint32), words, capped)
        runs, rows, last = [words], [row], words
        for n in range(1, longest):
            last = _joined(last[:-1], spaced[n:], capped[n:] + 1)
            same = row[n:] == row[:-n]
            for w in np.flatnonzero(sizes > _LONGEST):  # beyond the tables
                for k in range(max(0, w - n), min(w + 1, len(last))):
                    last[k] = zlib.crc32(b" ".join(data[starts[x]:ends[x]].tobytes() for x in range(k, k + n + 1)))
            runs.append(last[same])
            rows.append(row[n:][same])
        yield np.concatenate(runs) % np.uint32(buckets), np.concatenate(rows), np.diff(bounds)


def bucket_totals(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks return one array each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in feature_buckets(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, both smoothed by one."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all features."""
    known = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket
    kind = pa.struct([(name, pa.int64()) for name in ("n_words", "n_features", "weight")])

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        for found, row, words in feature_buckets(texts, len(known.value)):
            # Sums stay far below 2 ** 53, so adding them up as doubles is exact.
            gained = np.bincount(row, known.value[found], len(words)).astype(np.int64)
            for column, values in zip(columns, (words, np.bincount(row, minlength=len(words)), gained)):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], fields=list(kind))

    return docs.withColumn("__w", weigh("text")).select(
        *[c for c in docs.columns if c not in ("n_words", "n_features", "weight")], "__w.*")


def kth_smallest(rows: DataFrame, value: str, k: int, accuracy: int = 10_000, sortable: int = 100_000) -> tuple[int, int]:
    """The ``k``-th smallest (from 1) of a whole-number column without nulls, and how many values are smaller.

    Every turn asks a quantile sketch for a bracket around the place looked for and counts exactly what
    lies below and inside. If the place is outside, the bracket grows; once at most ``sortable`` rows are
    inside, or all are equal, these are sorted.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below, inside, slack = 0, rows.count(), 2
    while low < high and inside > sortable:
        part = rows.where(F.col(value).between(low, high))
        near = [min(1.0, max(0.0, (k - below) / inside + d * slack / accuracy)) for d in (-1, 1)]
        a, b = part.agg(F.percentile_approx(value, F.array(*map(F.lit, near)), accuracy)).first()[0]
        under, within = part.agg(F.count_if(F.col(value) < a), F.count_if(F.col(value).between(a, b))).first()
        if not below + under < k <= below + under + within:
            slack *= 4  # the sketch missed the place
        elif (a, b) == (low, high):
            break
        else:
            low, high, below, inside = a, b, below + under, within
    if low == high:
        return low, below
    found = (rows.where(F.col(value).between(low, high)).groupBy(value).agg(F.count("*").alias("n"))
             .orderBy(value).toLocalIterator())
    for v, n in found:
        if below + n >= k:
            return v, below
        below += n
    raise ValueError(f"there is no place {k}")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by the id and the seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
             seed: int = 42) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``; columns of these names are replaced.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down:
    those with the highest scores, ties going to the smaller ``doc_id`` (null last, rows with equal ids in
    any order). ``rank`` counts them from 1 and is null for all others. ``target`` needs a column ``text``.
    Null and empty texts have no features and a weight of 0.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_totals(docs, buckets), bucket_totals(target, buckets))
    path = scratch_path(spark, "importance")
    kept = [c for c in docs.columns if c not in ("n_words", "n_features", "weight", "score", "rank", "text")]
    (importance_weights(docs.select(*kept, "text"), gains).drop("text")
     .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).write.parquet(path))
    scored = spark.read.parquet(path)
    fit = F.col("n_words") >= min_words
    size = scored.where(fit).count() * percent // 100
    if not size:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    least, above = kth_smallest(scored.where(fit).select((-F.col("score")).alias("v")), "v", size)
    # Documents that score as the last one drawn are many at most where scores are few; ids decide then.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    tied = scored.where(fit & (F.col("score") == -least))
    drawn = (with_ordinal(scored.where(fit & (F.col("score") > -least)), order, "rank", 1)
             .unionByName(with_ordinal(tied, order, "rank", above + 1)))
    rest = scored.where(~(fit & (F.col("score") >= -least))).withColumn("rank", F.lit(None).cast("bigint"))
    return drawn.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank"))).unionByName(rest)

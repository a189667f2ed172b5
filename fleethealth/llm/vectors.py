"""Exact search for the vectors with the highest inner products.

For any segment of ``n`` components with means m, m' and deviations s, s', the squared distance of
two vectors is at least ``n * ((m - m')^2 + (s - s')^2)``; as ``q.v = (|q|^2 + |v|^2 - d^2) / 2``,
their product is at most the sum of ``n * (m * m' + s * s')``. Few long segments rule out most
vectors, more and shorter ones most of the rest, and only what is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
_LARGEST = 1 << 27


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: float) -> dict[tuple[int, bool], tuple[np.ndarray, np.ndarray]]:
    """By length: ids and vectors of ``floor(scale * x)``. Null vectors and ids, and vectors with null or
    non-finite components are left out. Vectors whose products may not fit 64 bits, having components over
    2^27 when scaled, come by themselves, as Python numbers."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    usable = ids.is_valid().to_numpy(zero_copy_only=False) & (lengths > 0)
    found = {}
    for length in np.unique(lengths[usable]):
        rows = np.flatnonzero(usable & (lengths == length))
        x = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        x = np.floor(scale * x.reshape(-1, length))
        finite, small = np.isfinite(x).all(1), (np.abs(x) < _LARGEST).all(1)
        for huge, some in ((False, finite & small), (True, finite & ~small)):
            if some.any():
                whole = np.array([[int(c) for c in row] for row in x[some]], object) if huge else x[some].astype(np.int64)
                found[int(length), huge] = ids.take(pa.array(rows[some])).to_numpy().astype(np.int64), whole
    return found


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, weighed so that a plain product gives the bound."""
    parts = np.array_split(x.astype(float), min(segments, x.shape[1]), axis=1)
    return np.column_stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)])


def best_products(queries: tuple[np.ndarray, np.ndarray], block: tuple[np.ndarray, np.ndarray],
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and products of each query's ``k`` best in ``block``, ties to smaller ids."""
    (query_ids, q), (ids, v) = queries, block
    if object in (q.dtype, v.dtype):  # rounding could mislead the bounds
        others = list(zip(ids.tolist(), v.astype(object)))
        best = [(a, b, -less) for a, x in zip(query_ids.tolist(), q.astype(object))
                for less, b in nsmallest(k, ((-int(x @ y), b) for b, y in others if b != a))]
        return tuple(np.array(c, np.int64) for c in zip(*best)) if best else (np.zeros(0, np.int64),) * 3
    levels = [(segment_statistics(q, s), segment_statistics(v, s)) for s in SEGMENTS]
    out = []
    for row in range(len(q)):
        left = np.flatnonzero(ids != query_ids[row])
        bound = levels[0][1][left] @ levels[0][0][row]
        first = left[np.argsort(-bound, kind="stable")[:4 * k]]
        exact = np.sort(v[first] @ q[row])[::-1]
        floor = exact[k - 1] if len(exact) >= k else -np.inf
        for a, b in levels:
            bound = b[left] @ a[row]
            left = left[bound + 1e-9 * np.abs(bound) + 1e-3 >= floor]
        products = v[left] @ q[row]
        best = np.lexsort([ids[left], -products])[:k]
        out.append((np.full(len(best), query_ids[row]), ids[left][best], products[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256,
                    id_column: str = "vec_id", vector_column: str = "embedding",
                    query_block: int = 50_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest products for each query.

    Components count as ``floor(scale * x)``. A query isn't compared with rows of its own id, and
    vectors are compared with those of the same length. A best product beyond 64 bits is an error. Queries come in blocks of about
    ``query_block`` rows; each is broadcast and meets all vectors where they are.
    """
    spark = vectors.sparkSession
    wanted = queries.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("x"))
    blocks = -(-wanted.count() // query_block)
    table = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("x"))

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (length, _), part in whole_vectors(batch.column(0), batch.column(1), scale).items():
                    for huge in (False, True):
                        if (length, huge) in block.value:
                            found = best_products(block.value[length, huge], part, k)
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

        return table.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")

    found = []
    for number in range(max(1, blocks)):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == number).dropDuplicates(["id"]).toArrow()
        rows = rows.combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns]
        found.append(search(spark.sparkContext.broadcast(whole_vectors(*columns, scale))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

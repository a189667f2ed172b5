"""Token ids of a corpus in compressed shard files with rank and select.

Documents are dealt over shards in order of their id. Each shard is one Parquet file of blocks; a
block holds whole documents as a wavelet matrix: for every bit of the ids, from the highest, one
plane of bits, with the ids ordered anew by that bit (stably) before the next plane. Tokens can be
read, counted and found in the planes without unpacking them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleethealth.llm.tokens import json_encoder

BLOCK_TOKENS = 1 << 20
_STEP = 512  # bits between counts kept for rank


@dataclass
class WaveletMatrix:
    """``planes``: packed bits by level; ``ranks``: ones before every 512th bit; ``zeros``: by level."""

    size: int
    planes: np.ndarray
    ranks: np.ndarray
    zeros: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        width = -(-len(ids) // _STEP) * _STEP // 8
        planes = np.zeros((levels, width), np.uint8)
        zeros = np.zeros(levels, np.int64)
        for row, level in enumerate(reversed(range(levels))):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            packed = np.packbits(ones)
            planes[row, :len(packed)] = packed
            low = ids.compress(~ones)
            zeros[row] = len(low)
            ids = np.concatenate([low, ids.compress(ones)])
        return cls(len(ids), planes, cls.counts(planes), zeros)

    @staticmethod
    def counts(planes: np.ndarray) -> np.ndarray:
        ones = np.bitwise_count(planes.view(np.uint64)).reshape(len(planes), -1, _STEP // 64).sum(2, dtype=np.int64)
        return np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, 1)], 1)

    @classmethod
    def load(cls, size: int, zeros: list[int], planes: bytes) -> WaveletMatrix:
        rows = np.frombuffer(planes, np.uint8).reshape(len(zeros), -1)
        return cls(size, rows, cls.counts(rows), np.array(zeros, np.int64))

    def ids(self) -> np.ndarray:
        """All ids in order."""
        levels = len(self.zeros)
        below = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level, row in enumerate(reversed(range(levels))):
            ones = np.unpackbits(self.planes[row], count=self.size).view(bool)
            above = np.empty_like(below)
            above[~ones] = below[:self.zeros[row]]
            above[ones] = below[self.zeros[row]:] | below.dtype.type(1 << level)
            below = above
        return below

    def _ones(self, row: int, at: int) -> int:
        step, byte = at // _STEP, at // 8
        whole = int(np.bitwise_count(self.planes[row, step * _STEP // 8:byte]).sum())
        rest = int(self.planes[row, byte] >> (8 - at % 8)).bit_count() if at % 8 else 0
        return int(self.ranks[row, step]) + whole + rest

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for row in range(len(self.zeros)):
            one = self.planes[row, at // 8] >> (7 - at % 8) & 1
            ones = self._ones(row, at)
            at = int(self.zeros[row]) + ones if one else at - ones
            value = value << 1 | int(one)
        return value

    def _narrow(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand below the last plane."""
        levels, start = len(self.zeros), 0
        if token >> levels:
            return 0, 0
        for row in range(levels):
            a, b = self._ones(row, start), self._ones(row, end)
            one = token >> (levels - 1 - row) & 1
            start, end = (int(self.zeros[row]) + a, int(self.zeros[row]) + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end``."""
        start, end = self._narrow(token, self.size if end is None else end)
        return end - start

    def select(self, token: int, k: int) -> int:
        """Place of the ``k``-th occurrence of ``token``, from 0; -1 if there are fewer."""
        start, end = self._narrow(token, self.size)
        if not 0 <= k < end - start:
            return -1
        at, levels = start + k, len(self.zeros)
        for row in reversed(range(levels)):
            one = token >> (levels - 1 - row) & 1
            nth = at - int(self.zeros[row]) if one else at
            counts = self.ranks[row] if one else np.arange(self.ranks.shape[1]) * _STEP - self.ranks[row]
            step = int(np.searchsorted(counts, nth, "right")) - 1
            bits = np.unpackbits(self.planes[row, step * _STEP // 8:(step + 1) * _STEP // 8])
            at = step * _STEP + int(np.flatnonzero(bits == one)[nth - int(counts[step])])
        return at


_SCHEMA = "shard int, block int, start bigint, doc_ids array<{}>, ends array<bigint>, zeros array<bigint>, planes binary"


def write_shards(docs: DataFrame, path: str, content, end_id: int = 0, shards: int | None = None) -> None:
    """Encode whole texts and write them below ``path`` in order of ``doc_id``.

    ``content`` broadcasts a tokenizers JSON file. Every document ends with ``end_id``; null texts
    count as empty. Rows with the same id keep the order of a hash of their text.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text"), "text"]
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(shards, *order[:2]).sortWithinPartitions(*order))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = json_encoder(content.value), TaskContext.get().partitionId()
        names, parts, size, block, start = [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts))
            columns = [[shard], [block], [start], [names], [np.cumsum([len(p) for p in parts])], [matrix.zeros],
                       [matrix.planes.tobytes()]]
            return pa.RecordBatch.from_pydict(dict(zip(schema.names, columns)), schema)

        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                            ("doc_ids", pa.list_(id_type)), ("ends", pa.list_(pa.int64())),
                            ("zeros", pa.list_(pa.int64())), ("planes", pa.binary())])
        for batch in batches:
            for name, ids in zip(batch.column(0), encoder.column(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                names.append(name.as_py())
                parts.append(ids)
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield packed()
                    names, parts, size, block, start = [], [], 0, block + 1, start + size
        if parts:
            yield packed()

    id_type = pa.string() if docs.schema["doc_id"].dataType.simpleString() == "string" else pa.int64()
    schema = _SCHEMA.format(docs.schema["doc_id"].dataType.simpleString())
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard, so the window and the broadcast stay small.
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                ends = row["ends"].values.to_numpy()
                matrix = WaveletMatrix.load(int(ends[-1]), row["zeros"].as_py(), row["planes"].as_py())
                data = pa.py_buffer(matrix.ids().astype("<u4"))
                bounds = np.append(0, ends)
                ids = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds * 4), data])
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(row["start"].as_py() + row["offset"].as_py() + bounds[:-1]),
                     ids.cast(pa.binary())], ["doc_id", "start", "ids"])

    return (blocks.join(F.broadcast(offsets), "shard").select("start", "offset", "doc_ids", "ends", "zeros", "planes")
            .mapInArrow(unpack, f"doc_id {id_type}, start bigint, ids binary"))


def find_tokens(spark: SparkSession, path: str, tokens: Sequence[int], places: bool = True) -> DataFrame:
    """Where the given ids occur in the shards at ``path``, without unpacking them.

    Returns ``token``, ``doc_id`` and ``places`` (from 0, within the document) for every document that holds
    the token; the end id counts too. Without ``places``, returns ``token`` and ``n`` (occurrences in all
    shards) for every token that occurs, by rank alone.
    """
    blocks = spark.read.parquet(path)
    asked = sorted({int(t) for t in tokens})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ends = batch.column("ends")[k].values.to_numpy()
                matrix = WaveletMatrix.load(int(ends[-1]), batch.column("zeros")[k].as_py(), batch.column("planes")[k].as_py())
                counts = {t: matrix.rank(t) for t in asked}
                if not places:
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                                     ["token", "n"])
                    continue
                for token in (t for t, n in counts.items() if n):
                    at = np.array([matrix.select(token, i) for i in range(counts[token])])
                    docs, first = np.unique(np.searchsorted(ends, at, "right"), return_index=True)
                    edges = np.append(first, len(at))
                    within = at - np.repeat(np.append(0, ends)[docs], np.diff(edges))
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(token, pa.int64()), len(docs)), batch.column("doc_ids")[k].values.take(pa.array(docs)),
                         pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(within))], ["token", "doc_id", "places"])

    if not places:
        return (blocks.select("ends", "zeros", "planes").mapInArrow(search, "token bigint, n bigint")
                .groupBy("token").agg(F.sum("n").alias("n")).where("n > 0"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.select("doc_ids", "ends", "zeros", "planes").mapInArrow(search, f"token bigint, doc_id {kind}, places array<bigint>")

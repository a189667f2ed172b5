"""Removal of byte strings that repeat within or across documents, by longest-previous-factor arrays.

A suffix array over every byte of a large corpus costs many times its size, so suffixes are first
dealt to groups that can be ordered by themselves. Every string of ``length`` bytes is anchored at the
place inside it whose next ``CORE`` bytes hash lowest; copies of a string have the same anchor, and
neighbouring strings mostly share theirs, which makes them one stretch of text. Stretches that are equal
as a whole are copies throughout. Where different stretches meet at equal anchors, their suffixes are
sorted, and the nearest smaller places before and after a suffix in that order show its longest string
that starts earlier too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.llm.joins import spread_join
from fleethealth.llm.words import mix, powers_up_to, slices, utf8_buffers
from fleethealth.session import scratch_path

#: Bytes that strings with one anchor share.
CORE = 64
_CODES = np.random.default_rng(12).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PART = 1 << 22
_RANK_BITS = 21
_MOST_BYTES = (1 << _RANK_BITS) - (1 << 14)


class _Sums:
    """Hashes of any substring of ``data`` from running sums."""

    def __init__(self, data: np.ndarray, codes: np.ndarray):
        up, self.down = powers_up_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _parts(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Yields (first row, bytes, bounds of the rows, place of the first byte in its text). Long texts come in
    parts that overlap by ``length`` - 1 bytes."""
    data, bounds = utf8_buffers(texts)
    for first, last in slices(bounds, 1 << 18):
        part = data[bounds[first]:bounds[last]]
        if len(part) <= _PART:
            yield first, part, bounds[first:last + 1] - bounds[first], 0
        else:
            for at in range(0, len(part) - length + 1, _PART):
                some = part[at:at + _PART + length - 1]
                yield first, some, np.array([0, len(some)]), at


def stretches(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yields arrays (row, first, last, core, name): strings of ``length`` bytes that start at ``first`` to
    ``last`` of a text have one anchor with the hash ``core``; ``name`` is a hash of all their bytes."""
    for row, data, bounds, shift in _parts(texts, length):
        long = np.flatnonzero(np.diff(bounds) >= length)
        if not len(long):
            continue
        cores, names = (_Sums(data, codes) for codes in _CODES)
        heads = cores.of(slice(0, len(data) - CORE + 1), slice(CORE, None))
        # The leftmost of the lowest hashes, by their upper half.
        lowest = _lowest((heads & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(heads), dtype=np.uint64), length - CORE + 1)
        anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(anchors) + 1, bool)
        new[1:-1] = anchors[1:] != anchors[:-1]
        ends = bounds[long + 1] - length + 1
        new[bounds[long]] = new[ends] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        owner = np.searchsorted(bounds, first, "right") - 1
        inside = (first < len(anchors)) & (last + length <= bounds[np.minimum(owner + 1, len(bounds) - 1)])
        first, last, owner = first[inside], last[inside], owner[inside]
        yield (row + owner, first - bounds[owner] + shift, last - bounds[owner] + shift, heads[anchors[first]],
               names.of(first, last + length))


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    inner = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.r_[0, inner[1:] != inner[:-1]])
    return ranks


def _smaller_before(values: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier element that is smaller, -1 if there is none."""
    found = np.arange(-1, len(values) - 1)
    ended = np.append(values, -1)  # what index -1 stands for
    open_ = np.flatnonzero(ended[found] > values)
    while len(open_):
        found[open_] = found[found[open_]]
        open_ = open_[ended[found[open_]] > values[open_]]
    return found


def previous_factors(data: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest-previous-factor arrays of ``data`` at ``places`` (ascending, each with ``length`` bytes after it).

    Returns sizes and sources, two rows each: the bytes, up to ``length``, that a place shares with the
    nearest smaller place before it and after it in suffix order, and the index of that place (-1: none).
    The larger size is the longest string at the place that also starts at an earlier one.
    """
    # Ranks of 8 bytes, then of three such strings end to end, and so on.
    padded = np.concatenate([data, np.zeros(3 * length, np.uint8)])
    words = np.ndarray(len(padded) - 7, ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    levels, width = [(8, _ranks(words[:len(data) + 2 * length]))], 8
    while 3 * width <= length:
        r = levels[-1][1]
        n = len(r) - 2 * width
        levels.append((3 * width, _ranks((r[:n] << 2 * _RANK_BITS) | (r[width:width + n] << _RANK_BITS) | r[2 * width:])))
        width *= 3
    top = levels[-1][1]
    whole = np.zeros(len(places), np.int64)
    for at in sorted({min(k * width, length - width) for k in range(-(-length // width))}):
        whole = (whole << _RANK_BITS) | top[places + at]
    order = np.argsort(whole, kind="stable")  # equal strings stay in order of their places
    before = _smaller_before(order)
    after = len(order) - 1 - _smaller_before(order[::-1])[::-1]
    sizes, sources = np.zeros((2, len(places)), np.int64), np.full((2, len(places)), -1)
    for side, (near, some) in enumerate(((before, before >= 0), (after, after < len(order)))):
        mine, other = order[some], order[near[some]]
        a, b, shared = places[mine], places[other], np.zeros(len(mine), np.int64)
        for width, ranks in reversed(levels):
            for _ in range(2):
                shared += width * ((shared + width <= length) & (ranks[a + shared] == ranks[b + shared]))
        for _ in range(7):
            shared += (shared < length) & (padded[a + shared] == padded[b + shared])
        sizes[side, mine], sources[side, mine] = shared, other
    return sizes, sources


def _repeats_in_groups(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated strings among stretches with equal ``core``, as ``doc_id, mark, from, to``."""
    def found(table: pa.Table) -> pa.RecordBatch:
        first, last = (table.column(c).to_numpy() for c in ("first", "last"))
        counts = last - first + 1
        ends, starts = np.cumsum(counts), np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(first)), counts)
        # A stretch has as many bytes as strings, and length - 1 more.
        places = np.arange(ends[-1]) + owner * (length - 1)
        data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
        sizes, sources = previous_factors(data, places, length)
        again = (sizes >= length).any(0)
        if not keep_first:
            again[sources[sizes >= length]] = True
        a = np.flatnonzero(again & ~np.r_[False, again[:-1] & (owner[1:] == owner[:-1])])
        b = np.flatnonzero(again & ~np.r_[again[1:] & (owner[1:] == owner[:-1]), False])
        of = owner[a]
        out = table.select(["doc_id", "mark"]).take(pa.array(of))
        out = out.append_column("from", pa.array(first[of] + a - starts[of])).append_column(
            "to", pa.array(first[of] + b - starts[of] + length))
        return out.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            tables = [t for t in (rest, batch and pa.Table.from_batches([batch])) if t is not None]
            if not tables:
                return
            table = pa.concat_tables(tables)
            core = table.column("core").to_numpy()
            groups = np.r_[np.flatnonzero(np.r_[True, core[1:] != core[:-1]]), len(core)]
            if batch is not None:  # the last group may go on
                groups = groups[:-1]
            sizes = np.r_[0, np.cumsum((table.column("last").to_numpy() - table.column("first").to_numpy()) + length)]
            for a, b in slices(sizes[groups], _MOST_BYTES):
                yield from found(table.slice(groups[a], groups[b] - groups[a]))
            rest = table.slice(groups[-1])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.repartition("core").sortWithinPartitions("core", "doc_id", "mark", "first")
            .select("core", "doc_id", "mark", F.col("first").cast("bigint"), F.col("last").cast("bigint"), "bytes")
            .mapInArrow(run, f"doc_id {kind}, mark bigint, from bigint, to bigint"))


def _repeats_by_name(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for groups too large for one task: each string gets a row with its hashes instead of its place
    in a suffix order, and those of equal strings are counted."""
    kind = rows.schema["doc_id"].dataType.simpleString()

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column("bytes")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                n = len(data) - length + 1
                a, b = (_Sums(data, codes).of(slice(0, n), slice(length, None)).view(np.int64) for codes in _CODES)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("doc_id")[k], n), pa.repeat(batch.column("mark")[k], n), pa.array(a), pa.array(b),
                     pa.array(np.arange(n) + batch.column("first")[k].as_py())], ["doc_id", "mark", "a", "b", "from"])

    named = rows.select("doc_id", "mark", "first", "bytes").mapInArrow(
        strings, f"doc_id {kind}, mark bigint, a bigint, b bigint, from bigint")
    place = F.struct("doc_id", "mark", "from")
    name = F.struct("a", "b").alias("name")
    again = (named.groupBy(name).agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
             .where(~F.col("earliest").eqNullSafe(F.col("latest"))).drop("latest"))
    met = spread_join(named.select("*", name), again, "name")
    if keep_first:
        met = met.where(~place.eqNullSafe(F.col("earliest")))
    return met.select("doc_id", "mark", "from", (F.col("from") + length).alias("to"))


def repeated_strings(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``doc_id, mark, from, to``: strings of ``docs`` (``doc_id``, ``mark``, ``text``) that repeat, in bytes."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "stretches")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, *found in stretches(batch.column("text"), length):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "mark")),
                     *(pa.array(x.view(np.int64)) for x in found)], ["doc_id", "mark", "first", "last", "core", "name"])

    (docs.mapInArrow(cut, f"doc_id {kind}, mark bigint, first bigint, last bigint, core bigint, name bigint")
     .select("doc_id", "mark", F.col("first").cast("int"), F.col("last").cast("int"), "core", "name").write.parquet(path))
    cuts = spark.read.parquet(path)
    shared = cuts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    spread_join(cuts, shared, "core").write.parquet(f"{path}-shared")
    cuts = spark.read.parquet(f"{path}-shared")

    # A stretch's core and name together tell it from all others.
    place, name = F.struct("doc_id", "mark", "first", "last"), F.struct("core", "name").alias("name")
    cuts = cuts.select("core", "doc_id", "mark", "first", "last", name)
    kinds = cuts.groupBy("core", "name").agg(F.count("*").alias("copies"), F.min(place).alias("earliest"))
    copies = spread_join(cuts, kinds.where("copies > 1").select("name", "earliest"), "name")
    if keep_first:
        copies = copies.where(~place.eqNullSafe(F.col("earliest")))
    copies = copies.select("doc_id", "mark", F.col("first").cast("bigint").alias("from"), (F.col("last") + length).cast("bigint").alias("to"))

    groups = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    one_task = _MOST_BYTES // (2 * length)
    asked = (spread_join(kinds, groups, "core").groupBy("earliest.doc_id", "earliest.mark")
             .agg(F.collect_list(F.struct("core", "kinds", "earliest.first", "earliest.last")).alias("asked")))
    bytes_of = lambda s: F.substring(F.col("text").cast("binary"), s["first"] + 1, s["last"] - s["first"] + length)
    texts = (with_row(docs, asked, "inner")
             .select("doc_id", "mark", F.explode(F.transform("asked", lambda s: s.withField("bytes", bytes_of(s)))).alias("s"))
             .select("doc_id", "mark", "s.*"))
    found = copies.unionAll(_repeats_in_groups(texts.where(F.col("kinds") <= one_task), length, keep_first))
    if not groups.where(F.col("kinds") > one_task).isEmpty():
        found = found.unionAll(_repeats_by_name(texts.where(F.col("kinds") > one_task), length, keep_first))
    return found


def with_row(docs: DataFrame, more: DataFrame, how: str) -> DataFrame:
    """``docs`` with what ``more`` has for the same ``mark`` and ``doc_id``, which may be null."""
    more = more.withColumnsRenamed({"doc_id": "__id", "mark": "__mark"})
    return docs.join(more, (F.col("mark") == F.col("__mark")) & F.col("doc_id").eqNullSafe(F.col("__id")), how).drop("__id", "__mark")


def remove_repeated_bytes(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are taken as UTF-8 bytes. A byte goes if it lies in a string of ``length`` bytes (100 or more)
    that starts at an earlier place too: in a document with a smaller ``doc_id`` (null first), or further
    up in the same one. Without ``keep_first`` a string that starts at any other place goes, so that no copy stays.
    ``spans`` are the runs that went, (from, to) in bytes, and ``kept`` is the rest, which may break a
    character. Null and empty texts have no bytes. Rows equal in id and text are one document and fare alike.
    """
    if length < CORE + 36:
        raise ValueError(f"length must be {CORE + 36} or more")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), "text")
    found = (repeated_strings(texts, length, keep_first).groupBy("doc_id", "mark")
             .agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("found")))
    span = pa.struct([("from", pa.int64()), ("to", pa.int64())])

    @F.arrow_udf("spans array<struct<from: bigint, to: bigint>>, kept binary")
    def rest(data: pa.Array, found: pa.Array) -> pa.Array:
        spans, kept = [], []
        for text, some in zip(data, found):
            runs = []
            if some.is_valid:
                start, end = (some.values.field(k).to_numpy() for k in range(2))
                reach = np.maximum.accumulate(end)
                new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
                runs = list(zip(start[new].tolist(), reach[np.r_[new[1:] - 1, len(reach) - 1]].tolist()))
            edges = [0, *chain.from_iterable(runs), None]
            text = text.as_py()
            spans.append([{"from": a, "to": b} for a, b in runs])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.StructArray.from_arrays([pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["spans", "kept"])

    return (with_row(texts, found, "left").withColumn("rest", rest(F.col("text").cast("binary"), F.col("found")))
            .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"),
                    (F.octet_length("text") - F.octet_length("rest.kept")).cast("bigint").alias("n_removed"), "rest.*"))

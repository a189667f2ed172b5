"""Near-duplicate documents by an exact join on the Jaccard similarity of their word shingles.

Equal sets make one class. Of each class only the rarest shingles are indexed: sets as similar as
asked share one of them. Every list of the index is in order of what its sets can still share
beyond the shingle's place, so that the rest of the list is skipped once too little is left.
Pairs that a bit sketch can't rule out join classes into families. Within a family each set is
kept as its difference to one pivot set; two sets differ in exactly the shingles in which those
short differences differ, so answers follow from the pivot's without comparing whole sets.

Most indexed shingles belong to one class only. They are told apart while still packed, so that just
the places of shared ones become rows. Long lists are cut into blocks, and every two blocks meet in one
cell. Blocks of a large family first meet only some of its members, which mostly links them all; just
what stays apart from the rest is then compared with everyone. A cell returns only the links that
connect classes for the first time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleethealth.llm.joins import spread_join
from fleethealth.llm.words import BLANK_SEPARATED, mix, word_hashes
from fleethealth.session import scratch_path

_TURN = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_SKETCH_BITS = 1024


def shingle_sets(texts: pa.Array, width: int = 3) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``width`` words, A-Z taken as a-z.

    Texts with fewer words have one shingle of all their words, and texts without words none.
    """
    for _, hashes, at in word_hashes(texts, BLANK_SEPARATED):
        joined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            joined = mix(joined + hashes[k:k + len(joined)] * _TURN[k % 3])
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= width:
                yield np.unique(joined[a:b - width + 1])
            else:
                whole = np.full(min(1, b - a), b - a, np.uint64)
                for k in range(a, b):
                    whole = mix(whole + hashes[k:k + 1] * _TURN[1])
                yield whole


def bucket_counts(rows: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], bits: int = 22) -> np.ndarray:
    """How many of the 64-bit ``hashes`` of a column fall into each of ``2 ** bits`` buckets.

    Tasks add up their own counts, then those of a share of the buckets; the result has a fixed size.
    """
    parts, size = 64, (1 << bits) // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(1 << bits, np.uint32), [], 0

        def add_waiting() -> None:
            buckets, times = np.unique(np.concatenate([np.zeros(0, np.uint32), *waiting]), return_counts=True)
            total[buckets] += times.astype(np.uint32)

        for batch in batches:
            for found in hashes(batch.column(0)):
                waiting.append((found >> np.uint64(64 - bits)).astype(np.uint32))
                held += len(found)
                if held > 1 << 22:
                    add_waiting()
                    waiting, held = [], 0
        add_waiting()
        # Small tasks meet few buckets, so only those that they meet are sent on.
        met = np.flatnonzero(total)
        bounds = np.searchsorted(met, np.arange(parts + 1) * size)
        for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if a < b:
                places, times = (met[a:b] - part * size).astype(np.uint32), total[met[a:b]]
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "places": [places.tobytes()],
                                                  "times": [times.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, times in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                counts = total.setdefault(part, np.zeros(size, np.uint32))
                counts[np.frombuffer(places.as_buffer(), np.uint32)] += np.frombuffer(times.as_buffer(), np.uint32)
        if total:
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()),
                                              "counts": [c.tobytes() for c in total.values()]})

    found = np.zeros((parts, size), np.int64)
    for row in (rows.mapInArrow(count, "part int, places binary, times binary").repartition("part")
                .mapInArrow(add, "part int, counts binary").collect()):
        found[row.part] += np.frombuffer(row.counts, np.uint32)
    return found.ravel()


def _key_hashes(keys: pa.Array) -> Iterator[np.ndarray]:
    yield np.array([int.from_bytes(k.as_py()[:8], "little") for k in keys], np.uint64)


def _halvings(sizes: np.ndarray) -> np.ndarray:
    """How often sets of these sizes are halved for their sketches, so that these don't fill up."""
    return np.ceil(np.log2(np.maximum(sizes, _SKETCH_BITS) / _SKETCH_BITS)).astype(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles in each of 1024 buckets: two sketches differ in no more bits
    than their sets differ in shingles.

    Sets of over 1024 shingles are halved by further bits of the hashes until at most that many are expected
    to be left. The next of these bits picks the half of the sketch, so that one halved once less can be compared too.
    """
    hashes, halvings = mix(shingles), np.uint64(_halvings(len(shingles)))
    hashes = hashes[hashes & ((np.uint64(1) << halvings) - np.uint64(1)) == 0]
    buckets = ((hashes >> halvings) & np.uint64(1)) << np.uint64(9) | hashes >> np.uint64(55)
    return np.packbits(np.bincount(buckets.astype(np.int64), minlength=_SKETCH_BITS) & 1).tobytes()


def _key(shingles: np.ndarray) -> bytes:
    return np.array([mix(shingles * t).sum(dtype=np.uint64) for t in _TURN[:2]]).tobytes() + bytes([len(shingles) & 255])


def shared_places(classes: DataFrame, parts: int, most: int = 1 << 22, limit: int = 1000) -> DataFrame:
    """``shingle, number, place`` for every entry of ``rare`` whose shingle several classes (``number``) have.

    Places travel packed, dealt into ``parts`` by their shingle. If a task finds a shingle over ``limit`` times,
    it is shared for certain: those places go to any part, and only a mark goes where the others look for it.
    """
    columns = ("shingles", "numbers", "places")
    kinds = (np.uint64, np.int64, np.int32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(part: int, sure: bool, values: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "sure": [sure],
                                               **{c: [v.tobytes()] for c, v in zip(columns, values)}})

        def packed(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            values = [np.concatenate(v) for v in zip(*held)]
            shingles, owner, times = np.unique(values[0], return_inverse=True, return_counts=True)
            often = (times > limit)[owner]
            marks = shingles[times > limit]
            for start in range(0, int(often.sum()), most):
                yield row(int(values[1][0] + start // most) % parts, True, [v[often][start:start + most] for v in values])
            rest = [np.concatenate([v[~often], m]) for v, m in zip(values, (marks, np.full(len(marks), -1), np.zeros(len(marks), np.int32)))]
            part = (mix(rest[0]) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            for k in np.flatnonzero(np.diff(bounds)):
                yield row(int(k), False, [v[order[bounds[k]:bounds[k + 1]]].astype(t) for v, t in zip(rest, kinds)])

        held, n = [], 0
        for batch in batches:
            rare, sizes = batch.column("rare"), pc.list_value_length(batch.column("rare")).to_numpy()
            values = rare.flatten().to_numpy().view(np.uint64)
            held.append((values, np.repeat(batch.column("number").to_numpy(), sizes),
                         (np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)))
            n += len(values)
            if n >= most:
                yield from packed(held)
                held, n = [], 0
        if n:
            yield from packed(held)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
            if held:
                shingles, numbers, places = (np.concatenate(v) for v in zip(*held))
                _, owner, times = np.unique(shingles, return_inverse=True, return_counts=True)
                kept = (times > 1)[owner] & (numbers >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(v[kept]) for v in (shingles.view(np.int64), numbers, places)],
                                                 ["shingle", "number", "place"])

        part, held = None, []
        for batch in batches:
            for k, (at, sure) in enumerate(zip(batch.column("part").to_pylist(), batch.column("sure").to_pylist())):
                values = [np.frombuffer(batch.column(c)[k].as_buffer(), t) for c, t in zip(columns, kinds)]
                if sure:
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (values[0].view(np.int64), *values[1:])],
                                                     ["shingle", "number", "place"])
                    continue
                if at != part:
                    yield from rows(held)
                    part, held = at, []
                held.append(values)
        yield from rows(held)

    return (classes.select("number", "rare").mapInArrow(pack, "part int, sure boolean, shingles binary, numbers binary, places binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(unpack, "shingle bigint, number bigint, place int"))


def profiles(docs: DataFrame, counts, width: int, least: Fraction) -> DataFrame:
    """``doc_id``, ``key`` (equal for equal sets), ``size``, ``sketch`` and ``rare``: the shingles to index
    so that sets with a similarity of ``least`` share one."""
    kind = pa.struct([("key", pa.binary()), ("size", pa.int64()), ("sketch", pa.binary()), ("rare", pa.list_(pa.int64()))])

    @F.arrow_udf("key binary, size bigint, sketch binary, rare array<bigint>")
    def profile(texts: pa.Array) -> pa.Array:
        common, shift = counts.value, np.uint64(64 - int(len(counts.value)).bit_length() + 1)
        out = []
        for shingles in shingle_sets(texts, width):
            n = len(shingles)
            prefix = n - -(-least.numerator * n // least.denominator) + 1 if n else 0
            # Shingles are sorted, so a stable sort by frequency leaves one order for all documents.
            rare = shingles[np.argsort(common[(shingles >> shift).astype(np.int64)], kind="stable")[:prefix]]
            out.append({"key": _key(shingles), "size": n, "sketch": _sketch(shingles), "rare": rare.view(np.int64)})
        return pa.array(out, kind)

    return docs.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*")


class Links:
    """Connects numbers; ``top`` holds the smallest number that each one's links lead to."""

    def __init__(self, n: int):
        self.top = np.arange(n)

    def new(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Adds links and returns those that connect what was apart."""
        apart = self.top[a] != self.top[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return a, b
        above, fresh = self.top.tolist(), []

        def highest(x: int) -> int:
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
            x, y = highest(x), highest(y)
            if x != y:
                above[max(x, y)] = min(x, y)
                fresh.append(k)
        self.top = np.array(above)
        while (self.top[self.top] != self.top).any():
            self.top = self.top[self.top]
        return a[fresh], b[fresh]


def _in_cells(members: DataFrame, sizes: DataFrame, group: str, block: int, name: str) -> DataFrame:
    """``members`` with ``cell``: groups of over ``block`` rows (``n`` in ``sizes``) are cut by ``name`` into
    blocks of about that size, and each two blocks share a cell."""
    sizes = sizes.select(group, F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64(name, F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (spread_join(members, sizes, group).withColumn("mine", mine).withColumn("other", other)
            .withColumn("cell", F.xxhash64(group, F.least("mine", "other"), F.greatest("mine", "other")))
            .drop("mine", "other", "blocks"))


def _family_cells(members: DataFrame, block: int, guides: int = 16) -> DataFrame:
    """Members (``component``, ``key``) with ``cell``: each is in one block of its family, and the ``guides``
    with the lowest hashes are in all of them."""
    lots = F.xxhash64("key", F.lit(2))
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = spread_join(members, sizes, "component")
    first = dealt.where("blocks > 1").withColumn("__lot", F.row_number().over(Window.partitionBy("component").orderBy(lots, "key")))
    first = first.where(F.col("__lot") <= guides).drop("__lot").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    own = dealt.withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int"))
    return (own.unionByName(first).withColumn("cell", F.xxhash64("component", "block"))
            .select("component", "key", "cell").distinct())


def _apart_cells(members: DataFrame, linked: DataFrame, block: int) -> DataFrame:
    """Members of families with over ``block`` of them, with ``cell``, so that all who aren't linked to the
    largest group of their family meet everyone in it."""
    large = members.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > block)
    groups = (spread_join(members, large, "component")
              .join(linked.withColumnRenamed("component", "top"), "key", "left").withColumn("top", F.coalesce("top", "key")))
    largest = (groups.groupBy("component", "top").agg(F.count("*").alias("m")).groupBy("component")
               .agg(F.max(F.struct("m", "top")).alias("main")))
    groups = spread_join(groups, largest, "component").withColumn("apart", F.col("top") != F.col("main.top"))
    groups = groups.where(F.col("main.m") < F.col("n"))
    blocks, others = (F.ceil(c / block).cast("int") for c in (F.col("n"), F.col("n") - F.col("main.m")))
    deal = lambda n: F.pmod(F.xxhash64("key", F.lit(1)), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    as_member = groups.withColumn("row", deal(blocks)).withColumn("column", every(others))
    as_apart = groups.where("apart").withColumn("column", deal(others)).withColumn("row", every(blocks))
    return (as_member.unionByName(as_apart).withColumn("cell", F.xxhash64("component", "row", "column"))
            .select("component", "key", "cell").distinct())


def _cell_links(cells: DataFrame, order: list, columns: list[str],
                find: Callable[[pa.Table, np.ndarray, Links], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Links that ``find`` sees between rows of a cell, as ``a, b`` (keys), without those that add nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            keys = table.column("key").combine_chunks().dictionary_encode()
            if isinstance(keys, pa.ChunkedArray):
                keys = keys.combine_chunks()
            numbers = keys.indices.to_numpy()
            forest = Links(len(keys.dictionary))
            new = [forest.new(numbers[a], numbers[b]) for a, b in find(table, numbers, forest)]
            ends = [np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*new)] or [np.zeros(0, np.int64)] * 2
            return pa.RecordBatch.from_arrays([keys.dictionary.take(pa.array(x)) for x in ends], ["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            cell = table.column("cell").to_numpy()
            last = len(cell) - int(np.argmax(cell[::-1] != cell[-1])) if cell[0] != cell[-1] else 0
            if last:
                yield links(table.slice(0, last))
            rest = table.slice(last)
        if rest is not None and len(rest):
            yield links(rest)

    return (cells.select("cell", "key", *columns).repartition("cell").sortWithinPartitions("cell", *order)
            .mapInArrow(run, "a binary, b binary"))


def _alike(least: Fraction, differ: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with ``sizes`` elements together that differ in ``differ`` have a similarity of ``least``."""
    share, of = least.numerator, least.denominator
    return (share + of) * differ <= (of - share) * sizes


def _sketches_allow(least: Fraction, sketch_a: np.ndarray, sketch_b: np.ndarray, size_a: np.ndarray,
                    size_b: np.ndarray) -> np.ndarray:
    """Whether sets with these sketches (rows of 64-bit words) and sizes can have a similarity of ``least``.

    Certain for sets that were not halved. Of others, a similar pair is refused with a chance below 1e-13,
    about that of two shingles with the same hash.
    """
    halved_a, halved_b = _halvings(size_a), _halvings(size_b)
    apart = np.bitwise_count(sketch_a ^ sketch_b).sum(1, dtype=np.int64)
    fine = _alike(least, apart, size_a + size_b)
    some = np.flatnonzero(np.maximum(halved_a, halved_b))
    if not len(some):
        return fine
    sketch_a, sketch_b, halved_a, halved_b = (x[some] for x in (sketch_a, sketch_b, halved_a, halved_b))
    half, step = sketch_a.shape[1] // 2, halved_a - halved_b
    less, more = (np.where((step < 0)[:, None], x, y) for x, y in ((sketch_a, sketch_b), (sketch_b, sketch_a)))
    across = np.bitwise_count(less[:, :half] ^ more[:, :half] ^ more[:, half:]).sum(1, dtype=np.int64)
    buckets = np.where(step == 0, _SKETCH_BITS, _SKETCH_BITS // 2)
    # If as many shingles differ as may, each bit differs with chance p; the bound is Bernstein's for exp(-40).
    differ = float((1 - least) / (1 + least)) * (size_a + size_b)[some] / 2.0 ** np.maximum(halved_a, halved_b)
    p = (1 - np.exp(-2 * differ / buckets)) / 2
    most = buckets * p + 40 / 3 + np.sqrt((40 / 3) ** 2 + 80 * buckets * p * (1 - p))
    fine[some] = (np.where(step == 0, apart[some], across) <= most) | (np.abs(step) > 1)
    return fine


def _likely(least: Fraction, table: pa.Table, numbers: np.ndarray,
            forest: Links) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a list whose places and sketches allow the similarity asked for.

    Sets that earlier pairs have put into one family are not compared again.
    """
    cell, size, left = (table.column(c).to_numpy() for c in ("cell", "size", "left"))
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(cell), -1)
    at, step = np.arange(len(cell)), 1
    while len(at):
        at = at[at + step < len(cell)]
        # Lists are in falling order of what is left: once it is too little, all further sets are skipped.
        at = at[(cell[at + step] == cell[at]) & (left[at + step] >= least.numerator * size[at])]
        a, b = at, at + step
        fine = (left[a] >= least.numerator * size[b]) & (forest.top[numbers[a]] != forest.top[numbers[b]])
        a, b = a[fine], b[fine]
        fine = _sketches_allow(least, sketch[a], sketch[b], size[a], size[b])
        yield a[fine], b[fine]
        step += 1


def _similar(least: Fraction, table: pa.Table, numbers: np.ndarray,
             forest: Links) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a family's cell that are as similar as asked, by their differences to the first set."""
    cell = table.column("cell").to_numpy()
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sets = table.column("shingles")
    for first, last in zip(starts, np.append(starts[1:], len(cell))):
        whole = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets.slice(first, last - first)]
        sizes = np.array([len(s) for s in whole])
        apart = [np.setxor1d(whole[0], s, assume_unique=True) for s in whole]
        own = np.array([len(d) for d in apart])
        shingles, column = np.unique(np.concatenate(apart), return_inverse=True)
        row = np.repeat(np.arange(len(own)), own)
        shared = (np.bincount(column, minlength=1) > 1)[column] if len(column) else np.zeros(0, bool)
        column, row = column[shared], row[shared]
        both = np.zeros((len(own), len(own)))
        for low in range(0, len(shingles), 1 << 14):
            part = (column >= low) & (column < low + (1 << 14))
            if part.any():
                has = np.zeros((len(own), 1 << 14), np.float32)
                has[row[part], column[part] - low] = 1
                both += has @ has.T
        differ = own[:, None] + own[None, :] - 2 * both
        a, b = np.nonzero(np.triu(_alike(least, differ, sizes[:, None] + sizes[None, :]), 1))
        for some in (a == 0, a > 0):  # links with the pivot leave few others to add
            yield a[some] + first, b[some] + first


def _joined_up(links: DataFrame, most: int = 1 << 20) -> DataFrame:
    """``links`` with every key linked straight to the smallest that its links lead to within the same
    ``most`` links of a task."""
    def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        keys = pc.unique(pa.chunked_array([*table.column("a").chunks, *table.column("b").chunks]))
        keys = keys.take(pc.sort_indices(keys))
        forest = Links(len(keys))
        forest.new(*(pc.index_in(table.column(c), keys).to_numpy() for c in ("a", "b")))
        low = np.flatnonzero(forest.top != np.arange(len(keys)))
        return pa.RecordBatch.from_arrays([keys.take(pa.array(x)) for x in (low, forest.top[low])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= most:
                yield joined(held)
                held, n = [], 0
        if held:
            yield joined(held)

    return links.select("a", "b").mapInArrow(run, "a binary, b binary")


def components(links: DataFrame, most: int = 1 << 20) -> DataFrame:
    """``key, component`` for every end of ``links`` (``a``, ``b``): the smallest key that links lead to.

    Tasks first join up the links that they read; as these are stored in fewer files, the second pass
    sees more of them together. What still spans tasks goes on in turns: every key's larger neighbours
    and its smaller ones are linked to its smallest neighbour, until each key has one link, to a key
    without any. Every step is written, so that lost executors cost little.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "links")
    steps = count()
    ends = lambda rows: rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def stored(rows: DataFrame) -> DataFrame:
        step = f"{path}/{next(steps)}"
        rows.write.parquet(step)
        return spark.read.parquet(step)

    def unfinished(rows: DataFrame) -> int:
        roles = rows.select(F.col("a").alias("key"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            rows.select("b", F.lit(0), F.lit(1)))
        return roles.groupBy("key").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").count()

    links = stored(links)
    while True:
        links = stored(_joined_up(stored(_joined_up(links, most)), most))
        if not unfinished(links):
            break
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = stored(ends(spread_join(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(ends(spread_join(links, least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionAll(least.select("a", F.col("least").alias("b")))))
    return links.select(F.col("a").alias("key"), F.col("b").alias("component")).unionAll(
        links.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, list_block: int = 2048, family_block: int = 512, width: int = 3,
                    similarity: float = 0.9) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id that links lead to) of every row.

    Documents link when their sets of shingles of ``width`` words have a Jaccard similarity of
    ``similarity`` (over 0, at most 1) or more.
    Null texts and texts without words have empty sets and link with nothing. Repeated ids are told
    apart by their texts. A null id gets the component of its equals, and null if it has none.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select("doc_id", "text")
    limit = Fraction(str(similarity))
    counts = bucket_counts(docs.select("text"), partial(shingle_sets, width=width)).astype(np.uint32)
    path = scratch_path(spark, "shingles")
    profiles(docs, spark.sparkContext.broadcast(counts), width, limit).write.parquet(path)
    rows = spark.read.parquet(path)
    (rows.where("size > 0").groupBy("key", "size", "sketch")
     .agg(F.min("doc_id").alias("doc_id"), F.first("rare").alias("rare"))
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{path}-classes"))
    classes = spark.read.parquet(f"{path}-classes")

    shared_places(classes, 64 + int(counts.sum(dtype=np.int64) >> 22)).write.parquet(f"{path}-places")
    places = spark.read.parquet(f"{path}-places")
    owners = places.groupBy("shingle").agg(F.count("*").alias("n"))
    lists = (_in_cells(places, owners, "shingle", list_block, "number").join(classes.select("number", "key", "size", "sketch"), "number")
             .withColumn("left", limit.denominator * F.col("size")
                         - (limit.numerator + limit.denominator) * F.col("place")))
    families = components(_cell_links(lists, [F.desc("left"), "key"], ["size", "left", "sketch"],
                                     partial(_likely, limit)))

    # Only members of families need their whole sets again. Buckets of their keys tell most others apart
    # where the texts are, so neither the texts nor all sets are moved.
    wanted = spark.sparkContext.broadcast(bucket_counts(families.select("key"), _key_hashes) > 0)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - int(len(wanted.value)).bit_length() + 1)
        for batch in batches:
            found = {}
            for shingles in shingle_sets(batch.column(0), width):
                key = _key(shingles)
                if key not in found and wanted.value[np.frombuffer(key[:8], np.uint64)[0] >> shift]:
                    found[key] = shingles.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.binary())],
                                             ["key", "shingles"])

    sets = docs.select("text").mapInArrow(whole_sets, "key binary, shingles binary").dropDuplicates(["key"])
    sets.write.parquet(f"{path}-sets")
    sets = spark.read.parquet(f"{path}-sets")
    similar = lambda cells: _cell_links(cells.join(sets, "key"), ["key"], ["shingles"], partial(_similar, limit))
    similar(_family_cells(families, family_block)).write.parquet(f"{path}-links")
    links = spark.read.parquet(f"{path}-links")
    linked = components(links)
    apart = _apart_cells(families, linked, family_block)
    if not apart.isEmpty():
        linked = components(links.unionAll(similar(apart)))

    least = (linked.join(classes.select("key", "doc_id"), "key").groupBy("component").agg(F.min("doc_id").alias("least")))
    of_class = (classes.select("key", "doc_id").join(spread_join(linked, least, "component").select("key", "least"), "key", "left")
                .select("key", F.coalesce("least", "doc_id").alias("component_id")))
    full = spread_join(rows.where("size > 0").select("doc_id", "key", "size"), of_class, "key")
    return (full.select("doc_id", F.col("size").alias("n_shingles"), "component_id")
            .unionAll(rows.where("size = 0").select("doc_id", "size", "doc_id")))

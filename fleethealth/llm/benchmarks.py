"""Benchmark passages in a corpus, found through a positional inverted index.

The index is made of segments: runs of whole documents with, for every word, the sorted list of
its places. A segment is one row of a Parquet table, so tasks build and search segments by
themselves. A phrase is found by starting from the list of its rarest word, moved back by the
word's offset, and keeping the places that the lists of its other words share, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.llm.words import ALPHANUMERIC, word_hashes

SEGMENT_WORDS = 1 << 21


def build_index(docs: DataFrame, path: str, words: int = SEGMENT_WORDS) -> None:
    """Write the segments of ``docs`` (``doc_id``, ``text``) below ``path``.

    Words are runs of ASCII letters and digits and of other characters, A-Z taken as a-z. Null texts
    have no words. A segment closes at about ``words`` words; one long text makes a larger one.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ids, hashes, counts, number = [], [], [], 0

        def packed() -> pa.RecordBatch:
            text = np.concatenate(hashes)
            # Stable, so the places of each word stay in order; a gap after each document keeps phrases inside it.
            starts = np.concatenate([[0], np.cumsum(np.concatenate(counts) + 1)]).astype(np.int64)
            places = np.arange(len(text)) + np.repeat(np.arange(len(starts) - 1), np.diff(starts) - 1)
            order = np.argsort(text, kind="stable")
            terms, first = np.unique(text[order], return_index=True)
            names = pa.concat_arrays(ids)
            row = [pa.array([f"{TaskContext.get().partitionId()}-{number}"]),
                   pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)]
            row += [pa.array([x.tobytes()]) for x in (starts, terms, np.append(first, len(text)).astype(np.int64),
                                                      places[order].astype(np.uint32))]
            return pa.RecordBatch.from_arrays(row, ["segment", "doc_ids", "starts", "terms", "lists", "places"])

        for batch in batches:
            names = batch.column(0)
            for first, found, at in word_hashes(batch.column(1), ALPHANUMERIC):
                ids.append(names.slice(first, len(at) - 1))
                hashes.append(found)
                counts.append(np.diff(at))
                if sum(map(len, hashes)) >= words:
                    yield packed()
                    ids, hashes, counts, number = [], [], [], number + 1
        if ids:
            yield packed()

    schema = (f"segment string, doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, starts binary, "
              "terms binary, lists binary, places binary")
    docs.select("doc_id", "text").mapInArrow(segments, schema).write.option("compression", "zstd").parquet(path)


class Segment:
    """Word lists of one segment."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.starts, self.lists = (np.frombuffer(row[c].as_buffer(), np.int64) for c in ("starts", "lists"))
        self.terms = np.frombuffer(row["terms"].as_buffer(), np.uint64)
        self.places = np.frombuffer(row["places"].as_buffer(), np.uint32)

    def find_terms(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the words' lists, -1 for words that don't occur."""
        if not len(self.terms):
            return np.full(words.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def places_of(self, term: int) -> np.ndarray:
        return self.places[self.lists[term]:self.lists[term + 1]].astype(np.int64)

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Places where the terms follow each other."""
        sizes = self.lists[terms + 1] - self.lists[terms]
        starts = None
        for k in np.argsort(sizes, kind="stable"):
            moved = self.places_of(terms[k]) - k
            if starts is None:
                starts = moved
            else:
                at = np.minimum(np.searchsorted(moved, starts), len(moved) - 1)
                starts = starts[moved[at] == starts]
            if not len(starts):
                break
        return starts

    def near(self, terms: np.ndarray, within: int) -> np.ndarray:
        """Places of the rarest term that have every other term at most ``within`` words away in the
        same document."""
        terms = terms[np.argsort(self.lists[terms + 1] - self.lists[terms], kind="stable")]
        places = self.places_of(terms[0])
        doc = np.searchsorted(self.starts, places, "right")
        for term in terms[1:]:
            others = np.concatenate([[-1 << 40], self.places_of(term), [1 << 40]])
            after = np.searchsorted(others, places)
            close = np.zeros(len(places), bool)
            for at in (after, after - 1):
                close |= ((np.abs(others[at] - places) <= within)
                          & (np.searchsorted(self.starts, others[at], "right") == doc))
            places, doc = places[close], doc[close]
        return places


def _hashed(items: DataFrame) -> DataFrame:
    """Word hashes of whole items as ``item_id`` and ``words``, 8 bytes for each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, at in word_hashes(batch.column(1), ALPHANUMERIC):
                words = pa.array([hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(words)), words], ["item_id", "words"])

    return items.mapInArrow(run, "item_id string, words binary")


class Passages:
    """The words of some items end to end, and where their windows begin."""

    def __init__(self, items: pa.Table, window: int):
        words = items.column("words").to_pylist()
        self.names = items.column("item_id").to_pylist()
        self.words = np.frombuffer(b"".join(words), np.uint64)
        self.bounds = np.cumsum([0] + [len(w) // 8 for w in words])
        self.window = window

    def found_in(self, segment: Segment) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """Length, places and owners of every window that occurs in ``segment``."""
        terms = segment.find_terms(self.words)
        known = np.concatenate([[0], np.cumsum(terms >= 0)])
        sizes = np.diff(self.bounds)
        at = np.arange(len(terms))
        size = np.minimum(np.repeat(sizes, sizes), self.window)
        # A window lies within its item, and the segment knows all of its words.
        whole = at + size <= np.repeat(self.bounds[1:], sizes)
        starts = at[whole & (known[np.minimum(at + size, len(terms))] - known[at] == size)]
        for n in np.unique(size[starts]):
            same = starts[size[starts] == n]
            for part in np.array_split(same, -(-len(same) // 100_000)):
                phrases, which = np.unique(terms[part[:, None] + np.arange(n)], axis=0, return_inverse=True)
                by_phrase = np.split(part[np.argsort(which, kind="stable")], np.cumsum(np.bincount(which))[:-1])
                for phrase, places in zip(phrases, by_phrase):
                    found = segment.phrase(phrase)
                    if len(found):
                        owners = {self.names[i] for i in np.searchsorted(self.bounds, places, "right") - 1}
                        yield int(n), found, owners - {None}


def find_passages(spark: SparkSession, path: str, items: DataFrame, window: int = 10,
                  block_bytes: int = 16 << 20) -> DataFrame:
    """Search the index at ``path`` for every run of ``window`` words of ``items`` (``item_id``, ``text``).

    An item with fewer words is one shorter run; one without words has none. Returns for every
    document of the index ``doc_id``, ``n_words``, ``hits`` (numbers of the words, from 0, inside any
    occurrence) and ``items`` (ids, as strings, of the items that occur). Items with a null id make
    hits too, but aren't listed. Executors hash the words of the items. The hashes are broadcast in
    blocks of about ``block_bytes`` of text, and each block meets all segments.
    """
    index = spark.read.parquet(path)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()

    def search(passages) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    segment = Segment({name: batch.column(name)[k] for name in batch.schema.names})
                    hits: dict[int, set] = {}
                    named: dict[int, set] = {}
                    for n, starts, owners in passages.value.found_in(segment):
                        for doc, start in zip(np.searchsorted(segment.starts, starts, "right") - 1, starts):
                            at = int(start - segment.starts[doc])
                            hits.setdefault(int(doc), set()).update(range(at, at + n))
                            named.setdefault(int(doc), set()).update(owners)
                    docs = len(segment.starts) - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("segment")[k], docs), pa.array(np.arange(docs, dtype=np.int32)),
                         segment.doc_ids.values, pa.array(np.diff(segment.starts) - 1),
                         pa.array([sorted(hits.get(d, ())) for d in range(docs)], pa.list_(pa.int32())),
                         pa.array([sorted(named.get(d, ())) for d in range(docs)], pa.list_(pa.string()))],
                        ["segment", "row", "doc_id", "n_words", "hits", "items"])

        return index.mapInArrow(run, f"segment string, row int, doc_id {kind}, n_words bigint, "
                                     "hits array<int>, items array<string>")

    found = []
    for number in range(blocks):
        part = _hashed(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)).toArrow()
        found.append(search(spark.sparkContext.broadcast(Passages(part, window))))
    return (reduce(DataFrame.unionAll, found).groupBy("segment", "row")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                 F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .drop("segment", "row"))


def find_near(spark: SparkSession, path: str, words: str, within: int) -> DataFrame:
    """Documents of the index at ``path`` that hold all ``words`` close together.

    Returns ``doc_id`` and ``places``: where (in words, from 0) the rarest of the words stands with every
    other one at most ``within`` words away. Without any words, or if one occurs nowhere, there are no rows.
    """
    asked = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h, _ in word_hashes(pa.array([words]), ALPHANUMERIC))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                segment = Segment({name: batch.column(name)[k] for name in batch.schema.names})
                terms = segment.find_terms(asked)
                if not len(terms) or (terms < 0).any():
                    continue
                places = np.sort(segment.near(terms, within))
                docs, first = np.unique(np.searchsorted(segment.starts, places, "right") - 1, return_index=True)
                if len(docs):
                    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(places)), pa.int32()),
                                                     pa.array(places - np.repeat(segment.starts[docs], np.diff(np.append(first, len(places))))))
                    yield pa.RecordBatch.from_arrays([segment.doc_ids.values.take(pa.array(docs)), lists], ["doc_id", "places"])

    index = spark.read.parquet(path)
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(run, f"doc_id {kind}, places array<bigint>")

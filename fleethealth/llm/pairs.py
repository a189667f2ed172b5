"""Byte-level BPE encoding and decoding as a reduction over a tree of text halves.

A long text is halved until its parts are short. Parts are encoded by themselves, and neighbours
are joined by encoding anew a window around their seam. The window grows on either side until it
ends at a blank after a non-blank: no split crosses such a place, so the tokens beyond it are the
same in the whole text. Joining is associative, so any tree gives the same ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleethealth.llm.tokens import FIRM_BOUNDARY, rank_encoding, text_encoder

LEAF = 8192


def _boundary_before(text: str, start: int, seam: int) -> int:
    """Last firm boundary in text[start:seam], or ``start``."""
    size = 32
    while seam - size > start:
        found = [m.start() for m in FIRM_BOUNDARY.finditer(text, seam - size, seam)]
        if found:
            return found[-1]
        size *= 2
    return max((m.start() for m in FIRM_BOUNDARY.finditer(text, start + 1, seam)), default=start)


def _boundary_after(text: str, seam: int, end: int) -> int:
    """First firm boundary in text[seam + 1:end], or ``end``."""
    found = FIRM_BOUNDARY.search(text, seam + 1, end)
    return found.start() if found and found.start() < end else end


def encode_tree(text: str, encode, leaf: int = LEAF) -> list[int]:
    """Ids of ``text``; ``encode`` gives those of short parts."""

    def reduce(start: int, end: int) -> list[int]:
        if end - start <= leaf:
            return encode(text[start:end])
        seam = (start + end) // 2
        left, right = reduce(start, seam), reduce(seam, end)
        a, b = _boundary_before(text, start, seam), _boundary_after(text, seam, end)
        kept = len(left) - len(encode(text[a:seam]))
        return left[:kept] + encode(text[a:b]) + right[len(encode(text[seam:b])):]

    return reduce(0, len(text))


def decode_tree(ids: list[int], decode, leaf: int = LEAF) -> bytes:
    """Bytes of ``ids``: those of both halves end to end."""
    if len(ids) <= leaf:
        return decode(ids)
    half = len(ids) // 2
    return decode_tree(ids[:half], decode, leaf) + decode_tree(ids[half:], decode, leaf)


def encode(text: Column, content) -> Column:
    """Token ids of whole texts; null counts as empty. ``content`` broadcasts a rank file."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(content.value)
        # Arrays hold an id in 4 bytes, Python lists in about 40.
        return pa.array([np.array(encode_tree(t.as_py() or "", encoder), np.int32) for t in texts], pa.list_(pa.int32()))

    # Spark repeats a deterministic function for each use of its column; this one is to run once a text.
    return ids.asNondeterministic()(text)


def decode(ids: Column, content) -> Column:
    """Bytes of token ids; null gives no bytes."""

    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        decoder = rank_encoding(content.value).decode_bytes
        return pa.array([decode_tree(r.as_py() or [], decoder) for r in rows], pa.binary())

    return data(ids)

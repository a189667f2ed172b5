"""Vectorised word splitting and hashing over Arrow string arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_classes(separators: bytes | range | list[int]) -> np.ndarray:
    """Lookup table over byte values: True for bytes that belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words end at blanks and control blanks only.
BLANK_SEPARATED = byte_classes([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
ALPHANUMERIC = byte_classes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one mapping."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_ODD, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each begins and ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``size`` bytes; one long text makes a run of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_places(texts: pa.Array, classes: np.ndarray, size: int = 1 << 18
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, starts, ends, bounds) for runs of texts, with A-Z as a letter wherever a-z is.

    ``starts`` and ``ends`` hold the places of the words in ``bytes``; ``bounds`` holds where the words of
    each text begin in them, and the end.
    """
    classes = classes.copy()
    classes[0x41:0x5B] = classes[0x61:0x7B]
    data, bounds = utf8_buffers(texts)
    for first, last in slices(bounds, size):
        part = data[bounds[first]:bounds[last]]
        rows = bounds[first:last + 1] - bounds[first]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = classes[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = inside[:-1]
        before[rows] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(part) + 1, bool)
        after[:-1] = inside[1:]
        after[rows[1:][rows[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        yield first, part, starts, ends, np.searchsorted(starts, rows)


def word_hashes(texts: pa.Array, classes: np.ndarray,
                size: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, word hashes, bounds) for runs of texts, A-Z taken as a-z.

    ``bounds`` holds where the words of each text begin in ``word hashes``, and the end.
    """
    codes = _CODES.copy()
    codes[0x41:0x5B] = codes[0x61:0x7B]
    for first, part, starts, ends, bounds in word_places(texts, classes, size):
        up, down = powers_up_to(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:len(part)], out=sums[1:])
        yield first, mix((sums[ends] - sums[starts]) * down[starts]), bounds

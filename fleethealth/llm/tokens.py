"""Byte-level BPE encoding helpers shared by the token operators."""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fleethealth.llm.words import slices, utf8_buffers

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place that every split respects, wherever it started: a blank after a non-blank. Python counts
#: the separators U+001C to U+001F as blanks, while the split pattern does not.
FIRM_BOUNDARY = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")
#: Runs of so many blanks are encoded by themselves.
LONG_RUN = 50_000
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_RUN)
_BLANK_BEFORE_SPACE = re.compile(r"\s ")
#: The same for Arrow, whose \s stands for ASCII blanks alone.
_ARROW_BLANK_BEFORE_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}] "


class _Known(dict):
    """Ids of texts already encoded; forgets them all when full, so memory stays bounded."""

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        self.encode, self.limit = encode, limit

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[text] = ids
        return ids


class WordwiseEncoder:
    """Encodes whole texts by looking up each space with the word after it.

    The split pattern never joins a non-blank with a blank after it, so the ids of a text are
    those of its words end to end. Frequent words are encoded once per process. Texts with runs
    of blanks, where a split may fall inside the run, are encoded directly.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 800_000):
        self.encode = encode
        self.known = _Known(lambda word: encode(" " + word), limit)

    def __call__(self, text: str) -> np.ndarray:
        if _BLANK_BEFORE_SPACE.search(text):
            return np.frombuffer(self.encode(text), "<u4")
        first, *words = text.split(" ")
        return np.frombuffer(self.encode(first) + b"".join(map(self.known.__getitem__, words)), "<u4")

    def column(self, texts: pa.Array, size: int = 1 << 20) -> Iterator[np.ndarray]:
        """Ids of each of ``texts``, none of them null.

        Texts are taken ``size`` bytes at a time, so that arrays stay in the processor's cache, and each
        word in them is looked up once.
        """
        for start, end in slices(utf8_buffers(texts)[1], size):
            some = texts.slice(start, end - start)
            whole = pc.match_substring_regex(some, _ARROW_BLANK_BEFORE_SPACE)
            words = pc.split_pattern(pc.if_else(whole, "", some), " ")
            bounds, coded = words.offsets.to_numpy(), words.flatten().dictionary_encode()
            # First words have no space before them; a text that is encoded directly counts as one.
            firsts = pc.if_else(whole, some, pc.list_element(words, 0)).to_pylist()
            ids = [*map(self.known.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), *map(self.encode, firsts)]
            which = coded.indices.to_numpy().copy()
            which[bounds[:-1]] = np.arange(len(ids) - len(firsts), len(ids))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            counts = sizes[which]
            ends = np.cumsum(counts)
            places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends + counts, counts) + np.arange(ends[-1])
            yield from np.split(np.frombuffer(b"".join(ids), "<u4")[places], ends[bounds[1:-1] - 1])


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def vocabulary(spark: SparkSession, name: str, folder: str | None = None):
    """Broadcast a vocabulary file (a few MB at most), so executors need no copy of it."""
    return spark.sparkContext.broadcast(read_bytes(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


@lru_cache(maxsize=1)
def json_encoder(content: bytes) -> WordwiseEncoder:
    """Encoder of a byte-level BPE model in a tokenizers JSON file; special strings are ordinary text.

    Kept for the life of the process, so later tasks find the words that earlier ones met.
    """
    import regex
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    model = Tokenizer.from_str(content.decode()).model
    split = regex.compile(SPLIT_PATTERN).findall
    # The model names bytes by printable characters: printable ones by themselves, others from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in printable)}
    names = "".join(chr(others.get(b, b)) for b in range(256))
    assert set(names) == set(ByteLevel.alphabet())

    def piece(text: str) -> bytes:
        named, _ = codecs.charmap_decode(text.encode(), "strict", names)
        return array("I", [token.id for token in model.tokenize(named)]).tobytes()

    pieces = _Known(piece, 800_000)

    def encode(text: str) -> bytes:
        word = text.rstrip(".,;:!?")
        if word[1:].isalpha() and word[0] == " ":  # a space and letters are one piece, and marks after them another
            return pieces[word] + pieces[text[len(word):]] if len(word) < len(text) else pieces[text]
        return b"".join(map(pieces.__getitem__, split(text)))

    return WordwiseEncoder(encode)


@lru_cache(maxsize=2)
def rank_encoding(content: bytes, pattern: str = SPLIT_PATTERN):
    """tiktoken encoding of a rank file, without special tokens."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def text_encoder(content: bytes) -> Callable[[str], list[int]]:
    """Encodes whole texts by a rank file.

    Matching the split pattern fails on about a million blanks in a row, so such runs are taken out
    first. The pattern makes one piece of a run, but for its last blank if a word follows.
    """
    encode, encode_piece = rank_encoding(content).encode_ordinary, rank_encoding(content, "(?s:.+)").encode_ordinary

    def whole(text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return encode(text)
        ids, at = [], 0
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += encode(text[at:run.start()]) + encode_piece(text[run.start():end])
            at = end
        return ids + encode(text[at:])

    return whole


@lru_cache(maxsize=1)
def rank_encoder(content: bytes) -> WordwiseEncoder:
    """Encoder of a rank file."""
    encode = text_encoder(content)
    return WordwiseEncoder(lambda text: np.array(encode(text), "<u4").tobytes())

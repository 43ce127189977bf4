"""Packing documents into fixed-length token sequences with little padding.

A document's tokens, followed by an end token, are cut into pieces of a whole
window and a shorter rest. Whole windows are sequences of their own. The rests
are packed from their histogram of lengths alone (:func:`plan`): combinations
of two or three lengths that fill a window are enumerated, non-negative least
squares finds how often to repeat each so that the histogram is used up, the
repeat counts are rounded down, and what remains is packed greedily, longest
piece first. After M. Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). The histogram has one entry per length, so the
plan costs the same for any number of documents; pieces then find their place
by their number among the pieces of the same length.

Null and empty texts have the end token only. Repeated rows are packed like any
other. An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aerolog.llm.numbering import Runs, first_numbers
from aerolog.llm.store import map_arrow, settle, table

WINDOW = 1024
END = 0
# How the vocabulary's byte-level tokenizer splits text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A token never spans a single space between words, except as its first character.
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
REMEMBERED_WORDS = 1 << 18
# A name that the tokenizer reads as one token wherever it stands, and its id.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64-coded token and its id per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TokenIds(dict):
    """The ids of words as little-endian unsigned 32-bit numbers, each word encoded once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import tiktoken

        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encode(word), "<u4").tobytes()
        return ids

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text and the end token."""
        parts = []
        for part in (text or "").split(SPECIAL):
            first, *rest = BETWEEN_WORDS.split(part)
            parts.append(b"".join([self[first], *map(self.__getitem__, map(" ".__add__, rest))]))
        return SPECIAL_ID.to_bytes(4, "little").join(parts) + END.to_bytes(4, "little")


def cut(docs: DataFrame, ranks: dict[bytes, int], window: int = WINDOW,
        with_ids: bool = True) -> DataFrame:
    """Pieces of every document: doc_id, start, length, ids_crc32, doc_tokens and the ids.

    ``ids`` holds little-endian unsigned 32-bit numbers; without ``with_ids``
    it is null, for a layout alone. ``nth`` numbers the pieces of each length
    inside the ``task`` that cut them, which :func:`pack` builds on.
    """
    def pieces(batches):
        ids_of, task, seen = TokenIds(ranks), TaskContext.get().partitionId(), Counter()
        for b in batches:
            out = []
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                ids = ids_of.of(text)
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    length = len(piece) // 4
                    out.append((doc, at // 4, length, zlib.crc32(piece), len(ids) // 4, task,
                                seen[length], piece if with_ids else None))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(
                    zip(*out, strict=True) if out else [[]] * 8,
                    [pa.int64()] * 7 + [pa.binary()], strict=True)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "task long, nth long, ids binary")


def combinations(window: int) -> np.ndarray:
    """Pairs, and every sixteenth triple, of lengths that fill a window; 0 where there are two."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    triples = [(a, b, window - a - b) for a in range(1, window // 3 + 1)
               for b in range(a, (window - a) // 2 + 1, 16)]
    return np.array(pairs + triples, np.int64)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 500) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradient (Beck and Teboulle, 2009)."""
    def used(x):
        out = np.bincount(patterns.ravel(), np.repeat(x, 3), len(histogram))
        out[0] = 0
        return out

    bound = 3 * max(1.0, used(np.ones(len(patterns))).max())
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - (used(ahead) - histogram)[patterns].sum(axis=1) / bound)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, x = new + (last - 1) / t * (new - x), new
    return x


def plan(histogram: np.ndarray) -> tuple[Runs, int]:
    """The place of each numbered piece of each length, and the number of sequences.

    ``histogram[n]`` counts pieces of length ``n``; its last entry is the window.
    """
    window = len(histogram) - 1
    left, taken = histogram.astype(np.int64), np.zeros(window + 1, np.int64)
    runs, sequences = [], 0

    def repeat(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for n in lengths:
            runs.append((n, int(taken[n]), sequences, 1, offset))
            taken[n] += times
            left[n] -= times
            offset += n
        sequences += times

    def most(lengths: list[int]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in lengths)

    if left[window]:
        repeat([window], int(left[window]))
    patterns = combinations(window)
    wanted = repeat_counts(patterns, left.astype(float)).astype(np.int64)
    for i in np.argsort(-wanted, kind="stable"):
        if not wanted[i]:
            break
        lengths = [int(n) for n in patterns[i] if n]
        if times := min(int(wanted[i]), most(lengths)):
            repeat(lengths, times)
    while left.any():
        lengths, gap = [], window
        free = left.copy()
        while len(fitting := np.flatnonzero(free[:gap + 1])):
            lengths.append(int(fitting[-1]))
            free[lengths[-1]] -= 1
            gap -= lengths[-1]
        repeat(lengths, most(lengths))
    return Runs(runs), sequences


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """All pieces of one :func:`cut` with their sequence_id and their offset in that sequence.

    The ids are not shuffled: pieces are numbered where they were cut, and only
    the first number of every task and length is joined to them. Spark broadcasts
    that table while its files are small and shuffles by task and length beyond.
    """
    pieces = settle(pieces, "pieces")
    firsts = settle(first_numbers(pieces, "length"), "first-numbers")
    histogram = np.zeros(window + 1, np.int64)
    for r in firsts.groupBy("length").agg({"size": "sum"}).collect():  # one row per length
        histogram[r["length"]] = r["sum(size)"]
    runs, _ = plan(histogram)

    def columns(b: pa.RecordBatch) -> list:
        number = b.column("first").to_numpy() + b.column("nth").to_numpy()
        return [*b.columns[:6], *runs.lookup(b.column("length").to_numpy(), number)]

    numbered = pieces.join(firsts.drop("size"), ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "nth", "first")
    return map_arrow(numbered, "doc_id long, start long, length long, ids_crc32 long, "
                     "doc_tokens long, ids binary, sequence_id long, offset long", columns)


def default_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary of 50,000 tokens in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_layout(spark, tables_dir: str) -> DataFrame:
    """Sequence and offset of every piece of every document, with checksums of the ids."""
    return pack(cut(table(spark, tables_dir, "documents"), default_ranks(), with_ids=False)).drop("ids")

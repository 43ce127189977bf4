"""Spelling variants: rare words that differ from a much more frequent one by one letter.

Two words are near if one inserted, deleted or replaced code point makes them equal.
A word's form is its most frequent near word, if that occurs ``TIMES`` times as often
at least; following forms leads to the word's root.

Near words are found with a bit-sliced position index (:class:`PositionIndex`): for every
position and letter, a bit per word of the vocabulary tells whether the word has the
letter there. Reading a query letter by letter, a few operations on whole bitsets keep
two sets up to date: words that match so far, and words that match but for one error, at
the same position, one earlier or one later (after S. Wu and U. Manber, "Fast Text
Searching Allowing Errors", 1992).

Words that can be near meet in one group: cut into ``PIECES`` pieces, near words agree
before and behind the piece with the error (:func:`group_keys`). A group differs in one
short piece only, so its size depends on the alphabet, not on how many texts there are.

Null texts have no words. A table without words gives an empty result. Counting treats
repeated rows as further occurrences. Words may have any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.store import settle

LEAST_LENGTH, LEAST_COUNT, TIMES = 7, 2, 10
PIECES = 4
# Letters indexed at once, as words times the longest one's length; a larger group is indexed whole.
INDEXED_LETTERS = 10_000
# Bits of a set that all queries of one pass hold.
QUERIED_BITS = 2 ** 24
FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()),
                   ("form_n", pa.int64())])
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """doc_id and word of every long enough run of letters up to U+00FF, with A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}+"), F.lit(0))
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", CAPITALS, CAPITALS.lower()))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.coalesce(lower, "word"))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH,
               least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n of the words that are long and frequent enough."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def group_keys(word: str) -> Iterator[tuple[int, int, int]]:
    """(key, shorter, end) of the groups in which a word meets all near words.

    ``shorter`` is the smaller length of the two near words and decides where they are
    cut. The key stands for the letters before a piece and those behind its ``end``.
    """
    for shorter in (len(word) - 1, len(word)):
        for first, end in pairwise(i * shorter // PIECES for i in range(PIECES + 1)):
            if first < end:
                around = f"{shorter} {first} {word[:first]} {word[len(word) - shorter + end:]}"
                yield xxhash.xxh64_intdigest(around) >> 1, shorter, end


def bitset(flags: np.ndarray) -> np.ndarray:
    """Flags along the last axis as bits of 64-bit integers."""
    packed = np.packbits(flags, axis=-1)
    filled = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    filled[..., :packed.shape[-1]] = packed
    return filled.view(np.uint64)


class PositionIndex:
    """Bitsets over words: who has which letter at which position."""

    def __init__(self, words: list[str]) -> None:
        self.lengths = np.array([len(w) for w in words])
        # Two positions more than the longest word has; code 0 stands behind a word's end.
        codes = np.zeros((len(words), self.lengths.max() + 2), np.uint32)
        for row, word in zip(codes, words, strict=True):
            row[:len(word)] = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        letters, numbers = np.unique(codes, return_inverse=True)
        self.letters = numbers.reshape(codes.shape)
        self.has = np.stack([bitset(self.letters.T == i) for i in range(len(letters))], axis=1)

    def near(self, rows: np.ndarray, shorter: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each of these rows' words, the words one error away.

        Only pairs count whose smaller length is ``shorter`` and that first differ before
        ``ends``; an end at ``shorter`` includes a letter appended to the word.
        """
        lengths, queries = self.lengths[rows], self.letters[rows]
        none = np.zeros((len(rows), self.has.shape[2]), np.uint64)
        # Words that agree with the letters read so far: with no error, or with one
        # letter replaced, missing in the word, or added in the word.
        exact, replaced, missing, added = ~none, none, none, none
        agree, found = none.copy(), none.copy()
        for at in range(lengths.max() + 1):
            here = (ends == at) & (ends < shorter)
            agree[here] = exact[here]
            for same in {(n, s) for n, s in zip(lengths, shorter, strict=True) if n == at}:
                done = (lengths == same[0]) & (shorter == same[1])
                size = [bitset(self.lengths == at + more) for more in (-1, 0, 1)]
                found[done] = missing[done] & size[0] if at > same[1] else (
                    replaced[done] & size[1] | (added[done] | exact[done]) & size[2])
            letter = queries[:, at]
            match = self.has[at, letter]
            replaced = replaced & match | exact & ~match
            missing = missing & self.has[at - 1, letter] | exact
            added = (added | exact) & self.has[at + 1, letter]
            exact = exact & match
        return found & ~agree


def near_words(rows: pa.Table) -> pa.RecordBatch:
    """For rows with near words in their group: how many, and the most frequent one."""
    words, counts = rows.column("word").to_pylist(), rows.column("n").to_pylist()
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    words, counts = [words[i] for i in order], [counts[i] for i in order]
    keys, shorter, ends = (rows.column(c).to_numpy()[order] for c in ("key", "shorter", "end"))
    index, found = PositionIndex(words), []
    for part in np.array_split(np.arange(len(words)), -(-len(words) ** 2 // QUERIED_BITS)):
        near = index.near(part, shorter[part], ends[part]) & bitset(keys[part][:, None] == keys)
        number = np.bitwise_count(near).sum(axis=1)
        for i in np.flatnonzero(number):
            best = np.unpackbits(near[i].view(np.uint8)).argmax()
            found.append((words[part[i]], int(number[i]), words[best], counts[best]))
    return pa.RecordBatch.from_pylist(
        [dict(zip(FOUND.names, row, strict=True)) for row in found], schema=FOUND)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in tables of whole groups; rows alone in their group are left out."""
    waiting = None
    for batch in chain(batches, (None,)):
        if batch is not None:
            new = pa.Table.from_batches([batch])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
        if waiting is None or not len(waiting):
            continue
        keys = waiting.column("key").to_numpy()
        # The last group may go on in the next batch.
        complete = len(keys) if batch is None else np.searchsorted(keys, keys[-1])
        new_key = np.r_[True, keys[1:complete] != keys[:complete - 1], True][:complete + 1]
        several = waiting.slice(0, complete).filter(pa.array(~(new_key[:-1] & new_key[1:])))
        waiting = waiting.slice(complete)
        starts = np.flatnonzero(np.diff(several.column("key").to_numpy(), prepend=-1))
        sizes = pc.utf8_length(several.column("word")).to_numpy()
        first, longest = 0, 0
        for start, end in pairwise([*starts, len(sizes)]):
            longest = max(longest, sizes[start:end].max())
            if first < start and (end - first) * longest > INDEXED_LETTERS:
                yield several.slice(first, start - first)
                first, longest = start, sizes[start:end].max()
        if first < len(sizes):
            yield several.slice(first)


def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once for every group it belongs to."""
    for batch in batches:
        groups = [[*group_keys(w)] for w in batch.column("word").to_pylist()]
        rows = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        keys = np.array([*chain.from_iterable(groups)], np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, *map(pa.array, keys.T)],
                                         ["word", "n", "key", "shorter", "end"])


def variants(known: DataFrame, times: int = TIMES) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of a :func:`vocabulary`.

    ``times`` must be above 1, so that forms lead to ever more frequent words.
    """
    known = settle(known.select("word", "n"), "vocabulary")
    keyed = known.mapInArrow(with_keys, "word string, n long, key long, shorter long, end long")
    found = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: map(near_words, whole_groups(batches)),
        "word string, n_near long, form string, form_n long")
    best = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    much = -F.col("best.n") >= times * F.col("n")
    formed = settle(known.join(best, "word", "left").select(
        "word", F.when(much, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(much, -F.col("best.n")).alias("form_n")), "word-forms")
    return formed.join(roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(formed: DataFrame) -> DataFrame:
    """word and root of every word with a form; each round follows twice as many forms."""
    known = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = settle(known.join(further, "root", "left"), "word-roots")
        known = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return known

"""Near-duplicates by SimHash fingerprints, found through Golay-code keys.

A text's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it set (:func:`fingerprints`). Two fingerprints are
linked when they differ in at most two bits, and documents are grouped by
reachability over links (:func:`groups`).

Links are found by fuzzy hashing with the binary Golay code of length 23, in
which every 23-bit word is within three bits of exactly one code word. A
fingerprint is cut into three segments. At most two differing bits leave one
segment equal, and the segment after it differs in two bits at most. For that
segment every code word reached by decoding it or any word one bit away is a
key (one to six of them): two segments at distance two have a word between
them, one bit from each, and so share its code word. A join key is thus the
equal segment plus one code word index of the next, about 33 bits, and no link
is missed. Candidates are verified on the whole fingerprint.

Equal fingerprints are merged before the search. A key shared by more than
``crowd`` fingerprints is not joined with itself; its fingerprints instead
meet at the words one bit away from them, which links any two at distance two
with work in proportion to their number.

Null and empty texts have fingerprint zero and are linked like any other. A
row with a null doc_id takes part, but never gives its group an id unless all
of the group's ids are null. Repeated rows share a group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.components import connected
from aerolog.llm.store import map_arrow, settle, table

SEED = 42
BLOCK = 1 << 16
# First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        size = min(BLOCK, n - start)
        h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED, size)), "<u8", size)
        ones += np.unpackbits(h.view(np.uint8).reshape(size, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint (as a signed long) and a hash of the text of every row."""
    return map_arrow(docs.select("doc_id", "text", F.xxhash64("text")),
                     "doc_id long, fingerprint long, text_hash long",
                     lambda b: [b.column(0), [fingerprint(t, shingle_words)
                                              for t in b.column(1).to_pylist()], b.column(2)])


def _remainders(bits: int) -> np.ndarray:
    """Remainder modulo the generator polynomial of every word of up to ``bits`` bits."""
    out = np.zeros(1 << bits, np.int64)
    for i in range(bits):
        r = 1 << i
        for k in range(i, 10, -1):
            if r >> k & 1:
                r ^= GENERATOR << (k - 11)
        out[1 << i:2 << i] = out[:1 << i] ^ r
    return out


class Golay:
    """Decoder of 23-bit words to the index of the nearest code word."""

    def __init__(self) -> None:
        self.low, self.high = _remainders(12), _remainders(23)[::1 << 12]
        self.error = np.zeros(1 << 11, np.int64)
        flips = [1 << i for i in range(23)]
        for a in range(23):
            for b in range(a, 23):
                for c in range(b, 23):
                    # Repeated positions make the errors of one and two bits.
                    word = flips[a] | flips[b] | flips[c]
                    self.error[self.remainder(np.int64(word))] = word

    def remainder(self, words):
        return self.low[words & 0xFFF] ^ self.high[words >> 12]

    def index(self, words: np.ndarray) -> np.ndarray:
        """A code word is given by its upper twelve bits."""
        return (words ^ self.error[self.remainder(words)]) >> 11


def join_keys(prints: np.ndarray, code: Golay) -> tuple[np.ndarray, np.ndarray]:
    """Keys and, for each, the position of its fingerprint."""
    prints = prints.view(np.uint64)
    parts = [((prints >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64)
             for s, w in SEGMENTS]
    keys, rows = [], []
    for i, equal in enumerate(parts):
        near = parts[(i + 1) % 3]
        around = [near] + [near ^ (1 << k) for k in range(SEGMENTS[(i + 1) % 3][1])]
        index = np.sort(np.stack([code.index(x) for x in around], axis=1), axis=1)
        new = np.ones(index.shape, bool)
        new[:, 1:] = index[:, 1:] != index[:, :-1]
        row, _ = np.nonzero(new)
        keys.append((i << 34) | (equal[row] << 12) | index[new])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def links(prints: DataFrame, crowd: int = 32) -> DataFrame:
    """Enough links (a, b) of distinct fingerprints to connect all at distance two or less."""
    code = Golay()

    def keyed(batches):
        for b in batches:
            values = b.column(0).to_numpy()
            keys, rows = join_keys(values, code)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])],
                                             names=["key", "fingerprint"])

    keys = settle(prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long"),
                  "fuzzy-keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = settle(keys.join(shared, "key"), "shared-keys")

    few = shared.where(F.col("members") <= crowd)
    pairs = (few.select("key", F.col("fingerprint").alias("a"))
             .join(few.select("key", F.col("fingerprint").alias("b")), "key")
             .where("a < b and bit_count(a ^ b) <= 2").select("a", "b"))

    many = shared.where(F.col("members") > crowd).select("fingerprint").distinct()
    between = many.select("fingerprint", F.explode(F.array(
        F.col("fingerprint"), *(F.expr(f"fingerprint ^ shiftleft(1L, {k})") for k in range(64))
    )).alias("word"))
    meeting = between.groupBy("word").agg(F.min("fingerprint").alias("a"),
                                          F.max("fingerprint").alias("last")).where("a < last")
    met = (between.join(meeting.select("word", "a"), "word").where("a <> fingerprint")
           .select("a", F.col("fingerprint").alias("b")))
    return pairs.unionByName(met).distinct()


def groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint, component_id (smallest doc_id of the group) and text_hash of every row."""
    rows = settle(fingerprints(docs, shingle_words), "fingerprints")
    distinct = settle(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")),
                      "distinct-fingerprints")
    parts = settle(connected(links(distinct)), "fingerprint-groups")
    rooted = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = settle(rooted.join(smallest, "root").select("fingerprint", "component_id"),
                   "named-fingerprints")
    return rows.join(named, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "text_hash")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The documents without near-duplicates of an earlier doc_id, with all their columns.

    Of rows that repeat a doc_id and its text, one stays. If one doc_id has several texts,
    each is judged for itself, and those near each other all stay. Documents without a
    doc_id stay.
    """
    found = groups(docs, shingle_words).where("doc_id is not null").groupBy(
        F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_text")).agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
    # Only the rows to act on are written: while they are few, Spark broadcasts
    # them by the size of their files and leaves the texts where they are.
    found = settle(found.where("dropped_id <> component_id or copies > 1").select(
        "dropped_id", "dropped_text", F.expr("dropped_id <> component_id").alias("later")), "copies-to-drop")

    def same(rows: DataFrame) -> Column:
        return (docs["doc_id"] == rows["dropped_id"]) & (F.xxhash64(docs["text"]) == rows["dropped_text"])

    later, again = found.where("later"), found.where("not later")
    rest = docs.join(later, same(later), "left_anti")
    if again.isEmpty():
        return rest
    return rest.join(again, same(again), "left_anti").unionByName(
        rest.join(again, same(again), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    return groups(table(spark, tables_dir, "documents")).drop("text_hash").withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

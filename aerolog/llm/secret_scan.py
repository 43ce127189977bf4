"""Secrets in texts: known forms, and strings that look random rather than written.

Known forms (``KNOWN``) are values assigned to names such as "password", access keys and
long lower-case hexadecimal numbers. They are always reported.

Other strings of ``LEAST_LENGTH`` characters or more that hold letters and digits count if
they look random. A string's encoding is the smallest of ``ALPHABETS`` with all its
characters. It passes the randomness battery if none of these would be unusual (``UNUSUAL``
standard deviations away) for random characters of this encoding:

- the chi-squared statistic of how evenly it uses the alphabet,
- the number of runs of small letters, capitals and digits,
- the serial correlation of neighbouring characters' places in the alphabet.

Short written names may pass by chance. In names the kind of character changes at no more
than ``WRITTEN_CHANGES`` of all places, so Chernoff's bound for as many changes as a string
has limits the chance that it was written; its negative logarithm is the string's
``surprise`` in bits. Over all texts, the Benjamini-Hochberg procedure finds for each class
of lengths how surprising a string must be so that of those reported at most
``FALSE_SHARE`` are expected to be written.

All steps are built-in functions of Spark. Positions are code points, the end is exclusive.
Null and empty texts have no secrets, an empty table gives an empty result, and every row
gives one, also if repeated. Only doc_id and text are read.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.store import settle, table

NAMED = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]"
# Pattern of each kind, and one that a match must also have.
KNOWN = {"assign": (NAMED + "++", NAMED + r"{12,}+\z"), "access": ("AKIA[A-Z0-9]{14,}+", ""),
         "hex": ("[0-9a-f]{16,}+", "")}
LEAST_LENGTH = 20
STRING = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}+"
ALPHABETS = (
    digits + "abcdef", digits + "ABCDEF", ascii_uppercase + "234567", digits + ascii_lowercase,
    digits + ascii_uppercase, digits + ascii_uppercase + ascii_lowercase,
    ascii_uppercase + ascii_lowercase + digits + "+/", ascii_uppercase + ascii_lowercase + digits + "-_",
    ascii_uppercase + ascii_lowercase + digits + "+/-_")
# Three two-sided tests, together at 1%.
UNUSUAL = 2.94
WRITTEN_CHANGES = 1 / 8
FALSE_SHARE = 0.01
# More bits of surprise count as this many.
MOST_BITS = 400
BLOCK = 256


def running_totals(numbers: str) -> Column:
    """Sums of a column's array up to each element.

    Added up in blocks, because appending to an array copies it.
    """
    def last(array: Column) -> Column:
        return F.element_at(array, -1)

    def add(parts: Column, block: Column) -> Column:
        return F.array_append(parts, F.aggregate(
            block, F.array(last(last(parts))), lambda sums, x: F.array_append(sums, last(sums) + x)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: F.slice(numbers, i, BLOCK))
    zero = F.array(F.array(F.lit(0).cast("long")))
    return F.flatten(F.transform(F.aggregate(blocks, zero, add), lambda part: F.slice(part, 2, BLOCK)))


def with_matches(docs: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Add the column ``kind``: start, end and word of each match in text, from left to right."""
    words = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    # The texts between matches tell where these are.
    steps = F.zip_with("_words", F.slice(F.split("text", pattern, -1), 1, F.size("_words")),
                       lambda word, before: (F.length(before) + F.length(word)).cast("long"))
    match = F.zip_with("_words", "_ends", lambda word, end: F.struct(
        (end - F.length(word)).alias("start"), end.alias("end"), word.alias("word")))
    return (docs.withColumn("_words", words)
            .withColumn("_steps", F.when(F.size("_words") > 0, steps).otherwise(F.array().cast("array<long>")))
            .withColumn("_ends", running_totals("_steps"))
            .withColumn(kind, match).drop("_words", "_steps", "_ends"))


def changes_of_kind(alphabet: str) -> tuple[float, float]:
    """Mean and variance, per pair of neighbours, of changes between kinds in random characters."""
    kinds = [sum(c in kind for c in alphabet) for kind in (ascii_lowercase, ascii_uppercase, digits)]
    same, thrice = (sum((k / sum(kinds)) ** power for k in kinds) for power in (2, 3))
    return 1 - same, same - same ** 2 + 2 * (thrice - same ** 2)


def battery(strings: Column) -> Column:
    """Add whether each string ``passes``, its ``surprise`` in whole bits and its ``size`` class."""
    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)

    def of_encoding(values) -> Column:
        return F.array(*map(F.lit, values))

    first = F.lit(len(ALPHABETS))
    every = ascii_lowercase + ascii_uppercase + digits + "+/-_"
    kinds = "a" * 26 + "A" * 26 + "0" * 10

    def encoding(word: Column) -> Column:
        fits = [F.when(word.rlike(f"\\A[{re.escape(a)}]+\\z"), i) for i, a in enumerate(ALPHABETS, 1)]
        return F.coalesce(*fits, first)

    strings = F.transform(strings, lambda s: s.withField("code", encoding(s["word"])).withField(
        "n", F.length(s["word"])).withField("kinds", F.translate(s["word"], every, kinds)))
    strings = F.transform(strings, lambda s: s.withField(
        "alphabet", F.element_at(of_encoding(ALPHABETS), s["code"])))
    strings = F.transform(strings, lambda s: s.withField(
        # Characters by how often the string has them, and each one's place in the alphabet.
        "squares", total(F.transform(F.split(s["alphabet"], ""), lambda c: F.pow(
            s["n"] - F.length(F.replace(s["word"], c, F.lit(""))), F.lit(2.0))))).withField(
        "places", F.transform(F.split(s["word"], ""), lambda c: F.instr(s["alphabet"], c).cast("double"))
    ).withField("changes", F.length(F.regexp_replace(s["kinds"], r"(.)\1*+", "$1")) - 1).withField(
        "pairs", F.length(s["kinds"]) - 1))
    strings = F.transform(strings, lambda s: s.withField("mean", total(s["places"]) / s["n"]).withField(
        "free", F.length(s["alphabet"]) - 1).withField("share", s["changes"] / s["pairs"]))
    strings = F.transform(strings, lambda s: s.withField(
        "spread", total(F.transform(s["places"], lambda x: F.pow(x - s["mean"], F.lit(2.0))))).withField(
        "together", total(F.zip_with(F.slice(s["places"], 1, s["n"] - 1), F.slice(s["places"], 2, s["n"] - 1),
                                     lambda x, y: (x - s["mean"]) * (y - s["mean"])))))

    def judge(s: Column) -> Column:
        free, pairs = s["free"], s["pairs"]
        uneven = (free + 1) / s["n"] * s["squares"] - s["n"]
        # Wilson and Hilferty's normal approximation of the chi-squared distribution.
        evenness = (F.pow(uneven / free, F.lit(1 / 3)) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free))
        mean, variance = (of_encoding(v) for v in zip(*map(changes_of_kind, ALPHABETS), strict=True))
        runs = (s["changes"] - pairs * F.element_at(mean, s["code"])) / F.sqrt(
            pairs * F.element_at(variance, s["code"]))
        serial = (s["together"] / s["spread"] + 1 / s["n"]) * F.sqrt(s["n"])
        written, share = WRITTEN_CHANGES, s["share"]
        bits = pairs * (share * F.log2(share / written) + F.when(share < 1, (1 - share) * F.log2(
            (1 - share) / (1 - written))).otherwise(0.0))
        surprise = F.when(share > written, F.floor(F.least(bits, F.lit(float(MOST_BITS))))).otherwise(0)
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), surprise.cast("int").alias("surprise"),
            F.floor(F.log2(s["n"] / LEAST_LENGTH)).cast("int").alias("size"),
            F.greatest(*map(F.abs, (evenness, runs, serial))).__le__(UNUSUAL).alias("passes"))

    return F.transform(strings, judge)


def needed_surprise(tested: DataFrame) -> dict[int, int]:
    """The surprise that a string of each size class needs; none for classes without secrets."""
    counts = tested.select(F.explode("strings").alias("s")).groupBy("s.size", "s.surprise").agg(
        F.count("*").alias("all"), F.count_if("s.passes").alias("found"))
    own = Window.partitionBy("size")
    more = own.orderBy(F.desc("surprise"))
    chance = F.sum("all").over(own) * F.pow(F.lit(2.0), -F.col("surprise"))
    return dict(counts.select("size", "surprise", (chance <= FALSE_SHARE * F.sum("found").over(more)).alias(
        "enough")).where("enough").groupBy("size").agg(F.min("surprise")).collect())


def having(pattern: str) -> Callable[[Column], Column]:
    return lambda match: match["word"].rlike(pattern)


def spans(matches: Column, order: int, kind: str) -> Column:
    """The matches' places and their kind; ``order`` sorts kinds that start together."""
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"),
        F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and its ``secrets`` (start, kind, end) by start, for every row.

    Kinds are those of ``KNOWN`` and, without overlapping these, ``random``.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, (pattern, _) in KNOWN.items():
        found = with_matches(found, kind, pattern)
    found = with_matches(found, "strings", STRING)
    known = F.concat(*(spans(F.filter(kind, having(also)), order, kind)
                       for order, (kind, (_, also)) in enumerate(KNOWN.items())))
    mixed = F.filter("strings", lambda s: s["word"].rlike("[0-9]") & s["word"].rlike("[A-Za-z]") & ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    tested = settle(found.withColumn("known", known).withColumn("strings", mixed).select(
        "doc_id", "known", battery(F.col("strings")).alias("strings")), "tested-strings")

    needed = needed_surprise(tested)

    def random(s: Column) -> Column:
        return s["passes"] & reduce(or_, [(s["size"] == size) & (s["surprise"] >= least)
                                          for size, least in needed.items()], F.lit(False))

    others = spans(F.filter("strings", random), len(KNOWN), "random")
    return tested.select("doc_id", F.transform(F.array_sort(F.concat("known", others)), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("secrets"))


def secret_report(spark, tables_dir: str) -> DataFrame:
    """Counts per known kind, a digest of their spans and the list of all spans, per document."""
    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return find_secrets(table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, KNOWN),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

"""Quality rules whose cutoffs limit how many good documents are rejected.

Each document gets a few counts (:func:`measure`). A rule is a share made of
them, such as symbols per word, that is high in junk. On one half of the
labelled documents the usual upper limit of each rule among good documents is
taken; a document's strictness score is its largest share in units of these
limits. On the other half, one cutoff for the score is chosen per stratum
(:func:`fit_rules`): cutoffs are tried from the most lenient on, and one is
valid only while the exact binomial (Clopper-Pearson) upper bound of the share
of good documents above it stays below ``max_false_rejection``. The confidence
is divided by the number of strata (Bonferroni); within a stratum the fixed
order of the tests needs no further correction. Of the valid cutoffs the one
that separates the labelled documents best is used. A stratum with too few
labels for any valid cutoff rejects by the fixed base rules only.

Null text counts as empty: no words, so the base rules reject it. Null strata
form a stratum of their own. Repeated rows are judged alike. An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.store import map_arrow, settle, table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_marks", "n_capitals")
# The least upper limit of each rule; a rule no good document ever shows still
# needs a unit to be measured in.
LEAST_LIMITS = {"symbols": 0.05, "dup_lines": 0.1, "repeats": 0.1, "marks": 0.1, "capitals": 0.1}
# Cutoffs for the score, most lenient first.
CUTOFFS = tuple(2 ** (k / 4) for k in range(24, -1, -1))


def repeated_words(words: list[bytes]) -> int:
    """Words covered by windows of eight words that occur twice or more."""
    n = len(words)
    if n <= WINDOW:
        return 0
    h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        h = h[:-gap] * np.uint64(factor) + h[gap:]
    ordered = np.sort(h)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal hashes only propose windows; the words themselves decide.
    at = np.flatnonzero(np.isin(h, twice)).tolist()
    windows = [tuple(words[i:i + WINDOW]) for i in at]
    seen = Counter(windows)
    covered, end = 0, 0
    for i, window in zip(at, windows, strict=True):
        if seen[window] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``. Words end at ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            text.count("!") + text.count("?"), len(raw) - len(raw.translate(None, CAPITALS)))


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, stratum and the counts of every whole text."""
    return map_arrow(
        docs.select("doc_id", "text", F.col(stratum).cast("string").alias("stratum")),
        "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS),
        lambda b: [b.column(0), b.column(2),
                   *(np.array([text_counts(t) for t in b.column(1).to_pylist()], np.int64)
                     .reshape(-1, len(COUNTS)).T)])


def base_failed(n_words, n_repeat_words):
    """Too short, or mostly repeated; works on columns and on arrays."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def shares(counts: dict) -> dict:
    """The rules' shares, from a mapping of counts to columns or arrays."""
    words = counts["n_words"] + 1
    return {"symbols": counts["n_symbols"] / words, "marks": counts["n_marks"] / words,
            "repeats": counts["n_repeat_words"] / words,
            "dup_lines": counts["n_dup_lines"] / (counts["n_lines"] + 1),
            "capitals": counts["n_capitals"] / (counts["word_chars"] + 1)}


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    tiny, c, d = 1e-300, 1.0, 1 / max(1 - (a + b) * x / (a + 1), 1e-300)
    out = d
    for m in range(1, 100_000):
        for top in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + top * d
            d = 1 / (d if abs(d) > tiny else tiny)
            c = 1 + top / c
            c = c if abs(c) > tiny else tiny
            out *= c * d
        if abs(c * d - 1) < 1e-12:
            break
    return out


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(at most ``k`` of ``n``) for a share ``p``."""
    if k >= n or p <= 0:
        return 1.0
    if p >= 1:
        return 0.0
    a, b, x = n - k, k + 1, 1 - p
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log(p))
    if x < (a + 1) / (a + b + 2):
        return front * _beta_fraction(a, b, x) / a
    return 1 - front * _beta_fraction(b, a, p) / b


def upper_bound(k: int, n: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a share after ``k`` of ``n``, wrong at most ``error``."""
    low, high = k / n if n else 1.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if binomial_cdf(k, n, middle) > error else (low, middle)
    return high


def choose_cutoff(good: list[int], bad: list[int], max_false_rejection: float,
                  error: float, cost_ratio: float = 10.0) -> float:
    """The valid cutoff with the lowest cost, or infinity.

    ``good[i]`` and ``bad[i]`` count the documents whose score passes
    ``CUTOFFS[i]`` but no more lenient one; the last entry counts the rest.
    A rejected good document costs as much as ``cost_ratio`` kept bad ones.
    """
    n, rejected, caught = sum(good), 0, 0
    best, least = math.inf, float(sum(bad))
    for cutoff, g, b in zip(CUTOFFS, good, bad, strict=False):
        rejected, caught = rejected + g, caught + b
        if not n or upper_bound(rejected, n, error) > max_false_rejection:
            break
        cost = cost_ratio * rejected + sum(bad) - caught
        if cost < least:
            best, least = cutoff, cost
    return best


@dataclass
class Rules:
    """Fitted limits by rule, and cutoffs by stratum."""

    limits: dict[str, float]
    cutoffs: dict[str | None, float]

    def score(self, counts: dict) -> np.ndarray:
        return np.max([v / self.limits[k] for k, v in shares(counts).items()], axis=0)

    def kept(self, counts: dict, strata: list[str | None]) -> np.ndarray:
        cutoff = np.array([self.cutoffs.get(s, math.inf) for s in strata], float)
        return (~base_failed(counts["n_words"], counts["n_repeat_words"])
                & (self.score(counts) <= cutoff))


def fit_rules(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
              error: float = 0.05) -> Rules:
    """Limits and cutoffs from all labelled documents; only counts reach the driver.

    ``labels`` has doc_id and quality (1 good, 0 bad). The statement made is:
    with probability ``1 - error``, in no stratum does the chosen cutoff
    reject more than ``max_false_rejection`` of the good documents.
    """
    judged = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("good"))
    rules = shares({c: F.col(c) for c in COUNTS})
    known = (measured.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
             .join(judged, "doc_id")
             .select("stratum", "good", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"),
                     *(v.alias(k) for k, v in rules.items())))
    usual = known.where("half = 0 and good = 1").agg(
        *(F.percentile_approx(k, 0.99, 10_000).alias(k) for k in rules)).first()
    limits = {k: max(usual[k] or 0.0, LEAST_LIMITS[k]) for k in rules}
    score = F.greatest(*(F.col(k) / limits[k] for k in rules))
    place = sum((score <= c).cast("int") for c in CUTOFFS)
    counts: dict[str | None, tuple[list[int], list[int]]] = {}
    for r in (known.where("half = 1").groupBy("stratum", "good", place.alias("place"))
              .count().collect()):
        both = counts.setdefault(r["stratum"], ([0] * (len(CUTOFFS) + 1), [0] * (len(CUTOFFS) + 1)))
        both[1 - r["good"]][r["place"]] += r["count"]
    return Rules(limits, {s: choose_cutoff(good, bad, max_false_rejection, error / len(counts))
                          for s, (good, bad) in counts.items()})


def judge(measured: DataFrame, rules: Rules) -> DataFrame:
    """The counts with base_failed, score and kept."""
    def columns(b: pa.RecordBatch) -> list:
        counts = {c: b.column(c).to_numpy(zero_copy_only=False) for c in COUNTS}
        return [*b.columns, base_failed(counts["n_words"], counts["n_repeat_words"]),
                rules.score(counts), rules.kept(counts, b.column("stratum").to_pylist())]

    schema = ("doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)
              + ", base_failed boolean, score double, kept boolean")
    return map_arrow(measured.select("doc_id", "stratum", *COUNTS), schema, columns)


def keep_good(docs: DataFrame, rules: Rules, stratum: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns; filtered where they are read."""
    text, by = docs.columns.index("text"), docs.columns.index(stratum)

    def passing(batches):
        for b in batches:
            made = np.array([text_counts(t) for t in b.column(text).to_pylist()],
                            np.int64).reshape(-1, len(COUNTS)).T
            yield b.filter(pa.array(rules.kept(dict(zip(COUNTS, made, strict=True)),
                                               b.column(by).to_pylist()), pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def quality_verdicts(spark, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs fitted on the labelled ones."""
    measured = settle(measure(table(spark, tables_dir, "documents")), "text-counts")
    return judge(measured, fit_rules(measured, table(spark, tables_dir, "labels")))

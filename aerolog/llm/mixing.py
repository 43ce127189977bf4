"""Mixing a corpus to target weights per domain when membership is only known softly.

A classifier fitted on a labelled table gives every document a probability per
domain (:func:`posteriors`). Documents then get non-negative rates, how often
each should appear, so that the expected tokens of every domain meet their
targets (:func:`fit_rates`). The rates come from projected-gradient least squares,
starting at one: a step needs only the domains' totals, which Spark sums, and
changes each document's rate by its own probabilities, so the rates stay an
expression over the table and are never brought to the driver.

Targets are in proportion to one domain whose documents all stay once
(``whole``). Documents of a domain with a larger share than its weight are
thinned out, those of a domain with a smaller one repeated, unless its weight is
an upper limit (``at_most``): junk is not repeated to reach its share. Documents of a domain
without weight all go, however few they are; of its expected tokens only those
remain that documents of other domains carry.

Null and empty texts have no tokens and the probabilities of a text without
known words. Repeated rows count each time. Without labels of at least two
domains every rate is one.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.store import map_arrow, settle, smallest_hashes, table

SYMBOLS = "#$%&*|!<>"
WEIGHTS = {"clean": 0.98, "poor": 0.01, "toxic": 0.0}


def words_of(text: str | None) -> tuple[int, set[str]]:
    """The number of words and the distinct ones.

    Two made-up words tell whether a text has many symbols or repeats itself.
    """
    text = text or ""
    words = text.lower().replace(".", " ").replace(",", " ").split()
    distinct = set(words)
    distinct.add("<symbols>" if 50 * sum(map(text.count, SYMBOLS)) > len(text) else "<plain>")
    distinct.add("<repeats>" if 2 * len(distinct) < len(words) else "<varied>")
    return len(words), distinct


def label_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain of the labelled documents: toxic, poor or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(
        F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where(
        "doc_id is not null and domain is not null").dropDuplicates(["doc_id"])


class Classifier:
    """Probabilities of the domains from the words a text has; plain numbers, to ship to tasks."""

    def __init__(self, domains: list[str], weights: dict[str, np.ndarray] | None = None,
                 start: np.ndarray | None = None) -> None:
        self.domains, self.weights = domains, weights or {}
        self.start = np.zeros(len(domains)) if start is None else start

    def predict(self, text: str | None) -> tuple[int, np.ndarray]:
        tokens, words = words_of(text)
        known = [self.weights[w] for w in self.weights.keys() & words]
        x = np.exp((s := np.sum([self.start, *known], axis=0)) - s.max())
        return tokens, x / x.sum()


def logistic_regression(present: list[list[int]], label: np.ndarray, features: int,
                        classes: int, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights (features and a last row for the intercept) by accelerated gradient descent."""
    x = np.zeros((len(present), features + 1), np.float32)
    for row, own in zip(x, present, strict=True):
        row[own] = 1
    x[:, -1] = 1
    y = np.eye(classes, dtype=np.float32)[label]
    # The loss curves at most this much; a lower bound of the step that is safe.
    direction = np.ones(features + 1, np.float32)
    for _ in range(20):
        direction = x.T @ (x @ direction)
        curve = float(np.linalg.norm(direction))
        direction /= curve
    rate = 1 / (0.5 * curve / len(x) + penalty)
    w = ahead = np.zeros((features + 1, classes), np.float32)
    for step in range(steps):
        s = x @ ahead
        p = np.exp(s - s.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        new = ahead - rate * (x.T @ (p - y) / len(x) + penalty * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def fit_classifier(docs: DataFrame, labelled: DataFrame, sample_rows: int = 20_000,
                   features: int = 1000) -> Classifier:
    """A logistic regression on the presence of the words that depend most on the domain.

    It is fitted on at most ``sample_rows`` labelled documents, chosen by the
    hash of their id, and uses the ``features`` words with the highest
    chi-square statistic.
    """
    chosen = labelled.where(smallest_hashes(sample_rows, labelled.count())).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = settle(map_arrow(
        texts.select("domain", "text"), "domain string, words array<string>",
        lambda b: [b.column(0), [list(words_of(t)[1]) for t in b.column(1).to_pylist()]]),
        "labelled-words")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if len(domains) < 2:
        return Classifier(domains or ["all"])
    seen = known.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n_{i}")
                                   for i, d in enumerate(domains))).where("n >= 5")
    total = sum(sizes.values())
    expected = [F.col("n") * (sizes[d] / total) for d in domains]
    surprise = sum((F.col(f"n_{i}") - e) ** 2 / e for i, e in enumerate(expected))
    chosen_words = [r["word"] for r in seen.orderBy(
        (surprise * total / (total - F.col("n") + 1)).desc(), "word").limit(features).collect()]
    number = {w: i for i, w in enumerate(chosen_words)}
    rows = map_arrow(known, "domain string, present array<int>", lambda b: [
        b.column(0), [[number[w] for w in words if w in number]
                      for words in b.column(1).to_pylist()]]).toPandas()
    weights = logistic_regression(rows["present"].tolist(), np.searchsorted(domains, rows["domain"]),
                                  len(number), len(domains)).astype(float)
    return Classifier(domains, {w: weights[i] for w, i in number.items()}, weights[-1])


def posteriors(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id, tokens and probabilities (in the order of the domains) of every whole text."""
    def columns(b: pa.RecordBatch) -> list:
        found = [classifier.predict(t) for t in b.column(1).to_pylist()]
        return [b.column(0), [n for n, _ in found], [p for _, p in found]]

    return map_arrow(docs.select("doc_id", "text"),
                     "doc_id long, tokens long, probabilities array<double>", columns)


def most_likely(domains: list[str]) -> Column:
    """The domain with the highest probability."""
    best = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    return F.element_at(F.array(*map(F.lit, domains)), best)


def fit_rates(members: DataFrame, domains: list[str], weights: dict[str, float], whole: str,
              at_most: Collection[str] = (), tolerance: float = 1e-3, steps: int = 40) -> Column:
    """The rate of a row of ``members``.

    ``members`` (tokens, probabilities) is read once per step. A domain's excess is
    what it has beyond its weight, in proportion to the domain that is kept whole.
    Excesses are weighted by the inverse of the domains' overlap, so that a step of
    length one solves the least squares unless a rate meets its bound at zero. They
    end within ``tolerance`` of all tokens, if there are documents to change.
    """
    if whole not in domains:
        return F.lit(1.0)
    own, tokens = most_likely(domains), F.col("tokens")
    p = {d: F.col("probabilities")[i] for i, d in enumerate(domains)}

    def sums(rows: DataFrame, *values: Column) -> np.ndarray:
        return np.array([x or 0.0 for x in rows.agg(*(F.sum(tokens * x) for x in values)).first()])

    fitted = [d for d in domains if d != whole and weights.get(d, 0.0) > 0]
    start = rate = F.when(own.isin(whole, *fitted), 1.0).otherwise(0.0)
    excess = {d: p[d] - p[whole] * (weights[d] / weights[whole]) for d in fitted}
    if limited := [d for d in fitted if d in at_most]:
        for d, x in zip(limited, sums(members, *(start * excess[d] for d in limited)), strict=True):
            if x <= 0:
                del excess[d]
    if not excess:
        return start
    free, parts = own.isin(*excess), list(excess.values())
    overlap = sums(members.where(free), *(x * y for x in parts for y in parts))
    inverse, before = np.linalg.pinv(overlap.reshape(len(parts), len(parts))), None
    for _ in range(steps):
        rated = members.select("tokens", "probabilities", rate.alias("rate"))
        *left, total = sums(rated, *(x * F.col("rate") for x in parts), F.col("rate")).tolist()
        if np.abs(left).max() <= tolerance * max(1.0, total) or left == before:
            break
        before, change = left, inverse @ left
        rate = F.when(free, F.greatest(F.lit(0.0), rate - sum(
            x * float(c) for x, c in zip(parts, change, strict=True)))).otherwise(start)
    return rate


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
        whole: str = "clean", at_most: Collection[str] = ()) -> DataFrame:
    """doc_id, tokens, domain, probabilities by domain, rate and copies of every row.

    ``copies`` rounds the rate up or down by the hash of the id, so that its mean
    is the rate.
    """
    classifier = fit_classifier(docs, labelled)
    domains = classifier.domains
    members = settle(posteriors(docs, classifier), "memberships")
    rate = fit_rates(members, domains, weights or WEIGHTS, whole, at_most)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return members.select(
        "doc_id", "tokens", most_likely(domains).alias("domain"),
        F.map_from_arrays(F.array(*map(F.lit, domains)), "probabilities").alias("probabilities"),
        rate.alias("rate")).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def apply_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents, each as often as its copies say; documents without an id once."""
    copies = settle(mixed.where("doc_id is not null and copies <> 1").groupBy("doc_id").agg(
        F.min("copies").alias("copies")), "copies")
    # As one column, the document's own columns can have any names.
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    each = F.explode(F.array_repeat("document", F.coalesce("copies", F.lit(1)))).alias("document")
    return rows.join(copies, F.col("document.doc_id") == copies["doc_id"], "left").select(each).select(
        "document.*")


def document_rates(spark, tables_dir: str) -> DataFrame:
    """Domain probabilities and mixing rate of every document."""
    mixed = mix(table(spark, tables_dir, "documents"),
                label_domains(table(spark, tables_dir, "labels")), at_most=("poor",))
    return mixed.select("doc_id", "tokens", "domain", "rate", "copies", *(
        F.col("probabilities")[d].alias(f"p_{d}") for d in WEIGHTS))

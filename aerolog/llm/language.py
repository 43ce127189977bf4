"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model (R. Kneser and H. Ney, 1995; S.
Chen and J. Goodman, 1999) of the letters of words, with up to ``ORDER`` letters
at a time; a word's start and end count as a space. The models share one array
of sorted n-gram hashes, with a column per language (:class:`Models`). A text
gets the language with the lowest cross-entropy per letter.

Models are fitted on at most ``docs_per_language`` labelled documents of each
language, chosen by the hash of their id. A fifth of them is held back to
calibrate two things: how sharply entropy differences turn into a probability
(``score``), and per language the entropy beyond which a text is unlike it, so
that the prediction should not be relied on (``rejected``).

Null texts and texts without a letter are ``und`` with score 0; so are all
texts if no labelled document has a letter. Repeated rows are predicted alike.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.store import map_arrow, smallest_hashes, table

ORDER = 4
UNKNOWN = "und"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Share of a letter that no text of a language holds, before discounts.
ANY_LETTER = 1e-5
# Share of a language's own texts that ``rejected`` marks.
REJECTED_SHARE = 0.02
CHUNK = 256
REMEMBERED_WORDS = 1 << 19


def letters(word: str) -> str:
    """The word in lower case without anything but letters."""
    if word.isalpha():
        return word.lower()
    plain = NOT_LETTERS.sub("", word.lower())
    # Fractions, circled numbers and the like count as word characters there.
    return plain if plain.isalpha() else "".join(filter(str.isalpha, plain))


def ngram_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words' characters, each word between spaces: n-gram hashes, word and depth of each.

    Row ``n - 1`` of the hashes has the n-grams that end at each character;
    they lie inside the word where its depth, from 0, is at least ``n - 1``.
    """
    text = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    depth = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[word]
    codes = (text.astype(np.uint64) + np.uint64(1)) * FACTOR
    rows = [codes ^ (codes >> np.uint64(29))]
    for _ in range(1, ORDER):
        mixed = (np.roll(rows[-1], 1) + np.uint64(1)) * FACTOR + codes
        rows.append(mixed ^ (mixed >> np.uint64(29)))
    return np.stack(rows), word, depth


def train(words: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted n-gram hashes, each one's discounted share after its context, and what it leaves.

    ``rest`` is the share that an n-gram, as a context, leaves to shorter
    contexts. Below the highest order an n-gram counts once per distinct
    letter before it; at a word's start, where there is none, all its
    occurrences count.
    """
    hashes, word, depth = ngram_hashes(words)
    shares, rests = [], []
    for n in range(1, ORDER + 1):
        ends = np.flatnonzero(depth >= max(1, n - 1))
        grams, at, which = np.unique(hashes[n - 1, ends], return_index=True, return_inverse=True)
        preceded = (depth[ends] >= n) & (n < ORDER)
        count = np.bincount(which[~preceded], counts[word[ends[~preceded]]], len(grams))
        if preceded.any():
            _, kinds = np.unique(hashes[n, ends[preceded]], return_index=True)
            count += np.bincount(which[preceded][kinds], minlength=len(grams))
        ones, twos = (count == 1).sum(), (count == 2).sum()
        discount = np.clip(ones / max(1, ones + 2 * twos), 0.1, 0.9)
        contexts, group = np.unique(
            hashes[n - 2, ends[at] - 1] if n > 1 else np.zeros(len(grams), np.uint64),
            return_inverse=True)
        total = np.bincount(group, count)
        shares.append((grams, np.maximum(count - discount, 0) / total[group]))
        rests.append((contexts, discount * np.bincount(group) / total))
    found = np.unique(np.concatenate([g for g, _ in shares + rests]))
    share, rest = np.zeros(len(found)), np.ones(len(found))
    for grams, x in shares:
        share[np.searchsorted(found, grams)] = x
    for contexts, x in rests:
        rest[np.searchsorted(found, contexts)] = x
    return found, share, rest


class Models:
    """All languages' models over one sorted array of hashes, and their calibration."""

    def __init__(self, words: dict[str, tuple[list[str], np.ndarray]]) -> None:
        self.languages = sorted(words)
        trained = [train(*words[k]) for k in self.languages]
        self.hashes = np.unique(np.concatenate([m[0] for m in trained] or [np.zeros(0, np.uint64)]))
        # The last row stands for n-grams that no language has.
        self.share = np.zeros((len(self.hashes) + 1, len(trained)))
        self.rest = np.ones(self.share.shape)
        for i, (hashes, share, rest) in enumerate(trained):
            at = np.searchsorted(self.hashes, hashes)
            self.share[at, i], self.rest[at, i] = share, rest
        self.sharpness = 1.0
        self.limits = np.full(len(trained), np.inf)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, len(self.hashes))

    def word_logs(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        hashes, word, depth = ngram_hashes(words)
        rows = self.find(hashes[0])
        p = self.share[rows] + ANY_LETTER
        for n in range(2, ORDER + 1):
            inside = np.flatnonzero(depth >= n - 1)
            context, rows[inside] = rows[inside - 1], self.find(hashes[n - 1, inside])
            p[inside] = self.share[rows[inside]] + self.rest[context] * p[inside]
        logs = np.log(p) * (depth > 0)[:, None]
        return np.add.reduceat(logs, np.flatnonzero(depth == 0)) if words else logs

    def entropies(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter in each language, and the letters (with word ends), by text."""
        seen: dict[str, int] = {}
        known = np.zeros((0, len(self.languages) + 1))
        out = []
        for start in range(0, len(texts), CHUNK):
            split = [(t or "").split() for t in texts[start:start + CHUNK]]
            if len(seen) > REMEMBERED_WORDS:
                seen, known = {}, known[:0]
            new = list(set(chain.from_iterable(split)).difference(seen))
            spelled = [letters(w) for w in new]
            size = np.fromiter(map(len, spelled), np.int64, len(new))
            made = np.column_stack([self.word_logs(spelled), size + 1]) * (size > 0)[:, None]
            seen.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            known = np.vstack([known, made])
            out += [known[np.fromiter(map(seen.__getitem__, w), np.int64, len(w))].sum(axis=0)
                    for w in split]
        sums = np.array(out).reshape(-1, len(self.languages) + 1)
        return -sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]

    def scores(self, entropies: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Probability of each language; longer texts are surer."""
        x = -self.sharpness * entropies * np.sqrt(size)[:, None]
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Fit the sharpness by likelihood, and each language's highest usual entropy."""
        entropies, size = self.entropies(texts)
        true = np.searchsorted(self.languages, languages)
        rows = np.arange(len(texts))

        def loss(sharpness: float) -> float:
            self.sharpness = sharpness
            return -np.log(self.scores(entropies, size)[rows, true] + 1e-9).sum()

        self.sharpness = min((2.0 ** k for k in range(-4, 6)), key=loss)
        for i in set(true.tolist()):
            own = entropies[true == i, i]
            self.limits[i] = np.quantile(own, 1 - REJECTED_SHARE)

    def predict(self, texts: list[str | None]) -> list:
        """Language, score, entropy and whether to reject, for each text."""
        if not self.languages:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts)), [None] * len(texts),
                    [True] * len(texts)]
        entropies, size = self.entropies(texts)
        best = entropies.argmin(axis=1)
        rows, some = np.arange(len(texts)), size > 0
        least = entropies[rows, best]
        return [[self.languages[i] if s else UNKNOWN for i, s in zip(best, some, strict=True)],
                np.where(some, self.scores(entropies, size)[rows, best], 0),
                pa.array(least, mask=~some), ~some | (least > self.limits[best])]


def fit_models(labelled: DataFrame, docs_per_language: int = 500) -> Models:
    """Models from ``labelled`` (doc_id, text, lang); its size is bounded by the parameter."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    sizes = usable.groupBy("lang").count().collect()
    some = reduce(or_, [(F.col("lang") == lang) & smallest_hashes(docs_per_language, n) for lang, n in sizes],
                  F.lit(False))
    chosen = (usable.where(some)
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs_per_language))
    sample = labelled.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen), "doc_id")
    words = (sample.where("n % 5 <> 0").select("lang", F.explode(F.split("text", r"\s+")).alias("word"))
             .groupBy("lang", "word").count().toPandas())
    spelled: dict[str, dict[str, int]] = {}
    for language, word, count in zip(words["lang"], words["word"], words["count"], strict=True):
        if plain := letters(word):
            own = spelled.setdefault(language, {})
            own[plain] = own.get(plain, 0) + count
    models = Models({k: (list(w), np.array(list(w.values()), float)) for k, w in spelled.items()})
    held = [r for r in sample.where("n % 5 = 0").select("lang", "text").collect()
            if r["lang"] in spelled and letters(r["text"])]
    if held:
        models.calibrate([r["text"] for r in held], [r["lang"] for r in held])
    return models


def predict_languages(docs: DataFrame, models: Models) -> DataFrame:
    """doc_id, lang_pred, score, cross_entropy and rejected of every row, from its text alone."""
    return map_arrow(
        docs.select("doc_id", "text"),
        "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean",
        lambda b: [b.column(0), *models.predict(b.column(1).to_pylist())])


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learnt from."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = predict_languages(docs, fit_models(docs.where(~held_out)))
    return found.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected")

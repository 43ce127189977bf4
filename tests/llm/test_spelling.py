"""Spelling variants against comparing every pair of words."""

import numpy as np
import pytest

from aerolog.llm import spelling


def one_error(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(counts, times):
    near = {w: sorted((v for v in counts if one_error(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= times * counts[w] else None for w, v in near.items()}
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def invented_words(rng, letters, sizes, edits):
    """Random words and copies of them with some letters changed."""
    words = ["".join(rng.choice(letters, n)) for n in sizes]
    for _ in range(edits):
        word, at = words[rng.integers(len(words))], rng.integers(0, 50)
        at = min(at, len(word))
        words.append(word[:at] + "".join(rng.choice(letters, rng.integers(0, 2))) + word[at + rng.integers(0, 2):])
    return {w for w in words if w}


@pytest.mark.parametrize("letters, sizes", [
    ("ab", [1, 2, 3, 5, 7, 8] * 6), ("aeéßÿ", [7, 8, 9, 12] * 30), ("abc", [60, 61, 200]), ("a", range(1, 30))])
def test_variants_equal_plain_ones(spark, monkeypatch, letters, sizes):
    monkeypatch.setattr(spelling, "INDEXED_LETTERS", 500)
    monkeypatch.setattr(spelling, "QUERIED_BITS", 1000)
    rng = np.random.default_rng(6)
    words = invented_words(rng, list(letters), sizes, 250)
    counts = {w: int(2 ** rng.integers(0, 12)) for w in sorted(words)}
    known = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    found = [tuple(r) for r in spelling.variants(known, 3).collect()]
    assert sorted(found) == sorted(plain_variants(counts, 3))


def test_words_are_counted_over_whole_texts(docs_of):
    docs = docs_of((1, "Anderson, ANDERSON's"), (1, "éandersonÿ x" + " anderson" * 3), (2, None), (3, "12 ,"))
    rows = spelling.vocabulary(spelling.words_of(docs), 7, 2).collect()
    assert [tuple(r) for r in rows] == [("anderson", 5)]
    assert [r["word"] for r in spelling.words_of(docs_of((1, "Éa÷B_c9D")), 1).collect()] == ["Éa÷b", "c", "d"]
    assert spelling.variants(spelling.vocabulary(spelling.words_of(docs_of()))).count() == 0

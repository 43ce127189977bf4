"""Near-duplicates, packing, shards, mixing and nearest vectors against plain versions."""

import os
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from aerolog.llm import mixing, neighbours, packing, sharding, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "É a b c É a b c", "x y z " * 500])
def test_fingerprint_equals_a_plain_one(text):
    assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [1, 32])
def test_links_connect_all_close_fingerprints(spark, crowd):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 20)]
    for _ in range(150):
        flips = rng.choice(64, rng.integers(1, 4), replace=False)
        prints.append(prints[rng.integers(len(prints))] ^ sum(1 << int(k) for k in flips))
    prints = sorted({p - (p >> 63 << 64) for p in prints})
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    linked = simhash.connected(simhash.links(rows, crowd)).collect()
    root = {p: p for p in prints} | {r["node"]: r["root"] for r in linked}
    expected = plain_groups([p % (1 << 64) for p in prints])
    assert [prints.index(root[p]) for p in prints] == expected


def test_one_document_of_each_group_stays(docs_of):
    text = " ".join(f"w{i}" for i in range(400))
    docs = docs_of((5, text), (3, text), (3, text), (9, "quite another text than that"), (7, None),
                   (8, ""), (None, text))
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 7, 9]
    assert simhash.first_of_each_group(docs_of()).count() == 0


def test_texts_that_share_an_id_are_not_lost(docs_of):
    first, other = (" ".join(f"{c}{i}" for i in range(300)) for c in "ab")
    kept = simhash.first_of_each_group(docs_of((1, first), (5, first), (5, other)))
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, first), (5, other)}


TEXTS = ["", None, "Hello  world, it's 12 o'clock!\n\n next", " lead", "naïve Straße 日本語 🙂", "a" * 3000,
         "word " * 1500, "<|endoftext|>", "tab\t x", "end "]


def test_packing_places_every_id_once(docs_of):
    docs = docs_of(*enumerate(TEXTS), (None, "x"))
    rows = packing.pack(packing.cut(docs, packing.default_ranks())).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        assert zlib.crc32(row["ids"]) == row["ids_crc32"]
    for i, text in enumerate(TEXTS):
        own = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == ids
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.WINDOW


def test_plan_uses_every_piece_with_little_padding():
    histogram = np.bincount(np.random.default_rng(5).integers(1, 1025, 20_000), minlength=1025)
    runs, sequences = packing.plan(histogram)
    lengths = np.repeat(np.arange(1025), histogram)
    ranks = np.concatenate([np.arange(n) for n in histogram])
    places, offsets = runs.lookup(lengths, ranks)
    assert np.bincount(places, lengths, sequences).max() <= 1024
    assert len(set(zip(places.tolist(), offsets.tolist(), strict=True))) == len(lengths)
    assert lengths.sum() / (1024 * sequences) > 0.98


def test_shards_are_even_and_slots_gapless(docs_of):
    docs = docs_of(*((i, f"t{i}") for i in range(150)), *[(7, "again")] * 83, (None, None))
    rows = sharding.shard_documents(docs, shards=5).collect()
    assert len(rows) == 234
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots)
    assert {len(s) for s in slots} == {46, 47}


def test_a_new_shard_moves_few_documents():
    rng = np.random.default_rng(0)
    owners = [sharding.ring(n) for n in (10, 11)]
    keys = rng.integers(-2 ** 63, 2 ** 63 - 1, 100_000)
    old, new = (o[np.searchsorted(p, keys) % len(p)] for p, o in owners)
    assert (new[old != new] == 10).all() and (old != new).mean() < 0.15


def test_rates_meet_the_targets(spark, docs_of):
    good, bad = "calm words about rivers and hills", "vile nasty ugly hateful shouting"
    docs = docs_of(*((i, (bad if i % 3 == 0 else good) + f" n{i}") for i in range(300)), (900, None),
                   (901, ""), (None, good))
    labels = spark.createDataFrame([(i, "toxic" if i % 3 == 0 else "clean") for i in range(0, 200)],
                                   "doc_id long, domain string")
    rows = mixing.mix(docs, labels, {"clean": 0.9, "toxic": 0.1}).collect()
    assert len(rows) == 303 and all(r["rate"] >= 0 for r in rows)
    total = {d: sum(r["tokens"] * r["rate"] * r["probabilities"][d] for r in rows)
             for d in ("clean", "toxic")}
    assert total["toxic"] / sum(total.values()) == pytest.approx(0.1, abs=0.005)
    mixed = mixing.apply_mix(docs, mixing.mix(docs, labels, {"clean": 0.9, "toxic": 0.1}))
    kept = [r["doc_id"] for r in mixed.collect()]
    assert mixed.columns == docs.columns and {i for i in range(300) if i % 3} <= set(kept)
    assert sum(i is not None and i < 300 and i % 3 == 0 for i in kept) < 60


def mixed_tokens(spark, docs_of, toxic, weights=None, **options):
    """Tokens by domain as copies are written, of 300 documents of which the first are toxic."""
    docs = docs_of(*((i, ("vile nasty ugly hateful shouting" if i < toxic else
                          "calm words about rivers and hills") + f" n{i}") for i in range(300)))
    labels = spark.createDataFrame([(i, "toxic" if i < toxic else "clean") for i in range(300)],
                                   "doc_id long, domain string")
    total = {"clean": 0, "toxic": 0}
    for row in mixing.mix(docs, labels, weights, **options).collect():
        total[row["domain"]] += row["tokens"] * row["copies"]
    assert total["clean"] == 7 * (300 - toxic)
    return total["toxic"]


def test_a_domain_without_weight_goes_however_rare(spark, docs_of):
    assert mixed_tokens(spark, docs_of, 6) == 0


def test_a_domain_below_its_weight_is_repeated_unless_limited(spark, docs_of):
    even = {"clean": 0.5, "toxic": 0.5}
    assert mixed_tokens(spark, docs_of, 100, even) == pytest.approx(1400, rel=0.1)
    assert mixed_tokens(spark, docs_of, 100, even, at_most=("toxic",)) == 600


def test_a_domain_slightly_above_its_weight_is_reduced(spark, docs_of):
    found = mixed_tokens(spark, docs_of, 100, {"clean": 0.74, "toxic": 0.26})
    assert found == pytest.approx(1400 * 0.26 / 0.74, rel=0.1)


def test_documents_may_have_any_columns(spark):
    docs = spark.createDataFrame([(i, "a", 7, 8, 9) for i in range(3)],
                                 "doc_id long, _copy string, _copies int, copies int, document int")
    mixed = spark.createDataFrame([(0, 0), (1, 1), (2, 3)], "doc_id long, copies int")
    out = mixing.apply_mix(docs, mixed)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "a", 7, 8, 9)] + [(2, "a", 7, 8, 9)] * 3


def test_without_labels_nothing_changes(spark, docs_of):
    docs = docs_of((1, "a b"), (2, None))
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert [r["rate"] for r in mixing.mix(docs, none).collect()] == [1.0, 1.0]


def test_nearest_vectors_equal_a_full_search(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 16)).astype(np.float32).astype(float)
    x[50:90] = x[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(1000, None, "x"), (1100, [], "x"), (1200, [0.0] * 16, "x"), (None, x[0].tolist(), "x"),
           (1300, [float("nan")] * 16, "x"), (1400, [None] * 16, "x"), (1500, [1.0, 2.0], "x"), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    hits = 0
    for q in range(0, 400, 10):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, *_ in own] == [1, 2, 3, 4, 5]
        assert np.allclose([s for *_, s in own], distance[[i for _, i, _ in own]])
        hits += len({i for _, i, _ in own} & set(np.lexsort((np.arange(400), distance))[:5].tolist()))
    assert {r["query_id"] for r in found} == set(range(0, 400, 10)) and hits >= 0.95 * 200
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_chi_square_quantile():
    assert neighbours.chi_square_quantile(0.95, 2) == pytest.approx(5.9915, abs=1e-3)
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.5073, abs=1e-3)

"""Secret scans against plain patterns, on texts made up for the test."""

import base64
import random
import re

from aerolog.llm import secret_scan

# None of these are real credentials.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
PLAIN = [("assign", ASSIGN, 1, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
         ("hex", re.compile("[0-9a-f]+"), 0, 16)]


def plain_spans(text):
    """Start, kind and end of the known forms."""
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(PLAIN)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(start, kind, end) for start, _, end, kind in sorted(found)]


def test_known_forms_equal_plain_ones(docs_of):
    rng = random.Random(1)
    parts = ["token", "Secret", "API_KEY", "apikey", "passWord", "=", ":", " ", "\"", "'", "  ", "é🙂", "\n", ".",
             "AKIA", "ABCDEFGH1234", "0123456789ab", "abcdefgh", "deadbeef", "x", "_", "ſecret"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(800)]
    texts += [None, "", "token=secret:abcdefghijklmnop", "token=a " * 3000 + "token=" + "z" * 12, "f" * 70_000,
              "a b " * 50_000 + "0123456789abcdef"]
    docs = docs_of(*enumerate(texts), (3, texts[3]))
    rows = secret_scan.find_secrets(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        known = [tuple(s) for s in row["secrets"] if s["kind"] != "random"]
        assert known == plain_spans(texts[row["doc_id"]])
    assert secret_scan.find_secrets(docs_of()).count() == 0


def test_random_strings_are_told_from_written_ones(docs_of):
    rng = random.Random(2)
    keys = [base64.b64encode(rng.randbytes(rng.choice((24, 30, 48)))).decode().rstrip("=") for _ in range(200)]
    keys += [rng.randbytes(20).hex().upper() for _ in range(100)]
    words = ["user", "Account", "settings", "Http", "Request", "2024", "index", "v2", "main", "Test", "Page", "01"]
    names = [rng.choice(("_", "-", "/", "")).join(rng.choices(words, k=6)) for _ in range(3000)]
    names += ["ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a1b2c3d4e5f6g7h8i9j0k1l2", "1A" * 20,
              "Donaudampfschifffahrtsgesellschaft"]
    docs = docs_of(*((i, f"see {t} here") for i, t in enumerate(keys + names)))
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secret_scan.find_secrets(docs).collect()}
    right = sum(found[i] == [(4, "random", 4 + len(k))] for i, k in enumerate(keys))
    wrong = sum(bool(found[i]) for i in range(len(keys), len(found)))
    assert right >= 0.9 * len(keys) and wrong <= 3


def test_only_built_in_functions_run(docs_of):
    plan = secret_scan.find_secrets(docs_of((1, "x")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

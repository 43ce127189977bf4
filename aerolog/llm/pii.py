"""Personal data in texts: patterns propose spans, checksums confirm, context adjusts the score.

Kinds with a fixed definition (``BASE_KINDS``): e-mail addresses, IPv4
addresses whose parts are at most 255, payment cards (13 to 19 digits passing
the Luhn checksum) and phone numbers in international form (9 to 15 digits).
They are always reported. Two further kinds depend on evidence:

- ``iban``: confirmed by the mod-97 checksum of ISO 7064 and the length its
  country uses; words or numbers that follow it are not part of it;
- ``local_phone``: a number of 9 to 15 digits without a leading plus, which
  looks like many other numbers, so it counts only if words nearby raise its
  score to ``THRESHOLD``.

Every span has a score: a start value per kind, raised by words such as "phone"
shortly before it and lowered by words such as "order". Further kinds never
overlap a reported span.

Positions are code points, the end is exclusive. Null and empty texts have no
spans. Every scan is linear in the text's length, however long its words are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from aerolog.llm.store import map_arrow, table

BASE_KINDS = ("email", "ip", "card", "phone")
THRESHOLD = 0.5
# Start value, and how far before a span its words are read.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT_CHARS = 40
# Words that make personal data near them more or less likely.
RAISING = {
    "email": ("email", "e-mail", "mail", "contact"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
RAISING["local_phone"] = RAISING["phone"]
LOWERING = ("order", "version", "isbn", "part", "item", "serial", "invoice")

LOCAL_CHARS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match always takes a whole group of digits, so it can only start at one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The longest run of groups from every place where an IBAN can start.
IBAN = re.compile(
    r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")
# Characters of an IBAN by country; codes of other countries may have any length.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS", 23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT", 26: "IS TR", 27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC",
}.items() for country in countries.split()}
LOCAL_PHONE = re.compile(r"(?<![\w+])\(?[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?!\w)")
WORD = re.compile(r"[^\W\d_][\w-]*")


def luhn(digits: str) -> bool:
    """Luhn checksum of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(code: str) -> bool:
    """ISO 7064 mod 97-10 checksum of an IBAN without spaces."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid IBANs: of the groups from a start, as many as the length and the checksum allow."""
    free = 0
    for m in IBAN.finditer(text):
        groups = m[1] if m.start() >= free else ""
        while groups:
            code = groups.replace(" ", "")
            if len(code) == IBAN_LENGTHS.get(code[:2], max(15, len(code))) and mod97(code):
                free = m.start() + len(groups)
                yield m.start(), free
                break
            groups = groups.rpartition(" ")[0]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, from each @ outwards: what precedes it never decides what follows."""
    free, at = 0, text.find("@")
    while at >= 0:
        if at >= free:
            before = text[free:at]
            start = free + len(before.rstrip(LOCAL_CHARS))
            domain = DOMAIN.match(text, at + 1) if start < at else None
            free = domain.end() if domain else at + 1
            if domain:
                yield start, free
        at = text.find("@", at + 1)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of the base kinds, by kind and start."""
    found = [("email", *s) for s in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                     for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text) if kind == "card" or "+" in text else ():
            number = digits_of(m[0])
            if least <= len(number) <= most and (kind == "phone" or luhn(number)):
                found.append((kind, *m.span()))
    return found


def context_score(text: str, kind: str, start: int) -> float:
    """The kind's start value, adjusted by the words shortly before the span."""
    words = {w.lower() for w in WORD.findall(text[max(0, start - CONTEXT_CHARS):start])}
    score = SCORES[kind] + 0.3 * (not words.isdisjoint(RAISING[kind]))
    return min(1.0, max(0.0, score - 0.3 * (not words.isdisjoint(LOWERING))))


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data: base kinds first, then the others."""
    text = text or ""
    base = base_spans(text)
    spans = [(*s, context_score(text, s[0], s[1])) for s in base]
    taken = sorted((s, e) for _, s, e in base)
    for kind, places in (("iban", ibans(text)),
                         ("local_phone", (m.span() for m in LOCAL_PHONE.finditer(text)))):
        more, i = [], 0
        for start, end in places:
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if i < len(taken) and taken[i][0] < end:
                continue
            score = context_score(text, kind, start)
            if score >= THRESHOLD:
                more.append((kind, start, end, score))
        spans += more
        taken = sorted(taken + [(s, e) for _, s, e, _ in more])
    return spans


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets.

    Overlapping spans, such as a card number inside a phone number, are
    replaced together, by the kind of the one that starts first.
    """
    spans = sorted((s, e, kind) for kind, s, e, _ in find_spans(text))
    if not spans:
        return text
    out, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            out += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and its spans (kind, start, end, score), for every row."""
    return map_arrow(
        docs.select("doc_id", "text"),
        "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>",
        lambda b: [b.column(0), [[dict(zip(("kind", "start", "end", "score"), s, strict=True))
                                  for s in find_spans(t)] for t in b.column(1).to_pylist()]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced; n_chars, if there, follows the new text."""
    text = docs.columns.index("text")
    chars = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(batches):
        for b in batches:
            old = b.column(text).to_pylist()
            new = [redact(t) for t in old]
            columns = list(b.columns)
            columns[text] = pa.array(new, b.schema.field(text).type)
            if chars is not None:
                sizes = [n if a is c else len(c) for a, c, n in
                         zip(old, new, columns[chars].to_pylist(), strict=True)]
                columns[chars] = pa.array(sizes, b.schema.field(chars).type)
            yield pa.RecordBatch.from_arrays(columns, schema=b.schema)

    return docs.mapInArrow(clean, docs.schema)


def _listed(spans: list[dict]) -> str:
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)


def personal_data_report(spark, tables_dir: str) -> DataFrame:
    """Counts per base kind, a digest of the base spans and the list of all spans, per document."""
    def columns(b: pa.RecordBatch) -> list:
        rows = b.column(1).to_pylist()
        base = [[s for s in r if s["kind"] in BASE_KINDS] for r in rows]
        return [b.column(0), *([sum(s["kind"] == k for s in r) for r in base] for k in BASE_KINDS),
                [hashlib.sha256(_listed(r).encode()).hexdigest() for r in base],
                [_listed(r) for r in rows]]

    return map_arrow(personal_data(table(spark, tables_dir, "documents")),
                     "doc_id long, " + ", ".join(f"n_{k} long" for k in BASE_KINDS)
                     + ", base_sha256 string, spans string", columns)

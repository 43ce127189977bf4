"""Personal data, quality rules, language and page text, on texts made up for the tests."""

import gzip
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerolog.llm import language, pii, quality, warc, webpages

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")

# Invented contact data; the card number is a public test number.
CONTACTS = ("mail a.b@x.example, b@@c.d.example or @e.example; card 4111 1111 1111 1111, "
            "not 4111 1111 1111 1112; call +43 (1) 234-5678 90; host 10.0.0.255, not 10.0.0.256; "
            "IBAN GB82 WEST 1234 5698 7654 32; phone 0660 1234567 89")


def test_spans_of_each_kind():
    found = {(k, CONTACTS[s:e]) for k, s, e, _ in pii.find_spans(CONTACTS)}
    assert found == {
        ("email", "a.b@x.example"),
        ("card", "4111 1111 1111 1111"), ("phone", "+43 (1) 234-5678 90"), ("ip", "10.0.0.255"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "0660 1234567 89")}


@pytest.mark.parametrize("text", [
    "a@b.c@d.e", "x@y@z.w", ".@-.-", "a@b..c a@b.c.", "é@b.cd", "a" * 3000 + "@", "a@b.c" * 50])
def test_email_scan_equals_its_pattern(text):
    assert list(pii.emails(text)) == [m.span() for m in EMAIL.finditer(text)]


def test_context_decides_on_plain_numbers():
    assert [k for k, *_ in pii.find_spans("phone 0660 1234567")] == ["local_phone"]
    assert pii.find_spans("order 0660 1234567") == []


# Published sample IBANs in sentences made up for the test.
@pytest.mark.parametrize(("text", "clean"), [
    ("DE89370400440532013000 BIC COBADEFF", "<IBAN> BIC COBADEFF"),
    ("pay DE89 3704 0044 0532 0130 00 EUR 250 now", "pay <IBAN> EUR 250 now"),
    ("DE89370400440532013000 GB82 WEST 1234 5698 7654 32 OK", "<IBAN> <IBAN> OK"),
    ("REF AB12 CODE DE89370400440532013000", "REF AB12 CODE <IBAN>"),
    ("DE88370400440532013000 BIC COBADEFF", "DE88370400440532013000 BIC COBADEFF")])
def test_iban_ends_before_what_follows(text, clean):
    assert pii.redact(text) == clean


def test_redaction_keeps_rows_and_columns(docs_of):
    docs = docs_of((1, "write to a@b.example now"), (2, None), (3, ""), (3, ""), (None, "plain"))
    clean = pii.redact_documents(docs)
    assert clean.columns == docs.columns
    assert sorted((r["text"] or "", r["n_chars"]) for r in clean.collect()) == [
        ("", 0), ("", 0), ("", 0), ("plain", 5), ("write to <EMAIL> now", 20)]


def repeated_plainly(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(inside)


def test_repeated_words_equal_a_plain_count():
    rng = np.random.default_rng(1)
    for n in (0, 7, 8, 9, 40, 200):
        words = [bytes([97 + x]) for x in rng.integers(0, 2, n)]
        assert quality.repeated_words(words) == repeated_plainly(words)


def test_text_counts_of_odd_texts():
    assert quality.text_counts(None) == quality.text_counts("") == (0,) * 8
    words, chars, symbols, dup_lines, *_ = quality.text_counts("a #é\n\na #é\n  \n")
    assert (words, chars, symbols, dup_lines) == (5, 7, 2, 1)


def test_binomial_bound_is_exact():
    # With none of n rejected the bound solves (1 - p)^n = error.
    assert quality.upper_bound(0, 60, 0.05) == pytest.approx(1 - 0.05 ** (1 / 60), abs=1e-9)
    assert quality.binomial_cdf(2, 4, 0.5) == pytest.approx(11 / 16)


def test_cutoffs_never_break_the_promise():
    places = len(quality.CUTOFFS) + 1
    good, bad = [0] * places, [0] * places
    good[-1], good[10], bad[5], bad[12] = 1000, 200, 50, 50
    chosen = quality.choose_cutoff(good, bad, 0.05, 0.05)
    assert quality.CUTOFFS[5] >= chosen > quality.CUTOFFS[10]
    assert quality.choose_cutoff([0] * places, bad, 0.05, 0.05) == float("inf")


def test_rules_drop_junk_and_keep_prose(spark, docs_of):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    docs = docs_of((1, prose), (2, "too short"), (3, "same words again and again here now ok " * 30),
                   (4, None), (None, prose))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rules = quality.fit_rules(quality.measure(docs), labels)
    kept = quality.keep_good(docs, rules)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, None}


@pytest.mark.parametrize("packed", [False, True])
def test_archives_are_read_record_by_record(packed):
    records = [warc.build_record([("WARC-Type", "response"), ("WARC-Record-ID", f"<urn:a:{i}>")],
                                 b"HTTP/1.1 200 OK\r\n\r\n" + bytes([65 + i]) * 70_000 * i) for i in range(4)]
    whole = b"".join(map(gzip.compress, records)) if packed else b"".join(records)
    assert list(warc.split_file(whole)) == records
    assert list(warc.split_file(gzip.compress(b"".join(records)))) == records
    assert list(warc.split_file(b"")) == list(warc.split_file(b"no archive")) == []
    broken = list(warc.split_file(whole[:-60]))
    assert broken[:3] == records[:3] and len(broken) <= 4
    assert list(warc.split_file(whole[:-60] + b"?" * 90))[:3] == records[:3]


@pytest.mark.parametrize("charset, body, text", [
    ("idna", b"a\xffb", "a\ufffdb"), ("undefined", b"ab", "ab"), ("utf-7", b"+2AA-b", "?b"), ("hex", b"zz", "zz"),
    ("unicode_escape", b"\\ud800 b", "? b"), ("latin-1", b"\xe9", "é"), ("no-such", "é".encode(), "é")])
def test_odd_character_sets_do_not_end_the_job(charset, body, text):
    assert warc.text_of([("Content-Type", f"text/plain; charset={charset}")], body) == text


def test_the_whole_head_may_name_the_character_set():
    page = b"<head>" + b"<!-- x -->" * 500 + b"<meta charset=latin-1></head><body><p>\xe9"
    assert warc.text_of([("Content-Type", "text/html")], page) == "é"


def test_archive_derivatives_of_an_empty_table(spark):
    assert warc.derived_records(spark.createDataFrame([], "record binary")).count() == 0


def test_languages_of_unseen_texts(spark, docs_of):
    english = "the weather was fine and they walked through the old town with their friends"
    german = "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt"
    known = docs_of(*((i, english) for i in range(10))).union(
        docs_of(*((i, german) for i in range(10, 20)), lang="de"))
    models = language.fit_models(known)
    asked = docs_of((1, "their friends walked with them"), (2, "ihre freunde und die stadt"),
                    (3, None), (4, "123 !"), (5, ""), (6, "½ ² ① Ⅷ"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"])
             for r in language.predict_languages(asked, models).collect()}
    assert [found[i][0] for i in range(1, 7)] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values()) and found[3][1] == 0


def test_shares_are_shares_in_sorted_hashes():
    found, share, rest = language.train(["abba", "baab", "cab"], np.array([3.0, 2.0, 1.0]))
    assert ((share >= 0) & (share <= 1)).all() and ((rest >= 0) & (rest <= 1)).all()
    assert (np.diff(found.astype(object)) > 0).all()


PAGE = ("<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav>Menu</nav>"
        "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three.<p>Four<div class='ad'>Buy</div>"
        "<div class='comments'>Nice!</div></article><footer>End</footer></body></html>")


def test_main_text_of_a_page():
    assert webpages.main_text(PAGE) == "A & B\nOne two three.\nFour"
    assert [webpages.main_text(x) for x in (None, "", "<", "<p", "plain &lt;")] == [
        "", "", "<", "", "plain <"]


@pytest.mark.parametrize("wrapper", [
    "div class='content no-sidebar'", "div class='has-sidebar'", "div class='page sidebar'", "form"])
@pytest.mark.parametrize("story", ["<article>A long story</article>", "<p>A long story</p>"])
def test_a_wrapper_of_the_page_is_not_hidden(wrapper, story):
    page = (f"<{wrapper}><div class='site-footer'>End</div><div class='sidebar'>More</div>{story}"
            f"</{wrapper.split()[0]}>")
    assert webpages.main_text(page) == "A long story"


@pytest.mark.parametrize("beside", [
    "<aside><article>Related</article></aside>", "<article> </article>",
    "<div class='comments'><article>A comment longer than the story</article></div>"])
def test_only_a_shown_article_marks_the_content(beside):
    assert webpages.main_text(f"<div><p>The story</p></div>{beside}") == "The story"


def test_template_texts_are_left_out(spark):
    shape = ("<body><div><h2>Site name</h2><div><p>{0} is the first long text</p>"
             "<p>and {0} the second</p></div><p>All rights reserved</p></div></body>")
    rows = [(i, f"http://h.example/{i}", shape.format(f"number {i} " * 9)) for i in range(60)]
    rows += [(100, None, None), (101, "http://other.example/", shape.format("x"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in webpages.extract(pages).collect()}
    assert len(found) == 62 and found[100] == ""
    assert found[7].startswith("number 7") and "Site" not in found[7] and "rights" not in found[7]
    assert "Site name" in found[101]


def test_templates_stand_odd_pages_short_articles_and_copies():
    notice = "This site is run by its readers and all rights are reserved. " * 3
    shape = "<body><div><h2>{0}</h2><p>{1}</p></div></body>"
    pages = [shape.format(notice, f"Short article number {i} on its own") for i in range(8)]
    odd = ["", "<table><tr><td>Another layout</td></tr></table>", shape.format("", "No notice on this page")]
    template = frozenset(webpages.induce(odd + pages))
    assert webpages.main_text(pages[3], template) == "Short article number 3 on its own"
    copies = [f"<body><p>{notice}</p><div class='ad'>Buy number {i} of these things</div>"
              for i in range(16)]
    assert webpages.induce(copies) == []


def test_layout_shows_the_content_without_telling_names(spark):
    def page(i, story):
        menu = "".join(f"<li><a href='/{i}{j}'>Entry {i * j}</a>" for j in range(i % 4 + 1))
        return (f"<body><div id=a{i}><ul>{menu}</ul></div><div class=b>Buy number {i} today, it is cheap</div>"
                f"<div class=c><h1>Headline {i}</h1>{story}</div><div class=d>Page {i} of the site</div>")

    stories = {i: [f"Paragraph {j} of story {i} is about {i * j} things" for j in range(1, i % 5 + 3)]
               for i in range(40)}
    rows = [(i, f"http://h.example/{i}", page(i, "".join(f"<p>{p}" for p in s))) for i, s in stories.items()]
    # A second, rare layout of the same host.
    rows += [(100 + i, "http://h.example/", f"<body><div class=x>News {i}</div><section><p>Report {i} on "
              f"{'very ' * 9} many things</section>") for i in range(6)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")
    found = webpages.extract(pages).collect()
    assert len(found) == 47
    for r in found:
        i = r["page_id"]
        assert r["text"] == ("\n".join([f"Headline {i}", *stories[i]]) if i < 100 else
                             f"Report {i - 100} on {'very ' * 9}many things")


def test_no_pages_give_no_texts(spark):
    assert webpages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("piece", ["<div>", "<b>", "<b><hr>", "<div></i>", "<p><b>"])
def test_deeply_nested_pages_are_read(piece):
    page = piece * 20_000 + "The end"
    assert webpages.main_text(page) == "The end"
    same = webpages.Outline(page)
    assert len(webpages.align(same, same)) == len(same.places)


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 5)), max_size=9, unique_by=lambda x: x[0]))
def test_heaviest_rising_equals_trying_all(pairs):
    found = webpages.heaviest_rising(pairs)
    rising = [c for n in range(len(pairs) + 1) for c in combinations(pairs, n) if sorted(c) == list(c)]
    assert tuple(pairs[i] for i in found) in rising
    assert sum(pairs[i][1] for i in found) == max(sum(w for _, w in c) for c in rising)


def test_archive_derivatives_point_to_their_source(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Note: a\r\n b\r\n\r\n<p>Hello <b>you</b></p>"
    source = warc.build_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:a:1>"),
                                ("WARC-Target-URI", "http://h.example/")], http)
    request = warc.build_record([("WARC-Type", "request"), ("WARC-Record-ID", "<urn:a:2>")], b"GET /")
    assert list(warc.split_file(source + request)) == [source, request]
    records = spark.createDataFrame([(bytearray(r),) if r is not None else (None,)
                                     for r in (source, request, None, b"", b"WARC/1.1")],
                                    "record binary")
    found = {r["type"]: r for r in warc.derived_records(records).collect()}
    assert set(found) == {"metadata", "conversion"} and found["conversion"]["text"] == "Hello you"
    for row in found.values():
        headers, block = warc.split_record(bytes(row["record"]))
        assert warc.value_of(headers, "WARC-Refers-To") == "<urn:a:1>"
        assert warc.value_of(headers, "WARC-Block-Digest") == warc.digest(block)
        assert row["digest"] == warc.digest(b"<p>Hello <b>you</b></p>")
    assert b'"X-Note", "a b"' in bytes(found["metadata"]["record"])

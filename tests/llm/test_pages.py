"""Web archives and page text."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from quayside.llm.html_text import extract_text, visible_text
from quayside.llm.warc import read_archives, write_archives
from quayside.session import scratch_folder


@pytest.mark.parametrize("split_bytes, least_bytes", [(37, 0), (5000, 3), (1 << 25, 0)])
def test_archives_round_trip(spark, split_bytes, least_bytes):
    chosen = random.Random(3)
    payloads = [None, b"", b"", b"ab", b"ab", b"same page", b"same page", b"\x1f\x8b\x08" * 9, b"\r\n\r\nWARC/1.1\r\n",
                bytes(chosen.randrange(256) for _ in range(30_000))]
    rows = [(f"urn:p:{i}", i, None if i % 3 else f"http://x.example/a b\n{i}", p, "x") for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "id string, order int, uri string, payload binary, digest string").repartition(3)
    folder = scratch_folder(spark, "warc")
    assert write_archives(records, folder, least_bytes).agg(F.sum("records")).first()[0] == len(rows)
    found = {r.record_id: r for r in read_archives(spark, folder, split_bytes).collect()}
    assert len(found) == len(rows)
    for i, payload in enumerate(payloads):
        payload = payload or b""
        first = min(j for j, other in enumerate(payloads) if (other or b"") == payload)
        revisits = first != i and len(payload) >= least_bytes
        row = found[f"urn:p:{i}"]
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:p:{first}") if revisits else ("response", None))
        assert row.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload) and row.payload == (None if revisits else payload)
    for path in glob.glob(folder.removeprefix("file:") + "/*.warc.gz"):
        with gzip.open(path) as file:
            assert file.read().startswith(b"WARC/1.1\r\n")


def test_no_pages(spark):
    records = spark.createDataFrame([], "id string, order int, uri string, payload binary")
    folder = scratch_folder(spark, "warc")
    write_archives(records, folder)
    assert read_archives(spark, folder).count() == 0


PAGE = """<html><head><title>T</title><style>.x, #y{color:red;display:none}</style></head><body><h1>Head &amp; all</h1>
<p>One <b>bold</b> text<br>next line<p>Second<div hidden>no</div><div class=x>no</div><ul><li>a<li>b<ol><li>one<li>two</ol>
<li>c</ul><table><tr><th>Name<th>Age<tr><td>Alexander<td>5<tr><td>Bo<td>12</table>after<pre>  x
   y</pre><script>no()</script></body>"""
TEXT = """Head & all

One bold text
next line

Second

- a
- b
  1. one
  2. two
- c

Name       Age
Alexander  5
Bo         12

after

  x
   y"""


def test_page_layout():
    assert visible_text(PAGE) == TEXT


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain", "plain"), ("a<!-- b -->c", "ac"), ("</div></p>x</table>", "x"), ("<td>a<td>b", "a b"), ("&lt;p&gt; &#8364; &bogus;", "<p> € &bogus;"),
    ("<p style='display: none'>no</p>yes", "yes"), ("<table><tr><td>a<table><tr><td>b</table></table>", "a\n\nb"), ("<div>" * 5000 + "deep", "deep"),
    ("<b>x</b> <i>y</i>", "x y"), ("a <", "a <"),
])
def test_odd_markup(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><style>p{color:red}</style><body><p>shown</body></html>", "shown"),
    ("<head><meta charset=utf-8><title>T</title>\n<p>shown<p>too", "shown\n\ntoo"),
    ("<head><title>T</title> text", "text"), ("<head><title>T<body>text", "text"), ("<head><noframes>no</noframes></head>text", "text"),
])
def test_head_without_end_tag(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("sheet, shown", [
    ("@media print{.a{color:red}.side{display:none}}", True), ("@media (max-width:600px){.a{top:0}.side{display:none}}", True),
    ("@media screen and (min-width: 40em){.a{top:0}.side{display:none}}", False), ("@media print, screen{.side{display:none}}", False),
    ("@media not print{.side{display:none}}", False), ("@media (width <= 600px){.side{display:none}}", True),
    ("@media (400px <= width) and (not (hover: none)){.side{display:none}}", False),
    ("@media (orientation: portrait) or (width > 1000px){.side{display:none}}", False),
    ("@media print{.a{top:0}}.side{display:none}", False), (".side{display:none}.side{display:block}", True),
    (".side{display:none}.side{visibility:visible}", False), (".side{display:none!important}.side{display:block}", False),
    (".side{display:none}#s{display:block}", True), (".side{backface-visibility:hidden}", True),
    ("/* } */ .a{content:'}'} .side{top:0;display:none", False), ("@supports (display:grid){.side{display:none}}", False),
])
def test_style_rules(sheet, shown):
    page = f"<style>{sheet}</style><p>a<p class='x side' id=s>b"
    assert visible_text(page) == ("a\n\nb" if shown else "a")


def test_sheets_and_styles_of_elements():
    assert visible_text("<style media=print>p{display:none}</style><p>a") == "a"
    assert visible_text("<noscript><style>p{display:none}</style></noscript><p>a") == "a"
    assert visible_text("<style>p{display:none}</style><p style='display:block'>a<p>b") == "a"


def test_pages_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "<p>a", "x"), (2, "<p>b", "x")], "page_id long, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in extract_text(pages).collect()) == [(0, "a"), (1, ""), (2, ""), (2, "b")]
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<ul><li><p>a</p><p>b</p></li><li></li><li>c</li></ul>", "- a\nb\n-\n- c"),
    ("<ul><li><ul><li><div>a</div></li></ul></li></ul>", "-\n  - a"),
    ("a<br>b<br><br>c<br><br><br>d", "a\nb\n\nc\n\nd"),
    ("<table><tr><td>a<td>b<td>c<tr><td colspan=2>d<td>e</table>", "a  b  c\nd     e"),
])
def test_lists_breaks_and_spanning_cells(html, text):
    assert visible_text(html) == text


def test_long_runs_of_spaces_take_linear_time():
    assert visible_text("<pre>a" + " " * 1_000_000 + "b" + " " * 1_000_000 + "\nc</pre>") == "a" + " " * 1_000_000 + "b\nc"

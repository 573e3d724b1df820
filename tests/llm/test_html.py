import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.llm.html import extract_text, visible_text


@pytest.mark.parametrize("html, text", [
    ("<p>One<p>Two  <b>bold</b>\n text", "One\n\nTwo bold text"),
    ("<title>no</title><script>var t='</p>';</script><style>p{}</style>yes<!-- no -->", "yes"),
    ("a<div>b</div>c<br>d", "a\nb\nc\nd"),
    ("<ul><li>x<li>y<ol start=3><li>z<li>w</ol></ul>end", "- x\n- y\n  3. z\n  4. w\n\nend"),
    ("<table><tr><th>Name<th>Age<tr><td>Jo<td>7<tr><td>Katherine<td>12</table>", "Name       Age\nJo         7\nKatherine  12"),
    ("<div hidden>no</div><p style='color:red; display: none'>no</p><span style='visibility:hidden'>no</span>yes", "yes"),
    ("<pre>a  b\n  c</pre>d", "a  b\n  c\n\nd"),
    ("1 &lt; 2 &amp;&copy; &#233;&nosuch;", "1 < 2 &© é&nosuch;"),
    ("<b>never closed <p>still</b> here", "never closed\n\nstill here"),
    ("<h1>T</h1><h1></h1><p></p>x", "T\n\nx"),
    ("", ""), ("   \n", ""), ("</p></td></html>text", "text"), ("< not a tag > &", "< not a tag > &"),
])
def test_layout(html, text):
    assert visible_text(html) == text


def test_deep_and_long_pages_keep_all_text():
    deep = "<div><b><table><tr><td>".join(f"w{i} " for i in range(5000))
    assert visible_text(deep).split() == [f"w{i}" for i in range(5000)]
    assert len(visible_text("<p>word</p>" * 50_000).split()) == 50_000


@pytest.mark.parametrize("unclosed", ["<font>", "<div>", "<b><div>"])
def test_deep_elements_keep_their_layout_and_stay_hidden(unclosed):
    inner = ("<p>one</p><script>no()</script><style>p{}</style><div style='display:none'>no <b>no</b></div>"
             "<ul><li>x<li>y</ul><table><tr><td>a<td>b</table><pre>c  d</pre>")
    assert visible_text(unclosed * 20_000 + inner) == "one\n\n- x\n- y\n\na  b\n\nc  d"


def test_deep_lists_keep_all_items():
    words = visible_text("".join(f"<ul><li>w{i}" for i in range(20_000))).replace("- ", "").split()
    assert words == [f"w{i}" for i in range(20_000)]


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (2, None, None), (None, "v", "")],
                                  "page_id bigint, url string, html string").withColumn("text", F.lit("old"))
    got = sorted((r["page_id"] or 0, r["text"]) for r in extract_text(pages).collect())
    assert got == [(0, ""), (1, "a"), (1, "a"), (2, "")]
    assert extract_text(pages.where("false")).columns == ["page_id", "url", "text"]
    assert extract_text(pages.where("false")).count() == 0


LONG = "word " * 20


@pytest.mark.parametrize("html, text", [
    ("a<![foo]>b<![ x]]>c<?php f ?>d<!x>e", "abcde"),
    ("seen<!-- never closed <p>no", "seen"), ("seen<!-->too<!--->and<!-- x --!>this", "seentooandthis"), ("a<![", "a"), ("a<!", "a"),
    (f"<table><tr><td>Name<td>Age<td>City<tr><td>{LONG}<td>7<td>Ulm<tr><td colspan=2>both<td>Rom</table>",
     f"Name  Age  City\n{LONG.strip()}\n      7    Ulm\nboth       Rom"),
    ("<table><tr><td rowspan=2>A<td>b<tr><td>c<tr><td>D<td>e</table>", "A  b\n   c\nD  e"),
])
def test_sections_and_spans(html, text):
    assert visible_text(html) == text


PARTS = ["<![", "<!", "<!--", "-->", "]]>", "<?", ">", "<", "/", "<table>", "<tr>", "<td colspan=3>", "<td rowspan=x>", "</table>", "<script>",
         "</script>", "<p", " hidden", "&", "&#", "&#x110000;", "<li>", "<pre>", "a", " ", "\n", "'", '"', "=", "\x00"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=3)), max_size=40).map("".join))
def test_no_page_fails(html):
    assert isinstance(visible_text(html), str)

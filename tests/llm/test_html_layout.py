"""Layout of small pages written out by hand."""

from __future__ import annotations

import time

import pytest

from fundscope.llm.html_layout import extract_text, visible_text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<head><title>T</title></head><body>a<p>b<p>c <b> d</b>e</body>", "a\n\nb\n\nc de"),
    ("<div>a</div><div>b<br>c</div>", "a\nb\nc"),
    ("<head><title>T</title><p>Hello", "Hello"),
    ("<html><head><meta charset=utf-8><style>p{}</style>\n<script>1</script> Hello<p>you", "Hello\n\nyou"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>z", "- a\n- b\n  1. x\n  2. y\n- c\n\nz"),
    ("<table><caption>T</caption><tr><th>name<th>n<tr><td>long name<td>1<tr><td>é<td>20</table>",
     "T\nname       n\nlong name  1\né          20"),
    ("a<script>var t='</p>'</script><span hidden>no</span><i style='display: NONE'>no</i>b", "ab"),
    ("<pre>x  y\n  z</pre>", "x  y\n  z"),
    ("<p>one</b></p></div>two", "one\n\ntwo"),
    ("<dl><dt>k<dd>v<dt>l<dd>w</dl>", "k\n  v\nl\n  w"),
    ("<table><tr><td>a<table><tr><td>b</table><td>c</table>", "a b  c"),
    ("<img alt='photo'> by me", "photo by me"),
    ("<p>So <math><semantics><mrow><mi>E</mi><mo>=</mo><mfrac><mi>a</mi><mn>2</mn></mfrac></mrow>"
     "<annotation>E=\\frac</annotation></semantics></math>.", "So E= a 2 ."),
    ("<svg><title>no</title><defs><text>no</text></defs>no<path d='M0'/><desc/><g><text>Sales</text>"
     "<text>20<tspan>26</tspan></text></g></svg> up", "Sales 2026 up"),
    ("<svg><defs><path><p>after", "after"),
    ("<svg><foreignObject><div>in</div></foreignObject></svg><desc>out</desc>", "in\nout"),
    ("Size<select><option>S<option selected>M<option>L</select>only", "Size M only"),
    ("<select><option disabled>Pick<optgroup label=g><option>A<option>B</select>", "A"),
    ("<table><td>a<td>bb<tr><td>ccc<td>d</table>", "a    bb\nccc  d"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>",
     "a  b  c\n   d  e\nf  g"),
    ("<table><tr><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a     b\nc  d  e"),
    ("<table><tr><td rowspan=x>a<td colspan='-1'>b<tr><td><td>c</table>", "a  b\n   c"),
    ("a<div style='visibility:hidden'>no<img alt=no><b style='visibility: visible'>yes</b>no</div>b",
     "a\nyes\nb"),
    ("<input value=at><input placeholder=B><input type=hidden value=no><input type=submit>"
     "<button>Go</button><textarea>t</textarea>", "at B Submit Go t"),
    ("a < b<a href='x", "a < b"), ("x<!-- y", "x"), ("1 <2", "1 <2"),
    ("<select multiple><option>A<option hidden>B<option label=C>x</select>", "A C"),
])
def test_layout(html, text):
    assert visible_text(html) == text


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20_000 + "x") == "x"
    assert visible_text("<p>w</p>" * 50_000).count("w") == 50_000


def test_output_and_time_follow_the_page():
    long_cell = "<table><tr><td>" + "w" * 20_000 + "<td>x" + "<tr><td>a<td>b" * 2_000 + "</table>"
    text = visible_text(long_cell)
    assert len(text) < 10 * len(long_cell) and text.count("b") == 2_000 and "w" * 20_000 in text
    held = "<table><tr>" + "<td rowspan=999>" * 3_000 + "<tr><td>x" * 3_000 + "</table>"
    assert len(visible_text(held)) < 20 * len(held)
    start = time.process_time()
    assert visible_text("t" + "<a " * 100_000) == "t"
    assert time.process_time() - start < 1


@pytest.mark.parametrize("outer", ["<span>", "<div>"])
def test_deep_elements_stay_what_they_are(outer):
    page = ("a<script>var t</script><b hidden>no</b><i style='display:none'>no <u>no</u></i>"
            "<table><tr><td>long<td>b<tr><td>c<td>d</table>")
    assert visible_text(outer * 5_000 + page) == "a\n\nlong  b\nc     d"


def test_deep_lists():
    lines = visible_text("<ul><li>x" * 3_000).split("\n")
    assert len(lines) == 3_000 and all(line.endswith("- x") for line in lines)
    assert lines[100] == " " * 200 + "- x"


def test_rows_pass_through(spark):
    pages = spark.createDataFrame([(1, "<p>a", "u"), (1, "<p>a", "u"), (None, None, None)],
                                  "page_id BIGINT, html STRING, url STRING")
    found = extract_text(pages)
    assert found.columns == ["page_id", "html", "url", "text"]
    assert sorted(r.text for r in found.collect()) == ["", "a", "a"]
    assert extract_text(pages.limit(0)).count() == 0

"""Tests for HTML-to-text rendering. The pages are synthetic, and many are deliberately malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.html_text import extract_text, render_page
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns

CASES = {
    "inline text": ("a <b> b</b><i>c </i>\n d&nbsp;&amp;&#x41;&copy", "a bc d\xa0&A©"),
    "blocks": (
        "<h1>T</h1><div>a<div>b</div></div><p>c<br>d<br><br>e",
        "T\n\na\nb\n\nc\nd\n\ne",
    ),
    "implied body": ("<head><title>t</title><meta x=1>a</body></html>b", "ab"),
    "implied paragraph end": ("<p hidden><b>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "misnested inline": ("<b hidden>a<i>b</b>c</i><u><p>d</u>e</p>", "c\n\nde"),
    "raw text": ('<script>"</p><!--"</SCRIPT>a<textarea><b>&lt;</textarea>', "a\n<b><"),
    "comments": ("<!DOCTYPE html>a<!-- <p> -->b<!-->c<?xml?>d<!-- open", "abcd"),
    "stray brackets": ("1 < 2 <3 <a href='>' title=it's>b</a> <", "1 < 2 <3 b <"),
    "inline styles": (
        'a<p style="Display : None">b</p><i style="display:block">c</i>',
        "a\nc",
    ),
    "visibility": (
        '<p style="visibility:hidden">a<b style="visibility:visible">b</b>c',
        "b",
    ),
    "style rules": (
        "<p class='x ad'>a<p id=n>b<p class=ad id=k>c<p class=web>d<style>/* p{display:none} */"
        "#k{display:block} p.ad, #n{display:none} @media print{.web{display:none}}</style>",
        "c\n\nd",
    ),
    "closed widgets": (
        "<dialog>a</dialog><details><summary>b</summary>c</details><template><p>d</template>e",
        "b\ne",
    ),
    "drawings": (
        "<svg><title/><desc>a</desc><path d='M0'/><text>b</text></svg>c",
        "bc",
    ),
    "preformatted": ("<p>a</p><pre>  b\n\n\tc</pre>", "a\n\n  b\n\n\tc"),
    "lists": (
        "<ol start=9><li>a<li>b<ul><li>c<br>d<li hidden>x<li>e</ul><li value=20>f</ol>",
        "9. a\n10. b\n    - c\n      d\n    - e\n20. f",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tbody><tr><td>日本<td>1<br>2<tr><td><td>3</table>",
        "T\nname  n\n日本  1\n      2\n      3",
    ),
    "spans": (
        "<table>stray<td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<td>e</table>",
        "stray\na  wide cell  b\n   c  d       e",
    ),
    "nested tables": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "wide cell": (
        f"<table><td>{'a' * 99}<td>b<tr><td>c<td>d",
        f"{'a' * 99}  b\n{'c':62}d",
    ),
    "huge numbers": (f"<ol start={'9' * 5000}>&#{'9' * 5000};", "\ufffd"),
}
VISIBLE_TAGS = "a b blockquote br caption dd div h1 li ol option p pre table tbody td tr ul".split()
TAGS = [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")] + [
    "<td rowspan=3>"
]


@pytest.mark.parametrize(("page", "text"), CASES.values(), ids=CASES)
def test_renders_expected_layout(page, text):
    assert render_page(page) == text


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(TAGS), max_size=60))
def test_malformed_html_renders_each_visible_word_exactly_once(tags):
    page = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_page(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<blockquote>", "<table><td>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render_page(f"{opening}x " * 3000).count("x") == 3000


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<a b='", "<!--", "<", "</", "<a b= ", "<style>/*{"]
)
def test_unterminated_markup_parses_in_linear_time(unfinished):
    assert render_page("kept " + unfinished * 100_000).startswith("kept")


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    schema = "page_id bigint, html string"
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>word" * 200_000),
    ]
    pages_df = extract_text(
        add_conflicting_columns(make_df(spark, rows, schema), "text")
    )
    long_text = "\n\n".join(["word"] * 200_000)
    expected = [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b"), (4, long_text)]
    assert_rows_equal(pages_df.select("page_id", "text"), expected)
    assert extract_text(make_df(spark, [], schema)).isEmpty()

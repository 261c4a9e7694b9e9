import random
import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.llm import queries
from hazecast.llm.html_text import extract_text, render
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import fetch_sql_rows, table

LAYOUT_CASES = {
    "<h1>Top</h1><p>one\n  <b>t</b>wo<p>three<div>four</div><div>five</div>": "Top\n\none two\n\nthree\n\nfour\nfive",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<p>a<br></p><br><p>b": "a\n\n\nb",
    "x<pre>\n  a  b\r\n\n c\n</pre>y": "x\n\n  a  b\n\n c\n\ny",
    "<span style='white-space: pre'>a  b</span>  c<span style=display:block>d</span>": "a  b c\nd",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=2>f</ol><li></ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  2. f\n\ng"
    ),
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    "<dl><dt>a<dd>b<dt>c</dl><select><option>d<option>e</select>": "a\nb\nc\n\nd\ne",
    "<table><caption>Air<tr><th>city<th>n<tr><td>Ozh<td>12<tr><td><td>3</table>": "Air\ncity | n\nOzh  | 12\n     | 3",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<td>d</table>": "a | b | c\n  | wide cell | d",
    "<table>stray<tr><td>漢字<br>x<td>y<tr><td>z<td><table><tr><td>1<td>2</table></table>": (
        "stray\n漢字 | y\nx\nz    | 1 | 2"
    ),
    f"<table><tr><td>{'w' * 99}<td>a<tr><td>b<td>c": f"{'w' * 99} | a\nb{' ' * 98} | c",
    f"<table><tr>{'<td>aa' * 99}<tr>{'<td>b' * 99}": " | ".join(["aa"] * 99)
    + "\n"
    + "  | ".join("b" * 99),
    "a<span style=display:table-cell>b</span><span style=display:table-cell>c</span>d": "a b | c d",
    "<style>b{display:table}i{display:table-row}u{display:table-cell}</style><b><i><u>a</u><u>b</i><i><u>cd</u><u>e": (
        "a  | b\ncd | e"
    ),
    "<td>no</td> <tr>table": "no table",
    "1 < 2 &amp;&lt;p&gt; &copy &#x41;&#66; &nosuch; a&nbsp; b": "1 < 2 &<p> © AB &nosuch; a\u00a0 b",
    '<A HREF=\'>\' title="a>b">link</a><img alt=x><p class="cut': "link",
}
HIDDEN_MARKUP = [
    "<head><title>x</title><meta charset=x><style>p{}</style>",
    "<script>if (a<b) '</p><!--'</SCRIPT >",
    "<!-- <p>x --><!DOCTYPE x><?x?><!-->",
    "<template><td>x<p>x</template><noscript>x</noscript><iframe>x</iframe><svg><title/><desc>x</desc></svg>",
    "<div hidden><div>x</div>x</div>",
    "<p style='color:red; DISPLAY : none'>x<p>",
    "<ul><li hidden>x</ul>",
    "<dialog>x</dialog><input type=hidden value=x>",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>",
    "<details>x<p>x</p><summary>",
    "<i>" * 300 + "<b hidden>x</b>",
]
STYLED_HTML = "<div class='box wide'>a <span id=Note class=tip>b</span></div><p class=tip style='display:block'>c"
STYLESHEET_CASES = {
    ".tip {color: red; display: none}": "a\n\nc",
    ".tip {display: none !important; display: block}": "a",
    "h1, DIV.wide.box {display: none} p.box, .BOX {visibility: hidden}": "c",
    "#Note {display: inline} span.tip {display: none}": "a b\n\nc",
    "#note {display: inline} .tip {display: inline} .tip {display: none}": "a\n\nc",
    "* {visibility: hidden} span {visibility: visible}": "b",
    "span {display: block}": "a\nb\n\nc",
    "@import 'x;{'; /* div {display: none} */ a {content: '}'} @media screen {span {display: none": "a\n\nc",
    "@media print {div {display: none}} nav span, span:hover, span::after, span[lang] {display: none}": "a b\n\nc",
    "span {display: none} @media (min-width: 40em) {span {display: block}}": "a b\n\nc",
    ".box > .tip {display: block} .tip {display: none}": "a\nb\n\nc",
    "b + .tip {display: block} .tip {display: none}": "a b\n\nc",
    "html .box  span {display: none}": "a\n\nc",
    "body>.tip {visibility: hidden} body > span, p span, span div, > p, div >> span {display: none}": "a b",
}
TAGS = "p div b a li ul ol table tr td th tbody caption h1 pre br dd span button option".split()
TAG_SOUP_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<td colspan=3 rowspan=2>"
]


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_layout(html, text):
    assert render(html) == text


@pytest.mark.parametrize("html", HIDDEN_MARKUP, ids=range(len(HIDDEN_MARKUP)))
def test_skips_hidden_markup_and_keeps_following_text(html):
    assert render(html + "seen") == "seen"


@pytest.mark.parametrize(("sheet", "text"), STYLESHEET_CASES.items())
def test_stylesheets_cascade_from_any_position_and_keep_ambiguous_content(sheet, text):
    assert (
        render(f"<style>{sheet}</style>{STYLED_HTML}")
        == render(f"{STYLED_HTML}<style media=all>{sheet}</style>")
        == text
    )


@pytest.mark.parametrize(
    "html",
    [
        "<body hidden>",
        "a<html style='display:none'>",
        "<style>body{display:none}</style>",
    ],
)
def test_hidden_body_renders_empty_text(html):
    assert render(html + "<p>a</p></body></html>b") == ""


@pytest.mark.parametrize("depth", [100, 130, 10_000])
def test_nesting_depth_does_not_affect_text_or_layout(depth):
    assert (
        render("<div hidden>" + "<span>x" * depth + "</div><p>Visible article</p>")
        == "Visible article"
    )
    assert (
        render(
            "<style>.menu li{display:none}</style><ul class=menu>"
            + "<div>" * depth
            + "<li>x</ul>a"
        )
        == "a"
    )
    for html, text in LAYOUT_CASES.items():
        assert render("<font>" * depth + html) == text


def test_unpadded_rendering_omits_only_padding():
    html = (
        "<ul><li>a<ol><li>b</ol></ul><table><tr><td>"
        + "w" * 999
        + "<tr><td>c<td>d" * 99
    )
    assert render(html, padded=False) == "- a\n1. b\n\n" + "w" * 999 + "\nc | d" * 99
    assert (
        render(html).split() == render(html, padded=False).split()
        and len(render(html)) > 99 * 999
    )


@pytest.mark.parametrize("n", [3, 6_000])
def test_layout_is_independent_of_page_size(n):
    assert render("<ul><li>w" * n).split("\n") == [
        "  " * depth + "- w" for depth in range(n)
    ]
    wide_table = render("<table><tr><td>" + "w" * n + "<tr><td>c<td>d" * n)
    assert wide_table.split("\n") == ["w" * n] + ["c".ljust(n) + " | d"] * n


def generate_random_page(rng, depth, in_item=False):
    """Return random HTML with omitted end tags and its reference rendering as text parts and line break counts."""

    def generate_children(in_item=False):
        pages = [
            generate_random_page(rng, depth - 1, in_item)
            for _ in range(rng.randint(1, 3))
        ]
        return "".join(html for html, _ in pages), [
            part for _, parts in pages for part in parts
        ]

    kind = rng.choice(["b", "div", "blockquote", "hidden", "ol", "table"])
    word = "w" * rng.choice([1, 2, 5, 70])
    if not depth:
        return f"<p>{word}</p>", [2, word, 2]
    if kind == "hidden":
        return (
            f"<nav {rng.choice(['hidden', 'style=display:none'])}>{generate_children()[0]}</nav>{word}",
            [word],
        )
    if kind == "ol":
        items = [generate_children(in_item=True) for _ in range(rng.randint(1, 3))]
        margin = 2 - in_item
        texts = [
            f"{i}. " + re.sub("\n(?=.)", "\n   ", join_rendered_parts(parts))
            for i, (_, parts) in enumerate(items, 1)
        ]
        return f"<ol>{''.join(f'<li>{html}' for html, _ in items)}</ol>", [
            margin,
            "\n".join(texts),
            margin,
        ]
    if kind == "table":
        rows = [(generate_children(), f"c{i}") for i in range(rng.randint(1, 3))]
        cells = [
            (join_rendered_parts(parts).split("\n"), last_cell)
            for (_, parts), last_cell in rows
        ]
        width = max(len(line) for lines, _ in cells for line in lines)
        text = "\n".join(
            "\n".join([f"{lines[0]:{width}} | {last_cell}", *lines[1:]])
            for lines, last_cell in cells
        )
        return (
            f"<table>{''.join(f'<tr><td>{html}<td>{last_cell}' for (html, _), last_cell in rows)}</table>",
            [2, text, 2],
        )
    (html, parts), margin = generate_children(in_item), [
        "b",
        "div",
        "blockquote",
    ].index(kind)
    return f"<{kind}>{html}</{kind}>", [margin, *parts, margin]


def join_rendered_parts(parts):
    text, breaks = "", 0
    for part in parts:
        if isinstance(part, str):
            text = text + "\n" * breaks * bool(text) + part
            breaks = 0
        else:
            breaks = max(breaks, part)
    return text


def test_random_pages_match_reference_renderer():
    for seed in range(400):
        html, parts = generate_random_page(random.Random(seed), 4)
        assert render(html) == join_rendered_parts(parts), html


def test_ignores_print_commented_and_template_stylesheets():
    sheet = "p {display: none}</style>"
    assert (
        render(
            f"<style media=print>{sheet}<!--<style>{sheet}--><template><style>{sheet}</template><p>a"
        )
        == "a"
    )


@pytest.mark.parametrize(
    "unit",
    ["{", "}", "'", "/*", "a[", ":b(", "a,", " ", ".x.cN{display:block}", "display:x;"],
)
def test_long_and_malformed_stylesheets_take_linear_time(unit):
    start_time = time.process_time()
    numbers = list(map(str, range(10_000)))
    sheet = "".join(unit.replace("N", number) for number in numbers) + "{display:block}"
    text = render(
        f"<style>{sheet}</style>"
        + "".join(f"<p class='x c{number}'>w" for number in numbers)
    )
    assert text.count("w") == 10_000 and time.process_time() - start_time < 20


@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
@settings(max_examples=1_000, deadline=None)
def test_tag_soup_preserves_each_word_exactly_once(tags):
    text = render("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w",
        "<table><tr><td>w",
        "<ul><li>w",
        "<b>w</p>",
        "<td colspan=999>w<br>",
        "<tr><td rowspan=9999>w",
    ],
)
def test_deep_and_wide_pages_take_linear_time_and_space(unit):
    start_time = time.process_time()
    html = "<table>" + unit * 10_000 + "&#" + "9" * 5_000 + '<a b="' * 10_000
    text = render(html)
    unpadded = render(html, padded=False)
    assert (
        text.count("w") == unpadded.count("w") == 10_000
        and time.process_time() - start_time < 20
    )
    assert len(unpadded) < 4_000_000
    expected_indented_lines = {
        "<ul><li>w": ("  " * row + "- w" for row in range(10_000)),
        "<tr><td rowspan=9999>w": (
            "   | " + "  | " * (row - 1) + "w" if row % 9_999 else "w"
            for row in range(10_000)
        ),
    }
    if unit in expected_indented_lines:
        assert text.removesuffix("\ufffd").split("\n") == list(
            expected_indented_lines[unit]
        )
    else:
        assert len(text) < 4_000_000


def test_handles_null_empty_and_duplicate_pages_and_column_name_collision(spark):
    rows = [(None, None, None), (1, "u", ""), (2, "u", "<p>a"), (2, "u", "<p>a")]
    pages = table(spark, "pages", rows).withColumn("text", F.lit(1))
    assert_same_rows(
        extract_text(pages),
        [(None, None, ""), (1, "u", ""), (2, "u", "a"), (2, "u", "a")],
    )


def test_query_extracts_all_body_words_in_order_without_shuffle(spark, medium_folder):
    rendered = queries.page_texts(spark, medium_folder)
    assert "Exchange" not in get_executed_plan(rendered)
    texts = {row.page_id: row.text for row in rendered.collect()}
    for page_id, html in fetch_sql_rows(
        medium_folder, "select page_id, html from pages"
    ):
        body = html.partition("</head>")[2].replace("<li>", " - ")
        assert texts[page_id].split() == unescape(re.sub("<[^>]*>", " ", body)).split()

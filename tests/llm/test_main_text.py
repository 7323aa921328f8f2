"""Tests that main text extraction recovers articles unchanged from several synthetic page layouts."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import main_text, queries
from reelrank.llm.main_text import Page
from tests.llm.support import (
    collect_by_id,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df

LINKS_HTML = "".join(f'<li><a href="/{n}">{prose(n, 3)}</a></li>' for n in range(8))
COMMENTS_HTML = "".join(
    f'<div><a href="/u{n}">reader</a><p>{prose(n, 15)}</p><a href="#">Reply</a></div>'
    for n in range(4)
)
FRAGMENTS = '< > </ <!-- = " x y <p> <a\thref> </a> <li> <h1> </h1> <article> <main> <div> </div> <nav> <td>'.split(
    " "
)
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><ul>{LINKS_HTML}</ul></header><main><article><header><h1>{{title}}</h1></header>{{first}}"
        f"<aside>{prose(1)}</aside>{{second}}<footer>Filed under news</footer></article>"
        f'<section id="comments"><article><p>{prose(2, 3000)}</p></article></section></main><footer>{prose(3)}</footer>'
    ),
    "named by classes": (
        f'<div class="page has-sidebar"><div class="cookieNotice">{prose(1)}</div><div class="post"><h1>{{title}}</h1>'
        f'{{first}}<div class="ad-slot">{prose(2)}</div>{{second}}</div>'
        f'<div class="sidebar"><p>{prose(3)}</p></div></div>'
    ),
    "anonymous": (
        f'<div class="x1"><ul>{LINKS_HTML}</ul></div><div class="x2">{prose(1, 40)}</div>'
        f'<div class="x3"><h1>{{title}}</h1>{{first}}<div><ul>{LINKS_HTML}</ul></div>{{second}}</div>'
        f'<div class="x4">{COMMENTS_HTML}</div><div>All rights kept.</div>'
    ),
    "outweighed by comments": (
        f"<div><h1>Zed</h1><ul>{LINKS_HTML}</ul></div><div><div><h1>{{title}}</h1><div>{{first}}</div><div>{{second}}</div>"
        f"</div><div>{f'<div><b>reader</b><p>{prose(1, 60)}</p></div>' * 6}</div></div><p>{prose(2, 20)}</p>"
    ),
    "among teasers": (
        f"<article><h1>{{title}}</h1>{{first}}{{second}}</article>"
        f"<div>{f'<article><h1>{prose(1, 12)}</h1><p>{prose(2, 9)} <a href=/more>More</a></p></article>' * 3}</div>"
    ),
    "in parts": (
        f'<ul>{LINKS_HTML}</ul><div><div class="t"><h1>{{title}}</h1></div><div class="part">{{first}}</div>'
        f'<div class="y"><a href="/buy">{prose(1, 9)}</a></div><div class="part">{{second}}</div></div>'
    ),
    "table in a form": (
        f'<form action="/"><table><tr><td><ul>{LINKS_HTML}</ul><td><h1>{{title}}</h1>{{first}}{{second}}'
        f"<tr><td><ul>{LINKS_HTML}</ul></table></form>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "sizes", [(60, 2, 80, 45), (400, 30, 25, 300), (25, 30, 20, 35)]
)
def test_extracts_article_from_layout(layout, sizes):
    blocks = [
        " ".join(prose(seed, size).split()) for seed, size in enumerate(sizes, 50)
    ]
    html_blocks = [
        re.sub(r" (\w+) (\w+) ", r' <a href="/x">\1</a>\n <em>\2</em> ', block, count=1)
        for block in blocks
    ]
    first, second = (
        "".join(f"<p>{block}</p>" for block in half)
        for half in (html_blocks[:2], html_blocks[2:])
    )
    page = LAYOUTS[layout].format(title="A &amp; B", first=first, second=second)
    assert Page(
        f"<html><head><title>x</title></head><body>{page}"
    ).main_text() == "\n".join(["A & B", *blocks])


@pytest.mark.parametrize(
    "page, expected",
    [
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>a&lt;b&gt; &#233;&#x1F600; &amp;amp; &bogus;<p>next<br>line",
            "a<b> é😀 &amp; &bogus;\nnext\nline",
        ),
        (
            '<script>var t = "</p><p>no";</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<div><p><b>bold<p>un<i>broken</i></div></span>", "bold\nunbroken"),
        (
            '<div><p>shown<span hidden>no</span></p><p style="display: none">no</p>tail</div>',
            "shown\ntail",
        ),
        (
            "<article><h2>List</h2><ul><li>one<li>two<ul><li>inner</ul></ul></article>",
            "List\none\ntwo\ninner",
        ),
        (
            "<div>Notice</div><div><div><p>one part<p>of it</div><div><p>another</div></div>",
            "one part\nof it\nanother",
        ),
        (f"<nav>menu</nav><ul>{LINKS_HTML}</ul><footer>all chrome</footer>", ""),
        ("<p>cut off<script>never closed", "cut off"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
    ],
)
def test_extracts_text_from_markup(page, expected):
    assert Page(page).main_text() == expected


def test_composite_density_matches_manual_calculation():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert main_text.composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2) / math.log(base)
    )
    assert main_text.composite_density(30, 1, 30, 1, 0.25) == 0


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8))
def test_malformed_html_yields_normalised_lines(fragments):
    text = Page("".join(fragments)).main_text()
    assert text == "" or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "<div>" * 50_000 + "deep"),
        (3, "<p>word " * 50_000),
        *[(None, "same")] * 2,
    ]
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows)
    ).selectExpr("*", "1 AS text")
    actual = sorted(row.text for row in main_text.extract(pages).collect())
    assert actual == ["", "", "deep", "same", "same", "\n".join(["word"] * 50_000)]


def test_extracts_article_elements_from_sample_pages(spark, samples):
    actual = collect_by_id(queries.page_texts(spark, str(samples / "sf0.1")), "page_id")
    for page in read_sample_rows(samples, "pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert actual[page["page_id"]].text == "\n".join(filter(None, blocks))

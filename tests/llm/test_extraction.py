from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sorted_tuples, generate_prose, read_rows, table
from tickloom.llm import extraction, queries
from tickloom.llm.bilstm import BiLstm
from tickloom.llm.html_blocks import Page
from tickloom.llm.page_layouts import SyntheticPage

# Synthetic pages. Placeholders: {m} main text block, {t} short main text block, {b} boilerplate, {w} single word.
PAGE_TEMPLATES = {
    "semantic": """<body><div id="cookie-banner"><p>{b}</p><button>{w}</button></div>
        <header><a>{w}</a><nav><ul><li><a>{w}</a><li><a>{w}</a></ul></nav></header>
        <main><article><h1>{t}</h1><p>{m}</p><div class="advert">{b}</div><h2>{t}</h2><p>{m}</p>
        <ul><li>{t}</li><li>{t}</li></ul><aside><p>{b}</p></aside><p>{m}</p></article>
        <section id="comments"><h3>{w}</h3><article class="comment"><p>{b}</p></article>
        <article class="comment"><p>{b}</p></article></section></main><footer><p>{b}</p></footer>""",
    "named": """<div class="page has-sidebar"><div class="topMenu"><a>{w}</a> | <a>{w}</a></div>
        <div id="sidebar"><h3>{w}</h3><p>{b}</p></div>
        <div class="post"><h1>{t}</h1><div class="entry-content"><p>{m}<p>{m}<blockquote>{m}</blockquote>
        <form><label>{w}</label><input><button>{w}</button></form><p>{m}</div></div>
        <div class="comments"><div class="comment"><b>{w}</b><p>{b}</p></div></div>
        <div class="footer">{b}</div></div>""",
    "nameless": """<div class="q1"><ul><li><a>{w}</a></li><li><a>{w}</a></li><li><a>{w}</a></li></ul></div>
        <div class="z8"><div class="k2"><h1>{t}</h1><p>{m}</p><p>{m}</p><p>{m}</p><p>{m}</p></div>
        <div class="v5"><h3>{w}</h3><div><a>{w}</a><p>{b}</p></div><div><a>{w}</a><p>{b}</p></div></div></div>
        <div class="j7"><a>{w}</a> <a>{w}</a></div>""",
    "form": """<form id="page"><div class="hdr"><a>{w}</a> <a>{w}</a></div><div class="bodyText"><h1>{t}</h1><p>{m}</p>
        <p>{m}</p><p>{m}</p></div><div class="footer">{b}</div></form>""",
    "table": """<table><tr><td><a>{w}</a><br><a>{w}</a><br><a>{w}</a>
        <td><h1>{t}</h1><p>{m}</p><p>{m}</p><p>{m}</p></table><div><small>&copy; {w} {w}</small></div>""",
    "only_a_menu": "<nav><ul>" + "<li><a>{w}</a></li>" * 8 + "</ul></nav>",
    "only_comments": '<div class="comments">' + "<p>{b}</p>" * 6 + "</div>",
    "only_an_article": "<article><h1>{t}</h1>" + "<p>{m}</p>" * 5 + "</article>",
}


@pytest.fixture(scope="module")
def labeller(spark, small_snapshot) -> extraction.BlockLabeller:
    return extraction.fit(queries.read_table(spark, small_snapshot, "pages"))


def extract_article_text(page_html: str) -> str:
    fragments = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    blocks = (
        " ".join(html.unescape(re.sub("<br?>", " ", fragment)).split())
        for fragment in fragments
    )
    return "\n\n".join(filter(None, blocks))


def test_extracts_exact_article_text_from_unseen_pages(spark, snapshot, labeller):
    actual = extraction.extract_main_text(
        queries.read_table(spark, snapshot, "pages"), labeller
    ).collect()
    assert len(actual) == len(read_rows(snapshot, "pages", "page_id"))
    assert [
        row.page_id
        for row in actual
        if row.text != extract_article_text(row.html) or row.n_chars != len(row.text)
    ] == []


def test_main_texts_query_trains_on_input_pages_and_extracts_exact_text(
    spark, data_root
):
    pages = read_rows(str(data_root / "sf0.1"), "pages", "page_id", "url", "html")
    expected = [
        (
            page_id,
            url,
            extract_article_text(page_html),
            len(extract_article_text(page_html)),
        )
        for page_id, url, page_html in pages
    ]
    assert sorted_tuples(
        queries.main_texts(spark, str(data_root / "sf0.1"))
    ) == sorted_tuples(expected)


@pytest.mark.parametrize("name", PAGE_TEMPLATES)
def test_removes_boilerplate_from_handwritten_layouts(labeller, name):
    rng, num_correct = random.Random(name), 0
    for _ in range(20):
        main_blocks = []

        def fill_placeholder(match: re.Match) -> str:
            text = generate_prose(
                rng, {"w": 1, "t": 6}.get(match[1]) or rng.randint(15, 60)
            )
            main_blocks.extend([text] * (match[1] in "mt"))
            return text

        num_correct += labeller.main_texts(
            [re.sub("{(.)}", fill_placeholder, PAGE_TEMPLATES[name])]
        ) == ["\n\n".join(main_blocks)]
    assert num_correct >= 18


def test_block_jaccard_similarity_on_unseen_layouts_exceeds_threshold(labeller):
    rng = random.Random(99)
    words = generate_prose(rng, 20_000).split()
    layouts = [SyntheticPage(words, rng) for _ in range(300)]
    extracted_texts = labeller.main_texts([layout.source for layout in layouts])
    pairs = [
        (set(text.split("\n\n")), set(layout.main_text.split("\n\n")))
        for text, layout in zip(extracted_texts, layouts)
    ]
    assert sum(len(actual & expected) for actual, expected in pairs) > 0.93 * sum(
        len(actual | expected) for actual, expected in pairs
    )


def test_handles_null_empty_malformed_and_very_long_pages(spark, labeller):
    paragraphs = [f"Paragraph number {i} of a very long article." for i in range(5000)]
    html_sources = [
        None,
        "",
        "<script>x</script>",
        "<article><h1>T</h1><p>" + "<p>".join(paragraphs),
    ]
    html_sources += ["<div>" * 20_000, "<a " * 50_000]
    pages_df = table(
        spark,
        "page_id long, html string",
        [*enumerate(html_sources), (None, ""), (None, "")],
    )
    result = extraction.extract_main_text(
        pages_df.withColumn("text", F.lit(0)), labeller
    )
    result = result.orderBy(F.asc_nulls_last("page_id")).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "",
        "\n\n".join(["T", *paragraphs]),
        "",
        "",
        "",
        "",
    ]


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F642;&nbsp;&eacute; &bogus;",
            ["a&b <i> é🙂 é &bogus;"],
        ),
        ("<P>one\n\t two<BR>three<br/> <br>four</P>", ["one two three", "four"]),
        (
            "<p>in<b>li</b>ne <a href='x>y' title=\"<p>\">link</a><p><b>next",
            ["inline link", "next"],
        ),
        (
            "<script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><![CDATA[z]]>1 < 2 <3",
            ["1 < 2 <3"],
        ),
        (
            "<div hidden><p>a</div><p>b<span style='display: none'>c</span><svg><text>d</text></svg>e",
            ["be"],
        ),
        (
            "</div>a</span>b<ul><li>c<li>d</ul><table><tr><td>e<td>f</table>g<p",
            ["ab", "c", "d", "e", "f", "g"],
        ),
        ("<p>a<!-->b<!--->c<!-- x --!>d<p>e", ["abcd", "e"]),
        (
            "<script>'</scripts>'</script defer><p>a<style>x</style/><p>b<noframes><p>y</noframes>",
            ["a", "b"],
        ),
        (
            "<p>a <video><source><track>No video</video>b <object><param>No plugin</object>c",
            ["a b c"],
        ),
        (
            "<p><acronym>ABC</acronym> is <ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby>.",
            ["ABC is 漢(kan)."],
        ),
        (
            "<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x = 1</annotation></math> holds",
            ["So x=1 holds"],
        ),
        (
            "<p>Posted <relative-time>two days</relative-time> ago",
            ["Posted two days ago"],
        ),
        (
            "<p>a<template><p>x<template>y</template></p>z</template>b</template><p>c<template>open",
            ["ab", "c"],
        ),
        (f"&#{'9' * 5000};", ["�"]),
    ],
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(BiLstm(5, 4, 3).weights))
    vectors = rng.normal(size=(9, 5))
    lengths = np.array([3, 0, 5, 1])
    labels = np.array([0, 1, 1, np.nan, 0, 1, 0, 0, 1])

    def loss(params: np.ndarray) -> float:
        network = BiLstm(5, 4, 3, params)
        logits = network.logits(network.embed(vectors), lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits)

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert BiLstm(5, 4, 3, weights).gradient(vectors, lengths, labels) == pytest.approx(
        numerical_gradient, abs=1e-6
    )

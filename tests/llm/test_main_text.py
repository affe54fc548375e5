"""Test main-text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest

from tillwise.llm.crf import LinearChainCRF, forward_backward
from tillwise.llm.html_blocks import extract_leaf_blocks
from tillwise.llm.main_text import (
    extract_articles,
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from tillwise.llm.page_layouts import generate_labelled_pages

LONG_PARAGRAPH = "The river rose all night, and by morning the lower meadows had become a lake that reached the church."
ARTICLE_HTML = f"<h1>The flood</h1><p>{LONG_PARAGRAPH}<p>Yes.</p><h2>After</h2><ul><li>mud<li>more mud</ul>"
ARTICLE_HTML += "<p>See <a href=x>it</a> &amp; go"
ARTICLE_TEXT = f"The flood\n{LONG_PARAGRAPH}\nYes.\nAfter\nmud\nmore mud\nSee it & go"
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article><aside><p>{LONG_PARAGRAPH}</aside></main>",
    f"<div id=topMenu>{MENU_HTML}</div><div class=cookie-bar>{LONG_PARAGRAPH}</div><div class=story>{ARTICLE_HTML}</div><footer>{LONG_PARAGRAPH}",
    f"<article>{ARTICLE_HTML}<section id=comments>{f'<article><p>{LONG_PARAGRAPH}</p></article>' * 30}</section></article>",
    f"<form><div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>© 2020 Daily. All rights reserved.</div></form>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
    f"<body class=sidebar><div class='has-sidebar'><div class=post>{ARTICLE_HTML}<div class=ad>{LONG_PARAGRAPH}</div></div></div>",
    f"<div>{LONG_PARAGRAPH}</div><article>{ARTICLE_HTML}<form><p>{LONG_PARAGRAPH}</p><button>Send</button></form></article><div>{MENU_HTML}</div>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCRF:
    return fit_extractor(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<p> a <b>b</b>c\n&lt;&#233;&nbsp;d<br>e<br> <br>f</i><div>g</div>h",
            ["a bc <é d e", "f", "g", "h"],
        ),
        (
            "<p>1 < 2<span hidden>no</span><svg><text>no</text></svg><p style='display: none'>no<p>3<a",
            ["1 < 2", "3"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=["unseen", "white space", "broken", "deep", "overlong reference"],
)
def test_extracts_leaf_blocks(html, expected):
    assert [block.text for block in extract_leaf_blocks(html)] == expected


def test_forward_backward_and_viterbi_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2, 2))
    edges = rng.integers(2, size=7)
    paths = np.array(list(product((0, 1), repeat=7)))
    weights = np.exp(
        paths @ scores + transitions[edges[1:], paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    log_partition, marginals, transition_counts = forward_backward(
        np.tile(scores, 2), transitions, np.tile(edges, 2), np.array([7, 7])
    )
    assert log_partition == pytest.approx(2 * np.log(weights.sum()))
    assert marginals[7:] == pytest.approx(weights @ paths / weights.sum())
    assert transition_counts[:, :, 1].sum() == pytest.approx(2 * marginals[1:7].sum())
    assert (
        LinearChainCRF({}, transitions.tolist()).decode(scores.tolist(), edges)
        == paths[weights.argmax()].tolist()
    )


def test_precision_and_recall_on_held_out_layouts(spark, model):
    rows = extract_main_text(
        generate_labelled_pages(spark, 300, seed=1), model
    ).collect()
    pairs = [
        (set(row.text.splitlines()), set(row.main_text.splitlines())) for row in rows
    ]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert true_positives >= 0.98 * sum(len(actual) for actual, _ in pairs)
    assert true_positives >= 0.98 * sum(len(expected) for _, expected in pairs)


def test_extracts_handwritten_and_edge_case_pages(spark, model):
    expected = dict.fromkeys(LAYOUTS, ARTICLE_TEXT) | {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>© Daily</footer>": "",
    }
    expected[f"<article>{f'<p>{LONG_PARAGRAPH}' * 10_000}"] = "\n".join(
        [LONG_PARAGRAPH] * 10_000
    )
    pages_df = spark.createDataFrame(
        [(html, 1) for html in [*expected, ARTICLE_HTML]], "html string, text int"
    )
    rows = extract_main_text(pages_df, model).collect()
    assert len(rows) == len(expected) + 1
    assert [
        row
        for row in rows
        if (row.text, row.n_chars) != (expected[row.html], len(expected[row.html]))
    ] == []
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_model_without_labels_extracts_empty_text(spark):
    pages_df = spark.createDataFrame(
        [(ARTICLE_HTML, None)], "html string, main_text string"
    )
    assert extract_main_text(pages_df, fit_extractor(pages_df)).first().text == ""


def test_label_by_markup_skips_pages_with_ambiguous_blocks(spark):
    semantic_html = f"<nav>{MENU_HTML}</nav><div class=ad>Buy.</div><article>{ARTICLE_HTML}</article>"
    stripped_html = (
        f"<div>{MENU_HTML}</div><div data-class=ad>Buy.</div><div>{ARTICLE_HTML}</div>"
    )
    inline_ad_html = f"<article>{ARTICLE_HTML}<div class=ad>Buy.</div></article>"
    ambiguous_pages = [
        f"<div>{LONG_PARAGRAPH}</div><article>{ARTICLE_HTML}</article>",
        f"<article>{ARTICLE_HTML}{MENU_HTML}</article>",
        ARTICLE_HTML,
        "",
        None,
    ]
    rows = [
        (html, 1)
        for html in [semantic_html, semantic_html, inline_ad_html, *ambiguous_pages]
    ]
    pages_df = spark.createDataFrame(rows, "html string, draw int")
    assert sorted(label_by_markup(pages_df).collect()) == sorted(
        (html, ARTICLE_TEXT) for html in (semantic_html, stripped_html, inline_ad_html)
    )
    assert label_by_markup(pages_df.limit(0)).collect() == []


def test_training_on_single_layout_crawl_does_not_degrade_other_layouts(
    spark, sample_dir, tmp_path
):
    crawl_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    handwritten_df = spark.createDataFrame(
        [(-1, "", html) for html in LAYOUTS], crawl_df.schema
    )
    crawl_df.union(handwritten_df).write.parquet(f"{tmp_path}/pages.parquet")
    actual = extract_articles(spark, str(tmp_path)).collect()
    assert [row.text for row in actual if row.page_id == -1] == [ARTICLE_TEXT] * len(
        LAYOUTS
    )

    articles = {
        row.page_id: row.html.partition("<article>")[2].partition("</article>")[0]
        for row in crawl_df.collect()
    }
    expected = {
        page_id: "\n".join(block.text for block in extract_leaf_blocks(html))
        for page_id, html in articles.items()
    }
    assert {row.page_id: row.text for row in actual if row.page_id != -1} == expected

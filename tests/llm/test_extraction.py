"""Tests for sum-product inference against brute force, and text extraction on held-out pages. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from termloom.llm.dom import CONTENT, Forest
from termloom.llm.extraction import (
    extract_main_text,
    extract_page_texts,
    train_content_model,
)
from termloom.llm.jobs import read_table
from termloom.llm.layouts import generate_synthetic_pages
from termloom.llm.tree_model import TrainingBatch, TreeModel, Trees, compute_gradient
from tests.llm.support import make_df
from tests.support import to_multiset

PARENT = np.array([-1, 0, 1, 1, 0, -1, 5])
DEPTH = np.array([0, 1, 2, 2, 1, 0, 1])

FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs to the outer wall, the council said."
SECOND_PARAGRAPH = "Fishing boats were the first to return, followed by the ferry, which now sails twice a day."
READER_COMMENT = (
    "I have lived here for forty years and have never seen the water that high, not even in the big storm. "
    * 3
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>Finally.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Harbour reopens {FIRST_PARAGRAPH} Finally. {SECOND_PARAGRAPH}"
LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article><p>{READER_COMMENT}</article></section></main><aside>{READER_COMMENT}</aside><footer>(c) Daily',
    "classes": f'<div class="cookie-bar">We use cookies. <button>OK</button></div><div id="topMenu">{NAV_LINKS_HTML}</div>'
    f'<div class="wrap has-sidebar"><div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{READER_COMMENT}</div></div>',
    "replies within": f'<article>{ARTICLE_HTML}<div class="comments"><h3>2 replies</h3><div><p>{READER_COMMENT}</div></div></article>',
    "inserts": f'<article><header><h1>Harbour reopens</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{READER_COMMENT}</div>'
    f"<p>Finally.<form><p>Get our letter<input></form><aside>{NAV_LINKS_HTML}</aside><p>{SECOND_PARAGRAPH}<footer>Filed today</footer>",
    "run-together names": f'<div id="topnav">{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}<div class="adbox">{FIRST_PARAGRAPH}</div></div>',
    "screen reader labels": f'<main aria-label="Cookie recipes">{ARTICLE_HTML}<div aria-label="Advertisement">{FIRST_PARAGRAPH}</div>',
    "no names": f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3"><h3>More</h3>{NAV_LINKS_HTML}</div>'
    '<div class="x4">Copyright 2024 Daily.</div>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div><a href=/a>About</a> | <a href=/c>Contact</a></div>",
    "page in a form": f'<form><nav>{NAV_LINKS_HTML}</nav><div id="content">{ARTICLE_HTML}</div><footer>Daily</footer></form>',
    "nothing but the story": ARTICLE_HTML,
    "story in the body": f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>Daily</footer>",
    "hidden": f'<main>{ARTICLE_HTML}<div style="display: none">{READER_COMMENT}</div><noscript>Enable scripts</noscript></main>',
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_content_model(
        unlabelled=read_table(spark, sample, "pages").filter("page_id < 100")
    )


def enumerate_states(scores, pair_scores):
    states = np.array(list(product(range(3), repeat=len(PARENT))))
    children = np.flatnonzero(PARENT >= 0)
    edge_scores = pair_scores[states[:, PARENT[children]], states[:, children]]
    return states, np.exp(
        scores[np.arange(len(PARENT)), states].sum(axis=1) + edge_scores.sum(axis=1)
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(7, 3))
    pair_scores = rng.normal(size=(3, 3))
    states, weights = enumerate_states(scores, pair_scores)
    expected = [
        np.bincount(node_states, weights) / weights.sum() for node_states in states.T
    ]
    assert np.allclose(Trees(PARENT, DEPTH).marginals(scores, pair_scores)[0], expected)


def test_gradient_matches_finite_differences_with_unlabelled_nodes():
    rng = np.random.default_rng(2)
    labels = np.array([0, -1, 1, 2, -1, -1, 1])
    features = rng.integers(0, 4, (7, 2))
    parameters = rng.normal(size=(7, 3))

    def compute_log_likelihood(values):
        states, weights = enumerate_states(values[features].sum(axis=1), values[4:])
        return (
            np.log(
                weights[((states == labels) | (labels < 0)).all(axis=1)].sum()
                / weights.sum()
            )
            / 2
        )

    deltas = 1e-6 * np.eye(21).reshape(21, 7, 3)
    numerical_gradient = [
        (
            compute_log_likelihood(parameters + delta)
            - compute_log_likelihood(parameters)
        )
        / 1e-6
        for delta in deltas
    ]
    analytic_gradient = compute_gradient(
        TreeModel(parameters[:4], parameters[4:]),
        TrainingBatch(Trees(PARENT, DEPTH), features, labels),
    )
    assert np.allclose(analytic_gradient.ravel(), numerical_gradient, atol=1e-5)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_handwritten_layouts(model, layout):
    assert extract_page_texts(
        [f"<html><head><title>Daily</title></head><body>{LAYOUTS[layout]}"], model
    ) == [EXPECTED_TEXT]


def test_accuracy_on_held_out_layouts(model):
    pages = generate_synthetic_pages(400, seed=99)
    forest = Forest(pages)
    exact_matches = [
        actual == expected
        for actual, expected in zip(
            extract_page_texts(pages, model), forest.texts(forest.mark == CONTENT)
        )
    ]
    assert np.mean(exact_matches) > 0.9


def test_extracts_article_element_from_held_out_sample_pages(spark, sample, model):
    pages_df = read_table(spark, sample, "pages").filter("page_id >= 100")
    articles = {
        row.page_id: re.search("(?s)<article>.*</article>", row.html)[0]
        for row in pages_df.collect()
    }
    expected = {
        page_id: " ".join(unescape(re.sub("<[^>]*>", " ", html)).split())
        for page_id, html in articles.items()
    }
    assert {
        row.page_id: row.text for row in extract_main_text(pages_df, model).collect()
    } == expected


def test_training_labels_determine_extracted_content(spark):
    page_template = (
        '<body><div class="post">{0} {0} {0}</div><aside{1}>{0}</aside></body>'
    )
    rows = [
        (n, page_template.format("word " * n, ' data-label="content"'))
        for n in range(1, 60)
    ]
    labelled_df = make_df(spark, "page_id long, html string", rows)
    assert extract_page_texts(
        [page_template.format("kept", "")], train_content_model(labelled_df, composed=0)
    ) == ["kept"]


def test_returns_one_result_per_edge_case_page(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><script>var a = '<article>x</article>'": "",
        "<article><p>a&amp;b &lt;i&gt; &#x1F642;&nbsp;\n c<b>d</b>e<br>f <!-- <p>no --> 1 < 2": "a&b <i> 🙂 cde f 1 < 2",
        '<ARTICLE><P title="a>b">see <a href="/x">this</a>.</div></span><p>Next<': "see this. Next<",
        f"<article><p>big &#{'9' * 5000}; number": "big � number",
        "<article>" + "<div>" * 3000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}</p>" * 30_000: " ".join([FIRST_PARAGRAPH] * 30_000),
    }
    rows = [(page_id, "u", html) for page_id, html in enumerate(cases)] + [
        (None, None, "")
    ] * 2
    schema = "page_id long, url string, html string"
    expected = [
        (page_id, url, cases[html], len(cases[html])) for page_id, url, html in rows
    ]
    assert to_multiset(
        extract_main_text(make_df(spark, schema, rows), model)
    ) == to_multiset(expected)
    empty_df = make_df(spark, schema, [])
    assert (
        extract_main_text(
            empty_df, train_content_model(empty_df, empty_df, composed=50)
        ).collect()
        == []
    )

"""Tests for main text extraction. All pages are synthetic."""

import random
from functools import cache
from itertools import product

import pytest

from tarmac.llm.main_text import extract_main_text, fit_block_model, main_text
from tarmac.llm.min_cut import label_by_min_cut
from tarmac.llm.page_examples import generate_labelled_pages
from tarmac.workspace import create_local_dataframe
from tests.llm.corpus import collect_by_id
from tests.llm.layouts import ARTICLE_TEXT, LAYOUTS

LONG_SENTENCE = "This sentence is long enough to look like a real paragraph of an article about rivers and their bridges."
PAGE_TEMPLATE = f"""<header><p>{LONG_SENTENCE}</p></header><nav><ul><li><a href="/a>b">Home<li><a href=/>News</ul></nav>
<div class="cookie-notice">{LONG_SENTENCE}</div><aside>{LONG_SENTENCE}</aside><script>var a = "</p>{LONG_SENTENCE}";</script>
<div class=ad>{LONG_SENTENCE}</div><form><p>{LONG_SENTENCE}</p><button>Send</button></form><!-- <p>{LONG_SENTENCE}</p> -->
<section id="userComments"><article><p>{LONG_SENTENCE}</p></article></section><p hidden>{LONG_SENTENCE}<footer>{LONG_SENTENCE}</footer>"""
BODY = f"<h1>Title</h1><p><b>{LONG_SENTENCE}<br><p>Yes.</p><p> A&amp;B\n <a href=x>ca</a>f&eacute;&#33; 1 < 2<br>{LONG_SENTENCE}</p>"
EXPECTED = f"Title\n\n{LONG_SENTENCE}\n\nYes.\n\nA&B café! 1 < 2 {LONG_SENTENCE}"

default_model = cache(fit_block_model)


def extract(page, model=None):
    return extract_main_text(page, model or default_model())


@pytest.mark.parametrize(
    "wrap",
    ["<article>{}</article>", "<div class='post-content'>{}</div>", "<div>{}</div>"],
)
def test_keeps_article_and_removes_boilerplate(wrap):
    assert (
        extract(
            f"<html><head><title>No</title></head><body>{PAGE_TEMPLATE}{wrap.format(BODY)}{PAGE_TEMPLATE}"
        )
        == EXPECTED
    )


@pytest.mark.parametrize(
    "page",
    [
        "<form id=page>{frame}<article>{body}</article>{frame}</form>",
        "<div class='layout sidebar-left'>{frame}<main>{body}</main>{frame}</div>",
        "<div class='layout sidebar-left'>{frame}<div role=main>{body}</div>{frame}</div>",
        "<header>An unclosed header<main>{body}</main>{frame}",
        "{frame}<article class='post tag-social no-comments'>{body}<p class='ad has-border'>Buy.</article>",
        "<aside><form><article><p>A teaser.</article></form></aside><article>{body}{frame}</article>",
    ],
)
def test_extracts_article_despite_wrappers_and_modifier_classes(page):
    assert extract(page.format(frame=PAGE_TEMPLATE, body=BODY)) == EXPECTED


@pytest.mark.parametrize("frame", ["", PAGE_TEMPLATE], ids=["bare", "framed"])
@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article>{body}</article></div>",
        "<article class='post comments-open'>{body}</article>",
        "<form id=aspnetForm><div id=content>{body}</div></form>",
        "<div id=content>{body}</div><article><h3><a href=x>Read this next</a></h3><p>{long}</p></article>",
        "<article><p>A short teaser.</p></article><div id=content>{body}</div>",
        "<main>{body}<ol class='commentlist'><li><p>{long}</p></li><li><p>I agree.</p></li></ol></main>",
    ],
)
def test_markup_hints_are_weighed_against_text_distribution(page, frame):
    assert (
        extract(frame + page.format(body=BODY, long=LONG_SENTENCE) + frame) == EXPECTED
    )


@pytest.mark.parametrize("tag", ["h2", "p"])
def test_keeps_section_with_boilerplate_keyword_in_id(tag):
    section = f"<section id='social-history'><{tag}>Past</{tag}><p>{LONG_SENTENCE}</p></section>"
    assert (
        extract(f"{PAGE_TEMPLATE}<article>{BODY}{section}</article>")
        == f"{EXPECTED}\n\nPast\n\n{LONG_SENTENCE}"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_handwritten_layouts_with_non_semantic_names(layout):
    assert extract(LAYOUTS[layout]) == ARTICLE_TEXT


def test_edge_costs_improve_accuracy_over_classifier_alone():
    classifier_only = default_model()._replace(
        edge_costs=0 * default_model().edge_costs
    )
    pages = list(generate_labelled_pages(600, seed=99))
    n_correct, n_correct_baseline = (
        sum(extract(page, model) == text for page, text in pages)
        for model in (None, classifier_only)
    )
    assert n_correct >= 0.85 * len(pages)
    assert n_correct >= n_correct_baseline + 0.02 * len(pages)


def test_removes_ads_and_comments_inside_article():
    boilerplate = f"<div class='advert'>{LONG_SENTENCE}</div><div id=comments><p>{LONG_SENTENCE}</div>"
    assert extract(f"<article>{BODY}{boilerplate}</article>") == EXPECTED


def test_short_block_label_depends_on_adjacent_blocks():
    assert extract("<div><p>Yes</p></div>") == ""
    assert (
        extract(f"<div><p>{LONG_SENTENCE}</p><p>Yes</p><p>{LONG_SENTENCE}</p></div>")
        == f"{LONG_SENTENCE}\n\nYes\n\n{LONG_SENTENCE}"
    )


def test_handles_truncated_large_and_deeply_nested_pages():
    for tail in ("<", "</", "<p", "<a href='x", "<!-- x", "<script>x"):
        assert extract(f"<article><p>{LONG_SENTENCE}{tail}") == LONG_SENTENCE
    assert extract("<article>" + "<div>" * 50_000 + "x" + "</span>" * 50_000) == "x"
    assert (
        extract("<article>" + "<p>x</p>" * 50_000 + "&#" + "9" * 5_000 + ";")
        == "x\n\n" * 50_000 + "�"
    )


def test_spark_extraction_handles_nulls_duplicates_and_empty_input(spark):
    pages = [None, "", f"<article>{BODY}", f"<article>{BODY}"]
    df = create_local_dataframe(
        spark, list(enumerate(pages)), "doc_id long, html string"
    )
    df = df.withColumn("text", main_text("html", default_model()))
    assert [row["text"] for _, row in sorted(collect_by_id(df).items())] == [
        "",
        "",
        EXPECTED,
        EXPECTED,
    ]
    assert df.filter("doc_id < 0").collect() == []


def test_model_learns_article_in_aside_from_labelled_pages(spark):
    layout = f"<nav><a>Home</a></nav><div><p>{LONG_SENTENCE}</p><p>{LONG_SENTENCE}</p></div><aside><p>{{}}</p></aside>"
    pages = [
        (layout.format(f"{LONG_SENTENCE} {i}"), f"{LONG_SENTENCE} {i}")
        for i in range(200)
    ]
    model = fit_block_model(
        create_local_dataframe(
            spark, [*pages[1:], (None, ""), ("<p>x", None)], "html string, text string"
        )
    )
    assert extract(pages[0][0]) != extract(pages[0][0], model) == pages[0][1]
    with pytest.raises(ValueError, match="no block"):
        fit_block_model(
            create_local_dataframe(spark, [], "html string, text string"), n_composed=0
        )


def test_min_cut_finds_optimal_labelling():
    rng = random.Random(19)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 5))
            for _ in range(rng.randrange(14))
        ]
        candidates = []
        for labels in product((False, True), repeat=7):
            total_gain = sum(
                gain for gain, label in zip(gains, labels, strict=True) if label
            )
            candidates.append(
                (
                    sum(weight for a, b, weight in edges if labels[a] != labels[b])
                    - total_gain,
                    sum(labels),
                    labels,
                )
            )
        assert label_by_min_cut(gains, edges) == list(min(candidates)[2])

"""The HTML pages in this file, including their notices and reader comments, are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from finishline.errors import FinishlineError
from finishline.llm.html_extraction import (
    fit_content_model,
    extract_main_text,
    train_content_model,
)
from finishline.llm.html_layouts import generate_synthetic_pages
from finishline.llm.tree_crf import Forest, edge_marginals
from tests.llm.corpora import make_dataframe, sort_rows, generate_text

NEWS_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style>
<script>var end = "</p>";</script></head><body>
<div id="cookieBanner">We use cookies to improve your visit. <button>OK</button></div>
<header><h1>The Daily Site</h1><nav><a href="/">Home</a> <a href="/a">About</a></nav></header>
<main><article><h1>Fish &amp; chips</h1>
<p>A  first
   paragraph with <b>bo</b>ld words and <a href="/x">a link</a>, caf&eacute; &#8364;5.
<p>Short.<br>Next line.<!-- note -->
<div class="ad">Buy the best frying pans today, only while stocks last.</div>
<ul><li>Salt<li>Vinegar</ul><p hidden>Unseen</p><p>The end &lt;3</p></article>
<section class="comments"><h2>Comments</h2><div class="comment"><p>{comment}</p></div></section>
</main><aside><h3>Most read</h3><p>Ten things that nobody told you about potatoes.</p></aside>
<form><label>Your address</label><input></form><footer>&copy; The Daily Site</footer>"""
NEWS_TEXT = """Fish & chips
A first paragraph with bold words and a link, café €5.
Short.
Next line.
Salt
Vinegar
The end <3"""
# The main content of each layout is a title and two paragraphs. Everything else is boilerplate.
LAYOUTS = {
    "deep wrappers": "{menu}"
    + "<div>" * 8
    + "<h1>{title}</h1><div><div><p>{one}<p>{two}",
    "blog": """<div class="site"><header class="site-header"><p>My blog</p>{menu}</header>
        <div class="site-content"><div id="primary"><main class="site-main">
        <article class="post hentry"><header class="entry-header"><h1>{title}</h1></header>
        <div class="entry-content"><p>{one}<p>{two}</div></article>
        <div class="comments-area"><ol><li class="comment"><p>{other}</ol></div></main>""",
    "sections": """{menu}<main><h1>{title}</h1><section><p>{one}</section>
        <section><p>{two}</section></main><footer>{other}</footer>""",
    "advert as a paragraph": """{menu}<article><h1>{title}</h1><p>{one}
        <p class="ad">Buy the best frying pans today.<p>{two}</article>""",
    "layout table": """<table><tr><td>{links}<tr><td>{links}<td><h1>{title}</h1><p>{one}<p>{two}
        <tr><td>All rights reserved.</table>""",
    "roles": """<div role="navigation">{links}</div><div role="main"><h1>{title}</h1><p>{one}
        <p>{two}</div><div role="complementary"><p>{other}</div>""",
}


@pytest.fixture(scope="module")
def model():
    return fit_content_model(generate_synthetic_pages())


def extract(model, html: str) -> str:
    return "\n".join(
        text for text, probability in model.blocks([html])[0] if probability >= 0.5
    )


def test_edge_marginals_match_brute_force_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    nodes = np.arange(7)
    log_potentials = np.random.default_rng(11).normal(size=(7, 3, 3))
    expected = np.zeros((7, 3, 3))
    for states in product(range(3), repeat=7):
        edges = nodes, np.array([*states, 0])[parents], states
        expected[edges] += np.exp(log_potentials[edges].sum())
    actual = edge_marginals(Forest(parents, depths, nodes, nodes), log_potentials)
    assert actual == pytest.approx(expected / expected[0].sum())


def test_removes_all_boilerplate_from_news_page(model):
    assert (
        extract(model, NEWS_PAGE.replace("{comment}", generate_text(1, 200)))
        == NEWS_TEXT
    )


def test_extracts_text_without_semantic_tags_or_known_class_names(model):
    links = "".join(f'<a href="/{n}">Link {n}</a> ' for n in range(6))
    paragraphs = [generate_text(n, 40) for n in range(4)]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    html = f'<body><div class="q1">{links}</div><div class="q2">{body}</div><div>{links}</div>'
    assert extract(model, html) == "\n".join(paragraphs)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(model, layout):
    content = {
        "title": generate_text(1, 5),
        "one": generate_text(2, 60),
        "two": generate_text(3, 25),
    }
    links = "".join(f'<a href="/{n}">Link {n}</a> ' for n in range(6))
    boilerplate = {
        "links": links,
        "menu": f"<nav>{links}</nav>",
        "other": generate_text(4, 70),
    }
    assert extract(
        model, LAYOUTS[layout].format(**content, **boilerplate)
    ) == "\n".join(content.values())


def test_wrapper_divs_do_not_change_block_probabilities(model):
    article = f"<article><h1>Title</h1><p>{generate_text(1, 30)}</p></article>"
    pages = [
        f"{'<div>' * n}{article}{'</div>' * n}<footer>Imprint</footer>"
        for n in (0, 1, 20)
    ]
    unwrapped, *wrapped = model.blocks(pages)
    assert wrapped == [unwrapped, unwrapped]


def test_exact_match_rate_on_unseen_layouts(model):
    matches = [
        extract(model, html) == text
        for html, text in generate_synthetic_pages(300, seed=1)
    ]
    assert np.mean(matches) >= 0.97


def test_learns_new_layout_from_custom_labels(spark):
    def make_page(n: int) -> tuple[str, str]:
        main_text = generate_text(n, 5)
        return (
            f"<article><p>{generate_text(-n, 50)}</p></article><footer>{main_text}</footer>",
            main_text,
        )

    rows = [*map(make_page, range(1, 20)), (None, "text"), ("<p>text</p>", None)]
    labelled_df = make_dataframe(spark, rows, "html string, main_text string")
    assert (
        extract(train_content_model(labelled_df), make_page(99)[0]) == make_page(99)[1]
    )
    with pytest.raises(FinishlineError):
        train_content_model(labelled_df.limit(0))


def test_handles_edge_case_pages(spark, model):
    long_text = generate_text("long", 400_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav><script>never closed <p>text", ""),
        (
            "<![if x]><![ odd ]></div></p><article><p>one<p>two</b></article><a",
            "one\ntwo",
        ),
        ("<article><p>same</p><p>same</p></article>", "same\nsame"),
        ("<article><p>same</p><p>same</p></article>", "same\nsame"),
        ("<div>" * 3000 + "<article><h1>Deep</h1><p>down</p></article>", "Deep\ndown"),
        (f"<article><p>{long_text}</p></article>", long_text),
    ]
    pages_df = make_dataframe(spark, cases, "html string, text string")
    assert sort_rows(pages_df.select("html", extract_main_text(model))) == sort_rows(
        cases
    )
    assert pages_df.filter(lit(False)).select(extract_main_text(model)).isEmpty()

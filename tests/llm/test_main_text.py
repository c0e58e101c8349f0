"""Main text of pages: exact marginals, accuracy on layouts not learned from, and odd markup.

All pages are made up for the tests.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from hydrolake.llm import main_text
from hydrolake.llm.page_examples import labelled_pages
from hydrolake.llm.page_tree import parse_page


@pytest.fixture(scope="module")
def model():
    return main_text.train()


def test_marginals_equal_a_sum_over_all_states():
    tree = parse_page("<div class=x>a<p>b c d</p><p>e</p></div><nav>f</nav>")
    features = {name: n for n, name in enumerate(sorted({f for names in tree.features for f in names}))}
    draw = np.random.default_rng(3)
    model = main_text.PageModel(features, draw.normal(size=len(features)), draw.normal(size=(3, 2, 2)))
    graph = main_text.PageGraph([tree, tree], features)
    marginal, joint = graph.pass_messages(model)
    unary = [sum(model.weights[features[f]] for f in names) for names in tree.features]
    size, total = len(tree.parents), 0.0
    want, want_joint = np.zeros(size), np.zeros((size, 2, 2))
    for states in product((0, 1), repeat=size):
        score = sum(u for u, y in zip(unary, states) if y)
        score += sum(model.edges[graph.kind[n], states[tree.parents[n]], states[n]] for n in range(1, size))
        weight = np.exp(score)
        total += weight
        want += weight * np.array(states)
        for n in range(1, size):
            want_joint[n, states[tree.parents[n]], states[n]] += weight
    assert np.allclose(marginal[:size, 1], want / total) and np.allclose(marginal[size:, 1], want / total)
    assert np.allclose(joint[1:size], want_joint[1:] / total)


def test_labelled_pages_that_were_not_learned_from(model):
    pages = labelled_pages(200, seed=99)
    trees = [parse_page(page) for page in pages]
    graph = main_text.PageGraph(trees, model.features)
    truth = np.concatenate([main_text.node_labels(tree) for tree in trees])
    right = (graph.pass_messages(model)[0][:, 1] >= 0.5) == truth
    assert right[graph.kind == main_text.TEXT].mean() > 0.98


PAGES = [
    (
        """<!DOCTYPE html><title>No</title><script>var t="</p>";</script><nav><ul><li><a href="/a">No</a></ul></nav>
        <div class="ad">No thanks.</div><article><h1>Fish &amp; chips</h1><p><b>One<i>two</i> three<br><p>Four.
        </article><footer>&copy; No</footer>""",
        "Fish & chips Onetwo three Four.",
    ),
    (
        """<body><div class="cookie-banner">We use cookies. <button>No</button></div><div class="col-8"><h1>Rivers</h1>
        <p>They run to the sea, most of them, and carry what they find.</p><div class="advertisement">Buy now!</div>
        <p>Short.</p></div><div class="col-4 sidebar"><h3>Popular</h3><ul><li><a href=1>One</a></ul></div>
        <section id="comments"><h2>Comments</h2><p>I liked this very much, thank you for writing it.</p></section>""",
        "Rivers They run to the sea, most of them, and carry what they find. Short.",
    ),
    (None, ""),
    ("", ""),
    ("<nav>", ""),
    ("<article><p>cut off <a href='", "cut off"),
    ("<article><p>1 < 2 &lt; 3<!-- no --> &#x41;&nbsp;b</p><style>p{}</style></article>", "1 < 2 < 3 A b"),
]


def test_extraction_of_odd_pages(spark, model):
    rows = [(n, html, 7, "x") for n, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, html string, text int, features string")
    got = main_text.extract_main_text(pages, model)
    assert got.columns == ["page_id", "features", "text"]
    assert sorted((r.page_id, r.text) for r in got.collect()) == sorted(
        [(n, text) for n, (_, text) in enumerate(PAGES)] + [(0, PAGES[0][1])]
    )
    assert main_text.extract_main_text(pages.limit(0), model).count() == 0


def test_long_and_deep_pages(model):
    deep = "<div>" * 20_000 + "<p>deep" + "</div>" * 20_000
    long = f"<article>{'<p>Some words of the text.</p>' * 20_000}</article>"
    got = main_text.main_texts([deep, long, "<a \"" * 50_000], model)
    assert got[1].count("words") == 20_000

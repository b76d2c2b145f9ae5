"""Main-text extraction from pages that are made up for the tests."""

from __future__ import annotations

import os
import time
from itertools import product

import numpy as np
import pytest

from volumewatch.llm import html_text

STORY = "The council met on Monday to discuss the new bridge. It will open in May, the mayor said, if the weather holds."


def extract(source: str | None, model=None) -> str:
    return next(html_text.main_texts([source], model or html_text.starting_model()))


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(6)
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    x = rng.normal(size=(8, len(html_text.FEATURES)))
    model = html_text.ContentModel(rng.normal(size=x.shape[1]), rng.normal(size=(2, 2)))
    single, joint = np.zeros(8), np.zeros((8, 2, 2))
    total = 0.0
    for states in product((0, 1), repeat=8):
        score = sum(s * float(row @ model.weights) for s, row in zip(states, x, strict=True))
        score += sum(model.pairs[states[p], s] for p, s in zip(parents, states, strict=True) if p >= 0)
        weight = np.exp(score)
        total += weight
        single += weight * np.array(states)
        for node, parent in enumerate(parents):
            if parent >= 0:
                joint[node, states[parent], states[node]] += weight
    found, pairs = html_text.content_marginals(model, x, parents, depths)
    assert np.allclose(found, single / total)
    assert np.allclose(pairs, joint / total)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a> <a href=/a>All</a></nav>", ""),
        (f"<article><h1>Bridge</h1><p>{STORY}<p>Second&nbsp;&amp;\n  last<br>line</article>", f"Bridge\n\n{STORY}\n\nSecond & last line"),
        (f"<article><p>{STORY}</p><script>var a='</p>';</script><style>p{{}}</style><!-- <p>no</p> --></article>", STORY),
        (f"<main><p>{STORY}</p><div class='comments'><p>{STORY}</p><p>{STORY}</p></div></main>", STORY),
        (f"<article><header><h1>Title</h1></header><p>{STORY}</p><footer>Share this</footer></article>", f"Title\n\n{STORY}"),
        (f"<header>Site name</header><article><p>{STORY}</p><form>Your mail <input></form></article>", STORY),
        (f"<article><p>{STORY} <span class='ad'>Buy <span>now</span> here</span>More.</p></article>", f"{STORY} More."),
        (f"<article><ul><li>One<li>Two<ul><li>Three</ul><li>Four</ul><p>{STORY}</article>", f"One\n\nTwo\n\nThree\n\nFour\n\n{STORY}"),
        (f"<article><p>{STORY}</p><table><tr><td>a<td>b<tr><td>c</table></article>", f"{STORY}\n\na b\n\nc"),
        (f"<form id=page><div class=content><p>{STORY}</p><p>Short.</p></div></form>", f"{STORY}\n\nShort."),
        (f"<div id=cookie-notice>{STORY}</div><div id=content><p>{STORY}</p></div><div class=sideBar>{STORY}</div>", STORY),
        (f"<body class='has-sidebar'><div class='post-content has-sidebar'><p>{STORY}</p></div></body>", STORY),
        (f"<article><p>{STORY} &lt;b&gt; 1 < 2 &am", f"{STORY} <b> 1 < 2 &am"),
        (f"<article><p>{STORY}</p><p>cut off <a href='x", f"{STORY}\n\ncut off"),
    ],
)
def test_made_up_pages(source, text):
    assert extract(source) == text


def test_text_without_named_parts():
    links = "".join(f"<li><a href=/{i}>Part {i}</a></li>" for i in range(8))
    source = f"<div><ul>{links}</ul></div><div><p>{STORY}</p><p>{STORY}</p></div><div><a href=/x>Imprint</a></div>"
    assert extract(source) == f"{STORY}\n\n{STORY}"


@pytest.mark.parametrize("part", ["<div>", "<li>a", "<b>", "<span class=ad>", "<!--", "<a b='", "</p>", "<", "<p><b>x", "&", "<script>", "<ul><li>"])
def test_damaged_pages_take_linear_time(part):
    started = time.time()
    extract("<article>" + part * 40_000)
    assert time.time() - started < 20


def test_tables_with_odd_rows(spark):
    page = f"<article><p>{STORY}</p></article>"
    rows = [(1, page, "old", 5), (1, page, "old", 5), (2, None, None, None), (None, "", "x", 0)]
    table = spark.createDataFrame(rows, "page_id bigint, html string, Text string, source int").repartition(2)
    model = html_text.train_content_model(table)
    got = html_text.extract_main_text(table, model)
    assert got.columns == ["page_id", "html", "source", "text", "n_chars"]
    found = sorted(((r.page_id, r.text, r.n_chars) for r in got.collect()), key=str)
    assert found == sorted([(1, STORY, len(STORY))] * 2 + [(2, "", 0), (None, "", 0)], key=str)
    nothing = table.limit(0)
    untrained = html_text.train_content_model(nothing)
    assert (untrained.weights == html_text.starting_model().weights).all()
    assert html_text.extract_main_text(nothing, untrained).collect() == []


def test_learned_model_tells_parts_by_their_looks(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    model = html_text.train_content_model(pages.where("page_id % 2 = 0"))
    wrong = total = 0
    for row in pages.where("page_id % 2 = 1").collect():
        page = html_text.Page(row["html"])
        x = page.features()
        shown = x[:, 6] > 0
        x[:, 1:5] = 0  # without the names of the parts
        found = html_text.content_marginals(model, x, np.array(page.parents), np.array(page.depths))[0] > 0.5
        wrong += (found != np.array(page.marked))[shown].sum()
        total += shown.sum()
    assert wrong < 0.03 * total

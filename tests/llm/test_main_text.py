"""Main texts against searches over all labels, held out layouts, and pages with a marked article."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from harborlens.llm.main_text import Model, _chances, article_blocks, common_layouts, extract_main_text, main_text, text_features
from harborlens.llm.page_blocks import blocks
from harborlens.llm.page_layouts import MARK, labelled_pages

# Invented page: an article among the parts that sites put around and into one.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<header class=top><p>Site name</p></header><div id="cookieNotice"><p>We use cookies. Do you agree?</p><button>Yes</button></div>
<nav><ul><li><a href="/">Home</a><li><a href='/?a>b'>News</a></ul></nav>
<article><h1>Ports &amp; ships</h1><p>One <b>bo</b>ld&nbsp;word.<p>A &lt;b&gt; tag, 3 < 4.<!-- <p>no</p> --><div class="ad"><a href="#">Buy now</a></div>
<ul><li>first point<li>second
 point</ul><p>The end.</p></article>
<aside><h3>Most read</h3><a href="#">Other news</a></aside><form><label>Mail</label><input><p>Join our letter.</p></form>
<section class="comments"><h3>Comments</h3><div class="comment"><p>I liked this article a lot. Thank you!</p></div></section>
<footer>&copy; Site</footer></body></html>"""


def test_article_without_what_surrounds_it():
    text = main_text(PAGE, common_layouts())
    assert text == "Ports & ships One bold word. A <b> tag, 3 < 4. first point second point The end."


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("a<p>b<br>c</p>d</i></div>e", ["a", "b c", "d", "e"]),
        ("x <!-- never closed <p>y", ["x"]),
        ("<p>a<script>b</script>c<SCRIPT>never closed</p>d", ["ac"]),
        ("<a title=\"x>y\">b</a>&amp;amp; 1 <2 <p title='>c", ["b&amp; 1 <2", "c"]),
        ("<", ["<"]),
        ("", []),
    ],
)
def test_blocks_of_broken_pages(html, texts):
    assert [b.text for b in blocks(html)] == texts


def chain(n, seed):
    draw = random.Random(seed)
    scores, links = [draw.uniform(-3, 3) for _ in range(n)], [[draw.uniform(-1, 1) for _ in range(2)] for _ in range(2)]
    ways = {y: sum(s for s, own in zip(scores, y) if own) + sum(links[a][b] for a, b in zip(y, y[1:])) for y in product((0, 1), repeat=n)}
    return scores, links, ways


@pytest.mark.parametrize("n", [1, 2, 5])
def test_chances_and_best_labels(n):
    for seed in range(20):
        scores, links, ways = chain(n, seed)
        column = np.array([*scores, 9.0])[:, None]
        there = np.arange(n + 1)[:, None] < n
        article, both = _chances(column, there, np.array(links))
        weight = {y: np.exp(s) for y, s in ways.items()}
        total = sum(weight.values())
        assert np.allclose(article[:n, 0], [sum(w for y, w in weight.items() if y[t]) / total for t in range(n)]) and article[n, 0] == 0
        pairs = [[sum(w * sum(p == (a, b) for p in zip(y, y[1:])) for y, w in weight.items()) / total for b in (0, 1)] for a in (0, 1)]
        assert np.allclose(both, pairs)

        page = list(blocks("".join(f"<p class={chr(97 + t) * 3}>text</p>" for t in range(n))))
        weights = {chr(97 + t) * 3: s for t, s in enumerate(scores)}
        model = Model(weights, tuple(map(tuple, links)), 0.0)
        assert not set(weights) & {f for b in page for f in text_features(b)}
        assert tuple(map(int, article_blocks(page, model))) == max(ways, key=ways.get)


def test_held_out_layouts():
    wrong = total = 0
    for page in labelled_pages(300, seed=77):
        marked = list(blocks(page))
        labels = article_blocks([b._replace(text=b.text.replace(MARK, "") or " ") for b in marked], common_layouts())
        wrong += sum(own != (MARK in b.text) for own, b in zip(labels, marked, strict=True))
        total += len(marked)
    assert wrong < 0.01 * total


def test_every_article_of_a_table(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").selectExpr("*", "1 AS text", "'x' AS n_chars")
    odd = spark.createDataFrame([(None, None, None), (1, None, ""), (1, None, ""), (2, "u", "<p>" * 3000 + "deep"), (3, "u", "word " * 200_000), (4, None, "<div>a</p>" * 50_000)], "page_id long, url string, html string")
    want = {}
    for page in pages.collect():
        article = re.search(r"<article>(.*?)</article>", page.html, re.S)[1]
        want[page.page_id] = " ".join(unescape(re.sub(r"<[^>]*>", lambda tag: "" if tag[0] in ("<b>", "</b>") else " ", article)).split())
    found = extract_main_text(pages).collect()
    assert {r.page_id: r.text for r in found} == want and all(r.n_chars == len(r.text) for r in found)
    rows = extract_main_text(odd).collect()
    assert [(r.page_id, r.n_chars) for r in rows[:3]] == [(None, 0), (1, 0), (1, 0)] and len(rows) == 6
    assert extract_main_text(odd.limit(0)).collect() == []

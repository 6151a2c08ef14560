"""The main text of web pages, found by a linear-chain conditional random field over their blocks.

Each leaf block of a page is article or not. What speaks for either are the elements
around the block, the words in their class, id and role, and the form of its text; a
block's neighbours count too. The weights are learned from labelled pages by maximum
likelihood, and the most likely labels of a whole page are found by the Viterbi method.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.llm.page_blocks import Block, Element, blocks
from harborlens.llm.page_layouts import MARK, labelled_pages

# Labelled pages to learn from.
PAGES = 600


@dataclass(frozen=True)
class Model:
    """What each feature adds for "article"; ``links[a][b]`` what label ``b`` gains after label ``a``; ``first`` at the start."""

    weights: dict[str, float]
    links: tuple[tuple[float, float], tuple[float, float]]
    first: float


def text_features(block: Block) -> tuple[str, ...]:
    """Features of the text itself: its length, its share of links, how it ends, and signs that footers use."""
    text = block.text
    share = 4 * block.linked // len(text)
    return (
        f"in {block.element.block}",
        f"words {min(text.count(' ') + 1, 255).bit_length()}",
        f"links {share}",
        "sentence" if text[-1] in ".!?:;…\"'”»)" else "no sentence",
        "sign" if any(c in text for c in "©®|·") else "no sign",
    )


def _chances(scores: np.ndarray, there: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of "article" for each block, and expected numbers of neighbouring labels.

    ``scores`` (blocks x pages) speak for "article"; blocks beyond a page's end are not ``there``.
    """
    (oo, oa), (ao, aa) = links
    # Logarithms of the weight of all labels before and after a block, by its own label.
    other, article = np.zeros_like(scores), scores.copy()
    for t in range(1, len(scores)):
        o, a = other[t - 1], article[t - 1]
        other[t] = np.where(there[t], np.logaddexp(o + oo, a + ao), o)
        article[t] = np.where(there[t], np.logaddexp(o + oa, a + aa) + scores[t], a)
    total = np.logaddexp(other[-1], article[-1])
    after_other, after_article = np.zeros_like(scores), np.zeros_like(scores)
    for t in range(len(scores) - 2, -1, -1):
        o, a = after_other[t + 1], after_article[t + 1] + scores[t + 1]
        after_other[t] = np.where(there[t + 1], np.logaddexp(oo + o, oa + a), 0)
        after_article[t] = np.where(there[t + 1], np.logaddexp(ao + o, aa + a), 0)
    ends = (after_other[1:], after_article[1:] + scores[1:])
    both = [[np.exp(np.where(there[1:], before[:-1] + links[i, j] + ends[j] - total, -np.inf)).sum() for j in (0, 1)] for i, before in enumerate((other, article))]
    return np.exp(article + after_article - total) * there, np.array(both)


def train(pages: list[str], steps: int = 250, rate: float = 0.1, penalty: float = 0.5) -> Model:
    """Weights of greatest penalised likelihood for ``pages``, in which MARK stands before the texts of the article."""
    names: dict[str, int] = {}
    lines = [list(blocks(page)) for page in pages]
    lines = [line for line in lines if line]
    longest = max(map(len, lines))
    labels = np.zeros((longest, len(lines)), np.int64)
    there = np.zeros((longest, len(lines)), bool)
    place, feature = [], []
    for i, line in enumerate(lines):
        for t, block in enumerate(line):
            labels[t, i], there[t, i] = MARK in block.text, True
            plain = block._replace(text=block.text.replace(MARK, "") or " ")
            for name in chain(text_features(plain), block.features()):
                place.append(t * len(lines) + i)
                feature.append(names.setdefault(name, len(names)))
    place, feature = np.array(place), np.array(feature)
    # One vector holds the weights of all features, of neighbouring labels, and of a first article block.
    n = len(names)
    x = np.zeros(n + 5)
    speed, scale = np.zeros_like(x), np.zeros_like(x)
    seen = np.bincount(feature, labels.ravel()[place], n)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:-1][there[1:]], labels[1:][there[1:]]), 1)
    for step in range(1, steps + 1):
        scores = np.bincount(place, x[feature], labels.size).reshape(labels.shape)
        scores[0] += x[-1]
        article, both = _chances(scores, there, x[n : n + 4].reshape(2, 2))
        expected = np.bincount(feature, article.ravel()[place], n)
        slope = np.concatenate((seen - expected, (pairs - both).ravel(), [labels[0].sum() - article[0].sum()])) - penalty * x
        # Adam: each weight moves by its own running mean and spread.
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        x += rate * (1 - step / steps) * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    links = x[n : n + 4].tolist()
    return Model(dict(zip(names, x[:n].tolist())), ((links[0], links[1]), (links[2], links[3])), float(x[-1]))


@lru_cache(maxsize=4)
def common_layouts(pages: int = PAGES, seed: int = 1) -> Model:
    """The model of invented pages in common layouts."""
    return train(labelled_pages(pages, seed))


def article_blocks(page: list[Block], model: Model) -> list[bool]:
    """The most likely labels of a page's blocks."""
    weights, ((oo, oa), (ao, aa)) = model.weights, model.links
    known: dict[Element, float] = {}

    def around(element: Element) -> float:
        """What all elements around a text add, each computed once."""
        outer, fresh = element, []
        while outer and outer not in known:
            fresh.append(outer)
            outer = outer.parent
        total = known[outer] if outer else 0.0
        for inner in reversed(fresh):
            total = known[inner] = total + sum(weights.get(f, 0.0) for f in inner.features)
        return total

    other = article = 0.0
    steps = []
    for t, block in enumerate(page):
        score = around(block.element) + sum(weights.get(f, 0.0) for f in text_features(block))
        if t == 0:
            other, article = 0.0, score + model.first
            continue
        steps.append((article + ao > other + oo, article + aa > other + oa))
        other, article = max(other + oo, article + ao), score + max(other + oa, article + aa)
    labels = [article > other]
    for step in reversed(steps):
        labels.append(step[labels[-1]])
    return labels[::-1]


def main_text(html: str | None, model: Model) -> str:
    """The blocks of the article in page order, joined by one space."""
    page = list(blocks(html or ""))
    return " ".join(b.text for b, own in zip(page, article_blocks(page, model)) if own) if page else ""


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts,
    forms and comments of readers; ``n_chars`` its code points. Null and empty pages, and
    pages without an article, have an empty text. Repeated rows are read each; other
    columns are ignored. ``model`` comes from :func:`train`, by default from pages in
    common layouts.
    """
    model = model or common_layouts()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), *[F.col(c).cast("string").alias(c) for c in ("url", "html")])
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    return extract_main_text(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))

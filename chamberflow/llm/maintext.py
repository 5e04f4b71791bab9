"""Main text of web pages: boosted trees judge every element, given that its parent belongs to the article, and the
page is decided from the top down."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.llm.boosting import BoostedTrees
from chamberflow.llm.dom import HIDDEN, Element, features, joined_text, read_page
from chamberflow.llm.layouts import labelled_pages
from chamberflow.llm.storage import read_table

#: Pages that the trees are fitted on.
LEARNED = 1200


@lru_cache(maxsize=1)
def fit_trees(pages: int = LEARNED) -> BoostedTrees:
    """Trees for the odds that an element belongs to the article, given that its parent does."""
    rows, labels = [], []
    for html, known in labelled_pages(pages):
        elements = read_page(html)[0]
        label = dict(zip(map(id, elements), [True, *known]))
        for element in elements[1:]:
            if label[id(element.parent)]:
                rows.append(features(element))
                labels.append(label[id(element)])
    return BoostedTrees().fit(np.array(rows), np.array(labels, dtype=float))


def decode(elements: list[Element], margins: np.ndarray) -> list[bool]:
    """Keep the elements whose parent is kept and whose own odds favour it, so that the size of a page or of a part
    has no say. Parents come before their children; the first element is the page itself."""
    kept = {id(elements[0])}
    for element, margin in zip(elements[1:], margins[1:]):
        if id(element.parent) in kept and margin >= 0 and element.tag not in HIDDEN:
            kept.add(id(element))
    return [id(e) in kept for e in elements]


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    read = [read_page(html or "") for html in pages]
    rows = [features(e) for elements, _ in read for e in elements[1:]]
    margins = trees.margin(np.array(rows)) if rows else np.zeros(0)
    texts, at = [], 0
    for elements, text in read:
        own = np.concatenate([[50.0], margins[at:at + len(elements) - 1]])
        at += len(elements) - 1
        texts.append(joined_text(text, decode(elements, own)))
    return texts


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every row of ``pages`` (page_id, url, html).

    Blocks are lines. Null and empty pages have an empty text; text outside any element counts to the article.
    Repeated rows are read each for itself.
    """
    trees = pages.sparkSession.sparkContext.broadcast(fit_trees())

    def extract(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = main_texts(part.column("html").to_pylist(), trees.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))

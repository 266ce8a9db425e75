"""The main text of web pages, without menus, adverts, comments and other parts.

Gradient-boosted trees look at each block element of a page: how much text it holds, how much of
that is linked, its depth and place among its siblings, and the words in its attributes. They
answer whether an element belongs to the main text, given that its parent does. Decisions run
from the page downwards, so nothing is kept inside an element that is not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.page_layouts import labelled_page
from firegrid.llm.page_tree import PageTree
from firegrid.llm.storage import stored

#: A tree as rows of feature, threshold, next row if at most that, next row if more, and value.
#: At a leaf, both next rows are the leaf itself.
Tree = np.ndarray
#: Pages that a task holds as trees at once.
PAGES = 100


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements of composed pages whose parent belongs to the main text or holds it."""
    for batch in batches:
        features, labels = [], []
        for seed in batch["id"].to_pylist():
            page = PageTree(labelled_page(seed))
            kept = [True]
            for element in page.elements[1:]:
                kept.append(kept[element.parent] and element.label != "rest")
                if kept[element.parent]:
                    features.append([float(x) for x in page.features(element)])
                    labels.append(float(kept[-1]))
        yield pa.RecordBatch.from_pydict({"values": pa.array(features, pa.list_(pa.float64())), "label": pa.array(labels, pa.float64())})


def read_tree(text: str) -> Tree:
    """A fitted tree from Spark's description of it, in which each line is a condition or a value."""
    lines = re.findall(r"(If|Else|Predict:) ?(?:\(feature (\d+) [<>=]+ ([-\d.eE]+)\)|([-\d.eE]+))", text)
    rows: list[list[float]] = []

    def read(at: int) -> int:
        """Add the subtree that starts at a line; return the line after it."""
        kind, feature, threshold, value = lines[at]
        row = len(rows)
        if kind == "Predict:":
            rows.append([0, 0, row, row, float(value)])
            return at + 1
        rows.append([int(feature), float(threshold), row + 1, 0, 0])
        at = read(at + 1)
        rows[row][3] = len(rows)
        return read(at + 1)

    read(0)
    return np.array(rows)


def fit_extractor(spark: SparkSession, pages: int = 3000, trees: int = 30, depth: int = 6) -> list[Tree]:
    """Fit the trees on ``pages`` composed pages. Leaf values include the trees' weights."""
    found = spark.range(0, pages, 1, 6).mapInArrow(examples, "values array<double>, label double")
    rows = stored(found, "main-text-examples").select(array_to_vector("values").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(rows)
    rows.unpersist()
    fitted = [read_tree(tree.toDebugString) for tree in model.trees]
    for tree, weight in zip(fitted, model.treeWeights):
        tree[:, 4] *= weight
    return fitted


def margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """For each row of features, a number above 0 where the trees say yes."""
    total = np.zeros(len(features))
    rows = np.arange(len(features))
    for tree in trees:
        at = np.zeros(len(features), int)
        while True:
            node = tree[at]
            after = np.where(features[rows, node[:, 0].astype(int)] <= node[:, 1], node[:, 2], node[:, 3]).astype(int)
            if (after == at).all():
                break
            at = after
        total += tree[at, 4]
    return total


def main_texts_of(trees: list[Tree], htmls: list[str]) -> list[str]:
    """The main text of each page, a line for each block. All pages' elements are judged at once."""
    pages = [PageTree(html) for html in htmls]
    features = [page.features(element) for page in pages for element in page.elements[1:]]
    says = iter((margins(trees, np.array(features, float)) > 0).tolist() if features else [])
    texts = []
    for page in pages:
        kept = [True]
        for element in page.elements[1:]:
            own = next(says)
            kept.append(kept[element.parent] and own)
        if not any(kept[1:]):  # text that stands outside of all elements is then all there is
            kept = [element.tag == "text" for element in page.elements]
        texts.append(page.text(kept))
    return texts


def main_texts(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` in code points.

    Character references are decoded, white space inside a block becomes one space, and blocks
    follow each other in page order, a line each. Nothing else is dropped or cut.

    Odd input: a null or empty page has an empty text; one without any markup is all text.
    Repeated rows each get a row. An empty table gives an empty result, and other columns are
    ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls = [html or "" for html in batch["html"].to_pylist()]
            texts = [text for at in range(0, len(htmls), PAGES) for text in main_texts_of(trees, htmls[at:at + PAGES])]
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string") \
        .withColumn("n_chars", F.length("text").cast("long"))

"""Quality rules: fixed limits first, then an isolation forest over the statistics they use.

The forest is grown on all documents that are labelled good and pass the fixed limits. A document that random splits part from the
rest after a few steps is unlike them. The threshold on that score is calibrated from the
same rows: the lowest one that turns away at most a small share of the good ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chamberflow.llm.statistics import FEATURES, describe_all, document_statistics, labelled, matrix
from chamberflow.llm.storage import read_table, stored

FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50
TREES, DEPTH = 128, 24
#: Share of the good rows with which a branch still goes on, and leaves from which on they are counted.
SHARE, LEAVES = 1 / 128, 8192
#: Share of good labelled rows that the threshold may turn away.
LOST = 0.002


class IsolationForest:
    """Random splits of the space that all labelled rows span, grown around good rows.

    A branch ends where at most one good row is left, or less than ``SHARE`` of them. Good rows lie close together, so
    splits seldom part them and their branches are long. A row's score is 2 to the power of minus its
    mean depth over the mean depth of the good rows: one half for a usual row, up to 1 for
    what a few splits set apart.

    ``good`` is an array of rows, or a function that takes the forest and counts the good rows that end at each node,
    as ``ends`` does. Splits don't depend on rows, so several levels are drawn before the rows are counted.
    """

    def __init__(self, good: np.ndarray | Callable[[IsolationForest], np.ndarray], low: np.ndarray, high: np.ndarray,
                 trees: int = TREES, depth: int = DEPTH, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth, self.roots = depth, np.arange(trees)
        self.feature, self.split = np.zeros(trees, dtype=np.int8), np.full(trees, np.inf)
        self.child, self.deep = np.arange(trees), np.zeros(trees, dtype=np.int64)
        leaves, boxes = self.roots, np.tile(np.stack([low, high]).astype(float), (trees, 1, 1))
        while True:
            leaves, boxes = self._divide(leaves, boxes, rng)
            while 0 < len(leaves) < LEAVES:
                leaves, boxes = self._divide(leaves, boxes, rng)
            rows = good(self) if callable(good) else self.ends(good)
            rows, leaves, boxes = self._prune(rows, leaves, boxes)
            if not len(leaves):
                break
        ends = self.child == np.arange(len(self.child))
        self.usual = float((rows * self.deep)[ends].sum() / max(rows[ends].sum(), 1))

    def _divide(self, leaves, boxes, rng):
        """Split leaves of one level; returns their children and the boxes of these."""
        wide = boxes[:, 1] > boxes[:, 0]
        can = wide.any(axis=1) & (self.deep[leaves] < self.depth)
        leaves, boxes, wide = leaves[can], boxes[can], wide[can]
        every, f = np.arange(len(leaves)), np.where(wide, rng.random(wide.shape), -1).argmax(axis=1)
        at = rng.uniform(boxes[every, 0, f], boxes[every, 1, f])
        children = len(self.child) + np.arange(2 * len(leaves))
        self.feature[leaves], self.split[leaves], self.child[leaves] = f, at, children[::2]
        self.feature = np.append(self.feature, np.zeros(len(children), dtype=np.int8))
        self.split = np.append(self.split, np.full(len(children), np.inf))
        self.child, self.deep = np.append(self.child, children), np.append(self.deep, np.repeat(self.deep[leaves] + 1, 2))
        boxes = np.repeat(boxes, 2, axis=0)
        boxes[2 * every, 1, f] = boxes[2 * every + 1, 0, f] = at
        return children, boxes

    def _prune(self, rows, leaves, boxes):
        """End branches where too few good rows arrive. Returns the rows of each node and the leaves still to be split."""
        rows, every = rows.copy(), np.arange(len(self.child))
        levels = [np.flatnonzero((self.deep == d) & (self.child != every)) for d in range(self.deep.max())]
        for at in levels[::-1]:
            rows[at] = rows[self.child[at]] + rows[self.child[at] + 1]
        few = rows < max(2, SHARE * rows[0])
        self.child[few], self.split[few], self.feature[few] = every[few], np.inf, 0
        kept = every < len(self.roots)
        for at in levels:
            at = at[kept[at] & ~few[at]]
            kept[self.child[at]] = kept[self.child[at] + 1] = True
        place = np.cumsum(kept) - 1
        self.child = place[self.child[kept]]
        self.feature, self.split, self.deep = self.feature[kept], self.split[kept], self.deep[kept]
        more = kept[leaves] & ~few[leaves]
        return rows[kept], place[leaves[more]], boxes[more]

    def _ends(self, rows: np.ndarray):
        """For each tree, the node where each row ends."""
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.deep.max()):
                node = self.child[node] + (rows[every, self.feature[node]] > self.split[node])
            yield node

    def ends(self, rows: np.ndarray) -> np.ndarray:
        """How many of the rows end at each node."""
        total = np.zeros(len(self.child), dtype=np.int64)
        for node in self._ends(rows):
            total += np.bincount(node, minlength=len(total))
        return total

    def depths(self, rows: np.ndarray) -> np.ndarray:
        """Each row's depth, added up over all trees."""
        return sum((self.deep[node] for node in self._ends(rows)), np.zeros(len(rows), dtype=np.int64))

    def mean_depth(self, rows: np.ndarray) -> np.ndarray:
        return self.depths(rows) / len(self.roots)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return self.score_of(self.depths(rows))

    def score_of(self, depths: np.ndarray) -> np.ndarray:
        return 2.0 ** -(depths / len(self.roots) / max(self.usual, 1e-9))


def _tally(rows: DataFrame, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``rows`` (features) of what ``count`` returns for a part of them: a number for each place of an
    array whose size does not depend on the rows."""
    def parts(batches):
        total = sum(count(matrix(batch.column("features"))) for batch in batches if batch.num_rows)
        at = np.flatnonzero(total)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["place", "n"])

    found = rows.select("features").mapInArrow(parts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(found.place.max()) + 1 if len(found) else 0, dtype=np.int64)
    total[found.place.to_numpy(dtype=np.int64)] = found.n
    return total


def fit_forest(marked: DataFrame, lost: float = LOST) -> tuple[IsolationForest, float] | None:
    """The forest and its threshold from all labelled rows; nothing without good ones.

    Spark counts the good rows at each node and at each depth, so the driver gets numbers that depend on the size of
    the forest alone.
    """
    marked = stored(marked.select("features", "label"), "labelled")
    good, n = marked.where("label = 1"), len(FEATURES)
    ends = marked.agg(F.sum("label").alias("good"), *[f(F.col("features")[i]) for f in (F.min, F.max) for i in range(n)]).first()
    if not ends.good:
        return None

    def count(forest: IsolationForest) -> np.ndarray:
        rows = _tally(good, forest.ends)
        return np.append(rows, np.zeros(len(forest.child) - len(rows), dtype=np.int64))

    forest = IsolationForest(count, np.array(ends[1:n + 1]), np.array(ends[n + 1:]))
    found = _tally(good, lambda rows: np.bincount(forest.depths(rows), minlength=TREES * DEPTH + 1))
    stay = min(ends.good, int(np.ceil((1 - lost) * ends.good)) + 1)
    least = len(found) - 1 - int(np.searchsorted(np.cumsum(found[::-1]), stay))
    return forest, float(forest.score_of(np.array(least))) * (1 + 1e-9)


def beyond_limits(n_words, n_repeat_words):
    """Whether the fixed limits turn a document away; for columns and for arrays."""
    return (n_words < FEWEST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def judge_documents(docs: DataFrame, labels: DataFrame, lost: float = LOST) -> DataFrame:
    """Apply the rules to every row of ``docs`` (doc_id, text), learning from ``labels``
    (doc_id, quality).

    ``base_failed`` is true for fewer than 50 words or when over half of them lie in repeated
    three-word windows; ``anomaly`` is the forest's score; ``kept`` is false if either turns the
    document away. The counts the rules use come along, and ``text_key``.

    Null and empty texts have no words and fail. Repeated rows get equal verdicts. Without any
    good labelled row within the fixed limits, these decide alone and ``anomaly`` is null.
    """
    failed = beyond_limits(F.col("n_words"), F.col("n_repeat_words"))
    statistics = document_statistics(docs)
    fitted = fit_forest(labelled(statistics.where(~failed), labels), lost)
    if fitted is None:
        judged = statistics.withColumn("anomaly", F.lit(None).cast("double"))
        threshold = 0.0
    else:
        forest, threshold = fitted
        shared = docs.sparkSession.sparkContext.broadcast(forest)

        def score(features: pa.Array) -> pa.Array:
            return pa.array(shared.value.score(matrix(features)), pa.float64())

        judged = statistics.withColumn("anomaly", arrow_udf(score, "double")("features"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("anomaly") <= threshold, F.lit(True)))
            .drop("features"))


def passing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns. Each text is judged where it
    lies, so none is moved or copied to meet its verdict."""
    usual = document_statistics(docs).where(~beyond_limits(F.col("n_words"), F.col("n_repeat_words")))
    shared = docs.sparkSession.sparkContext.broadcast(fit_forest(labelled(usual, labels)))

    def keep(texts: pa.Array) -> pa.Array:
        said = describe_all(texts)
        kept = ~beyond_limits(*(said.field(c).to_numpy() for c in ("n_words", "n_repeat_words")))
        if shared.value is not None:
            forest, threshold = shared.value
            kept &= forest.score(matrix(said.field("features"))) <= threshold
        return pa.array(kept)

    return docs.where(arrow_udf(keep, "boolean")(F.col("text").cast("string")))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

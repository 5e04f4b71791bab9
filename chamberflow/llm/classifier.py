"""Quality score of documents: ridge regression on random Fourier features of their statistics,
calibrated to probabilities by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chamberflow.llm.statistics import FEATURES, describe_all, document_statistics, labelled, matrix
from chamberflow.llm.storage import read_table

WAVES = 160
#: Width of the kernel in standard deviations of the statistics, and the ridge penalty a row.
WIDTH, PENALTY = 3.0, 1e-4
ACCEPTED = 0.7
_BINS = 2000


def fold() -> Column:
    """0 to 3, by the id; fold 2 is never learned from. Rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    knots: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.5))

    def transform(self, rows: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(x @ self.waves + self.phases), np.ones((len(x), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.transform(rows) @ self.weights if self.weights is not None else np.zeros(len(rows))

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), *self.knots)


def isotonic(x: np.ndarray, share: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing curve nearest to the shares: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for a, y, w in zip(x, share, weight):
        pools.append([a * w, y * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    p = np.array(pools)
    return p[:, 0] / p[:, 2], p[:, 1] / p[:, 2]


def fit_quality(marked: DataFrame, waves: int = WAVES, width: float = WIDTH, penalty: float = PENALTY,
                seed: int = 11) -> QualityModel:
    """Fit on labelled rows (doc_id, features, label): folds 0 and 1 give the weights, fold 3
    the calibration.

    Each partition adds up its own part of the normal equations, and Spark sums the parts entry by
    entry; the driver gets one matrix whatever the number of rows. Without rows every score is 0.5.
    """
    spark, n = marked.sparkSession, len(FEATURES)
    train, check = marked.where(fold() < 2), marked.where(fold() == 3)
    moments = train.select(*[c for i in range(n) for c in (
        F.avg(F.col("features")[i]).alias(f"m{i}"), F.stddev_pop(F.col("features")[i]).alias(f"s{i}"))]).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(n)])
    scale = np.maximum([moments[f"s{i}"] or 0.0 for i in range(n)], 1e-3)
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, scale, rng.normal(size=(n, waves)) / width, rng.uniform(0, 2 * np.pi, waves))

    def equations(batches):
        total = np.zeros((waves + 2, waves + 2))
        for batch in batches:
            if batch.num_rows:
                z = np.hstack([model.transform(matrix(batch.column("features"))), np.array(batch.column("label"))[:, None]])
                total += z.T @ z
        i, j = np.triu_indices(waves + 2)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                             names=["i", "j", "value"])

    parts = train.select("features", "label").mapInArrow(equations, "i int, j int, value double")
    entries = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()  # (waves + 2)^2 / 2 rows
    if entries.empty:
        return model
    m = np.zeros((waves + 2, waves + 2))
    m[entries.i, entries.j] = m[entries.j, entries.i] = entries.value
    left, right = m[:-1, :-1], m[:-1, -1]
    ridge = np.eye(waves + 1) * penalty * left[-1, -1]
    ridge[-1, -1] = 0
    model.weights = np.linalg.solve(left + ridge, right)

    def scores(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(model.raw(matrix(batch.column("features")))), batch.column("label")],
                                                 names=["raw", "label"])

    bins = (check.select("features", "label").mapInArrow(scores, "raw double, label int")
            .groupBy(F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * _BINS).alias("bin"))
            .agg(F.avg("raw").alias("x"), F.avg("label").alias("y"), F.count("*").alias("w")).orderBy("bin").collect())
    share = m[-1, -2] / m[-2, -2]
    model.knots = (isotonic(*(np.array([r[c] for r in bins], dtype=float) for c in "xyw")) if bins
                   else (np.array([0.0]), np.array([share])))
    return model


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of
    ``docs`` (doc_id, text). Only the text's statistics enter a score, never its id, source or language.

    Null and empty texts have statistics of zero and are scored by them. Repeated rows get equal
    scores. Without labelled rows every score is 0.5.
    """
    statistics = document_statistics(docs)
    model = fit_quality(labelled(statistics, labels).where(fold() != 2))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(features: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(matrix(features)), pa.float64())

    return (statistics.withColumn("score", arrow_udf(score, "double")("features"))
              .select("doc_id", "text_key", (fold() == 2).alias("held_out"), "score",
                      (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` predicted to be good, with all their columns; all rows if no labelled ones match to
    learn from. Each text is scored where it lies."""
    model = fit_quality(labelled(document_statistics(docs), labels).where(fold() != 2))
    if model.weights is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accept(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(matrix(describe_all(texts).field("features"))) >= ACCEPTED)

    return docs.where(arrow_udf(accept, "boolean")(F.col("text").cast("string")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

"""Mixing documents to target shares of sources, languages and topics.

The draw has a budget of tokens, and each target is a share of it. The ratios of tokens to draw from all
(source, language, topic) cells are raked: scaled to one margin's targets after the other until all hold
(iterative proportional fitting). A cell that would need more tokens than it has is kept whole, and the
others make up for it. A document is drawn with the ratio of its cell as its probability.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chamberflow.llm.rows import text_key
from chamberflow.llm.storage import read_table, stored
from chamberflow.llm.tokens import word_hashes

MARGINS = ("source", "lang", "topic")
#: Without targets, a margin's shares are its token shares to this power: large ones shrink, small ones grow.
FLATTENING = 0.85
#: Share of all tokens to draw where no budget is given.
DRAWN = 0.8
#: Relative distance from which a target counts as missed.
MISSED = 0.02
SWEEPS = 8
TOPICS = 6
#: Missed targets that are logged, at most; the farthest come first.
LISTED = 20
_WIDTH = 256

log = logging.getLogger(__name__)


def vocabulary_counts(text: str | None) -> tuple[bytes, int]:
    """How often the words of each hash occur, and the number of words."""
    h = word_hashes(text)
    return np.bincount((h & np.uint64(_WIDTH - 1)).astype(np.int64), minlength=_WIDTH).astype("<u4").tobytes(), len(h)


def profiles(counts: pa.Array) -> np.ndarray:
    """Square roots of the word counts, a row of length one for each document; zeros without words."""
    x = np.sqrt(np.frombuffer(b"".join(counts.to_pylist()), dtype="<u4").reshape(-1, _WIDTH).astype(float))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _keys(docs: DataFrame) -> list[Column]:
    return [F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
            *[F.col(c).cast("string").alias(c) for c in ("source", "lang")]]


def measured_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``source``, ``lang``, ``tokens`` and word ``counts`` of every row of ``docs``."""
    def measure(texts: pa.Array) -> pa.Array:
        found = [vocabulary_counts(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([n for _, n in found], pa.int64()),
                                           pa.array([c for c, _ in found], pa.binary())], ["tokens", "counts"])

    words = arrow_udf(measure, "struct<tokens long, counts binary>")(F.col("text").cast("string"))
    return stored(docs.select(*_keys(docs), words.alias("words")), "measured").select(
        "doc_id", "text_key", "source", "lang", "words.*")


def _next_start(measured: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """The profile of one document, drawn from all with a chance that grows with its distance from ``centres``."""
    def race(batches):
        for batch in batches:
            x = profiles(batch.column("counts"))
            far = 1 - (x @ centres.T).max(axis=1, initial=0)
            time = np.where((far > 1e-9) & x.any(axis=1), batch.column("lot").to_numpy() / np.maximum(far, 1e-9), np.inf)
            if len(time) and np.isfinite(time.min()):
                yield batch.slice(int(time.argmin()), 1).select(["counts"]).append_column("time", pa.array([time.min()]))

    u = (F.pmod(F.xxhash64(F.lit(len(centres)), "text_key"), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
    first = (measured.select("counts", (-F.log(u)).alias("lot")).mapInArrow(race, "counts binary, time double")
             .agg(F.min(F.struct("time", "counts")).alias("first")).first().first)
    return None if first is None else profiles(pa.array([bytes(first.counts)]))


def fit_topics(measured: DataFrame, topics: int = TOPICS, rounds: int = 15) -> np.ndarray:
    """Centres of ``topics`` groups of documents with like vocabulary, fitted on all of ``measured``.

    Each partition adds up the profiles nearest to each centre, and Spark sums the parts; the driver gets one row
    for each number of a centre.
    """
    centres = np.zeros((0, _WIDTH))
    while len(centres) < topics and (start := _next_start(measured, centres)) is not None:
        centres = np.vstack([centres, start])
    if not len(centres):
        return np.zeros((1, _WIDTH))
    for _ in range(rounds):
        def add_up(batches, centres=centres):
            total = np.zeros(centres.shape)
            for batch in batches:
                x = profiles(batch.column("counts"))
                total += ((x @ centres.T).argmax(axis=1) == np.arange(len(centres))[:, None]) @ x
            topic, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(topic, pa.int32()), pa.array(place, pa.int32()),
                                              pa.array(total[topic, place])], names=["topic", "place", "value"])

        parts = measured.select("counts").mapInArrow(add_up, "topic int, place int, value double")
        sums = np.zeros(centres.shape)
        for r in parts.groupBy("topic", "place").agg(F.sum("value").alias("value")).collect():
            sums[r.topic, r.place] = r.value
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
        if np.allclose(before, centres, rtol=0, atol=1e-9):
            break
    return centres


def _targets(margin: str, given: dict | None) -> Column:
    """Each cell's target for one margin, up to a common factor."""
    if given is not None:
        return F.coalesce(*[F.when(F.col(margin).eqNullSafe(F.lit(k)), F.lit(float(v))) for k, v in given.items()],
                          F.lit(0.0))
    return F.pow(F.sum("tokens").over(Window.partitionBy(margin)), F.lit(FLATTENING))


def _scaled(cells: DataFrame, ratio: str, goal: Column, *group: str) -> DataFrame:
    """``cells`` with ``ratio`` multiplied by one factor for each group, so that the group's tokens, each cell's
    times its ratio or 1 if that is less, add up to ``goal``.

    If the cells of the largest ratios are whole, the others need (goal - whole) / part. No such choice of whole
    cells gives too large a factor, and the right one gives the factor sought: the largest.
    """
    every, rising = Window.partitionBy(*group), Window.partitionBy(*group).orderBy(ratio, *MARGINS)
    found = cells.select("*", F.sum(F.col("tokens") * F.col(ratio)).over(rising).alias("part"),
                         (F.sum("tokens").over(every) - F.sum("tokens").over(rising)).alias("whole"))
    factor = F.max(F.when(F.col("part") > 0, (goal - F.col("whole")) / F.col("part"))).over(every)
    return found.withColumn(ratio, F.col(ratio) * F.coalesce(factor, F.lit(0.0))).drop("part", "whole")


def rake(cells: DataFrame, budget: float, targets: dict[str, dict] | None = None, sweeps: int = SWEEPS) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with the ``ratio`` of their tokens to draw, at most 1, and for each
    margin the tokens that its target asks for (``want_source`` and so on).

    A target names the share of each value of a margin; values without one get none. What a value lacks for
    its target is drawn from the margin's other values, in proportion to their targets.
    """
    targets, raked = targets or {}, cells.withColumn("ratio", F.lit(1.0))
    for m in MARGINS:
        held = F.sum("tokens").over(Window.partitionBy(m))
        raked = raked.withColumn("held", held).withColumn(f"want_{m}", _targets(m, targets.get(m)))
        raked = raked.withColumn("share", F.when(F.col("held") > 0, F.col(f"want_{m}") / F.col("held")).otherwise(0.0))
        total = F.sum(F.col("share") * F.col("tokens")).over(Window.partitionBy())
        raked = raked.withColumn(f"want_{m}", F.when(total > 0, F.col(f"want_{m}") * budget / total).otherwise(0.0))
        raked = _scaled(raked, "share", F.lit(budget)).withColumn(
            f"goal_{m}", F.col("held") * F.least("share", F.lit(1.0))).drop("held", "share")
    for m in MARGINS * sweeps:
        raked = _scaled(raked, "ratio", F.col(f"goal_{m}"), m)
    return raked.withColumn("ratio", F.least("ratio", F.lit(1.0))).drop(*[f"goal_{m}" for m in MARGINS])


def usual_budget(cells: DataFrame, targets: dict[str, dict] | None = None) -> float:
    """Tokens to draw where no budget is given: a fixed share of all, or fewer if a value with a given target
    has too few for its share of so many."""
    budget = DRAWN * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for m, given in (targets or {}).items():
        values = cells.groupBy(m).agg(F.sum("tokens").alias("tokens")).withColumn("want", _targets(m, given))
        most = values.where("want > 0 and tokens > 0").agg(F.min(F.col("tokens") / F.col("want")) * F.sum("want"))
        budget = min(budget, most.first()[0] or 0.0)
    return budget


def margin_shares(raked: DataFrame) -> DataFrame:
    """For each value of each margin its ``tokens``, those ``wanted`` by its target, those ``drawn`` on average, and
    whether the target is ``missed``."""
    parts = [raked.groupBy(F.lit(m).alias("margin"), F.col(m).cast("string").alias("value")).agg(
        F.sum("tokens").alias("tokens"), F.first(f"want_{m}").alias("wanted"),
        F.sum(F.col("tokens") * F.col("ratio")).alias("drawn")) for m in MARGINS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn(
        "missed", F.abs(F.col("drawn") - F.col("wanted")) > MISSED * F.col("wanted"))


def mix_with_shares(docs: DataFrame, targets: dict[str, dict] | None = None, budget: float | None = None,
                    carry: bool = False) -> tuple[DataFrame, DataFrame]:
    """What ``mix_documents`` returns, and the shares that the draw reaches (``margin_shares``). Missed targets are
    logged as well. With ``carry`` each row has all its columns as ``document``, in place of ``tokens``."""
    counted = measured_documents(docs)
    centres = fit_topics(counted)

    def assign(counts: pa.Array) -> pa.Array:
        return pa.array((profiles(counts) @ centres.T).argmax(axis=1), pa.int32())

    def assign_texts(texts: pa.Array) -> pa.Array:
        return assign(pa.array([vocabulary_counts(t)[0] for t in texts.to_pylist()], pa.binary()))

    rows = counted.withColumn("topic", arrow_udf(assign, "int")("counts")).drop("counts")
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    budget = usual_budget(cells, targets) if budget is None else min(budget, total)
    raked = stored(rake(cells, float(budget), targets), "raked")
    shares = margin_shares(raked)
    missed = shares.where("missed").orderBy(F.abs(F.col("drawn") - F.col("wanted")).desc(), "margin", "value")
    for r in missed.limit(LISTED).collect():
        log.warning("%s %s: %.0f tokens wanted, %.0f drawn of %d", r.margin, r.value, r.wanted, r.drawn, r.tokens)
    ratios = raked.select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS],
                          F.when(F.col("tokens") > 0, F.col("ratio")).otherwise(1.0).alias("probability"))
    same = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    draw = F.pmod(F.xxhash64(F.lit("draw"), "doc_id", "text_key"), F.lit(1 << 40)) / float(1 << 40)
    if carry:
        topic = arrow_udf(assign_texts, "int")(F.col("text").cast("string")).alias("topic")
        rows = docs.select(*_keys(docs), topic, F.struct("*").alias("document"))
    mixed = (rows.join(ratios, same[0] & same[1] & same[2])
             .select("doc_id", "text_key", *MARGINS, "document" if carry else "tokens", "probability",
                     (draw < F.col("probability")).alias("sampled")))
    return mixed, shares


def mix_documents(docs: DataFrame, targets: dict[str, dict] | None = None, budget: float | None = None) -> DataFrame:
    """``doc_id``, ``text_key``, the margins, ``tokens`` (words), the ``probability`` of being drawn and
    whether the row is ``sampled``, for every row of ``docs`` (doc_id, text, lang, source).

    ``budget`` is the number of tokens to draw, on average; without one, ``usual_budget`` sets it. A null
    source or language is a value of its own. Documents without words add nothing to any share; they are
    drawn with their cell, or always if their whole cell has no words. The draw depends on id and text only,
    so repeated rows share it.
    """
    return mix_with_shares(docs, targets, budget)[0]


def mixed_documents(docs: DataFrame, targets: dict[str, dict] | None = None, budget: float | None = None) -> DataFrame:
    """The drawn rows of ``docs``, with all their columns."""
    return mix_with_shares(docs, targets, budget, carry=True)[0].where("sampled").select("document.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its margins, its probability and whether it is drawn."""
    return mix_documents(read_table(spark, data_dir, "documents"))

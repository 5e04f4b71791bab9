"""What is fitted, packed and dealt out, against plain versions that go row by row."""

import os
import random
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from samples import no_documents, odd_documents, prose

import corpus_pipeline
from chamberflow.llm import classifier, mixing, rules, sharding
from chamberflow.llm.packing import Bins
from chamberflow.llm.statistics import FEATURES
from chamberflow.session import shared_dir


@pytest.mark.parametrize("mean", [60, 450, 2500])
def test_most_documents_stay_whole(mean):
    rng, bins, full, pieces = random.Random(mean), Bins(), 0, 0
    for i in range(5000):
        for sequence in bins.add(i, bytes(4 * min(4096, 1 + int(rng.expovariate(1 / mean))))):
            assert sum(len(ids) for _, _, ids, _ in sequence) == 4 * 4096
            full, pieces = full + 1, pieces + len(sequence)
    assert pieces + len(bins.left()) - 5000 <= full + 40
    assert sum(len(ids) for _, _, ids, _ in bins.left()) < 4 * 4096 * 40


def test_shard_of_each_row(spark):
    docs = odd_documents(spark, [(i, "é" * (i * 7 % 90), "en", "a") for i in range(100, 400)]).where("doc_id > 1")
    sizes = sorted((r.doc_id, len((r.text or "").encode()) + 16) for r in docs.collect())
    total, before, want = sum(n for _, n in sizes), 0, {}
    for doc_id, size in sizes:
        want[doc_id] = int((before + size / 2) * 7 // total)
        before += size
    assert {r.doc_id: r.shard for r in sharding.shard_documents(docs, 7).collect()} == want


def test_forest_depths_match_a_walk_down_each_tree():
    rng = np.random.default_rng(5)
    good = rng.normal(size=(300, 4))
    rows = np.vstack([good[:20], np.full((1, 4), 6.0)])
    forest = rules.IsolationForest(good, np.full(4, -6.0), np.full(4, 6.0), trees=30)
    depths = []
    for row in rows:
        total = 0
        for node in forest.roots:
            steps = 0
            while forest.child[node] != node:
                node, steps = forest.child[node] + int(row[forest.feature[node]] > forest.split[node]), steps + 1
            total += steps
        depths.append(total / 30)
    assert forest.mean_depth(rows) == pytest.approx(depths)
    assert forest.score(rows).argmax() == 20


def test_forest_and_threshold_come_from_all_labelled_rows(spark):
    rng = np.random.default_rng(6)
    x, label = rng.normal(size=(3000, len(FEATURES))), np.arange(3000) % 5 > 0
    marked = spark.createDataFrame([(i, f, int(k)) for i, (f, k) in enumerate(zip(x.tolist(), label))],
                                   "doc_id long, features array<double>, label int").repartition(6)
    forest, threshold = rules.fit_forest(marked, lost=0.01)
    plain = rules.IsolationForest(x[label], x.min(axis=0), x.max(axis=0))
    assert (forest.child == plain.child).all() and (forest.split == plain.split).all()
    assert plain.usual == pytest.approx(plain.mean_depth(x[label]).mean())
    assert threshold == pytest.approx(np.sort(plain.score(x[label]))[2376], rel=1e-8)


def test_weights_solve_the_equations_of_all_rows(spark):
    rng = np.random.default_rng(2)
    data = [(i, [float(v) for v in rng.normal(size=len(FEATURES))], int(i % 3 == 0)) for i in range(400)]
    marked = spark.createDataFrame(data, "doc_id long, features array<double>, label int").repartition(5)
    model = classifier.fit_quality(marked, waves=20)
    train = {r.doc_id for r in marked.where(classifier.fold() < 2).collect()}
    z = model.transform(np.array([f for i, f, _ in data if i in train]))
    y = np.array([label for i, _, label in data if i in train])
    ridge = np.diag([1e-4 * len(z)] * 20 + [0.0])
    assert model.weights == pytest.approx(np.linalg.solve(z.T @ z + ridge, z.T @ y), rel=1e-6, abs=1e-9)


def test_isotonic_curve_matches_its_definition():
    """The value at i is the largest, over starts up to i, of the least mean over ends from i on."""
    rng = np.random.default_rng(4)
    y, w = rng.random(30) + np.arange(30) / 30, rng.integers(1, 9, 30).astype(float)
    want = [max(min(np.average(y[a:b + 1], weights=w[a:b + 1]) for b in range(i, 30)) for a in range(i + 1))
            for i in range(30)]
    knots, values = classifier.isotonic(np.arange(30.0), y, w)
    assert sorted(set(np.round(want, 9))) == pytest.approx(values)
    assert (np.diff(knots) > 0).all()


def test_raking_matches_plain_scaling_of_a_table(spark):
    rng = np.random.default_rng(8)
    tokens = rng.integers(500, 5000, size=(3, 2, 2))
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", k, int(tokens[i, j, k])) for i in range(3) for j in range(2)
                                   for k in range(2)], "source string, lang string, topic int, tokens long")
    targets = {"source": {"s0": 0.5, "s1": 0.3, "s2": 0.2}, "lang": {"l0": 0.6, "l1": 0.4}, "topic": {0: 0.5, 1: 0.5}}
    budget = 0.2 * tokens.sum()
    table = tokens.astype(float)
    for _ in range(200):
        for axis, shares in enumerate(([0.5, 0.3, 0.2], [0.6, 0.4], [0.5, 0.5])):
            held = table.sum(axis=tuple(a for a in range(3) if a != axis), keepdims=True)
            table *= np.array(shares).reshape(held.shape) * budget / held
    for r in mixing.rake(cells, float(budget), targets).collect():
        at = int(r.source[1]), int(r.lang[1]), r.topic
        assert r.ratio == pytest.approx(table[at] / tokens[at], rel=1e-3)


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 0), (6, None, 0)], "doc_id long, quality int, toxic int")
    for name, docs, ids in (("odd", odd_documents(spark), {1, 6, None}), ("empty", no_documents(spark), set())):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
        before = set(os.listdir(shared_dir(spark))) if os.path.isdir(shared_dir(spark)) else set()
        rows = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert {r.doc_id for r in rows} <= ids and bool(rows) == bool(ids)
        assert len(set(os.listdir(shared_dir(spark))) - before) == 1

"""Candidates of the similarity join: all similar texts are connected, and shared boilerplate connects none."""

import random

import numpy as np

from chamberflow.llm import candidates
from chamberflow.llm.jaccard import fewest_matches, signature_of
from chamberflow.llm.tokens import shingle_hashes
from samples import prose


def table(spark, texts):
    rows = []
    for i, text in enumerate(texts):
        signature = signature_of(shingle_hashes(text))
        rows.append((i, candidates.band_keys(signature), bytearray(signature.astype(np.uint8).tobytes())))
    return spark.createDataFrame(rows, "node long, bands array<long>, short binary").repartition(4)


def groups(pairs, n):
    label = list(range(n))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in pairs:
        label[max(find(a), find(b))] = min(find(a), find(b))
    return [find(i) for i in range(n)]


def test_a_common_footer_makes_no_candidates(spark):
    footer, copies = prose(1, 30), 20
    for n in (1000, 4000):
        texts = [f"{prose(10 + i, 150)} {footer}" for i in range(n)]
        texts += [text + " end" for text in texts[:copies]]
        found = candidates.likely_pairs(table(spark, texts), fewest_matches(candidates.VALUES)).collect()
        assert sorted(tuple(r) for r in found) == [(i, n + i) for i in range(copies)]


def test_linked_rows_connect_what_all_pairs_connect():
    rng = np.random.default_rng(8)
    for _ in range(60):
        rows = rng.integers(0, 3, (rng.integers(1, 40), candidates.VALUES)).astype(np.uint8)
        for _ in range(60):  # chains of likeness, so that matching a text is not the same for all
            i, j = rng.integers(0, len(rows), 2)
            part = rng.random(candidates.VALUES) < rng.choice([0.3, 0.6, 0.9])
            rows[i, part] = rows[j, part]
        all_pairs = [(i, j) for i in range(len(rows)) for j in range(i) if (rows[i] == rows[j]).sum() >= 70]
        i, j = candidates.linked_rows(rows, 70)
        assert all((rows[a] == rows[b]).sum() >= 70 for a, b in zip(i, j))
        assert groups(zip(i.tolist(), j.tolist()), len(rows)) == groups(all_pairs, len(rows))


def test_a_large_group_gives_fewer_pairs_than_texts():
    """Half of the texts are like all of the first half, but not like the first text."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 256, candidates.VALUES).astype(np.uint8)
    rows = np.tile(base, (400, 1))
    rows[0, :20] += 1
    rows[200:, 40:60] += 1
    i, j = candidates.linked_rows(rows, 70)
    assert len(i) == 399 and groups(zip(i.tolist(), j.tolist()), 400) == [0] * 400
    upper = np.arange(400) % 2 == 1
    i, j = candidates.linking_rows(rows, upper, 70)
    assert len(i) == 1 and upper[i[0]] != upper[j[0]]


def test_large_keys_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(candidates, "KEY_TEXTS", 7)
    rng = random.Random(1)
    texts = [" ".join(w for w in prose(i % 3, 200).split() if rng.random() > 0.005) for i in range(90)]
    found = candidates.likely_pairs(table(spark, texts), fewest_matches(candidates.VALUES)).collect()
    assert groups(found, 90) == [i % 3 for i in range(90)]

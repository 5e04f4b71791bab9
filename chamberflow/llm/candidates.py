"""Candidate pairs for a similarity join, without the chains that shared boilerplate makes.

Texts meet where they share a band key, a hash of six MinHash values. Bands overlap: each value serves in
several, so long keys, which unlike texts seldom share, cost no more hash functions than short ones. Texts
that meet are compared by a byte of each MinHash value at once, and only those that may be similar are linked.
So a footer that many texts share links none of them.

Within a key, texts are compared with its first one. Those that match it need no comparison among themselves;
only the others are compared with the rest. A key gives one pair for each text that joins a group, never all pairs
of a group, so large groups of similar texts make no more rows than they have texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.llm.tokens import mix

#: MinHash values of a signature, values of a key, and how often each value serves.
VALUES, ROWS, TIMES = 96, 6, 4
#: Most texts of a key that are compared at once; more are cut into blocks, and each two blocks meet.
KEY_TEXTS = 4096

_PICKS = np.concatenate([np.random.default_rng(n).permutation(VALUES).reshape(-1, ROWS) for n in range(TIMES)])


def band_keys(signature: np.ndarray) -> list[int]:
    key = np.arange(len(_PICKS), dtype=np.uint64)
    for column in signature[_PICKS].T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64).tolist()


def linked_rows(signatures: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows with at least ``least`` equal bytes: a tree for each group that such pairs connect, so there
    are fewer pairs than rows."""
    left, right = [], []
    rest = np.arange(len(signatures))
    while len(rest) > 1:
        group, rest = [rest[0]], rest[1:]
        for one in group:  # grows by the rows like it, which may be like others that the first one is not
            if not len(rest):
                break
            match = (signatures[rest] == signatures[one]).sum(axis=1) >= least
            like, rest = rest[match], rest[~match]
            left.append(np.full(len(like), one))
            right.append(like)
            group.extend(like)
    return np.concatenate([*left, np.zeros(0, int)]), np.concatenate([*right, np.zeros(0, int)])


def linking_rows(signatures: np.ndarray, upper: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``linked_rows`` for two blocks (``upper`` marks the second), without the pairs that follow from those found
    within each block: one pair where a large group fills both."""
    label = list(range(len(signatures)))

    def top(i: int) -> int:
        while label[i] != i:
            label[i] = i = label[label[i]]
        return i

    def joins(i: int, j: int) -> bool:
        i, j = top(i), top(j)
        label[j] = i
        return i != j

    for block in (np.flatnonzero(~upper), np.flatnonzero(upper)):
        for i, j in zip(*(block[x].tolist() for x in linked_rows(signatures[block], least))):
            joins(i, j)
    left, right = linked_rows(signatures, least)
    new = np.array([joins(i, j) for i, j in zip(left.tolist(), right.tolist())], dtype=bool)
    return left[new], right[new]


def _link(batches, least):
    """Texts arrive sorted by key and blocks. Where all of a key match its first text, that is the whole answer."""
    waiting = None

    def pairs(table):
        edges = np.flatnonzero(np.r_[True, np.any([np.diff(table[c]) != 0 for c in ("key", "low", "high")], axis=0)])
        sizes = np.diff(np.r_[edges, len(table["key"])])
        first = np.repeat(edges, sizes)
        match = (table["short"] == table["short"][first]).sum(axis=1) >= least
        whole = np.repeat(np.logical_and.reduceat(match, edges), sizes) & (table["low"] == table["high"])
        a, b = [first[whole]], [np.flatnonzero(whole)]
        for begin, size in zip(edges[~whole[edges]], sizes[~whole[edges]]):
            unit = slice(begin, begin + size)
            if table["low"][begin] == table["high"][begin]:
                i, j = linked_rows(table["short"][unit], least)
            else:
                i, j = linking_rows(table["short"][unit], table["block"][unit] == table["high"][begin], least)
            a.append(begin + i)
            b.append(begin + j)
        found = np.stack([table["node"][np.concatenate(x)] for x in (a, b)], axis=1)
        found = np.unique(found[found[:, 0] != found[:, 1]], axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "low", "high", "block", "node")}
        table["short"] = np.frombuffer(b"".join(batch.column("short").to_pylist()), dtype=np.uint8).reshape(-1, VALUES)
        if waiting:
            table = {c: np.concatenate([waiting[c], table[c]]) for c in table}
        last = np.logical_and.reduce([table[c] == table[c][-1] for c in ("key", "low", "high")])
        begin = len(last) - int(last.sum())  # the last key may go on in the next batch
        if begin:
            yield pairs({c: v[:begin] for c, v in table.items()})
        waiting = {c: v[begin:] for c, v in table.items()}
    if waiting:
        yield pairs(waiting)


def likely_pairs(texts: DataFrame, least: int) -> DataFrame:
    """(a, b) of texts (node long, bands array<long>, short binary) that share a band key and at least ``least`` bytes of
    their short signatures. Pairs that follow from others, since they connect the same texts, may be left out."""
    keys = texts.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        "key", F.ceil(F.col("n") / KEY_TEXTS).cast("int").alias("blocks"))
    met = (keys.join(shared, "key").join(texts.select("node", "short"), "node")
           .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                   "node", "short"))
    order = ["key", "low", "high"]
    return (met.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)
            .sortWithinPartitions(*order, "node").mapInArrow(lambda b: _link(b, least), "a long, b long").distinct())

"""Near-duplicate join on word shingles: MinHash bands find candidates, Bayesian pruning drops
most of them, and the rest is compared exactly.

1. Every document gets its set of five-word shingles, a MinHash signature and band keys. Documents
   with equal sets are one text from here on, however many copies there are.
2. Texts that share a band key and enough of their signatures are candidates (``candidates``). Those that
   such pairs connect form a group. Groups are cut into blocks of bounded size, and each pair of blocks is
   one unit of work, so a large group spreads over many tasks.
3. Within a unit, signatures are compared a slice at a time. After each slice a pair is dropped
   when the posterior probability that its similarity reaches the threshold is below a tolerance.
   What is left is compared on the whole shingle sets.
4. A unit returns a number of links and one connection for each text, never the pairs.
"""

from __future__ import annotations

import hashlib
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.llm.candidates import VALUES, band_keys, likely_pairs
from chamberflow.llm.components import connected
from chamberflow.llm.rows import only, text_key
from chamberflow.llm.storage import read_table, stored
from chamberflow.llm.tokens import shingle_hashes

THRESHOLD = 0.8
WORDS = 5
#: MinHash values that are compared at a time. Two texts at the threshold miss each other in all bands in about 1 of
#: 100,000 cases.
SLICE = 24
#: Posterior probability below which a candidate is dropped.
TOLERANCE = 1e-6
#: Most texts and shingles of a block.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 400_000

_RNG = np.random.default_rng(5)
_FACTORS = _RNG.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SUMMANDS = _RNG.integers(0, 1 << 32, VALUES, dtype=np.uint32)

_SKETCH = "doc_id long, text_key long, node long, set_id binary, shingles int, signature binary, " \
          "short binary, bands array<long>"
_LINKS = "node long, links long, low long, blocks int"


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingle hashes."""
    low = np.full(VALUES, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        values = short[i:i + 2048, None] * _FACTORS + _SUMMANDS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(low, values.min(axis=0), out=low)
    return low


def _sketches(batches):
    node = TaskContext.get().partitionId() << 33
    for batch in batches:
        rows = []
        for doc_id, text_key, text in zip(*(c.to_pylist() for c in batch.columns)):
            shingles = shingle_hashes(text, WORDS)
            row = [doc_id, text_key, node, None, len(shingles), None, None, None]
            if len(shingles):
                signature = signature_of(shingles)
                row[3] = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                row[5:] = signature.tobytes(), signature.astype(np.uint8).tobytes(), band_keys(signature)
            rows.append(row)
            node += 1
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary(),
                 pa.list_(pa.int64()))
        names = ("doc_id", "text_key", "node", "set_id", "shingles", "signature", "short", "bands")
        yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows), kinds)], names=names)


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` with which a pair stays a candidate.

    With a uniform prior, the probability that the similarity is at least t after m equal
    values of n is that of at most m successes in n + 1 trials of probability t.
    """
    n, total = compared + 1, 0.0
    for m in range(n + 1):
        total += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if total >= tolerance:
            return m
    return compared


def similar_pairs(left: list, right: list, same: bool, threshold: float = THRESHOLD):
    """Positions (i, j) of the similar pairs of two lists of (signature, shingle hashes)."""
    a, b = (np.stack([s for s, _ in x]) for x in (left, right))
    equal = np.zeros((len(a), len(b)), dtype=np.uint8)
    for c in range(SLICE):
        equal += a[:, c, None] == b[None, :, c]
    keep = equal >= fewest_matches(SLICE, threshold)
    i, j = np.nonzero(np.triu(keep, 1) if same else keep)
    matches = equal[i, j].astype(np.int32)
    for begin in range(SLICE, VALUES, SLICE):
        part = slice(begin, begin + SLICE)
        step = 200_000
        for k in range(0, len(i), step):
            matches[k:k + step] += (a[i[k:k + step], part] == b[j[k:k + step], part]).sum(axis=1)
        stay = matches >= fewest_matches(begin + SLICE, threshold)
        i, j, matches = i[stay], j[stay], matches[stay]
    sets = {id(s): set(s.tolist()) for k, side in ((i, left), (j, right)) for s in (side[x][1] for x in np.unique(k))}
    found = np.zeros(len(i), dtype=bool)
    for k, (x, y) in enumerate(zip(i.tolist(), j.tolist())):
        p, q = sets[id(left[x][1])], sets[id(right[y][1])]
        both = len(p & q)
        found[k] = both >= threshold * (len(p) + len(q) - both) - 1e-9
    return i[found], j[found]


def _compare(batches, threshold):
    """Texts arrive sorted by unit; each unit gives its texts' links and connections."""
    def rows():
        for batch in batches:
            yield from batch.to_pylist()

    out = []
    for (_, low, high, blocks), unit in groupby(rows(), key=lambda r: (r["root"], r["low"], r["high"], r["blocks"])):
        sides: dict[int, list] = {low: [], high: []}
        for r in unit:
            pair = (np.frombuffer(r["signature"], dtype=np.uint32), np.frombuffer(r["hashes"], dtype=np.uint64))
            sides[r["block"]].append((r["node"], r["copies"], pair))
        left, right = sides[low], sides[high]
        if not left or not right:
            continue
        i, j = similar_pairs([x[2] for x in left], [x[2] for x in right], low == high, threshold)
        if not len(i):
            continue
        both = left if low == high else left + right
        j = j if low == high else j + len(left)
        nodes, copies = (np.array([x[k] for x in both], dtype=np.int64) for k in (0, 1))
        links = np.zeros(len(both), dtype=np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        label, before = nodes.copy(), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, i, before[j])
            np.minimum.at(label, j, before[i])
        out += [(n, c, m, blocks) for n, c, m in zip(nodes.tolist(), links.tolist(), label.tolist()) if c]
        if len(out) > 10_000:
            yield _links(out)
            out = []
    yield _links(out)


def _links(rows):
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)],
                                      names=["node", "links", "low", "blocks"])


def _with_hashes(batches):
    for batch in batches:
        at = batch.schema.get_field_index("text")
        hashes = pa.array([shingle_hashes(t, WORDS).tobytes() for t in batch.column(at).to_pylist()], pa.binary())
        yield batch.set_column(at, "hashes", hashes)


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Join ``docs`` (doc_id, text) with themselves on the similarity of their shingle sets.

    One row per input row: ``doc_id``; ``text_key`` (a hash of the text); ``class_id``, the
    smallest doc_id that the document reaches over links; ``links``, the number of other
    documents whose similarity to it is at least ``threshold``; ``stays``, true for one row of
    each class. A text of fewer than five words is one shingle.

    Null and empty texts have no links and are classes of their own. Repeated rows are copies of
    each other. A class in which no row has an id has none. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                        F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, _SKETCH), "sketches")
    ones = sketches.groupBy("set_id").agg(F.min("node").alias("node"), F.count("*").alias("copies")) \
        .where("set_id is not null")

    distinct = sketches.join(ones.select("node"), "node").select("node", "bands", "short")
    groups = connected(likely_pairs(distinct, fewest_matches(VALUES, threshold)))
    members = stored(groups.select(F.col("a").alias("node"), F.col("b").alias("root"))
                     .unionByName(groups.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
                     .join(ones.select("node", "copies"), "node")
                     .join(sketches.select("node", "doc_id", "text_key", "shingles", "signature"), "node"), "members")

    blocks = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    wanted = members.select("node", "doc_id", "text_key")
    same = (texts.doc_id.eqNullSafe(wanted.doc_id)) & (texts.text_key == wanted.text_key)
    hashes = (texts.join(wanted, same).select("node", "text").dropDuplicates(["node"])
              .mapInArrow(_with_hashes, "node long, hashes binary"))
    units = (members.join(blocks, "root").join(hashes, "node")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "blocks", "block", "node", "copies", "signature", "hashes"))
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    linked = stored(units.repartition(spread, "root", "low", "high").sortWithinPartitions("root", "low", "high")
                    .mapInArrow(lambda b: _compare(b, threshold), _LINKS), "links")

    ends = linked.where("blocks = 1").select("node", F.col("low").alias("root"))
    if not linked.where("blocks > 1").isEmpty():
        wide = connected(linked.where("blocks > 1").select(F.col("node").alias("a"), F.col("low").alias("b")))
        ends = ends.unionByName(wide.select(F.col("a").alias("node"), F.col("b").alias("root")))
    degree = linked.groupBy("node").agg(F.sum("links").alias("links"))
    sets = (ones.join(degree, "node", "left").join(ends, "node", "left")
            .select("set_id", F.coalesce("root", "node").alias("root"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    rows = stored(sketches.select("doc_id", "text_key", "node", "set_id").join(sets, "set_id", "left")
                  .select("doc_id", "text_key", "node", F.coalesce("root", "node").alias("root"),
                          F.coalesce("links", F.lit(0)).alias("links")), "classes")
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    return (rows.join(first, "root")
            .select("doc_id", "text_key", F.col("first.doc_id").alias("class_id"), "links",
                    (F.col("node") == F.col("first.node")).alias("stays")))


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest id of each class stays."""
    return only(docs, near_duplicates(docs, threshold).where("stays"), once=True)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near duplicates and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

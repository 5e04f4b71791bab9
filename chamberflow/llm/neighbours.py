"""Approximate nearest neighbours with an inverted multi-index.

Both halves of every vector are quantised separately, so two small codebooks span a fine grid of cells. A
query visits cells in the order of their summed centroid products, found with a heap, until the visited
cells hold a certain share of all vectors; those are ranked by exact inner products. The share is measured: the
true neighbours of some queries are found by exact search, and the smallest share that reaches enough of them
is taken. Vectors are dealt into blocks of cells of bounded size, and each block meets each part of the queries
in one task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chamberflow.llm.storage import read_table, stored
from chamberflow.llm.tokens import mix

#: Centroids of each half; vectors that they are fitted on, about.
CENTROIDS, SAMPLE = 32, 20_000
#: Share of the true neighbours that searches should find, and queries that it is measured on.
RECALL, TRIALS = 0.95, 300
NEAREST = 20
#: Vectors of a block, and queries that meet it at once. A block's vectors are copied once for each such part of the
#: queries, so there are far more queries to a part than vectors to a block.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 32_768


def usable(column: str = "embedding") -> Column:
    """True for a vector with finite components that are not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centres = x[np.random.default_rng(3).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = nearest_centroid(x, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centroid(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class MultiIndex:
    """Codebooks of both halves, rows of each cell, and the block or blocks that hold each first centroid."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None
    block: np.ndarray | None = None
    parts: np.ndarray | None = None

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.first.shape[1]], x[:, self.first.shape[1]:]

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.halves(x)
        return nearest_centroid(a, self.first) * len(self.second) + nearest_centroid(b, self.second)

    def place(self, counts: np.ndarray, most: int = BLOCK_ROWS) -> MultiIndex:
        """Blocks of whole rows of the grid; a row of over ``most`` vectors gets several blocks."""
        self.counts = counts.reshape(len(self.first), len(self.second))
        self.block, self.parts = np.zeros(len(self.first), int), np.ones(len(self.first), int)
        free, held = 0, 0
        for i, n in enumerate(self.counts.sum(axis=1)):
            if held and held + n > most:
                free, held = free + 1, 0
            self.block[i], self.parts[i] = free, max(1, -(-n // most))
            held += n
            if n > most:
                free, held = free + self.parts[i], 0
        return self

    def visit(self, query: np.ndarray, least: float) -> np.ndarray:
        """The cells with the largest summed products that together hold at least ``least`` vectors."""
        a, b = (half[0] @ centres.T for half, centres in zip(self.halves(query[None]), (self.first, self.second)))
        i, j = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        x, y, counts = a[i].tolist(), b[j].tolist(), self.counts[np.ix_(i, j)].tolist()
        heap, reached, held, seen = [(-x[0] - y[0], 0, 0)], [0] * len(x), 0, []
        while heap and held < least:
            _, p, q = heapq.heappop(heap)
            held += counts[p][q]
            seen.append((p, q))
            reached[p] = q + 1
            if q + 1 < len(y) and (p == 0 or reached[p - 1] > q + 1):
                heapq.heappush(heap, (-x[p] - y[q + 1], p, q + 1))
            if p + 1 < len(x) and reached[p + 1] == q:
                heapq.heappush(heap, (-x[p + 1] - y[q], p + 1, q))
        p, q = np.array(seen).T
        return i[p] * len(self.second) + j[q]


def _matrix(column, kind=np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def nearest_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, product) of each query's ``k`` largest products among the allowed rows."""
    found = []
    for begin in range(0, len(queries), 256):
        part = slice(begin, begin + 256)
        products = queries[part] @ rows.T
        products[~allowed[part] | (query_ids[part, None] == ids[None])] = -np.inf
        few = products.shape[1] <= k
        least = np.full(len(products), -np.inf) if few else np.partition(products, -k, axis=1)[:, -k]
        floor = np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(least)), -np.inf)
        q, r = np.nonzero((products >= floor[:, None]) & (products > -np.inf))
        exact = np.concatenate([np.zeros(0)] + [(queries[begin + q[s:s + 50_000]] * rows[r[s:s + 50_000]]).sum(axis=1)
                                                for s in range(0, len(q), 50_000)])
        order = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((begin + q[rank < k], ids[r[rank < k]], exact[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def share_to_visit(index: MultiIndex, placed: DataFrame, trials: DataFrame, nearest: int, recall: float = RECALL) -> float:
    """The smallest share of the vectors in ``placed`` (vec_id, embedding, cell) that the cells of a query must hold so that
    ``recall`` of the true neighbours of ``trials`` (few rows) are among them."""
    asked = trials.toPandas()
    if asked.empty:
        return 1.0
    queries, ids = np.stack(asked["embedding"]), asked["vec_id"].to_numpy()

    def best(batches):
        """The nearest of a whole partition, a batch at a time."""
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, row_ids, cells = _matrix(batch.column("embedding")), *(batch.column(c).to_numpy() for c in ("vec_id", "cell"))
            q, found, score = nearest_of(queries, ids, rows, row_ids, np.ones((len(queries), len(rows)), bool), nearest)
            order = np.argsort(row_ids)
            new = np.rec.fromarrays([q, score, cells[order[np.searchsorted(row_ids[order], found)]]], names="q,score,cell")
            kept = new if kept is None else np.concatenate([kept, new])
            kept = kept[np.lexsort((-kept["score"], kept["q"]))]
            kept = kept[np.arange(len(kept)) - np.searchsorted(kept["q"], kept["q"]) < nearest]
        if kept is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(kept[c])) for c in ("q", "score", "cell")],
                                             names=["q", "score", "cell"])

    found = placed.mapInArrow(best, "q long, score double, cell int")
    order = Window.partitionBy("q").orderBy(F.desc("score"))
    cells = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
             .groupBy("q").agg(F.collect_list("cell").alias("cells")).collect())  # a row for each trial
    total, counts, needed = index.counts.sum(), index.counts.reshape(-1), []
    for r in cells:
        way = index.visit(queries[r.q], total)
        held = np.zeros(len(counts))
        held[way] = np.cumsum(counts[way])
        needed += (held[r.cells] / total).tolist()
    return float(np.quantile(needed, recall, method="higher")) if needed else 1.0


def search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, recall: float = RECALL,
           centroids: int = CENTROIDS) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` (vec_id, embedding) by inner product for every row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id. A row never finds its own
    id. Vectors that are null, zero, not finite or of another length than most, and rows without an id, take no
    part. Rows that share an id count as one. Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession

    def clean(df):
        one = df.select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.col("embedding").cast("array<double>").alias("embedding"))
        return one.where(F.col("vec_id").isNotNull() & usable()).groupBy("vec_id").agg(
            F.min("embedding").alias("embedding"))

    rows = stored(clean(vectors), "vectors")
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = sizes[0].n
    rows = rows.where(F.size("embedding") == width)
    total = rows.count()
    share = int(1_000_000 * min(1.0, SAMPLE / total))
    some = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(share, 1)).orderBy("vec_id").toPandas()
    if some.empty:
        some = rows.limit(centroids).toPandas()
    x = np.stack(some["embedding"])
    half = max(1, width // 2)
    index = MultiIndex(fit_centroids(x[:, :half], centroids), fit_centroids(x[:, half:], centroids))

    def assign(batches):
        for batch in batches:
            cells = index.cells(_matrix(batch.column("embedding"))) if batch.num_rows else []
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    placed = stored(rows.mapInArrow(assign, "vec_id long, embedding array<double>, cell int"), "cells")
    counts = np.zeros(len(index.first) * len(index.second), dtype=np.int64)
    for r in placed.groupBy("cell").count().collect():  # a row for each cell of the grid
        counts[r.cell] = r["count"]
    index.place(counts)

    asked = stored(clean(queries).where(F.size("embedding") == width), "queries")
    n_asked = asked.count()
    # Chosen by a hash, a few more than needed, so that the number of trials is bounded whatever the queries are.
    some_asked = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * min(1.0, 1.2 * TRIALS / max(n_asked, 1)))
    visited = share_to_visit(index, placed, some_asked.limit(TRIALS), nearest, recall)
    parts = max(1, -(-n_asked // BLOCK_QUERIES))
    place = spark.createDataFrame([(i, int(b), int(p)) for i, (b, p) in enumerate(zip(index.block, index.parts))],
                                  "grid_row int, block int, parts int")
    held = (placed.withColumn("grid_row", F.floor(F.col("cell") / len(index.second)).cast("int"))
            .join(F.broadcast(place), "grid_row")
            .select((F.col("block") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int").alias("block"),
                    F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "vec_id", "embedding", "cell"))

    def visit(batches):
        for batch in batches:
            ids, found = batch.column("vec_id").to_numpy(), []
            part_of = (mix(ids.astype(np.uint64)) % np.uint64(parts)).tolist()
            for n, q in enumerate(_matrix(batch.column("embedding")) if len(ids) else []):
                cells = index.visit(q, max(visited * total, nearest + 1))
                mask = np.zeros(len(counts), dtype=np.uint8)
                mask[cells] = 1
                grid = np.unique(cells // len(index.second))
                for block in {int(b) + p for b, c in zip(index.block[grid], index.parts[grid]) for p in range(c)}:
                    found.append((block, part_of[n], n, np.packbits(mask).tobytes()))
            block, part, n, cells = list(zip(*found)) or [()] * 4
            chosen = batch.take(pa.array(n, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(part, pa.int32()),
                                              *chosen.columns, pa.array(cells, pa.binary())],
                                             names=["block", "part", "vec_id", "embedding", "cells"])

    sent = asked.mapInArrow(visit, "block int, part int, vec_id long, embedding array<double>, cells binary")

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        q = r = s = np.zeros(0)
        if left.num_rows and right.num_rows:
            cells = np.frombuffer(b"".join(left["cells"].to_pylist()), dtype=np.uint8).reshape(left.num_rows, -1)
            asked_ids = left["vec_id"].to_numpy()
            allowed = np.unpackbits(cells, axis=1)[:, right["cell"].to_numpy()].astype(bool)
            q, r, s = nearest_of(_matrix(left["embedding"]), asked_ids, _matrix(right["embedding"]),
                                 right["vec_id"].to_numpy(), allowed, nearest)
            q = asked_ids[q]
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(r, pa.int64()), "score": pa.array(s)})

    best = sent.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(
        rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))

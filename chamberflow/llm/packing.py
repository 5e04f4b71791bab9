"""Harmonic packing of tokenised documents into sequences of one capacity.

A document is of class k when k documents of its length fit into a sequence, but not k + 1. A sequence of
class k takes exactly k such documents, whole, and every worker fills its sequences by itself. The gap that they
leave is closed with other text: documents shorter than the smallest class, what is left of documents longer than
a sequence, and, while too many gaps are open, whatever comes next. Only these are cut, so there are about as many
cuts as sequences.

What a worker can't fill (fewer than k documents for each class and a few open gaps, so a bounded number of
tokens for each worker) is joined end to end across workers. Only the very last sequence is padded.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.llm.storage import read_table, stored
from chamberflow.llm.tokens import END_ID, encoder, tokenizer_spec

CAPACITY = 4096
#: Number of classes; shorter documents close gaps.
CLASSES = 16
#: Sequences with a gap that a worker keeps open, at most.
OPEN = 16
#: Sequences joined across workers are numbered from here.
JOINED = 1 << 62

_PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("worker", T.LongType()),
])
_ARROW = pa.schema([(f.name, pa.binary() if f.name == "ids" else pa.int64()) for f in _PIECES])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


class Bins:
    """The sequences that one worker is filling. A piece is (doc_id, start, ids, tokens of its document), with four
    bytes for each id."""

    def __init__(self, capacity: int = CAPACITY, classes: int = CLASSES, most_open: int = OPEN):
        self.capacity, self.classes, self.most_open = capacity, classes, most_open
        self._classes: dict[int, list[tuple]] = defaultdict(list)
        self._gaps: deque[tuple[list[tuple], int]] = deque()  # pieces of a sequence, and the tokens it lacks
        self._loose: deque[tuple] = deque()
        self._loose_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        """Take in a document and give out the sequences that are full now."""
        total, at, view = len(ids) // 4, 0, memoryview(ids)
        while total - at > self.capacity:
            yield [(doc_id, at, view[4 * at:4 * (at + self.capacity)], total)]
            at += self.capacity
        rest = (doc_id, at, memoryview(ids[4 * at:]), total)
        k = self.capacity // (total - at)
        if at or k > self.classes or len(self._gaps) >= self.most_open:
            self._loose.append(rest)
            self._loose_tokens += total - at
        else:
            self._classes[k].append(rest)
            if len(self._classes[k]) == k:
                pieces = self._classes.pop(k)
                self._gaps.append((pieces, self.capacity - sum(len(p[2]) // 4 for p in pieces)))
        yield from self._close_gaps()

    def _close_gaps(self) -> Iterator[list[tuple]]:
        while self._gaps or self._loose_tokens >= self.capacity:
            pieces, room = self._gaps.popleft() if self._gaps else ([], self.capacity)
            while room and self._loose:
                doc_id, start, ids, total = self._loose.popleft()
                size = min(room, len(ids) // 4)
                pieces.append((doc_id, start, ids[:4 * size], total))
                if 4 * size < len(ids):
                    self._loose.appendleft((doc_id, start + size, ids[4 * size:], total))
                room -= size
                self._loose_tokens -= size
            if room:
                self._gaps.appendleft((pieces, room))
                return
            yield pieces

    def left(self) -> list[tuple]:
        """All pieces that are in no full sequence."""
        return [p for pieces in [*self._classes.values(), *(g for g, _ in self._gaps), self._loose] for p in pieces]


def _fill(batches, spec, capacity, classes, end_id, with_ids):
    """Sequences of one worker, then, without a sequence, what it could not fill."""
    encode, worker = encoder(spec.value).encode, TaskContext.get().partitionId()
    end, number, bins, out = end_id.to_bytes(4, "little"), worker << 32, Bins(capacity, classes), []

    def place(pieces, sequence):
        offset = 0
        for doc_id, start, ids, total in pieces:
            carried = bytes(ids) if with_ids or sequence is None else None
            out.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, carried, worker))
            offset += len(ids) // 4

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for full in bins.add(doc_id, encode(text) + end):
                place(full, number)
                number += 1
            if len(out) >= 5000:
                yield _batch(out)
                out.clear()
    place(bins.left(), None)
    yield _batch(out)


def _join_up(batches, capacity, with_ids):
    """Cut pieces that lie on one long line (``offset``) where a sequence ends."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            at = 0
            while at < r["length"]:
                line = r["offset"] + at
                size = min(r["length"] - at, capacity - line % capacity)
                part = r["ids"][4 * at:4 * (at + size)]
                out.append((r["doc_id"], r["start"] + at, size, zlib.crc32(part), r["doc_tokens"],
                            JOINED + line // capacity, line % capacity, part if with_ids else None, r["worker"]))
                at += size
        yield _batch(out)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   classes: int = CLASSES, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and with
    ``with_ids`` the ids as little-endian unsigned 32-bit numbers.

    A null or empty text is one end id. Repeated rows, and rows that share an id or have none,
    are packed each for itself. An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_spec(tokenizer))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(
        lambda batches: _fill(batches, spec, capacity, classes, end_id, with_ids), _PIECES), "pieces")
    rest = pieces.where("sequence_id is null")
    before, lines = 0, []
    for r in rest.groupBy("worker").agg(F.sum("length").alias("n")).orderBy("worker").collect():  # a row for each worker
        lines.append((r.worker, before))
        before += r.n
    bases = spark.createDataFrame(lines, "worker long, base long")
    joined = (rest.join(F.broadcast(bases), "worker").withColumn("offset", F.col("offset") + F.col("base"))
              .select(*_PIECES.names).mapInArrow(lambda batches: _join_up(batches, capacity, with_ids), _PIECES))
    packed = pieces.where("sequence_id is not null").unionByName(joined).drop("worker")
    return packed if with_ids else packed.drop("ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of 4,096 tokens; a row per piece, without its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)

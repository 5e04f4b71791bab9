"""Token files: the ids of all documents, entropy-coded in blocks that decode independently.

Ids are coded with a range asymmetric numeral system (rANS). One static table of frequencies,
counted over the whole corpus, serves every block. A block's ids are dealt over many interleaved
states, so that numpy codes a whole row of ids at a time.

A folder holds

- ``frequencies``: the magic ``RANSTAB1``, two unsigned 32-bit numbers (bits, entries), then for each
  entry an id and its frequency as unsigned 32-bit numbers; frequencies add up to 2 ** bits;
- ``tokens-<first id's position>.rans``: a run of documents in ascending doc_id order. Each block is
  a header (``BLOCK``), each document's doc_id, whether it has one, and number of ids, then the states and
  the coded words; the header has the crc32 of the ids. All numbers are little-endian;
- ``checkpoints``: a Parquet table with file, offset, size and first position of every block, from which
  readers start anywhere.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.llm.storage import FileWriter, new_folder, read_chunks, read_ranges, read_table, stored
from chamberflow.llm.tokens import END_ID, encoder, tokenizer_spec

#: Ids after which a block ends, and states of a full block.
BLOCK_IDS, LANES = 1 << 19, 1024
#: mark, documents, ids, states, words, crc32 of the ids, position of the first id
BLOCK = struct.Struct("<4sIQIQIQ")
_DOC = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("n", "<u8")])
_LOW = np.uint64(1 << 31)
_HALF = np.uint64(32)


class FrequencyTable:
    """Frequencies of ids that add up to a power of two; every id that occurs has at least one."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray, bits: int):
        self.ids, self.frequencies, self.bits = ids.astype(np.uint32), frequencies.astype(np.uint64), bits
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.rank = np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=np.uint32)
        self.rank[self.ids] = np.arange(len(ids), dtype=np.uint32)

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        bits = max(16, int(len(ids)).bit_length() + 2)
        free = (1 << bits) - len(ids)
        shares = 1 + (counts.astype(float) / max(counts.sum(), 1) * free * (1 - 1e-12)).astype(np.int64)
        if len(ids):
            shares[np.argmax(counts)] += (1 << bits) - shares.sum()
        return cls(ids, shares, bits)

    def to_bytes(self) -> bytes:
        pairs = np.stack([self.ids, self.frequencies.astype(np.uint32)], axis=1).astype("<u4")
        return b"RANSTAB1" + struct.pack("<II", self.bits, len(self.ids)) + pairs.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> FrequencyTable:
        if raw[:8] != b"RANSTAB1":
            raise ValueError("not a frequency table")
        bits, n = struct.unpack_from("<II", raw, 8)
        pairs = np.frombuffer(raw, dtype="<u4", offset=16, count=2 * n).reshape(n, 2)
        return cls(pairs[:, 0], pairs[:, 1], bits)


def code(ids: np.ndarray, table: FrequencyTable, lanes: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """The final states and the words that they let go of, in the order a reader takes them."""
    rank, bits = table.rank[ids], np.uint64(table.bits)
    lanes = max(1, min(lanes, len(ids)))
    states, words = np.full(lanes, _LOW), []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes) if len(ids) else ():
        row = rank[at:at + lanes]
        f, x = table.frequencies[row], states[:len(row)]
        over = x >= f << (np.uint64(63) - bits)
        words.append(x[over].astype("<u4"))
        x = np.where(over, x >> _HALF, x)
        q = x // f
        states[:len(row)] = (q << bits) + (x - q * f) + table.starts[row]
    return states, np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")


def decode(states: np.ndarray, words: np.ndarray, n: int, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """``slots``: the entry of each of the table's 2 ** bits values."""
    states, ranks, taken = states.astype(np.uint64), np.empty(n, dtype=np.uint32), 0
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for at in range(0, n, len(states)):
        x = states[:n - at]
        slot = x & mask
        row = slots[slot]
        ranks[at:at + len(row)] = row
        x = table.frequencies[row] * (x >> bits) + slot - table.starts[row]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _HALF | words[taken:taken + len(low)]
        taken += len(low)
        states[:len(x)] = x
    return table.ids[ranks]


def _block(docs: list[tuple], table: FrequencyTable) -> bytes:
    """docs: (doc_id, position of the first id, ids) one after the other."""
    ids = np.concatenate([d[2] for d in docs]).astype("<u4")
    states, words = code(ids, table)
    index = np.array([(d[0] or 0, d[0] is not None, len(d[2])) for d in docs], dtype=_DOC)
    head = BLOCK.pack(b"BLCK", len(docs), len(ids), len(states), len(words), zlib.crc32(ids), docs[0][1])
    return head + index.tobytes() + states.astype("<u8").tobytes() + words.tobytes()


def _write(batches, folder, table, bases, width):
    """One file for each unbroken run of documents; a row for each block."""
    file, docs, size, then = None, [], 0, None

    def flush():
        nonlocal docs, size
        if docs:
            at = file.position
            file.write(_block(docs, table.value))
            found.append((file.uri, at, file.position - at, docs[0][1]))
        docs, size = [], 0

    def batch_of(rows):
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)],
                                          names=["file", "offset", "size", "first"])

    found: list[tuple] = []
    for batch in batches:
        for part, before, doc_id, raw in zip(*(c.to_pylist() for c in batch.columns)):
            ids, position = np.frombuffer(raw, dtype=width), bases[part] + before
            if position != then:
                flush()
                if file:
                    file.close()
                file = FileWriter(f"{folder}/tokens-{position:020d}.rans")
            docs.append((doc_id, position, ids))
            size, then = size + len(ids), position + len(ids)
            if size >= BLOCK_IDS:
                flush()
    flush()
    if file:
        file.close()
    yield batch_of(found)


def _tokenise(batches, spec, end_id, width):
    """Ids of each document, and how many ids of the same part came before."""
    encode, before, part = encoder(spec.value).encode, 0, TaskContext.get().partitionId()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = np.append(np.frombuffer(encode(text), dtype="<u4"), np.uint32(end_id))
            rows.append((part, before, doc_id, ids.astype(width).tobytes(), len(ids)))
            before += len(ids)
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         names=["part", "before", "doc_id", "ids", "n"])


def _count(batches, width):
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for raw in batch.column(0):
            found = np.bincount(np.frombuffer(raw.as_buffer(), dtype=width))
            if len(found) > len(total):
                found[:len(total)] += total
                total = found
            else:
                total[:len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], names=["id", "n"])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (doc_id, text), each document followed by ``end_id``, to a new
    ``folder`` in ascending doc_id order.

    Null and empty texts are one end id. Documents without an id come first. Repeated ids follow each other
    in the order of their texts' hashes. An empty table gives an empty folder of no blocks.
    """
    spark, spec = docs.sparkSession, tokenizer_spec(tokenizer)
    from tokenizers import Tokenizer

    width = "<u2" if max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    spec = spark.sparkContext.broadcast(spec)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ids = stored(texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda b: _tokenise(b, spec, end_id, width),
        "part int, before long, doc_id long, ids binary, n long"), "ids")

    counts = (ids.select("ids").mapInArrow(lambda b: _count(b, width), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas())  # a row for each id of the vocabulary
    table = FrequencyTable.of_counts(counts.id.to_numpy(dtype=np.int64), counts.n.to_numpy(dtype=np.int64))
    file = FileWriter(f"{folder}/frequencies")
    file.write(table.to_bytes())
    file.close()

    bases, total = {}, 0
    for r in ids.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():  # a row for each partition
        bases[r.part] = total
        total += r.n
    table = spark.sparkContext.broadcast(table)
    (ids.select("part", "before", "doc_id", "ids")
     .mapInArrow(lambda b: _write(b, folder, table, bases, width), "file string, offset long, size long, first long")
     .write.parquet(f"{folder}/checkpoints"))


def _read_block(raw: bytes, table: FrequencyTable, slots: np.ndarray) -> Iterator[tuple]:
    mark, docs, n, lanes, words, crc, position = BLOCK.unpack_from(raw)
    at = BLOCK.size
    index = np.frombuffer(raw, _DOC, docs, at)
    at += index.nbytes
    states = np.frombuffer(raw, "<u8", lanes, at)
    ids = decode(states, np.frombuffer(raw, "<u4", words, at + states.nbytes), n, table, slots).astype("<u4")
    if mark != b"BLCK" or zlib.crc32(ids) != crc:
        raise ValueError(f"the block of ids from {position} on is damaged")
    begin = 0
    for doc_id, has_id, length in index.tolist():
        yield doc_id if has_id else None, position + begin, ids[begin:begin + length]
        begin += length


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and, with
    ``with_ids``, the little-endian unsigned 32-bit ``ids`` of every document of a folder.

    Blocks are decoded in parallel and checked against their checksums.
    """
    def read(batches):
        table = FrequencyTable.from_bytes(b"".join(read_chunks(f"{folder}/frequencies")))
        slots = np.repeat(np.arange(len(table.ids), dtype=np.uint32), table.frequencies.astype(np.int64))
        for batch in batches:
            for r in batch.to_pylist():
                for raw in read_ranges(r["file"], [(r["offset"], r["size"])]):
                    rows = [(d, s, len(i), zlib.crc32(i), i.tobytes() if with_ids else None)
                            for d, s, i in _read_block(raw, table, slots)]
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    blocks = spark.read.parquet(f"{folder}/checkpoints")
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = blocks.repartition(spread).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return found if with_ids else found.drop("ids")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files, and return what the files hold."""
    folder = new_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), folder)
    return read_tokens(spark, folder, with_ids=False)

"""Web archives: writing pages as WARC records, and making archives seekable.

Some tools compress a whole archive as one gzip stream, which can only be read from its start.
``normalise_archives`` inflates each such stream once, writes every record as a gzip member of its own
and, beside each archive, an index of the members' offsets.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.llm.storage import FileWriter, new_folder, read_chunks, read_ranges, read_table, stored

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 1000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP, _LEVEL = 31, 1
_INDEX = "archive string, offset long, size long"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool) -> bytes:
    """One WARC 1.1 record. A revisit has no payload, but states its digest and length."""
    body = _HTTP % len(payload) + (b"" if revisit else payload)
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http;msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Length", str(len(body)))]
    if url is not None:
        fields.insert(3, ("WARC-Target-URI", " ".join(url.split())))
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(refers_to))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's fields, its HTTP fields (both with lower-case names), and its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, one after the other."""
    held, need = bytearray(), None
    for chunk in chunks:
        held += chunk
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(_fields(bytes(held[:end]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held.strip():
        raise ValueError("the archive ends inside a record")


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Inflate gzip data, whether it is one stream or many members."""
    stream = zlib.decompressobj(_GZIP)
    for chunk in chunks:
        while chunk:
            yield stream.decompress(chunk)
            chunk = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(_GZIP)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, _GZIP)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each; returns their ``archive`` names.

    Of equal payloads of at least 1,000 bytes, the page with the largest id is a response and the others are
    revisits that refer to it; rows that share that id are all responses. Smaller payloads are always stored.
    A null page is an empty payload; pages without an id are responses unless a page with an id has their payload.
    """
    full = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    full = full.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = (full.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))

    def write(batches):
        file, packer = None, zlib.compressobj(_LEVEL, zlib.DEFLATED, _GZIP)
        for batch in batches:
            for r in batch.to_pylist():
                if file is None:
                    file = FileWriter(f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz")
                revisit = r["response"] is not None and r["response"] != r["page_id"]
                file.write(packer.compress(make_record(r["page_id"], r["url"], r["html"].encode("utf-8", "surrogatepass"),
                                                       r["digest"], r["response"], revisit)))
        if file:
            file.write(packer.flush())
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([file.uri])], names=["archive"])

    return stored(full.join(shared, "digest", "left").mapInArrow(write, "archive string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with a gzip member for each record, and write its index beside it.

    An index is a text file with the offset, size, type and id of each member, a line each. The result
    has ``archive``, ``offset`` and ``size`` of every record. Memory holds one record at a time.
    """
    def rewrite(batches):
        for batch in batches:
            for source in batch.column(0).to_pylist():
                name = f"{folder}/{source.rpartition('/')[2]}"
                archive, index, found = FileWriter(name), FileWriter(f"{name}.index"), []
                for record in split_records(inflate(read_chunks(source))):
                    at, fields = archive.position, _fields(record.partition(b"\r\n\r\n")[0])
                    archive.write(_gzip(record))
                    found.append((name, at, archive.position - at))
                    index.write(f"{at} {archive.position - at} {fields['warc-type']} {fields['warc-record-id']}\n".encode())
                archive.close()
                index.close()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 3, (pa.string(), pa.int64(), pa.int64()))],
                    names=["archive", "offset", "size"])

    n = max(1, archives.count())
    return stored(archives.repartition(n).mapInArrow(rewrite, _INDEX), "index")


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Each record that ``index`` points at: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, and with ``with_payload`` the ``payload`` (null for revisits). Payloads are checked against
    their digests."""
    def read(batches):
        for batch in batches:
            places: dict[str, list] = {}
            for r in batch.to_pylist():
                places.setdefault(r["archive"], []).append((r["offset"], r["size"]))
            for archive, ranges in places.items():
                rows = []
                for member in read_ranges(archive, sorted(ranges)):
                    fields, http, payload = parse_record(zlib.decompress(member, _GZIP))
                    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['warc-record-id']} in {archive} is damaged")
                    rows.append((page_of(fields["warc-record-id"]), int(http["content-length"]), digest, kind,
                                 page_of(fields.get("warc-refers-to")),
                                 payload if with_payload and kind == "response" else None))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    spread = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = index.repartition(spread).mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, "
                                                       "record_type string, refers_to long, payload binary")
    return found if with_payload else found.drop("payload")


def page_archive_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, make the archives seekable, and return what they hold."""
    archives = write_archives(read_table(spark, data_dir, "pages"), new_folder(spark, "warc-whole"))
    return read_archives(normalise_archives(archives, new_folder(spark, "warc")), with_payload=False)

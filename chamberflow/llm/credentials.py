"""Finding credentials in texts, also where they are encoded.

A text is the first layer of a worklist. Every layer is scanned, and whatever it holds in encoded form is
decoded into a layer of its own: percent signs and Unicode escapes over the whole layer, each base64 run,
and compressed data inside one. This goes on until no layer gives a new one; a layer seen before at the
same place is not opened again. Each layer knows where in the text its characters come from, so what is
found in it is reported as a span of the text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.llm.storage import read_table, send_code

#: Kinds of credentials in the order in which spans with one start are listed: pattern, group whose length
#: counts, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: Most bytes that the layers of one text may unpack to. Compressed data beyond it stays closed and is counted.
MOST_UNPACKED = 1 << 28

_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_LONG_HEX = re.compile(r"[0-9a-f]{32,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\u\{[0-9A-Fa-f]{1,6}\}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};")
#: The shortest credential has 14 characters, 19 in base64. Long data may be cut into lines of 64 or 76.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?:(?:[A-Za-z0-9+/]{64}\r?\n)+|(?:[A-Za-z0-9+/]{76}\r?\n)+)[A-Za-z0-9+/]*|"
                     r"[A-Za-z0-9+/_-]{19,})={0,2}")
_UNPACKERS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor),
              (b"\xfd7zXZ\x00", lzma.LZMADecompressor))


def _only(characters: bytes) -> bytes:
    """A translation of bytes that turns ``characters`` into x and all others into spaces."""
    return bytes(120 if c in characters else 32 for c in range(256))


_HEX_BYTES = _only(b"0123456789abcdef")
_BASE64_BYTES = _only(b"+/_-0123456789" + bytes(range(65, 91)) + bytes(range(97, 123)))


def _utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


@dataclass
class Layer:
    """A text and, for each of its characters, where in the original it starts and ends. Without ``starts`` the
    text is the original itself, or lies as a whole in ``span``."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    span: tuple[int, int] | None = None

    def place(self, start: int, end: int) -> tuple[int, int]:
        if self.span:
            return self.span
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))


def found_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the credentials that stand in ``text`` as they are."""
    spans, raw = [], _utf8(text)
    lower = raw.lower()
    # Most texts hold nothing of a kind, which these tests tell much faster than a pattern.
    likely = {"assign": any(n in lower for n in _NAMES), "access": b"AKIA" in raw, "hex": b"x" * 32 in raw.translate(_HEX_BYTES)}
    for kind, (pattern, group, least) in KINDS.items():
        if not likely[kind]:
            continue
        if kind == "hex":
            pattern = _LONG_HEX  # the same runs, without stopping at the short ones
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return spans


def _rewritten(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match decoded. ``decode`` gives (characters, their lengths in the match), or None."""
    pieces, starts, ends, at = [], [], [], 0

    def keep(begin, end):
        pieces.append(layer.text[begin:end])
        places = np.arange(begin, end)
        starts.append(places)
        ends.append(places + 1)

    for match in pattern.finditer(layer.text):
        decoded = decode(match[0])
        if decoded is None:
            continue
        keep(at, match.start())
        text, lengths = decoded
        edges = match.start() + np.cumsum([0, *lengths])
        pieces.append(text)
        starts.append(edges[:-1])
        ends.append(edges[1:])
        at = match.end()
    if not pieces:
        return None
    keep(at, len(layer.text))
    text, starts, ends = "".join(pieces), np.concatenate(starts).astype(np.int64), np.concatenate(ends).astype(np.int64)
    if layer.span:
        return Layer(text, span=layer.span)
    if layer.starts is not None:
        starts, ends = layer.starts[starts], layer.ends[ends - 1]
    return Layer(text, starts, ends)


def _percent(run: str):
    try:
        text = bytes.fromhex(run.replace("%", "")).decode()
    except UnicodeDecodeError:  # no UTF-8, so each byte is a character
        return bytes.fromhex(run.replace("%", "")).decode("latin-1"), [3] * (len(run) // 3)
    return text, [3 * len(c.encode()) for c in text]


def _escape(run: str):
    if run.startswith("\\u") and "{" not in run:
        units = bytes.fromhex(run.replace("\\u", ""))
        text = units.decode("utf-16-be", "surrogatepass")
        return text, [12 if ord(c) > 0xFFFF else 6 for c in text]
    digits = run.strip("\\&#;{}uUxX")
    code = int(digits, 10 if run.startswith("&#") and run[2] not in "xX" else 16)
    return (chr(code), [len(run)]) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _unpacked(data: bytes, room: int) -> bytes | None:
    """``data`` without its layers of compression; None if that takes more than ``room`` bytes."""
    seen = set()
    while True:
        opener = next((o for magic, o in _UNPACKERS if data.startswith(magic)), None)
        if opener is None or (digest := hashlib.sha256(data).digest()) in seen:
            return data
        seen.add(digest)
        try:
            inside = opener().decompress(data, room + 1)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            return data
        if len(inside) > room:
            return None
        if not inside:
            return data
        data = inside


def scan(text: str | None, most: int = MOST_UNPACKED) -> tuple[list, list, int]:
    """Credentials of a text: (kind, start, end) as they stand, the same with those in encoded layers, and the number
    of compressed layers that were too large to open. Both lists are sorted by start, then kind."""
    first = Layer(text or "")
    plain = found_in(first.text)
    spans, closed, work, seen = set(plain), 0, [first], set()
    while work:
        layer = work.pop()
        for pattern, mark, decode in ((_PERCENT, "%", _percent), (_ESCAPE, "", _escape)):
            if mark in layer.text and (mark or "\\" in layer.text or "&#" in layer.text):
                work += _new(_rewritten(layer, pattern, decode), spans, seen)
        encoded = b"x" * 19 in _utf8(layer.text).translate(_BASE64_BYTES)
        for run in _BASE64.finditer(layer.text) if encoded else ():
            letters = re.sub(r"[\r\n=]", "", run[0]).replace("-", "+").replace("_", "/")
            for skip in range(4):  # characters before the data may belong to the run, as in a path
                part = letters[skip:]
                part = part[:-1] if len(part) % 4 == 1 else part
                data = _unpacked(base64.b64decode(part + "=" * (-len(part) % 4)), most)
                if data is None:
                    closed += 1
                    continue
                most -= len(data) if len(data) > len(part) else 0
                work += _new(_inner(layer, run, skip, data, len(data) != len(part) * 3 // 4), spans, seen)
    order = list(KINDS)
    return *(sorted(s, key=lambda x: (x[1], order.index(x[0]), x[2])) for s in (plain, spans)), closed


def _inner(layer: Layer, run: re.Match, skip: int, data: bytes, packed: bool) -> Layer:
    """The bytes of a base64 run as a layer. Patterns are ASCII, so a byte may stand for a character."""
    whole = layer.place(*run.span())
    if packed or layer.span or "\n" in run[0]:
        return Layer(data.decode("latin-1"), span=whole)
    begin = run.start() + skip + np.arange(len(data)) * 4 // 3
    end = np.minimum(run.start() + skip + -(-(np.arange(len(data)) + 1) * 4 // 3), run.end())
    if layer.starts is not None:
        begin, end = layer.starts[begin], layer.ends[end - 1]
    return Layer(data.decode("latin-1"), begin, end)


def _new(layer: Layer | None, spans: set, seen: set) -> list[Layer]:
    """The layer, scanned, if it has not been seen at its place."""
    if layer is None or not layer.text:
        return []
    mark = hashlib.sha256(_utf8(layer.text)).digest(), layer.place(0, len(layer.text))
    if mark in seen:
        return []
    seen.add(mark)
    for kind, start, end in found_in(layer.text):
        place = layer.place(start, end)
        if not any(k == kind and s <= place[0] and place[1] <= e for k, s, e in spans):
            spans.add((kind, *place))
    return [layer]


def _listed(spans: list) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_credentials(docs: DataFrame) -> DataFrame:
    """The credentials in every text of ``docs`` (doc_id, text).

    A row for each row: ``n_assign``, ``n_access`` and ``n_hex`` count those that stand in the text as they are, and
    ``base_sha256`` is the SHA-256 of their list. ``spans`` lists all, encoded ones included, as ``kind:start:end`` in code
    points, end exclusive, joined by commas. ``closed`` counts compressed layers that would unpack to more than 256 MB.

    A null or empty text has none. Repeated rows, and rows without an id, are scanned each. An empty table gives an
    empty result. Other columns are ignored.
    """
    def rows(batches):
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                plain, spans, closed = scan(text)
                counts = [sum(s[0] == kind for s in plain) for kind in KINDS]
                out.append((*counts, hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(spans), closed))
            kinds = (*[pa.int64()] * 3, pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, type=k) for c, k in zip(list(zip(*out)) or [()] * 6, kinds)]],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "closed"])

    send_code(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                  "spans string, closed long")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the credentials in its whole text."""
    return find_credentials(read_table(spark, data_dir, "documents"))

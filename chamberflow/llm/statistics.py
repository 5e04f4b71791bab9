"""Counts and shares that describe how a text is written."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chamberflow.llm.rows import text_key
from chamberflow.llm.storage import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the features say, in order.
FEATURES = ("log of words", "characters a word", "symbols", "capitals", "digits", "exclamation marks", "bars",
            "other punctuation", "distinct words", "words in repeated windows", "repeated lines", "words as before")
_SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", dtype=np.uint8)


def repeated_words(words: list) -> int:
    """Words that lie in a window of three words found twice or more, the first one included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    flags = np.zeros(len(words), dtype=bool)
    at = np.flatnonzero(np.fromiter((found[w] > 1 for w in windows), dtype=bool, count=len(windows)))
    for shift in range(3):
        flags[at + shift] = True
    return int(flags.sum())


def describe(text: str | None) -> tuple[list[int], list[float]]:
    """The counts, then the features, of one text. Words are what ASCII white space parts."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    byte = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    chars = int(byte[:128].sum() + byte[192:].sum() - byte[_SPACES].sum())
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    symbols, dup_lines, repeats = int(byte[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)
    same = sum(map(bytes.__eq__, words, words[1:]))
    marks = byte[[33, 124]]
    other = byte[34:48].sum() + byte[58:65].sum()
    return ([n, chars, symbols, dup_lines, repeats],
            [float(np.log1p(n)), chars / n, symbols / chars, byte[65:91].sum() / chars, byte[48:58].sum() / chars,
             marks[0] / chars, marks[1] / chars, other / chars, len(set(words)) / n, repeats / n,
             dup_lines / len(lines), same / n])


def describe_all(texts: pa.Array) -> pa.Array:
    """The counts and ``features`` of each text."""
    found = [describe(t) for t in texts.to_pylist()]
    counts = list(zip(*(c for c, _ in found))) or [()] * len(COUNTS)
    return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in counts),
                                       pa.array([f for _, f in found], pa.list_(pa.float64()))], [*COUNTS, "features"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, the counts and the features of every row of ``docs`` (doc_id, text).

    A null text counts as an empty one: all its values are zero.
    """
    kinds = ", ".join(f"{c} long" for c in COUNTS)
    said = arrow_udf(describe_all, f"struct<{kinds}, features array<double>>")(F.col("text").cast("string"))
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                              said.alias("said")), "statistics").select("doc_id", "text_key", "said.*")


def matrix(features: pa.Array) -> np.ndarray:
    """A row for each document, a column for each feature."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(FEATURES))


def labelled(statistics: DataFrame, labels: DataFrame, column: str = "quality") -> DataFrame:
    """``features`` and ``label`` (0 or 1) of the rows that ``labels`` (doc_id, ``column``) marks.

    An id that is labelled twice counts twice; null labels and ids don't count.
    """
    marks = labels.select(F.col("doc_id").alias("__id"), F.col(column).cast("int").alias("label"))
    return (statistics.join(marks, F.col("doc_id") == F.col("__id")).where("label in (0, 1)")
            .select("doc_id", "features", "label"))

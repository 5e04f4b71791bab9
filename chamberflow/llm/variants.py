"""Grouping spelling variants: words that differ by one letter, found with Bloom filters.

1. Words are counted over all texts, added up on the workers first.
2. The vocabulary is put into Bloom filters, one for each word length. A filter is an array of
   64-bit blocks, and a word sets its bits in one block only.
3. Every word's edits are probed against the filters of their length: each letter left out, and
   each replaced by a later one. The other half of the edits leads back from the other word.
4. Only edits that hit go on to a join with the vocabulary, which removes the false ones.
5. A word's more frequent neighbour is its form. Forms are followed to the last one by doubling.

Filters are broadcast a group of lengths at a time, and a group never exceeds ``MOST_BLOCKS``. In a
vocabulary so large that one length fills that alone, more false edits reach the join; none is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.llm.storage import send_code, stored
from chamberflow.llm.tokens import mix

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST, RAREST = 5, 3
#: How many times as frequent a word's form is, at least.
DOMINANCE = 2
#: Words of a 64-bit block, bits that each sets, and blocks that are broadcast at once (64 MB).
BLOCK_WORDS, BITS, MOST_BLOCKS = 2, 6, 1 << 23
#: Words that a worker counts before it passes them on, words that it passes on at once, and edits that it probes at once.
COUNTED, PASSED, PROBED = 300_000, 10_000, 1 << 21

_LOWER = {c: c + 32 for c in range(65, 91)}
_ALPHABET = np.array([*range(97, 123), *range(0xC0, 0x100)])
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(_LOWER)


def _word_rows(counts: Counter) -> Iterator[pa.RecordBatch]:
    """A row for each word as written, so a word may come in several rows that differ in case before. A few thousand
    at a time, as the counts fill most of a worker's memory."""
    rows = iter(counts.items())
    while part := list(islice(rows, PASSED)):
        words, numbers = zip(*part)
        yield pa.RecordBatch.from_arrays([pa.array(map(lower_ascii, words), pa.string()), pa.array(numbers, pa.int64())],
                                         names=["word", "n"])


def count_words(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """(word, n) for the runs of letters in the ``text`` of ``docs``, A to Z in lower case, that have at least
    ``shortest`` letters and occur at least ``rarest`` times."""
    long_run = re.compile(f"[{LETTERS}]{{{max(1, shortest)},}}")

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(long_run.findall(text or ""))
                if len(counts) > COUNTED:
                    yield from _word_rows(counts)
                    counts.clear()
        yield from _word_rows(counts)

    send_code(docs.sparkSession)
    words = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _STEP, dtype=np.uint64), dtype=np.uint64)


def _codes(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def _blocks_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and the bits that it sets there."""
    hashes = mix(hashes)
    bits = np.zeros(hashes.shape, dtype=np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(36)) * np.uint64(blocks)) >> np.uint64(28), bits


def _by_length(words: list[str]) -> dict[int, list[int]]:
    places: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        places.setdefault(len(word), []).append(i)
    return places


def edits_that_hit(words: list[str], filters: dict[int, np.ndarray]):
    """(position, edit) for each edit of ``words`` that the filter of its length may hold."""
    for length, places in _by_length(words).items():
        powers = _powers(length)
        shorter, equal = filters.get(length - 1), filters.get(length)
        at_once = max(1, PROBED // (length * len(_ALPHABET)))
        for begin in range(0, len(places), at_once):
            part = places[begin:begin + at_once]
            codes = _codes([words[p] for p in part])
            terms = _VALUES[codes] * powers
            if shorter is not None:
                before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
                shifted = _VALUES[codes[:, 1:]] * powers[:-1]
                after = np.zeros_like(terms)
                after[:, :-1] = np.cumsum(shifted[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
                block, bits = _blocks_and_bits(before + after, len(shorter))
                hit = shorter[block] & bits == bits
                hit[:, :-1] &= codes[:, 1:] != codes[:, :-1]  # of equal neighbours, leave out the last only
                for w, i in zip(*(x.tolist() for x in np.nonzero(hit))):
                    word = words[part[w]]
                    yield part[w], word[:i] + word[i + 1:]
            if equal is not None:
                whole = terms.sum(axis=1, dtype=np.uint64)
                stride = max(1, PROBED // (len(part) * len(_ALPHABET)))
                for i in range(0, length, stride):  # more than one step only for words of thousands of letters
                    here = slice(i, i + stride)
                    change = (_VALUES[_ALPHABET] - _VALUES[codes[:, here], None]) * powers[here, None]
                    block, bits = _blocks_and_bits(whole[:, None, None] + change, len(equal))
                    hit = (equal[block] & bits == bits) & (_ALPHABET > codes[:, here, None])
                    for w, at, letter in zip(*(x.tolist() for x in np.nonzero(hit))):
                        word = words[part[w]]
                        yield part[w], word[:i + at] + chr(_ALPHABET[letter]) + word[i + at + 1:]


def _length_groups(sizes: dict[int, int]) -> list[dict[int, int]]:
    """Blocks of each length's filter, in groups of lengths that are broadcast together."""
    groups: list[dict[int, int]] = [{}]
    for length in sorted(sizes):
        blocks = min(MOST_BLOCKS, -(-sizes[length] // BLOCK_WORDS))
        if groups[-1] and sum(groups[-1].values()) + blocks > MOST_BLOCKS:
            groups.append({})
        groups[-1][length] = blocks
    return groups


def _filters(vocabulary: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    def place(batches):
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, places in _by_length(words).items():
                hashes = (_VALUES[_codes([words[p] for p in places])] * _powers(length)).sum(axis=1, dtype=np.uint64)
                block, bits = _blocks_and_bits(hashes, blocks[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), length, np.int32)), pa.array(
                    block.astype(np.int64)), pa.array(bits.view(np.int64))], names=["length", "block", "bits"])

    own = vocabulary.where(F.length("word").isin(list(blocks))).select("word")
    rows = (own.mapInArrow(place, "length int, block long, bits long").groupBy("length", "block")
            .agg(F.bit_or("bits").alias("bits")).toArrow())  # at most a row for each block
    length, block, bits = (rows.column(i).to_numpy() for i in range(3))
    filters = {}
    for n, size in blocks.items():
        filters[n] = np.zeros(size, dtype=np.uint64)
        filters[n][block[length == n]] = bits[length == n].view(np.uint64)
    return filters


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, other, n, other_n) for every two near words, in either order. Their edits are probed in one pass."""
    sizes = {r.length: r.n for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    context, found = vocabulary.sparkSession.sparkContext, []
    for blocks in _length_groups(sizes):
        filters = context.broadcast(_filters(vocabulary, blocks))

        def probe(batches, filters=filters):
            for batch in batches:
                words = batch.column(0).to_pylist()
                hits = list(edits_that_hit(words, filters.value))
                rows = batch.take(pa.array([p for p, _ in hits], pa.int64()))
                yield rows.append_column("other", pa.array([e for _, e in hits], pa.string()))

        lengths = {n + more for n in blocks for more in (0, 1)}
        found.append(vocabulary.where(F.length("word").isin(list(lengths)))
                     .mapInArrow(probe, "word string, n long, other string"))
    known = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = reduce(DataFrame.unionByName, found).join(known, "other")
    return pairs.select(F.inline(F.array(
        F.struct("word", "other", "n", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("other_n").alias("n"), F.col("n").alias("other_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each round doubles the length of the way that it has followed. A form is at
    least twice as frequent as its word, so ways have at most 62 steps and six rounds are enough."""
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        beyond = now.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        now = stored(now.join(beyond, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.drop("moved")
        now = now.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """Every word of ``docs`` (text) with the word that it is a variant of.

    Two words are near if one letter is inserted, left out or replaced. A word's ``form`` is its most frequent near
    word (ties: the smallest in code-point order) if that is at least twice as frequent, else null. ``root`` is
    reached by following forms; it is the word itself if it has none. Further columns: ``n``, ``n_near`` and ``form_n``.

    Null and empty texts have no words. Repeated rows count each. Without words the result is empty. Other columns
    are ignored.
    """
    vocabulary = stored(count_words(docs, shortest, rarest), "vocabulary")
    best = _near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    accepted = -F.col("best.less") >= DOMINANCE * F.col("n")
    words = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(accepted, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, -F.col("best.less")).alias("form_n")), "variants")
    roots = _roots(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Spelling variants against all pairs of words."""

import random
import re
from collections import Counter

import pytest

from chamberflow.llm import variants
from samples import no_documents, odd_documents


def is_near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_all_pairs(texts):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_texts():
    """Words whose variants have variants of their own, with ties, doubled letters and letters beyond a to z."""
    rng = random.Random(4)
    words = ["strasse", "größere", "Größere", "ÉCOLIER", "écolier", "lllllll", "aabbaabb", "mother", "brother", "w" * 3000]
    for _ in range(400):
        word = rng.choice(words)
        at = rng.randrange(len(word) + 1)
        words.append(rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("aeslöÿ÷") + word[at:],
                                 word[:at] + rng.choice("aeslöÿ") + word[at + 1:]]))
    return [" ".join([w] * rng.choice([1, 3, 3, 4, 6, 12, 24, 50])) + rng.choice([".", "1", ", "]) for w in words]


@pytest.mark.parametrize("most_blocks", [1 << 23, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(variants, "MOST_BLOCKS", most_blocks)  # the small one fills the filters and needs many groups
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    found = {tuple(r) for r in variants.spelling_variants(docs).collect()}
    assert found == by_all_pairs(texts)
    assert any(r[1] and r[1] != r[2] for r in found) and any(r[4] > 1 for r in found)


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark, [(20, "letter letter letter lettér", "en", "a")])
    found = {tuple(r) for r in variants.spelling_variants(odd).collect()}
    assert found == by_all_pairs([r.text for r in odd.collect()]) and ("letter", None, "letter", 3, 0, None) in found
    assert variants.spelling_variants(no_documents(spark)).count() == 0


def test_edits_are_probed_once(spark, monkeypatch):
    written = {}

    def keep(df, label):
        written.setdefault(label, df)
        return stored(df, label)

    stored = variants.stored
    monkeypatch.setattr(variants, "stored", keep)
    variants.spelling_variants(spark.createDataFrame([(t,) for t in made_up_texts()[:50]], "text string"))
    assert written["variants"]._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


@pytest.mark.parametrize("shortest", [0, 5])
def test_words_are_counted_in_any_case(spark, monkeypatch, shortest):
    monkeypatch.setattr(variants, "COUNTED", 2)  # counts are passed on after every text
    docs = spark.createDataFrame([("Mother MOTHER ab mother1mothe",), ("mOther, École école",), (None,), ("",)], "text string")
    found = {r.word: r.n for r in variants.count_words(docs, shortest, 1).collect()}
    assert found == {"mother": 4, "mothe": 1, "École": 1, "école": 1} | ({} if shortest else {"ab": 1})

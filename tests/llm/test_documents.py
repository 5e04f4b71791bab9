"""Packing, token files, shards, near duplicates, mixing, rules and scores on small made-up documents."""

import os
import random
import sys
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from samples import SCHEMA, no_documents, odd_documents, prose

import corpus_pipeline
from chamberflow.llm import classifier, jaccard, mixing, packing, rules, sharding, tokenfile
from chamberflow.llm.statistics import describe
from chamberflow.llm.storage import new_folder
from chamberflow.llm.tokens import TextEncoder, tokenizer_spec


@pytest.fixture(scope="module")
def whole():
    """Ids of a text by the tokenizers library itself, with the end id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_spec())
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4").tobytes()


def test_words_encode_as_whole_texts(whole):
    encoder = TextEncoder(tokenizer_spec())
    for text in ("It's we'll, don't", "ÉCOLE Straße ÿ µm ªº", "a<|endoftext|>b <|endoftext|>", "x́ ȩ́",
                 "ΣΑΣ İI  z", "tab\there\r\nnew  two", "%%% ***!!! (a) 12345 a1b2", "日本語 🙂🙂"):
        assert encoder.encode(text) + b"\2\0\0\0" == whole(text), text


def test_packing_places_every_id_once(spark, whole):
    docs = odd_documents(spark)
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        parts[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = Counter((r.doc_id, whole(r.text)) for r in docs.collect())
    for (doc_id, ids), copies in want.items():
        found = sorted(parts[doc_id, len(ids) // 4])
        assert b"".join(p for _, p in found[::copies]) == ids
    assert sum(len(i) * n for (_, i), n in want.items()) == sum(4 * n for s in sequences.values() for _, n in s)
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    sizes = [sum(n for _, n in s) for s in sequences.values()]
    assert max(sizes) <= 4096 and sum(n < 4096 for n in sizes) <= 1
    assert packing.pack_documents(no_documents(spark)).count() == 0


def test_pipeline_ends_with_token_ids(spark, whole):
    docs = odd_documents(spark)
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sum(len(r.ids) for r in rows) == sum(len(whole(r.text)) for r in docs.collect())


def test_token_files_give_back_all_ids(spark, whole):
    docs, folder = odd_documents(spark), new_folder(spark, "test-tokens")
    tokenfile.write_tokens(docs, folder)
    rows = sorted(tokenfile.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: i or -1)
    assert Counter(bytes(r.ids) for r in rows) == Counter(whole(r.text) for r in docs.collect())
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    empty = new_folder(spark, "test-tokens")
    tokenfile.write_tokens(no_documents(spark), empty)
    assert tokenfile.read_tokens(spark, empty).count() == 0


@pytest.mark.parametrize("ids", [[5], [7] * 5000, list(range(3000)) * 2, [1, 2, 3] * 700 + [49000]])
def test_entropy_coding_round_trip(ids):
    ids = np.array(ids)
    table = tokenfile.FrequencyTable.from_bytes(
        tokenfile.FrequencyTable.of_counts(*np.unique(ids, return_counts=True)).to_bytes())
    slots = np.repeat(np.arange(len(table.ids)), table.frequencies.astype(int))
    states, words = tokenfile.code(ids, table, lanes=64)
    assert (tokenfile.decode(states, words, len(ids), table, slots) == ids).all()


def test_shards_are_contiguous_and_balanced(spark):
    docs = odd_documents(spark, [(i, "x" * (i % 50), "en", "a") for i in range(100, 900)]).where("doc_id <> 6")
    rows = sharding.shard_documents(docs, 5).orderBy("shard", "slot").collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert len(rows) == docs.count()
    assert all(r.size == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in rows)
    ids = [r.doc_id or -1 for r in rows]
    assert ids == sorted(ids)
    total = Counter()
    for r in rows:
        total[r.shard] += r.size
    assert max(total.values()) - min(total.values()) < 2 * max(r.size for r in rows)
    assert [r.slot for r in rows] == [i for s in sorted(total) for i in range(sum(r.shard == s for r in rows))]
    assert sharding.shard_documents(no_documents(spark)).count() == 0


def near_copies():
    """Texts that differ from one of a few in some words, so that similarities lie around the threshold."""
    rng, rows = random.Random(3), []
    for i in range(90):
        words = prose(1000 + i % 6, 150).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"w{i}"
        rows.append((100 + i, " ".join(words), "en", "a"))
    return rows


@pytest.mark.parametrize("block", [1024, 10])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block)
    docs = odd_documents(spark, near_copies()).where("doc_id is not null")
    rows = docs.collect()
    sets = []
    for r in rows:
        w = (r.text or "").encode().split()
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    links, low = Counter(), {i: r.doc_id for i, r in enumerate(rows)}
    pairs = [(i, j) for i, j in combinations(range(len(rows)), 2)
             if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in rows:
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
    found = jaccard.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.links) for r in found) == sorted(
        (r.doc_id, low[i], links[i]) for i, r in enumerate(rows))
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))


def test_near_duplicates_without_ids_or_rows(spark):
    rows = {r.text_key: r for r in jaccard.near_duplicates(odd_documents(spark).where("doc_id is null")).collect()}
    assert [(r.class_id, r.links, r.stays) for r in rows.values()] == [(None, 0, True)]
    assert jaccard.near_duplicates(no_documents(spark)).count() == 0


def test_mixing_meets_its_targets(spark):
    docs = spark.createDataFrame(
        [(i, prose(i, 20 + i % 7), "en" if i % 3 else "fr", "big" if i % 10 else "small", 0.0, 0, 0) for i in range(600)],
        SCHEMA)
    want = {"source": {"big": 0.6, "small": 0.4}, "lang": {"en": 0.5, "fr": 0.5}}
    rows = mixing.mix_documents(docs, want).collect()
    total = sum(r.tokens * r.probability for r in rows)
    for margin, shares in want.items():
        for value, share in shares.items():
            got = sum(r.tokens * r.probability for r in rows if r[margin] == value) / total
            assert got == pytest.approx(share, abs=0.02)
    assert max(r.probability for r in rows) == pytest.approx(1)
    odd = odd_documents(spark)
    found = mixing.mix_documents(odd).collect()
    assert len(found) == odd.count() and all(0 <= r.probability <= 1 for r in found)
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mix_documents(no_documents(spark)).count() == 0


def test_a_tiny_source_does_not_thin_out_the_others(spark):
    docs = spark.createDataFrame([(i, prose(i, 100), "en", "big" if i else "tiny", 0.0, 0, 0) for i in range(600)], SCHEMA)
    mixed, shares = mixing.mix_with_shares(docs)
    rows = mixed.collect()
    assert sum(r.tokens * r.probability for r in rows) == pytest.approx(0.8 * 60_000, rel=0.01)
    assert [r.probability for r in rows if r.source == "tiny"] == [pytest.approx(1)]
    assert [(r.value, r.tokens, r.missed) for r in shares.where("margin = 'source'").orderBy("value").collect()] == [
        ("big", 59_900, False), ("tiny", 100, True)]
    assert sum(r.tokens * r.probability for r in mixing.mix_documents(docs, budget=30_000).collect()) == pytest.approx(
        30_000, rel=0.01)
    assert min(r.probability for r in mixing.mix_documents(docs, budget=1e9).collect()) == pytest.approx(1)


def test_topics_are_fitted_on_all_documents(spark):
    kinds = [prose(k, 40).split() for k in range(3)]
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(kinds[i % 3], k=12)), "en", "a", 0.0, 0, 0)
                                  for i in range(6000)], SCHEMA)
    measured = mixing.measured_documents(docs)
    centres = mixing.fit_topics(measured, 3, rounds=40)
    x = mixing.profiles(pa.array([bytes(r.counts) for r in measured.collect()]))
    nearest = (x @ centres.T).argmax(axis=1)
    for k in range(3):
        mean = x[nearest == k].sum(axis=0)
        assert centres[k] == pytest.approx(mean / np.linalg.norm(mean), abs=1e-6)


def test_counts_of_a_text():
    assert describe("a b c\na b c\n \nx|# y\n \né")[0] == [9, 11, 2, 1, 6]
    assert describe("a a a a")[0][4] == 4 and describe("a b")[0][0] == 1
    assert describe(None)[0] == [0] * 5 and describe(" \n")[0] == [0] * 5


def shouted(seed):
    return " ".join(w.upper() + "%%%" for w in prose(seed, 90).split())


def test_rules_and_scores_tell_junk_from_prose(spark):
    """Made-up junk: every word in capitals with symbols after it."""
    more = [(i, shouted(i) if i % 4 == 0 else prose(i, 60 + i % 90), "en", "a") for i in range(100, 700)]
    docs = odd_documents(spark, more)
    labels = spark.createDataFrame([(i, int(i % 4 != 0), None) for i in range(100, 500)] + [(None, 1, 0), (101, None, 0)],
                                   "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r for r in rules.judge_documents(docs, labels).collect()}
    assert not any(judged[i].kept for i in range(500, 700, 4))
    assert sum(judged[i].kept for i in range(500, 700) if i % 4) >= 147
    assert judged[2].base_failed and judged[3].base_failed and not judged[7].kept
    scores = {r.doc_id: r for r in classifier.score_documents(docs, labels).collect()}
    assert all(scores[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in range(100, 700))
    assert np.mean([scores[i].predicted == int(i % 4 != 0) for i in range(500, 700)]) > 0.97
    assert all(0 <= r.score <= 1 for r in scores.values())
    for filtered in (rules.passing_documents(docs, labels), classifier.accepted_documents(docs, labels)):
        assert filtered.columns == docs.columns and filtered.count() > 400


def test_a_short_good_row_does_not_let_junk_pass(spark):
    """Made-up junk, and one row labelled good that the fixed limits turn away."""
    rows = [(i, shouted(i) if i < 150 else prose(i, 60 + i % 90) if i < 499 else "1 1", "en", "a", 0.5, 1, 2)
            for i in range(100, 500)]
    labels = spark.createDataFrame([(i, int(i >= 150)) for i in range(100, 500)], "doc_id long, quality int")
    judged = rules.judge_documents(spark.createDataFrame(rows, SCHEMA), labels)
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert min(kept) >= 150 and len(kept) >= 340


def test_rules_and_scores_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = odd_documents(spark)
    assert {r.doc_id for r in rules.judge_documents(docs, none).where("kept").collect()} == {1, 9, None, 6}
    assert {r.score for r in classifier.score_documents(docs, none).collect()} == {0.5}
    assert classifier.accepted_documents(docs, none).count() == docs.count()
    assert rules.judge_documents(no_documents(spark), none).count() == 0
    assert classifier.score_documents(no_documents(spark), none).count() == 0

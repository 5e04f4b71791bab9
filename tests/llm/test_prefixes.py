"""The prefix trie against one built of dictionaries. All turns are made up for the tests."""

import hashlib
import random

from chamberflow.llm.prefixes import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, band int"


def by_dictionaries(turns, more=()):
    ways = {c: [] for c in more}
    for c, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        ways.setdefault(c, []).append((role or "", text or ""))
    members, ends = {}, {}
    for c in sorted(ways):
        way = tuple(ways[c])
        for depth in range(len(way) + 1):
            members.setdefault(way[:depth], []).append(c)
        ends.setdefault(way, []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children.get(n, [])),
                    leaves[n], saved[n], hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest())
                   for n in members), key=str)


def trie(spark, turns, more=None):
    table = spark.createDataFrame([(*t, 1, 2) for t in turns], TURNS).repartition(3)
    others = None if more is None else spark.createDataFrame([(c, 1) for c in more], "conv_id long, depth int")
    return sorted((tuple(r) for r in prefix_trie(table, others).collect()), key=str)


def test_random_conversations(spark):
    rng = random.Random(2)
    turns = []
    for c in range(3000, 3400):
        length = rng.choice([1, 2, 3, 5, 8, 40])
        start = rng.choice([0, 0, 0, 1, 2])
        turns += [(c, t, rng.choice(["user", "assistant"]) if t > 3 else "user", "ö" * (start + rng.choice([0, 0, 0, 1])))
                  for t in range(length)]
    assert trie(spark, turns) == by_dictionaries(turns)


def test_long_shared_and_equal_conversations(spark):
    turns = [(c, t, "user", f"line {t}") for c in range(3) for t in range(600 + c % 2)]  # more than two levels of bands
    turns += [(c, 1, "user", "hello") for c in range(1000, 4000)]  # ids gathered in several parts
    assert trie(spark, turns) == by_dictionaries(turns)


def test_odd_and_empty_tables(spark):
    turns = [(1, None, None, None), (1, 0, "user", ""), (2, None, "", ""), (2, 5, "user", None), (3, 1, "user", "x"),
             (3, 1, "user", "x"), (-7, 2, "assistant", "日本"), (4, 1, "user", "x" * 100_000)]
    assert trie(spark, turns) == by_dictionaries(turns)
    assert trie(spark, turns, [1, 8, 8, 9, None]) == by_dictionaries(turns, [1, 8, 9])
    assert trie(spark, [(None, 1, "user", "x"), *turns]) == by_dictionaries(turns)
    assert trie(spark, []) == [] and trie(spark, [], [5]) == by_dictionaries([], [5])

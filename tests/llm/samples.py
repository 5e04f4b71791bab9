"""Small document tables made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, score double, node long, shard int"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def odd_documents(spark, more=()):
    """Null and empty texts, repeated rows and ids, a missing id, a long text, and columns whose names the
    operators use themselves."""
    rows = [(1, prose(1), "en", "a"), (1, prose(1), "en", "a"), (2, None, "en", None), (3, "", None, "b"),
            (4, " \n\t ", "de", "b"), (None, prose(5), "de", "b"), (6, prose(6, 30_000), "fr", "c"),
            (7, prose(7, 3), "fr", "c"), (8, "Größe É 日本語  x", "en", "a"), (9, prose(1), "en", "a"), *more]
    return spark.createDataFrame([(*r, 0.5, 1, 2) for r in rows], SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """(a, b) for each node ``a`` of ``links`` (a long, b long) but the smallest of its component,
    which is ``b``.

    Every round hangs each node's neighbours on the smallest node it knows, first the larger
    ones, then the smaller ones, so the number of rounds grows with the logarithm of the longest
    path. Each round is written to the shared folder. Nothing reaches the driver but two sums.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        low = _lowest(larger)
        smaller = (larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(low.withColumnRenamed("low", "b")))
        now = stored(smaller.distinct(), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now
        before = state

"""Contiguous shards of near equal size, by prefix sums over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chamberflow.llm.rows import text_key
from chamberflow.llm.storage import read_table, stored

SHARDS = 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16


def shard_documents(docs: DataFrame, shards: int = SHARDS, overhead: int = OVERHEAD) -> DataFrame:
    """Put ``docs`` (doc_id, text) into ``shards`` contiguous runs of near equal bytes, in doc_id order.

    ``size`` is the text's bytes in UTF-8 plus ``overhead``, ``slot`` the place in the shard. Rows are sorted into
    ranges of doc_id; each range adds up its own sizes, the ranges' totals give every range its start, and a
    document goes to the shard in which its middle byte lies. Only ids, sizes and checksums are moved.

    A null text has no bytes. Documents without an id come first. Repeated rows get slots of their own. A document
    larger than a shard leaves the shards beside it empty. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = ["doc_id", "text_key", "row"]
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                        (F.octet_length(text) + overhead).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
    ranged = stored(sizes.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "sizes")

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over a row for each range
    bases = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
             .select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("bytes").over(Window.partitionBy()).alias("bytes_total")))
    within = Window.partitionBy("range").orderBy(*order)
    placed = (ranged.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("place", F.row_number().over(within) - 1)
              .join(F.broadcast(bases), "range")
              .select("doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("place")).alias("place"),
                      F.floor((F.col("bytes_before") + F.col("end") - F.col("size") / 2) * shards
                              / F.col("bytes_total")).cast("int").alias("shard")))
    placed = stored(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # a row for each shard
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs``, whose ids must be unique, to ``path`` with a folder for each shard."""
    places = shard_documents(docs, shards).select(F.col("doc_id").alias("__id"), "shard", "slot")
    (docs.join(places, docs.doc_id.eqNullSafe(F.col("__id"))).drop("__id")
     .repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(read_table(spark, data_dir, "documents"))

"""Picking rows of a document table by their id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: str = "text") -> Column:
    return F.xxhash64(F.col(text).cast("string"))


def only(docs: DataFrame, keys: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text) is in ``keys`` (doc_id, text_key), with all columns.

    Ids may be null or repeated. With ``once``, rows equal in id and text give one row.
    """
    keys = keys.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    tagged = docs.withColumn("__text_key", text_key())
    kept = tagged.join(keys, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_key") == F.col("__key")),
                       "left_semi")
    return (kept.dropDuplicates(["doc_id", "__text_key"]) if once else kept).drop("__text_key")

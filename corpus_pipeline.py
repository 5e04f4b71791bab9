"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; it is written and read again
before the next one starts. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chamberflow.llm.classifier import accepted_documents
from chamberflow.llm.jaccard import one_of_each
from chamberflow.llm.mixing import mixed_documents
from chamberflow.llm.packing import pack_documents
from chamberflow.llm.rules import passing_documents
from chamberflow.llm.storage import read_table, remove_all_but_last, stored, tables_written


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return passing_documents(docs, read_table(spark, data_dir, "labels"))


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier accepts."""
    return accepted_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have their target shares."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences with their ids, a row each."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``. Once a stage is written, the tables that led to it are removed."""
    docs = read_table(spark, data_dir, "documents")
    with tables_written() as written:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
            remove_all_but_last(written)
    return docs

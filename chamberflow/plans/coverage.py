"""What a study has of each visit, and what is missing: stays, their samples and notes, glucose files, saved series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chamberflow.sources.catalog import file_name
from chamberflow.sources.tables import read_table

# '{subject}_v{visit}_treat{treatment}' at the start of a file name.
NAME_PATTERN = r"^([A-Za-z0-9_]{4})_v([0-9]+)_treat([0-9])"
SAVED_PATTERN = r"_(data|combined)\.csv\z"
KEY = ["subject", "visit", "treat"]
COUNTED = ("stays", "samples", "notes", "glucose", "saved_series")


def name_keys(path: Column) -> list[Column]:
    """Subject (upper case), visit and treatment from a file name; all null without the pattern."""
    name = file_name(path)
    found = name.rlike(NAME_PATTERN)
    subject, visit, treat = (F.when(found, F.regexp_extract(name, NAME_PATTERN, i)) for i in (1, 2, 3))
    return [F.upper(subject).alias("subject"), visit.try_cast("int").alias("visit"), treat.cast("int").alias("treat")]


def study_coverage(meta: DataFrame, samples: DataFrame, notes: DataFrame, readings: DataFrame, saved: DataFrame) -> DataFrame:
    """Per subject, visit and treatment, how many items of each kind exist, and the kinds that are ``missing``.

    Every item is one row from the start, and only ids are compared, so each large table is reduced to its distinct
    ids before anything is joined. Items whose name tells no keys share one row.
    """
    sampled = samples.select("session_id", "room").distinct().withColumn("samples", F.lit(1))
    noted = (notes.where(F.col("time_text").isNotNull() & F.col("comment").isNotNull())
             .select("session_id").distinct().withColumn("notes", F.lit(1)))
    stays = (meta.select("session_id", "room", *name_keys(F.col("source_file")), F.lit(1).alias("stays"))
             .join(sampled, ["session_id", "room"], "left").join(noted, "session_id", "left").drop("session_id", "room"))
    glucose = readings.select("path").distinct().select(*name_keys(F.col("path")), F.lit(1).alias("glucose"))
    series = saved.where(F.col("path").rlike(SAVED_PATTERN)).select(*name_keys(F.col("path")), F.lit(1).alias("saved_series"))
    items = stays.unionByName(glucose, allowMissingColumns=True).unionByName(series, allowMissingColumns=True)
    counts = items.groupBy(*KEY).agg(*[F.count(c).alias(c) for c in COUNTED])
    missing = F.array_compact(F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in sorted(COUNTED)]))
    return counts.select(*KEY, *COUNTED, missing.alias("missing"))


def study_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_coverage(*[read_table(spark, data_dir, t) for t in (
        "session_meta", "chamber_samples", "chamber_notes", "glucose_readings", "processed_files")])

"""Comparing two treatments within the participants of a crossover study, from saved series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chamberflow.functions import stats
from chamberflow.sources.note_logs import file_name
from chamberflow.sources.processed import processed_series
from chamberflow.sources.tables import read_table

# '{subject}_v{visit}_treat{treatment}' at the start of a file name; the subject has four characters.
SUBJECT_FILE_PATTERN = r"^([\p{L}\p{N}_]{4})_v[0-9]+_treat([0-9])"


def paired_test(first: Column, second: Column) -> list[Column]:
    """Aggregates of a paired two-sided t-test of ``second - first``: ``n``, ``diff`` and ``sd``."""
    diff = second - first
    return [F.count(diff).alias("n"), F.avg(first).alias("mean_0"), F.avg(second).alias("mean_1"),
            F.avg(diff).alias("diff"), F.stddev_samp(diff).alias("sd")]


def compare_treatments(series: DataFrame) -> DataFrame:
    """Per activity, whether energy expenditure differs between treatment 0 and 1.

    Each participant counts once for each treatment, with the mean over all their rows in all files.
    Participants without both are left out. Without a spread (one pair, or equal differences) there is
    no test, and its columns are NULL.
    """
    name = file_name(F.col("path"))
    energy = F.coalesce("ee_kcal_min", (F.col("s1_ee_kcal_min") + F.col("s2_ee_kcal_min")) / 2)
    rows = series.where(F.col("protocol").isNotNull() & name.rlike(SUBJECT_FILE_PATTERN)).select(
        "protocol", F.regexp_extract(name, SUBJECT_FILE_PATTERN, 1).alias("subject"),
        F.regexp_extract(name, SUBJECT_FILE_PATTERN, 2).alias("treat"), energy.alias("energy"))
    means = rows.groupBy("protocol", "subject").agg(*[
        F.avg(F.when(F.col("treat") == t, F.col("energy"))).alias(f"mean_{t}") for t in ("0", "1")])
    pairs = means.where(F.col("mean_0").isNotNull() & F.col("mean_1").isNotNull())
    tested = pairs.groupBy("protocol").agg(*paired_test(F.col("mean_0"), F.col("mean_1")))
    df = F.col("n") - 1
    error = F.when((F.col("n") >= 2) & (F.col("sd") > 0), F.col("sd") / F.sqrt(F.col("n").cast("double")))
    t = F.col("diff") / error
    reach = stats.critical_value_95(F.when(error.isNotNull(), df)) * error
    return tested.select("protocol", "n", "mean_0", "mean_1", F.col("diff").alias("mean_diff"), t.alias("t"), df.alias("df"),
                         stats.two_sided_p(t, df).alias("p"), (F.col("diff") - reach).alias("ci_low"),
                         (F.col("diff") + reach).alias("ci_high"))


def compare_treatments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_treatments(processed_series(read_table(spark, data_dir, "processed_files")))

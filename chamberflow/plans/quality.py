"""Sensor quality jobs over landed samples: series extent, sample widths, plausible
ratios, set merging and agreement between the two redundant measurement sets.

Plan shape: samples are shuffled once by the series key ``(session_id, room)`` while
delivered copies are dropped; every per-series window and aggregate after that reuses the
partitioning. Merging the sets needs no series, so there only samples that may have copies
are shuffled. Per-measure results are computed as one wide aggregate per series and only
then unpivoted, so the 14 (or 10) measures never multiply the rows that are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from chamberflow.functions import measures as M
from chamberflow.plans.glucose import glucose_study_job
from chamberflow.plans.preprocess import distinct_samples, strip_ws
from chamberflow.plans.temperature import temperature_study_job
from chamberflow.schema import COMPARED_MEASURES, MEASURES
from chamberflow.sources.tables import read_table

KEY = ["session_id", "room"]

# Physiologically plausible band of the respiratory exchange ratio.
RER_LOW = 0.5
RER_HIGH = 1.2
# Plausible bands of glucose (mmol/L) and core temperature (degrees C).
GLUCOSE_BAND = (2.0, 16.0)
TEMPERATURE_BAND = (34.0, 39.0)

DEFAULT_THRESHOLD_PCT = 0.05

# Blocks of 64 bits that mark repeated sample ids. They are broadcast, a few MB however many samples there are.
MARK_BLOCKS = 1 << 18


def _unpivot(df: DataFrame, keep: Sequence[str], names: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Wide per-measure columns ``{field}_{name}`` to one row per name, via ``inline``."""
    rows = F.array(*[F.struct(F.lit(n).alias("measure"),
                              *[F.col(f"{pref}_{n}").alias(out) for out, pref in fields.items()])
                     for n in names])
    return df.select(*keep, F.inline(rows))


def series_extent(samples: DataFrame) -> DataFrame:
    """Per series: delivered and distinct rows, time range, ``line_no`` gaps, clock steps
    back and the most frequent normalised subject id."""
    w = Window.partitionBy(*KEY).orderBy("line_no", "sample_id")
    # Copies lie next to each other, so they open no gap and step nowhere.
    stepped = (samples.select(*KEY, "line_no", "sample_id", "ts", "subject_id")
               .withColumn("_new", ~F.coalesce(F.lag("sample_id").over(w) == F.col("sample_id"), F.lit(False)))
               .withColumn("_gap", F.col("line_no") - F.lag("line_no").over(w) > 1)
               .withColumn("_back", F.col("ts") < F.lag("ts").over(w)))
    subject = F.upper(strip_ws(F.col("subject_id")))
    per_series = stepped.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_delivered"), F.count(F.when(F.col("_new"), 1)).alias("n_rows"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.when(F.col("_gap"), 1)).alias("n_gaps"),
        F.count(F.when(F.col("_back"), 1)).alias("n_backsteps"),
        F.mode(F.when(F.col("_new"), subject), deterministic=True).alias("subject"))
    return per_series.select(*KEY, "n_delivered", "n_rows", "first_ts", "last_ts", "n_gaps", "n_backsteps", "subject")


def sample_intervals(samples: DataFrame) -> DataFrame:
    """Each distinct sample with ``next_ts`` (the next sample of its series by
    ``(ts, line_no)``, its own ts for the last) and the width in seconds."""
    w = Window.partitionBy(*KEY).orderBy("ts", "line_no", "sample_id")
    nxt = F.coalesce(F.lead("ts").over(w), F.col("ts"))
    return (distinct_samples(samples).select("sample_id", *KEY, "ts", nxt.alias("next_ts"))
            .withColumn("width_s", F.timestamp_diff("SECOND", F.col("ts"), F.col("next_ts"))))


def combined_rer() -> Column:
    return M.combine(M.set_value(1, "rer"), M.set_value(2, "rer"), "mean")


def in_band(value: Column, low: float, high: float) -> Column:
    """True inside ``[low, high]``, false outside, NULL without a value. Nothing is dropped."""
    return F.when(value.isNotNull(), (value >= low) & (value <= high))


def plausible(rer: Column) -> Column:
    return in_band(rer, RER_LOW, RER_HIGH)


def plausible_range(samples: DataFrame) -> DataFrame:
    ratios = samples.select("sample_id", *KEY, combined_rer().alias("rer"))
    return distinct_samples(ratios).select("sample_id", "rer", plausible(F.col("rer")).alias("plausible"))


def split_by_copies(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The samples without copies, and the few others that may have some.

    Only ids are shuffled to find the repeated ones. Each of these sets a bit, chosen by its hash, and every sample
    looks its own bit up. Ids that share a bit with a repeated one are among the others too, which costs time but
    loses nothing.
    """
    block = F.pmod(F.xxhash64("sample_id"), F.lit(MARK_BLOCKS)).alias("_block")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("sample_id"), F.lit(64)))
    # Ids are small, so partitions merged by their size would hold too many of them to count in little memory.
    partitions = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = (samples.select("sample_id").repartition(partitions, "sample_id")
                .groupBy("sample_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    marks = repeated.groupBy(block).agg(F.bit_or(bit).alias("_bits"))
    looked_up = samples.select("*", block).join(F.broadcast(marks), "_block", "left")
    marked = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return looked_up.where(~marked).select(samples.columns), looked_up.where(marked).select(samples.columns)


def combine_sets(samples: DataFrame, methods: Sequence[str] = ("mean", "min", "max", "s1", "s2")) -> DataFrame:
    """One row per sample and measure with each merge method as a column."""
    for m in methods:
        M.combine(F.lit(1.0), F.lit(1.0), m)
    # One row per measure first, so that the merging is compiled once and not once for each measure.
    per_measure = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"s1.{name}").alias("_a"), F.col(f"s2.{name}").alias("_b"))
        for name in MEASURES])
    a, b = M.clean(F.col("_a")), M.clean(F.col("_b"))
    single, others = split_by_copies(samples.select("sample_id", *KEY, "s1", "s2"))
    return (single.unionByName(distinct_samples(others)).select("sample_id", F.inline(per_measure))
            .select("sample_id", "measure", *[M.combine(a, b, m).alias(m) for m in methods]))


def _only(samples: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Samples with just these measures in each set, so that the scan reads no others."""
    return samples.select("sample_id", *KEY, "line_no", "ts", *[
        F.struct(*[F.col(f"s{s}.{m}") for m in measures]).alias(f"s{s}") for s in (1, 2)])


def _delta(name: str) -> Column:
    return M.relative_delta(M.set_value(1, name), M.set_value(2, name))


def _undefined(name: str) -> Column:
    a, b = M.set_value(1, name), M.set_value(2, name)
    return a.isNotNull() & b.isNotNull() & ((a + b) / 2 == 0)


def discrepancy_summary(samples: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT,
                        measures: Sequence[str] = COMPARED_MEASURES) -> DataFrame:
    """Per series and compared measure: mean relative set difference, its support, rows
    with a zero denominator and whether the mean exceeds ``threshold_pct`` percent."""
    aggs = []
    for name in measures:
        d = _delta(name)
        aggs += [F.avg(d).alias(f"mean_{name}"), F.count(d).alias(f"n_{name}"),
                 F.count(F.when(_undefined(name), 1)).alias(f"u_{name}")]
    wide = distinct_samples(_only(samples, measures)).groupBy(*KEY).agg(*aggs)
    long = _unpivot(wide, KEY, measures, {"mean_delta": "mean", "n_rows": "n", "n_undefined": "u"})
    limit = threshold_pct / 100
    return long.withColumn("flagged", F.coalesce(F.abs("mean_delta") > limit, F.lit(False)))


def discrepant_rows(samples: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT,
                    measures: Sequence[str] = COMPARED_MEASURES) -> DataFrame:
    """Every sample and compared measure whose sets differ by more than the threshold,
    with ``row_no``, the sample's position in its series by ``(ts, line_no)``."""
    w = Window.partitionBy(*KEY).orderBy("ts", "line_no", "sample_id")
    per_measure = F.array(*[
        F.struct(F.lit(name).alias("measure"), M.set_value(1, name).alias("s1"),
                 M.set_value(2, name).alias("s2"), _delta(name).alias("delta"))
        for name in measures])
    limit = threshold_pct / 100
    return (distinct_samples(_only(samples, measures))
            .select("sample_id", *KEY, F.row_number().over(w).cast("bigint").alias("row_no"), "s1", "s2")
            .select("sample_id", *KEY, "row_no", F.inline(per_measure))
            .where(F.abs("delta") > limit))


def sensor_quality_report(samples: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Per series: distinct rows, NULL fields per set, NaN fields, wholly empty channels,
    measures flagged by ``discrepancy_summary`` and implausible ratios, all from one
    aggregate pass over the distinct samples."""
    uniq = distinct_samples(samples)
    fields = [(s, m) for s in (1, 2) for m in MEASURES]

    def raw(s, m):
        return F.col(f"s{s}.{m}")

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for s in (1, 2):
        nulls = sum((raw(s, m).isNull().cast("long") for m in MEASURES), F.lit(0).cast("long"))
        aggs.append(F.sum(nulls).alias(f"n_null_s{s}"))
    nans = sum((F.coalesce(F.isnan(raw(s, m)), F.lit(False)).cast("long") for s, m in fields),
               F.lit(0).cast("long"))
    aggs.append(F.sum(nans).alias("n_nan"))
    aggs += [F.count(M.set_value(s, m)).alias(f"c_s{s}_{m}") for s, m in fields]
    aggs.append(F.count(F.when(plausible(combined_rer()) == F.lit(False), 1)).alias("n_implausible"))
    for name in COMPARED_MEASURES:
        aggs.append(F.avg(_delta(name)).alias(f"mean_{name}"))
    wide = uniq.groupBy(*KEY).agg(*aggs)
    limit = threshold_pct / 100
    flagged = sum((F.coalesce(F.abs(F.col(f"mean_{n}")) > limit, F.lit(False)).cast("long")
                   for n in COMPARED_MEASURES), F.lit(0).cast("long"))
    empty = F.array_sort(F.filter(
        F.array(*[F.when(F.col(f"c_s{s}_{m}") == 0, F.lit(f"s{s}.{m}")) for s, m in fields]),
        lambda x: x.isNotNull()))
    return wide.select(*KEY, "n_rows", F.col("n_null_s1").cast("bigint").alias("n_null_s1"),
                       F.col("n_null_s2").cast("bigint").alias("n_null_s2"),
                       F.col("n_nan").cast("bigint").alias("n_nan"), empty.alias("empty_channels"),
                       flagged.cast("bigint").alias("n_flagged"), "n_implausible")


# ---- jobs over landed tables -------------------------------------------------------


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chamber_samples")


def series_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_extent(_samples(spark, data_dir))


def sample_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_intervals(_samples(spark, data_dir))


def plausible_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plausible_range(_samples(spark, data_dir))


def combine_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_sets(_samples(spark, data_dir))


def discrepancy_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancy_summary(_samples(spark, data_dir))


def discrepant_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepant_rows(_samples(spark, data_dir))


def sensor_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_quality_report(_samples(spark, data_dir))


def wearable_plausible_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every glucose and core-temperature reading, flagged when it lies outside its plausible band."""
    parts = ((glucose_study_job(spark, data_dir), "glucose", "reading_id", "glucose", GLUCOSE_BAND),
             (temperature_study_job(spark, data_dir), "temperature", "point_id", "temp_c", TEMPERATURE_BAND))
    glucose, temperature = (df.select(F.lit(signal).alias("signal"), F.col(key).alias("point_id"), F.col(value).alias("value"),
                                      in_band(F.col(value), *band).alias("plausible"))
                            for df, signal, key, value, band in parts)
    return glucose.unionByName(temperature)

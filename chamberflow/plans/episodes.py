"""Jobs over labelled series: protocol runs, segments, blocks and envelopes, windows
after onsets, meal responses, episode slices and per-activity energy summaries.

Every job starts from the main preprocessing run restricted to series with notes. All
windows are partitioned by ``(session_id, room)`` (or a superset of it), so the whole job
shuffles the samples once; summaries aggregate map-side before their own small shuffle.
A series is one stay of one room, a bounded number of minutes, so no window or group
grows with the cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from chamberflow.functions import measures as M, stats
from chamberflow.functions.protocols import protocol_code
from chamberflow.operators import runs as R
from chamberflow.plans.preprocess import preprocess_cohort
from chamberflow.schema import PROTOCOL_LABELS
from chamberflow.sources.tables import read_table

KEY = ["session_id", "room"]
ORDER = ["ts", "line_no"]
MEAL = 2
DAY_MIN = 1440

# '{subject}_v{visit}_treat{treat}_' at the start of an export file name.
SOURCE_FILE_PATTERN = r"^(.+?)_v([0-9]+)_treat([0-9]+)_"


def labelled(series: DataFrame) -> DataFrame:
    """Series with a protocol label (sessions that have notes)."""
    return series.where(F.col("protocol").isNotNull())


def protocol_episodes(series: DataFrame) -> DataFrame:
    runs = R.run_table(labelled(series))
    return runs.select(*KEY, "protocol", F.col("occurrence").cast("int"), F.col("start").alias("start_ts"),
                       F.col("next_start").alias("end_ts"), "n_rows")


def protocol_segments(series: DataFrame) -> DataFrame:
    runs = R.run_table(labelled(series))
    return runs.select(*KEY, F.col("run").cast("int").alias("seg"), "protocol", "start_min",
                       F.coalesce("next_start_min", "series_last_min").alias("end_min"))


def protocol_blocks(series: DataFrame, gap_min: float = 1.0) -> DataFrame:
    """Blocks of each non-zero protocol split at gaps over ``gap_min`` minutes."""
    active = labelled(series).where(F.col("protocol") != 0)
    blocks = R.gap_blocks(active, "relative_time_min", gap_min, [*KEY, "protocol"],
                          ["relative_time_min", "line_no"])
    return blocks.groupBy(*KEY, "protocol", "block").agg(
        F.min("relative_time_min").alias("first_min"), F.max("relative_time_min").alias("last_min"))


def protocol_envelope(series: DataFrame) -> DataFrame:
    return (labelled(series).where(F.col("protocol") != 0).groupBy(*KEY, "protocol")
            .agg(F.min("relative_time_min").alias("first_min"), F.max("relative_time_min").alias("last_min")))


def window_after_onset(series: DataFrame, protocol: int | str = MEAL, nth: int = 1, length: int = 60) -> DataFrame:
    protocol = protocol_code(protocol)
    rows = R.rows_after_onset(labelled(series), protocol, nth, length)
    return rows.select(*KEY, "offset", "line_no", "ts", "protocol", "ee_kcal_min")


def meal_response_curve(series: DataFrame, protocol: int | str = MEAL, length: int = 60,
                        measure: str = "ee_kcal_min") -> DataFrame:
    """Mean of ``measure`` per offset over every onset's window, each onset weighted once."""
    protocol = protocol_code(protocol)
    windows = R.onset_windows(labelled(series), protocol, length)
    return windows.groupBy("offset").agg(F.count(measure).alias("n_windows"),
                                         F.avg(measure).alias(f"mean_{measure}"))


def extract_episodes(series: DataFrame, protocol: int | str = MEAL, nth: int = 1, add_start: float = 0.0,
                     add_end: float = 0.0) -> DataFrame:
    """The ``nth`` run of ``protocol`` per series, padded by minutes, time reset to 0."""
    protocol = protocol_code(protocol)
    sliced = R.slice_run(labelled(series), protocol, nth, add_start, add_end)
    whole = Window.partitionBy(*KEY)
    first_min = F.min_by(F.col("relative_time_min"), F.struct(*ORDER)).over(whole)
    other = F.max((~F.col("protocol").isin(0, protocol)).cast("int")).over(whole) == 1
    return sliced.select(*KEY, "line_no", "ts", (F.col("relative_time_min") - first_min).alias("relative_time_min"),
                         "protocol", "ee_kcal_min", "rer", other.alias("interference"))


def episode_interference(series: DataFrame, protocol: int | str = MEAL, nth: int = 1, add_start: float = 0.0,
                         add_end: float = 0.0) -> DataFrame:
    """Per series holding the ``nth`` run of ``protocol``: the other activities inside its
    padded slice. ``other_protocols`` lists the codes other than 0 and the target, in
    order; ``interference`` is true when there are any, meaning the slice does not show
    the target activity alone. Groups are one slice each, so they stay small."""
    protocol = protocol_code(protocol)
    sliced = R.slice_run(labelled(series), protocol, nth, add_start, add_end)
    other = F.when(~F.col("protocol").isin(0, protocol), F.col("protocol"))
    return (sliced.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set(other)).alias("other_protocols"))
            .select(*KEY, "n_rows", "other_protocols", (F.size("other_protocols") > 0).alias("interference")))


def episode_status(series: DataFrame, protocol: int | str = MEAL, nth: int = 1) -> DataFrame:
    """Per labelled series, whether it has the ``nth`` run of ``protocol``. A cohort-wide
    extraction reports the series it cannot slice here instead of failing."""
    protocol = protocol_code(protocol)
    runs = R.run_table(labelled(series))
    hit = (F.col("protocol") == protocol) & (F.col("occurrence") == nth)
    return runs.groupBy(*KEY).agg(F.max(F.coalesce(hit, F.lit(False))).alias("has_occurrence"))


def compare_meal_responses(series: DataFrame, measure: str = "ee_kcal_min", protocol: int | str = MEAL,
                           length: int = 60) -> DataFrame:
    """Paired t-test of ``measure`` at equal offsets after the first and second onset."""
    protocol = protocol_code(protocol)
    windows = R.onset_windows(labelled(series), protocol, length, windows=(1, 2))
    paired = windows.groupBy(*KEY, "offset").agg(
        F.max(F.when(F.col("window_no") == 1, F.col(measure))).alias("a"),
        F.max(F.when(F.col("window_no") == 2, F.col(measure))).alias("b"),
        F.max(F.when(F.col("window_no") == 2, F.lit(1))).alias("has_second"))
    per_series = (paired.groupBy(*KEY)
                  .agg(F.max("has_second").alias("has_second"),
                       F.count(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), 1)).alias("n"),
                       F.avg(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.col("a") - F.col("b")))
                       .alias("mean_diff"),
                       F.stddev_samp(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(),
                                            F.col("a") - F.col("b"))).alias("sd"))
                  .where(F.col("has_second") == 1))
    testable = (F.col("n") >= 2) & (F.col("sd") > 0)
    se = F.col("sd") / F.sqrt(F.col("n").cast("double"))
    t = F.when(testable, F.col("mean_diff") / se)
    df = (F.col("n") - 1).cast("bigint")
    crit = F.when(testable, stats.critical_value_95(df))
    return per_series.select(*KEY, "n", "mean_diff", t.alias("t"), df.alias("df"),
                             F.when(testable, stats.two_sided_p(t, df)).alias("p"),
                             (F.col("mean_diff") - crit * se).alias("ci_low"),
                             (F.col("mean_diff") + crit * se).alias("ci_high"))


def protocol_label(code):
    out = None
    for k, v in PROTOCOL_LABELS.items():
        out = F.when(code == k, F.lit(v)) if out is None else out.when(code == k, F.lit(v))
    return out


def energy_by_activity(series: DataFrame) -> DataFrame:
    return (labelled(series).groupBy(*KEY, "protocol")
            .agg(F.first("subject_code").alias("subject_code"), F.count(F.lit(1)).alias("minutes"),
                 F.avg("ee_kcal_min").alias("mean_ee_kcal_min"), F.avg("rer").alias("mean_rer"))
            .select(*KEY, "protocol", "subject_code", protocol_label(F.col("protocol")).alias("label"),
                    "minutes", "mean_ee_kcal_min", "mean_rer"))


def daily_energy_expenditure(series: DataFrame) -> DataFrame:
    """Per stay, the energy spent and its rate for 24 hours: overall, asleep and at rest.

    A sample stands for the time until the next one of its series, the last for none; samples
    without an energy value count neither energy nor time. A rate is NULL where no time counts.
    """
    width = M.minutes_between(F.col("ts"), F.lead("ts").over(Window.partitionBy(*KEY).orderBy(*ORDER)))
    timed = series.select(*KEY, "subject_code", "protocol", "ee_kcal_min",
                          F.when(F.col("ee_kcal_min").isNotNull(), F.coalesce(width, F.lit(0.0))).alias("_min"))
    kcal = F.col("ee_kcal_min") * F.col("_min")

    def per_day(rows: Column) -> Column:
        return F.try_divide(DAY_MIN * F.sum(F.when(rows, kcal)), F.sum(F.when(rows, F.col("_min"))))

    return timed.groupBy(*KEY).agg(
        F.max("subject_code").alias("subject_code"), F.coalesce(F.sum("_min"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.sum(kcal), F.lit(0.0)).alias("total_kcal"), per_day(F.lit(True)).alias("kcal_per_day"),
        per_day(F.col("protocol") == protocol_code("sleep")).alias("sleep_kcal_per_day"),
        per_day(F.col("protocol") == protocol_code("ree")).alias("rest_kcal_per_day"))


def visit_keys(meta: DataFrame) -> DataFrame:
    """Per session and room, subject (trimmed, upper case), visit and treatment from the
    export file name; rooms whose name lacks the pattern get no row."""
    f = F.col("source_file")
    return (meta.where(f.rlike(SOURCE_FILE_PATTERN))
            .select(*KEY, F.upper(F.trim(F.regexp_extract(f, SOURCE_FILE_PATTERN, 1))).alias("subject"),
                    F.regexp_extract(f, SOURCE_FILE_PATTERN, 2).try_cast("int").alias("visit"),
                    F.regexp_extract(f, SOURCE_FILE_PATTERN, 3).try_cast("int").alias("treat")))


def subject_visit_summary(series: DataFrame, meta: DataFrame) -> DataFrame:
    """Per subject, visit, treatment and protocol. Series are first reduced to one row per
    series and protocol, so the subject-level shuffle carries one row per stay, not per
    minute, and a subject holding a large share of the rows costs no more than others.
    Each stay has one row per protocol, so counting rows counts stays."""
    per_stay = labelled(series).groupBy(*KEY, "protocol").agg(
        F.count(F.lit(1)).alias("minutes"), F.sum("ee_kcal_min").alias("ee_sum"),
        F.count("ee_kcal_min").alias("ee_n"))
    keyed = per_stay.join(visit_keys(meta), KEY)
    return (keyed.groupBy("subject", "visit", "treat", "protocol")
            .agg(F.count(F.lit(1)).alias("n_stays"), F.sum("minutes").alias("minutes"),
                 F.try_divide(F.sum("ee_sum"), F.sum("ee_n")).alias("mean_ee_kcal_min")))


# ---- jobs over landed tables -------------------------------------------------------


def protocol_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol_episodes(preprocess_cohort(spark, data_dir))


def protocol_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol_segments(preprocess_cohort(spark, data_dir))


def protocol_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol_blocks(preprocess_cohort(spark, data_dir))


def protocol_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol_envelope(preprocess_cohort(spark, data_dir))


def window_after_onset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_after_onset(preprocess_cohort(spark, data_dir))


def meal_response_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return meal_response_curve(preprocess_cohort(spark, data_dir))


def extract_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_episodes(preprocess_cohort(spark, data_dir))


def compare_meal_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_meal_responses(preprocess_cohort(spark, data_dir))


def energy_by_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_by_activity(preprocess_cohort(spark, data_dir))


def subject_visit_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_visit_summary(preprocess_cohort(spark, data_dir), read_table(spark, data_dir, "session_meta"))


def daily_energy_expenditure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_energy_expenditure(preprocess_cohort(spark, data_dir))


def episode_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return episode_status(preprocess_cohort(spark, data_dir))


def episode_interference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return episode_interference(preprocess_cohort(spark, data_dir))

"""Runs of a categorical series (protocol episodes) and windows anchored at their onsets.

All operators take the series key and ordering as parameters and use only windows
partitioned by that key, so on input already partitioned by the key (the output of the
preprocessing run is) they add no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

KEY = ("session_id", "room")
ORDER = ("ts", "line_no")


def _ordered(key: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*key).orderBy(*order)


def with_runs(df: DataFrame, value: str = "protocol", key: Sequence[str] = KEY,
              order: Sequence[str] = ORDER) -> DataFrame:
    """Adds ``_rn`` (row number), ``_change`` (first row of a run) and ``_run`` (run
    number from 1). A run is a maximal stretch of consecutive rows with one value; the
    first row always opens one."""
    w = _ordered(key, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(value).over(w)
    change = F.row_number().over(w) == 1
    change = change | ~prev.eqNullSafe(F.col(value))
    return (df.withColumn("_rn", F.row_number().over(w))
            .withColumn("_change", change)
            .withColumn("_run", F.sum(F.col("_change").cast("int")).over(running)))


def run_table(df: DataFrame, value: str = "protocol", key: Sequence[str] = KEY,
              order: Sequence[str] = ORDER, time: str = "ts", minutes: str = "relative_time_min") -> DataFrame:
    """One row per run: ``run``, value, ``start`` (first time), ``next_start`` (time of the
    first row after the run, NULL when the run is open), ``start_min``, ``next_start_min``,
    ``series_last_min``, ``n_rows`` and ``occurrence`` (per value, from 1 by start)."""
    runs = with_runs(df, value, key, order)
    agg = runs.groupBy(*key, "_run").agg(
        F.first(value).alias(value),
        F.min_by(F.col(time), F.col("_rn")).alias("start"),
        F.min_by(F.col(minutes), F.col("_rn")).alias("start_min"),
        F.max_by(F.col(minutes), F.col("_rn")).alias("last_min"),
        F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*key).orderBy("_run")
    whole = Window.partitionBy(*key)
    by_value = Window.partitionBy(*key, value).orderBy("_run")
    return (agg.withColumn("next_start", F.lead("start").over(w))
            .withColumn("next_start_min", F.lead("start_min").over(w))
            .withColumn("series_last_min", F.max_by("last_min", "_run").over(whole))
            .withColumn("occurrence", F.row_number().over(by_value))
            .withColumnRenamed("_run", "run"))


def onsets(df: DataFrame, target: int, value: str = "protocol", key: Sequence[str] = KEY,
           order: Sequence[str] = ORDER) -> DataFrame:
    """Adds ``_rn``, ``_onset`` (row with the target value whose previous row has another,
    or the first row when it has the target) and ``_onset_no`` (running count)."""
    w = _ordered(key, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onset = (F.col(value) == target) & ~F.coalesce(F.lag(value).over(w) == target, F.lit(False))
    return (df.withColumn("_rn", F.row_number().over(w))
            .withColumn("_onset", F.coalesce(onset, F.lit(False)))
            .withColumn("_onset_no", F.sum(F.col("_onset").cast("int")).over(running)))


def rows_after_onset(df: DataFrame, target: int, nth: int = 1, length: int = 60,
                     value: str = "protocol", key: Sequence[str] = KEY,
                     order: Sequence[str] = ORDER) -> DataFrame:
    """Rows at offsets ``0 .. length-1`` from the ``nth`` onset of ``target`` per series,
    whatever follows; ``offset`` counts rows. Series with fewer onsets give none."""
    marked = onsets(df, target, value, key, order)
    whole = Window.partitionBy(*key)
    anchor = F.min(F.when(F.col("_onset") & (F.col("_onset_no") == nth), F.col("_rn"))).over(whole)
    return (marked.withColumn("_anchor", anchor)
            .where(F.col("_anchor").isNotNull() & (F.col("_rn") >= F.col("_anchor"))
                   & (F.col("_rn") < F.col("_anchor") + length))
            .withColumn("offset", (F.col("_rn") - F.col("_anchor")).cast("int")))


def onset_windows(df: DataFrame, target: int, length: int = 60, value: str = "protocol",
                  key: Sequence[str] = KEY, order: Sequence[str] = ORDER,
                  windows: Sequence[int] | None = None) -> DataFrame:
    """Every (row, onset) pair with the row within ``length`` rows from the onset:
    adds ``window_no`` (which onset) and ``offset``. A row near two onsets appears once
    per onset. Onsets are counted along the series, so the count at a row and ``length`` rows
    before it tell which windows hold the row; a window starts at its first row."""
    marked = onsets(df, target, value, key, order)
    behind = F.lag("_onset_no", length, 0).over(_ordered(key, order))
    near = marked.withColumn("_behind", behind).where(F.col("_onset_no") > F.col("_behind"))
    if windows is not None:
        near = near.where((F.col("_behind") < max(windows)) & (F.col("_onset_no") >= min(windows)))
    out = near.withColumn("window_no", F.explode(F.sequence(
        (F.col("_behind") + 1).cast("int"), F.col("_onset_no").cast("int"))))
    if windows is not None:
        out = out.where(F.col("window_no").isin(list(windows)))
    first = F.min("_rn").over(Window.partitionBy(*key, "window_no"))
    return out.withColumn("offset", (F.col("_rn") - first).cast("int")).drop("_behind")


def slice_run(df: DataFrame, target: int, nth: int = 1, add_start_min: float = 0.0,
              add_end_min: float = 0.0, value: str = "protocol", key: Sequence[str] = KEY,
              order: Sequence[str] = ORDER, time: str = "ts") -> DataFrame:
    """Rows of the ``nth`` run of ``target``, from its first row to the first row after
    it (or the series' last row when the run is open), padded by minutes on each side;
    the padding cannot leave the series. Adds ``_slice_start``/``_slice_end``."""
    runs = with_runs(df, value, key, order)
    whole = Window.partitionBy(*key)
    running = _ordered(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_of_target = F.col("_change") & (F.col(value) == target)
    occ = F.sum(first_of_target.cast("int")).over(running)
    runs = runs.withColumn("_occ", occ)
    run_no = F.min(F.when(first_of_target & (F.col("_occ") == nth), F.col("_run"))).over(whole)
    runs = runs.withColumn("_target_run", run_no)
    start = F.min(F.when(F.col("_run") == F.col("_target_run"), F.col(time))).over(whole)
    after = F.min(F.when(F.col("_run") == F.col("_target_run") + 1, F.col(time))).over(whole)
    end = F.coalesce(after, F.max(time).over(whole))
    return (runs.withColumn("_slice_start", start).withColumn("_slice_end", end)
            .where(F.col("_target_run").isNotNull())
            .where((F.col(time) >= F.timestamp_add("MICROSECOND", -_micros(add_start_min), F.col("_slice_start")))
                   & (F.col(time) <= F.timestamp_add("MICROSECOND", _micros(add_end_min), F.col("_slice_end")))))


def gap_blocks(df: DataFrame, position: str, gap: float, key: Sequence[str],
               order: Sequence[str]) -> DataFrame:
    """Adds ``block``: a new block starts at the first row and wherever ``position``
    exceeds the previous row's by more than ``gap``."""
    w = Window.partitionBy(*key).orderBy(*order)
    prev = F.lag(position).over(w)
    opens = prev.isNull() | (F.col(position) - prev > gap)
    return df.withColumn("_open", opens).withColumn(
        "block", F.sum(F.col("_open").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))


def _micros(minutes: float) -> Column:
    return F.lit(int(round(minutes * 60_000_000)))

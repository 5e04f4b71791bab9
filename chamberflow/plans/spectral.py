"""Spectral jobs on the respiratory exchange ratio of each series: demeaning, the
discrete Fourier spectrum, its peaks, and band-pass, notch and low-pass rebuilds.

A Fourier transform needs the whole series in order, so there a series is handed to Python: ``groupBy(session_id, room).applyInPandas`` with numpy's FFT.
A group is one stay of one room (a bounded number of minutes), never a subject or the
cohort, so group size does not grow with the data. Whether a series qualifies (no missing
ratio, at least four rows, every step 60 s) is decided with Spark windows first, and only
qualifying series reach Python. Frequencies are in cycles per hour: bin ``k`` of ``N``
stands for ``60k/N`` when ``2k < N`` and ``60(k - N)/N`` otherwise.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chamberflow.plans.preprocess import preprocess_cohort

# Ship this module's functions to Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["session_id", "room"]
STEP_S = 60
MIN_ROWS = 4

SPECTRUM_SCHEMA = "session_id long, room int, bin int, freq_cph double, re double, im double, magnitude double"
PEAKS_SCHEMA = "session_id long, room int, rank int, bin int, freq_cph double, magnitude double"
FILTERED_SCHEMA = "session_id long, room int, line_no int, y double"


def series_checks(series: DataFrame, value: str = "rer") -> DataFrame:
    """Adds per-series ``_n`` (rows), ``_n_null`` (missing ``value``) and ``_n_bad``
    (consecutive pairs by ``(ts, line_no)`` not 60 s apart) as window columns."""
    ordered = Window.partitionBy(*KEY).orderBy("ts", "line_no")
    whole = Window.partitionBy(*KEY)
    step = F.timestamp_diff("SECOND", F.lag("ts").over(ordered), F.col("ts"))
    exact = F.timestamp_diff("MICROSECOND", F.lag("ts").over(ordered), F.col("ts")) == STEP_S * 1_000_000
    bad = F.when(step.isNotNull() & ~exact, 1).otherwise(0)
    return (series.withColumn("_bad", bad)
            .withColumn("_n", F.count(F.lit(1)).over(whole))
            .withColumn("_n_null", F.count(F.when(F.col(value).isNull(), 1)).over(whole))
            .withColumn("_n_bad", F.sum("_bad").over(whole)))


def qualifying(series: DataFrame, value: str = "rer") -> DataFrame:
    checked = series_checks(series, value)
    return (checked.where((F.col("_n") >= MIN_ROWS) & (F.col("_n_null") == 0) & (F.col("_n_bad") == 0))
            .select(*KEY, "line_no", "ts", F.col(value).alias("value")))


def spectral_gap_report(series: DataFrame, value: str = "rer") -> DataFrame:
    """Series that spectral jobs skip, with counts and the first failing reason."""
    ordered = Window.partitionBy(*KEY).orderBy("ts", "line_no")
    exact = F.timestamp_diff("MICROSECOND", F.lag("ts").over(ordered), F.col("ts")) == STEP_S * 1_000_000
    stepped = series.withColumn("_bad", F.when(F.lag("ts").over(ordered).isNotNull() & ~exact, 1).otherwise(0))
    per = stepped.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count(F.when(F.col(value).isNull(), 1)).alias("n_null_rer"),
                                    F.sum("_bad").cast("bigint").alias("n_bad_steps"))
    reason = (F.when(F.col("n_rows") < MIN_ROWS, "short").when(F.col("n_null_rer") > 0, "null_rer")
              .when(F.col("n_bad_steps") > 0, "irregular"))
    return per.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ---- per-series numpy work ---------------------------------------------------------


def signed_frequency(n: int) -> np.ndarray:
    k = np.arange(n)
    return np.where(2 * k < n, 60.0 * k / n, 60.0 * (k - n) / n)


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["ts", "line_no"], kind="mergesort").reset_index(drop=True)


def _demeaned(pdf: pd.DataFrame) -> np.ndarray:
    x = pdf["value"].to_numpy(dtype="float64")
    return x - x.mean()


def find_peaks(magnitude: np.ndarray, height: float) -> np.ndarray:
    """Local maxima (not the first or last bin) at least ``height`` high; a flat top
    bordered by lower values on both sides counts once, at its middle rounded down."""
    peaks = []
    i, h = 1, len(magnitude)
    while i < h - 1:
        if magnitude[i - 1] < magnitude[i]:
            j = i
            while j + 1 < h - 1 and magnitude[j + 1] == magnitude[i]:
                j += 1
            if magnitude[j + 1] < magnitude[i]:
                mid = (i + j) // 2
                if magnitude[mid] >= height:
                    peaks.append(mid)
                i = j + 1
                continue
            i = j + 1
            continue
        i += 1
    return np.asarray(peaks, dtype="int64")


def _key_frame(pdf: pd.DataFrame, n: int) -> dict:
    return {"session_id": np.full(n, pdf["session_id"].iloc[0], dtype="int64"),
            "room": np.full(n, pdf["room"].iloc[0], dtype="int32")}


def _half_spectrum(x: np.ndarray):
    n = len(x)
    spec = np.fft.fft(x)
    half = n // 2
    return spec, half, 60.0 * np.arange(half) / n


def _peaks_of(x: np.ndarray, height: float):
    spec, half, freq = _half_spectrum(x)
    mag = np.abs(spec[:half])
    return find_peaks(mag, height), freq, mag


def _rebuilt(pdf: pd.DataFrame, spec: np.ndarray, keep: np.ndarray) -> pd.DataFrame:
    y = np.fft.ifft(np.where(keep, spec, 0)).real
    out = _key_frame(pdf, len(pdf))
    out.update(line_no=pdf["line_no"].to_numpy(dtype="int32"), y=y)
    return pd.DataFrame(out)


@dataclass(frozen=True)
class SpectralParams:
    """``height``/``nth``: peak selection; ``bandwidth`` and ``symmetric`` for the
    band-pass; ``notch_freq``/``notch_bandwidth``/``notch_symmetric`` for the notch;
    ``cutoff`` for the low-pass (always both sides)."""

    height: float = 20.0
    nth: int = 8
    target: float | None = None
    bandwidth: float = 0.1
    symmetric: bool = False
    notch_freq: float = 0.54
    notch_bandwidth: float = 0.2
    notch_symmetric: bool = False
    cutoff: float = 0.8


def _spectrum_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _ordered(pdf)
    spec, half, freq = _half_spectrum(_demeaned(pdf))
    out = _key_frame(pdf, half)
    out.update(bin=np.arange(half, dtype="int32"), freq_cph=freq, re=spec[:half].real, im=spec[:half].imag,
               magnitude=np.abs(spec[:half]))
    return pd.DataFrame(out)


def _peaks_fn(params: SpectralParams):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        peaks, freq, mag = _peaks_of(_demeaned(pdf), params.height)
        out = _key_frame(pdf, len(peaks))
        out.update(rank=np.arange(1, len(peaks) + 1, dtype="int32"), bin=peaks.astype("int32"),
                   freq_cph=freq[peaks], magnitude=mag[peaks])
        return pd.DataFrame(out)
    return fn


def _band_pass_fn(params: SpectralParams):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        x = _demeaned(pdf)
        n = len(x)
        spec, half, freq = _half_spectrum(x)
        target = params.target
        if target is None:
            peaks = find_peaks(np.abs(spec[:half]), params.height)
            if len(peaks) < params.nth:
                return pd.DataFrame({c: [] for c in ("session_id", "room", "line_no", "y")})
            target = freq[peaks[params.nth - 1]]
        k = np.arange(n)
        keep = (k < half) & (np.abs(60.0 * k / n - target) <= params.bandwidth)
        if params.symmetric:
            mirrored = np.zeros(n, dtype=bool)
            mirrored[(n - k[keep]) % n] = True
            keep = keep | mirrored
        return _rebuilt(pdf, spec, keep)
    return fn


def _notch_fn(params: SpectralParams):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        x = _demeaned(pdf)
        spec = np.fft.fft(x)
        f = signed_frequency(len(x))
        lo, hi = params.notch_freq - params.notch_bandwidth, params.notch_freq + params.notch_bandwidth
        drop = (f >= lo) & (f <= hi)
        if params.notch_symmetric:
            drop = drop | ((-f >= lo) & (-f <= hi))
        return _rebuilt(pdf, spec, ~drop)
    return fn


def _low_pass_fn(params: SpectralParams):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        x = _demeaned(pdf)
        spec = np.fft.fft(x)
        return _rebuilt(pdf, spec, np.abs(signed_frequency(len(x))) <= params.cutoff)
    return fn


def _per_series(series: DataFrame, fn, schema: str, value: str = "rer") -> DataFrame:
    return qualifying(series, value).groupBy(*KEY).applyInPandas(fn, schema)


def demean(series: DataFrame, value: str = "rer") -> DataFrame:
    """Each qualifying sample's position ``t`` in its series and its distance ``x`` from the series mean."""
    series_window = Window.partitionBy(*KEY)
    t = F.row_number().over(series_window.orderBy("ts", "line_no")) - 1
    return qualifying(series, value).select(*KEY, "line_no", t.alias("t"),
                                            (F.col("value") - F.avg("value").over(series_window)).alias("x"))


def spectrum(series: DataFrame, value: str = "rer") -> DataFrame:
    return _per_series(series, _spectrum_fn, SPECTRUM_SCHEMA, value)


def spectral_peaks(series: DataFrame, params: SpectralParams = SpectralParams(), value: str = "rer") -> DataFrame:
    return _per_series(series, _peaks_fn(params), PEAKS_SCHEMA, value)


def nth_peak(series: DataFrame, params: SpectralParams = SpectralParams(), value: str = "rer") -> DataFrame:
    return (spectral_peaks(series, params, value).where(F.col("rank") == params.nth)
            .select(*KEY, "bin", "freq_cph", "magnitude"))


def band_pass(series: DataFrame, params: SpectralParams = SpectralParams(), value: str = "rer") -> DataFrame:
    return _per_series(series, _band_pass_fn(params), FILTERED_SCHEMA, value)


def notch(series: DataFrame, params: SpectralParams = SpectralParams(), value: str = "rer") -> DataFrame:
    return _per_series(series, _notch_fn(params), FILTERED_SCHEMA, value)


def low_pass(series: DataFrame, params: SpectralParams = SpectralParams(), value: str = "rer") -> DataFrame:
    return _per_series(series, _low_pass_fn(params), FILTERED_SCHEMA, value)


# ---- jobs over landed tables -------------------------------------------------------


def demean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demean(preprocess_cohort(spark, data_dir))


def spectrum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectrum(preprocess_cohort(spark, data_dir))


def spectral_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral_peaks(preprocess_cohort(spark, data_dir))


def nth_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nth_peak(preprocess_cohort(spark, data_dir))


def band_pass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_pass(preprocess_cohort(spark, data_dir))


def notch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return notch(preprocess_cohort(spark, data_dir))


def low_pass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_pass(preprocess_cohort(spark, data_dir))


def spectral_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral_gap_report(preprocess_cohort(spark, data_dir))

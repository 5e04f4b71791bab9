"""Spectral jobs, the paired t-test and run operators on small series built here,
checked against brute-force computations."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from chamberflow.functions import stats
from chamberflow.operators import runs as R
from chamberflow.plans import episodes, spectral

T0 = dt.datetime(2024, 3, 4, 20, 0, 0)


def _series(spark, values, session=1, room=1, protocol=None, step_s=60, line_offset=0):
    rows = []
    for i, v in enumerate(values):
        p = None if protocol is None else int(protocol[i])
        rows.append((session, room, i + 1 + line_offset, T0 + dt.timedelta(seconds=step_s * i), float(v), float(v),
                     i * step_s / 60.0, p))
    return spark.createDataFrame(rows, "session_id long, room int, line_no int, ts timestamp_ntz, rer double, "
                                       "ee_kcal_min double, relative_time_min double, protocol int")


def test_spectrum_known_magnitudes(spark):
    t = np.arange(240)
    x = np.sin(2 * np.pi * 0.5 * t / 60) + 0.5 * np.sin(2 * np.pi * 3 * t / 60) + 0.9
    spec = {r.bin: r for r in spectral.spectrum(_series(spark, x)).collect()}
    assert len(spec) == 120
    assert abs(spec[2].magnitude - 120) < 1e-6 and abs(spec[12].magnitude - 60) < 1e-6
    assert abs(spec[2].freq_cph - 0.5) < 1e-12 and abs(spec[0].magnitude) < 1e-9


def test_demean_and_rebuilds_match_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 97
    x = 0.85 + 0.05 * rng.standard_normal(n)
    df = _series(spark, x)
    xd = x - x.mean()
    k = np.arange(n)
    dft = np.array([np.sum(xd * np.exp(-2j * np.pi * kk * np.arange(n) / n)) for kk in k])
    f = np.where(2 * k < n, 60.0 * k / n, 60.0 * (k - n) / n)

    def rebuild(keep):
        return np.array([(np.sum(dft[keep] * np.exp(2j * np.pi * k[keep] * tt / n)) / n).real for tt in range(n)])

    demeaned = sorted(spectral.demean(df).collect(), key=lambda r: r.t)
    assert np.allclose([r.x for r in demeaned], xd)
    low = sorted(spectral.low_pass(df).collect(), key=lambda r: r.line_no)
    assert np.allclose([r.y for r in low], rebuild(np.abs(f) <= 0.8))
    notch = sorted(spectral.notch(df).collect(), key=lambda r: r.line_no)
    assert np.allclose([r.y for r in notch], rebuild(~((f >= 0.34) & (f <= 0.74))))
    params = spectral.SpectralParams(target=3.0, bandwidth=0.7)
    band = sorted(spectral.band_pass(df, params).collect(), key=lambda r: r.line_no)
    assert np.allclose([r.y for r in band], rebuild((k < n // 2) & (np.abs(60.0 * k / n - 3.0) <= 0.7)))


def test_series_that_cannot_be_transformed(spark):
    short = _series(spark, [0.8, 0.9, 0.85], session=1)
    gappy = _series(spark, [0.8, 0.9, 0.85, 0.8, 0.82], session=2, step_s=120)
    holed = _series(spark, [0.8, 0.9, 0.85, 0.8, 0.82], session=3).withColumn(
        "rer", pd_null_at_line(3))
    df = short.unionByName(gappy).unionByName(holed)
    reasons = {r.session_id: r.reason for r in spectral.spectral_gap_report(df).collect()}
    assert reasons == {1: "short", 2: "irregular", 3: "null_rer"}
    assert spectral.spectrum(df).count() == 0


def pd_null_at_line(n):
    from pyspark.sql import functions as F
    return F.when(F.col("line_no") == n, F.lit(None).cast("double")).otherwise(F.col("rer"))


def test_find_peaks_plateau_and_edges():
    m = np.array([5, 30, 30, 30, 2, 25, 1, 40, 40, 3, 50])
    assert spectral.find_peaks(m, 20).tolist() == [2, 5, 7]
    assert spectral.find_peaks(m, 26).tolist() == [2, 7]


def test_t_distribution_against_tables():
    assert abs(stats.t_critical(10) - 2.228138852) < 1e-6
    assert abs(stats.t_critical(1) - 12.70620474) < 1e-5
    assert abs(stats.t_two_sided_p(2.0, 10) - 0.07338803) < 1e-6
    assert abs(stats.t_two_sided_p(0.0, 5) - 1.0) < 1e-12


def test_paired_meal_test_matches_direct_formula(spark):
    protocol = [0] * 5 + [2] * 10 + [0] * 70 + [2] * 8 + [0] * 70
    rng = np.random.default_rng(3)
    values = 1.0 + rng.random(len(protocol))
    df = _series(spark, values, protocol=protocol)
    r = episodes.compare_meal_responses(df).first()
    a, b = values[5:65], values[85:145]
    d = a - b
    t = d.mean() / (d.std(ddof=1) / math.sqrt(len(d)))
    assert r.n == 60 and r.df == 59
    assert abs(r.mean_diff - d.mean()) < 1e-9 and abs(r.t - t) < 1e-9
    assert abs(r.p - stats.t_two_sided_p(t, 59)) < 1e-12
    half = stats.t_critical(59) * d.std(ddof=1) / math.sqrt(len(d))
    assert abs(r.ci_low - (d.mean() - half)) < 1e-9


def test_runs_segments_and_windows(spark):
    protocol = [2, 2, 0, 0, 2, 1, 1, 2]
    df = _series(spark, range(len(protocol)), protocol=protocol)
    eps = sorted((r.protocol, r.occurrence, r.n_rows, r.end_ts is None) for r in
                 episodes.protocol_episodes(df).collect())
    assert eps == [(0, 1, 2, False), (1, 1, 2, False), (2, 1, 2, False), (2, 2, 1, False), (2, 3, 1, True)]
    segs = sorted((r.seg, r.start_min, r.end_min) for r in episodes.protocol_segments(df).collect())
    assert segs == [(1, 0.0, 2.0), (2, 2.0, 4.0), (3, 4.0, 5.0), (4, 5.0, 7.0), (5, 7.0, 7.0)]
    win = sorted((r.offset, r.line_no) for r in episodes.window_after_onset(df, 2, 2, 3).collect())
    assert win == [(0, 5), (1, 6), (2, 7)]
    curve = {r.offset: r.n_windows for r in episodes.meal_response_curve(df, 2, 3).collect()}
    assert curve == {0: 3, 1: 2, 2: 2}
    sliced = episodes.extract_episodes(df, 2, 2, add_start=1.0, add_end=0.0).orderBy("line_no").collect()
    assert [r.line_no for r in sliced] == [4, 5, 6]
    assert sliced[0].relative_time_min == 0.0 and sliced[0].interference


def test_blocks_split_at_missing_minutes(spark):
    protocol = [1, 1, 1, 1, 1]
    df = _series(spark, range(5), protocol=protocol).where("line_no != 3")
    blocks = sorted((r.block, r.first_min, r.last_min) for r in episodes.protocol_blocks(df).collect())
    assert blocks == [(1, 0.0, 1.0), (2, 3.0, 4.0)]


def _slice_brute(protocols, target, nth):
    """Indices of the nth run of target up to and including the first row after it."""
    starts = [i for i, p in enumerate(protocols) if p == target and (i == 0 or protocols[i - 1] != target)]
    if len(starts) < nth:
        return None
    i = starts[nth - 1]
    j = i
    while j + 1 < len(protocols) and protocols[j + 1] == target:
        j += 1
    return list(range(i, min(j + 1, len(protocols) - 1) + 1))


def test_episode_interference_and_status_match_brute_force(spark):
    cases = {1: [0, 0, 2, 2, 1, 2, 0, 3, 3, 0], 2: [0, 2, 2, 2], 3: [0, 1, 1, 0], 4: [2, 4, 0, 2, 2, 3]}
    df = None
    for session, protocols in cases.items():
        part = _series(spark, [0.8] * len(protocols), session=session, protocol=protocols)
        df = part if df is None else df.unionByName(part)
    for nth in (1, 2):
        got = {r.session_id: r for r in episodes.episode_interference(df, protocol=2, nth=nth).collect()}
        status = {r.session_id: r.has_occurrence for r in episodes.episode_status(df, protocol=2, nth=nth).collect()}
        for session, protocols in cases.items():
            idx = _slice_brute(protocols, 2, nth)
            assert status[session] == (idx is not None)
            if idx is None:
                assert session not in got
                continue
            other = sorted({protocols[i] for i in idx} - {0, 2})
            assert got[session].n_rows == len(idx)
            assert list(got[session].other_protocols) == other
            assert got[session].interference == bool(other)


def test_relative_time_from_first_row_and_origin(spark):
    from chamberflow.operators.timeline import relative_time

    rows = [(1, 1, 1, T0 + dt.timedelta(seconds=90)), (1, 1, 2, T0 + dt.timedelta(seconds=30)),
            (2, 1, 1, T0 + dt.timedelta(minutes=5))]
    df = spark.createDataFrame(rows, "session_id long, room int, line_no int, ts timestamp_ntz")
    got = {(r.session_id, r.line_no): r.relative_time_min for r in relative_time(df).collect()}
    assert got == {(1, 1): 1.0, (1, 2): 0.0, (2, 1): 0.0}
    origin = (T0 + dt.timedelta(minutes=1)).strftime("%Y-%m-%d %H:%M:%S")
    got = {(r.session_id, r.line_no): r.relative_time_min for r in relative_time(df, origin).collect()}
    assert got == {(1, 1): 0.5, (1, 2): -0.5, (2, 1): 4.0}


def test_protocol_names_codes_and_labels(spark):
    from pyspark.sql import functions as F

    from chamberflow.functions.protocols import label_column, protocol_code

    assert [protocol_code(n) for n in ("normal", "sleep", "eat", "active", "ree")] == [0, 1, 2, 3, 4]
    assert protocol_code(7) == 7
    with pytest.raises(ValueError):
        protocol_code("lunch")
    df = spark.createDataFrame([(0,), (2,), (9,), (None,)], "protocol int")
    got = [r.l for r in df.select(label_column(F.col("protocol")).alias("l")).collect()]
    assert got == ["Normal", "Eating", None, None]
    got = [r.l for r in df.select(label_column(F.col("protocol"), {2: "Måltid"}).alias("l")).collect()]
    assert got == [None, "Måltid", None, None]
    s = _series(spark, [0.8] * 6, protocol=[0, 2, 2, 0, 2, 0])
    by_name = sorted(tuple(r) for r in episodes.extract_episodes(s, protocol="eat", nth=2).collect())
    by_code = sorted(tuple(r) for r in episodes.extract_episodes(s, protocol=2, nth=2).collect())
    assert by_name == by_code and len(by_name) == 2

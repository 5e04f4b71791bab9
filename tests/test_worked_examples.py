"""Small made-up inputs with the results worked out by hand."""

import datetime as dt
import re
from collections import Counter

import numpy as np
import pytest

from chamberflow.functions.notes import DEFAULT_RULES
from chamberflow.plans import episodes, notes as notes_plan, quality, spectral
from chamberflow.schema import MEASURES

DAY = dt.datetime(2024, 3, 4)
NOTES = "session_id long, note_no int, date_text string, time_text string, comment string"
SERIES = ("session_id long, room int, line_no int, subject_code string, ts timestamp_ntz, relative_time_min double, "
          "ee_kcal_min double, rer double, protocol int")


def at(hours, minutes=0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes)


def notes(spark, *rows):
    return spark.createDataFrame([(1, i, "03/04/24", time, text) for i, (time, text) in enumerate(rows, 1)], NOTES)


def series(spark, *rows, room=1):
    """Rows of (minute, energy, protocol)."""
    return spark.createDataFrame([(1, room, i, "AB01", at(8, m), float(m), e, 0.8, p) for i, (m, e, p) in enumerate(rows, 1)],
                                 SERIES)


def test_events_from_notes(spark):
    given = notes(spark, ("08:00:00", "08:02"), ("08:10:00", "start meal with beer"), ("08:20:00", "1 start meal 25:30"),
                  ("08:30:00", "2 godnat"), ("08:40:00", "urine collected"))
    found = {(r.room, r.event_ts): r.protocol for r in notes_plan.protocol_events(given, DEFAULT_RULES).collect()}
    assert found == {(1, at(8, 10)): 4, (2, at(8, 10)): 4,  # "beer" holds a keyword of the later rule
                     (1, at(5, 30)): 2,  # for room 1 only; the time found is 5:30
                     (2, at(8, 30)): 1}


def test_occupancy_of_each_room(spark):
    given = notes(spark, ("08:00:00", "1 enter"), ("08:05:00", "2 Enter"), ("09:00:00", "start meal"), ("20:00:00", "1 exit"),
                  ("20:10:00", "lunch outside"))
    found = {r.room: (r.start_ts, r.end_ts) for r in notes_plan.detect_occupancy(given).collect()}
    assert found == {1: (at(8), at(20)), 2: (at(8, 5), at(20, 10))}


def test_notes_that_no_rule_understands(spark):
    given = notes(spark, ("08:00:00", "08:02"), ("08:10:00", " Urine\t"), ("08:20:00", "urine"), ("08:30:00", "godnat"),
                  ("08:40:00", "09:00"), ("08:50:00", "  "), (None, "urine"))
    assert sorted(map(tuple, notes_plan.uncovered_notes(given, DEFAULT_RULES).collect())) == [
        ("", 1, 1), ("09:00", 1, 1), ("urine", 2, 1)]


def test_energy_for_a_day(spark):
    given = series(spark, (0, 1.0, 1), (1, 2.0, 0), (3, None, 0), (5, 4.0, 4))
    r = episodes.daily_energy_expenditure(given).first()
    assert (r.minutes, r.total_kcal, r.kcal_per_day) == (3.0, 5.0, 2400.0)
    assert (r.sleep_kcal_per_day, r.rest_kcal_per_day) == (1440.0, None)  # the last sample stands for no time


def test_extent_counts_copies_gaps_and_steps_back(spark):
    rows = [(1, 1, at(8)), (2, 2, at(8, 1)), (2, 2, at(8, 1)), (3, 5, at(8, 0))]
    given = spark.createDataFrame([(i, 1, 1, n, ts, " ab01") for i, n, ts in rows],
                                  "sample_id long, session_id long, room int, line_no int, ts timestamp_ntz, subject_id string")
    r = quality.series_extent(given).first()
    assert (r.n_delivered, r.n_rows, r.n_gaps, r.n_backsteps, r.subject) == (4, 3, 1, 1, "AB01")


def test_eighth_peak_and_the_band_around_it(spark):
    n, t = 240, np.arange(240)
    x = 1 + sum(0.5 * np.sin(2 * np.pi * k * t / n) for k in range(10, 90, 10))
    given = spark.createDataFrame([(1, 1, int(i), at(8, int(i)), float(v)) for i, v in zip(t, x)],
                                  "session_id long, room int, line_no int, ts timestamp_ntz, rer double")
    peak = spectral.nth_peak(given).first()
    assert (peak.bin, round(peak.freq_cph, 9), round(peak.magnitude, 6)) == (80, 20.0, 60.0)
    y = [r.y for r in spectral.band_pass(given).orderBy("line_no").collect()]
    assert np.allclose(y, 0.25 * np.sin(2 * np.pi * 80 * t / n))  # one side of the spectrum: half the amplitude
    both = spectral.band_pass(given, spectral.SpectralParams(symmetric=True)).orderBy("line_no").collect()
    assert np.allclose([r.y for r in both], 0.5 * np.sin(2 * np.pi * 80 * t / n))


ENERGY = "Energy Expenditure (kcal/min)"


def test_merging_sets_stays_small_enough_to_compile(spark, capsys):
    sets = ", ".join(f"{s} struct<{', '.join(f'{m}: double' for m in MEASURES)}>" for s in ("s1", "s2"))
    given = spark.createDataFrame([(1, 1, 1, (1.0,) * 14, (None, float("nan")) * 7)], f"sample_id long, session_id long, room int, {sets}")
    merged = quality.combine_sets(given)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is written only when the plan runs
    try:
        merged.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods and never compiles them
    assert {tuple(r[2:]) for r in merged.collect()} == {(None, 1.0, 1.0, 1.0, None)}


def test_only_samples_with_copies_are_shuffled_to_merge_sets(spark):
    rows = [(i, i // 100, 1, (i / 10,), (i / 5,)) for i in range(1000)]
    odd = [(None, 1, 1, (1.0,), (None,)), (None, 1, 1, (1.0,), (None,)), (None, None, 1, (3.0,), (3.0,)),  # ids may be missing
           (7, 0, 1, (0.7,), (1.4,)), (7, 0, 1, (0.7,), (1.4,)), (8, 5, 2, (9.0,), (float("nan"),))]  # 8 is in two series
    sets = ", ".join(f"{s} struct<{', '.join(f'{m}: double' for m in MEASURES)}>" for s in ("s1", "s2"))
    given = spark.createDataFrame([(*r[:3], *(s * len(MEASURES) for s in r[3:])) for r in rows + odd],
                                  f"sample_id long, session_id long, room int, {sets}")
    single, others = quality.split_by_copies(given)
    assert single.count() + others.count() == 1006 and others.count() < 20
    found = quality.combine_sets(given).where("measure = 'vo2'")
    assert found.count() == 1003
    assert Counter((r.sample_id, r.mean, r.max) for r in found.where("sample_id is null or sample_id in (7, 8, 9)").collect()) == Counter([
        (None, None, 1.0), (None, 3.0, 3.0), (7, (0.7 + 1.4) / 2, 1.4), (8, (0.8 + 1.6) / 2, 1.6), (8, None, 9.0),
        (9, (0.9 + 1.8) / 2, 1.8)])
    assert quality.combine_sets(given.limit(0)).count() == 0

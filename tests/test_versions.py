"""Versioned tables after many writes, and what decides labels and codes. All rows are made up for the tests."""

import tempfile

from chamberflow.functions.notes import DEFAULT_RULES
from chamberflow.plans import notes as notes_plan
from chamberflow.plans.preprocess import preprocess
from test_deliveries import headers, notes, samples


def test_manual_codes_come_first_and_need_no_header(spark):
    rows = samples(spark, 1, [1]).unionByName(samples(spark, 2, [1])).unionByName(samples(spark, 3, [1]))
    codes = spark.createDataFrame([(1, 1, "0012"), (3, 1, " x"), (2, 1, None), (2, 2, "other room")], "session_id long, room int, code string")
    for meta, second in ((headers(spark, "A", "B"), "B"), (None, None)):
        found = preprocess(rows, meta, None, DEFAULT_RULES, codes=codes).collect()
        assert {r.session_id: r.subject_code for r in found} == {1: "0012", 2: second, 3: " x"}


def test_events_moved_by_over_half_a_day_are_marked(spark):
    given = notes(spark, (1, 1, "03/04/24", "00:10:00", "start meal 23:50"), (1, 2, "03/04/24", "08:00:00", "start meal 07:30"),
                  (1, 3, "03/04/24", "12:00:00", "start exercise"))
    found = notes_plan.events_with_drift(given, DEFAULT_RULES).where("room = 1").collect()
    assert {r.note_no: r.large_shift for r in found} == {1: True, 2: False, 3: False}

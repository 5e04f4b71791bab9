"""The refresh keeps one complete copy of each session, however its files arrive; and the notes, bounds and clock
readings that decide what a series holds. All rows are made up for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from chamberflow.functions.notes import DEFAULT_RULES
from chamberflow.plans import notes as notes_plan
from chamberflow.plans.preprocess import PreprocessOptions, preprocess
from chamberflow.schema import MEASURES
from chamberflow.streaming.refresh import LANDED, newest_delivery, refresh

T0 = dt.datetime(2024, 3, 4, 20, 0, 0)
SET = "struct<" + ",".join(f"{m}:double" for m in MEASURES) + ">"
SAMPLES = f"sample_id long, session_id long, room int, line_no int, ts timestamp_ntz, subject_id string, s1 {SET}, s2 {SET}"
META = ("meta_id long, session_id long, room int, subject_id string, comments string, source_file string, "
        "export_stamp string, attributes array<struct<key:string,value:string>>")
NOTES = "note_id long, session_id long, note_no int, date_text string, time_text string, comment string"


def samples(spark, session, lines):
    values = tuple(1.0 for _ in MEASURES)
    return spark.createDataFrame([(session * 1000 + i, session, 1, i, T0 + dt.timedelta(minutes=i), "x", values, values)
                                  for i in lines], SAMPLES)


def headers(spark, *codes):
    return spark.createDataFrame([(i, i, 1, code, None, "f.txt", "202403042000", []) for i, code in enumerate(codes, 1)], META)


def notes(spark, *rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], NOTES)


def test_refresh_keeps_one_complete_copy_of_each_session(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    landing, out, ckpt, none = (os.path.join(root, n) for n in ("landing", "series", "checkpoint", "notes"))
    notes(spark).write.parquet(none)

    def run(meta, notes_path=none, **options):
        path = tempfile.mkdtemp(prefix="meta-", dir=root) + "/meta"
        meta.write.parquet(path)
        df = refresh(spark, landing, samples(spark, 1, [1]).schema, path, notes_path, DEFAULT_RULES, out, ckpt, **options)
        return sorted((r.session_id, r.line_no, r.subject_code) for r in df.collect())

    for part in (range(1, 4), range(4, 7)):  # one session in two files, one file in each batch
        samples(spark, 1, part).coalesce(1).write.mode("append").parquet(f"{landing}/delivery=1")
    samples(spark, 2, range(1, 3)).coalesce(1).write.mode("append").parquet(f"{landing}/delivery=1")
    first = run(headers(spark, "AB01", "CD02"), max_files_per_trigger=1)
    assert [r[:2] for r in first] == [(1, i) for i in range(1, 7)] + [(2, 1), (2, 2)]

    samples(spark, 1, range(1, 5)).write.parquet(f"{landing}/delivery=2")  # shorter, with a corrected subject
    second = run(headers(spark, "ZZ09", "CD02"))
    assert [r[:2] for r in second] == [(1, i) for i in range(1, 5)] + [(2, 1), (2, 2)]
    assert {r[2] for r in second if r[0] == 1}.isdisjoint({r[2] for r in first if r[0] == 1})

    left = os.path.join(root, "left")  # the participant entered after the last sample
    notes(spark, (2, 1, "03/05/24", "10:00:00", "enter chamber")).write.parquet(left)
    samples(spark, 2, range(1, 3)).write.parquet(f"{landing}/delivery=3")
    assert [r[:2] for r in run(headers(spark, "ZZ09", "CD02"), left)] == [(1, i) for i in range(1, 5)]


def test_only_rows_of_files_with_outdated_sessions_are_compared_with_the_list(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    listed = []
    for delivery, held in ((1, (1, 2)), (2, (1,)), (3, (3, None))):
        rows = samples(spark, held[0], range(delivery))
        for session in held[1:]:
            more = samples(spark, session or 9, range(delivery))
            rows = rows.unionByName(more if session else more.withColumn("session_id", F.lit(None).cast("long")))
        rows.coalesce(1).write.parquet(f"{root}/delivery={delivery}")
        file, = {r.f for r in spark.read.parquet(f"{root}/delivery={delivery}").select(F.col("_metadata.file_path").alias("f")).collect()}
        listed += [(session, file, delivery) for session in held]
    landed = spark.createDataFrame(listed * 2, LANDED)  # a batch that was redone lists its files twice

    def found(*sessions):
        df = newest_delivery(spark, landed, samples(spark, 1, [1]).schema, spark.createDataFrame([(s,) for s in sessions], "session_id long"))
        return sorted((r.session_id, r.line_no) for r in df.collect()), "Join" in df._jdf.queryExecution().toString()

    assert found(1) == ([(1, 0), (1, 1)], False)
    assert found(1, 2) == ([(1, 0), (1, 1), (2, 0)], True)
    assert found(3, None) == ([(3, 0), (3, 1), (3, 2)], True)


def test_a_session_with_only_incomplete_notes_is_at_rest(spark):
    given = notes(spark, (1, 1, "03/04/24", None, "start meal"), (1, 2, "03/04/24", "20:01:00", None))
    both = samples(spark, 1, [1]).unionByName(samples(spark, 2, [1]))
    found = preprocess(both, headers(spark, "A", "B"), given, DEFAULT_RULES).collect()
    assert {r.session_id: r.protocol for r in found} == {1: 0, 2: None}


def test_explicit_bounds_hold_for_series_without_header_or_notes(spark):
    found = preprocess(samples(spark, 5, range(1, 10)), headers(spark, "A"), None, DEFAULT_RULES,
                       PreprocessOptions(start="2024-03-04 20:03:00", end="2024-03-04 20:05:00"))
    assert sorted(r.line_no for r in found.collect()) == [3, 4, 5]


def test_only_whole_valid_clock_readings_give_a_drift(spark):
    readings = ["10:15", "10:15:30", "10:15:60", "10:15\n", "25:10", "10:15 x"]
    given = notes(spark, *[(i, 1, "03/04/24", "10:10:00", c) for i, c in enumerate(readings)])
    found = {r.session_id: r.drift_s for r in notes_plan.clock_drift(given).collect()}
    assert [found.get(i) or None for i in range(6)] == [300, 330, None, None, None, None]


def test_series_bring_their_drift_and_long_code(spark):
    rows = samples(spark, 1, [1]).unionByName(samples(spark, 2, [1]))
    given = notes(spark, (1, 1, "03/04/24", "19:59:00", "20:00:30"))
    by_hand = spark.createDataFrame([(1, 1, "own")], "session_id long, room int, code string")
    for codes, first in ((None, "A"), (by_hand, "own")):
        found = preprocess(rows, headers(spark, "A", "B"), given, DEFAULT_RULES, codes=codes, info_columns=["drift_s", "code_id_comment"])
        assert {(r.session_id, r.subject_code, r.drift_s, r.code_id_comment) for r in found.collect()} == {
            (1, first, 90, "A_NA"), (2, "B", None, "B_NA")}

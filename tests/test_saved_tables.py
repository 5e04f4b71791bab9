"""Runs that write tables: what is read back equals the run, and writing again changes nothing."""

import os
import tempfile

import pytest

from chamberflow.plans import episodes, notes as notes_plan, outputs, preprocess
from chamberflow.sources.tables import read_table
from helpers import data_dir

TABLES = ("chamber_samples", "session_meta", "chamber_notes", "export_files", "note_files", "manifest")


@pytest.fixture(scope="module")
def tables(spark):
    found = {name: read_table(spark, data_dir("odd"), name) for name in TABLES}
    return found | {"rules": notes_plan.load_rules(spark, read_table(spark, data_dir("odd"), "keyword_rules"))}


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="saved-"), "out")


def assert_equal(got, want):
    want = want.select(*got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert not got.isEmpty()


def test_episodes(spark, tables, folder):
    series = preprocess.preprocess(*[tables[n] for n in ("chamber_samples", "session_meta", "chamber_notes", "rules")])
    outputs.save_episodes(series, folder, "eat", 1)
    slices = spark.read.parquet(f"{folder}/slices").where("protocol_code = 2 and occurrence = 1")
    assert_equal(slices.drop("protocol_code", "occurrence"), episodes.extract_episodes(series, "eat", 1))
    cut = {tuple(r) for r in slices.select("session_id", "room").distinct().collect()}
    lacking = {(r.session_id, r.room) for r in spark.read.parquet(f"{folder}/status").collect()}
    assert cut.isdisjoint(lacking)

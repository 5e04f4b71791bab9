"""Runs that write their results: landed files, the main run, runs from raw files, and episodes.

Each function takes the folder to write to and fills one table for each kind of result. Running it
again replaces what it wrote for the same sessions or files and leaves the rest alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from chamberflow.functions.protocols import protocol_code
from chamberflow.plans import episodes, glucose as G, notes as notes_plan, raw
from chamberflow.plans.preprocess import PreprocessOptions, preprocess, subject_codes
from chamberflow.plans.temperature import temperature_study
from chamberflow.session import shared_dir
from chamberflow.sinks.files import write_header_files, write_series_files
from chamberflow.sinks.series import read_versions, write_episode_slices, write_series, write_versions
from chamberflow.sources import catalog as C, exports as X, note_logs as L, wearables as B
from chamberflow.sources.tables import read_table


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, computed once for several writes. A lost executor's part is computed again."""
    df = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def _own_folder(spark: SparkSession, label: str) -> str:
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


# ---- headers -----------------------------------------------------------------------


def last_values(headers: DataFrame, key: list[str]) -> DataFrame:
    """``attributes`` as rows (key, attribute, value): the last value of each header key."""
    cells = headers.select(*key, F.posexplode("attributes").alias("pos", "cell")).where(F.col("cell.key").isNotNull())
    return cells.groupBy(*key, F.col("cell.key").alias("attribute")).agg(F.max_by("cell.value", "pos").alias("value"))


def header_attributes(meta: DataFrame) -> DataFrame:
    """One row per header key. Of a repeated key the last value counts; entries without a key are left out."""
    coded = subject_codes(meta).select("session_id", "room", "subject_code")
    last = last_values(meta, ["session_id", "room"])
    return last.join(coded, ["session_id", "room"]).select("session_id", "room", "attribute", "subject_code", "value")


def write_metadata(meta: DataFrame, path: str) -> None:
    """Write every header, filed by subject code; a session written before is replaced."""
    write_versions(header_attributes(meta), path, "session_id", "subject_code", meta.select("session_id"))


# ---- landing -----------------------------------------------------------------------


def land_exports(files: DataFrame, path: str) -> None:
    """Write ``samples``, ``headers`` and ``rejects`` of raw exports, parsing each file once."""
    with _kept(X.parsed_exports(files)) as parsed:
        for name, table in (("samples", X.flat_samples(X.landed_samples(parsed))), ("headers", X.export_headers(parsed)),
                            ("rejects", X.export_rejects(parsed))):
            write_versions(table, f"{path}/{name}", "file_id", keys=files.select("file_id"))


def land_notes(files: DataFrame, path: str) -> None:
    """Write ``notes`` of raw note logs, and ``logs_without_notes``."""
    for name, table in (("notes", L.landed_notes(files)), ("logs_without_notes", L.logs_without_notes(files))):
        write_versions(table, f"{path}/{name}", "file_id", keys=files.select("file_id"))


def land_study(export_files: DataFrame, note_files: DataFrame, path: str) -> DataFrame:
    """Land all files under ``path`` and account for each: what the landed tables hold of it, or why nothing."""
    spark = export_files.sparkSession
    land_exports(export_files, path)
    land_notes(note_files, path)

    def extent(name: str) -> DataFrame:
        return read_versions(spark, f"{path}/{name}", "file_id").groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))

    rejects = read_versions(spark, f"{path}/rejects", "file_id").select("file_id", "reason")
    exports = (export_files.select(F.lit("export").alias("kind"), "file_id", "path")
               .join(rejects, "file_id", "left").join(extent("samples"), "file_id", "left"))
    logs = (note_files.select(F.lit("note_log").alias("kind"), "file_id", "path", F.lit(None).cast("string").alias("reason"))
            .join(extent("notes"), "file_id", "left"))
    status = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("n_rows").isNull(), "empty").otherwise("landed"))
    return exports.unionByName(logs).select(
        "kind", "file_id", "path", status.alias("status"), "reason",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "first_ts", "last_ts")


def land_wearables(monitor_files: DataFrame, sheets: DataFrame, path: str) -> DataFrame:
    """Land glucose monitor files and temperature sheets (path, content) under ``path`` as ``glucose``, ``temperature``
    and ``rejects``, and account for each file, each sheet by series: what the landed tables hold, or why nothing."""
    spark = monitor_files.sparkSession
    keyed = monitor_files.select("path", *G.file_keys(F.col("path")))
    no_keys = keyed.where(F.col("file_subject").isNull()).select("path", F.lit("no_keys").alias("reason"))
    for name, table, files in (("glucose", G.glucose_study(B.glucose_readings(monitor_files)), monitor_files),
                               ("temperature", temperature_study(B.temperature_points(sheets)), sheets),
                               ("rejects", no_keys, monitor_files)):
        write_versions(table, f"{path}/{name}", "path", keys=files.select("path"))

    def extent(name: str, series: str, value: str, minutes: str) -> DataFrame:
        return read_versions(spark, f"{path}/{name}", "path").groupBy("path", F.col(series).alias("series")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col(value).isNull(), 1)).alias("n_missing"),
            F.avg(value).alias("mean_value"), F.min(minutes).alias("first_min"), F.max(minutes).alias("last_min"))

    glucose = (keyed.select(F.lit("glucose").alias("kind"), "path", G.series_key(F.col("file_subject"), F.col("treat")).alias("series"))
               .join(read_versions(spark, f"{path}/rejects", "path"), "path", "left")
               .join(extent("glucose", "series_key", "glucose", "relative_time_min"), ["path", "series"], "left"))
    temperature = (B.sheet_series(sheets).distinct().select(F.lit("temperature").alias("kind"), "path", "series",
                                                            F.lit(None).cast("string").alias("reason"))
                   .join(extent("temperature", "series", "temp_c", "minutes"), ["path", "series"], "left"))
    status = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("n_rows").isNull(), "empty").otherwise("landed")
    return glucose.unionByName(temperature).select(
        "kind", "path", "series", status.alias("status"), "reason",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_missing")], "mean_value", "first_min", "last_min")


# ---- preprocessing runs ------------------------------------------------------------


def save_cohort(samples: DataFrame, meta: DataFrame, notes: DataFrame, rules, path: str,
                opts: PreprocessOptions = PreprocessOptions(), codes: DataFrame | None = None) -> None:
    """The main run: ``series``, ``metadata``, ``stays`` with each room's bounds and drift, and ``events``, whose
    ``large_shift`` marks those to check by hand. ``codes`` gives subject codes by hand."""
    sessions = samples.select("session_id")
    write_series(preprocess(samples, meta, notes, rules, opts, codes=codes), f"{path}/series", sessions=sessions)
    write_metadata(meta, f"{path}/metadata")
    events = notes_plan.events_with_drift(notes, rules, opts.regex_rules)
    write_versions(events, f"{path}/events", "session_id", keys=sessions)
    write_versions(notes_plan.occupancy_with_drift(notes), f"{path}/stays", "session_id", keys=sessions)


def _save_headers_and_rejects(export_files: DataFrame, path: str) -> None:
    with _kept(X.parsed_exports(export_files)) as parsed:
        for name, table in (("metadata", X.export_headers(parsed)), ("rejects", X.export_rejects(parsed))):
            write_versions(table, f"{path}/{name}", "file_id", keys=export_files.select("file_id"))


def save_paired_files(export_files: DataFrame, note_files: DataFrame, rules, path: str,
                      opts: PreprocessOptions = PreprocessOptions()) -> None:
    """Exports with their note logs: ``series``, ``metadata``, ``rejects``, and ``pairs``, which also lists
    exports and logs that stand alone."""
    write_versions(raw.preprocess_paired_files(export_files, note_files, rules, opts), f"{path}/series", "file_id",
                   "subject_code", export_files.select("file_id"))
    _save_headers_and_rejects(export_files, path)
    write_versions(C.pair_by_stamp(C.file_catalog(export_files, note_files)), f"{path}/pairs", "folder")


def save_records(export_files: DataFrame, path: str, opts: PreprocessOptions = PreprocessOptions()) -> None:
    """Exports named by record id: ``series``, and ``missing`` for ids without a valid export."""
    ids = export_files.where(F.col("record_id").isNotNull()).select("record_id")
    write_versions(raw.preprocess_records(export_files, opts), f"{path}/series", "record_id", "record_id", ids)
    write_versions(raw.records_without_export(export_files), f"{path}/missing", "record_id", keys=ids)


def save_manifest(manifest: DataFrame, export_files: DataFrame, note_files: DataFrame, rules, path: str,
                  opts: PreprocessOptions = PreprocessOptions(), fmt: str = "parquet") -> None:
    """A hand-kept list of files: ``series`` and ``metadata`` for each list row, ``rejects`` for invalid exports,
    and ``unknown_files`` for rows that name a file that does not exist.

    With ``fmt="csv"``, series are single CSV files with display names (read by ``read_series_files``), and headers
    also become a CSV table with a column for each header key.
    """
    entries = manifest.select("entry_id")
    exports, notes = raw.manifest_files(manifest, export_files, note_files)
    series = raw.preprocess_manifest(exports, notes, rules, opts)
    if fmt == "csv":
        write_series_files(series, path, "entry_id", entries)
    else:
        write_versions(series, f"{path}/series", "entry_id", "subject_code", entries)
    _save_headers_and_rejects(exports, path)
    if fmt == "csv":
        headers = read_versions(exports.sparkSession, f"{path}/metadata", "file_id")
        cells = last_values(headers, ["file_id", "room"]).withColumnRenamed("file_id", "entry_id")
        write_header_files(cells, path, "entry_id")
    unknown = raw.manifest_status(manifest, export_files, note_files).where(F.col("reason").isNotNull())
    write_versions(unknown.select("entry_id", "export_path", "note_path", "reason"), f"{path}/unknown_files", "entry_id",
                   keys=entries)


def save_episodes(series: DataFrame, path: str, protocol: int | str = episodes.MEAL, nth: int = 1,
                  add_start: float = 0.0, add_end: float = 0.0) -> None:
    """The ``nth`` run of ``protocol`` of every series: ``slices``, and ``status`` for series that lack it."""
    code = protocol_code(protocol)
    write_episode_slices(episodes.extract_episodes(series, code, nth, add_start, add_end), f"{path}/slices", code, nth)
    lacking = episodes.episode_status(series, code, nth).where(~F.col("has_occurrence"))
    write_episode_slices(lacking, f"{path}/status", code, nth)


# ---- jobs over landed tables -------------------------------------------------------


def land_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_study(read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "note_files"),
                      _own_folder(spark, "landed"))


def write_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study's headers and return what was stored."""
    path = _own_folder(spark, "metadata")
    write_metadata(read_table(spark, data_dir, "session_meta"), path)
    return read_versions(spark, path, "session_id")

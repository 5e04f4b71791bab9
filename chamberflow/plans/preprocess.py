"""The main preprocessing run: landed samples, headers and notes in, trimmed,
set-combined, drift-corrected and activity-labelled minute series out.

Plan shape: everything derived from notes (drift, occupancy bounds, protocol events) and
from headers (subject codes) is small, one row per series or per note. It is reduced to
one per-series table and joined to the samples once; AQE broadcasts it when it is small
and shuffles it otherwise. The samples are then shuffled once by ``(session_id, room)``
and a single sorted window pass drops delivered copies, carries the latest protocol event
forward and finds each series' first kept sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from chamberflow.functions import measures as M
from chamberflow.functions.notes import DEFAULT_RULES, KeywordRule
from chamberflow.plans import notes as notes_plan
from chamberflow.schema import MEASURES
from chamberflow.sources.tables import read_table

KEY = ["session_id", "room"]


def strip_ws(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks), unlike ``trim``."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def subject_codes(meta: DataFrame, code: str = "id", manual: DataFrame | None = None) -> DataFrame:
    """Per session and room, the subject code from the header.

    ``id``: the subject id without outer white space; ``id+comment``: that, ``_`` and the
    comment, ``NA`` for a missing or empty comment. A ``manual`` table of
    ``(session_id, room, code)`` replaces either where it has a row.
    """
    code_id = strip_ws(F.col("subject_id"))
    comment = strip_ws(F.col("comments"))
    code_id_comment = F.concat(code_id, F.lit("_"),
                               F.when(comment.isNull() | (comment == ""), F.lit("NA")).otherwise(comment))
    if code == "id":
        chosen = code_id
    elif code == "id+comment":
        chosen = code_id_comment
    else:
        raise ValueError(f"unknown subject code rule {code!r}; expected 'id' or 'id+comment'")
    out = meta.select(*KEY, code_id.alias("code_id"), code_id_comment.alias("code_id_comment"),
                      chosen.alias("subject_code"))
    if manual is not None:
        m = manual.select(*KEY, F.col("code").alias("_manual"))
        out = (out.join(m, KEY, "left")
               .select(*KEY, *[F.coalesce("_manual", c).alias(c)
                               for c in ("code_id", "code_id_comment", "subject_code")]))
    return out


@dataclass(frozen=True)
class PreprocessOptions:
    """Parameters of a preprocessing run.

    ``start``/``end``: explicit bounds (timestamps) for both rooms that beat detected ones.
    ``combine``: merge the sets by ``method`` or keep ``s1_*``/``s2_*`` columns.
    ``shift_events``: also move note events by the drift, so the drift never changes a
    label; by default events keep the note clock and are compared with the shifted
    sample time.
    """

    method: str = "mean"
    combine: bool = True
    code: str = "id"
    start: str | None = None
    end: str | None = None
    shift_events: bool = False
    regex_rules: bool = False


def series_info(meta: DataFrame | None, notes: DataFrame | None, opts: PreprocessOptions = PreprocessOptions(),
                codes: DataFrame | None = None) -> DataFrame | None:
    """One row per series that has a header, a manual code or notes: subject code, bounds, drift,
    whether the session has notes and the header's codes by either rule. None without any of them."""
    parts = []
    if meta is not None:
        parts.append(subject_codes(meta, opts.code))
    if codes is not None:
        given = codes.where("code is not null").groupBy(*KEY).agg(F.max("code").alias("_given"))
        parts = [parts[0].join(given, KEY, "full").select(
            *KEY, *CODE_COLUMNS, F.coalesce("_given", "subject_code").alias("subject_code"))
                 if parts else given.withColumnRenamed("_given", "subject_code")]
    if notes is not None:
        rooms = F.explode(F.array(F.lit(1), F.lit(2))).alias("room")
        noted = notes.select("session_id").distinct().select("session_id", rooms, F.lit(True).alias("has_notes"))
        parts.append(noted.join(notes_plan.occupancy_with_drift(notes), KEY, "left"))
    if not parts:
        return None
    info = parts[0]
    for p in parts[1:]:
        info = info.join(p, KEY, "full")
    for c, t in (INFO_COLUMNS | CODE_COLUMNS).items():
        if c not in info.columns:
            info = info.withColumn(c, F.lit(None).cast(t))
    return info


def in_bounds(ts: Column, start: Column, end: Column) -> Column:
    """``start <= ts <= end``, a missing bound being open."""
    return (start.isNull() | (ts >= start)) & (end.isNull() | (ts <= end))


KIND_INFO = -1
KIND_EVENT = 0
KIND_ROW = 1

# Per-series columns carried from the series' info row to each of its samples.
INFO_COLUMNS = {"subject_code": "string", "start_ts": "timestamp_ntz", "end_ts": "timestamp_ntz",
                "drift_s": "bigint", "has_notes": "boolean"}

# The header's codes by either rule, carried only if asked for.
CODE_COLUMNS = {"code_id": "string", "code_id_comment": "string"}

# What samples may state themselves for their whole series.
OWN_COLUMNS = ("subject_code", "given_start", "given_end")


def preprocess(samples: DataFrame, meta: DataFrame | None, notes: DataFrame | None,
               rules: Sequence[KeywordRule], opts: PreprocessOptions = PreprocessOptions(),
               keep: Sequence[str] = (), codes: DataFrame | None = None, info_columns: Sequence[str] = ()) -> DataFrame:
    """Samples ``(sample_id, session_id, room, line_no, ts, s1, s2)`` to labelled series.

    Steps, in order: cut to occupancy on the instrument clock, relative time, combine,
    drift, label. Columns as in ``COMBINED_COLUMNS`` (or set-prefixed when not combining).

    Samples that bring their own ``subject_code``, ``given_start`` or ``given_end`` (the same
    for a whole series) use these before what headers and notes say. ``keep`` names further
    columns of the samples to return. ``codes`` (session_id, room, code) gives subject codes by
    hand, which come before those of headers and need none. ``info_columns`` names what else to return of
    each series' info, such as ``drift_s`` or ``code_id_comment``, so that no caller has to join it to the samples.

    The samples are shuffled once, with their measures already combined. Samples, protocol events and one info row per series
    (subject code, bounds, drift) are unioned and partitioned by ``(session_id, room)``;
    within a series, windows spread the info row to every sample, drop delivered copies,
    carry the latest event forward and find the first kept sample. Events are placed on
    the instrument clock (event time minus the drift), which orders them against the
    shifted sample time exactly as the shifted times would, since the drift is constant
    within a session.
    """
    values = M.combined_measures(opts.method) if opts.combine else M.flat_sets()
    measures = MEASURES if opts.combine else [f"s{s}_{m}" for s in (1, 2) for m in MEASURES]
    own = {c: f"_own_{c}" for c in OWN_COLUMNS if c in samples.columns}
    carry = [*own.values(), *keep]
    told = INFO_COLUMNS | {c: t for c, t in CODE_COLUMNS.items() if c in info_columns}
    rows = samples.select("sample_id", *KEY, "line_no", "ts", *values, *[F.col(c).alias(n) for c, n in own.items()],
                          *keep, F.col("ts").alias("_t"), F.lit(KIND_ROW).alias("_kind"))
    if notes is not None:  # a table this small is read by a single task, so their time stamps are parsed after a shuffle
        notes = notes.repartition("session_id")
    info = series_info(meta, notes, opts, codes)
    parts = [rows, info.select(*KEY, *told, F.lit(KIND_INFO).alias("_kind"))] if info is not None else [
        rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in told.items()])]
    if notes is not None:
        events = notes_plan.events_with_drift(notes, rules, opts.regex_rules)
        event_t = F.col("event_ts")
        if not opts.shift_events:
            event_t = F.timestamp_add("SECOND", -F.coalesce("drift_s", F.lit(0)), F.col("event_ts"))
        parts.append(events.select(*KEY, event_t.alias("_t"), F.lit(KIND_EVENT).alias("_kind"),
                                   F.col("protocol").alias("_ev_protocol")))
    stream = parts[0]
    for part in parts[1:]:
        stream = stream.unionByName(part, allowMissingColumns=True)
    if "_ev_protocol" not in stream.columns:
        stream = stream.withColumn("_ev_protocol", F.lit(None).cast("int"))

    whole = Window.partitionBy(*KEY)
    ordered = whole.orderBy("_t", "_kind", "line_no", "sample_id")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The whole series, but under the same ordering as the running frame, so one sort
    # serves every window function of this pass.
    series = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_row = F.col("_kind") == KIND_ROW
    spread = [F.max(F.when(F.col("_kind") == KIND_INFO, F.col(c))).over(series).alias(c) for c in told]
    carried = stream.select(
        "sample_id", *KEY, "line_no", "ts", *measures, "_kind", *carry, *spread,
        F.last("_ev_protocol", ignorenulls=True).over(running).alias("_label"),
        F.coalesce(F.lag("sample_id").over(ordered) == F.col("sample_id"), F.lit(False)).alias("_copy"))
    def chosen(column: str, found: str) -> Column:
        return F.coalesce(own[column], found) if column in own else F.col(found)

    start, end = (chosen(column, found) if given is None else F.lit(given).cast("timestamp_ntz")
                  for column, found, given in (("given_start", "start_ts", opts.start), ("given_end", "end_ts", opts.end)))
    kept = carried.where(is_row & ~F.col("_copy") & in_bounds(F.col("ts"), start, end))
    first_ts = F.min("ts").over(whole)
    protocol = F.when(F.col("has_notes"), F.coalesce(F.col("_label"), F.lit(0))).cast("int").alias("protocol")
    out_ts = F.coalesce(F.timestamp_add("SECOND", F.col("drift_s"), F.col("ts")), "ts")
    return kept.select("session_id", "room", "line_no", chosen("subject_code", "subject_code").alias("subject_code"),
                       out_ts.alias("ts"), M.minutes_between(first_ts, F.col("ts")).alias("relative_time_min"),
                       *measures, protocol, *keep, *info_columns)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One copy per ``sample_id``. Copies share their series key, so the shuffle is by
    ``(session_id, room)`` and later per-series windows reuse it."""
    return samples.repartition(*KEY).dropDuplicates(["session_id", "room", "sample_id"])


# ---- jobs over landed tables -------------------------------------------------------


def cohort_inputs(spark: SparkSession, data_dir: str):
    samples = read_table(spark, data_dir, "chamber_samples")
    meta = read_table(spark, data_dir, "session_meta")
    notes = read_table(spark, data_dir, "chamber_notes")
    rules = notes_plan.load_rules(spark, read_table(spark, data_dir, "keyword_rules"))
    return samples, meta, notes, rules


def preprocess_cohort(spark: SparkSession, data_dir: str, info_columns: Sequence[str] = ()) -> DataFrame:
    """Every landed session as two labelled, set-combined minute series."""
    samples, meta, notes, rules = cohort_inputs(spark, data_dir)
    return preprocess(samples, meta, notes, rules, info_columns=info_columns)


def preprocess_uncombined(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``preprocess_cohort`` with both measurement sets kept apart."""
    samples, meta, notes, rules = cohort_inputs(spark, data_dir)
    return preprocess(samples, meta, notes, rules, PreprocessOptions(combine=False))


def stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series in the samples: bounds, drift, samples inside and protocol events."""
    samples, _, notes, rules = cohort_inputs(spark, data_dir)
    bounds = notes_plan.occupancy_with_drift(notes)
    n_events = notes_plan.protocol_events(notes, rules).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_events"))
    inside = (samples.select("sample_id", *KEY, "ts").join(bounds, KEY, "left")
              .groupBy(*KEY)
              .agg(F.count_distinct(F.when(in_bounds(F.col("ts"), F.col("start_ts"), F.col("end_ts")),
                                           F.col("sample_id"))).alias("n_samples"),
                   *[F.max(c).alias(c) for c in ("start_ts", "end_ts", "drift_s")]))
    return (inside.join(n_events, KEY, "left")
            .select(*KEY, "start_ts", "end_ts", "drift_s", "n_samples",
                    M.minutes_between(F.col("start_ts"), F.col("end_ts")).alias("minutes_inside"),
                    F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events")))


def compare_rule_sets(samples: DataFrame, meta: DataFrame, notes: DataFrame, own: Sequence[KeywordRule],
                      default: Sequence[KeywordRule] = DEFAULT_RULES) -> DataFrame:
    """Per series and pair of labels, the minutes that ``default`` rules and a study's ``own`` rules label so.

    Cutting, drift and times don't depend on the rules, so the series are built once, with the study's rules. The
    default label is carried along the same series from the default rules' events.
    """
    series = preprocess(samples, meta, notes, own).where(F.col("protocol").isNotNull()).select(
        *KEY, "ts", "protocol", F.lit(KIND_ROW).alias("_kind"))
    events = notes_plan.protocol_events(notes, default).select(
        *KEY, F.col("event_ts").alias("ts"), F.col("protocol").alias("_default"), F.lit(KIND_EVENT).alias("_kind"))
    so_far = Window.partitionBy(*KEY).orderBy("ts", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = series.unionByName(events, allowMissingColumns=True).withColumn(
        "default_protocol", F.coalesce(F.last("_default", ignorenulls=True).over(so_far), F.lit(0)).cast("int"))
    return (both.where(F.col("_kind") == KIND_ROW)
            .groupBy(*KEY, "default_protocol", F.col("protocol").alias("own_protocol"))
            .agg(F.count(F.lit(1)).alias("minutes"), F.min("ts").alias("first_ts"))
            .select(*KEY, "default_protocol", "own_protocol", (F.col("default_protocol") != F.col("own_protocol")).alias("changed"),
                    "minutes", "first_ts"))


def compare_rule_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_rule_sets(*cohort_inputs(spark, data_dir))


def subject_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_codes(read_table(spark, data_dir, "session_meta")).select(
        *KEY, "code_id", "code_id_comment")


__all__ = ["preprocess", "PreprocessOptions", "series_info", "subject_codes", "in_bounds",
           "distinct_samples", "preprocess_cohort", "preprocess_uncombined", "stay_summary", "MEASURES"]

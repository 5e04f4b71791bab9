"""Jobs over the staff note log: clock drift, chamber occupancy and protocol events.

Notes are small next to samples (tens per session), so every step here is a narrow
projection or a window partitioned by ``session_id``; nothing crosses sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chamberflow.functions import notes as N
from chamberflow.sources.tables import read_table

LARGE_SHIFT_S = 12 * 3600


def complete_notes(notes: DataFrame) -> DataFrame:
    """Notes that have both a time and a comment, with their time stamp ``ts``."""
    return (notes.where(F.col("time_text").isNotNull() & F.col("comment").isNotNull())
            .withColumn("ts", N.parse_date_time("date_text", "time_text")))


def _first_note(notes: DataFrame) -> DataFrame:
    """Each session's complete note with the lowest ``note_no``. Only the time stamps of these are parsed."""
    first = notes.where(F.col("time_text").isNotNull() & F.col("comment").isNotNull()).groupBy("session_id").agg(
        F.min_by(F.struct("note_no", "date_text", "time_text", "comment"), "note_no").alias("n"))
    return complete_notes(first.select("session_id", "n.*"))


def clock_drift(notes: DataFrame) -> DataFrame:
    """Per session, ``drift_s``: the clock reading of a first note that is only a clock
    reading, on the note's date, minus the note's time stamp. Sessions without such a
    note (or with an impossible reading) get no row."""
    first = _first_note(notes)
    reading = N.clock_reading_time(F.col("comment"), F.col("ts"))
    drift = (first.withColumn("reading", reading)
             .where(F.col("reading").isNotNull() & F.col("ts").isNotNull())
             .select("session_id", "note_no",
                     F.timestamp_diff("SECOND", F.col("ts"), F.col("reading")).alias("drift_s")))
    return drift.select("session_id", "drift_s",
                        (F.abs("drift_s") > LARGE_SHIFT_S).alias("large_shift"), "note_no")


def with_session_drift(cn: DataFrame) -> DataFrame:
    """Complete notes with their session's ``drift_s`` and ``drift_note_no`` (the first
    note, when it is a clock reading), as ``clock_drift`` defines them, but from a window
    over the session: no aggregate and no join back to the notes."""
    series = Window.partitionBy("session_id").orderBy("note_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first(F.struct("note_no", "comment", "ts")).over(series)
    reading = N.clock_reading_time(F.col("_first.comment"), F.col("_first.ts"))
    ok = reading.isNotNull() & F.col("_first.ts").isNotNull()
    return (cn.withColumn("_first", first)
            .withColumn("drift_s", F.when(ok, F.timestamp_diff("SECOND", F.col("_first.ts"), reading)))
            .withColumn("drift_note_no", F.when(ok, F.col("_first.note_no")))
            .drop("_first"))


def routed_notes(notes: DataFrame) -> DataFrame:
    """Complete notes, one row per note and addressed room."""
    return complete_notes(notes).withColumn("room", F.explode(N.route_rooms("comment")))


def detect_occupancy(notes: DataFrame, head: int = 3, tail: int = 2,
                     entry_words: Sequence[str] = N.ENTRY_WORDS,
                     exit_words: Sequence[str] = N.EXIT_WORDS) -> DataFrame:
    """Per session with notes and room 1 and 2, ``start_ts`` (entry) and ``end_ts`` (exit).

    Entry is the first note routed to the room with an entry word whose time equals that
    of one of the session's first ``head`` notes; exit the first with an exit word whose
    time equals that of one of the last ``tail`` notes. While entry is unset, a note with
    an entry word is never taken as the exit.
    """
    return occupancy_with_drift(notes, head, tail, entry_words, exit_words).drop("drift_s")


def occupancy_with_drift(notes: DataFrame, head: int = 3, tail: int = 2,
                         entry_words: Sequence[str] = N.ENTRY_WORDS,
                         exit_words: Sequence[str] = N.EXIT_WORDS) -> DataFrame:
    """``detect_occupancy`` with the session's ``drift_s`` as ``clock_drift`` gives it
    (NULL without a drift note), found in the same per-session pass over the notes."""
    ordered = Window.partitionBy("session_id").orderBy("note_no")
    series = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = (with_session_drift(complete_notes(notes))
              .withColumn("pos", F.row_number().over(ordered))
              .withColumn("n_notes", F.count(F.lit(1)).over(series)))
    # Every note stands in both rooms and counts where it is addressed to, so that a session
    # whose notes all concern one room still has a row for the other.
    both = (placed
            .withColumn("head_ts", F.collect_set(F.when(F.col("pos") <= head, F.col("ts"))).over(series))
            .withColumn("tail_ts", F.collect_set(F.when(F.col("pos") > F.col("n_notes") - tail, F.col("ts"))).over(series))
            .withColumn("room", F.explode(F.array(F.lit(1), F.lit(2)))))
    here = F.array_contains(N.route_rooms("comment"), F.col("room"))
    marked = (both.withColumn("is_entry", here & N.contains_any(F.col("comment"), entry_words))
              .withColumn("is_exit", here & N.contains_any(F.col("comment"), exit_words))
              .withColumn("enters", F.when(F.col("is_entry") & F.array_contains("head_ts", F.col("ts")), F.col("note_no")))
              .withColumn("start_no", F.min("enters").over(Window.partitionBy("session_id", "room"))))
    exit_ok = (F.col("is_exit") & F.array_contains("tail_ts", F.col("ts"))
               & ~(F.col("is_entry") & (F.col("start_no").isNull() | (F.col("note_no") <= F.col("start_no")))))
    return marked.groupBy("session_id", "room").agg(
        F.min_by("ts", "enters").alias("start_ts"),
        F.min_by(F.col("ts"), F.when(exit_ok, F.col("note_no"))).alias("end_ts"), F.max("drift_s").alias("drift_s"))


def load_rules(spark: SparkSession, rules: DataFrame | Sequence[N.KeywordRule] | None):
    """Rules as a tuple: from a ``keyword_rules``-shaped table (small, fixed), a
    sequence, or the defaults."""
    if rules is None:
        return N.DEFAULT_RULES
    if isinstance(rules, DataFrame):
        return N.rules_from_rows(rules.collect())
    return tuple(rules)


def classified_notes(notes: DataFrame, rules: Sequence[N.KeywordRule], regex: bool = False) -> DataFrame:
    """Routed complete notes with the winning rule's ``protocol``, ``rule_no`` and ``rule_name``."""
    return _classified(routed_notes(notes), rules, regex)


def _classified(routed: DataFrame, rules: Sequence[N.KeywordRule], regex: bool = False) -> DataFrame:
    hit = N.classify(F.col("comment"), rules, regex)
    return (routed.withColumn("hit", hit)
            .select("*", F.col("hit.protocol").alias("protocol"), F.col("hit.rule_no").alias("rule_no"),
                    F.col("hit.rule_name").alias("rule_name"))
            .drop("hit"))


def events_with_drift(notes: DataFrame, rules: Sequence[N.KeywordRule], regex: bool = False) -> DataFrame:
    """``protocol_events`` with the session's ``drift_s`` (NULL without a drift note) and ``large_shift``: the time in
    the comment is over 12 hours from the note's own, so it probably belongs to the day before or after.

    The drift note has to be found anyway to skip it, so its drift comes along and a
    plan that shifts events by it needs no second pass over the notes.
    """
    routed = with_session_drift(complete_notes(notes)).withColumn("room", F.explode(N.route_rooms("comment")))
    events = (_classified(routed, rules, regex)
              .where(F.col("drift_note_no").isNull() | (F.col("note_no") != F.col("drift_note_no")))
              .where(F.col("protocol").isNotNull())
              .withColumn("event_ts", N.event_time(F.col("comment"), F.col("ts")))
              .where(F.col("event_ts").isNotNull()))
    moved = F.abs(F.timestamp_diff("SECOND", F.col("ts"), F.col("event_ts"))) > LARGE_SHIFT_S
    latest = events.withColumn("large_shift", F.coalesce(moved, F.lit(False))).groupBy("session_id", "room", "event_ts").agg(
        F.max_by(F.struct("protocol", "note_no", "large_shift"), "note_no").alias("e"), F.max("drift_s").alias("drift_s"))
    return latest.select("session_id", "room", "event_ts", "e.protocol", "e.note_no", "e.large_shift", "drift_s")


def protocol_events(notes: DataFrame, rules: Sequence[N.KeywordRule], regex: bool = False) -> DataFrame:
    """Per session and room, the protocol changes announced by notes.

    A first note that is a clock reading is skipped. The event time is the first inline
    time of the comment on the note's date, else the note's time. At one room and time
    the later note wins. No drift is applied.
    """
    return events_with_drift(notes, rules, regex).drop("drift_s", "large_shift")


def uncovered_notes(notes: DataFrame, rules: Sequence[N.KeywordRule], regex: bool = False) -> DataFrame:
    """Note texts on which no rule fires, with the notes and sessions that hold them.

    Texts are compared in lower case without outer white space. The clock reading that opens
    a session is no text to classify. Notes are counted per session first, so a text that
    staff write everywhere is not gathered in one task.
    """
    cn = with_session_drift(complete_notes(notes))
    missed = cn.where((F.col("drift_note_no").isNull() | (F.col("note_no") != F.col("drift_note_no")))
                      & N.classify(F.col("comment"), rules, regex).isNull())
    text = F.lower(F.regexp_replace("comment", r"^\s+|\s+$", ""))
    return (missed.groupBy(text.alias("text"), "session_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("text").agg(F.sum("n").alias("n_notes"), F.count(F.lit(1)).alias("n_sessions")))


def event_timeline(events: DataFrame) -> DataFrame:
    """Events numbered per room by effective time; ``out_of_order`` marks an event whose
    note came before a note of an earlier event."""
    w = Window.partitionBy("session_id", "room").orderBy("event_ts")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return events.select(
        "session_id", "room", F.row_number().over(w).alias("seq"), "event_ts", "protocol", "note_no",
        F.coalesce(F.col("note_no") < F.max("note_no").over(before), F.lit(False)).alias("out_of_order"))


def edge_notes(notes: DataFrame, first_n: int = 3, last_m: int = 2) -> DataFrame:
    """The first ``first_n`` and last ``last_m`` complete notes of every session."""
    cn = notes.where(F.col("time_text").isNotNull() & F.col("comment").isNotNull())
    w = Window.partitionBy("session_id").orderBy("note_no")
    w_back = Window.partitionBy("session_id").orderBy(F.col("note_no").desc())
    return (cn.select("note_id", "session_id", "note_no",
                      F.row_number().over(w).alias("position"),
                      F.row_number().over(w_back).alias("from_end"))
            .where((F.col("position") <= first_n) | (F.col("from_end") <= last_m)))


# ---- jobs over landed tables -------------------------------------------------------


def clock_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_drift(read_table(spark, data_dir, "chamber_notes")).drop("note_no")


def detect_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_occupancy(read_table(spark, data_dir, "chamber_notes"))


def protocol_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = load_rules(spark, read_table(spark, data_dir, "keyword_rules"))
    return protocol_events(read_table(spark, data_dir, "chamber_notes"), rules)


def classify_notes_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classified_notes(read_table(spark, data_dir, "chamber_notes"), N.DEFAULT_RULES).select(
        "note_id", "room", "protocol", "rule_name")


def event_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_timeline(protocol_events_job(spark, data_dir))


def edge_notes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_notes(read_table(spark, data_dir, "chamber_notes"))


def uncovered_notes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = load_rules(spark, read_table(spark, data_dir, "keyword_rules"))
    return uncovered_notes(read_table(spark, data_dir, "chamber_notes"), rules)

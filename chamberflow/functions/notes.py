"""Column expressions for staff note logs: time stamps, room routing, clock readings,
inline event times and keyword rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, functions as F

# Words that announce entering the chamber, and leaving it (case-insensitive substrings).
ENTRY_WORDS = ("ind i kammer", "enter", "ind", "entry")
EXIT_WORDS = ("ud", "exit", "out")

# An event time written inside a comment: H:MM or HH:MM, hour 0-23, minute 00-59.
INLINE_TIME_PATTERN = r"([0-9]|0[0-9]|1[0-9]|2[0-3]):([0-5][0-9])"

# A comment that is only a clock reading: HH:MM or HH:MM:SS.
CLOCK_READING_PATTERN = r"^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"


def parse_date_time(date_text: Column | str, time_text: Column | str) -> Column:
    """``MM/dd/yy`` plus ``HH:mm:ss`` as a zone-less timestamp; NULL when either is unparsable.

    Built from components so the result never depends on the session time zone.
    """
    date = F.try_to_date(F.col(date_text) if isinstance(date_text, str) else date_text,
                         "MM/dd/yy")
    time = F.col(time_text) if isinstance(time_text, str) else time_text
    pattern = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
    ok = time.rlike(pattern)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(time, pattern, i).try_cast("int"))

    return at_clock_time(date, part(1), part(2), part(3))


def at_clock_time(day: Column, hours: Column, minutes: Column, seconds: Column) -> Column:
    """The timestamp at a clock time on the date of ``day`` (a date or timestamp);
    NULL for an impossible time."""
    return F.when(seconds < 60, F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hours, minutes, seconds.cast("decimal(16,6)")))


def route_rooms(comment: Column | str) -> Column:
    """Rooms a note addresses: a leading ``1`` or ``2`` picks one room, anything else both."""
    c = F.col(comment) if isinstance(comment, str) else comment
    first = F.substring(c, 1, 1)
    return (F.when(first == "1", F.array(F.lit(1)))
            .when(first == "2", F.array(F.lit(2)))
            .otherwise(F.array(F.lit(1), F.lit(2))))


def contains_any(text: Column, words: Iterable[str], regex: bool = False) -> Column:
    """Case-insensitive substring (or regular-expression) hit of any word in ``text``."""
    low = F.lower(text)
    hits = [low.rlike(w.lower()) if regex else F.contains(low, F.lower(F.lit(w))) for w in words]
    out = F.lit(False)
    for h in hits:
        out = out | h
    return out


def clock_reading_time(comment: Column, day: Column) -> Column:
    """The clock reading a comment consists of, on the date of ``day``; NULL when the
    comment is anything else or names an impossible time such as 25:10."""
    ok = comment.rlike(CLOCK_READING_PATTERN)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(comment, CLOCK_READING_PATTERN, i))

    seconds = F.when(ok, F.coalesce(F.nullif(part(4), F.lit("")), F.lit("0")))
    return at_clock_time(day, part(1).try_cast("int"), part(2).try_cast("int"), seconds.try_cast("int"))


def event_time(comment: Column, ts: Column) -> Column:
    """Effective time of a note's event: the first inline ``H:MM`` on the note's date
    (seconds 0), else the note's own time stamp."""
    found = F.regexp_extract(comment, INLINE_TIME_PATTERN, 0) != ""
    hours = F.regexp_extract(comment, INLINE_TIME_PATTERN, 1).try_cast("int")
    minutes = F.regexp_extract(comment, INLINE_TIME_PATTERN, 2).try_cast("int")
    inline = at_clock_time(ts, hours, minutes, F.lit(0))
    return F.when(found, inline).otherwise(ts)


@dataclass(frozen=True)
class KeywordRule:
    """A note rule: fires when every group has at least one keyword in the comment."""

    rule_no: int
    name: str
    groups: tuple[tuple[str, ...], ...]
    value: int


_START = ("start", "begin", "began")

# Default note rules, in evaluation order (the last firing rule wins).
DEFAULT_RULES = (
    KeywordRule(1, "sleeping", (("seng", "sleeping", "bed", "sove", "soeve", "godnat", "night", "sleep"),), 1),
    KeywordRule(2, "eating", (_START, ("maaltid", "måltid", "eat", "meal", "food", "spis", "maal", "måd", "mad",
                                       "frokost", "morgenmad", "middag", "snack", "aftensmad")), 2),
    KeywordRule(3, "stop_sleeping", (("vaagen", "vågen", "vaekke", "væk", "wake", "woken", "vaagnet"),), 0),
    KeywordRule(4, "stop_anything", (("faerdig", "færdig", "stop", "end ", "finished", "slut"),), 0),
    KeywordRule(5, "activity", (_START, ("step", "exercise", "physical activity", "active", "motion", "aktiv")), 3),
    KeywordRule(6, "ree_start", (_START, ("ree", "bee", "bmr", "rmr", "rer")), 4),
)


def rules_from_rows(rows: Sequence) -> tuple[KeywordRule, ...]:
    """Rules from rows of a ``(rule_no, name, groups, value)`` table."""
    rules = [KeywordRule(int(r["rule_no"]), r["name"],
                         tuple(tuple(k for k in g if k is not None) for g in (r["groups"] or [])),
                         int(r["value"])) for r in rows]
    return tuple(sorted(rules, key=lambda r: r.rule_no))


def rule_fires(comment: Column, rule: KeywordRule, regex: bool = False) -> Column:
    if not rule.groups:
        return F.lit(False)
    out = F.lit(True)
    for group in rule.groups:
        out = out & contains_any(comment, group, regex)
    return out


def classify(comment: Column, rules: Sequence[KeywordRule], regex: bool = False) -> Column:
    """Struct ``(protocol, rule_no, rule_name)`` of the firing rule with the highest
    ``rule_no``, or NULL when no rule fires. Compiled to one CASE expression."""
    out = None
    for rule in sorted(rules, key=lambda r: r.rule_no, reverse=True):
        hit = F.struct(F.lit(rule.value).alias("protocol"), F.lit(rule.rule_no).alias("rule_no"),
                       F.lit(rule.name).alias("rule_name"))
        cond = rule_fires(comment, rule, regex)
        out = F.when(cond, hit) if out is None else out.when(cond, hit)
    if out is None:
        return F.lit(None).cast("struct<protocol:int,rule_no:int,rule_name:string>")
    return out

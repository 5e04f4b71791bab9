"""DuckDB SQL that states what the preprocessing jobs return, written independently of
the Spark plans (an ``ASOF JOIN`` for labelling, list comprehensions for rules).

Each constant is a complete query over tables registered under their own names. The
shared ``WITH`` chain ``COHORT_CTES`` ends in ``cohort``, the rows of the main
preprocessing run; queries built on that run append their final ``SELECT``.
"""

NOTES_CTES = r"""
WITH cn AS (
    SELECT note_id, session_id, note_no, comment,
           try_strptime(date_text || ' ' || time_text, '%m/%d/%y %H:%M:%S') AS ts
    FROM chamber_notes
    WHERE time_text IS NOT NULL AND comment IS NOT NULL
),
first_note AS (
    SELECT session_id, arg_min(note_no, note_no) AS note_no, arg_min(comment, note_no) AS comment,
           arg_min(ts, note_no) AS ts
    FROM cn GROUP BY session_id
),
clock AS (
    SELECT session_id, note_no, ts,
           CAST(substr(comment, 1, 2) AS INTEGER) AS h, CAST(substr(comment, 4, 2) AS INTEGER) AS m,
           CASE WHEN length(comment) = 8 THEN CAST(substr(comment, 7, 2) AS INTEGER) ELSE 0 END AS s
    FROM first_note
    WHERE regexp_full_match(comment, '[0-9]{2}:[0-9]{2}(:[0-9]{2})?') AND ts IS NOT NULL
),
drift AS (
    SELECT session_id, note_no,
           CAST(epoch(make_timestamp(year(ts), month(ts), day(ts), h, m, s)) - epoch(ts) AS BIGINT) AS drift_s
    FROM clock WHERE h < 24 AND m < 60 AND s < 60
),
routed AS (
    SELECT cn.*, unnest(CASE WHEN substr(comment, 1, 1) = '1' THEN [1]
                             WHEN substr(comment, 1, 1) = '2' THEN [2] ELSE [1, 2] END) AS room
    FROM cn
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY note_no) AS pos,
           count(*) OVER (PARTITION BY session_id) AS n_notes
    FROM cn
),
head_tail AS (
    SELECT session_id,
           list(ts) FILTER (WHERE pos <= 3) AS head_ts,
           list(ts) FILTER (WHERE pos > n_notes - 2) AS tail_ts
    FROM positioned GROUP BY session_id
),
flagged AS (
    SELECT r.session_id, r.room, r.note_no, r.ts,
           (contains(lower(r.comment), 'ind i kammer') OR contains(lower(r.comment), 'enter')
            OR contains(lower(r.comment), 'ind') OR contains(lower(r.comment), 'entry')) AS is_entry,
           (contains(lower(r.comment), 'ud') OR contains(lower(r.comment), 'exit')
            OR contains(lower(r.comment), 'out')) AS is_exit,
           coalesce(list_contains(h.head_ts, r.ts), false) AS in_head,
           coalesce(list_contains(h.tail_ts, r.ts), false) AS in_tail
    FROM routed r JOIN head_tail h USING (session_id)
),
entry_note AS (
    SELECT session_id, room, min(note_no) AS start_no
    FROM flagged WHERE is_entry AND in_head GROUP BY session_id, room
),
bounds AS (
    SELECT s.session_id, rm.room,
           (SELECT f.ts FROM flagged f WHERE f.session_id = s.session_id AND f.room = rm.room
              AND f.is_entry AND f.in_head ORDER BY f.note_no LIMIT 1) AS start_ts,
           (SELECT f.ts FROM flagged f LEFT JOIN entry_note e ON e.session_id = f.session_id AND e.room = f.room
             WHERE f.session_id = s.session_id AND f.room = rm.room AND f.is_exit AND f.in_tail
               AND NOT (f.is_entry AND (e.start_no IS NULL OR f.note_no <= e.start_no))
             ORDER BY f.note_no LIMIT 1) AS end_ts
    FROM (SELECT DISTINCT session_id FROM cn) s CROSS JOIN (VALUES (1), (2)) rm(room)
),
rule_hits AS (
    SELECT r.session_id, r.room, r.note_no, r.note_id, r.ts, r.comment, k.rule_no, k.value
    FROM routed r JOIN keyword_rules k
      ON list_bool_and([list_bool_or([contains(lower(r.comment), lower(w)) FOR w IN g]) FOR g IN k.groups])
),
note_events AS (
    SELECT session_id, room, note_no, arg_max(value, rule_no) AS protocol, any_value(ts) AS ts,
           any_value(comment) AS comment
    FROM rule_hits GROUP BY session_id, room, note_no
),
timed_events AS (
    SELECT e.session_id, e.room, e.note_no, e.protocol,
           CASE WHEN regexp_matches(e.comment, '([0-9]|0[0-9]|1[0-9]|2[0-3]):[0-5][0-9]')
                THEN make_timestamp(year(e.ts), month(e.ts), day(e.ts),
                       CAST(regexp_extract(e.comment, '([0-9]|0[0-9]|1[0-9]|2[0-3]):([0-5][0-9])', 1) AS INTEGER),
                       CAST(regexp_extract(e.comment, '([0-9]|0[0-9]|1[0-9]|2[0-3]):([0-5][0-9])', 2) AS INTEGER), 0)
                ELSE e.ts END AS event_ts
    FROM note_events e LEFT JOIN drift d USING (session_id)
    WHERE d.note_no IS NULL OR e.note_no <> d.note_no
),
events AS (
    SELECT session_id, room, event_ts, arg_max(protocol, note_no) AS protocol, max(note_no) AS note_no
    FROM timed_events WHERE event_ts IS NOT NULL
    GROUP BY session_id, room, event_ts
)
"""

COHORT_CTES = NOTES_CTES + r""",
samples AS (
    SELECT DISTINCT ON (sample_id) * FROM chamber_samples ORDER BY sample_id
),
info AS (
    SELECT coalesce(m.session_id, b.session_id) AS session_id, coalesce(m.room, b.room) AS room,
           regexp_replace(m.subject_id, '^\s+|\s+$', '', 'g') AS subject_code,
           b.start_ts, b.end_ts, b.session_id IS NOT NULL AS has_notes
    FROM session_meta m FULL JOIN bounds b ON m.session_id = b.session_id AND m.room = b.room
),
kept AS (
    SELECT s.*, i.subject_code, coalesce(i.has_notes, false) AS has_notes,
           s.ts + to_seconds(coalesce(d.drift_s, 0)) AS out_ts,
           min(s.ts) OVER (PARTITION BY s.session_id, s.room) AS first_ts
    FROM samples s
    LEFT JOIN info i ON i.session_id = s.session_id AND i.room = s.room
    LEFT JOIN drift d ON d.session_id = s.session_id
    WHERE (i.start_ts IS NULL OR s.ts >= i.start_ts) AND (i.end_ts IS NULL OR s.ts <= i.end_ts)
),
cohort AS (
    SELECT k.session_id, k.room, k.line_no, k.subject_code, k.out_ts AS ts,
           (epoch_us(k.ts) - epoch_us(k.first_ts)) / 60000000.0 AS relative_time_min,
           ((CASE WHEN isnan(k.s1.vo2) THEN NULL ELSE k.s1.vo2 END) + (CASE WHEN isnan(k.s2.vo2) THEN NULL ELSE k.s2.vo2 END)) / 2 AS vo2,
           ((CASE WHEN isnan(k.s1.vco2) THEN NULL ELSE k.s1.vco2 END) + (CASE WHEN isnan(k.s2.vco2) THEN NULL ELSE k.s2.vco2 END)) / 2 AS vco2,
           ((CASE WHEN isnan(k.s1.rer) THEN NULL ELSE k.s1.rer END) + (CASE WHEN isnan(k.s2.rer) THEN NULL ELSE k.s2.rer END)) / 2 AS rer,
           ((CASE WHEN isnan(k.s1.fio2) THEN NULL ELSE k.s1.fio2 END) + (CASE WHEN isnan(k.s2.fio2) THEN NULL ELSE k.s2.fio2 END)) / 2 AS fio2,
           ((CASE WHEN isnan(k.s1.feo2) THEN NULL ELSE k.s1.feo2 END) + (CASE WHEN isnan(k.s2.feo2) THEN NULL ELSE k.s2.feo2 END)) / 2 AS feo2,
           ((CASE WHEN isnan(k.s1.fico2) THEN NULL ELSE k.s1.fico2 END) + (CASE WHEN isnan(k.s2.fico2) THEN NULL ELSE k.s2.fico2 END)) / 2 AS fico2,
           ((CASE WHEN isnan(k.s1.feco2) THEN NULL ELSE k.s1.feco2 END) + (CASE WHEN isnan(k.s2.feco2) THEN NULL ELSE k.s2.feco2 END)) / 2 AS feco2,
           ((CASE WHEN isnan(k.s1.flow) THEN NULL ELSE k.s1.flow END) + (CASE WHEN isnan(k.s2.flow) THEN NULL ELSE k.s2.flow END)) / 2 AS flow,
           ((CASE WHEN isnan(k.s1.activity) THEN NULL ELSE k.s1.activity END) + (CASE WHEN isnan(k.s2.activity) THEN NULL ELSE k.s2.activity END)) / 2 AS activity,
           ((CASE WHEN isnan(k.s1.ee_kcal_min) THEN NULL ELSE k.s1.ee_kcal_min END) + (CASE WHEN isnan(k.s2.ee_kcal_min) THEN NULL ELSE k.s2.ee_kcal_min END)) / 2 AS ee_kcal_min,
           ((CASE WHEN isnan(k.s1.ee_kj_min) THEN NULL ELSE k.s1.ee_kj_min END) + (CASE WHEN isnan(k.s2.ee_kj_min) THEN NULL ELSE k.s2.ee_kj_min END)) / 2 AS ee_kj_min,
           ((CASE WHEN isnan(k.s1.pressure) THEN NULL ELSE k.s1.pressure END) + (CASE WHEN isnan(k.s2.pressure) THEN NULL ELSE k.s2.pressure END)) / 2 AS pressure,
           ((CASE WHEN isnan(k.s1.temperature) THEN NULL ELSE k.s1.temperature END) + (CASE WHEN isnan(k.s2.temperature) THEN NULL ELSE k.s2.temperature END)) / 2 AS temperature,
           ((CASE WHEN isnan(k.s1.humidity) THEN NULL ELSE k.s1.humidity END) + (CASE WHEN isnan(k.s2.humidity) THEN NULL ELSE k.s2.humidity END)) / 2 AS humidity,
           CASE WHEN k.has_notes THEN coalesce(e.protocol, 0) END AS protocol
    FROM kept k
    ASOF LEFT JOIN events e
      ON e.session_id = k.session_id AND e.room = k.room AND k.out_ts >= e.event_ts
),
labelled AS (
    SELECT * FROM cohort WHERE protocol IS NOT NULL
)
"""

PREPROCESS_COHORT_SQL = COHORT_CTES + "SELECT * FROM cohort"

CLOCK_DRIFT_SQL = NOTES_CTES + """
SELECT session_id, drift_s, abs(drift_s) > 43200 AS large_shift FROM drift
"""

DETECT_OCCUPANCY_SQL = NOTES_CTES + "SELECT session_id, room, start_ts, end_ts FROM bounds"

PROTOCOL_EVENTS_SQL = NOTES_CTES + "SELECT session_id, room, event_ts, protocol, note_no FROM events"

EVENT_TIMELINE_SQL = NOTES_CTES + """
SELECT session_id, room, row_number() OVER w AS seq, event_ts, protocol, note_no,
       coalesce(note_no < max(note_no) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
         AS out_of_order
FROM events WINDOW w AS (PARTITION BY session_id, room ORDER BY event_ts)
"""

SUBJECT_CODE_SQL = r"""
SELECT session_id, room, regexp_replace(subject_id, '^\s+|\s+$', '', 'g') AS code_id,
       regexp_replace(subject_id, '^\s+|\s+$', '', 'g') || '_' ||
         coalesce(nullif(regexp_replace(comments, '^\s+|\s+$', '', 'g'), ''), 'NA') AS code_id_comment
FROM session_meta
"""

EDGE_NOTES_SQL = r"""
WITH c AS (
    SELECT note_id, session_id, note_no,
           row_number() OVER (PARTITION BY session_id ORDER BY note_no) AS position,
           row_number() OVER (PARTITION BY session_id ORDER BY note_no DESC) AS from_end
    FROM chamber_notes WHERE time_text IS NOT NULL AND comment IS NOT NULL
)
SELECT * FROM c WHERE position <= 3 OR from_end <= 2
"""

STAY_SUMMARY_SQL = NOTES_CTES + r""",
samples AS (SELECT DISTINCT sample_id, session_id, room, ts FROM chamber_samples)
SELECT s.session_id, s.room, any_value(b.start_ts) AS start_ts, any_value(b.end_ts) AS end_ts,
       any_value(d.drift_s) AS drift_s,
       count(DISTINCT s.sample_id) FILTER (WHERE (b.start_ts IS NULL OR s.ts >= b.start_ts)
                                         AND (b.end_ts IS NULL OR s.ts <= b.end_ts)) AS n_samples,
       any_value(epoch_us(b.end_ts) - epoch_us(b.start_ts)) / 60000000.0 AS minutes_inside,
       coalesce(any_value((SELECT count(*) FROM events e WHERE e.session_id = s.session_id AND e.room = s.room)), 0)
         AS n_events
FROM samples s
LEFT JOIN bounds b ON b.session_id = s.session_id AND b.room = s.room
LEFT JOIN drift d ON d.session_id = s.session_id
GROUP BY s.session_id, s.room
"""

DISTINCT_SAMPLES_CTE = "WITH u AS (SELECT DISTINCT ON (sample_id) * FROM chamber_samples ORDER BY sample_id)\n"

SERIES_EXTENT_SQL = DISTINCT_SAMPLES_CTE + r""",
stepped AS (
    SELECT session_id, room, line_no - lag(line_no) OVER w > 1 AS gap, ts < lag(ts) OVER w AS back
    FROM u WINDOW w AS (PARTITION BY session_id, room ORDER BY line_no, sample_id)
),
subj AS (
    SELECT session_id, room, upper(trim(subject_id)) AS s, count(*) AS c
    FROM u WHERE subject_id IS NOT NULL GROUP BY ALL
),
best AS (SELECT session_id, room, first(s ORDER BY c DESC, s) AS subject FROM subj GROUP BY ALL),
agg AS (
    SELECT session_id, room, count(*) AS n_rows, count(*) FILTER (WHERE gap) AS n_gaps,
           count(*) FILTER (WHERE back) AS n_backsteps
    FROM stepped GROUP BY ALL
),
delivered AS (
    SELECT session_id, room, count(*) AS n_delivered, min(ts) AS first_ts, max(ts) AS last_ts
    FROM chamber_samples GROUP BY ALL
)
SELECT d.session_id, d.room, d.n_delivered, a.n_rows, d.first_ts, d.last_ts, a.n_gaps, a.n_backsteps, b.subject
FROM delivered d JOIN agg a USING (session_id, room) LEFT JOIN best b USING (session_id, room)
"""

SAMPLE_INTERVALS_SQL = DISTINCT_SAMPLES_CTE + r"""
SELECT sample_id, session_id, room, ts, coalesce(lead(ts) OVER w, ts) AS next_ts,
       CAST((epoch_us(coalesce(lead(ts) OVER w, ts)) - epoch_us(ts)) // 1000000 AS BIGINT) AS width_s
FROM u WINDOW w AS (PARTITION BY session_id, room ORDER BY ts, line_no, sample_id)
"""

PLAUSIBLE_RANGE_SQL = DISTINCT_SAMPLES_CTE + r"""
SELECT sample_id, rer, CASE WHEN rer IS NOT NULL THEN rer BETWEEN 0.5 AND 1.2 END AS plausible
FROM (SELECT sample_id, ((CASE WHEN isnan(s1.rer) THEN NULL ELSE s1.rer END) + (CASE WHEN isnan(s2.rer) THEN NULL ELSE s2.rer END)) / 2 AS rer FROM u)
"""


def _delta_sql(m: str) -> str:
    a, b = f"(CASE WHEN isnan(s1.{m}) THEN NULL ELSE s1.{m} END)", f"(CASE WHEN isnan(s2.{m}) THEN NULL ELSE s2.{m} END)"
    return (f"SELECT session_id, room, '{m}' AS measure, ({a} - {b}) / nullif(({a} + {b}) / 2, 0) AS delta, "
            f"({a} IS NOT NULL AND {b} IS NOT NULL AND ({a} + {b}) / 2 = 0) AS undefined FROM u")


DISCREPANCY_SUMMARY_SQL = DISTINCT_SAMPLES_CTE + ", d AS (" + " UNION ALL ".join(
    _delta_sql(m) for m in ("vo2", "vco2", "rer", "fio2", "feo2", "fico2", "feco2", "flow", "ee_kcal_min",
                            "ee_kj_min")) + r""")
SELECT session_id, room, measure, avg(delta) AS mean_delta, count(delta) AS n_rows,
       count(*) FILTER (WHERE undefined) AS n_undefined, coalesce(abs(avg(delta)) > 0.0005, false) AS flagged
FROM d GROUP BY ALL
"""

PROTOCOL_ENVELOPE_SQL = COHORT_CTES + r"""
SELECT session_id, room, protocol, min(relative_time_min) AS first_min, max(relative_time_min) AS last_min
FROM labelled WHERE protocol <> 0 GROUP BY ALL
"""

PROTOCOL_EPISODES_SQL = COHORT_CTES + r""",
ordered AS (
    SELECT *, row_number() OVER w AS rn,
           CASE WHEN lag(protocol) OVER w IS DISTINCT FROM protocol THEN 1 ELSE 0 END AS opens
    FROM labelled WINDOW w AS (PARTITION BY session_id, room ORDER BY ts, line_no)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY session_id, room ORDER BY rn) AS run FROM ordered
),
runs AS (
    SELECT session_id, room, run, any_value(protocol) AS protocol, min(ts) AS start_ts, count(*) AS n_rows,
           arg_min(ts, rn) AS first_ts
    FROM numbered GROUP BY ALL
)
SELECT session_id, room, protocol,
       CAST(row_number() OVER (PARTITION BY session_id, room, protocol ORDER BY run) AS INTEGER) AS occurrence,
       first_ts AS start_ts, lead(first_ts) OVER (PARTITION BY session_id, room ORDER BY run) AS end_ts, n_rows
FROM runs
"""

ENERGY_BY_ACTIVITY_SQL = COHORT_CTES + r"""
SELECT session_id, room, protocol, any_value(subject_code) AS subject_code,
       CASE protocol WHEN 0 THEN 'normal' WHEN 1 THEN 'sleep' WHEN 2 THEN 'eat' WHEN 3 THEN 'active'
                     WHEN 4 THEN 'ree' END AS label,
       count(*) AS minutes, avg(ee_kcal_min) AS mean_ee_kcal_min, avg(rer) AS mean_rer
FROM labelled GROUP BY session_id, room, protocol
"""

GLUCOSE_ROWS_SQL = r"""
WITH keyed AS (
    SELECT reading_id, path, ts, glucose_text, regexp_extract(path, '([^/]*)$', 1) AS name
    FROM glucose_readings WHERE ts IS NOT NULL
),
k AS (
    SELECT *, substr(name, 1, 4) AS subject_id,
           CAST(regexp_extract(name, '_v([0-9]+)_treat([0-9])\.csv$', 1) AS INTEGER) AS visit,
           CAST(regexp_extract(name, '_v([0-9]+)_treat([0-9])\.csv$', 2) AS INTEGER) AS treat,
           CAST(min(ts) OVER (PARTITION BY path) AS DATE) + INTERVAL 18 HOUR AS day_start
    FROM keyed WHERE regexp_matches(name, '_v([0-9]+)_treat([0-9])\.csv$')
),
kept AS (SELECT *, min(ts) OVER (PARTITION BY path) AS first_kept FROM k WHERE ts >= day_start)
SELECT reading_id, subject_id, visit, treat, subject_id || '_t' || CAST(treat AS VARCHAR) AS series_key, ts,
       CASE WHEN regexp_full_match(glucose_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(glucose_text AS DOUBLE) END AS glucose,
       (epoch_us(ts) - epoch_us(first_kept)) / 60000000.0 AS relative_time_min,
       CAST(floor(((epoch_us(ts) - epoch_us(first_kept)) / 60000000.0 - 360) / 1440) + 2 AS INTEGER) AS study_day,
       glucose_text
FROM kept
"""

GLUCOSE_STUDY_SQL = "SELECT * EXCLUDE (glucose_text) FROM (" + GLUCOSE_ROWS_SQL + ")"

GLUCOSE_DAILY_PROFILE_SQL = "WITH s AS (" + GLUCOSE_ROWS_SQL + r""")
SELECT series_key, study_day, count(*) AS n_readings, count(*) FILTER (WHERE glucose_text = 'Low') AS n_low,
       avg(glucose) AS mean_glucose, min(glucose) AS min_glucose, max(glucose) AS max_glucose
FROM s GROUP BY ALL
"""

TEMPERATURE_STUDY_SQL = r"""
WITH p AS (
    SELECT point_id, path, series,
           CASE WHEN contains(lower(series), 'red') THEN 'placebo' ELSE 'treatment' END AS arm,
           CASE WHEN regexp_full_match(replace(minutes_text, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(replace(minutes_text, ',', '.') AS DOUBLE) END AS minutes,
           CASE WHEN regexp_full_match(replace(temp_text, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(replace(temp_text, ',', '.') AS DOUBLE) END AS temp_c
    FROM temperature_points
)
SELECT *, CASE WHEN (minutes >= 0 AND minutes < 450) OR (minutes >= 1440 AND minutes < 1955) THEN 'sleep'
               WHEN (minutes >= 480 AND minutes < 510) OR (minutes >= 1200 AND minutes < 1230) THEN 'ree'
               WHEN (minutes >= 660 AND minutes < 680) OR (minutes >= 1380 AND minutes < 1400) THEN 'activity'
          END AS phase
FROM p WHERE minutes IS NOT NULL AND temp_c IS NOT NULL
"""

TEMPERATURE_BY_PHASE_ARM_SQL = "WITH t AS (" + TEMPERATURE_STUDY_SQL + r""")
SELECT arm, phase, count(DISTINCT (path, series)) AS n_series, count(*) AS n_points, avg(temp_c) AS mean_temp_c
FROM t WHERE phase IS NOT NULL GROUP BY ALL
"""

# Labelled rows numbered in series order, with the previous row's protocol.
SERIES_ROWS_CTES = COHORT_CTES + r""",
r AS (
    SELECT *, row_number() OVER w AS rn, lag(protocol) OVER w AS prev
    FROM labelled WINDOW w AS (PARTITION BY session_id, room ORDER BY ts, line_no)
),
meal_onsets AS (
    SELECT session_id, room, rn AS onset_rn, row_number() OVER (PARTITION BY session_id, room ORDER BY rn) AS k
    FROM r WHERE protocol = 2 AND (prev IS NULL OR prev <> 2)
)
"""

PROTOCOL_SEGMENTS_SQL = SERIES_ROWS_CTES + r""",
numbered AS (
    SELECT *, sum(CASE WHEN prev IS DISTINCT FROM protocol THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id, room ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seg
    FROM r
),
segs AS (
    SELECT session_id, room, seg, any_value(protocol) AS protocol, arg_min(relative_time_min, rn) AS start_min
    FROM numbered GROUP BY ALL
),
last_row AS (
    SELECT session_id, room, arg_max(relative_time_min, rn) AS last_min FROM r GROUP BY ALL
)
SELECT s.session_id, s.room, CAST(s.seg AS INTEGER) AS seg, s.protocol, s.start_min,
       coalesce(lead(s.start_min) OVER (PARTITION BY s.session_id, s.room ORDER BY s.seg), l.last_min) AS end_min
FROM segs s JOIN last_row l ON s.session_id = l.session_id AND s.room = l.room
"""

PROTOCOL_BLOCKS_SQL = COHORT_CTES + r""",
active AS (
    SELECT session_id, room, protocol, line_no, relative_time_min,
           lag(relative_time_min) OVER w AS prev_min
    FROM labelled WHERE protocol <> 0
    WINDOW w AS (PARTITION BY session_id, room, protocol ORDER BY relative_time_min, line_no)
),
b AS (
    SELECT *, sum(CASE WHEN prev_min IS NULL OR relative_time_min - prev_min > 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id, room, protocol ORDER BY relative_time_min, line_no
                    ROWS UNBOUNDED PRECEDING) AS block
    FROM active
)
SELECT session_id, room, protocol, CAST(block AS INTEGER) AS block,
       min(relative_time_min) AS first_min, max(relative_time_min) AS last_min
FROM b GROUP BY ALL
"""

WINDOW_AFTER_ONSET_SQL = SERIES_ROWS_CTES + r"""
SELECT r.session_id, r.room, CAST(r.rn - o.onset_rn AS INTEGER) AS "offset", r.line_no, r.ts, r.protocol,
       r.ee_kcal_min
FROM r JOIN meal_onsets o
  ON r.session_id = o.session_id AND r.room = o.room AND o.k = 1
 AND r.rn >= o.onset_rn AND r.rn < o.onset_rn + 60
"""

MEAL_RESPONSE_CURVE_SQL = SERIES_ROWS_CTES + r""",
w AS (
    SELECT r.rn - o.onset_rn AS off, r.ee_kcal_min
    FROM r JOIN meal_onsets o
      ON r.session_id = o.session_id AND r.room = o.room AND r.rn >= o.onset_rn AND r.rn < o.onset_rn + 60
)
SELECT CAST(off AS INTEGER) AS "offset", count(ee_kcal_min) AS n_windows, avg(ee_kcal_min) AS mean_ee_kcal_min
FROM w GROUP BY off
"""

SUBJECT_VISIT_SUMMARY_SQL = COHORT_CTES + r""",
keys AS (
    SELECT session_id, room,
           upper(trim(regexp_extract(source_file, '^(.+?)_v([0-9]+)_treat([0-9]+)_', 1))) AS subject,
           TRY_CAST(regexp_extract(source_file, '^(.+?)_v([0-9]+)_treat([0-9]+)_', 2) AS INTEGER) AS visit,
           TRY_CAST(regexp_extract(source_file, '^(.+?)_v([0-9]+)_treat([0-9]+)_', 3) AS INTEGER) AS treat
    FROM session_meta WHERE regexp_matches(source_file, '^(.+?)_v([0-9]+)_treat([0-9]+)_')
)
SELECT k.subject, k.visit, k.treat, l.protocol,
       count(DISTINCT CAST(l.session_id AS VARCHAR) || '/' || CAST(l.room AS VARCHAR)) AS n_stays,
       count(*) AS minutes, avg(l.ee_kcal_min) AS mean_ee_kcal_min
FROM labelled l JOIN keys k ON l.session_id = k.session_id AND l.room = k.room
GROUP BY ALL
"""

_COMPARED = ("vo2", "vco2", "rer", "fio2", "feo2", "fico2", "feco2", "flow", "ee_kcal_min", "ee_kj_min")
_ALL_MEASURES = ("vo2", "vco2", "rer", "fio2", "feo2", "fico2", "feco2", "flow", "activity", "ee_kcal_min",
                 "ee_kj_min", "pressure", "temperature", "humidity")


def _sets_sql(m: str) -> tuple[str, str]:
    """Set 1 and set 2 of measure ``m`` from struct columns ``x1``/``x2``, NaN as NULL."""
    return (f"(CASE WHEN isnan(x1.{m}) THEN NULL ELSE x1.{m} END)",
            f"(CASE WHEN isnan(x2.{m}) THEN NULL ELSE x2.{m} END)")


def _discrepant_sql(m: str) -> str:
    a, b = _sets_sql(m)
    return (f"SELECT sample_id, session_id, room, row_no, '{m}' AS measure, {a} AS s1, {b} AS s2, "
            f"({a} - {b}) / nullif(({a} + {b}) / 2, 0) AS delta FROM n")


DISCREPANT_ROWS_SQL = DISTINCT_SAMPLES_CTE + r""",
n AS (
    SELECT sample_id, session_id, room, s1 AS x1, s2 AS x2,
           row_number() OVER (PARTITION BY session_id, room ORDER BY ts, line_no, sample_id) AS row_no
    FROM u
),
d AS (""" + " UNION ALL ".join(_discrepant_sql(m) for m in _COMPARED) + r""")
SELECT * FROM d WHERE abs(delta) > 0.05 / 100
"""


def _combined_sql(m: str) -> str:
    a, b = _sets_sql(m)
    return (f"SELECT sample_id, '{m}' AS measure, ({a} + {b}) / 2 AS mean, "
            f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} WHEN {a} < {b} THEN {a} ELSE {b} END AS min, "
            f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} WHEN {a} > {b} THEN {a} ELSE {b} END AS max, "
            f"{a} AS s1, {b} AS s2 FROM n")


COMBINE_SETS_SQL = DISTINCT_SAMPLES_CTE + r""",
n AS (SELECT sample_id, s1 AS x1, s2 AS x2 FROM u)
""" + " UNION ALL ".join(_combined_sql(m) for m in _ALL_MEASURES)


def _classify_sql() -> str:
    """CASE over the default note rules, the last rule first so the last firing one wins."""
    from chamberflow.functions.notes import DEFAULT_RULES

    def group(words):
        return "(" + " OR ".join(f"contains(lower(comment), lower('{w}'))" for w in words) + ")"

    arms = []
    for rule in sorted(DEFAULT_RULES, key=lambda r: r.rule_no, reverse=True):
        cond = " AND ".join(group(g) for g in rule.groups)
        arms.append(f"WHEN {cond} THEN {{'protocol': {rule.value}, 'rule_name': '{rule.name}'}}")
    return "CASE " + " ".join(arms) + " END"


CLASSIFY_NOTES_DEFAULT_SQL = r"""
WITH routed AS (
    SELECT note_id, comment,
           unnest(CASE WHEN comment LIKE '1%' THEN [1] WHEN comment LIKE '2%' THEN [2] ELSE [1, 2] END) AS room
    FROM chamber_notes WHERE time_text IS NOT NULL AND comment IS NOT NULL
),
hit AS (SELECT note_id, room, """ + _classify_sql() + r""" AS h FROM routed)
SELECT note_id, room, h.protocol AS protocol, h.rule_name AS rule_name FROM hit
"""

GLUCOSE_METADATA_SQL = r"""
WITH g AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM glucose_readings),
per_file AS (
    SELECT path, any_value(name) AS name,
           max(patient_info) FILTER (WHERE row_index = 1) AS subject_info,
           arg_min(patient_info, row_index) FILTER (WHERE event_type = 'DateOfBirth') AS dob,
           count(ts) AS n_readings
    FROM g GROUP BY path
)
SELECT path, subject_info, CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) AS birth_date,
       CASE WHEN regexp_matches(name, '_v([0-9]+)_treat([0-9])\.csv$') THEN substr(name, 1, 4) END AS file_subject,
       CASE WHEN regexp_matches(name, '_v([0-9]+)_treat([0-9])\.csv$')
            THEN TRY_CAST(regexp_extract(name, '_v([0-9]+)_treat([0-9])\.csv$', 1) AS INTEGER) END AS visit,
       CASE WHEN regexp_matches(name, '_v([0-9]+)_treat([0-9])\.csv$')
            THEN TRY_CAST(regexp_extract(name, '_v([0-9]+)_treat([0-9])\.csv$', 2) AS INTEGER) END AS treat,
       n_readings
FROM per_file
"""

GLUCOSE_TEXT_EXCEPTIONS_SQL = r"""
SELECT path, glucose_text, count(*) AS n
FROM glucose_readings
WHERE ts IS NOT NULL
  AND (glucose_text IS NULL OR NOT regexp_full_match(glucose_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
GROUP BY ALL
"""

PARTICIPANT_SERIES_SQL = "WITH s AS (" + GLUCOSE_ROWS_SQL + r""")
SELECT substr(series_key, 1, 4) AS participant, list_sort(list(DISTINCT series_key)) AS series_keys
FROM s GROUP BY 1
"""


def _uncombined_cohort_ctes() -> str:
    """``COHORT_CTES`` with the merged measure columns replaced by ``s1_*``/``s2_*``."""
    start = COHORT_CTES.index("AS relative_time_min,") + len("AS relative_time_min,")
    end = COHORT_CTES.index("CASE WHEN k.has_notes")
    cols = ",\n".join(f"           (CASE WHEN isnan(k.s{s}.{m}) THEN NULL ELSE k.s{s}.{m} END) AS s{s}_{m}"
                      for s in (1, 2) for m in _ALL_MEASURES)
    return COHORT_CTES[:start] + "\n" + cols + ",\n           " + COHORT_CTES[end:]


PREPROCESS_UNCOMBINED_SQL = _uncombined_cohort_ctes() + "SELECT * FROM cohort"

# Per series in spectral order: position t, row count, missing ratios and irregular steps.
SPECTRAL_SERIES_CTES = COHORT_CTES + r""",
o AS (
    SELECT session_id, room, line_no, ts, rer,
           CAST(row_number() OVER w - 1 AS INTEGER) AS t,
           CASE WHEN lag(ts) OVER w IS NOT NULL AND epoch_us(ts) - epoch_us(lag(ts) OVER w) <> 60000000
                THEN 1 ELSE 0 END AS bad
    FROM cohort WINDOW w AS (PARTITION BY session_id, room ORDER BY ts, line_no)
),
per AS (
    SELECT session_id, room, count(*) AS n_rows, count(*) FILTER (WHERE rer IS NULL) AS n_null_rer,
           CAST(sum(bad) AS BIGINT) AS n_bad_steps, avg(rer) AS mean_rer
    FROM o GROUP BY ALL
)
"""

SPECTRAL_GAP_REPORT_SQL = SPECTRAL_SERIES_CTES + r"""
SELECT session_id, room, n_rows, n_null_rer, n_bad_steps,
       CASE WHEN n_rows < 4 THEN 'short' WHEN n_null_rer > 0 THEN 'null_rer' ELSE 'irregular' END AS reason
FROM per WHERE n_rows < 4 OR n_null_rer > 0 OR n_bad_steps > 0
"""

DEMEAN_SQL = SPECTRAL_SERIES_CTES + r"""
SELECT o.session_id, o.room, o.line_no, o.t, o.rer - p.mean_rer AS x
FROM o JOIN per p ON o.session_id = p.session_id AND o.room = p.room
WHERE p.n_rows >= 4 AND p.n_null_rer = 0 AND p.n_bad_steps = 0
"""


def _sensor_quality_sql() -> str:
    fields = [(s, m) for s in (1, 2) for m in _ALL_MEASURES]
    nulls = {s: " + ".join(f"CAST(x{s}.{m} IS NULL AS INTEGER)" for m in _ALL_MEASURES) for s in (1, 2)}
    nans = " + ".join(f"CAST(coalesce(isnan(x{s}.{m}), false) AS INTEGER)" for s, m in fields)
    counts = ",\n           ".join(
        f"count(CASE WHEN isnan(x{s}.{m}) THEN NULL ELSE x{s}.{m} END) AS c_{s}_{m}" for s, m in fields)
    deltas = []
    for m in _COMPARED:
        a, b = _sets_sql(m)
        deltas.append(f"avg(({a} - {b}) / nullif(({a} + {b}) / 2, 0)) AS d_{m}")
    ra, rb = _sets_sql("rer")
    empty = ", ".join(f"CASE WHEN c_{s}_{m} = 0 THEN 's{s}.{m}' END" for s, m in fields)
    flagged = " + ".join(f"CASE WHEN abs(d_{m}) > 0.05 / 100 THEN 1 ELSE 0 END" for m in _COMPARED)
    return DISTINCT_SAMPLES_CTE + f""",
n AS (SELECT session_id, room, s1 AS x1, s2 AS x2 FROM u),
agg AS (
    SELECT session_id, room, count(*) AS n_rows,
           sum({nulls[1]}) AS n_null_s1, sum({nulls[2]}) AS n_null_s2, sum({nans}) AS n_nan,
           {counts},
           {", ".join(deltas)},
           count(*) FILTER (WHERE ({ra} + {rb}) / 2 NOT BETWEEN 0.5 AND 1.2) AS n_implausible
    FROM n GROUP BY ALL
)
SELECT session_id, room, n_rows, CAST(n_null_s1 AS BIGINT) AS n_null_s1, CAST(n_null_s2 AS BIGINT) AS n_null_s2,
       CAST(n_nan AS BIGINT) AS n_nan, list_sort(list_filter([{empty}], lambda x: x IS NOT NULL)) AS empty_channels,
       CAST({flagged} AS BIGINT) AS n_flagged, n_implausible
FROM agg
"""


SENSOR_QUALITY_REPORT_SQL = _sensor_quality_sql()

EXTRACT_EPISODES_SQL = SERIES_ROWS_CTES + r""",
numbered AS (
    SELECT *, sum(CASE WHEN prev IS DISTINCT FROM protocol THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id, room ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
    FROM r
),
runs AS (
    SELECT session_id, room, run, any_value(protocol) AS protocol, min(rn) AS first_rn, max(rn) AS last_rn
    FROM numbered GROUP BY ALL
),
target AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, room ORDER BY run) AS occurrence
    FROM runs WHERE protocol = 2
),
slice_bounds AS (
    SELECT t.session_id, t.room, s.ts AS start_ts,
           coalesce(a.ts, (SELECT max(x.ts) FROM r x WHERE x.session_id = t.session_id AND x.room = t.room)) AS end_ts
    FROM target t
    JOIN r s ON s.session_id = t.session_id AND s.room = t.room AND s.rn = t.first_rn
    LEFT JOIN r a ON a.session_id = t.session_id AND a.room = t.room AND a.rn = t.last_rn + 1
    WHERE t.occurrence = 1
),
sliced AS (
    SELECT r.* FROM r JOIN slice_bounds b ON r.session_id = b.session_id AND r.room = b.room
    WHERE r.ts >= b.start_ts AND r.ts <= b.end_ts
)
SELECT session_id, room, line_no, ts,
       relative_time_min - arg_min(relative_time_min, rn) OVER (PARTITION BY session_id, room) AS relative_time_min,
       protocol, ee_kcal_min, rer,
       bool_or(protocol NOT IN (0, 2)) OVER (PARTITION BY session_id, room) AS interference
FROM sliced
"""

# Stays of keyed export files with their output time extent, and the cleaned glucose rows.
STAYS_CTES = COHORT_CTES + r""",
keys AS (
    SELECT session_id, room,
           upper(trim(regexp_extract(source_file, '^(.+?)_v([0-9]+)_treat([0-9]+)_', 1))) AS subject,
           TRY_CAST(regexp_extract(source_file, '^(.+?)_v([0-9]+)_treat([0-9]+)_', 3) AS INTEGER) AS treat
    FROM session_meta WHERE regexp_matches(source_file, '^(.+?)_v([0-9]+)_treat([0-9]+)_')
),
stays AS (
    SELECT c.session_id, c.room, k.subject, k.treat, min(c.ts) AS first_ts, max(c.ts) AS last_ts
    FROM cohort c JOIN keys k ON c.session_id = k.session_id AND c.room = k.room
    GROUP BY ALL
),
g AS (""" + GLUCOSE_ROWS_SQL + r"""),
during AS (
    SELECT g.reading_id, s.session_id, s.room, g.subject_id, g.treat, g.ts, g.glucose, s.subject
    FROM g JOIN stays s ON upper(g.subject_id) = s.subject AND g.treat = s.treat
     AND g.ts >= s.first_ts AND g.ts <= s.last_ts
)
"""

GLUCOSE_DURING_STAY_SQL = STAYS_CTES + """
SELECT reading_id, session_id, room, subject_id, treat, ts, glucose FROM during
"""

SIGNAL_OVERLAY_SQL = STAYS_CTES + r"""
SELECT s.subject, s.treat, c.session_id, c.room, 'ee_kcal_min' AS signal, c.ts, c.ee_kcal_min AS value,
       c.line_no, CAST(NULL AS BIGINT) AS reading_id
FROM cohort c JOIN stays s ON c.session_id = s.session_id AND c.room = s.room
UNION ALL
SELECT subject, treat, session_id, room, 'glucose' AS signal, ts, glucose AS value, CAST(NULL AS INTEGER) AS line_no,
       reading_id
FROM during
"""

# Raw exports: lines, banner position, kept columns and the first line whose clocks disagree.
EXPORT_CHECKS_CTES = r"""
WITH f AS (
    SELECT file_id, path, content,
           CASE WHEN content = '' THEN []::VARCHAR[]
                ELSE string_split_regex(regexp_replace(content, '\r?\n$', ''), '\r?\n') END AS lines
    FROM export_files
),
b AS (
    SELECT *, coalesce(list_position(list_transform(lines, lambda l: starts_with(l, 'Room 1 Set 1')), true), 0)
              AS banner
    FROM f
),
d AS (
    SELECT *, CASE WHEN banner > 0 THEN list_filter(lines[banner + 2:], lambda l: NOT regexp_full_match(l, '\s*'))
              END AS data
    FROM b
),
dl AS (SELECT file_id, unnest(data) AS line, generate_subscripts(data, 1) AS line_idx FROM d WHERE len(data) > 0),
dc AS (SELECT file_id, line_idx, string_split(line, chr(9)) AS c FROM dl),
cp AS (SELECT file_id, unnest(c) AS v, generate_subscripts(c, 1) AS i FROM dc),
keep AS (SELECT file_id, list_sort(list(DISTINCT i) FILTER (WHERE v <> '')) AS keep FROM cp GROUP BY file_id),
kept_rows AS (
    SELECT dc.file_id, dc.line_idx, list_transform(k.keep, lambda i: coalesce(dc.c[i], '')) AS r
    FROM dc JOIN keep k ON dc.file_id = k.file_id WHERE len(k.keep) = 64
),
clocks AS (
    SELECT file_id, min(line_idx) FILTER (
               WHERE NOT (r[1] || ' ' || r[2] = r[17] || ' ' || r[18] AND r[1] || ' ' || r[2] = r[33] || ' ' || r[34]
                          AND r[1] || ' ' || r[2] = r[49] || ' ' || r[50])) AS first_bad
    FROM kept_rows GROUP BY file_id
),
checked AS (
    SELECT d.file_id, d.path, d.lines,
           CASE WHEN NOT lower(d.path) LIKE '%.txt' THEN 'extension'
                WHEN d.content = '' THEN 'empty'
                WHEN NOT coalesce(starts_with(d.lines[1], 'OmniCal software'), false) THEN 'signature'
                WHEN d.banner = 0 THEN 'no_banner'
                WHEN len(coalesce(k.keep, [])) <> 64 THEN 'columns'
                WHEN c.first_bad IS NOT NULL THEN 'clock' END AS reason,
           c.first_bad
    FROM d LEFT JOIN keep k ON d.file_id = k.file_id LEFT JOIN clocks c ON d.file_id = c.file_id
)
"""

EXPORT_REJECTS_SQL = EXPORT_CHECKS_CTES + r"""
SELECT file_id, path, reason, CAST(CASE WHEN reason = 'clock' THEN first_bad END AS INTEGER) AS bad_line
FROM checked WHERE reason IS NOT NULL
"""


def _header_room_sql(room: int, keys_line: int, values_line: int) -> str:
    return f"""
    SELECT file_id, {room} AS room, string_split(lines[{keys_line}], chr(9))[2:] AS keys,
           string_split(regexp_replace(lines[{values_line}], '^\\s+|\\s+$', '', 'g'), chr(9)) AS vals
    FROM checked WHERE reason IS NULL"""


EXPORT_HEADERS_SQL = EXPORT_CHECKS_CTES + ", h AS (" + _header_room_sql(1, 4, 5) + "\n    UNION ALL" + \
    _header_room_sql(2, 6, 7) + r"""
)
SELECT file_id, room, vals[list_position(keys, 'Subject ID')] AS subject_id,
       nullif(vals[list_position(keys, 'Comments')], '') AS comments, CAST(len(keys) AS INTEGER) AS n_pairs
FROM h
"""

FILE_CATALOG_SQL = r"""
WITH n AS (
    SELECT path, kind, regexp_extract(path, '([^/]*)$', 1) AS name
    FROM (SELECT path, 'export' AS kind FROM export_files UNION ALL SELECT path, 'note' AS kind FROM note_files)
)
SELECT path, kind, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(name, '([0-9]{12})\.[tT][xX][tT]$', 1) AS stamp
FROM n WHERE regexp_matches(name, '^(Results_.*_[0-9]{12}|note_[0-9]{12})\.txt$', 'i')
"""

PAIR_BY_STAMP_SQL = "WITH c AS (" + FILE_CATALOG_SQL + r"""),
e AS (SELECT folder, stamp, path AS export_path FROM c WHERE kind = 'export'),
n AS (SELECT folder, stamp, path AS note_path FROM c WHERE kind = 'note')
SELECT coalesce(e.folder, n.folder) AS folder, coalesce(e.stamp, n.stamp) AS stamp, e.export_path, n.note_path,
       CASE WHEN e.export_path IS NOT NULL AND n.note_path IS NOT NULL THEN 'paired'
            WHEN e.export_path IS NOT NULL THEN 'no_notes' ELSE 'no_export' END AS status
FROM e FULL JOIN n ON e.folder = n.folder AND e.stamp = n.stamp
"""


def _field_sql(i: int) -> str:
    """Field ``i`` (1-based) of a kept row as a double: empty, unparsable or NaN text is NULL."""
    v = f"TRY_CAST(CASE WHEN r[{i}] <> '' THEN r[{i}] END AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def _landed_room_sql(room: int, clock_block: int, set1_block: int, set2_block: int) -> str:
    d, t = f"r[{clock_block * 16 + 1}]", f"r[{clock_block * 16 + 2}]"
    ts = (f"CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') "
          f"AND regexp_full_match({t}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
          f"THEN try_strptime('20' || substr({d}, 7, 2) || '-' || substr({d}, 1, 2) || '-' || substr({d}, 4, 2) "
          f"|| ' ' || {t}, '%Y-%m-%d %H:%M:%S') END")
    cols = [f"{_field_sql(block * 16 + 3 + j)} AS s{s}_{m}"
            for s, block in ((1, set1_block), (2, set2_block)) for j, m in enumerate(_ALL_MEASURES)]
    return (f"SELECT k.file_id, {room} AS room, CAST(k.line_idx AS INTEGER) AS line_no, {ts} AS ts, "
            + ", ".join(cols)
            + " FROM kept_rows k JOIN checked c ON k.file_id = c.file_id WHERE c.reason IS NULL")


# Blocks in file order are room 1 set 1, room 2 set 1, room 1 set 2, room 2 set 2.
INGEST_EXPORTS_SQL = EXPORT_CHECKS_CTES + _landed_room_sql(1, 0, 0, 2) + "\nUNION ALL\n" + _landed_room_sql(2, 1, 1, 3)

# Qualifying series demeaned, and the lower half of their spectrum by a direct DFT.
SPECTRUM_CTES = SPECTRAL_SERIES_CTES + r""",
q AS (
    SELECT o.session_id, o.room, o.t, o.rer - p.mean_rer AS x, p.n_rows AS n
    FROM o JOIN per p ON o.session_id = p.session_id AND o.room = p.room
    WHERE p.n_rows >= 4 AND p.n_null_rer = 0 AND p.n_bad_steps = 0
),
bins AS (
    SELECT session_id, room, n_rows AS n, unnest(range(n_rows // 2)) AS k
    FROM per WHERE n_rows >= 4 AND n_null_rer = 0 AND n_bad_steps = 0
),
dft AS (
    SELECT b.session_id, b.room, b.k, b.n,
           sum(q.x * cos(2 * pi() * b.k * q.t / b.n)) AS re, -sum(q.x * sin(2 * pi() * b.k * q.t / b.n)) AS im
    FROM bins b JOIN q ON b.session_id = q.session_id AND b.room = q.room
    GROUP BY ALL
),
spec AS (
    SELECT session_id, room, CAST(k AS INTEGER) AS bin, 60.0 * k / n AS freq_cph, re, im,
           sqrt(re * re + im * im) AS magnitude, n // 2 AS h
    FROM dft
)
"""

SPECTRUM_SQL = SPECTRUM_CTES + "SELECT session_id, room, bin, freq_cph, re, im, magnitude FROM spec"

# Peaks: runs of equal magnitude, higher than the runs on both sides, not touching the
# first or last bin; a run's peak is its middle bin, rounded down, of height 20 or more.
SPECTRAL_PEAKS_CTES = SPECTRUM_CTES + r""",
opened AS (
    SELECT *, CASE WHEN magnitude IS DISTINCT FROM lag(magnitude) OVER (PARTITION BY session_id, room ORDER BY bin)
                   THEN 1 ELSE 0 END AS opens
    FROM spec
),
marked AS (
    SELECT *, sum(opens) OVER (PARTITION BY session_id, room ORDER BY bin ROWS UNBOUNDED PRECEDING) AS run
    FROM opened
),
runs AS (
    SELECT session_id, room, run, min(bin) AS first_bin, max(bin) AS last_bin, any_value(magnitude) AS magnitude,
           any_value(h) AS h
    FROM marked GROUP BY ALL
),
flanked AS (
    SELECT *, lag(magnitude) OVER w AS before, lead(magnitude) OVER w AS after
    FROM runs WINDOW w AS (PARTITION BY session_id, room ORDER BY run)
),
peaks AS (
    SELECT f.session_id, f.room, (f.first_bin + f.last_bin) // 2 AS bin
    FROM flanked f
    WHERE f.before < f.magnitude AND f.after < f.magnitude AND f.first_bin > 0 AND f.last_bin < f.h - 1
      AND f.magnitude >= 20
),
ranked AS (
    SELECT s.session_id, s.room, CAST(row_number() OVER (PARTITION BY s.session_id, s.room ORDER BY s.bin) AS INTEGER)
               AS rank, s.bin, s.freq_cph, s.magnitude
    FROM peaks p JOIN spec s ON p.session_id = s.session_id AND p.room = s.room AND p.bin = s.bin
)
"""

SPECTRAL_PEAKS_SQL = SPECTRAL_PEAKS_CTES + "SELECT * FROM ranked"

NTH_PEAK_SQL = SPECTRAL_PEAKS_CTES + "SELECT session_id, room, bin, freq_cph, magnitude FROM ranked WHERE rank = 8"


def _rebuild_sql(keep: str, only_targeted: bool = False) -> str:
    """Rebuild of each qualifying series from the bins ``keep`` selects (a condition on
    ``k``, ``n`` and the signed frequency ``f``; ``target`` is the series' 8th peak):
    ``y_t = Re(sum X_k e^(2 pi i k t / n)) / n``, one row per series row."""
    rows = "o JOIN targets g ON o.session_id = g.session_id AND o.room = g.room" if only_targeted else "o"
    return SPECTRAL_PEAKS_CTES + f""",
targets AS (SELECT session_id, room, freq_cph AS target FROM ranked WHERE rank = 8),
all_bins AS (
    SELECT session_id, room, n_rows AS n, unnest(range(n_rows)) AS k
    FROM per WHERE n_rows >= 4 AND n_null_rer = 0 AND n_bad_steps = 0
),
signed_bins AS (
    SELECT b.*, CASE WHEN 2 * b.k < b.n THEN CAST(60 AS DOUBLE) * b.k / b.n
                     ELSE CAST(60 AS DOUBLE) * (b.k - b.n) / b.n END AS f, g.target
    FROM all_bins b LEFT JOIN targets g ON b.session_id = g.session_id AND b.room = g.room
),
kept_bins AS (SELECT * FROM signed_bins WHERE {keep}),
xk AS (
    SELECT b.session_id, b.room, b.k, b.n,
           sum(q.x * cos(2 * pi() * b.k * q.t / b.n)) AS re, -sum(q.x * sin(2 * pi() * b.k * q.t / b.n)) AS im
    FROM kept_bins b JOIN q ON b.session_id = q.session_id AND b.room = q.room
    GROUP BY ALL
),
yt AS (
    SELECT q.session_id, q.room, q.t,
           sum(x.re * cos(2 * pi() * x.k * q.t / x.n) - x.im * sin(2 * pi() * x.k * q.t / x.n)) / any_value(q.n) AS y
    FROM q JOIN xk x ON q.session_id = x.session_id AND q.room = x.room
    GROUP BY ALL
)
SELECT o.session_id, o.room, o.line_no, coalesce(yt.y, 0.0) AS y
FROM {rows}
JOIN per p ON o.session_id = p.session_id AND o.room = p.room
LEFT JOIN yt ON o.session_id = yt.session_id AND o.room = yt.room AND o.t = yt.t
WHERE p.n_rows >= 4 AND p.n_null_rer = 0 AND p.n_bad_steps = 0
"""


LOW_PASS_SQL = _rebuild_sql("abs(f) <= 0.8")

NOTCH_SQL = _rebuild_sql("NOT (f >= 0.54 - 0.2 AND f <= 0.54 + 0.2)")

BAND_PASS_SQL = _rebuild_sql("k < n // 2 AND abs(CAST(60 AS DOUBLE) * k / n - target) <= 0.1", only_targeted=True)

# Raw note logs: text (UTF-8 when valid, else each byte as its Latin-1 character) and
# the lines from line 5 on.
NOTE_LOG_CTES = r"""
WITH dec AS (
    SELECT file_id, path, try(decode(content)) AS utf8,
           array_to_string(list_transform(range(octet_length(content)),
               lambda i: chr(CAST('0x' || substr(hex(content), 2 * i + 1, 2) AS INTEGER))), '') AS latin1
    FROM note_files
),
txt AS (
    SELECT file_id, path, coalesce(utf8, latin1) AS text,
           CASE WHEN utf8 IS NOT NULL THEN 'utf-8' ELSE 'latin-1' END AS encoding
    FROM dec
),
body AS (
    SELECT *, (CASE WHEN text = '' THEN []::VARCHAR[]
                    ELSE string_split_regex(regexp_replace(text, '\r?\n$', ''), '\r?\n') END)[5:] AS lines
    FROM txt
)
"""

NOTE_LOG_SUMMARY_SQL = NOTE_LOG_CTES + r"""
SELECT file_id, encoding, contains(text, chr(13) || chr(10)) AS crlf, regexp_matches(text, '[\r\n]$') AS final_newline,
       CAST(len(list_filter(lines, lambda l: NOT regexp_full_match(l, '\s*') AND len(string_split(l, chr(9))) >= 3))
            AS BIGINT) AS n_notes,
       CAST(len(list_filter(lines, lambda l: NOT regexp_full_match(l, '\s*') AND len(string_split(l, chr(9))) < 3))
            AS BIGINT) AS n_short,
       CAST(len(list_filter(lines, lambda l: regexp_full_match(l, '\s*'))) AS BIGINT) AS n_blank,
       nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]{12})', 1), '') AS stamp
FROM body
"""

INGEST_NOTE_LOGS_SQL = NOTE_LOG_CTES + r""",
kept AS (
    SELECT file_id,
           list_filter(lines, lambda l: NOT regexp_full_match(l, '\s*') AND len(string_split(l, chr(9))) >= 3) AS notes
    FROM body
),
one AS (
    SELECT file_id, unnest(notes) AS line, generate_subscripts(notes, 1) AS note_no FROM kept WHERE len(notes) > 0
),
cells AS (
    SELECT file_id, note_no, string_split(line, chr(9)) AS c FROM one
)
SELECT file_id, CAST(note_no AS INTEGER) AS note_no,
       CASE WHEN regexp_full_match(c[1], '[0-9]{2}/[0-9]{2}/[0-9]{2}') AND regexp_full_match(c[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime('20' || substr(c[1], 7, 2) || '-' || substr(c[1], 1, 2) || '-' || substr(c[1], 4, 2)
                              || ' ' || c[2], '%Y-%m-%d %H:%M:%S') END AS ts,
       array_to_string(c[3:], chr(9)) AS comment
FROM cells
"""

PREPROCESS_RECORDS_SQL = EXPORT_CHECKS_CTES + ", landed AS (" + _landed_room_sql(1, 0, 0, 2) + "\nUNION ALL\n" + \
    _landed_room_sql(2, 1, 1, 3) + "), h AS (" + _header_room_sql(1, 4, 5) + "\n    UNION ALL" + \
    _header_room_sql(2, 6, 7) + r"""
)
SELECT e.record_id, l.file_id, l.room, l.line_no, h.vals[list_position(h.keys, 'Subject ID')] AS subject_code, l.ts,
       (epoch_us(l.ts) - epoch_us(min(l.ts) OVER (PARTITION BY l.file_id, l.room))) / 60000000.0 AS relative_time_min,
       """ + ",\n       ".join(f"(l.s1_{m} + l.s2_{m}) / 2 AS {m}" for m in _ALL_MEASURES) + r"""
FROM landed l
JOIN export_files e ON l.file_id = e.file_id AND e.record_id IS NOT NULL
LEFT JOIN h ON h.file_id = l.file_id AND h.room = l.room
"""


def _paired_files_sql() -> str:
    """The cohort statement over raw files: landed exports, their header subjects and the
    notes of the log paired by stamp stand in for the landed tables of the same names."""
    note_ctes = (NOTE_LOG_CTES.replace("WITH dec AS", "nl_dec AS").replace("FROM dec\n", "FROM nl_dec\n")
                 .replace("txt AS (", "nl_txt AS (").replace("FROM txt\n", "FROM nl_txt\n")
                 .replace("body AS (", "nl_body AS ("))
    sets = {s: "{" + ", ".join(f"'{m}': s{s}_{m}" for m in _ALL_MEASURES) + "}" for s in (1, 2)}
    shadow = f""", landed AS ({_landed_room_sql(1, 0, 0, 2)}
UNION ALL
{_landed_room_sql(2, 1, 1, 3)}), h AS ({_header_room_sql(1, 4, 5)}
    UNION ALL{_header_room_sql(2, 6, 7)}
),
{note_ctes},
nl_notes AS (
    SELECT file_id, list_filter(lines, lambda l: NOT regexp_full_match(l, '\\s*') AND len(string_split(l, chr(9))) >= 3)
           AS notes
    FROM nl_body
),
nl_one AS (
    SELECT file_id, unnest(notes) AS line, generate_subscripts(notes, 1) AS note_no FROM nl_notes WHERE len(notes) > 0
),
named AS (
    SELECT 'export' AS kind, file_id, path FROM export_files UNION ALL SELECT 'note', file_id, path FROM note_files
),
keyed AS (
    SELECT kind, file_id, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           regexp_extract(path, '([^/]*)$', 1) AS name FROM named
),
pairs AS (
    SELECT e.file_id AS export_id, n.file_id AS note_id
    FROM keyed e JOIN keyed n
      ON e.kind = 'export' AND n.kind = 'note' AND e.folder = n.folder
     AND regexp_matches(e.name, '^Results_.*_[0-9]{{12}}\\.txt$', 'i') AND regexp_matches(n.name, '^note_[0-9]{{12}}\\.txt$')
     AND regexp_extract(e.name, '([0-9]{{12}})\\.[tT][xX][tT]$', 1) = regexp_extract(n.name, '([0-9]{{12}})\\.txt$', 1)
),
chamber_notes AS (
    SELECT row_number() OVER () AS note_id, p.export_id AS session_id, CAST(o.note_no AS INTEGER) AS note_no,
           string_split(o.line, chr(9))[1] AS date_text, string_split(o.line, chr(9))[2] AS time_text,
           array_to_string(string_split(o.line, chr(9))[3:], chr(9)) AS comment
    FROM nl_one o JOIN pairs p ON o.file_id = p.note_id
),
chamber_samples AS (
    SELECT row_number() OVER () AS sample_id, file_id AS session_id, room, line_no, ts,
           {sets[1]} AS s1, {sets[2]} AS s2
    FROM landed
),
session_meta AS (
    SELECT file_id AS session_id, room, vals[list_position(keys, 'Subject ID')] AS subject_id FROM h
)"""
    cohort = COHORT_CTES.lstrip()
    assert cohort.startswith("WITH ")
    measures = ", ".join(_ALL_MEASURES)
    return (EXPORT_CHECKS_CTES + shadow + ",\n" + cohort[len("WITH "):]
            + f"SELECT session_id AS file_id, room, line_no, subject_code, ts, relative_time_min, {measures}, protocol"
            + " FROM cohort")


PREPROCESS_PAIRED_FILES_SQL = _paired_files_sql()

COMPARE_RULE_SETS_SQL = COHORT_CTES + r""",
default_hits AS (SELECT session_id, room, note_no, ts, comment, """ + _classify_sql() + r""" AS h FROM routed),
default_times AS (
    SELECT e.session_id, e.room, e.note_no, e.h.protocol AS protocol,
           CASE WHEN regexp_matches(e.comment, '([0-9]|0[0-9]|1[0-9]|2[0-3]):[0-5][0-9]')
                THEN date_trunc('day', e.ts) + CAST(regexp_extract(e.comment, '([0-9]|0[0-9]|1[0-9]|2[0-3]):[0-5][0-9]') || ':00' AS INTERVAL)
                ELSE e.ts END AS event_ts
    FROM default_hits e LEFT JOIN drift d USING (session_id)
    WHERE e.h IS NOT NULL AND (d.note_no IS NULL OR e.note_no <> d.note_no)
),
default_events AS (
    SELECT session_id, room, event_ts, arg_max(protocol, note_no) AS protocol
    FROM default_times WHERE event_ts IS NOT NULL GROUP BY ALL
),
both_labels AS (
    SELECT l.session_id, l.room, l.ts, l.protocol AS own_protocol, coalesce(e.protocol, 0) AS default_protocol
    FROM labelled l ASOF LEFT JOIN default_events e
      ON e.session_id = l.session_id AND e.room = l.room AND l.ts >= e.event_ts
)
SELECT session_id, room, default_protocol, own_protocol, default_protocol <> own_protocol AS changed,
       count(*) AS minutes, min(ts) AS first_ts
FROM both_labels GROUP BY ALL
"""

_MEAL_ROWS = SERIES_ROWS_CTES[len(COHORT_CTES):]

MEAL_GLUCOSE_RESPONSE_SQL = STAYS_CTES + _MEAL_ROWS + r""",
meals AS (
    SELECT o.session_id, o.room, o.k, r.ts AS onset_ts
    FROM meal_onsets o JOIN r ON r.session_id = o.session_id AND r.room = o.room AND r.rn = o.onset_rn
),
readings AS (SELECT * FROM during WHERE glucose IS NOT NULL),
found AS (
    SELECT m.session_id, m.room, m.k, m.onset_ts, max(d.subject) AS subject_id, max(d.treat) AS treat, count(*) AS n_readings,
           max(d.glucose) AS peak_glucose, arg_min(d.ts, (-d.glucose, d.ts)) AS peak_ts
    FROM meals m JOIN readings d ON d.session_id = m.session_id AND d.room = m.room
     AND d.ts >= m.onset_ts AND d.ts < m.onset_ts + INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT f.session_id, f.room, CAST(f.k AS INTEGER) AS meal_no, f.subject_id, f.treat, f.onset_ts, f.n_readings,
       (SELECT d.glucose FROM readings d WHERE d.session_id = f.session_id AND d.room = f.room AND d.ts < f.onset_ts
        ORDER BY d.ts DESC, d.reading_id DESC LIMIT 1) AS glucose_before,
       f.peak_glucose, (epoch_us(f.peak_ts) - epoch_us(f.onset_ts)) / 60000000.0 AS minutes_to_peak,
       (SELECT avg(r.ee_kcal_min) FROM r WHERE r.session_id = f.session_id AND r.room = f.room
         AND r.ts >= f.onset_ts AND r.ts < f.onset_ts + INTERVAL 60 MINUTE) AS mean_ee_kcal_min
FROM found f
"""

STUDY_COVERAGE_SQL = r"""
WITH items AS (
    SELECT source_file AS path, 1 AS stay, EXISTS (SELECT 1 FROM chamber_samples s WHERE s.session_id = m.session_id AND s.room = m.room) AS sampled,
           EXISTS (SELECT 1 FROM chamber_notes n WHERE n.session_id = m.session_id AND time_text IS NOT NULL AND comment IS NOT NULL) AS noted,
           0 AS monitor, 0 AS saved
    FROM session_meta m
    UNION ALL SELECT DISTINCT path, 0, false, false, 1, 0 FROM glucose_readings
    UNION ALL SELECT path, 0, false, false, 0, 1 FROM processed_files WHERE path LIKE '%\_data.csv' ESCAPE '\' OR path LIKE '%\_combined.csv' ESCAPE '\'
),
named AS (SELECT *, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([A-Za-z0-9_]{4})_v([0-9]+)_treat([0-9])', ['a', 'b', 'c']) AS k FROM items),
counts AS (
    SELECT CASE WHEN k.a <> '' THEN upper(k.a) END AS subject, TRY_CAST(k.b AS INTEGER) AS visit, TRY_CAST(k.c AS INTEGER) AS treat,
           CAST(sum(stay) AS BIGINT) AS stays, count(*) FILTER (WHERE sampled) AS samples, count(*) FILTER (WHERE noted) AS notes,
           CAST(sum(monitor) AS BIGINT) AS glucose, CAST(sum(saved) AS BIGINT) AS saved_series
    FROM named GROUP BY ALL
)
SELECT *, list_filter([CASE WHEN glucose = 0 THEN 'glucose' END, CASE WHEN notes = 0 THEN 'notes' END, CASE WHEN samples = 0 THEN 'samples' END,
                       CASE WHEN saved_series = 0 THEN 'saved_series' END, CASE WHEN stays = 0 THEN 'stays' END], lambda x: x IS NOT NULL) AS missing
FROM counts
"""

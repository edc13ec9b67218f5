"""Reference implementations of the reports in DuckDB SQL, used by tests to verify the results.

The templates take the selected rows with a ``message_id``, so they also cover per-request reports.
Organization-wide reports use a constant id and drop it from the output.
"""

NORMALIZED_SCORE_SQL = "round_even(score / nullif(max_score, 0) * 100 * 100, 0) / 100"

ATTENDANCE_RECORDS_SQL = """
SELECT a.*, s.session_date, s.location_id, s.program_id, s.semester_id, s.tutor_id, s.substitute
FROM session_students a
JOIN sessions s ON s.id = a.session_id
JOIN students p ON p.id = a.student_id
"""

RESULT_RECORDS_SQL = """
SELECT r.*, s.session_date, s.location_id, s.program_id, s.semester_id
FROM assessments_students r
JOIN sessions s ON s.id = r.session_id
JOIN students p ON p.id = r.student_id
"""

SESSION_LIST_TEMPLATE = """
SELECT s.message_id, s.tutor_id, t.first_name, t.last_name, s.id AS session_id, s.student_count,
       s.session_date, s.duration, s.notes, p.program_name, s.start_time, s.substitute
FROM ({selected}) s
LEFT JOIN tutors t ON t.id = s.tutor_id
LEFT JOIN programs p ON p.id = s.program_id
"""

WORKLOAD_TEMPLATE = f"""
SELECT message_id, first_name, last_name, tutor_id, program_name,
       coalesce(sum(student_count), 0)::BIGINT AS total_students,
       CASE WHEN bool_or(substitute) THEN 'Yes' ELSE 'No' END AS substitute_flag,
       count(*) AS sessions
FROM ({SESSION_LIST_TEMPLATE})
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND program_name IS NOT NULL
GROUP BY ALL
"""

_DATE_SPINE_TEMPLATE = """
SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
FROM (SELECT message_id, min(session_date)::DATE AS first_day, max(session_date)::DATE AS last_day
      FROM taken GROUP BY ALL)
"""

WORKLOAD_CALENDAR_TEMPLATE = f"""
WITH taken AS ({{selected}}),
cells AS (
    SELECT message_id, tutor_id, session_date::DATE AS day, string_agg('P', ' ,') AS cell
    FROM taken WHERE session_date IS NOT NULL GROUP BY ALL
),
calendars AS (
    SELECT message_id, tutor_id, first_day, last_day,
           string_agg(coalesce(cell, 'N'), '|' ORDER BY day) AS day_cells
    FROM (SELECT DISTINCT message_id, tutor_id FROM cells)
    JOIN ({_DATE_SPINE_TEMPLATE}) USING (message_id)
    LEFT JOIN cells USING (message_id, tutor_id, day)
    GROUP BY ALL
)
SELECT w.*, first_day, last_day, day_cells
FROM ({WORKLOAD_TEMPLATE}) w JOIN calendars USING (message_id, tutor_id)
"""

ATTENDANCE_EXTRACT_TEMPLATE = """
SELECT a.message_id, s.id, s.first_name, s.last_name, s.grade_level, a.id AS session_id, a.absent,
       a.duration, a.session_date, s.timeframe, s.timeframe_start, s.timeframe_end,
       CASE WHEN a.subject_id IS NULL THEN 'NA' ELSE j.title END AS subject, p.program_name
FROM ({selected}) a
JOIN students s ON s.id = a.student_id
LEFT JOIN subjects j ON j.id = a.subject_id
LEFT JOIN programs p ON p.id = a.program_id
"""

ATTENDANCE_LIST_TEMPLATE = f"""
SELECT * REPLACE (session_date::DATE AS session_date), if(absent, 'A', 'P') AS present
FROM ({ATTENDANCE_EXTRACT_TEMPLATE})
"""

ATTENDANCE_CALENDAR_TEMPLATE = f"""
WITH taken AS ({ATTENDANCE_EXTRACT_TEMPLATE}),
shown AS (
    SELECT * FROM taken
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
      AND subject IS NOT NULL AND program_name IS NOT NULL
),
totals AS (
    SELECT message_id, id, first_name, last_name, subject, program_name,
           coalesce(sum(duration), 0)::BIGINT AS duration_total,
           count(*) FILTER (WHERE absent) AS absent_count, count(*) AS present_count
    FROM shown GROUP BY ALL
),
cells AS (
    SELECT message_id, id, subject, program_name AS calendar_program, session_date::DATE AS day,
           string_agg(if(absent, 'A', 'P'), ' ,' ORDER BY session_date, session_id) AS cell
    FROM shown WHERE session_date IS NOT NULL GROUP BY ALL
),
calendars AS (
    SELECT message_id, id, subject, calendar_program, first_day, last_day,
           string_agg(coalesce(cell, '{{fill}}'), '|' ORDER BY day) AS day_cells
    FROM (SELECT DISTINCT message_id, id, subject, calendar_program FROM cells)
    JOIN ({_DATE_SPINE_TEMPLATE}) USING (message_id)
    LEFT JOIN cells USING (message_id, id, subject, calendar_program, day)
    GROUP BY ALL
)
SELECT t.*, calendar_program, first_day, last_day, day_cells
FROM totals t JOIN calendars USING (message_id, id, subject)
"""

ASSESSMENT_EXTRACT_TEMPLATE = """
SELECT r.message_id, s.id, s.first_name, s.last_name, r.session_date, r.session_id,
       a.title AS assessment_title, r.subject_id, j.title AS subject_title, a.letter, a.cycle,
       a.pre, a.mid, a.post, a.version, r.score, a.max_score
FROM ({selected}) r
JOIN students s ON s.id = r.student_id
LEFT JOIN assessments a ON a.id = r.assessment_id
LEFT JOIN subjects j ON j.id = r.subject_id
"""

SCORE_LIST_TEMPLATE = f"""
SELECT * EXCLUDE (subject_id) REPLACE (session_date::DATE AS session_date),
       {NORMALIZED_SCORE_SQL} AS normalized_score
FROM ({ASSESSMENT_EXTRACT_TEMPLATE})
"""


def _build_export_sql(template: str, source_sql: str, **params: str) -> str:
    report_sql = template.format(
        selected=f"SELECT 0 AS message_id, * FROM ({source_sql})", **params
    )
    return f"SELECT * EXCLUDE (message_id) FROM ({report_sql})"


_SESSIONS_SINCE_2024 = (
    "SELECT * FROM sessions WHERE session_date >= TIMESTAMP '2024-01-01'"
)

TUTOR_SESSIONS_SQL = f"""
SELECT s.id AS session_id, s.tutor_id, s.session_date, s.substitute, s.student_count, s.start_time,
       s.duration, s.notes, t.first_name, t.last_name, p.program_name, p.id AS program_id
FROM ({_SESSIONS_SINCE_2024}) s
LEFT JOIN tutors t ON t.id = s.tutor_id
LEFT JOIN programs p ON p.id = s.program_id
"""

STUDENT_SESSIONS_SQL = _build_export_sql(
    ATTENDANCE_EXTRACT_TEMPLATE, ATTENDANCE_RECORDS_SQL
)

STUDENT_ASSESSMENTS_SQL = _build_export_sql(
    ASSESSMENT_EXTRACT_TEMPLATE, RESULT_RECORDS_SQL
)

TUTOR_DETAIL_SQL = _build_export_sql(SESSION_LIST_TEMPLATE, _SESSIONS_SINCE_2024)

TUTOR_CALENDAR_SQL = _build_export_sql(WORKLOAD_CALENDAR_TEMPLATE, _SESSIONS_SINCE_2024)

TUTOR_SUMMARY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY first_name, last_name, tutor_id, program_name) AS line_number
FROM ({_build_export_sql(WORKLOAD_TEMPLATE, "SELECT * FROM sessions")})
"""

STUDENT_DETAIL_SQL = _build_export_sql(ATTENDANCE_LIST_TEMPLATE, ATTENDANCE_RECORDS_SQL)

STUDENT_CALENDAR_SQL = _build_export_sql(
    ATTENDANCE_CALENDAR_TEMPLATE, ATTENDANCE_RECORDS_SQL, fill="A"
)

STUDENT_CALENDAR_PER_PROGRAM_SQL = f"""
SELECT * EXCLUDE (calendar_program)
FROM ({_build_export_sql(ATTENDANCE_CALENDAR_TEMPLATE, ATTENDANCE_RECORDS_SQL, fill="N")})
WHERE calendar_program = program_name
"""

ASSESSMENT_DETAIL_SQL = f"""
{_build_export_sql(SCORE_LIST_TEMPLATE, RESULT_RECORDS_SQL)} WHERE EXISTS ({ATTENDANCE_RECORDS_SQL})
"""

SCORE_ORDER_SQL = """
id, session_date NULLS FIRST, session_id, assessment_title NULLS FIRST, subject_title NULLS FIRST,
letter NULLS FIRST, cycle NULLS FIRST, pre NULLS FIRST, mid NULLS FIRST, post NULLS FIRST,
version NULLS FIRST, score NULLS FIRST, max_score NULLS FIRST
"""

ASSESSMENT_BY_STUDENT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {SCORE_ORDER_SQL}) AS line_number
FROM ({ASSESSMENT_DETAIL_SQL})
"""

CALENDAR_SPINE_SQL = f"""
WITH taken AS (SELECT 0 AS message_id, * FROM sessions)
SELECT day AS session_day, count(id) AS sessions, count(DISTINCT tutor_id) AS active_tutors,
       coalesce(sum(student_count), 0)::BIGINT AS total_students
FROM ({_DATE_SPINE_TEMPLATE}) LEFT JOIN sessions ON session_date::DATE = day
GROUP BY ALL
"""

CALENDAR_DAY_TOTALS_SQL = f"""
WITH cells AS (
    SELECT first_day, unnest(days) AS cell, generate_subscripts(days, 1)::INTEGER AS place
    FROM (SELECT first_day, string_split(day_cells, '|') AS days FROM ({TUTOR_CALENDAR_SQL}))
)
SELECT first_day + (place - 1) AS session_day, place + 7 AS column_number,
       count(*) FILTER (WHERE cell = 'N') AS idle_rows,
       sum(length(cell) - length(replace(cell, 'P', '')))::BIGINT AS marks
FROM cells GROUP BY ALL
"""

STUDENT_DAY_MARKS_SQL = f"""
SELECT id AS student_id, subject, program_name, session_date::DATE AS session_day,
       string_agg(if(absent, 'A', 'P'), ' ,' ORDER BY session_date, session_id) AS marks
FROM ({STUDENT_SESSIONS_SQL})
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND subject IS NOT NULL
  AND program_name IS NOT NULL AND session_date IS NOT NULL
GROUP BY ALL
"""

STUDENT_SUMMARY_SQL = f"""
SELECT id, first_name, last_name, subject, program_name,
       coalesce(sum(duration), 0)::BIGINT AS duration_total,
       count(*) FILTER (WHERE absent) AS absent_count, count(*) AS present_count,
       row_number() OVER (ORDER BY id, subject, program_name) AS line_number
FROM ({STUDENT_SESSIONS_SQL})
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
  AND subject IS NOT NULL AND program_name IS NOT NULL
GROUP BY id, first_name, last_name, subject, program_name
"""

STUDENT_SUMMARY_MERGE_SQL = f"""
SELECT id, subject, program_name, coalesce(sum(duration), 0)::BIGINT AS duration_total,
       count(*) FILTER (WHERE absent) AS absent_count, count(*) AS present_count,
       CASE count(*) FILTER (WHERE session_date < TIMESTAMP '2025-03-01')
           WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated'
       END AS merge_action
FROM ({STUDENT_SESSIONS_SQL})
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
  AND subject IS NOT NULL AND program_name IS NOT NULL
GROUP BY id, subject, program_name
"""

CSV_ROUNDTRIP_SQL = """
SELECT id, session_date, nullif(start_time, '') AS start_time, student_count, substitute,
       nullif(notes, '') AS notes
FROM sessions
"""

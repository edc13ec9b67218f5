"""The audits stated in plain DuckDB SQL: a second definition that the tests hold them to."""

BROKEN_LINK_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{target}_id' AS column_name, count(*) AS total_rows,
           count(*) - count({target}_id) AS null_rows,
           count({target}_id) FILTER (WHERE t.id IS NULL) AS orphan_rows,
           count(DISTINCT {target}_id) FILTER (WHERE t.id IS NULL) AS orphan_ids
    FROM {table} LEFT JOIN (SELECT id FROM {target}s) t ON t.id = {target}_id
    """
    for table, targets in {
        "sessions": ("tutor", "program", "subject"),
        "session_students": ("session", "student", "subject"),
        "assessments_students": ("student", "assessment", "session", "subject"),
    }.items()
    for target in targets
)

CALENDAR_DROPPED_ROWS_SQL = """
SELECT s.location_id,
       CASE WHEN s.id IS NULL THEN 'no_session' WHEN p.id IS NULL THEN 'no_student'
            WHEN p.first_name IS NULL OR p.last_name IS NULL THEN 'no_name'
            WHEN a.subject_id IS NOT NULL AND j.title IS NULL THEN 'no_subject'
            WHEN g.program_name IS NULL THEN 'no_program'
            WHEN s.session_date IS NULL THEN 'no_date' ELSE 'shown'
       END AS reason,
       count(*) AS records, coalesce(sum(a.duration), 0)::BIGINT AS minutes
FROM session_students a
LEFT JOIN sessions s ON s.id = a.session_id
LEFT JOIN students p ON p.id = a.student_id
LEFT JOIN subjects j ON j.id = a.subject_id
LEFT JOIN programs g ON g.id = s.program_id
GROUP BY ALL
"""

HEADCOUNT_RECONCILIATION_SQL = """
SELECT *,
       CASE WHEN listed = 0 THEN 'no_roll_call' WHEN student_count IS NULL THEN 'no_count'
            WHEN student_count > listed THEN 'count_too_high'
            WHEN student_count < listed THEN 'count_too_low'
       END AS finding
FROM (
    SELECT s.id AS session_id, location_id, tutor_id, student_count, count(a.id) AS listed,
           count(a.id) FILTER (WHERE absent IS NOT TRUE) AS attended
    FROM sessions s LEFT JOIN session_students a ON a.session_id = s.id
    GROUP BY 1, 2, 3, 4
)
WHERE finding IS NOT NULL
"""

ATTENDANCE_DEDUP_SQL = """
SELECT *, count(*) OVER seat AS entries,
       bool_or(absent IS TRUE) OVER seat AND bool_or(absent IS NOT TRUE) OVER seat AS conflicting
FROM session_students WHERE session_id IS NOT NULL AND student_id IS NOT NULL
WINDOW seat AS (PARTITION BY session_id, student_id)
QUALIFY id = max(id) OVER seat
UNION ALL
SELECT *, 1, false FROM session_students WHERE session_id IS NULL OR student_id IS NULL
"""

RESULTS_WITHOUT_ATTENDANCE_SQL = """
SELECT r.*,
       CASE WHEN EXISTS (SELECT 1 FROM session_students a
                         WHERE a.session_id = r.session_id AND a.student_id = r.student_id)
                THEN 'marked_absent'
            WHEN EXISTS (SELECT 1 FROM session_students a WHERE a.session_id = r.session_id)
                THEN 'not_listed'
            ELSE 'no_roll_call'
       END AS reason
FROM (
    SELECT session_id, student_id, count(*) AS results FROM assessments_students
    WHERE session_id IS NOT NULL AND student_id IS NOT NULL GROUP BY ALL
) r
WHERE NOT EXISTS (
    SELECT 1 FROM session_students a
    WHERE a.session_id = r.session_id AND a.student_id = r.student_id AND absent IS NOT TRUE
)
"""

DUPLICATE_SESSIONS_SQL = """
SELECT id AS session_id, min(id) OVER same AS original_id, count(*) OVER same AS copies,
       location_id, session_date
FROM sessions
WINDOW same AS (
    PARTITION BY tutor_id, location_id, program_id, semester_id, subject_id, session_date,
                 start_time, duration, student_count, substitute, notes
)
QUALIFY id > original_id
"""

STRAY_SESSION_DATES_SQL = """
SELECT id AS session_id, location_id, semester_id, session_date::DATE AS session_day,
       (session_day - middle)::INTEGER AS days_off,
       (session_day - to_years(round_even(days_off / 365.25, 0)::INTEGER))::DATE AS likely_day
FROM sessions
JOIN (
    SELECT semester_id, quantile_disc(session_date::DATE, 0.5) AS middle FROM sessions GROUP BY ALL
) USING (semester_id)
WHERE abs(days_off) > 183
"""

START_TIME_AUDIT_SQL = """
WITH typed AS (
    SELECT *, session_date::TIME = TIME '00:00' AS day_only,
           date_trunc('minute', try_strptime(
               upper(trim(start_time)),
               ['%H:%M', '%H:%M:%S', '%I:%M %p', '%I:%M%p', '%I:%M:%S %p', '%I:%M:%S%p']
           ))::TIME AS typed_time
    FROM sessions WHERE session_date IS NOT NULL
)
SELECT id AS session_id, location_id, session_date, start_time,
       session_date::DATE + typed_time AS typed_start,
       CASE WHEN typed_time IS NULL
                THEN CASE WHEN day_only THEN 'no_time'
                          WHEN trim(start_time) <> '' THEN 'unreadable' END
            WHEN typed_start <> date_trunc('minute', session_date)
                THEN if(day_only, 'recoverable', 'disagrees')
       END AS finding
FROM typed WHERE finding IS NOT NULL
"""

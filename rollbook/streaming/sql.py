"""DuckDB reference queries for tests: each streaming job's expected output after all input."""

from rollbook.plans.sql import ATTENDANCE_RECORDS_SQL, NORMALIZED_SCORE_SQL
from rollbook.service.sql import (
    REQUESTS_DECODE_SQL,
    SERVICE_SUMMARY_SQL,
    WITH_SELECTIONS_SQL,
)

PUBLISHED_REPORTS_SQL = f"""
{WITH_SELECTIONS_SQL}
SELECT s3_output_key, message_id, report, row_count,
       CASE report WHEN 'tutor_detail' THEN 11 WHEN 'student_detail' THEN 14
                   WHEN 'tutor_calendar' THEN 7 + days WHEN 'student_calendar' THEN 8 + days
                   ELSE 16
       END::INTEGER AS column_count
FROM ({SERVICE_SUMMARY_SQL})
JOIN (
    SELECT message_id, coalesce(max(session_date)::DATE - min(session_date)::DATE + 1, 0) AS days
    FROM source_rows GROUP BY ALL
) USING (message_id)
WHERE outcome = 'written'
QUALIFY message_id = max(message_id) OVER (PARTITION BY s3_output_key)
"""

FINAL_LEDGER_SQL = f"""
{WITH_SELECTIONS_SQL}
SELECT s3_output_key, if(finished, 'DONE', status) AS status,
       if(finished, 0, retry_count) AS retry_count
FROM (
    SELECT *, s3_output_key IN (
        SELECT s3_output_key FROM outcomes WHERE outcome IN ('written', 'no_report')
    ) AS finished
    FROM organization_report
)
"""

REQUEST_VOLUME_SQL = f"""
SELECT sent_at::DATE AS sent_day, if(d.entity IN ('tutor', 'student'), d.entity, 'other') AS entity,
       count(DISTINCT message_id) AS messages,
       count(*) - count(DISTINCT message_id) AS redeliveries
FROM report_requests JOIN ({REQUESTS_DECODE_SQL}) d USING (message_id)
GROUP BY 1, 2
"""

LIVE_TUTOR_SUMMARY_SQL = """
SELECT s.tutor_id, p.program_name, t.first_name, t.last_name,
       coalesce(sum(student_count), 0)::BIGINT AS total_students,
       if(bool_or(substitute), 'Yes', 'No') AS substitute_flag, count(*) AS sessions,
       max(session_date) AS latest_session
FROM sessions s JOIN tutors t ON t.id = s.tutor_id JOIN programs p ON p.id = s.program_id
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND program_name IS NOT NULL
GROUP BY ALL
"""

ASSESSMENT_SCORES_SQL = f"""
SELECT student_id, assessment_id, session_id, score,
       CASE WHEN problem IS NULL THEN {NORMALIZED_SCORE_SQL} END AS normalized_score, problem
FROM (
    SELECT r.*, max_score,
           CASE WHEN p.id IS NULL THEN 'no_student' WHEN s.id IS NULL THEN 'no_session'
                WHEN a.id IS NULL THEN 'no_assessment'
                WHEN isfinite(score) IS NOT TRUE THEN 'no_score'
                WHEN isfinite(max_score) IS NOT TRUE OR max_score = 0 THEN 'no_maximum'
           END AS problem
    FROM assessments_students r
    LEFT JOIN students p ON p.id = r.student_id
    LEFT JOIN sessions s ON s.id = r.session_id
    LEFT JOIN assessments a ON a.id = r.assessment_id
)
"""

MISSING_ROLL_CALLS_SQL = """
SELECT id AS session_id, 'roll_call' AS waiting_for, 0::BIGINT AS records, tutor_id, session_date
FROM sessions s WHERE NOT EXISTS (SELECT 1 FROM session_students WHERE session_id = s.id)
UNION ALL
SELECT session_id, 'session', count(*), NULL, NULL
FROM session_students WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT id FROM sessions)
GROUP BY session_id
"""

ABSENCE_ALERTS_SQL = f"""
SELECT student_id, semester_id, threshold
FROM (
    SELECT student_id, semester_id, count(DISTINCT session_id) AS missed
    FROM ({ATTENDANCE_RECORDS_SQL}) WHERE absent AND semester_id IS NOT NULL GROUP BY ALL
)
JOIN (VALUES (3), (5), (10)) thresholds (threshold) ON threshold <= missed
"""

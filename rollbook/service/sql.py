"""Reference implementation of the report service in DuckDB SQL, used by tests to verify results."""

from rollbook.plans import sql as reports

_ID_FIELDS = ("location_id", "program_id", "semester_id", "subject_id")


def _format_fields(template: str, fields: tuple[str, ...]) -> str:
    return ", ".join(template.format(field=field) for field in fields)


_DECODED_REQUESTS_SQL = f"""
WITH messages AS (
    SELECT DISTINCT message_id, sent_at,
           CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS body
    FROM report_requests
),
fields AS (
    SELECT message_id, field.key AS name, field.type AS kind, field.value ->> '$' AS content
    FROM messages, json_each(body) field
    QUALIFY row_number() OVER (PARTITION BY message_id, name ORDER BY field.id DESC) = 1
),
readings AS (
    SELECT *,
           content IS NULL OR content = '' OR (name = 'subject_id' AND content = 'all')
               OR (kind <> 'VARCHAR' AND TRY_CAST(content AS DOUBLE) IS NOT DISTINCT FROM 0)
               AS no_id,
           CASE WHEN NOT no_id AND (kind IN ('BIGINT', 'UBIGINT') OR content SIMILAR TO '[0-9]+')
               THEN TRY_CAST(content AS BIGINT) END AS id,
           content = '0001-01-01T00:00:00Z' AS no_day,
           CASE WHEN NOT no_day AND content NOT LIKE '0000%'
                     AND content[:10] SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
               THEN TRY_CAST(content[:10] AS DATE) END AS day
    FROM fields
),
decoded AS (
    SELECT message_id, sent_at, body IS NULL AS malformed,
           {_format_fields("max(content) FILTER (WHERE name = '{field}') AS {field}",
                  ("entity", "data_type", "sort_key", "s3_output_key"))},
           {_format_fields("max(id) FILTER (WHERE name = '{field}') AS {field}", _ID_FIELDS)},
           bool_or(name IN {_ID_FIELDS} AND NOT no_id AND id IS NULL) AS bad_id,
           bool_or(name = 'date' AND no_day) IS TRUE AS no_start,
           bool_or(name = 'date_end' AND no_day) IS TRUE AS no_end,
           max(day) FILTER (WHERE name = 'date') AS date_from,
           max(day) FILTER (WHERE name = 'date_end') AS end_day
    FROM messages LEFT JOIN readings USING (message_id)
    GROUP BY message_id, sent_at, malformed
)
SELECT message_id, entity, data_type, sort_key, location_id, program_id, semester_id, subject_id,
       date_from, CASE WHEN NOT no_start THEN end_day END AS date_to, s3_output_key,
       CASE WHEN malformed THEN 'malformed'
            WHEN entity IS NULL OR entity NOT IN ('tutor', 'student') THEN 'bad_entity'
            WHEN bad_id THEN 'bad_id'
            WHEN NOT no_start AND (date_from IS NULL OR (NOT no_end AND end_day IS NULL))
                THEN 'bad_date'
            WHEN s3_output_key IS NULL
                 OR list_has_any(string_split(s3_output_key, '/'), ['', '.', '..']) THEN 'bad_key'
       END AS problem,
       CASE WHEN entity = 'tutor' THEN
                CASE sort_key WHEN 'all' THEN 'tutor_detail'
                              WHEN 'group_tutors' THEN 'tutor_calendar' END
            WHEN entity = 'student' AND data_type = 'Sessions' THEN
                CASE sort_key WHEN 'all' THEN 'student_detail'
                              WHEN 'group_students' THEN 'student_calendar' END
            WHEN entity = 'student' AND data_type = 'Assessments' THEN
                CASE sort_key WHEN 'all' THEN 'assessment_detail'
                              WHEN 'group_students' THEN 'assessment_by_student' END
       END AS report,
       sent_at
FROM decoded
"""


def _build_selection_sql(source_sql: str, condition: str) -> str:
    """Join requests with and without a location separately, so DuckDB can hash join the former."""
    id_conditions = " AND ".join(
        f"(q.{name} IS NULL OR q.{name} = x.{name})" for name in _ID_FIELDS
    )
    return " UNION ALL ".join(
        f"""
        SELECT q.message_id, q.report, q.sent_at, x.*
        FROM valid q JOIN ({source_sql}) x ON {join_condition}
        WHERE {condition} AND {id_conditions}
          AND (q.date_from IS NULL OR x.session_date::DATE >= q.date_from)
          AND (q.date_to IS NULL OR x.session_date::DATE <= q.date_to)
        """
        for join_condition in ("q.location_id = x.location_id", "q.location_id IS NULL")
    )


_FILTERED_TUTOR_REQUEST = """
q.entity = 'tutor' AND (q.date_from IS NOT NULL
    OR coalesce(q.location_id, q.program_id, q.semester_id, q.subject_id) IS NOT NULL)
"""

WITH_SELECTIONS_SQL = f"""
WITH requests AS ({_DECODED_REQUESTS_SQL}),
valid AS (SELECT * FROM requests WHERE problem IS NULL),
their_sessions AS ({_build_selection_sql("SELECT * FROM sessions", _FILTERED_TUTOR_REQUEST)}),
their_attendance AS ({_build_selection_sql(reports.ATTENDANCE_RECORDS_SQL, "q.entity = 'student'")}),
their_results AS ({_build_selection_sql(reports.RESULT_RECORDS_SQL, "q.entity = 'student'")}),
source_rows AS (
    SELECT message_id, report, sent_at, session_date FROM their_sessions WHERE report LIKE 'tutor%'
    UNION ALL
    SELECT message_id, report, sent_at, session_date FROM their_attendance
    WHERE report LIKE 'student%'
    UNION ALL
    SELECT message_id, report, sent_at, session_date FROM their_results
    WHERE report LIKE 'assessment%'
),
outcomes AS (
    SELECT message_id, s3_output_key, CASE WHEN problem IS NULL THEN report END AS report,
           CASE WHEN problem IS NOT NULL THEN 'invalid'
                WHEN message_id NOT IN (SELECT message_id FROM their_sessions)
                 AND message_id NOT IN (SELECT message_id FROM their_attendance) THEN 'no_data'
                WHEN message_id NOT IN (SELECT message_id FROM source_rows) THEN 'no_report'
                ELSE 'written'
           END AS outcome
    FROM requests
)
"""


def _build_request_report_sql(template: str, source_cte: str, report_name: str) -> str:
    written_ids_sql = f"SELECT message_id FROM outcomes WHERE outcome = 'written' AND report = '{report_name}'"
    selected_sql = f"SELECT * FROM {source_cte} WHERE message_id IN ({written_ids_sql})"
    return f"SELECT * FROM ({template.format(selected=selected_sql, fill='A')})"


_TUTOR_CALENDARS = _build_request_report_sql(
    reports.WORKLOAD_CALENDAR_TEMPLATE, "their_sessions", "tutor_calendar"
)
_STUDENT_CALENDARS = _build_request_report_sql(
    reports.ATTENDANCE_CALENDAR_TEMPLATE, "their_attendance", "student_calendar"
)

REQUESTS_DECODE_SQL = (
    f"SELECT * EXCLUDE (report, sent_at) FROM ({_DECODED_REQUESTS_SQL})"
)

REQUESTS_ROUTE_SQL = f"SELECT message_id, report FROM ({_DECODED_REQUESTS_SQL})"

EQUIVALENT_REQUESTS_SQL = f"""
SELECT message_id, report, min(message_id) OVER same AS first_message_id,
       count(*) OVER same AS copies
FROM ({_DECODED_REQUESTS_SQL}) WHERE problem IS NULL AND report IS NOT NULL
WINDOW same AS (
    PARTITION BY report, location_id, program_id, semester_id, subject_id, date_from, date_to
)
"""

REQUEST_MATCH_COUNTS_SQL = f"""
{WITH_SELECTIONS_SQL}
SELECT message_id,
       CASE WHEN entity = 'tutor' THEN coalesce(s.n, 0) END AS session_rows,
       CASE WHEN entity = 'student' THEN coalesce(a.n, 0) END AS attendance_rows,
       CASE WHEN entity = 'student' THEN coalesce(r.n, 0) END AS result_rows
FROM valid
LEFT JOIN (SELECT message_id, count(*) AS n FROM their_sessions GROUP BY ALL) s USING (message_id)
LEFT JOIN (SELECT message_id, count(*) AS n FROM their_attendance GROUP BY ALL) a USING (message_id)
LEFT JOIN (SELECT message_id, count(*) AS n FROM their_results GROUP BY ALL) r USING (message_id)
"""

REQUEST_FILTER_FUNNEL_SQL = f"""
WITH valid AS (
    SELECT *, CASE WHEN entity = 'tutor' THEN 'sessions'
                   WHEN report LIKE 'assessment%' THEN 'assessments_students'
                   ELSE 'session_students' END AS source
    FROM ({_DECODED_REQUESTS_SQL}) WHERE problem IS NULL
),
their_attendance AS ({_build_selection_sql(reports.ATTENDANCE_RECORDS_SQL, "q.entity = 'student'")}),
countable AS (
    SELECT 'sessions' AS source, * FROM sessions
    UNION ALL BY NAME
    SELECT 'session_students' AS source, * FROM ({reports.ATTENDANCE_RECORDS_SQL})
    UNION ALL BY NAME
    SELECT 'assessments_students' AS source, * FROM ({reports.RESULT_RECORDS_SQL})
),
tested AS (
    SELECT q.message_id, q.entity, q.source, q.report,
           q.entity = 'student' OR ({_FILTERED_TUTOR_REQUEST}) AS filtered,
           q.message_id IN (SELECT message_id FROM their_attendance) AS attended,
           x.source IS NOT NULL AS in_location,
           in_location AND (q.program_id IS NULL OR q.program_id = x.program_id) AS in_program,
           in_program AND (q.semester_id IS NULL OR q.semester_id = x.semester_id) AS in_semester,
           in_semester AND (q.subject_id IS NULL OR q.subject_id = x.subject_id) AS in_subject,
           in_subject AND (date_from IS NULL OR session_date::DATE >= date_from)
                      AND (date_to IS NULL OR session_date::DATE <= date_to) AS in_dates
    FROM valid q LEFT JOIN countable x
      ON x.source = q.source AND (q.location_id IS NULL OR q.location_id = x.location_id)
),
funnels AS (
    SELECT message_id, entity, source, report, filtered, attended,
           {_format_fields("count(*) FILTER (WHERE in_{field}) AS after_{field}",
                  ("location", "program", "semester", "subject", "dates"))}
    FROM tested GROUP BY ALL
)
SELECT * EXCLUDE (report, filtered, attended),
       if(attended OR source <> 'assessments_students', after_dates, 0) AS after_attendance,
       CASE WHEN report IS NULL THEN 'no_report'
            WHEN NOT filtered THEN 'no_filter' WHEN after_location = 0 THEN 'location'
            WHEN after_program = 0 THEN 'program' WHEN after_semester = 0 THEN 'semester'
            WHEN after_subject = 0 THEN 'subject' WHEN after_dates = 0 THEN 'dates'
            WHEN after_attendance = 0 THEN 'attendance'
       END AS emptied_by
FROM funnels
"""

STALE_REPORTS_SQL = f"""
{WITH_SELECTIONS_SQL}
SELECT message_id, report, count(*) AS newer_rows, max(session_date) AS latest_session
FROM source_rows WHERE session_date > sent_at GROUP BY ALL
"""

STATUS_UPDATE_SQL = f"""
SELECT s3_output_key, status AS old_status, retry_count AS old_retry_count,
       if(finished, 'DONE', status) AS status, if(finished, 0, retry_count) AS retry_count
FROM (
    SELECT *, s3_output_key IN (
        SELECT s3_output_key FROM ({_DECODED_REQUESTS_SQL}) WHERE problem IS NULL
    ) AS finished
    FROM organization_report
)
"""

LEDGER_RECONCILIATION_SQL = f"""
WITH asked AS (SELECT s3_output_key, count(*) AS n FROM ({_DECODED_REQUESTS_SQL}) GROUP BY ALL),
recorded AS (
    SELECT s3_output_key, count(*) AS n, count(*) FILTER (WHERE status = 'DONE') AS done
    FROM organization_report GROUP BY ALL
)
SELECT s3_output_key, coalesce(asked.n, 0) AS requests, coalesce(recorded.n, 0) AS ledger_rows,
       coalesce(done, 0) AS done_rows,
       CASE WHEN recorded.n IS NULL THEN 'no_ledger_row' WHEN asked.n IS NULL THEN 'no_request'
            WHEN recorded.n > 1 THEN 'repeated_ledger_row' WHEN asked.n > 1 THEN 'reused_key'
            ELSE 'ok'
       END AS finding
FROM asked FULL JOIN recorded USING (s3_output_key)
WHERE s3_output_key IS NOT NULL
"""

TUTOR_DETAIL_REQUESTS_SQL = WITH_SELECTIONS_SQL + _build_request_report_sql(
    reports.SESSION_LIST_TEMPLATE, "their_sessions", "tutor_detail"
)

TUTOR_CALENDAR_REQUESTS_SQL = WITH_SELECTIONS_SQL + _TUTOR_CALENDARS

STUDENT_DETAIL_REQUESTS_SQL = WITH_SELECTIONS_SQL + _build_request_report_sql(
    reports.ATTENDANCE_LIST_TEMPLATE, "their_attendance", "student_detail"
)

STUDENT_CALENDAR_REQUESTS_SQL = WITH_SELECTIONS_SQL + _STUDENT_CALENDARS

ASSESSMENT_DETAIL_REQUESTS_SQL = WITH_SELECTIONS_SQL + _build_request_report_sql(
    reports.SCORE_LIST_TEMPLATE, "their_results", "assessment_detail"
)

ASSESSMENT_BY_STUDENT_REQUESTS_SQL = f"""
{WITH_SELECTIONS_SQL}
SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY {reports.SCORE_ORDER_SQL})
          AS line_number
FROM ({_build_request_report_sql(reports.SCORE_LIST_TEMPLATE, "their_results", "assessment_by_student")})
"""

REQUESTS_OUTCOME_SQL = f"""
{WITH_SELECTIONS_SQL}
SELECT o.*, CASE WHEN o.report IS NOT NULL THEN coalesce(n, 0) END AS source_rows,
       outcome = 'written' AND message_id = max(message_id) OVER (
           PARTITION BY s3_output_key, outcome
       ) AS supplies_file
FROM outcomes o
LEFT JOIN (SELECT message_id, count(*) AS n FROM source_rows GROUP BY ALL) USING (message_id)
"""

SERVICE_SUMMARY_SQL = f"""
SELECT o.*, CASE WHEN outcome = 'written' THEN coalesce(n, 0) END AS row_count
FROM outcomes o
LEFT JOIN (
    SELECT message_id, count(*) AS n FROM (
        SELECT message_id FROM source_rows WHERE report NOT LIKE '%calendar'
        UNION ALL SELECT message_id FROM ({_TUTOR_CALENDARS})
        UNION ALL SELECT message_id FROM ({_STUDENT_CALENDARS})
    ) GROUP BY ALL
) USING (message_id)
"""

REPORT_SERVICE_BATCH_SQL = WITH_SELECTIONS_SQL + SERVICE_SUMMARY_SQL

STALE_REPORT_REFRESH_SQL = f"""
{WITH_SELECTIONS_SQL}
SELECT s3_output_key, message_id, report, row_count FROM ({SERVICE_SUMMARY_SQL})
WHERE outcome = 'written' AND s3_output_key IN (
    SELECT s3_output_key FROM valid
    WHERE message_id IN (SELECT message_id FROM source_rows WHERE session_date > sent_at)
)
QUALIFY message_id = max(message_id) OVER (PARTITION BY s3_output_key)
"""

PENDING_REPORT_RECOVERY_SQL = f"""
{WITH_SELECTIONS_SQL}
SELECT s3_output_key, message_id, coalesce(outcome, 'no_request') AS outcome, open_rows
FROM (
    SELECT s3_output_key, count(*) AS open_rows FROM organization_report
    WHERE s3_output_key IS NOT NULL AND status IS DISTINCT FROM 'DONE' GROUP BY ALL
)
LEFT JOIN (
    SELECT s3_output_key, max(message_id) AS message_id, arg_max(outcome, message_id) AS outcome
    FROM outcomes WHERE outcome <> 'invalid' GROUP BY s3_output_key
) USING (s3_output_key)
"""

ERASED_REPORTS_SQL = f"""
WITH leavers AS (
    SELECT student_id FROM ({reports.ATTENDANCE_RECORDS_SQL})
    GROUP BY ALL HAVING max(session_date) < DATE '2025-01-01'
),
stayers AS (SELECT * FROM students WHERE id NOT IN (SELECT student_id FROM leavers)),
shown AS (
    SELECT message_id, id FROM ({STUDENT_DETAIL_REQUESTS_SQL})
    UNION ALL SELECT message_id, id FROM ({STUDENT_CALENDAR_REQUESTS_SQL})
    UNION ALL SELECT message_id, id FROM ({ASSESSMENT_DETAIL_REQUESTS_SQL})
    UNION ALL SELECT message_id, id FROM ({ASSESSMENT_BY_STUDENT_REQUESTS_SQL})
),
affected AS (
    SELECT message_id, count(DISTINCT student_id) AS erased_students, count(*) AS rows_before
    FROM shown LEFT JOIN leavers ON student_id = id
    WHERE message_id IN (SELECT message_id FROM ({REQUESTS_OUTCOME_SQL}) WHERE supplies_file)
    GROUP BY ALL HAVING erased_students > 0
)
SELECT s3_output_key, message_id, erased_students, rows_before,
       if(outcome = 'written', 'rewritten', 'deleted') AS action, row_count AS rows_after
FROM affected
JOIN (WITH students AS (FROM stayers) FROM ({REPORT_SERVICE_BATCH_SQL})) USING (message_id)
"""

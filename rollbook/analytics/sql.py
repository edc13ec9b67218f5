"""The analyses stated in plain DuckDB SQL: a second definition that the tests hold them to."""

from rollbook.plans.sql import ATTENDANCE_RECORDS_SQL as RECORDS
from rollbook.plans.sql import RESULT_RECORDS_SQL

SCORED_RESULTS_SQL = f"""
SELECT r.*, a.max_score, a.pre, a.post, (score / max_score) * 100 AS percentage
FROM ({RESULT_RECORDS_SQL}) r JOIN assessments a ON a.id = r.assessment_id
WHERE isfinite(score) AND isfinite(max_score) AND max_score > 0
"""

_RECORD_TOTALS = """
count(*) AS records, count(*) FILTER (WHERE absent) AS absences,
count(DISTINCT student_id) AS students,
coalesce(sum(duration) FILTER (WHERE absent IS NOT TRUE), 0)::BIGINT AS minutes_present
"""

ATTENDANCE_ROLLUP_SQL = f"""
SELECT CASE grouping(location_id, program_id, semester_id)
           WHEN 0 THEN 'semester' WHEN 1 THEN 'program' WHEN 3 THEN 'location' ELSE 'total'
       END AS grain,
       location_id, program_id, semester_id, {_RECORD_TOTALS}, absences / records AS absence_rate
FROM ({RECORDS})
GROUP BY ROLLUP (location_id, program_id, semester_id)
HAVING count(*) > 0
"""

_MONTH_GRID_COLUMNS = ", ".join(f"""CASE WHEN day(last_day(month_start)) >= {day} THEN
            coalesce(max(if(absent, 'A', 'P')) FILTER (WHERE day(session_date) = {day}), 'N')
        END AS d{day:02d}""" for day in range(1, 32))

ATTENDANCE_MONTH_GRID_SQL = f"""
SELECT student_id, month_start, {_MONTH_GRID_COLUMNS}
FROM (SELECT *, date_trunc('month', session_date)::DATE AS month_start FROM ({RECORDS}))
WHERE session_date IS NOT NULL
GROUP BY student_id, month_start
"""

CHRONIC_ABSENCE_SQL = f"""
SELECT student_id, semester_id, count(*) AS scheduled_days,
       count(*) FILTER (WHERE missed) AS missed_days, missed_days / scheduled_days AS missed_share
FROM (
    SELECT student_id, semester_id, session_date::DATE, bool_and(absent IS TRUE) AS missed
    FROM ({RECORDS}) WHERE session_date IS NOT NULL AND semester_id IS NOT NULL GROUP BY ALL
)
GROUP BY student_id, semester_id
HAVING scheduled_days >= 10 AND missed_days * 10 >= scheduled_days
"""

ABSENCE_STREAKS_SQL = f"""
WITH days AS (
    SELECT student_id, session_date::DATE AS day, bool_and(absent IS TRUE) AS missed
    FROM ({RECORDS}) WHERE session_date IS NOT NULL GROUP BY ALL
)
SELECT away.student_id, min(away.day) AS first_day, max(away.day) AS last_day,
       count(*) AS missed_days, back.day AS returned_on
FROM (SELECT * FROM days WHERE missed) away
ASOF LEFT JOIN (SELECT * FROM days WHERE NOT missed) back
  ON back.student_id = away.student_id AND away.day < back.day
GROUP BY away.student_id, back.day
HAVING count(*) >= 3
"""

WEEKLY_ATTENDANCE_TREND_SQL = f"""
WITH weeks AS (
    SELECT location_id, date_trunc('week', session_date)::DATE AS week_start, count(*) AS records,
           count(*) FILTER (WHERE absent) AS absences
    FROM ({RECORDS}) WHERE session_date IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL
)
SELECT *, absences / records AS absence_rate,
       (SELECT sum(absences) / sum(records) FROM weeks
        WHERE location_id = w.location_id AND w.week_start - week_start BETWEEN 0 AND 21)
       AS trailing_rate
FROM weeks w
"""

COHORT_RETENTION_SQL = f"""
WITH visits AS (
    SELECT DISTINCT program_id, student_id, date_trunc('month', session_date)::DATE AS month
    FROM ({RECORDS})
    WHERE absent IS NOT TRUE AND session_date IS NOT NULL AND program_id IS NOT NULL
),
members AS (SELECT program_id, student_id, min(month) AS cohort_month FROM visits GROUP BY ALL),
sizes AS (SELECT program_id, cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT program_id, cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later,
       count(*) AS active_students, cohort_size, count(*) / cohort_size AS retained_share
FROM visits JOIN members USING (program_id, student_id) JOIN sizes USING (program_id, cohort_month)
GROUP BY program_id, cohort_month, months_later, cohort_size
"""

TUTOR_TIMESHEET_SQL = """
SELECT tutor_id, date_trunc('month', session_date)::DATE AS month_start, first_name, last_name,
       count(*) AS sessions, count(DISTINCT session_date::DATE) AS days_worked,
       sum(if(duration > 0, duration, 0))::BIGINT AS minutes,
       sum(if(duration > 0 AND substitute, duration, 0))::BIGINT AS substitute_minutes,
       count(*) FILTER (WHERE duration IS NULL OR duration <= 0) AS unusable_durations
FROM (SELECT DISTINCT * EXCLUDE (id) FROM sessions) LEFT JOIN tutors ON tutors.id = tutor_id
WHERE tutor_id IS NOT NULL AND session_date IS NOT NULL
GROUP BY ALL
"""

TUTOR_DOUBLE_BOOKING_SQL = """
WITH timed AS (
    SELECT id, tutor_id, session_date, epoch_us(session_date) AS starts,
           epoch_us(session_date) + duration::HUGEINT * 60000000 AS ends
    FROM sessions WHERE duration > 0 AND session_date <> date_trunc('day', session_date)
)
SELECT a.id AS session_id, a.tutor_id, a.session_date, count(*) AS clashes,
       min(b.id) AS first_clash_id
FROM timed a JOIN timed b
  ON a.tutor_id = b.tutor_id AND a.id <> b.id AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
"""

TUTOR_CONTINUITY_SQL = f"""
SELECT student_id, semester_id, sum(taught)::BIGINT AS sessions, count(*) AS tutors,
       first(tutor_id ORDER BY taught DESC, tutor_id) AS main_tutor_id,
       max(taught) / sum(taught) AS main_share, sum(stood_in)::BIGINT AS substitute_sessions
FROM (
    SELECT student_id, semester_id, tutor_id, count(DISTINCT session_id) AS taught,
           count(DISTINCT session_id) FILTER (WHERE substitute) AS stood_in
    FROM ({RECORDS}) WHERE absent IS NOT TRUE AND tutor_id IS NOT NULL AND semester_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY student_id, semester_id
"""

STUDENT_PROGRESS_CARD_SQL = f"""
SELECT coalesce(a.student_id, r.student_id) AS student_id,
       coalesce(a.subject_id, r.subject_id) AS subject_id, coalesce(records, 0) AS records,
       coalesce(absences, 0) AS absences, coalesce(minutes_present, 0) AS minutes_present,
       coalesce(results, 0) AS results, mean_percent, best_percent
FROM (SELECT student_id, subject_id, {_RECORD_TOTALS} FROM ({RECORDS}) GROUP BY ALL) a
FULL JOIN (
    SELECT student_id, subject_id, count(*) AS results, avg(percentage) AS mean_percent,
           max(percentage) AS best_percent
    FROM ({SCORED_RESULTS_SQL}) GROUP BY ALL
) r ON a.student_id = r.student_id AND a.subject_id IS NOT DISTINCT FROM r.subject_id
"""

PRE_POST_GROWTH_SQL = f"""
WITH results AS (SELECT * FROM ({SCORED_RESULTS_SQL}) WHERE session_date IS NOT NULL),
pre_tests AS (
    SELECT DISTINCT ON (student_id, subject_id, semester_id) * FROM results WHERE pre
    ORDER BY session_date, percentage DESC, session_id
),
post_tests AS (
    SELECT DISTINCT ON (student_id, subject_id, semester_id) * FROM results WHERE post
    ORDER BY session_date DESC, percentage DESC, session_id
)
SELECT student_id, subject_id, semester_id, b.program_id, a.session_date::DATE AS pre_day,
       b.session_date::DATE AS post_day, a.percentage AS pre_percent, b.percentage AS post_percent,
       b.percentage - a.percentage AS gain
FROM pre_tests a JOIN post_tests b USING (student_id, subject_id, semester_id)
WHERE b.session_date::DATE > a.session_date::DATE
"""

PROGRAM_OUTCOMES_SQL = f"""
SELECT program_id,
       CASE WHEN minutes < 600 THEN 'low' WHEN minutes < 1200 THEN 'medium' ELSE 'high' END AS dose,
       count(*) AS pairs, count(*) FILTER (WHERE gain > 0) AS improved,
       avg(minutes) AS mean_minutes, avg(pre_percent) AS mean_pre, avg(post_percent) AS mean_post
FROM (
    SELECT *, (SELECT coalesce(sum(duration), 0) FROM ({RECORDS}) a
               WHERE a.student_id = pair.student_id AND a.subject_id = pair.subject_id
                 AND absent IS NOT TRUE AND duration > 0
                 AND session_date::DATE BETWEEN pre_day AND post_day) AS minutes
    FROM ({PRE_POST_GROWTH_SQL}) pair
)
GROUP BY ALL
"""

MINUTES_BEFORE_ASSESSMENT_SQL = f"""
SELECT t.student_id, t.subject_id, t.session_id, count(a.id) AS records_before,
       sum(if(a.duration > 0, a.duration, 0))::BIGINT AS minutes_before,
       min(t.session_date::DATE - a.session_date::DATE)::INTEGER AS days_since_last
FROM (
    SELECT DISTINCT student_id, subject_id, session_id, session_date FROM ({RESULT_RECORDS_SQL})
    WHERE subject_id IS NOT NULL AND session_date IS NOT NULL
) t
LEFT JOIN (SELECT * FROM ({RECORDS}) WHERE absent IS NOT TRUE) a
  ON a.student_id = t.student_id AND a.subject_id = t.subject_id AND a.session_date < t.session_date
GROUP BY ALL
"""

ASSESSMENT_SCORE_STATS_SQL = f"""
SELECT assessment_id, count(*) AS results, count(DISTINCT student_id) AS students,
       avg(percentage) AS mean_percent, quantile_cont(percentage, 0.25) AS q1,
       quantile_cont(percentage, 0.5) AS median, quantile_cont(percentage, 0.75) AS q3,
       count(*) FILTER (WHERE score < 0 OR score > max_score) AS out_of_range
FROM ({SCORED_RESULTS_SQL}) GROUP BY ALL
"""

LATEST_SCORE_RANK_SQL = f"""
SELECT *, count(*) OVER peer AS peers, rank() OVER (peer ORDER BY latest_percent DESC) AS place,
       (rank() OVER (peer ORDER BY latest_percent) - 1) / count(*) OVER peer AS share_below
FROM (
    SELECT DISTINCT ON (student_id, subject_id) student_id, subject_id, grade_level,
           session_date::DATE AS test_day, percentage AS latest_percent
    FROM ({SCORED_RESULTS_SQL}) JOIN students ON students.id = student_id
    WHERE subject_id IS NOT NULL AND session_date IS NOT NULL
    ORDER BY session_date DESC, percentage DESC
)
WINDOW peer AS (PARTITION BY subject_id, grade_level)
"""

DUPLICATE_STUDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE registrations AS (
    SELECT DISTINCT student_id, location_id, grade_level,
           nullif(lower(trim(nfc_normalize(first_name), ' ')), '') AS given,
           nullif(lower(trim(nfc_normalize(last_name), ' ')), '') AS family
    FROM ({RECORDS}) JOIN students ON students.id = student_id
),
near AS (
    SELECT a.student_id AS one, b.student_id AS other
    FROM registrations a JOIN registrations b USING (location_id, grade_level, given)
    WHERE a.student_id <> b.student_id AND list_bool_or([
        a.family[:i] || a.family[i + 2:] = b.family
        OR (length(a.family) = length(b.family) AND a.family[:i] = b.family[:i]
            AND a.family[i + 2:] = b.family[i + 2:])
        FOR i IN range(length(a.family))
    ])
),
matches AS (SELECT one, other FROM near UNION SELECT other, one FROM near),
reach AS (
    SELECT one, other FROM matches
    UNION
    SELECT reach.one, matches.other FROM reach JOIN matches ON matches.one = reach.other
)
SELECT one AS student_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

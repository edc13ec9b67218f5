"""Assessment reports: results with percentage scores, either unsorted or sorted by student."""

from pyspark.sql import DataFrame

from rollbook.functions.days import day_of
from rollbook.functions.scores import normalized_score
from rollbook.plans.content import ReportContent
from rollbook.plans.extracts import extract_student_assessments
from rollbook.plans.selection import Selection
from rollbook.sinks.report_csv import CsvLayout

SCORE_COLUMNS = (
    "id",
    "first_name",
    "last_name",
    "session_date",
    "session_id",
    "assessment_title",
    "subject_title",
    "letter",
    "cycle",
    "pre",
    "mid",
    "post",
    "version",
    "score",
    "max_score",
    "normalized_score",
)

SCORE_LIST_LAYOUT = CsvLayout({name: name for name in SCORE_COLUMNS})

# Sort by student id first. The remaining columns make the order deterministic and let the sort
# split a student with many results across tasks.
SCORES_BY_STUDENT_LAYOUT = CsvLayout(SCORE_LIST_LAYOUT.headers, order=SCORE_COLUMNS)


def build_assessment_detail(
    extract_df: DataFrame, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Add normalized scores and select the report columns in order. Missing columns raise."""
    scored_df = extract_df.withColumns(
        {"session_date": day_of(), "normalized_score": normalized_score()}
    )
    return scored_df.select(*group_cols, *SCORE_COLUMNS)


def score_list(selection: Selection) -> ReportContent:
    """Build a report with one row per selected assessment result, including duplicates."""
    return ReportContent(
        build_assessment_detail(extract_student_assessments(selection), selection.by)
    )

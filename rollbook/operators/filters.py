"""Filter predicates for report requests.

Filter values are columns named ``wanted_<field>``, so the same predicates work for a table of
requests and for a single request. For a single request the values are literals, which Spark
constant-folds and pushes down to the scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from rollbook.functions.days import day_of

SCOPE_FIELDS = ("location_id", "program_id", "semester_id")
ID_FIELDS = (*SCOPE_FIELDS, "subject_id")
DATE_FIELDS = ("date_from", "date_to")
FILTER_FIELDS = (*ID_FIELDS, *DATE_FIELDS)
FILTER_COLUMNS = {field: f"wanted_{field}" for field in FILTER_FIELDS}


@dataclass(frozen=True)
class ReportFilter:
    """Filter criteria for one report. ``None`` disables a filter; date bounds are inclusive.

    ``date_to`` is ignored unless ``date_from`` is set.
    """

    location_id: int | None = None
    program_id: int | None = None
    semester_id: int | None = None
    subject_id: int | None = None
    date_from: date | None = None
    date_to: date | None = None

    @classmethod
    def of_request(cls, request: Row) -> "ReportFilter":
        return cls(**{field: request[field] for field in FILTER_FIELDS})

    def columns(self) -> dict[str, Column]:
        """Return the filter values as literal columns."""
        values = {field: getattr(self, field) for field in FILTER_FIELDS}
        if self.date_from is None:
            values["date_to"] = None
        return {
            FILTER_COLUMNS[field]: F.lit(None if value is None else str(value)).cast(
                "date" if field in DATE_FIELDS else "bigint"
            )
            for field, value in values.items()
        }


def filter_column(field: str) -> Column:
    return F.col(FILTER_COLUMNS[field])


def matches_id_filters(*fields: str) -> Column:
    """Check that each id field equals its filter value. A null filter matches any row."""
    conditions = [
        f"({FILTER_COLUMNS[field]} IS NULL OR {field} = {FILTER_COLUMNS[field]})"
        for field in fields
    ]
    return F.expr(" AND ".join(conditions))


def overlaps_period(first_day: str, last_day: str) -> Column:
    """Check that the date range overlaps the requested period. A reversed period never matches."""
    start, end = (FILTER_COLUMNS[field] for field in DATE_FIELDS)
    end_condition = f"{end} IS NULL OR ({first_day} <= {end} AND {start} <= {end})"
    return F.expr(f"{start} IS NULL OR ({last_day} >= {start} AND ({end_condition}))")


def matches_session_filters() -> Column:
    """Check a session against the scope and date filters. The subject is checked separately."""
    day = "CAST(session_date AS date)"
    return matches_id_filters(*SCOPE_FIELDS) & overlaps_period(day, day)


def has_any_filter() -> Column:
    """Check that at least one filter is set. Tutor reports return no rows otherwise."""
    fields = (*ID_FIELDS, "date_from")
    return F.expr(
        " OR ".join(f"{FILTER_COLUMNS[field]} IS NOT NULL" for field in fields)
    )


def build_session_prefilter(filters: Sequence[ReportFilter]) -> Column:
    """Build a predicate from literals that keeps at least the sessions matching any filter."""
    if not filters:
        return F.lit(False)
    values = {
        field: {getattr(report_filter, field) for report_filter in filters}
        for field in FILTER_FIELDS
    }
    predicate = F.lit(True)
    for field in SCOPE_FIELDS:
        if None not in values[field]:
            predicate &= F.col(field).isin(sorted(values[field]))
    if None not in values["date_from"]:
        predicate &= day_of() >= min(values["date_from"]).isoformat()
    if None not in values["date_from"] | values["date_to"]:
        predicate &= day_of() <= max(values["date_to"]).isoformat()
    return predicate

"""Column expressions for attendance marks and related report aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display values used in reports.
PRESENT = "P"
ABSENT = "A"
NO_SESSION = "N"
MARK_SEPARATOR = " ,"
NO_SUBJECT = "NA"
YES = "Yes"
NO = "No"


def is_absent(absent_col: str = "absent") -> Column:
    """Return true only for a recorded absence; null counts as present."""
    return F.coalesce(F.col(absent_col), F.lit(False))


def attendance_mark(absent_col: str = "absent") -> Column:
    return F.when(F.col(absent_col), ABSENT).otherwise(PRESENT)


def subject_label(subject_id_col: str, title_col: str) -> Column:
    """Return the title, ``NA`` for a null id, or null if the subject is missing or untitled."""
    return F.when(F.col(subject_id_col).isNull(), NO_SUBJECT).otherwise(
        F.col(title_col)
    )


def repeated_mark(mark: str, count: Column) -> Column:
    """Build a calendar cell that contains ``mark`` ``count`` times, and at least once."""
    return F.concat(
        F.lit(mark), F.repeat(F.lit(MARK_SEPARATOR + mark), (count - 1).cast("int"))
    )


def ordered_marks(mark: Column, *sort_cols: str) -> Column:
    """Aggregate a calendar cell's marks into a delimited string, ordered by ``sort_cols``."""
    entries = F.sort_array(F.collect_list(F.struct(*sort_cols, mark.alias("mark"))))
    return F.array_join(entries["mark"], MARK_SEPARATOR)


def any_flag(flag_col: str) -> Column:
    """Aggregate to ``Yes`` if any value is true, otherwise ``No`` (including when all are null)."""
    return F.when(F.bool_or(flag_col), YES).otherwise(NO)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def minutes_present() -> Column:
    """Sum the duration of attendance records in minutes, excluding absences."""
    return total(F.when(~is_absent(), F.col("duration")))


def non_negative_minutes(duration_col: str = "duration") -> Column:
    """Return the duration, replacing null and negative values with 0."""
    return F.greatest(F.col(duration_col), F.lit(0))

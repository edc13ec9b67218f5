"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for a manually entered time of day.
_24_HOUR_TIME = r"\A *([01]?[0-9]|2[0-3])(:[0-5][0-9]){1,2} *\z"
_12_HOUR_TIME = r"\A *(0?[1-9]|1[0-2])(:[0-5][0-9]){1,2} *[AaPp][Mm] *\z"


def day_of(timestamp_col: str = "session_date") -> Column:
    return F.col(timestamp_col).cast("date")


def week_of(timestamp_col: str = "session_date") -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(day_of(timestamp_col), "week")


def month_of(timestamp_col: str = "session_date") -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp_col), "month")


def inclusive_day_count(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1


def is_midnight(timestamp_col: str = "session_date") -> Column:
    """Check for a midnight timestamp, which indicates a date entered without a time."""
    return F.col(timestamp_col) == day_of(timestamp_col).cast("timestamp_ntz")


def minute_of_day(timestamp_col: str = "session_date") -> Column:
    return F.hour(timestamp_col) * 60 + F.minute(timestamp_col)


def parse_minute_of_day(time_col: str) -> Column:
    """Parse ``16:30``, ``16:30:00`` or ``4:30 PM`` into minutes since midnight; null if invalid."""
    hour, minute = (
        F.regexp_extract(time_col, "([0-9]+):([0-9]+)", group).try_cast("int")
        for group in (1, 2)
    )
    pm_offset = F.when(F.upper(time_col).contains("PM"), 12).otherwise(0)
    hour_24 = F.when(F.col(time_col).rlike(_24_HOUR_TIME), hour).when(
        F.col(time_col).rlike(_12_HOUR_TIME), hour % 12 + pm_offset
    )
    return hour_24 * 60 + minute

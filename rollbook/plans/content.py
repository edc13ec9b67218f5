"""The result type returned by report builders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.operators.calendars import (
    NO_DAYS,
    Days,
    pad_to_range,
    with_calendar_range,
)


@dataclass(frozen=True)
class ReportContent:
    """The rows of a single report, or of one report per request.

    Rows are stored and sorted in ``compact`` form, before calendar strips are padded with ``fill``.
    Until then, ``days`` tracks the date range separately for every request that matches any data,
    so a calendar with no rows still has a date range.
    """

    compact: DataFrame
    days: Days = NO_DAYS
    fill: str | None = None

    @property
    def rows(self) -> DataFrame:
        if self.fill is None:
            return self.compact
        return pad_to_range(with_calendar_range(self.compact, self.days), self.fill)

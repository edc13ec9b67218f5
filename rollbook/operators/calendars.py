"""Daily calendars with a data-dependent number of columns.

A calendar row has ``first_day``, ``last_day`` and ``day_cells``: a ``|``-delimited string with one
cell per day in that range. The schema is fixed, so calendars with different date ranges fit in one
table, and the build cost scales with the number of marked days rather than the length of the range.
Pivoting to one column per day is deferred to the final step.

Calendars are assembled from contiguous segments called strips. A ``strip`` holds the cells from
``strip_start`` to ``strip_end``; the shortest strip is a single mark.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.marks import MARK_SEPARATOR
from rollbook.operators.joins import join_groups
from rollbook.workspace import materialize, materialize_measuring

CELL_SEPARATOR = "|"
STRIP_COLUMNS = ("strip_start", "strip_end", "strip")
CALENDAR_COLUMNS = ("first_day", "last_day", "day_cells")

DayRange = tuple[date | None, date | None]
NO_DAYS: DayRange = (None, None)

# A single date range, or a DataFrame with the keys, ``first_day`` and ``last_day`` of each group.
Days = DayRange | DataFrame


def compute_day_bounds(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    start_col: str = "day",
    end_col: str = "day",
) -> DataFrame:
    """Return ``first_day`` and ``last_day`` per group, or nulls if the group has no dated rows."""
    return df.groupBy(*group_cols).agg(
        F.min(start_col).alias("first_day"), F.max(end_col).alias("last_day")
    )


def days_in(day_range: DayRange) -> list[date]:
    start, end = day_range
    return (
        [start + timedelta(offset) for offset in range((end - start).days + 1)]
        if start
        else []
    )


def build_date_spine(bounds_df: DataFrame) -> DataFrame:
    """Return each ``day`` from ``first_day`` to ``last_day``, including weekends and closures."""
    return bounds_df.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))


def as_strips(df: DataFrame, day: Column, marks: Column) -> DataFrame:
    """Convert each row to a single-day strip."""
    return df.withColumns({"strip_start": day, "strip_end": day, "strip": marks})


def merge_strips(
    strips_df: DataFrame,
    keys: Sequence[str],
    fill: str,
    *aggs: Column,
    order: Sequence[str] = (),
) -> DataFrame:
    """Merge strips into one per key, filling the days between them with ``fill``.

    Strips on the same day share a cell, sorted by ``order``. Undated strips contribute only to the
    aggregates in ``aggs``.
    """
    strip_struct = F.struct("strip_start", *order, "strip_end", "strip")
    dated_strips = F.collect_list(
        F.when(F.expr("strip_start IS NOT NULL"), strip_struct)
    )
    gap_sql = "datediff(piece.strip_start, get(_pieces, i - 1).strip_end)"
    separator_sql = (
        f"CASE WHEN i = 0 THEN '' WHEN {gap_sql} = 0 THEN '{MARK_SEPARATOR}'"
        f" ELSE '{CELL_SEPARATOR}' || repeat(_filled, {gap_sql} - 1) END"
    )
    merge_exprs = {
        "strip_start": "get(_pieces, 0).strip_start",
        "strip_end": "try_element_at(_pieces, -1).strip_end",
        "strip": f"array_join(transform(_pieces, (piece, i) -> {separator_sql} || piece.strip), '')",
    }
    return (
        strips_df.groupBy(*keys)
        .agg(
            F.sort_array(dated_strips).alias("_pieces"),
            _filled_cell(fill).alias("_filled"),
            *aggs,
        )
        .withColumns({name: F.expr(sql) for name, sql in merge_exprs.items()})
        .drop("_pieces", "_filled")
    )


def store_strips(
    strips_df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, Days]:
    """Materialize the strips and return them with the date range of each group.

    Without grouping columns, the range is collected during the write, which avoids an extra job.
    """
    if group_cols:
        stored_df = materialize(strips_df)
        return stored_df, compute_day_bounds(
            stored_df, group_cols, "strip_start", "strip_end"
        )
    stored_df, metrics = materialize_measuring(
        strips_df, first=F.min("strip_start"), last=F.max("strip_end")
    )
    return stored_df, (metrics["first"], metrics["last"])


def with_calendar_range(strips_df: DataFrame, days: Days) -> DataFrame:
    """Add the ``first_day`` and ``last_day`` of the calendar that each strip belongs to."""
    if isinstance(days, DataFrame):
        return join_groups(strips_df, days, days.drop(*CALENDAR_COLUMNS).columns)
    first_day, last_day = (F.lit(day and day.isoformat()).cast("date") for day in days)
    return strips_df.withColumns({"first_day": first_day, "last_day": last_day})


def pad_to_range(strips_df: DataFrame, fill: str) -> DataFrame:
    """Pad strips with ``fill`` to produce calendars spanning ``first_day`` to ``last_day``."""
    day_cells = F.concat(
        F.repeat(_filled_cell(fill), F.datediff("strip_start", "first_day")),
        F.col("strip"),
        F.repeat(F.lit(CELL_SEPARATOR + fill), F.datediff("last_day", "strip_end")),
    )
    return strips_df.withColumn("day_cells", day_cells).drop(*STRIP_COLUMNS)


def pivot_day_columns(calendars_df: DataFrame, day_range: DayRange) -> DataFrame:
    """Pivot calendars that share a date range into one ``yyyy-MM-dd`` column per day."""
    passthrough_cols = [
        f"`{name}`" for name in calendars_df.columns if name not in CALENDAR_COLUMNS
    ]
    day_exprs = [
        f"_cells[{index}] AS `{day}`" for index, day in enumerate(days_in(day_range))
    ]
    cells = F.split("day_cells", "\\" + CELL_SEPARATOR)
    return calendars_df.withColumn("_cells", cells).selectExpr(
        *passthrough_cols, *day_exprs
    )


def _filled_cell(fill: str) -> Column:
    if CELL_SEPARATOR in fill:
        raise ValueError(f"A fill mark cannot contain {CELL_SEPARATOR!r}.")
    return F.lit(fill + CELL_SEPARATOR)

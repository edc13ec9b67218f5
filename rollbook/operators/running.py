"""Running aggregates over groups that are too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import join_groups


def totals_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    block_key: Column,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group.

    ``order_col`` must be unique within a group, and ``block_key`` must be a coarser value that is
    non-decreasing in ``order_col``, such as the date of a timestamp. One window runs within each
    block and another over the block totals, so no task holds a whole group. ``sums`` and ``maxima``
    map output columns to input columns. With no preceding rows, sums are 0 and maxima are null.
    """
    maxima = maxima or {}
    aggregates = {name: (F.sum, column) for name, column in sums.items()}
    aggregates |= {name: (F.max, column) for name, column in maxima.items()}
    frame_bounds = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(order_col)
        .rowsBetween(*frame_bounds)
    )
    block_window = (
        Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(*frame_bounds)
    )

    blocked_df = df.withColumn("_block", block_key)
    within_block_df = blocked_df.withColumns(
        {
            name: agg_fn(column).over(row_window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    block_totals_df = blocked_df.groupBy(*group_cols, "_block").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    preceding_totals = F.struct(
        *(
            agg_fn(name).over(block_window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        )
    )
    joined_df = join_groups(
        within_block_df,
        block_totals_df.select(
            *group_cols, "_block", preceding_totals.alias("_carried")
        ),
        [*group_cols, "_block"],
    )
    running_totals = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}") for name in sums
    }
    running_totals |= {name: F.greatest(name, f"_carried.{name}") for name in maxima}
    return joined_df.withColumns(running_totals).drop("_block", "_carried")

"""Assign consecutive row numbers without moving a whole report to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_groups
from rollbook.workspace import checkpoint


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "line_number"
) -> DataFrame:
    """Return the rows sorted by ``order_cols`` and numbered from 1.

    Rows are range-partitioned and numbered within each partition; only per-partition statistics
    are collected to compute the offsets. Ties are broken by input partition id, so even a large
    set of duplicate rows can span partitions.
    """
    partitioned_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_cols, "_origin")
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_number = 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - first_row_id
        next_number += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return partitioned_df.withColumn(output_col, F.col("_serial") + offset).drop(
        "_origin", "_range", "_serial"
    )


def number_rows_per_group(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    output_col: str = "line_number",
) -> DataFrame:
    """Number the rows of each group from 1, allowing large groups to span partitions."""
    numbered_df = number_rows(df, [group_col, *order_cols], output_col)
    offsets_df = numbered_df.groupBy(group_col).agg(
        (F.min(output_col) - 1).alias("_before")
    )
    group_row_number = (F.col(output_col) - F.col("_before")).alias(output_col)
    return join_groups(numbered_df, offsets_df, [group_col]).select(
        *df.columns, group_row_number
    )

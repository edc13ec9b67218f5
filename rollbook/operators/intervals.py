"""Count interval overlaps without enumerating the overlapping pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_groups
from rollbook.operators.numbering import number_rows
from rollbook.workspace import materialize


def count_overlaps(intervals_df: DataFrame) -> DataFrame:
    """Count each interval's overlaps within its owner and find the smallest overlapping id.

    The input has a unique ``id``, an ``owner`` and non-null ``start`` < ``end``; intervals that
    only touch do not overlap. The result has ``id``, ``overlaps`` and ``first_overlap_id``, and
    omits intervals with no overlaps.

    All endpoints are ranked in one sequence. Two intervals overlap exactly when the start of one
    lies between the start and the end of the other. Each interval's rank range is split into
    aligned power-of-two blocks, and starts are matched to ranges through per-block aggregates.
    The cost is O(n log n) even if all intervals overlap each other.
    """
    ranked_df = _rank_endpoints(intervals_df)
    max_span_df = ranked_df.groupBy("owner").agg(
        F.max(F.col("to") - F.col("from")).alias("longest")
    )
    starts_df = (
        join_groups(ranked_df, max_span_df.filter(F.col("longest") > 0), ["owner"])
        .withColumn("level", _explode_levels(F.col("longest")))
        .select("id", "level", F.expr("shiftright(`from` - 1, level)").alias("block"))
    )
    range_blocks_df = _split_into_aligned_blocks(
        ranked_df.filter(F.col("to") > F.col("from"))
    )
    entries_df = starts_df.withColumn("is_start", F.lit(True)).unionByName(
        range_blocks_df.withColumn("is_start", F.lit(False))
    )
    opposite_totals_df = entries_df.groupBy(
        "level", "block", (~F.col("is_start")).alias("is_start")
    ).agg(F.count("*").alias("others"), F.min("id").alias("smallest"))
    return (
        join_groups(entries_df, opposite_totals_df, ["level", "block", "is_start"])
        .groupBy("id")
        .agg(
            F.sum("others").alias("overlaps"),
            F.min("smallest").alias("first_overlap_id"),
        )
    )


def _rank_endpoints(intervals_df: DataFrame) -> DataFrame:
    """Rank all endpoints: an interval's start has rank ``from`` - 1 and its end has rank ``to``."""
    endpoints = F.array(
        F.struct(F.col("start").alias("time"), F.lit(True).alias("opens")),
        F.struct(F.col("end").alias("time"), F.lit(False).alias("opens")),
    )
    events_df = intervals_df.select("id", "owner", F.inline(endpoints))
    numbered_df = number_rows(events_df, ["owner", "time", "opens", "id"], "place")
    return materialize(
        numbered_df.groupBy("id", "owner").agg(
            (F.min("place") + 1).alias("from"), F.max("place").alias("to")
        )
    )


def _split_into_aligned_blocks(ranked_df: DataFrame) -> DataFrame:
    """Split the half-open rank range [``from``, ``to``) into at most two blocks per level."""
    low = F.expr("shiftright(`from` - 1, level) + 1")
    high = F.expr("shiftright(`to`, level)")
    boundary_blocks = F.array(
        F.when(low.bitwiseAND(1) == 1, low), F.when(high.bitwiseAND(1) == 1, high - 1)
    )
    return (
        ranked_df.withColumn("level", _explode_levels(F.col("to") - F.col("from")))
        .filter(low < high)
        .select("id", "level", F.explode(boundary_blocks).alias("block"))
        .filter(F.col("block").isNotNull())
    )


def _explode_levels(length: Column) -> Column:
    """Generate one row for each level where ``2 ** level`` is at most ``length``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1))

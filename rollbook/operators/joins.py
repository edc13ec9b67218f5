"""Join helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence
from math import ceil, sqrt
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the join result.
SAMPLE_SHARE = 0.01

# Keys with a smaller fraction of the rows are not salted, so at most 200 keys can be hot.
HOT_KEY_THRESHOLD = 0.005
SALTS_PER_PARTITION = 8

# Spark sizes tasks by compressed bytes, but rows of ids take about 20x that in memory, so large
# shuffles are sized by row count instead.
ROWS_PER_TASK = 500_000

# Below this size, a table has too few row groups to parallelize its scan across all cores.
SMALL_BYTES_PER_CORE = 2 << 20

# Maps each hot key to its salt count, i.e. the number of tasks its rows are distributed across.
HotKeys = Mapping[int | None, int]


class _KeySample(NamedTuple):
    tasks: int
    hot: HotKeys


_sample_cache: WeakKeyDictionary[DataFrame, dict[str, _KeySample]] = WeakKeyDictionary()


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the hot values of an integer column, with salt counts proportional to frequency.

    The sample is cached per DataFrame and key.
    """
    return _get_key_sample(rows, key).hot


def estimate_task_count(rows: DataFrame, key: str) -> int:
    """Estimate the number of tasks needed for ``rows``, reusing the hot key sample."""
    return 1 if can_broadcast(rows) else _get_key_sample(rows, key).tasks


def repartition_for_tasks(
    rows: DataFrame, num_tasks: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` into at least ``num_tasks`` partitions, if tasks outnumber cores."""
    spark = rows.sparkSession
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(max(num_tasks, _get_shuffle_partitions(spark)), *keys)


def compute_salt(key: str, hot_keys: HotKeys, hash_cols: Sequence[str]) -> Column:
    """Compute each row's salt from ``hash_cols``, so it is deterministic across task retries."""
    return F.pmod(F.hash(*hash_cols), _salt_count(key, hot_keys))


def salted_join(
    rows: DataFrame,
    other_df: DataFrame,
    key: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join on an integer key, salting the hot keys of ``rows``.

    Hot keys are sampled from ``origin``, the stored source table of ``rows``, to avoid computing
    ``rows`` twice; for a stream, this is the stored history. Salting is skipped if Spark can
    broadcast a side. Otherwise the task count scales with ``origin`` to keep task size bounded.
    Bucketed tables without hot keys need no shuffle.
    """
    if can_broadcast(other_df) or (how == "inner" and can_broadcast(rows)):
        return rows.join(other_df, key, how)
    origin = rows if origin is None else origin
    hot_keys = dict(find_hot_keys(origin, key))
    if how != "left":
        # Spark drops null keys before the shuffle.
        hot_keys.pop(None, None)
    if hot_keys:
        shared_cols = [name for name in origin.columns if name in rows.columns]
        hash_cols = ["id"] if "id" in shared_cols else shared_cols
        rows = rows.withColumn("_lane", compute_salt(key, hot_keys, hash_cols))
        other_df = other_df.withColumn("_lane", _explode_salts(key, hot_keys))
    keys = [key, "_lane"] if hot_keys else [key]
    num_tasks = estimate_task_count(origin, key)
    if (
        num_tasks > 1
        and not rows.isStreaming
        and _has_hash_shuffle(rows.join(other_df, keys, how))
    ):
        rows, other_df = (
            repartition_for_tasks(df, num_tasks, *keys) for df in (rows, other_df)
        )
    return rows.join(other_df, keys, how).drop("_lane")


def two_sided_salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join on an integer key that may be skewed on either side.

    Each side salts its own hot keys and is replicated across the other side's salts. A key that
    is hot on both sides uses the square root of each salt count to limit replication.
    """
    left_salts = dict(find_hot_keys(left_df, key))
    right_salts = dict(find_hot_keys(right_df, key))
    for value in left_salts.keys() & right_salts.keys():
        left_salts[value], right_salts[value] = ceil(sqrt(left_salts[value])), ceil(
            sqrt(right_salts[value])
        )
    left_df = left_df.withColumns(
        {
            "_across": compute_salt(key, left_salts, [left_id]),
            "_down": _explode_salts(key, right_salts),
        }
    )
    right_df = right_df.withColumns(
        {
            "_across": _explode_salts(key, left_salts),
            "_down": compute_salt(key, right_salts, [right_id]),
        }
    )
    return left_df.join(right_df.hint("merge"), [key, "_across", "_down"]).drop(
        "_across", "_down"
    )


def lookup_join(
    rows: DataFrame,
    foreign_key: str,
    table: DataFrame,
    *columns: Column | str,
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from ``table`` by joining ``foreign_key`` to the table's id.

    For rows that are not yet aggregated, pass ``origin`` to salt hot foreign keys.
    """
    lookup_df = table.select(F.col("id").alias(foreign_key), *columns)
    if origin is None:
        return rows.join(lookup_df, foreign_key, how)
    return salted_join(rows, lookup_df, foreign_key, how, origin)


def filter_valid_references(
    rows: DataFrame, foreign_key: str, table: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Keep the rows whose ``foreign_key`` matches an id in ``table``."""
    return lookup_join(rows, foreign_key, table, how="left_semi", origin=origin)


def prefilter_referenced_rows(
    table: DataFrame, batch_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Prefilter ``table``, keeping at least the rows referenced by the batch's ``foreign_key``.

    An outer join with a small batch would shuffle the entire large table. A broadcast semi join
    prunes the table during the scan.
    """
    ids_df = batch_df.select(F.col(foreign_key).alias("id"))
    if can_broadcast(table) or not can_broadcast(ids_df):
        return table
    return table.join(ids_df, "id", "left_semi")


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates. Null keys match each other, as in ``groupBy``.

    A plain join would reuse the aggregation's partitioning, preventing adaptive query execution
    from splitting a skewed group. The null-safe comparison gives both sides a shuffle it can split.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(groups.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return not table.isStreaming and _estimate_size_bytes(table) <= threshold


def for_all_cores(table: DataFrame, key: str) -> DataFrame:
    """Repartition a small table before a fan-out join, as its scan would leave cores idle."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_size_bytes(table) < num_cores * SMALL_BYTES_PER_CORE
    return table.repartition(num_cores, key) if is_small else table


def _get_key_sample(rows: DataFrame, key: str) -> _KeySample:
    cached_samples = _sample_cache.setdefault(rows, {})
    if key not in cached_samples:
        sample_df = rows.select(key).sample(SAMPLE_SHARE, seed=0)
        counts_df = sample_df.rollup(key).agg(
            F.grouping(key).alias("is_total"), F.count("*").alias("n")
        )
        top_counts = counts_df.orderBy(F.desc("is_total"), F.desc("n")).take(
            1 + int(1 / HOT_KEY_THRESHOLD)
        )
        sample_size = top_counts[0].n if top_counts else 0
        num_tasks = ceil(sample_size / SAMPLE_SHARE / ROWS_PER_TASK)
        key_fractions = {row[key]: row.n / sample_size for row in top_counts[1:]}
        total_salts = (
            max(num_tasks, _get_shuffle_partitions(rows.sparkSession))
            * SALTS_PER_PARTITION
        )
        hot_keys = {
            value: ceil(fraction * total_salts)
            for value, fraction in key_fractions.items()
            if fraction >= HOT_KEY_THRESHOLD and fraction * total_salts > 1
        }
        cached_samples[key] = _KeySample(num_tasks, hot_keys)
    return cached_samples[key]


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _has_hash_shuffle(rows: DataFrame) -> bool:
    return (
        "Exchange hashpartitioning"
        in rows._jdf.queryExecution().executedPlan().toString()
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _salt_count(key: str, hot_keys: HotKeys) -> Column:
    cases = [
        f"WHEN {key} <=> {'NULL' if value is None else f'{value}L'} THEN {num_salts}"
        for value, num_salts in hot_keys.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)


def _explode_salts(key: str, hot_keys: HotKeys) -> Column:
    return F.explode(F.sequence(F.lit(0), _salt_count(key, hot_keys) - 1))

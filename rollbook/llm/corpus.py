"""Helpers for normalising operator input and materializing intermediate results.

Every input row is a separate document, even if its ``doc_id`` is null or duplicated. Documents are
ordered by ``doc_id``, nulls last, with ties broken by a content hash. Null text is treated as
empty. Pass-through columns never collide with an operator's internal columns, regardless of their
names. If two columns share a name, the first is used.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.numbering import number_rows
from rollbook.workspace import (
    materialize,
    materialize_measuring,
    own_folder,
    get_shared_folder,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COLUMN_TYPES = {"doc_id": "long", "item_id": "long", "conv_id": "long", "turn": "long"}
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_rows(df: DataFrame, *column_names: str) -> DataFrame:
    """Select the given columns, a non-null ``text``, and the original input as a ``row`` struct.

    Also sets an Arrow batch size limit suited to text, unless the session already has one, because
    executors and their Python workers each hold several copies of a batch.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    projection = {
        name: F.col(packed_field_name(df, name)).cast(_COLUMN_TYPES.get(name, "string"))
        for name in (*column_names, "text")
    }
    projection["text"] = F.make_valid_utf8(F.coalesce(projection["text"], F.lit("")))
    projection["row"] = F.struct("*")
    return positional_df.select(
        *(column.alias(name) for name, column in projection.items())
    )


def packed_field_name(df: DataFrame, column_name: str) -> str:
    """Return the name of the ``row`` struct field that holds the given column of ``df``."""
    if column_name not in df.columns:
        raise ValueError(
            f"The table has no column {column_name}, only {', '.join(df.columns)}."
        )
    return f"c{df.columns.index(column_name)}"


def unpack_rows(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Expand the ``row`` struct back into the original columns of ``source_df``."""
    return rows.select("row.*").toDF(*source_df.columns)


def pack_rows_with_key(docs: DataFrame, *column_names: str) -> DataFrame:
    """Like :func:`pack_rows`, adding ``doc_id`` and a unique ``key`` increasing in document order.

    If all ids are non-null and unique, they are reused as keys to avoid a sort.
    """
    packed_df = pack_rows(docs, "doc_id", *column_names)
    if (
        not packed_df.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .count()
    ):
        return packed_df.withColumn("key", F.col("doc_id"))
    sort_exprs = {
        "nameless": F.isnull("doc_id"),
        "content": F.xxhash64(F.to_json("row")),
    }
    sort_columns = ["nameless", "doc_id", "content"]
    return number_rows(packed_df.withColumns(sort_exprs), sort_columns, "key").drop(
        *sort_exprs
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the shared folder and clean up its shuffle files."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def store_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`store`, but also return the row count."""
    with _shuffle_cleanup(rows.sparkSession):
        stored_df, metrics = materialize_measuring(rows, rows_written=F.count("*"))
    return stored_df, metrics["rows_written"] or 0


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`store`, for a large temporary table needed only inside the ``with`` block."""
    spark = rows.sparkSession
    with own_folder(spark, f"{get_shared_folder(spark)}/rollbook/scratch") as folder:
        with _shuffle_cleanup(spark):
            rows.write.parquet(f"{folder}/table")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/table")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for compute-heavy steps with small inputs."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

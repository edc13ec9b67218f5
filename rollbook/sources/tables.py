"""A common interface to an organization's tables, regardless of where they are stored."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.schemas import SCHEMAS, check_schema
from rollbook.workspace import get_modification_time


class Tables:
    """Tables indexed by name and opened lazily, so a job accesses only the tables it reads.

    ``folder`` is set when the tables are read unmodified from a Parquet folder. Each such table
    keeps its initial file listing, so repeated reads return the same rows.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], folder: str | None = None
    ):
        self.folder = folder
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def reopened(self) -> "Tables":
        """Return a copy that sees current data, since open tables keep their initial file listing."""
        return Tables(self._open_table, self.folder)

    def changing(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> "Tables":
        """Return a copy that lazily applies ``transform`` to the given table."""
        return Tables(
            lambda name: transform(self[name]) if name == table else self[name]
        )

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: (
                overrides[name] if name in overrides else self._open_table(name)
            )
        )


Source = str | Tables


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the declared columns of ``<folder>/<name>.parquet``.

    The stored schema is validated first, because a missing Parquet column would be read as nulls.
    """
    path = f"{folder}/{name}.parquet"
    _check_stored_schema(spark, path, name, get_modification_time(spark, path))
    return (
        spark.read.schema(SCHEMAS[name]).parquet(path).selectExpr(*SCHEMAS[name].names)
    )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a folder of Parquet tables, or return an existing :class:`Tables` unchanged."""
    if isinstance(source, Tables):
        return source
    return Tables(lambda name: read_table(spark, source, name), source)


def fingerprint(spark: SparkSession, folder: str, names: Sequence[str]) -> int:
    """Return a non-negative hash that changes when a table file is added, deleted or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([f"{folder}/{name}.parquet" for name in names])
    metadata_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, modificationTime, length))"
    ).first()[0]
    return (metadata_hash or 0) % 2**64


@lru_cache(maxsize=256)
def _check_stored_schema(
    spark: SparkSession, path: str, name: str, modified: int
) -> None:
    """Validate the stored schema. Cached by modification time, as reading it runs a Spark job."""
    check_schema(name, spark.read.parquet(path).schema)

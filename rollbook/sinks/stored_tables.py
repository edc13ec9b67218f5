"""Versioned Parquet tables, written in numbered steps.

Parquet cannot be updated in place, so each step is written to its own folder and is committed only
once Spark writes the ``_SUCCESS`` marker. A failed write leaves the previous state readable, and a
step replayed after a restart is detected by its number and skipped. Each table supports one writer
at a time. Cleanup of superseded folders is left to the storage retention policy.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.joins import join_groups
from rollbook.operators.layout import create_literal_df
from rollbook.workspace import exists, list_names


class StepFolders:
    """An append-only table stored as numbered Parquet folders under one path."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def newest_first(self, before: int | None = None) -> Iterator[int]:
        """Yield committed step numbers in descending order, optionally only below ``before``."""
        for name in reversed(list_names(self.spark, self.path)):
            if (
                name.isdigit()
                and (before is None or int(name) < before)
                and self.has(int(name))
            ):
                yield int(name)

    def latest(self, before: int | None = None) -> int | None:
        return next(self.newest_first(before), None)

    def has(self, step: int) -> bool:
        return exists(self.spark, f"{self._folder(step)}/_SUCCESS")

    def write(self, df: DataFrame, step: int) -> None:
        """Write a step unless it is already committed."""
        if self.has(step):
            return
        df.select(self.schema.names).write.parquet(self._folder(step), mode="overwrite")
        if not self.has(step):
            raise OSError("Stored tables need the output committer's _SUCCESS marker.")

    def read(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Read the given steps, or all committed steps by default."""
        folders = [
            self._folder(step)
            for step in (self.newest_first() if steps is None else steps)
        ]
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _folder(self, step: int) -> str:
        return f"{self.path}/{step:012d}"


class KeyedTable:
    """A merge-on-read table that holds one row per key and supports upserts.

    Each step stores only the changed rows. A full snapshot is also written every ``compact_every``
    steps, so a reader never merges more than that many change sets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self._states = StepFolders(spark, f"{path}/state", schema)
        self._changes = StepFolders(
            spark, f"{path}/changes", f"{schema}, _step bigint, _removed boolean"
        )

    def has(self, step: int) -> bool:
        return self._changes.has(step)

    def latest(self) -> int | None:
        return self._changes.latest()

    def next_step(self) -> int:
        return (self.latest() or 0) + 1

    def changed_in(self, step: int) -> DataFrame:
        """Return the rows inserted, updated or deleted in the given step."""
        return self._changes.read([step]).drop("_step", "_removed")

    def upsert(self, df: DataFrame, step: int, remove: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Delete keys where ``remove`` is true."""
        is_deleted = F.lit(False) if remove is None else remove
        self._changes.write(
            df.withColumns(
                {"_step": F.lit(step).cast("bigint"), "_removed": is_deleted}
            ),
            step,
        )
        if len(self._steps_after(self._states.latest())) >= self.compact_every:
            self._states.write(self.read(before=step + 1), step)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state before the given step."""
        snapshot_step = self._states.latest(before)
        snapshot_df = self._states.read(
            [] if snapshot_step is None else [snapshot_step]
        )
        steps = self._steps_after(snapshot_step, before)
        if not steps:
            return snapshot_df
        changes_df = self._changes.read(steps)
        unchanged_df = join_groups(
            snapshot_df, changes_df.select(self.keys), self.keys, "left_anti"
        )
        if len(steps) > 1:
            # A hash sorts faster than the keys. Use lead(), as ranking would add a pre-shuffle sort.
            key_window = Window.partitionBy(F.xxhash64(*self.keys), *self.keys).orderBy(
                "_step"
            )
            changes_df = changes_df.withColumn(
                "_next", F.lead("_step").over(key_window)
            )
            changes_df = changes_df.filter(F.isnull("_next"))
        return unchanged_df.unionByName(
            changes_df.filter(~F.col("_removed")).select(snapshot_df.columns)
        )

    def _steps_after(
        self, snapshot_step: int | None, before: int | None = None
    ) -> list[int]:
        steps = []
        for step in self._changes.newest_first(before):
            if snapshot_step is not None and step <= snapshot_step:
                break
            steps.append(step)
        return steps

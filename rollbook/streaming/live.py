"""Shared support for streaming jobs: file ingestion, checkpointing and historical replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources.schemas import SCHEMAS
from rollbook.sources.tables import Source, open_tables
from rollbook.workspace import (
    exists,
    is_local,
    make_folder,
    new_scratch_path,
    rename,
    get_folder_size,
)

# Maximum input bytes per table in a micro-batch. A single file over the limit is still read.
BATCH_BYTES = 16 << 30
REPLAY_BATCHES = 3

# Late data is always accepted, so state is never evicted and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Read ``table`` as a stream from Parquet files arriving in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def commit_state(batch_df: DataFrame) -> None:
    """Run an already stored batch through the noop sink, as Spark commits state only on evaluation."""
    batch_df.write.save(format="noop", mode="append")


class LiveJob(ABC):
    """Base class for streaming jobs that incrementally update a result stored under ``output``.

    ``streamed`` lists the tables read as streams; the others are read from ``source``.
    ``progress`` is the checkpoint location, ``<output>/progress`` by default. On restart, Spark
    reruns the unfinished micro-batch with the same batch ID, and each ID is written only once.
    """

    streamed: tuple[str, ...]
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        checkpoint_path: str | None = None,
    ):
        self.spark = spark
        self.tables = open_tables(spark, source)
        self.output = output or new_scratch_path(spark, "live")
        self.progress = checkpoint_path or f"{self.output}/progress"

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the output stream from one input stream per table in ``streamed``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the stored result."""

    @abstractmethod
    def is_stored(self, batch_id: int) -> bool:
        """Return whether :meth:`store` has already committed this micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current stored result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on any streaming sources that match the declared schemas.

        If ``every`` sets a trigger interval, such as ``"30 seconds"``, the job runs until stopped.
        Otherwise it processes all available data and terminates. Static tables joined by
        :meth:`transform` are read as of the start of the query.
        """
        self.tables = self.tables.reopened()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .foreachBatch(self._store_once)
        )
        settings = dict(STATE_SETTINGS)
        if is_local(self.spark):
            # The state partition count cannot change later, and the default 200 overloads one machine.
            settings["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        with _apply_default_settings(self.spark, settings):
            return writer.start()

    def inbox_streams(
        self, bytes_per_batch: Mapping[str, int] | None = None
    ) -> list[DataFrame]:
        """Return a Parquet file stream on ``<output>/inbox/<table>`` for each streamed table."""
        byte_limits = bytes_per_batch or dict.fromkeys(self.streamed, BATCH_BYTES)
        for name in self.streamed:
            make_folder(self.spark, self._inbox(name))
        return [
            read_table_stream(self.spark, self._inbox(name), name, byte_limits[name])
            for name in self.streamed
        ]

    def catch_up(self, bytes_per_batch: Mapping[str, int] | None = None) -> None:
        """Process the files added to the inbox since the last run."""
        self.start(*self.inbox_streams(bytes_per_batch)).awaitTermination()

    def replay(
        self, waves: int = REPLAY_BATCHES, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Backfill the job from the source's historical data and return the result.

        The source may not be file-based, so its history is copied to the inbox once. A single run
        then processes it in about ``waves`` micro-batches, or more if ``batch_bytes`` requires it.
        Subsequent replays resume from the checkpoint.
        """
        byte_limits = {}
        for name in self.streamed:
            staging_path = f"{self.output}/history/{name}"
            history_path = f"{self._inbox(name)}/history"
            if not exists(self.spark, history_path):
                batch_index = F.pmod(F.monotonically_increasing_id(), F.lit(waves))
                history_df = self.tables[name].withColumn("wave", batch_index)
                history_df.write.parquet(
                    staging_path, mode="overwrite", partitionBy="wave"
                )
                make_folder(self.spark, self._inbox(name))
                rename(self.spark, staging_path, history_path)
            # Files cannot be split across micro-batches, so allow some headroom over an even split.
            byte_limits[name] = min(
                ceil(get_folder_size(self.spark, history_path) / (waves - 0.5)) + 1,
                batch_bytes,
            )
        self.catch_up(byte_limits)
        return self.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_stored(batch_id):
            commit_state(batch_df)
        else:
            self.store(batch_df, batch_id)

    def _inbox(self, table: str) -> str:
        return f"{self.output}/inbox/{table}"


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

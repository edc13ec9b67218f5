"""Distributed writer for a single report or a whole backlog, regardless of report size.

Spark's built-in writer supports one schema and one output path per job, and clears that path first.
A backlog has thousands of reports, each with its own path and, for calendars, its own header. Spark
therefore only formats and sorts the lines, and the executors write them in two phases:

1. *Stage.* Each task streams its rows of each report to a part file in a staging folder.
2. *Publish.* Once all parts of all reports are staged, tasks move them to their output keys.

A failure during staging leaves existing reports unchanged. Nothing under ``reports/`` is ever
deleted: when a report shrinks, its stale part files are overwritten with header-only files.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.calendars import NO_DAYS, DayRange, pad_to_range
from rollbook.operators.layout import create_literal_df, union_by_name
from rollbook.sinks.report_csv import CsvLayout
from rollbook.workspace import to_arrow_uri, materialize_measuring, own_folder

# Resolves a URI to a file system and path inside a task. Pass your own to supply credentials.
FileSystemFactory = Callable[[str], tuple[FileSystem, str]]
Batches = Iterator[pa.RecordBatch]

# Target number of fields per part file for unsorted reports (roughly 7 MB).
PART_FIELDS = 1_000_000

_FILE_SCHEMA = "message_id bigint, s3_output_key string, report string, first_day date, last_day date"
_LAYOUT_KEYS = ("report", "first_day", "last_day")


class ReportSpec(NamedTuple):
    """A report type's ``layout`` and its ``rows``, keyed by ``content_id``.

    Calendar rows arrive unpadded, and are padded with ``fill`` only after sorting.
    """

    layout: CsvLayout
    rows: DataFrame
    fill: str | None = None

    def lines(self, df: DataFrame, *kept: str) -> DataFrame:
        padded_df = df if self.fill is None else pad_to_range(df, self.fill)
        line = self.layout.line(padded_df.schema).alias("line")
        return padded_df.select("message_id", *_LAYOUT_KEYS, line, *kept)


class ReportWriteError(OSError):
    """Raised when reports cannot be written. ``refused`` lists the failed keys and their errors."""

    def __init__(self, failed_df: DataFrame):
        self.refused = failed_df.select("s3_output_key", "error")
        key, error = self.refused.orderBy("s3_output_key").first()
        super().__init__(
            f"Could not write {failed_df.count()} reports, such as {key!r}: {error}"
        )


def connect_by_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri)


def is_part_file(entry: FileInfo) -> bool:
    return entry.is_file and fnmatchcase(entry.base_name, "part-*.csv")


class ReportFolder:
    """Writes reports under ``<output>/reports/``, one folder of numbered part files per key."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        connect: FileSystemFactory = connect_by_uri,
    ):
        self._spark = spark
        self._output = output
        self._connect = connect

    def write(
        self, df: DataFrame, layout: CsvLayout, key: str, day_range: DayRange = NO_DAYS
    ) -> None:
        """Write a single report with one part file per partition, preserving row order."""
        file_df = create_literal_df(
            self._spark, [(0, key, "", *day_range)], _FILE_SCHEMA
        )
        date_bounds = [F.lit(day and day.isoformat()).cast("date") for day in day_range]
        lines_df = df.select(
            F.lit(0).cast("bigint"), F.lit(""), *date_bounds, layout.line(df.schema)
        )
        failed_df = self._store(
            file_df, lines_df.toDF("message_id", *_LAYOUT_KEYS, "line"), {"": layout}
        )
        if failed_df is not None:
            raise ReportWriteError(failed_df)

    def write_all(
        self, files_df: DataFrame, specs: Mapping[str, ReportSpec]
    ) -> DataFrame | None:
        """Write one report per row of ``files_df`` and return the failed keys and errors, if any.

        Each row has a unique ``message_id`` and ``s3_output_key``, the ``report`` type, its
        ``content_id``, ``row_count`` and ``column_count``, and, for calendars, ``first_day`` and
        ``last_day``. Large reports span multiple tasks, while small reports share a task.
        """
        partitioned_dfs, unordered_dfs = [], []
        for name, spec in specs.items():
            report_files_df = files_df.filter(F.col("report") == name).select(
                "content_id",
                "message_id",
                *_LAYOUT_KEYS,
                F.expr("row_count * column_count AS fields"),
            )
            joined_df = spec.rows.join(report_files_df, "content_id")
            if spec.layout.order:
                partitioned_dfs.append(
                    spec.lines(joined_df.orderBy("message_id", *spec.layout.order))
                )
            else:
                unordered_dfs.append(spec.lines(joined_df, "fields"))
        if unordered_dfs:
            part_id = F.pmod(F.hash("line"), F.ceil(F.col("fields") / PART_FIELDS))
            repartitioned_df = union_by_name(unordered_dfs).repartition(
                "message_id", part_id
            )
            partitioned_dfs.append(
                repartitioned_df.sortWithinPartitions("message_id").drop("fields")
            )
        layouts = {name: spec.layout for name, spec in specs.items()}
        return (
            self._store(files_df, union_by_name(partitioned_dfs), layouts)
            if partitioned_dfs
            else None
        )

    def reserve(self, files_df: DataFrame) -> DataFrame | None:
        """Create the report folders ahead of the write and return the failed keys, if any.

        This avoids formatting and staging reports that cannot be published.
        """
        num_partitions = self._spark.sparkContext.defaultParallelism
        keys_df = files_df.select("s3_output_key").repartition(
            num_partitions, "s3_output_key"
        )
        with self._storage({}) as open_storage:
            return _run_storage_step(keys_df, partial(_reserve_keys, open_storage))

    def blank(
        self, files_df: DataFrame, layouts: Mapping[str, CsvLayout]
    ) -> DataFrame | None:
        """Like :meth:`write_all`, but overwrite each report's part files with header-only files."""
        empty_df = files_df.select(
            "message_id", *_LAYOUT_KEYS, F.lit("").alias("line")
        ).limit(0)
        return self._store(files_df, empty_df, layouts)

    @contextmanager
    def _storage(
        self, layouts: Mapping[str, CsvLayout]
    ) -> Iterator[Callable[[], "_Storage"]]:
        with own_folder(self._spark, f"{self._output}/_staging") as staging_path:
            yield partial(
                _Storage,
                self._connect,
                to_arrow_uri(self._spark, staging_path),
                layouts,
            )

    def _store(
        self, files_df: DataFrame, lines_df: DataFrame, layouts: Mapping[str, CsvLayout]
    ) -> DataFrame | None:
        with self._storage(layouts) as open_storage:
            staged_df = lines_df.mapInArrow(
                partial(_stage, open_storage), "message_id bigint, name string"
            )
            part = F.struct(F.spark_partition_id(), "name").alias("part")
            file = F.struct("s3_output_key", *_LAYOUT_KEYS).alias("file")
            numbered_parts = F.posexplode_outer("names").alias("n", "name")
            # This shuffle is the barrier between phases: it completes only once all parts are staged.
            moves_df = (
                union_by_name(
                    [
                        files_df.select("message_id", file),
                        staged_df.select("message_id", part),
                    ]
                )
                .groupBy("message_id")
                .agg(
                    F.max("file").alias("file"),
                    F.sort_array(F.collect_list("part"))["name"].alias("names"),
                )
                .select("file.*", F.size("names").alias("parts"), numbered_parts)
                .repartition(
                    self._spark.sparkContext.defaultParallelism, "s3_output_key", "n"
                )
            )
            return _run_storage_step(moves_df, partial(_publish, open_storage))


class _Storage:
    """Per-task file system client for one write's staging folder and the reports folder."""

    def __init__(
        self,
        connect: FileSystemFactory,
        staging_uri: str,
        layouts: Mapping[str, CsvLayout],
    ):
        self._files, self._staging = connect(staging_uri)
        self._reports = f"{self._staging.rsplit('/', 2)[0]}/reports"
        self._layouts = layouts

    def stage(
        self, layout_params: Mapping, chunks: Iterator[pa.Buffer] | tuple = ()
    ) -> str:
        """Stage a header and lines, and return the file name, which is unique across task attempts."""
        name = uuid4().hex
        header = self._layouts[layout_params["report"]].header(
            (layout_params["first_day"], layout_params["last_day"])
        )
        with self._files.open_output_stream(f"{self._staging}/{name}") as stream:
            stream.write(header.encode())
            for chunk in chunks:
                stream.write(chunk)
        return name

    def reserve(self, file: Mapping) -> str:
        """Create a report's folder and return its path."""
        folder = f"{self._reports}/{file['s3_output_key']}"
        self._files.create_dir(folder)
        return folder

    def publish(self, move: Mapping) -> None:
        """Move a part file to its final path. The first part's task also empties any stale parts."""
        folder = self.reserve(move)
        staged_path = f"{self._staging}/{move['name'] or self.stage(move)}"
        target_path = f"{folder}/{_format_part_name(move['n'] or 0)}"
        # An earlier attempt of this task may have moved the part already.
        staged_info, target_info = self._files.get_file_info([staged_path, target_path])
        if staged_info.is_file or not target_info.is_file:
            self._files.move(staged_path, target_path)
        if not move["n"]:
            current_parts = set(map(_format_part_name, range(max(move["parts"], 1))))
            for entry in self._files.get_file_info(FileSelector(folder)):
                if is_part_file(entry) and entry.base_name not in current_parts:
                    self._files.move(f"{self._staging}/{self.stage(move)}", entry.path)

    def check(self) -> None:
        """Raise if the storage is not writable at all, as opposed to failing for individual keys."""
        self._files.create_dir(self._reports)
        self._files.open_output_stream(f"{self._staging}/{uuid4().hex}").close()


def _run_storage_step(
    df: DataFrame, step: Callable[[Batches], Batches]
) -> DataFrame | None:
    """Run a storage step and return one error per failed key, or ``None`` if all succeeded."""
    failed_df, metrics = materialize_measuring(
        df.mapInArrow(step, "s3_output_key string, error string"), errors=F.count("*")
    )
    if not metrics["errors"]:
        return None
    return failed_df.groupBy("s3_output_key").agg(F.min("error").alias("error"))


def _format_part_name(number: int) -> str:
    """Return a file name that sorts by part number, adding a ``z`` per digit beyond the fifth."""
    return f"part-{'z' * (len(str(number)) - 5)}{number:05d}.csv"


def _stage(open_storage: Callable[[], _Storage], batches: Batches) -> Batches:
    def split_by_report() -> Batches:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["message_id"]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    storage = open_storage()
    message_ids = []
    names = []
    for message_id, report_batches in groupby(
        split_by_report(), lambda piece: piece["message_id"][0].as_py()
    ):
        first_batch = next(report_batches)
        layout_params = {name: first_batch[name][0].as_py() for name in _LAYOUT_KEYS}
        message_ids.append(message_id)
        names.append(
            storage.stage(
                layout_params, map(_concat_lines, chain([first_batch], report_batches))
            )
        )
    yield pa.record_batch(
        {
            "message_id": pa.array(message_ids, pa.int64()),
            "name": pa.array(names, pa.string()),
        }
    )


def _concat_lines(piece: pa.RecordBatch) -> pa.Buffer:
    lines = pa.ListArray.from_arrays([0, len(piece)], piece["line"])
    return pc.binary_join(lines, pa.scalar("", piece["line"].type))[0].as_buffer()


def _reserve_keys(open_storage: Callable[[], _Storage], batches: Batches) -> Batches:
    return _apply_to_files(open_storage(), _Storage.reserve, batches)


def _publish(open_storage: Callable[[], _Storage], batches: Batches) -> Batches:
    return _apply_to_files(open_storage(), _Storage.publish, batches)


def _apply_to_files(storage: _Storage, action: Callable, batches: Batches) -> Batches:
    for batch in batches:
        failures = []
        for file in batch.to_pylist():
            try:
                action(storage, file)
            except (OSError, ValueError) as error:
                failures.append(
                    {"s3_output_key": file["s3_output_key"], "error": str(error)}
                )
        if failures:
            storage.check()
            yield pa.RecordBatch.from_pylist(failures)

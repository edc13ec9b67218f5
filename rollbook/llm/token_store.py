"""Read and write token ids as ORC files sorted by document.

ORC compresses the ids and list lengths with integer run-length encoding. Stripes can be read
independently, so a file can be split across tasks. Files are range-partitioned by ``doc_id``, and
row indexes and Bloom filters on that column let document lookups skip most of the data.
"""

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import Batches, slice_by_text_bytes
from rollbook.llm.corpus import pack_rows
from rollbook.llm.tokenizing import SharedTokenizer

SCHEMA = "doc_id long, sequence long, n_tokens int, ids array<int>"

_ENCODE_BATCH_BYTES = 5 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 2,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to a new directory at ``path``.

    When the files are read in name order, ``doc_id`` is ascending and ``sequence`` is strictly
    increasing. An index entry and a Bloom filter are written for every ``index_stride`` documents.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Every row is
    written: null ids sort last, and rows with the same id are ordered by text hash. Empty input
    produces an empty store. Other columns are ignored.
    """
    shared_tokenizer = SharedTokenizer(docs.sparkSession, tokenizer)
    sort_keys = [F.asc_nulls_last("doc_id"), "content"]
    (
        pack_rows(docs, "doc_id")
        .select("doc_id", "text", F.xxhash64("text").alias("content"))
        # Break ties by input partition id so that heavily duplicated rows can span files.
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", F.monotonically_increasing_id().alias("sequence"), "text")
        .mapInArrow(partial(_encode_batches, shared_tokenizer, end_id), SCHEMA)
        .write.options(
            **{
                "compression": "zstd",
                "orc.write.format": "0.12",
                "orc.stripe.size": stripe_bytes,
                "orc.row.index.stride": index_stride,
                "orc.rows.between.memory.checks": 1000,
                "orc.bloom.filter.columns": "doc_id",
                "orc.bloom.filter.fpp": 0.01,
            }
        )
        .orc(path)
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the token store, optionally filtering to ``doc_ids`` with predicate pushdown."""
    tokens = spark.read.schema(SCHEMA).orc(path)
    return (
        tokens
        if doc_ids is None
        else tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def _encode_batches(shared: SharedTokenizer, end_id: int, batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches, _ENCODE_BATCH_BYTES):
        encoded = shared.encoder().encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets), dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "sequence": batch["sequence"],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )

"""Jobs that run the operators with production settings on a folder of Parquet tables.

Each job returns one row per document, with counts and digests in place of long texts.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import Batches
from rollbook.llm.corpus import pack_rows, store
from rollbook.llm.decontamination import find_contamination
from rollbook.llm.language import identify_languages, train_language_model
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.mixing import mix_sources
from rollbook.llm.passages import remove_shared_passages
from rollbook.llm.quality import evaluate_quality
from rollbook.llm.simhash import find_near_duplicate_groups
from rollbook.llm.suffix_dedup import remove_duplicate_substrings
from rollbook.llm.token_store import read_tokens, write_tokens
from rollbook.operators.numbering import number_rows
from rollbook.operators.running import totals_before
from rollbook.workspace import new_scratch_path

# Weights assigned round-robin to the sources in name order.
WEIGHT_CYCLE = (5, 2, 1)

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates using four-word shingles and a maximum Hamming distance of four."""
    groups_df = find_near_duplicate_groups(
        read(spark, folder), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ``benchmark`` items that each document contains."""
    return find_contamination(read(spark, folder), read(spark, folder, "benchmark"))


def exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for exact substring deduplication with a 100-byte window."""
    return remove_duplicate_substrings(read(spark, folder), window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``WEIGHT_CYCLE`` in code point order, nulls last."""
    sources_df = (
        pack_rows(docs, "source")
        .select("source", F.isnull("source").alias("nameless"))
        .distinct()
    )
    weight = F.lit(list(WEIGHT_CYCLE))[(F.col("place") - 1) % len(WEIGHT_CYCLE)]
    numbered_df = number_rows(sources_df, ["nameless", "source"], "place")
    return numbered_df.select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document word usage for a corpus-sized mix of at most three epochs."""
    docs = read(spark, folder)
    return mix_sources(docs, cyclic_weights(docs), share=1.0, max_epochs=3).usage()


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return evaluate_quality(read(spark, folder)).drop(
        "n_lines", "n_non_letters", "n_capitals"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect which of the built-in licences each document declares."""
    return scan_licenses(read(spark, folder))


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, with 25% ``held_out`` from training for evaluation."""
    docs = pack_rows(read(spark, folder), "doc_id", "lang").drop("row")
    model = train_language_model(docs.filter(f"NOT {_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "languages",
        "proportions",
    )


def token_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all token ids to ORC files, then read them back and summarise each document."""
    output = output or new_scratch_path(spark, "tokens")
    write_tokens(read(spark, folder), output, end_id=2)
    return describe_tokens(read_tokens(spark, output))


def describe_tokens(tokens_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids_crc32`` per document."""
    checksums_df = store(
        tokens_df.drop("n_tokens").mapInArrow(
            _compute_checksums,
            "doc_id long, sequence long, n_tokens long, ids_crc32 long",
        )
    )
    sequence_bucket = F.shiftright("sequence", 16)
    offsets_df = totals_before(
        checksums_df, [], "sequence", sequence_bucket, {"start": "n_tokens"}
    )
    return offsets_df.select("doc_id", "start", "n_tokens", "ids_crc32")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal statistics for exact or edited passages of earlier documents."""
    return remove_shared_passages(read(spark, folder)).select(
        "doc_id",
        (F.size("passages") > 0).alias("has_repeat"),
        F.size("passages").cast("long").alias("n_passages"),
        "n_removed_words",
        F.sort_array(F.array_distinct("passages.source_doc_id")).alias(
            "source_doc_ids"
        ),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        id_arrays = [
            token_ids.values.to_numpy().astype("<i4", copy=False)
            for token_ids in batch["ids"]
        ]
        yield (
            batch.drop_columns("ids")
            .append_column("n_tokens", pa.array(map(len, id_arrays), pa.int64()))
            .append_column(
                "ids_crc32", pa.array(map(zlib.crc32, id_arrays), pa.int64())
            )
        )

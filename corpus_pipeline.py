"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All but the last preserve their input columns, regardless of column names. Rows with a null or
duplicate id are processed normally, long texts are read without truncation, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import jobs
from rollbook.llm.corpus import packed_field_name, pack_rows, store, unpack_rows
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.language import filter_identified_documents, train_language_model
from rollbook.llm.mixing import mix_sources
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.token_store import read_tokens, write_tokens
from rollbook.workspace import new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those it cannot identify.

    Texts that are null or contain no letters are dropped. A null ``lang`` is allowed, but if all
    labels are null there is no training data and the result is empty.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, treating null as a separate source.

    Texts without words are dropped. A document appears once for each time it is sampled, with its
    original id. If only some of its blocks are sampled, its text is reduced to those blocks;
    ``n_chars`` is recomputed.
    """
    mixed_df = mix_sources(docs, jobs.cyclic_weights(docs)).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    n_chars_type = docs.schema[docs.columns.index("n_chars")].dataType
    updated_row = F.col("row").withField(
        packed_field_name(docs, "n_chars"), F.length("text").cast(n_chars_type)
    )
    return unpack_rows(pack_rows(mixed_df).withColumn("row", updated_row), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new ``folder`` and return a summary of each stored document.

    A null or empty text is stored as just the end-of-document token id.
    """
    output_dir = new_scratch_path(spark, "tokens")
    write_tokens(docs, output_dir)
    return jobs.describe_tokens(read_tokens(spark, output_dir)).withColumn(
        "folder", F.lit(output_dir)
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    docs = jobs.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

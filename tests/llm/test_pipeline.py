"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm.token_store import read_tokens
from rollbook.llm.tokenizing import default_tokenizer_path
from rollbook.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text("item", 25)


def write_benchmark(spark, data_dir):
    items = spark.createDataFrame([(0, BENCHMARK_TEXT)], "item_id long, text string")
    items.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    extra_rows = [
        (10, generate_text("copied", 3000), "ka", "web"),
        (11, generate_text("copied", 3000) + " Kalo.", "ka", "books"),
        (12, f"{generate_text('leak', 500)} {BENCHMARK_TEXT}", "ka", "web"),
        (13, generate_text("foreign", 90, "αβ γδ εζ ηθ"), None, "web"),
    ]
    write_benchmark(spark, tmp_path)
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows).withColumn(
        "n_chars", F.length("text")
    )
    results = [materialize(with_conflicting_columns(docs))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))

    id_counts = [Counter(collect_ids(result)) for result in results]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [{3, 4, 5, None, 13}, {1, 11}, {12}]
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert id_counts[4][10] == 3 and id_counts[4] == id_counts[5]

    mixed_rows = results[4].collect()
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    stored_rows = read_tokens(spark, results[5].first().folder).collect()
    decoded = Counter(
        (row.doc_id, tokenizer.decode(row.ids[:-1])) for row in stored_rows
    )
    assert decoded == Counter(row[:2] for row in mixed_rows)


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    write_benchmark(spark, tmp_path)
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

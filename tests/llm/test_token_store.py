"""Tests that stored token IDs match the tokenizer and that PyArrow can read the ORC files."""

import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from rollbook.llm import jobs, tokenizing
from rollbook.llm.token_store import read_tokens, write_tokens
from rollbook.llm.tokenizing import Encoder, default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_ids,
    make_numbered_documents,
    generate_text,
)
from tests.support import get_executed_plan

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0   　",
    "  ",
    "'s",
    "'",
    "a",
    "é",
    "1",
    *".,あ",
]
EDGE_CASE_STRINGS += ["🙂", "<|endoftext|>", "\0"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer_path()).read_text())


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text()))
def test_per_word_encoding_matches_tokenizer(encoder, plain_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_encoding_is_correct_after_cache_eviction(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 4000)
    for text in (generate_text(seed, 100) for seed in range(8)):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name("word_bpe_49k.json").read_text()
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json).encode(pa.array(["Two  Words"])).to_pylist() == [
        expected
    ]


def test_job_summary_matches_tokenizer_output(spark, samples, plain_ids, as_if_large):
    data_dir = str(samples / "sf0.001")
    expected = []
    offset = 0
    for doc in jobs.read(spark, data_dir).orderBy("doc_id").collect():
        token_ids = [*plain_ids(doc.text), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((doc.doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert sorted(jobs.token_files(spark, data_dir).collect()) == expected


def test_stores_all_edge_case_rows_in_order(odd_docs, plain_ids, output, as_if_large):
    write_tokens(odd_docs, output)
    part_files = sorted(Path(output).glob("*.orc"))
    stored_rows = [
        row for part_file in part_files for row in orc.read_table(part_file).to_pylist()
    ]
    assert len(part_files) > 1
    assert [row["doc_id"] for row in stored_rows] == collect_ids(EDGE_CASE_ROWS)
    assert [row["sequence"] for row in stored_rows] == sorted(
        {row["sequence"] for row in stored_rows}
    )
    assert sorted(row["ids"] for row in stored_rows) == sorted(
        [*plain_ids(r[1]), 2] for r in EDGE_CASE_ROWS
    )


def test_orc_file_supports_stripe_splits_and_predicate_pushdown(spark, output):
    docs = make_numbered_documents(
        spark, [generate_text(id, 12) for id in range(6000)]
    ).selectExpr("2 * doc_id AS doc_id", "text")
    write_tokens(docs, output, stripe_bytes=1 << 14, index_stride=1000)
    [part_file] = Path(output).glob("*.orc")
    assert orc.ORCFile(part_file).nstripes > 2

    def count_scanned_rows(doc_ids):
        tokens_df = read_tokens(spark, output, doc_ids)
        assert "PushedFilters: [In(doc_id" in get_executed_plan(tokens_df)
        assert collect_ids(tokens_df.collect()) == [id for id in doc_ids if id % 2 == 0]
        scan = tokens_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows([4200, 4202]) <= 1000
    # Odd IDs fall within a row group's min/max range, so only its Bloom filter can rule them out.
    assert count_scanned_rows([4201, 4203]) == 0

    spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 15)
    try:
        partition_ids = (
            read_tokens(spark, output).selectExpr("spark_partition_id()").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(partition_ids) == 6000 and len(set(partition_ids)) > 2


def test_empty_input_writes_empty_store(spark, no_docs, output):
    write_tokens(no_docs, output)
    assert jobs.describe_tokens(read_tokens(spark, output)).collect() == []

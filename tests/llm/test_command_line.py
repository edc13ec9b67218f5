"""CLI tests, run in-process with the shared test SparkSession."""

from rollbook.llm import jobs
from rollbook.llm.__main__ import main
from rollbook.llm.token_store import read_tokens
from tests.llm.support import collect_ids


def test_commands_write_results_to_output_path(spark, samples, output):
    source = str(samples / "sf0.001")
    for command in ("licenses", "tokens"):
        main([command, "--source", source, "--output", f"{output}/{command}"])
    expected = collect_ids(jobs.read(spark, source))
    assert collect_ids(spark.read.parquet(f"{output}/licenses")) == expected
    assert collect_ids(read_tokens(spark, f"{output}/tokens")) == expected

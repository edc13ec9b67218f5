"""CLI entry point: ``python -m rollbook.llm <command> --source <tables> --output <folder>``."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rollbook.llm import jobs
from rollbook.llm.chat import format_conversations
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.language import identify_languages, train_language_model
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.mixing import mix_sources
from rollbook.llm.passages import remove_shared_passages
from rollbook.llm.quality import evaluate_quality
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.suffix_dedup import remove_duplicate_substrings
from rollbook.llm.token_store import write_tokens
from rollbook.session import session_builder
from rollbook.workspace import scratch_space

TableLoader = Callable[..., DataFrame]

# Each command loads tables by name (``documents`` by default) and returns the DataFrame to write.
COMMANDS: dict[str, Callable[[TableLoader], DataFrame]] = {
    "languages": lambda load: identify_languages(load(), train_language_model(load())),
    "quality": lambda load: evaluate_quality(load()),
    "licenses": lambda load: scan_licenses(load()),
    "near-dedup": lambda load: drop_near_duplicates(load()),
    "exact-repeats": lambda load: remove_duplicate_substrings(load()).drop("kept"),
    "shared-passages": lambda load: remove_shared_passages(load()),
    "decontaminate": lambda load: drop_contaminated(load(), load("benchmark")),
    "mix": lambda load: mix_sources(load(), load("weights")).blocks(),
    "chat": lambda load: format_conversations(load("conversations")),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m rollbook.llm", description="Prepare training text."
    )
    parser.add_argument("command", choices=[*COMMANDS, "tokens"])
    parser.add_argument("--source", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    spark = session_builder().getOrCreate()

    def load_table(name: str = "documents") -> DataFrame:
        return jobs.read(spark, options.source, name)

    with scratch_space(spark):
        if options.command == "tokens":
            write_tokens(load_table(), options.output)
        else:
            COMMANDS[options.command](load_table).write.parquet(options.output)


if __name__ == "__main__":
    main()

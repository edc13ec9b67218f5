"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "c0",
        "fingerprint",
        "component_id",
        "size",
        "start",
        "score",
        "kept",
    ),
    *(
        "lang_pred",
        "content",
        "pieces",
        "digest",
        "section",
        "count",
        "a.b",
        "odd name",
    ),
)

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri vo de ba"
) -> str:
    """Generate deterministic sentences of pseudo-words, eight words per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of ID and text, optionally followed by language and source."""
    records = [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, _DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def make_numbered_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(result: DataFrame, id_column: str = "doc_id") -> dict:
    rows = result.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def collect_ids(result: DataFrame | Sequence[tuple]) -> list[int | None]:
    rows = (
        result.select("doc_id").collect() if isinstance(result, DataFrame) else result
    )
    return sorted((row[0] for row in rows), key=lambda id: (id is None, id))


# Nulls in every column, empty and very long texts, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, generate_text("one", 80), "ka", "web"),
    (1, generate_text("one", 80), "ka", "web"),
    (2, generate_text("two", 70), "ka", "web"),
    (2, generate_text("other two", 70), "ka", "books"),
    (None, generate_text("nameless", 60), "ka", None),
    (3, None, None, "web"),
    (4, "", "ka", None),
    (5, " \t\r\n", None, None),
    (-(2**63), generate_text("long", 150_000), "ka", "books"),
    (2**63 - 1, "Ünïcödé 🙂 \x00 " + generate_text("last", 60), None, "web"),
    (None, None, None, None),
]

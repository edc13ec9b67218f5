"""Decode, validate and route messages from the request queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json_fields import (
    parse_id,
    is_blank_id,
    parse_json_object,
    parse_date_prefix,
)
from rollbook.operators.filters import (
    DATE_FIELDS,
    FILTER_FIELDS,
    ID_FIELDS,
    SCOPE_FIELDS,
)
from rollbook.operators.joins import join_groups
from rollbook.plans.catalogue import REPORTS, STUDENT, TUTOR
from rollbook.sources.tables import Source, open_tables
from rollbook.workspace import new_scratch_path

# Sentinel values that producers send for unset filters.
UNSET_DATE = "0001-01-01T00:00:00Z"
ANY_SUBJECT = "all"

# Matches output keys with an empty, "." or ".." segment, which could escape the reports directory.
UNSAFE_KEY_PATTERN = r"(\A|/)\.?\.?(/|\z)"

ROUTING_FIELDS = ("entity", "data_type", "sort_key")
REQUEST_COLUMNS = (
    "message_id",
    *ROUTING_FIELDS,
    *FILTER_FIELDS,
    "s3_output_key",
    "problem",
)

# Valid requests that match on these columns produce the same report content.
CONTENT_KEYS = ("entity", "report", *FILTER_FIELDS)

_TEXT_FIELDS = (*ROUTING_FIELDS, "s3_output_key")

# IDs are parsed as variants because the number 0 means unset while the string "0" is a valid ID.
_BODY_SCHEMA = ", ".join(
    [f"{name} string" for name in (*_TEXT_FIELDS, "date", "date_end")]
    + [f"{name} variant" for name in ID_FIELDS]
)

_INVALID_ID_SQL = " OR ".join(
    f"(NOT unset.{name} AND {name} IS NULL)" for name in ID_FIELDS
)
_INVALID_DATE_SQL = " OR ".join(
    f"(NOT unset.{name} AND {name} IS NULL)" for name in DATE_FIELDS
)
_VALIDATION_ERROR_SQL = f"""
CASE WHEN fields IS NULL THEN 'malformed'
     WHEN entity IS NULL OR entity NOT IN ('{TUTOR}', '{STUDENT}') THEN 'bad_entity'
     WHEN {_INVALID_ID_SQL} THEN 'bad_id'
     WHEN {_INVALID_DATE_SQL} THEN 'bad_date'
     WHEN s3_output_key IS NULL OR s3_output_key RLIKE r'{UNSAFE_KEY_PATTERN}' THEN 'bad_key'
END
"""


def parse_message_body(messages_df: DataFrame) -> DataFrame:
    """Parse the body's known fields into a ``fields`` struct, or null if it is not a JSON object."""
    return messages_df.withColumn("fields", parse_json_object("body", _BODY_SCHEMA))


def decode_requests(messages_df: DataFrame) -> DataFrame:
    """Decode messages into typed requests, deduplicating redeliveries by ``message_id``.

    Keeps the message columns and adds the routing fields, filters, output key, requested ``report``
    (if any) and ``problem``, the first validation error (null if valid). A filter is invalid if it
    is set but cannot be parsed; a key is invalid if it is missing or could allow path traversal.
    """
    is_start_unset = F.col("fields.date").eqNullSafe(UNSET_DATE)
    unset_flags = F.struct(
        *(is_blank_id(f"fields.{name}").alias(name) for name in SCOPE_FIELDS),
        is_blank_id("fields.subject_id", ANY_SUBJECT).alias("subject_id"),
        is_start_unset.alias("date_from"),
        (is_start_unset | F.col("fields.date_end").eqNullSafe(UNSET_DATE)).alias(
            "date_to"
        ),
    )
    parsed_filters = {name: parse_id(f"fields.{name}") for name in ID_FIELDS}
    parsed_filters |= {
        "date_from": parse_date_prefix("fields.date"),
        "date_to": parse_date_prefix("fields.date_end"),
    }
    return (
        parse_message_body(messages_df)
        .select(
            "*",
            *(f"fields.{name}" for name in _TEXT_FIELDS),
            unset_flags.alias("unset"),
        )
        .withColumns(
            {
                name: F.when(F.expr(f"NOT unset.{name}"), parsed_filters[name])
                for name in parsed_filters
            }
        )
        .withColumns(
            {"report": _resolve_report_name(), "problem": F.expr(_VALIDATION_ERROR_SQL)}
        )
        .drop("fields", "unset")
        .dropDuplicates(["message_id"])
    )


def is_valid() -> Column:
    return F.col("problem").isNull()


def get_valid_requests(messages_df: DataFrame) -> DataFrame:
    return decode_requests(messages_df).filter(is_valid())


def get_routed_requests(messages_df: DataFrame) -> DataFrame:
    """Return the valid requests that route to a known report."""
    return get_valid_requests(messages_df).filter(F.col("report").isNotNull())


def deduplicate_by_content(requests_df: DataFrame) -> DataFrame:
    """Deduplicate valid requests by content, adding ``first_message_id`` and a ``copies`` count."""
    return requests_df.groupBy(*CONTENT_KEYS).agg(
        F.min("message_id").alias("first_message_id"), F.count("*").alias("copies")
    )


def requests_decode(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Decode the queue and write invalid messages to ``<output>/quarantine`` for repair."""
    requests_df = decode_requests(open_tables(spark, source)["report_requests"])
    invalid_df = requests_df.filter(~is_valid()).select(
        "message_id", "sent_at", "body", "problem"
    )
    invalid_df.write.parquet(
        f"{output or new_scratch_path(spark, 'requests')}/quarantine", mode="overwrite"
    )
    return requests_df.select(*REQUEST_COLUMNS)


def requests_route(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report each message routes to, if any, even if the message is otherwise invalid."""
    messages_df = open_tables(spark, source)["report_requests"]
    return decode_requests(messages_df).select("message_id", "report")


def equivalent_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Find requests for the same report with the same filters, which can share one build."""
    requests_df = get_routed_requests(open_tables(spark, source)["report_requests"])
    return join_groups(
        requests_df, deduplicate_by_content(requests_df), CONTENT_KEYS
    ).select("message_id", "report", "first_message_id", "copies")


def _resolve_report_name() -> Column:
    """Build an expression that maps a request's routing fields to a report name."""
    cases = []
    for report in REPORTS.values():
        routing_values = {name: getattr(report, name) for name in ROUTING_FIELDS}
        conditions = [
            f"{name} = '{value}'"
            for name, value in routing_values.items()
            if value is not None
        ]
        cases.append(f"WHEN {' AND '.join(conditions)} THEN '{report.name}'")
    return F.expr(f"CASE {' '.join(cases)} END")

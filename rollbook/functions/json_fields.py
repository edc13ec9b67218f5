"""Strict parsing of fields in JSON request bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_json_object(json_col: str, fields: str) -> Column:
    """Parse the given top-level fields into a struct; null unless the input is one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array with a sentinel holding its hash, and is accepted only if the sentinel is parsed as
    the second element.
    """
    sentinel = f"xxhash64({json_col})"
    wrapped_json = f"""'[' || {json_col} || ',{{"_seal":' || {sentinel} || '}}]'"""
    items = f"from_json({wrapped_json}, 'array<struct<{fields}, _seal string>>', {_STRICT_JSON})"
    sentinel_matches = f"get(items, 1)._seal = string({sentinel})"
    return F.expr(
        f"get(get(filter(array({items}), items -> {sentinel_matches}), 0), 0)"
    )


def is_blank_id(variant: str, *wildcards: str) -> Column:
    """Check whether a variant is missing, null, numeric zero, an empty string or a wildcard."""
    blank_values = [
        "null",
        "0",
        "0.0",
        "-0.0",
        *(f'"{text}"' for text in ("", *wildcards)),
    ]
    return F.expr(f"coalesce(to_json({variant}), 'null') IN {tuple(blank_values)}")


def parse_id(variant: str) -> Column:
    """Parse an integer or digit-string variant as a bigint; return null for anything else."""
    return F.expr(rf"""CASE WHEN schema_of_variant({variant}) = 'BIGINT'
                    OR to_json({variant}) RLIKE r'\A"[0-9]+"\z'
                  THEN try_cast(try_cast({variant} AS string) AS bigint) END""")


def parse_date_prefix(text: str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date; return null if it is missing or invalid.

    The time and UTC offset are ignored, because time zone conversion could shift the date.
    """
    date_pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return F.expr(f"try_cast(regexp_extract({text}, r'{date_pattern}', 0) AS date)")

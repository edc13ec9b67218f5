"""License detection by hashing canonicalized text, using only DataFrame operations.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, comment
markers, list markers and copyright lines are ignored, and equivalent spellings are normalized. The
digests of each document and of its paragraphs and lines are joined to those of the known licenses.
Only exact matches count, so prose that merely mentions a license does not match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import pack_rows_with_key, pack_rows, store_with_count
from rollbook.llm.license_texts import (
    LICENSE_METADATA,
    RIGHTS_RESERVED,
    iter_license_texts,
)

# Broadcast catalogs of up to this many digests (about 20 MB). Larger ones use a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants to their canonical form, after whitespace and punctuation are removed.
CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "programme": "program",
    "version": "",
    "whilst": "while",
}

_CANONICAL_RIGHTS_RESERVED = "".join(filter(str.isalpha, RIGHTS_RESERVED.lower()))
_LINE_START = r"\n[^\p{L}\p{N}\n]{0,20}"
_NOTICE = r"(?:copyright\h*(?:\(c\)|©|\d{4}|[\[<{])|\(c\)\h*(?:\d{4}|copyright)|©)"
_COPYRIGHT_LINE = rf"{_NOTICE}[^\n]{{0,200}}?(?=all rights reserved|\n|\z)"
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)](?=\h)"
_VERSION_MARK = r"v\.?\s{0,9}(?=\d)|\.0(?!\d)"
_PUNCTUATION = r"[^\p{L}\p{N}\n]+"


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return a catalog (``license``, ``category``, ``text``) of common licenses and notices."""
    columns = [pa.array(column) for column in zip(*iter_license_texts())]
    return spark.createDataFrame(pa.table(columns, ["license", "category", "text"]))


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from files named after their licenses, such as the SPDX list's ``MIT.txt``."""
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    categories = F.map_from_arrays(
        F.lit(list(LICENSE_METADATA)),
        F.lit([category for category, *_ in LICENSE_METADATA.values()]),
    )
    return spark.read.text(path, wholetext=True).select(
        name.alias("license"),
        categories[name].alias("category"),
        F.col("value").alias("text"),
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect the licenses in each document.

    Returns ``doc_id``, ``licenses``, ``categories``, ``is_license`` and ``digest``. The two sorted
    arrays list the matches for the whole document or any of its paragraphs or lines.
    ``is_license`` is true if the whole document matched, and ``digest`` is the SHA-256 of its
    canonical form, useful for grouping unknown texts for review. "All rights reserved" is reported
    only if no other license matches, since it is customary in license copyright notices.

    Texts that are null or have no letters or digits match nothing; long texts are not truncated.
    A text listed under two licenses in the catalog matches both. Every row is scanned, regardless
    of its id. Empty input returns no rows, and other columns are ignored.
    """
    catalog = built_in_licenses(docs.sparkSession) if catalog is None else catalog
    license_digests, digest_count = store_with_count(
        pack_rows(catalog, "license", "category")
        .select(
            "license", "category", _digest(_canonicalize_lines("text")).alias("digest")
        )
        .filter(F.col("digest") != _digest(F.lit("")))
        .distinct()
    )
    segments = F.array_union(F.split("lines", r"\n{2,}"), F.split("lines", r"\n"))
    is_full_doc = F.col("place") == 0

    def collect_matches(column: str) -> Column:
        granted = F.when(
            F.col("digest") != _digest(F.lit(_CANONICAL_RIGHTS_RESERVED)), F.col(column)
        )
        matches = F.when(F.count(granted) > 0, F.collect_set(granted))
        return F.sort_array(matches.otherwise(F.collect_set(column)))

    return (
        pack_rows_with_key(docs)
        .select("key", "doc_id", _canonicalize_lines("text").alias("lines"))
        .select(
            "key", "doc_id", F.posexplode(F.array_union(F.array("lines"), segments))
        )
        .select(
            "key",
            "doc_id",
            F.col("pos").alias("place"),
            _digest(F.col("col")).alias("digest"),
        )
        .join(
            (
                F.broadcast(license_digests)
                if digest_count <= MAX_BROADCAST_DIGESTS
                else license_digests
            ),
            "digest",
            "left",
        )
        .filter(is_full_doc | F.isnotnull("license"))
        .groupBy("key", "doc_id")
        .agg(
            collect_matches("license").alias("licenses"),
            collect_matches("category").alias("categories"),
            F.bool_or(is_full_doc & F.isnotnull("license")).alias("is_license"),
            F.max(F.when(is_full_doc, F.col("digest"))).alias("digest"),
        )
        .drop("key")
    )


def _canonicalize_lines(column: str) -> Column:
    """Reduce each line to lowercase alphanumerics, removing copyright notices and list markers."""
    text = F.replace(F.concat(F.lit("\n"), F.lower(column)), F.lit("&"), F.lit("and"))
    text = F.regexp_replace(
        text, f"{_LINE_START}?(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", "\n"
    )
    return F.regexp_replace(F.regexp_replace(text, _VERSION_MARK, ""), _PUNCTUATION, "")


def _digest(lines: Column) -> Column:
    """Return the SHA-256 of the concatenated lines after normalizing spellings.

    "All rights reserved" is part of the copyright line, so it is removed unless it stands alone.
    """
    joined = F.replace(lines, F.lit("\n"))
    text = F.when(joined == _CANONICAL_RIGHTS_RESERVED, joined).otherwise(
        F.replace(joined, F.lit(_CANONICAL_RIGHTS_RESERVED))
    )
    for variant, canonical in CANONICAL_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.sha2(text, 256)

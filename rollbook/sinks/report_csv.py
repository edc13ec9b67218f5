"""The CSV format of reports.

A report is a folder of UTF-8 part files, each with a header line. Fields containing a comma, quote
or line break are quoted, with quotes doubled. Backslashes are literal and whitespace is preserved.
Nulls and empty strings are both written as empty fields. Booleans are written as ``True`` and
``False``, and timestamps keep their fractional seconds.
"""

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from io import StringIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from rollbook.operators.calendars import DayRange, days_in

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Formats calendar cells as CSV fields. Only cells with multiple marks have a comma and need quotes.
_DAY_FIELDS = r"""replace(
    if(contains(day_cells, ','), regexp_replace(day_cells, r'\w ,[^|]*+', '"$0"'), day_cells),
    '|', ',')"""


@dataclass(frozen=True)
class CsvLayout:
    """The columns and sort order of a CSV report.

    ``headers`` maps the output columns, in order, to their header names. ``order`` lists the sort
    columns. Calendar reports end with one additional column per day.
    """

    headers: Mapping[str, str]
    order: Sequence[str] = ()
    is_calendar: bool = False

    def header(self, day_range: DayRange) -> str:
        """Return the header line for each part file, including any calendar day columns."""
        buffer = StringIO()
        csv.writer(buffer).writerow([*self.headers.values(), *days_in(day_range)])
        return buffer.getvalue().removesuffix("\r\n") + "\n"

    def line(self, schema: StructType) -> Column:
        """Format a row as a CSV line. Avoids a Spark column per day, so it scales to any width."""
        fields = [
            f"coalesce({_format_field_sql(name, schema[name].dataType)}, '')"
            for name in self.headers
        ]
        if self.is_calendar:
            fields.append(_DAY_FIELDS)
        return F.expr(" || ',' || ".join(fields) + r" || '\n'")


def report_path(output: str, key: str) -> str:
    return f"{output}/reports/{key}"


def read_report(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a report with the given schema, or as string columns named by its header."""
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )
    return reader.csv(escaped_path, schema=schema)


def _format_field_sql(name: str, data_type: DataType) -> str:
    column = f"`{name}`"
    if isinstance(data_type, BooleanType):
        return f"CASE WHEN {column} THEN 'True' WHEN NOT {column} THEN 'False' END"
    if isinstance(data_type, StringType):
        needs_quotes = " OR ".join(f"contains({column}, {char!r})" for char in ',"\r\n')
        return f"""if({needs_quotes}, '"' || replace({column}, '"', '""') || '"', {column})"""
    return f"CAST({column} AS STRING)"

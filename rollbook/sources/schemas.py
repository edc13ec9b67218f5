"""Declared schemas for the tutoring database and its request queue."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "sessions": build_schema(
        id=BIGINT,
        tutor_id=BIGINT,
        location_id=BIGINT,
        program_id=BIGINT,
        semester_id=BIGINT,
        subject_id=BIGINT,
        session_date=TIMESTAMP,
        start_time=STRING,
        duration=BIGINT,
        student_count=BIGINT,
        substitute=BOOLEAN,
        notes=STRING,
    ),
    "session_students": build_schema(
        id=BIGINT,
        session_id=BIGINT,
        student_id=BIGINT,
        subject_id=BIGINT,
        absent=BOOLEAN,
        duration=BIGINT,
    ),
    "assessments_students": build_schema(
        student_id=BIGINT,
        assessment_id=BIGINT,
        session_id=BIGINT,
        subject_id=BIGINT,
        score=DOUBLE,
    ),
    "students": build_schema(
        id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        grade_level=BIGINT,
        timeframe=BOOLEAN,
        timeframe_start=STRING,
        timeframe_end=STRING,
    ),
    "tutors": build_schema(id=BIGINT, first_name=STRING, last_name=STRING),
    "programs": build_schema(id=BIGINT, program_name=STRING),
    "subjects": build_schema(id=BIGINT, title=STRING),
    "assessments": build_schema(
        id=BIGINT,
        title=STRING,
        max_score=DOUBLE,
        letter=STRING,
        cycle=BIGINT,
        pre=BOOLEAN,
        mid=BOOLEAN,
        post=BOOLEAN,
        version=STRING,
    ),
    "organization_report": build_schema(
        s3_output_key=STRING, status=STRING, retry_count=BIGINT
    ),
    "report_requests": build_schema(message_id=BIGINT, sent_at=TIMESTAMP, body=STRING),
}

DATABASE_TABLES = tuple(name for name in SCHEMAS if name != "report_requests")


def check_schema(table: str, actual_schema: StructType) -> None:
    """Validate a schema against the declared columns and types of ``table``, allowing extras."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"Table {table}: {'; '.join(errors)}")

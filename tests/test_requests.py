"""Tests for decoding queue messages. The malformed bodies are synthetic."""

from datetime import date

import pytest

from rollbook.operators.layout import create_literal_df
from rollbook.service.requests import UNSET_DATE, decode_requests, requests_decode
from rollbook.sources.broker import decode_kafka_records
from tests.support import make_message, make_request_body, collect_sorted_tuples

FEBRUARY = "2025-02-03T23:30:00-08:00"
VALID = {"problem": None}
MALFORMED = {
    "problem": "malformed",
    "entity": None,
    "s3_output_key": None,
    "report": None,
}

CASES = [
    *((body, MALFORMED) for body in ("", "ping", "null", "7", '"text"', "[]")),
    ("{'entity': 'tutor'}", MALFORMED),
    (f"[{make_request_body()}]", MALFORMED),
    (make_request_body()[:-1], MALFORMED),
    (make_request_body()[:20], MALFORMED),
    (make_request_body() + " trailing", MALFORMED),
    (make_request_body() + "]", MALFORMED),
    (f"{make_request_body()},{make_request_body()}", MALFORMED),
    (f"{make_request_body()},null],[{make_request_body()}", MALFORMED),
    (f" \n{make_request_body()}\n", VALID),
    ("{}", {"problem": "bad_entity"}),
    (make_request_body(entity="Student"), {"problem": "bad_entity", "report": None}),
    (make_request_body(entity=5, sort_key=True), {"entity": "5", "sort_key": "true"}),
    (
        make_request_body(sender={"entity": "tutor"}, Entity="tutor"),
        {"entity": "student"} | VALID,
    ),
    (
        make_request_body(location_id=4)[:-1] + ', "location_id": "9"}',
        {"location_id": 9},
    ),
    *(
        (make_request_body(program_id=id), {"program_id": None} | VALID)
        for id in (None, "", 0, 0.0)
    ),
    (make_request_body(program_id="0"), {"program_id": 0} | VALID),
    (make_request_body(program_id="007"), {"program_id": 7} | VALID),
    (make_request_body(program_id=-(2**63)), {"program_id": -(2**63)} | VALID),
    (make_request_body(program_id=str(2**63 - 1)), {"program_id": 2**63 - 1} | VALID),
    (make_request_body(subject_id="all"), {"subject_id": None} | VALID),
    *(
        (make_request_body(program_id=id), {"program_id": None, "problem": "bad_id"})
        for id in (
            "all",
            " 3",
            "3\n",
            "-3",
            "٣",
            3.5,
            3.0,
            True,
            False,
            [3],
            {},
            2**63,
            str(2**63),
        )
    ),
    (
        make_request_body(date=FEBRUARY),
        {"date_from": date(2025, 2, 3), "date_to": None} | VALID,
    ),
    (
        make_request_body(date=FEBRUARY, date_end="2024-02-29"),
        {"date_to": date(2024, 2, 29)} | VALID,
    ),
    (make_request_body(date=UNSET_DATE, date_end=FEBRUARY), {"date_to": None} | VALID),
    (make_request_body(date=UNSET_DATE, date_end="next week"), VALID),
    (make_request_body(date="0001-01-01"), {"date_from": date(1, 1, 1)} | VALID),
    (make_request_body(date=FEBRUARY, date_end=None), {"problem": "bad_date"}),
    *(
        (make_request_body(date=day), {"date_from": None, "problem": "bad_date"})
        for day in (
            None,
            "",
            "2025-02-30",
            "2025-2-3",
            "0000-01-01",
            " 2025-02-03",
            20250203,
        )
    ),
    *(
        (
            make_request_body(s3_output_key=key),
            {"s3_output_key": key, "problem": "bad_key"},
        )
        for key in (None, "", "/a", "a/", "a//b", "../a", "a/./b", "..")
    ),
    *(
        (make_request_body(s3_output_key=key), VALID)
        for key in ("a b/c", "...", "a..b", " ", "a/\n")
    ),
    (
        make_request_body(location_id="x", date="x", s3_output_key=""),
        {"problem": "bad_id"},
    ),
    (make_request_body(date=None), {"report": "student_detail"}),
    (make_request_body(sort_key="group_students"), {"report": "student_calendar"}),
    (make_request_body(sort_key="group_tutors"), {"report": None} | VALID),
    (make_request_body(data_type="Assessments"), {"report": "assessment_detail"}),
    (make_request_body(entity="tutor", data_type=None), {"report": "tutor_detail"}),
    (make_request_body(entity="tutor", sort_key="all "), {"report": None}),
]


@pytest.fixture(scope="module")
def decoded(spark):
    messages = [(message_id, body) for message_id, (body, _) in enumerate(CASES)]
    requests_df = decode_requests(
        create_literal_df(spark, messages * 2, "message_id bigint, body string")
    )
    return sorted(requests_df.collect())


def test_deduplicates_redelivered_messages(decoded):
    assert [request.message_id for request in decoded] == list(range(len(CASES)))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_decodes_expected_fields(decoded, number):
    body, expected = CASES[number]
    assert {name: decoded[number][name] for name in expected} == expected, body


def test_decodes_kafka_records_in_offset_order(spark):
    records = [(7, 0, make_request_body().encode()), (0, 1, b"\xff\xfe"), (7, 1, None)]
    kafka_df = create_literal_df(
        spark, records, "partition int, offset bigint, value binary"
    )
    requests_df = decode_requests(
        decode_kafka_records(kafka_df.selectExpr("*", "now() AS timestamp"))
    )
    problems = [
        problem
        for _, problem in collect_sorted_tuples(requests_df, "message_id", "problem")
    ]
    assert problems == [None, "malformed", "malformed"]


def test_invalid_messages_are_quarantined_with_their_body(spark, make_source, output):
    source = make_source(
        report_requests=[make_message(1), *[{"message_id": 2, "body": "ping"}] * 2]
    )
    requests_decode(spark, source, output)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert collect_sorted_tuples(quarantine_df, "message_id", "body", "problem") == [
        (2, "ping", "malformed")
    ]

"""Small synthetic tables covering the edge cases that production data may contain.

Keys are skewed: about a third of the rows share one student, session, tutor or location. The data
includes nulls in every nullable column, orphaned foreign keys, duplicates, boundary IDs, non-finite
scores, timestamps in a daylight saving gap, and text that needs CSV escaping.
"""

import random
from datetime import datetime, timedelta

from rollbook.service.requests import UNSET_DATE
from tests.support import make_request_body

LARGEST_ID = 2**63 - 1
TEXTS = [
    "",
    " ",
    "NULL",
    'say "hi", twice',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    "#\t",
    "🙂",
    "～",
]
FIRST_NAMES = ["Zoé", "Zoe\N{COMBINING ACUTE ACCENT}", " zoé ", "Ali", "ALI", "Bo", ""]
LAST_NAMES = [
    "Marsh",
    "Marsch",
    "March",
    "marsh ",
    "Mrash",
    "Mar🙂h",
    "Okoro",
    'O"Neil,\nJr',
    "",
]
MAXIMA = [40, 32, 10, 25, 40, 7.5, 32, 50, 100, 0, None, -5, float("inf"), float("nan")]
DAYS = [
    datetime(2024, 12, 20) + timedelta(offset)
    for offset in (*range(0, 24, 2), 39, 40, 41, 69, 70, 71, 72, 79, 80, 101, 102, 118)
]
TIMES = [timedelta(minutes=minute) for minute in (0, 150, 540, 570, 600, 601, 1410)]
TIMES.append(timedelta(days=1, microseconds=-1))
SELECTORS = [
    ("tutor", None, "all"),
    ("tutor", "Sessions", "group_tutors"),
    ("tutor", "Sessions", "ALL"),
    ("student", "Sessions", "all"),
    ("student", "Sessions", "group_students"),
    ("student", "Assessments", "all"),
    ("student", "Assessments", "group_students"),
    ("student", "sessions", "all"),
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def choice_or_null(values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def sample_skewed_key(ids):
        return ids[0] if rng.random() < 0.33 else choice_or_null([*ids, 999_999], 0.04)

    def make_ids(count):
        return [*range(1, count - 2), 0, -1, LARGEST_ID]

    student_ids = make_ids(40)
    tutor_ids = make_ids(9)
    session_ids = make_ids(400)
    location_ids = make_ids(5)
    program_ids = make_ids(6)
    subject_ids = make_ids(5)
    assessment_ids = make_ids(14)
    flags = [False, False, True]
    tables = {
        "students": [
            {
                "id": id,
                "first_name": "Walk-in" if id == 1 else choice_or_null(FIRST_NAMES),
                "last_name": "Guest" if id == 1 else choice_or_null(LAST_NAMES),
                "grade_level": choice_or_null([3, 4]),
                "timeframe": choice_or_null(flags),
                "timeframe_start": choice_or_null(["09:00", ""]),
                "timeframe_end": choice_or_null(["15:30"]),
            }
            for id in student_ids
        ],
        "tutors": [
            {
                "id": id,
                "first_name": choice_or_null(TEXTS),
                "last_name": choice_or_null(LAST_NAMES),
            }
            for id in tutor_ids
        ],
        "programs": [
            {"id": id, "program_name": name}
            for id, name in zip(
                program_ids, ["Oak", "Oak", "oak ", None, 'Elm, "Plus"', ""]
            )
        ],
        "subjects": [
            {"id": id, "title": title}
            for id, title in zip(
                subject_ids, ["Reading", "Reading", "NA", None, "Art|Music"]
            )
        ],
        "assessments": [
            {
                "id": id,
                "title": choice_or_null(TEXTS),
                "max_score": max_score,
                "letter": choice_or_null("ABC"),
                "cycle": choice_or_null([1, 2]),
                "pre": choice_or_null([True, False]),
                "mid": choice_or_null(flags),
                "post": choice_or_null([True, False]),
                "version": choice_or_null(["1.10", "03", ""]),
            }
            for id, max_score in zip(assessment_ids, MAXIMA)
        ],
        "sessions": [
            {
                "id": id,
                "tutor_id": sample_skewed_key(tutor_ids),
                "location_id": sample_skewed_key(location_ids),
                "program_id": sample_skewed_key(program_ids),
                "semester_id": choice_or_null([1, 2]),
                "subject_id": sample_skewed_key(subject_ids),
                "session_date": choice_or_null([rng.choice(DAYS) + rng.choice(TIMES)]),
                "start_time": choice_or_null(["16:30", "4:30 PM", ""]),
                "duration": choice_or_null([30, 30, 60, 90, 600, 3000, 0, -30]),
                "student_count": choice_or_null(range(6)),
                "substitute": choice_or_null(flags),
                "notes": choice_or_null(TEXTS, 0.3),
            }
            for id in session_ids
        ],
        "session_students": [
            {
                "id": id,
                "session_id": sample_skewed_key(session_ids),
                "student_id": sample_skewed_key(student_ids),
                "subject_id": sample_skewed_key(subject_ids),
                "absent": choice_or_null([True, False]),
                "duration": choice_or_null([0, 45, 60, 400, -10]),
            }
            for id in make_ids(2000)
        ],
        "assessments_students": [
            {
                "student_id": sample_skewed_key(student_ids),
                "assessment_id": sample_skewed_key(assessment_ids),
                "session_id": sample_skewed_key(session_ids),
                "subject_id": sample_skewed_key(subject_ids),
                "score": choice_or_null(
                    [*range(-1, 45, 3), 0.23, 1, 0, float("nan"), float("-inf")]
                ),
            }
            for _ in range(1200)
        ],
    }
    tables["sessions"] += [
        tables["sessions"][id % 3] | {"id": id} for id in range(500, 530)
    ]
    tables["sessions"].append(
        {"id": 530, "semester_id": 1, "session_date": datetime(2024, 2, 29)}
    )
    tables["assessments_students"] += tables["assessments_students"][:40]

    output_keys = [f"site {i % 4}/r{i} (copy).csv" for i in range(70)]
    output_keys += ["site 0", "odd/[a]*{b}%20#?.csv", "odd/_é.csv.gz"]

    def sample_id_filter(ids, unset_rate):
        if rng.random() < unset_rate:
            return rng.choice([None, 0, ""])
        return rng.choice([int, int, str])(rng.choice(ids))

    def sample_date_filter():
        return rng.choice([UNSET_DATE, f"{rng.choice(DAYS):%Y-%m-%d}T23:30:00-08:00"])

    bodies = [
        "",
        "ping",
        "null",
        "[{}]",
        "{}",
        make_request_body()[:-9],
        make_request_body() + " and more",
    ]
    bodies += [
        make_request_body(s3_output_key=key) for key in (None, "", "../up.csv", "a//b")
    ]
    bodies += [
        make_request_body(date="2025-02-30"),
        make_request_body(location_id=2**63),
    ]
    for _ in range(130):
        entity, data_type, sort_key = rng.choice(SELECTORS)
        bodies.append(
            make_request_body(
                entity=entity,
                data_type=data_type,
                sort_key=sort_key,
                location_id=sample_id_filter(location_ids, 0.3),
                program_id=sample_id_filter(program_ids, 0.7),
                semester_id=sample_id_filter([1, 2], 0.7),
                subject_id=rng.choice(["all", sample_id_filter(subject_ids, 0.3)]),
                date=sample_date_filter(),
                date_end=sample_date_filter(),
                s3_output_key=rng.choice(output_keys),
            )
        )
    bodies += [
        make_request_body(s3_output_key=key, location_id=2) for key in output_keys[-3:]
    ]
    messages = [
        {
            "message_id": id,
            "sent_at": choice_or_null([rng.choice(DAYS) + TIMES[3]]),
            "body": body,
        }
        for id, body in enumerate(bodies)
    ]
    tables["report_requests"] = rng.sample(messages, len(messages)) + rng.sample(
        messages, 25
    )
    tables["organization_report"] = [
        {
            "s3_output_key": choice_or_null(
                [*output_keys, "", "never asked.csv", output_keys[0].upper()]
            ),
            "status": choice_or_null(["PENDING", "PENDING", "DONE", "done", "FAILED"]),
            "retry_count": choice_or_null(range(4)),
        }
        for _ in range(110)
    ]
    return tables

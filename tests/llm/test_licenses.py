"""Tests for license detection on text variants and near misses. Copyright holders are fictional."""

import textwrap

from rollbook.llm import jobs
from rollbook.llm.license_texts import LICENSE_TEXTS, iter_license_texts
from rollbook.llm.licenses import read_licenses, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    collect_ids,
    make_numbered_documents,
    generate_text,
)

MIT, BSD = ("\n\n".join(LICENSE_TEXTS[name]) for name in ("MIT", "BSD-3-Clause"))
RESERVED = "LicenseRef-All-Rights-Reserved"


def test_matches_license_variants_and_rejects_near_misses(spark):
    comment = textwrap.indent(textwrap.fill(MIT, 37).upper(), " * ").replace(
        "\n", "\r\n"
    )
    mit_variant = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bsd_variant = (
        BSD.replace("1. ", "a) ")
        .replace("2. ", "* ")
        .replace("holder nor", "owner nor")
    )
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2031 Ada Example\n\n{MIT}",
            ["MIT"],
            True,
        ),
        (f"/* © 2031 Example Ltd\n{comment}\n */", ["MIT"], True),
        (f"(C) 2031 Example\n{mit_variant}", ["MIT"], True),
        (
            f"Copyright 2031 Example.\nAll rights reserved.\n\n{bsd_variant}",
            ["BSD-3-Clause"],
            True,
        ),
        ("released under the GNU GPL v3.0", ["GPL-3.0"], True),
        (
            f"{generate_text(1, 30)}\n\n{LICENSE_TEXTS['ISC'][0]}\n \n{generate_text(2, 30)}",
            ["ISC"],
            False,
        ),
        (
            "# SPDX-License-Identifier: MPL-2.0\nx = 1\nLicence: CC0",
            ["CC0-1.0", "MPL-2.0"],
            False,
        ),
        (
            f"{generate_text(4, 30)}\nCopyright © 2031 Example. All Rights Reserved",
            [RESERVED],
            False,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        ("This is not released under the MIT License.", [], False),
        ("Licensed under the Apache License, Version 1.1.", [], False),
        ("Copyright 2031 Example", [], False),
    ]
    result = collect_by_id(
        scan_licenses(make_numbered_documents(spark, [text for text, *_ in cases]))
    )
    assert [
        (result[id].licenses, result[id].is_license) for id in range(len(cases))
    ] == [case[1:] for case in cases]


def test_each_builtin_text_matches_only_its_own_license(spark):
    builtin_licenses = list(iter_license_texts())
    result = collect_by_id(
        scan_licenses(
            make_numbered_documents(spark, [text for *_, text in builtin_licenses])
        )
    )
    for id, (name, category, _) in enumerate(builtin_licenses):
        assert result[id][1:4] == ([name], [category], True)


def test_reads_license_catalog_from_files(spark, tmp_path):
    (tmp_path / "Example-1.0.txt").write_text("Do what you like,\nbut be kind.")
    (tmp_path / "MIT.txt").write_text(MIT)
    docs = make_numbered_documents(spark, ["do what you like - but be KIND", MIT, BSD])
    result = collect_by_id(scan_licenses(docs, read_licenses(spark, str(tmp_path))))
    assert [result[id][1:3] for id in range(3)] == [
        (["Example-1.0"], []),
        (["MIT"], ["permissive"]),
        ([], []),
    ]


def test_job_matches_substring_search(spark, school_year):
    license_by_keyword = {
        "MIT L": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "CC BY": "CC-BY-NC-4.0",
    }
    license_by_keyword["rights res"] = RESERVED
    result = collect_by_id(jobs.license_scan(spark, school_year))
    for doc in jobs.read(spark, school_year).collect():
        expected = sorted(
            name for keyword, name in license_by_keyword.items() if keyword in doc.text
        )
        assert result[doc.doc_id].licenses == expected


def test_edge_case_rows_match_no_licenses(odd_docs, no_docs):
    result = scan_licenses(odd_docs).collect()
    assert collect_ids(result) == collect_ids(EDGE_CASE_ROWS)
    assert all(row[1:4] == ([], [], False) and len(row.digest) == 64 for row in result)
    assert scan_licenses(no_docs).collect() == []

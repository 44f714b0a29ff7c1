"""Tests for license detection. All copyright lines and the "Pond" license are fictional."""

from __future__ import annotations

import hashlib
import textwrap

from spokework.llm import queries
from spokework.llm.license_texts import TEXTS, load_long_texts
from spokework.llm.licenses import load_builtin_catalogue, read_catalogue, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
)

MIT = TEXTS["MIT"]


def classify_licenses(spark, texts):
    results = collect_by_id(
        scan_licenses(documents(spark, texts), load_builtin_catalogue(spark))
    )
    return [(results[n].license_id, results[n].scope) for n in range(len(texts))]


def test_matching_ignores_case_punctuation_layout_and_spelling_variants(spark):
    bsd = (
        TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "")
    )
    texts = [
        f"MIT License\n\nCopyright (c) 2019 Ada Example\n\n{MIT.upper()}",
        "© Example Org\r\n"
        + MIT.replace("sublicense", "sub-licence").replace("\n", "\r\n"),
        MIT.replace('"', "”").replace("notice and this", "notice & this"),
        *(
            textwrap.indent(textwrap.fill(MIT, width), " * ")
            for width in range(20, 90, 3)
        ),
    ]
    assert set(classify_licenses(spark, texts)) == {("MIT", "text")}
    owner_variant = bsd.replace("copyright\nholder", "copyright\nowner").replace(
        "t holder", "t owner"
    )
    header = "Copyright 2001-2004, Example Inc. All rights reserved."
    assert classify_licenses(spark, [f"{header}\n{owner_variant}"]) == [
        ("BSD-3-Clause", "text")
    ]


def test_only_entire_texts_paragraphs_and_lines_match(spark):
    texts = [
        f"{make_random_text(1, 200_000)}\n\n{textwrap.indent(TEXTS['MPL-2.0'], '# ')}\n#\nimport os",
        f"{make_random_text(2, 30)}\nTHIS WORK IS LICENCED UNDER THE GNU GPL V3!",
        MIT.replace("free of charge", "for a fee"),
        MIT[:-30],
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert (
        classify_licenses(spark, texts)
        == [("MPL-2.0", "paragraph"), ("GPL-3.0", "line")] + [(None, None)] * 4
    )


def test_detects_multi_paragraph_license_inside_longer_text(spark):
    def make_source_file(*paragraphs):
        header = "\n\n".join(["Copyright 2021 Example Org", *paragraphs])
        return f"#!/bin/sh\n\n{textwrap.indent(header, '# ', bool)}\n\n\n\n{make_random_text(1, 50)}"

    grant, condition, disclaimer = MIT.split("\n\n")
    compact_bsd = (
        TEXTS["BSD-3-Clause"].replace("\n\n2.", "\n2.").replace("\n\n3.", "\n3.")
    )
    texts = [
        *map(make_source_file, TEXTS.values()),
        make_source_file(compact_bsd),
        make_source_file(grant, MIT, MIT),
    ]
    altered_texts = [
        make_source_file(grant, condition),
        make_source_file(grant, disclaimer, condition),
        make_source_file(grant, condition, "Not for use on Sundays.", disclaimer),
        make_source_file(grant, condition.replace("shall", "may"), disclaimer),
    ]
    assert classify_licenses(spark, texts + altered_texts) == [
        (license_id, "paragraph") for license_id in (*TEXTS, "BSD-3-Clause", "MIT")
    ] + [(None, None)] * len(altered_texts)


def test_long_licenses_match_only_in_full(spark):
    license_texts = load_long_texts()
    texts = []
    expected = []
    for license_id in (
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ):
        text = license_texts[license_id]
        texts += [
            text,
            textwrap.indent(text.upper(), "# "),
            f"{make_random_text(1, 30)}\n\n{text}",
        ]
        texts.append(text[: len(text) // 2])
        expected += [
            *[(license_id, "text")] * 2,
            (license_id, "paragraph"),
            (None, None),
        ]
    texts.append(license_texts["Apache-2.0"].partition("APPENDIX")[0])
    assert classify_licenses(spark, texts) == [*expected, ("Apache-2.0", "text")]


def test_detects_gpl_2_header_with_postal_address(spark):
    header = """This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License along
    with this program; if not, write to the Free Software Foundation, Inc.,
    """
    texts = [
        f"{header}51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
        f"{header}59 Temple Place - Suite 330, Boston, MA 02111-1307, USA.\n\nimport os",
    ]
    assert classify_licenses(spark, texts) == [
        ("GPL-2.0", "text"),
        ("GPL-2.0", "paragraph"),
    ]


def test_every_catalogue_entry_matches_its_own_license(spark):
    catalogue = load_builtin_catalogue(spark).collect()
    assert classify_licenses(spark, [row.text for row in catalogue]) == [
        (row[0], "text") for row in catalogue
    ]


def test_handles_edge_case_rows_and_tied_matches(spark):
    dual_licensed = "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, dual_licensed),
        (20, dual_licensed),
        (None, dual_licensed),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "digest", "license_id", "lines", "part", "scope"
    )
    actual = scan_licenses(docs, load_builtin_catalogue(spark)).collect()
    assert len(actual) == len(rows) - 1
    matched = {
        row.doc_id: (row.licenses, row.license_id) for row in actual if row.licenses
    }
    assert matched == dict.fromkeys([20, None], (["Apache-2.0", "MIT"], "Apache-2.0"))
    assert {row.doc_id: row.digest for row in actual}[4] == hashlib.sha256(
        b"twowords"
    ).hexdigest()
    assert (
        scan_licenses(
            make_documents_df(spark, []), load_builtin_catalogue(spark)
        ).collect()
        == []
    )


def test_catalogue_from_files_too_large_to_broadcast(
    spark, tmp_path, without_broadcast
):
    (tmp_path / "Pond-1.0.txt").write_text(
        "Copyright <year> <owner>\nSwim at will.\n\nDo not dive."
    )
    (tmp_path / "Blank").write_text("---")
    docs = documents(
        spark,
        ["Copyright 2020 A Duck\nswim at will; do not dive", "", None, "a\n\n\nb"],
    )
    actual = collect_by_id(scan_licenses(docs, read_catalogue(spark, str(tmp_path))))
    assert [actual[n].licenses for n in range(4)] == [["Pond-1.0"], [], [], []]


def test_query_finds_exactly_the_documents_with_a_license_notice(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = {
        row.doc_id
        for row in docs.filter("text RLIKE '(?i) under |rights reserved'").collect()
    }
    actual = collect_by_id(queries.license_scan(spark, data_dir))
    assert len(actual) == docs.count()
    assert (
        expected_ids
        and {doc_id for doc_id, row in actual.items() if row.licenses} == expected_ids
    )

import hashlib
import re
import textwrap
from importlib.resources import files

from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tillbook.llm.license_catalog import FULL_TEXTS, RIGHTS_RESERVED
from tillbook.llm.licenses import canonicalize_text, default_licenses, scan_licenses

# The copyright holders in this module are fictional.
CANONICAL_TEXT_CASES = {
    "The  LICENCE, licence;\r\nand sub-\nlicence!": "the license license and sublicense",
    "Copyright (c) 2020 Ana\n * © Bo\n(C) 1999 Cy\nCOPYRIGHT <year>\nkept": "kept",
    "the above\ncopyright notice (c) stays": "the above copyright notice c stays",
    "# 1. Terms & conditions\n 2) see https://a.example\nversion\n3.": (
        "terms and conditions see http a example version 3"
    ),
    "the “Copyright Owner” fulfilled ÉTÉ": "the copyright holder fulfilled été",
    "?! \n": "",
}


def test_canonicalize_text_normalizes_only_insignificant_differences(spark):
    texts_df = make_df(spark, enumerate(CANONICAL_TEXT_CASES))
    assert (
        dict(rows_of(texts_df.select("text", canonicalize_text(F.col("text")))))
        == CANONICAL_TEXT_CASES
    )


def test_default_licenses_have_distinct_canonical_texts(spark):
    grouped_by_text = default_licenses(spark).groupBy(canonicalize_text(F.col("text")))
    assert (
        grouped_by_text.agg(F.count_distinct("license_id").alias("ids"))
        .filter("ids > 1")
        .isEmpty()
    )


def test_matches_reformatted_licenses_but_not_modified_ones(spark):
    cases = [(text, None, []) for text in EDGE_CASE_TEXTS]
    for license_id, text in FULL_TEXTS.items():
        comment = (
            textwrap.indent(textwrap.fill(text, 61), " * ")
            if "1." not in text
            else text
        )
        reformatted = comment.replace("icense", "icence").replace("\n2.", "\n-").upper()
        cases += [
            (
                f"The {license_id} License\n\nCopyright 2021 Ana Vel\n\n{reformatted}",
                license_id,
                [license_id],
            ),
            (f"{text} Never for profit.", None, []),
        ]
    cases += [
        (
            f"{generate_text(1, 30_000)}\nReleased under the MIT Licence\n{generate_text(2, 9)}",
            None,
            ["MIT"],
        ),
        (
            "Intro\n\nLicensed under\nCC BY-SA 4.0.\n \nAll rights reserved.",
            None,
            ["CC-BY-SA-4.0", RIGHTS_RESERVED],
        ),
        ("// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", ["MPL-2.0"]),
        ("This work is not licensed under the MIT License.", None, []),
    ]
    cases = [(n, *case) for n, case in enumerate(cases)]
    cases += [cases[-2], (None, *cases[-2][1:]), (cases[-2][0], *cases[-1][1:])]
    result = scan_licenses(
        with_colliding_columns(make_df(spark, [case[:2] for case in cases]))
    )
    assert_rows_equal(
        result.drop("canonical_sha256"), [(case[0], *case[2:]) for case in cases]
    )


def test_long_licenses_match_on_full_text(spark):
    license_ids = (
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    )
    license_dir = files("tillbook.llm") / "license_texts"
    texts = {
        license_id: (license_dir / f"{license_id}.txt").read_text("utf-8")
        for license_id in license_ids
    }
    apache_text = texts["Apache-2.0"]
    cases = [
        (
            apache_text.replace("[yyyy] [name of copyright owner]", "2021 Ana Vel"),
            "Apache-2.0",
        ),
        (apache_text.partition("APPENDIX")[0], "Apache-2.0"),
        (texts["LGPL-3.0"] + texts["GPL-3.0"], "LGPL-3.0"),
    ]
    for license_id, text in texts.items():
        # The reformatted and modified license texts are synthetic test data.
        reformatted = re.sub(r"icense\b", "icence", textwrap.indent(text, "# ")).upper()
        cases += [
            (text, license_id),
            (reformatted, license_id),
            (f"{text} Never for profit.", None),
        ]
    result = scan_licenses(make_df(spark, enumerate(text for text, _ in cases)))
    expected = [
        (n, license_id, [license_id] if license_id else [])
        for n, (_, license_id) in enumerate(cases)
    ]
    assert_rows_equal(result.drop("canonical_sha256"), expected)


def test_custom_catalog_replaces_default(spark):
    catalog_rows = [
        ("B", "Use freely"),
        ("A", "use, FREELY!"),
        ("C", ""),
        ("D", None),
        (None, "other"),
    ]
    docs = make_df(spark, [(1, "Use\nfreely."), (2, None), (3, "Other")])
    result = scan_licenses(
        docs, make_df(spark, catalog_rows, "license_id string, text string")
    )
    digests = [
        hashlib.sha256(canonical_text).hexdigest()
        for canonical_text in (b"use freely", b"", b"other")
    ]
    assert_rows_equal(
        result, zip((1, 2, 3), digests, ("A", None, None), (["A"], [], []))
    )

"""Tests for license detection. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import textwrap
from collections import Counter

import pytest

from orderloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from orderloom.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpus import count_value_combinations, create_dataframe, generate_text

FILE_SCHEMA = "doc_id long, path string, text string"
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
TEMPLATE_INDEX = TemplateIndex(TEMPLATES, 0.75)


def test_similarity_matches_tf_idf_cosine():
    index = TemplateIndex([("A", "red fox"), ("B", "red hen")], 0.5)
    rare_idf = 1 + math.log(2)
    repeated_tf = 1 + math.log(2)
    template_norm = math.hypot(1, rare_idf, rare_idf)
    passage_norm = math.hypot(repeated_tf, rare_idf, rare_idf, 2)
    assert index.similarities("Red red, fox!") == pytest.approx(
        [
            (repeated_tf + 2 * rare_idf**2) / template_norm / passage_norm,
            repeated_tf / template_norm / passage_norm,
        ]
    )
    assert index.identify("red hen") == ("B", 1.0)


@pytest.mark.parametrize("name", sorted(LONGEST_TEMPLATES))
def test_detects_license_in_line_wrapped_header(name):
    notice = f"Copyright 2020 Example. All rights reserved.\n\n{textwrap.fill(LONGEST_TEMPLATES[name], 72)}"
    source = (
        textwrap.indent(notice, " * ", lambda line: True)
        + "\n */\nint main(void) { run(); }"
    )
    assert TEMPLATE_INDEX.identify(source)[0] == name


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        ("// SPDX-License-Identifier: BUSL-1.1", "BUSL-1.1"),
        ("Text is licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
        (
            "Licensed under a Creative Commons Attribution 2.5 Generic License",
            "CC-BY-2.5",
        ),
        ("GNU Free Documentation License\nVersion 1.3, 3 November 2008", "GFDL-1.3"),
        ("MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nAll Rights Reserved.", "MPL-1.1"),
        ("This project is released under the MIT licence.", "MIT"),
        (
            f"{generate_text(1, 50)}. Licensed under CC BY-NC 4.0. {generate_text(2, 50)}",
            "CC-BY-NC-4.0",
        ),
        (f"{generate_text(3, 100_000)}\nAll rights reserved.", ALL_RIGHTS_RESERVED),
        ("You need a licence to drive, and permission to park under the bridge.", None),
        ("Licensed under the Frobnitz Corporate License.", None),
        (
            "This work is licensed under the GNU General Public License, version 1.",
            None,
        ),
    ],
    ids=range(12),
)
def test_detects_notices_at_any_offset_without_false_positives(text, name):
    assert (TEMPLATE_INDEX.identify(text) or [None])[0] == name


def test_files_inherit_from_nearest_license_file(spark):
    cases = [
        ("r/LICENSE", LONGEST_TEMPLATES["MIT"], "MIT", "license_file"),
        ("r/a.py", "code", "MIT", "inherited"),
        ("r/a.py", "code", "MIT", "inherited"),
        ("/r//x/./y/b.py", None, "MIT", "inherited"),
        ("r/x/license.py", "code", "MIT", "inherited"),
        ("r/own.py", "# SPDX-License-Identifier: ISC", "ISC", "notice"),
        ("r/lib/COPYING.txt", LONGEST_TEMPLATES["GPL-3.0"], "GPL-3.0", "license_file"),
        ("r/lib/deep/c.py", "", "GPL-3.0", "inherited"),
        ("r/library/d.py", "", "MIT", "inherited"),
        (
            "r/two/LICENSE-APACHE",
            LONGEST_TEMPLATES["Apache-2.0"],
            "Apache-2.0",
            "license_file",
        ),
        ("r/two/LICENSE-MIT", LONGEST_TEMPLATES["MIT"], "MIT", "license_file"),
        ("r/two/e.py", "", "Apache-2.0 AND MIT", "inherited"),
        ("r/own/Licence.md", "Ask us first.", "NOASSERTION", "license_file"),
        ("r/own/f.py", "", "NOASSERTION", "inherited"),
        ("other/g.py", "", None, "none"),
        ("top.py", "", None, "none"),
        (None, "code", None, "none"),
        (None, "Released under the MIT License.", "MIT", "notice"),
    ]
    files_df = create_dataframe(
        spark, [(None, path, text) for path, text, *_ in cases], FILE_SCHEMA
    )
    scanned_df = scan_licenses(
        files_df.selectExpr("*", "1 AS license", "2 AS directory")
    )
    assert count_value_combinations(scanned_df, "path", "license", "origin") == Counter(
        (path, *expected) for path, _, *expected in cases
    )
    assert (
        scanned_df.where("path = 'r/lib/deep/c.py'").first().evidence_path
        == "r/lib/COPYING.txt"
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_dataframe(spark, [], FILE_SCHEMA)).collect() == []

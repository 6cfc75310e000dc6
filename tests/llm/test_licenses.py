"""Tests for license scanning. The source trees and copyright holders are fictional."""

import math
import re
from collections import Counter

import pytest

from tallyhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LICENSE_TEXTS,
    LICENSE_TITLES,
)
from tallyhouse.llm.licenses import UNRECOGNIZED, find_best_matches, scan_licenses
from tests.builders import make_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

FILES = {"repo": "string", "path": "string", "text": "string"}
COPYRIGHT_HEADER = "Copyright (c) 2020 Example Ltd. All rights reserved.\n\n"


def run_license_scan(spark, rows: list[tuple]):
    return scan_licenses(add_conflicting_columns(make_df(spark, FILES, rows)))


def format_as_comment(text: str) -> str:
    return "".join(f"# {line}\n" for line in re.findall(r"\S.{0,70}(?=\s|$)", text))


def test_similarity_matches_tf_idf_cosine_similarity(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[a-z0-9]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_freqs = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def vectorize(text: str) -> dict:
        n = len(TEMPLATES)
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(n / doc_freqs.get(term, n)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_template(text: str) -> tuple[str, float]:
        vector = vectorize(text)
        similarities = [
            (
                sum(
                    weight * vector.get(term, 0)
                    for term, weight in vectorize(template).items()
                ),
                key,
            )
            for key, template in TEMPLATES
        ]
        return max(similarities)[1], round(max(similarities)[0], 6)

    texts = ["Released under the MIT License.", COPYRIGHT_HEADER + LICENSE_TEXTS["ISC"]]
    texts.append("license of the the GNU gnu 3")
    columns = {"file": "bigint", "rank": "int", "text": "string"}
    passages_df = make_df(
        spark, columns, [(i, 0, text) for i, text in enumerate(texts)]
    )
    matches_df = find_best_matches(passages_df, TEMPLATES, 0)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )
    assert_rows(
        matches_df, [(i, *find_best_template(text)) for i, text in enumerate(texts)]
    )


def test_identifies_license_notices_at_any_position(spark):
    cases = [
        (format_as_comment(COPYRIGHT_HEADER + text) + "\nx = 1\n", key)
        for key, text in LICENSE_TEXTS.items()
    ]
    cases += [
        ("x = 1\n" * 50_000 + "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("// SPDX-License-Identifier: BSD-2-Clause\r\nint x;", "BSD-2-Clause"),
        ("All rights reserved.\nx = 1\nReleased under the MIT License.", "MIT"),
        (COPYRIGHT_HEADER + "Licensed under the MIT License.", "MIT"),
        ("All rights reserved.", ALL_RIGHTS_RESERVED),
        ("She lost her driving license on the way to the market.", None),
        *[(text, None) for text in EDGE_CASE_TEXTS],
    ]
    result = run_license_scan(
        spark, [("r", str(i), text) for i, (text, _) in enumerate(cases)]
    )
    assert_rows(
        result.select("path", "license"), [(str(i), c[1]) for i, c in enumerate(cases)]
    )


def test_license_file_header_takes_precedence_over_quoted_notice(spark):
    clauses = "\n\n" + "".join(
        f"Clause {i} applies to part p{i}.\n" for i in range(300)
    )
    quoted_notice = "Licensed under the ISC License"
    headers = [
        *LICENSE_TITLES.items(),
        *[(key, COPYRIGHT_HEADER + text) for key, text in LICENSE_TEXTS.items()],
    ]
    cases = [
        (key, f"\n{' ' * 70}{header}{clauses}{quoted_notice}")
        for key, header in headers
    ]
    cases += [
        ("ISC", clauses + quoted_notice),
        (UNRECOGNIZED, clauses),
        (UNRECOGNIZED, None),
    ]
    result = run_license_scan(
        spark, [(str(i), "LICENSE", text) for i, (_, text) in enumerate(cases)]
    )
    assert_rows(
        result.select("repo", "license"), [(str(i), c[0]) for i, c in enumerate(cases)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_file_inherits_license_from_nearest_licensed_ancestor_in_same_repo(spark):
    cases = [
        (
            "a",
            "LICENSE",
            COPYRIGHT_HEADER + LICENSE_TEXTS["MIT"],
            "MIT",
            "LICENSE",
            "license_file",
        ),
        (
            "a",
            "lib/COPYING.txt",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "lib/COPYING.txt",
            "license_file",
        ),
        (
            "a",
            "lib/LICENSE-MIT",
            LICENSE_TEXTS["MIT"],
            "MIT",
            "lib/LICENSE-MIT",
            "license_file",
        ),
        (
            "a",
            "own/licence.md",
            "Ask us first.",
            UNRECOGNIZED,
            "own/licence.md",
            "license_file",
        ),
        ("a", "license.py", "", "MIT", "LICENSE", "inherited"),
        ("a", "library/x.py", None, "MIT", "LICENSE", "inherited"),
        ("a", "library/x.py", None, "MIT", "LICENSE", "inherited"),
        ("a", "./lib//deep/er/x.py", "", "ISC", "lib/COPYING.txt", "inherited"),
        ("a", "lib/y.py", LICENSE_TEXTS["MPL-2.0"], "MPL-2.0", "lib/y.py", "header"),
        ("a", "own/x.py", "", UNRECOGNIZED, "own/licence.md", "inherited"),
        ("a", "", "", "MIT", "LICENSE", "inherited"),
        ("a", None, "", None, None, "none"),
        ("b", "lib/x.py", "", None, None, "none"),
        (None, "x.py", LICENSE_TEXTS["MIT"], "MIT", "x.py", "header"),
    ]
    result = run_license_scan(spark, [case[:3] for case in cases])
    assert_rows(result.drop("similarity"), [case[:2] + case[3:] for case in cases])


def test_empty_input_returns_no_licenses(spark):
    assert run_license_scan(spark, []).isEmpty()

import math
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from stayledger.llm.license_templates import PROPRIETARY, RIGHTS_RESERVED, TEMPLATES
from stayledger.llm.licenses import UNKNOWN, match_templates, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
)

# All files, projects and copyright holders below are synthetic test data.
FILES_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("path", pa.string()), ("text", pa.string())]
)
PASSAGES_SCHEMA = pa.schema([("key", pa.int64()), ("text", pa.string())])


def as_header_comment(text):
    lines = [
        "Copyright (c) 2031 Nobody Ltd.",
        "All rights reserved.",
        "",
        *textwrap.wrap(text, 60),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\n"


def reference_similarities(texts, templates, min_shared=1):
    """Compute TF-IDF cosine similarities for pairs sharing ``min_shared`` terms or all terms."""

    def vectorize(text):
        weights = {}
        for term, count in Counter(text.split()).items():
            doc_freq = sum(
                term in " ".join(variants).split() for variants in templates.values()
            )
            weights[term] = (1 + math.log(count)) * (1 + math.log(4 / (1 + doc_freq)))
        norm = math.hypot(*weights.values())
        return Counter({term: weight / norm for term, weight in weights.items()})

    def cosine_similarity(a, b):
        if len(vectorize(a) & vectorize(b)) < min(
            min_shared, len(vectorize(a) | vectorize(b))
        ):
            return 0
        return sum(weight * vectorize(b)[term] for term, weight in vectorize(a).items())

    return {
        (key, name): best_score
        for key, text in enumerate(texts)
        for name, variants in templates.items()
        if (best_score := max(cosine_similarity(text, variant) for variant in variants))
    }


def test_similarities_match_reference_cosine_similarity(spark):
    templates = {"A": ["red red green", "green"], "B": ["green blue"], "C": ["black"]}
    texts = ["red green green pink", "blue", "pink", "green blue"]
    expected = reference_similarities(texts, templates)
    actual = match_templates(
        table(spark, enumerate(texts), PASSAGES_SCHEMA), templates
    ).collect()
    assert {row[:2]: row.similarity for row in actual} == pytest.approx(
        expected, abs=1e-6
    )


def test_detects_and_classifies_headers_at_any_position(spark, assert_native):
    long_text_licenses = (
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "GPL-2.0",
        "LGPL-3.0",
    )
    cases = [
        (as_header_comment(TEMPLATES[name][-1]), name) for name in long_text_licenses
    ]
    cases += [
        (f"{generate_text(1, 60_000)}\nReleased under the MIT Licence.", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Intro\r\nLicensed under CC BY-NC 4.0.\r\nMore", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("// SPDX-License-Identifier: AGPL-3.0", "AGPL-3.0"),
        ("Copyright © 2031 Nobody. All rights reserved.", RIGHTS_RESERVED),
        ("ISC License\nMIT License", "ISC"),
        ("My neighbour lost a driving license under the sofa.", None),
        ("Licensed under the Imaginary License", None),
        ("Mit und\nNd", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    files_df = table(
        spark,
        [(doc_id, None, text) for doc_id, (text, _) in enumerate(cases)],
        FILES_SCHEMA,
    )
    result_df = scan_licenses(with_colliding_columns(files_df))
    actual = result_df.orderBy("doc_id").collect()
    assert [(row.license, row.origin) for row in actual] == [
        (name, name and "header") for _, name in cases
    ]
    assert_native(result_df)


@pytest.mark.parametrize(
    "templates", [TEMPLATES, {"A": ["do as you like"], "B": ["ask us first"]}]
)
def test_scan_does_not_skip_matching_passages(spark, templates):
    variants = [
        " ".join(text.split()) for texts in templates.values() for text in texts
    ]
    texts = [
        *variants,
        *(f"{text.partition(' ')[2]} {generate_text(text, 1)}" for text in variants),
    ]
    matches_df = match_templates(
        table(spark, enumerate(texts), PASSAGES_SCHEMA), templates
    )
    expected = dict(
        matches_df.where("similarity >= 0.6").groupBy("key").max("similarity").collect()
    )
    assert all(expected[key] == 1 for key in range(len(variants)))
    # A truncated variant may be a single term, which does not count as a notice beside another word.
    for key, text in enumerate(variants, start=len(variants)):
        if len(re.findall(r"[A-Za-z]+|\d+(?:\.\d+)?", text.partition(" ")[2])) < 2:
            expected.pop(key, None)
    files_df = table(
        spark, [(key, None, text) for key, text in enumerate(texts)], FILES_SCHEMA
    )
    result_df = scan_licenses(files_df, templates).where("license IS NOT NULL")
    assert dict(result_df.select("doc_id", "similarity").collect()) == expected


def test_detects_notices_within_prose(spark):
    description = "This small library parses dates and times in many formats and has no dependencies"
    cases = [
        (f"{description}. Released under the MIT License.", "MIT"),
        (
            f"{description}. Distributed under the Apache License 2.0. {description}.",
            "Apache-2.0",
        ),
        (
            f"MIT License\n\n{description}, unlike its rival with the ISC License.",
            "MIT",
        ),
        (f"{description}. Komm mit! {description}.", None),
        (f"{description}, so nobody has to submit license forms.", None),
    ]
    files_df = table(
        spark,
        [(doc_id, None, text) for doc_id, (text, _) in enumerate(cases)],
        FILES_SCHEMA,
    )
    actual = scan_licenses(files_df).orderBy("doc_id").collect()
    assert [row.license for row in actual] == [name for _, name in cases]


def test_mentions_negations_and_unknown_versions_are_not_license_grants(spark):
    proprietary_notice = (
        "All rights reserved.\nThis software is proprietary and confidential.\n"
    )
    font_notice = "The font is under the MIT License."
    gnu_header = "GNU {}GENERAL PUBLIC LICENSE\nVersion {}\n\n"
    cases = [
        (
            "a/LICENSE",
            f"{proprietary_notice}One font:\nLicensed under the MIT License.",
            PROPRIETARY,
            "MIT",
        ),
        ("b/LICENSE", f"All rights reserved.\n{font_notice}", RIGHTS_RESERVED, "MIT"),
        ("c/LICENSE", f"Ask us first.\n{font_notice}", UNKNOWN, "MIT"),
        ("gpl/COPYING", gnu_header.format("", "3, 29 June 2007"), "GPL-3.0", "GPL-3.0"),
        (
            "gpl/denied",
            "This is not available under the MIT License.",
            "GPL-3.0",
            "MIT",
        ),
        ("gpl/remark", font_notice, "GPL-3.0", "MIT"),
        ("denied", "Not licensed under the MIT License.", None, "MIT"),
        ("remark", font_notice, "MIT", "MIT"),
        (
            "news",
            "The council voted on Tuesday to unlicense three taxi firms.",
            None,
            None,
        ),
        (
            "aside",
            f"{generate_text(1, 20)} under CC BY-NC 4.0 and {generate_text(2, 40)}",
            None,
            "CC-BY-NC-4.0",
        ),
        (
            "wrapped",
            f"{generate_text(3, 20)} beyond the ISC\nLicence {generate_text(4, 40)}",
            None,
            "ISC",
        ),
        ("d/COPYING", gnu_header.format("", "1, February 1989"), "GPL-1.0", "GPL-1.0"),
        (
            "e/COPYING",
            gnu_header.format("LIBRARY ", "2, June 1991"),
            "LGPL-2.0",
            "LGPL-2.0",
        ),
        ("f/COPYING", gnu_header.format("", "4"), UNKNOWN, None),
        ("gpl/older", "Licensed under CC BY-NC-SA 3.0", UNKNOWN, None),
    ]
    files_df = table(
        spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], FILES_SCHEMA
    )
    actual = scan_licenses(files_df).orderBy("doc_id").collect()
    assert [(row.path, row.license) for row in actual] == [
        (case[0], case[2]) for case in cases
    ]
    assert [row.mentions and row.mentions.split(",")[-1] for row in actual] == [
        c[3] for c in cases
    ]


def test_directory_tree_matches_reference_scan_with_inheritance(spark):
    templates = {
        "A": ["red red green", "green black"],
        "B": ["green blue"],
        "C": ["black white"],
    }
    rng = random.Random(3)
    vocabulary = ["red", "green", "blue", "black", "white", "x", "y", "z"]
    lines_by_path = {
        "/".join(
            [
                *rng.choices("abc", k=rng.randint(1, 4)),
                rng.choice(["LICENSE", *"fghijk"]),
            ]
        ): [" ".join(rng.choices(vocabulary, k=rng.randint(1, 4))) for _ in range(2)]
        for _ in range(150)
    }

    def match_file(path):
        passages = [*lines_by_path[path], " ".join(lines_by_path[path])]
        scores = reference_similarities(passages, templates, min_shared=2)
        best_match = min(
            [
                (0, ""),
                *((-round(score, 6), name) for (_, name), score in scores.items()),
            ]
        )
        if best_match[0] <= -0.85:
            return 0, *best_match
        return (1, 0, UNKNOWN) if path.endswith("LICENSE") else (2, *best_match)

    def resolve_license(path):
        rank, negated_score, name = match_file(path)
        ancestor_paths = [
            f"{path.rsplit('/', level)[0]}/LICENSE"
            for level in range(1, path.count("/") + 1)
        ]
        inherited = [
            match_file(ancestor)[-1]
            for ancestor in ancestor_paths
            if ancestor in lines_by_path
        ]
        return (
            name
            if rank < 2
            else next(iter(inherited), name if negated_score <= -0.6 else None)
        )

    files_df = table(
        spark,
        [(None, path, "\n".join(lines)) for path, lines in lines_by_path.items()],
        FILES_SCHEMA,
    )
    actual = scan_licenses(files_df, templates).collect()
    assert {row.path: row.license for row in actual} == {
        path: resolve_license(path) for path in lines_by_path
    }
    assert {row.origin for row in actual} >= {"license_file", "header", "inherited"}


def test_files_inherit_from_the_nearest_license_file(spark, nothing_is_few):
    apache = TEMPLATES["Apache-2.0"][-1]
    mit = TEMPLATES["MIT"][-1].replace("\n", "\n\n")
    cases = [
        ("app/LICENSE", apache, "Apache-2.0", "license_file", "app/LICENSE"),
        ("app/main.py", None, "Apache-2.0", "inherited", "app/LICENSE"),
        ("app/main.py", None, "Apache-2.0", "inherited", "app/LICENSE"),
        ("app/license.py", "x = 1", "Apache-2.0", "inherited", "app/LICENSE"),
        ("app/library/a/b/c.py", "", "Apache-2.0", "inherited", "app/LICENSE"),
        ("app/lib/copying.txt", mit, "MIT", "license_file", "app/lib/copying.txt"),
        ("app/lib/LICENSE-OLD", None, UNKNOWN, "license_file", "app/lib/LICENSE-OLD"),
        ("app//lib/a/b.py", "", "MIT", "inherited", "app/lib/copying.txt"),
        ("app/lib/own.py", "# ISC License", "ISC", "header", "app/lib/own.py"),
        ("app/odd/LICENSE", "Ask first.", UNKNOWN, "license_file", "app/odd/LICENSE"),
        ("app/odd/x", "", UNKNOWN, "inherited", "app/odd/LICENSE"),
        ("application/x", "", None, None, None),
        ("top.py", "", None, None, None),
        (None, "", None, None, None),
    ]
    result_df = scan_licenses(
        table(spark, [(None, *case[:2]) for case in cases], FILES_SCHEMA)
    )
    actual = result_df.select("path", "license", "origin", "license_path").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (case[0], *case[2:]) for case in cases
    )


def test_root_license_applies_to_all_non_null_paths(spark):
    rows = [
        (1, "LICENSE", "MIT License"),
        (2, "a/b/c", ""),
        (3, "d", ""),
        (4, None, ""),
    ]
    actual = (
        scan_licenses(table(spark, rows, FILES_SCHEMA))
        .select("doc_id", "license")
        .collect()
    )
    assert sorted_tuples(actual) == [(1, "MIT"), (2, "MIT"), (3, "MIT"), (4, None)]


def test_empty_input_yields_no_licenses(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).collect() == []

import math
import re
import textwrap
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from boardpulse.llm.license_templates import (
    GNU_HEADER,
    ALL_RIGHTS_RESERVED,
    STANDARD_TEXTS,
    LicenseTemplate,
    load_full_texts,
)
from boardpulse.llm.licenses import scan_licenses
from tests.llm.corpora import create_partitioned_df, generate_text, to_multiset


def create_files_df(spark, files):
    rows = [(i or None, path, text) for i, (path, text, *_) in enumerate(files)]
    return create_partitioned_df(
        spark, rows, doc_id=pa.int64(), path=pa.string(), text=pa.string()
    )


def format_as_comment(text):
    return "".join(f"# {line}\n" for line in re.findall(r".{1,70}(?:\s|$)", text))


# A synthetic project with fictional authors. Each case is (path, text, license, origin, found_in).
MIT = f"Copyright (c) 2020 Ada Example\n\n{STANDARD_TEXTS['MIT']}"
GPL_HEADER = format_as_comment(GNU_HEADER.format("GNU General Public License", "2"))
BSD_LICENSE_TEXT = f"Copyright 2019 Example Ltd. All rights reserved.\n\n{STANDARD_TEXTS['BSD-3-Clause']}"
TEXT_WITH_LICENSE_NEAR_END = (
    f"{generate_text(1, 8_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2, 9)}"
)
FILE_TREE_CASES = [
    ("app/LICENSE", MIT, "MIT", "license_file", "app/LICENSE"),
    ("app/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
    ("app/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
    ("/app//a/b/c/empty.py", None, "MIT", "inherited", "app/LICENSE"),
    ("app/gpl.py", f"{GPL_HEADER}\nprint(2)", "GPL-2.0", "notice", "app/gpl.py"),
    (
        "app/lib/COPYING.txt",
        BSD_LICENSE_TEXT,
        "BSD-3-Clause",
        "license_file",
        "app/lib/COPYING.txt",
    ),
    ("app/lib/x/y.c", "", "BSD-3-Clause", "inherited", "app/lib/COPYING.txt"),
    ("app/library/z.c", "int z;", "MIT", "inherited", "app/LICENSE"),
    (
        "app/two.c",
        f"/* {STANDARD_TEXTS['BSD-2-Clause']} */",
        "BSD-2-Clause",
        "notice",
        "app/two.c",
    ),
    ("app/odd/LICENSE", "Ask Ada first.", "MIT", "inherited", "app/LICENSE"),
    (
        "app/tag.go",
        "// SPDX-License-Identifier: MPL-2.0",
        "MPL-2.0",
        "notice",
        "app/tag.go",
    ),
    ("dual/LICENSE-A", "ISC License", "ISC", "license_file", "dual/LICENSE-A"),
    ("dual/LICENSE-B", "ISC License", "ISC", "license_file", "dual/LICENSE-B"),
    ("dual/code.rs", "fn main() {}", "ISC", "inherited", "dual/LICENSE-B"),
    (
        "web/essay.txt",
        TEXT_WITH_LICENSE_NEAR_END,
        "CC-BY-NC-4.0",
        "notice",
        "web/essay.txt",
    ),
    (
        "web/closed.txt",
        "© 2021 Ada, all rights reserved",
        ALL_RIGHTS_RESERVED,
        "notice",
        "web/closed.txt",
    ),
    ("web/story.txt", "She lost her license near MIT in the rain.", None, None, None),
    (None, "Released under the MIT License.", "MIT", "notice", None),
    (None, None, None, None, None),
]


@pytest.mark.parametrize("broadcast_limit", [10 << 20, -1])
def test_file_notice_takes_precedence_over_nearest_directory_license(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = scan_licenses(create_files_df(spark, FILE_TREE_CASES)).collect()
    assert to_multiset(row[1:5] for row in rows) == to_multiset(
        (path, *expected) for path, _, *expected in FILE_TREE_CASES
    )
    mentions_by_path = {row.path: row.mentions for row in rows}
    assert mentions_by_path["app/lib/COPYING.txt"] == [
        "BSD-3-Clause",
        ALL_RIGHTS_RESERVED,
    ]


def test_root_license_applies_to_all_files_with_non_null_path(spark):
    result_df = scan_licenses(
        create_files_df(spark, [("LICENSE.md", MIT), ("a/b", ""), (None, "")])
    )
    expected = [("LICENSE.md", "MIT"), ("a/b", "MIT"), (None, None)]
    assert to_multiset(result_df.select("path", "license")) == to_multiset(expected)


def test_apache_license_without_appendix_applies_to_its_directory(spark):
    # The unmodified LICENSE file from the requests package.
    apache_text = (
        Path(__file__).parent / "license_files/apache_without_appendix.txt"
    ).read_text()
    files = [
        ("LICENSE", MIT),
        ("vendor/LICENSE", apache_text),
        ("vendor/a.py", "print(1)"),
    ]
    result_df = scan_licenses(create_files_df(spark, files)).filter(
        "path LIKE 'vendor/%'"
    )
    assert to_multiset(result_df.select("license", "found_in")) == {
        ("Apache-2.0", "vendor/LICENSE"): 2
    }


def test_bundled_dependency_license_does_not_override_primary_license(spark):
    # A synthetic license file with a dependency's license appended.
    bundled_text = " ".join(load_full_texts()["0BSD"].split())
    files = [
        ("LICENSE", f"{MIT}\n\n{generate_text(3, 300)}\n\n{bundled_text}"),
        ("lib/LICENSE", bundled_text),
    ]
    result_df = scan_licenses(create_files_df(spark, files)).select("path", "license")
    assert dict(result_df.collect()) == {"LICENSE": "MIT", "lib/LICENSE": "0BSD"}


def test_identifies_licenses_by_body_and_variants_by_title(spark):
    def extract_body(text):
        words = text.split()
        return textwrap.fill(" ".join(words[len(words) // 20 : -len(words) // 20]), 60)

    # Synthetic inputs: license texts trimmed at both ends, and texts with a variant's title.
    texts = {name: extract_body(text) for name, text in load_full_texts().items()}
    agpl_title = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"
    texts["AGPL-3.0"] = f"{agpl_title}\n\n{texts['GPL-3.0']}"
    texts["CC-BY-ND-3.0"] = f"Attribution-NoDerivs 3.0 Unported\n\n{texts['CC-BY-3.0']}"
    texts["CC-BY-NC-4.0"] = load_full_texts()["CC-BY-SA-4.0"].replace(
        "ShareAlike", "NonCommercial"
    )
    boost_text = (
        "Boost Software License - Version 1.0 - August 17th, 2003\n"
        + load_full_texts()["BSL-1.0"]
    )
    files = [
        (f"{name}/LICENSE", text)
        for name, text in [*texts.items(), ("boost", boost_text)]
    ]
    rows_by_name = {
        row.path.split("/")[0]: row
        for row in scan_licenses(create_files_df(spark, files)).collect()
    }
    expected = {name: name for name in texts} | {"boost": "BSL-1.0"}
    assert {name: row.license for name, row in rows_by_name.items()} == expected
    assert "CC-BY-SA-4.0" not in rows_by_name["CC-BY-NC-4.0"].mentions


def reference_similarities(files, templates):
    """Return each file's highest TF-IDF cosine similarity to a template, using all terms."""
    doc_freqs = Counter(term for _, text in files for term in set(text.lower().split()))

    def to_unit_vector(text):
        term_counts = Counter(text.lower().split())
        doc_fractions = {term: doc_freqs[term] / len(files) for term in term_counts}
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(1.01 / (doc_fractions[term] + 0.01)))
            for term, count in term_counts.items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def cosine_similarity(left, right):
        return sum(weight * right[term] for term, weight in left.items())

    return {
        path: max(
            cosine_similarity(to_unit_vector(text), to_unit_vector(template.text))
            for template in templates
        )
        for path, text in files
    }


def test_similarities_match_brute_force_comparison(spark):
    def generate_letters(seed, length):
        return " ".join(re.findall("[a-z]", generate_text(seed, length))[:length])

    templates = [
        LicenseTemplate(f"T{seed}", generate_letters(seed, 9))
        for seed in range(500, 506)
    ]
    files = [(f"f{seed}", generate_letters(seed, 2 + seed % 12)) for seed in range(150)]
    max_similarities = reference_similarities(files, templates)
    matched_df = scan_licenses(
        create_files_df(spark, files), templates, threshold=0.7
    ).dropna(subset="license")
    expected = {
        path: similarity
        for path, similarity in max_similarities.items()
        if similarity >= 0.7
    }
    assert len(expected) > 10
    assert dict(matched_df.select("path", "similarity").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", [10 << 20, -1])
def test_detects_reworded_notice_with_high_document_frequency(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # A synthetic notice that adds one word to its template, mixed with unrelated files.
    notice = "Freely distributed under the terms of the MIT License"
    files = [(f"f{i}", "plain code" if i % 3 else notice) for i in range(30)]
    closest_template = LicenseTemplate(
        "MIT", "Distributed under the terms of the MIT License"
    )
    max_similarities = reference_similarities(files, [closest_template])
    expected = {path: max_similarities[path] for path, text in files if text == notice}
    matched_df = scan_licenses(create_files_df(spark, files)).filter(
        "license = 'MIT' AND origin = 'notice'"
    )
    assert dict(matched_df.select("path", "similarity").collect()) == pytest.approx(
        expected
    )


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(create_files_df(spark, [])).isEmpty()

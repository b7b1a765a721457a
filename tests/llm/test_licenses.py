"""Tests for license detection. All documents and copyright holders defined here are fictional."""

import random
import re
import textwrap
from itertools import pairwise, permutations

from pytest import approx

from ledgerhound.llm.license_templates import (
    APACHE_NOTICE,
    BSD_CONDITIONS,
    BSD_ENDORSEMENT,
    BSD_WARRANTY,
    ISC,
    MIT,
    MPL_NOTICE,
    UNLICENSE_TEXT,
    LicenseTemplate,
    build_default_templates,
)
from ledgerhound.llm.licenses import scan_licenses
from ledgerhound.llm.queries import license_matches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import data_folder

FILLER = " ".join(random_words(1, 400))


def dice(left: str, right: str) -> float:
    a, b = (set(pairwise(text.split())) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def test_every_template_matches_its_own_text(spark):
    templates = build_default_templates()
    matches_df = scan_licenses(
        make_documents_df(spark, [template.text for template in templates])
    ).orderBy("doc_id")
    assert matches_df.select("license", "category", "dice").collect() == [
        (*template[:2], 1) for template in templates
    ]


def test_detects_notices_regardless_of_formatting(spark):
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 60), "# ")
    cases = {
        f"MIT License\n\nCopyright (c) 2020 Ann Example\n\n{MIT}": ["MIT"],
        f"{commented}\n\n{FILLER}": ["MIT"],
        f"{textwrap.indent(APACHE_NOTICE, ' * ', lambda line: True)}\n */\n{FILLER}": [
            "Apache-2.0"
        ],
        f"{FILLER * 300}\r\nreleased under the MIT licence": ["MIT"],
        f"{FILLER}. Licensed under CC BY-NC-SA 4.0. {FILLER}": ["CC-BY-NC-SA-4.0"],
        "// SPDX-License-Identifier: GPL-2.0\nCopyright 1999 Example Ltd. All rights reserved.": [
            "All-Rights-Reserved",
            "GPL-2.0",
        ],
        "She was licensed under the new driving rules, and all rights of way were reserved.": [],
        "Released under the Invented License.": [],
    }
    texts = [*cases, *EDGE_CASE_TEXTS]
    rows = (
        scan_licenses(
            add_conflicting_columns(make_documents_df(spark, texts), "License", "dice")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in rows] == [cases.get(text, []) for text in texts]
    assert all(
        (row.license is None) == (row.dice is None) == (not row.licenses)
        for row in rows
    )


def test_detects_wrapped_license_without_surrounding_blank_lines(spark):
    templates = build_default_templates()
    wrapped = (
        textwrap.fill(template.text, 40, break_long_words=False)
        for template in templates
    )
    texts = [f"{FILLER}\n{textwrap.indent(lines, '# ')}\n{FILLER}" for lines in wrapped]
    matches_df = scan_licenses(make_documents_df(spark, texts)).orderBy("doc_id")
    assert matches_df.select("license", "dice").collect() == [
        (template.license, 1) for template in templates
    ]


def test_detects_both_licenses_when_concatenated(spark):
    notices = {
        "MIT": MIT,
        "ISC": ISC,
        "Apache-2.0": APACHE_NOTICE,
        "MPL-2.0": MPL_NOTICE,
        "Unlicense": UNLICENSE_TEXT,
    }
    notices["BSD-2-Clause"] = f"{BSD_CONDITIONS} {BSD_WARRANTY}"
    pairs = list(permutations(notices, 2))
    wrapped = (
        textwrap.fill(" ".join(map(notices.get, pair)), 40, break_long_words=False)
        for pair in pairs
    )
    texts = [f"{FILLER}\n{textwrap.indent(lines, '# ')}\n{FILLER}" for lines in wrapped]
    matches_df = scan_licenses(make_documents_df(spark, texts)).orderBy("doc_id")
    assert matches_df.select("licenses", "dice").collect() == [
        (sorted(pair), 1) for pair in pairs
    ]


def test_detects_multi_paragraph_license_with_custom_copyright_holder(spark):
    endorsement = BSD_ENDORSEMENT.replace(
        "the copyright holder", "Example Widget Works"
    )
    clauses = re.sub(r"\n(?=\d)", "\n\n", f"{BSD_CONDITIONS}\n{endorsement}")
    (row,) = scan_licenses(
        make_documents_df(spark, ["\n\n".join([FILLER, clauses, BSD_WARRANTY, FILLER])])
    ).collect()
    assert row.licenses == ["BSD-3-Clause"] and 0.95 < row.dice < 1


def test_pruning_preserves_all_matches(spark):
    rng, words = random.Random(2), random_words(3, 60)
    templates = [
        LicenseTemplate(f"own-{size}", "own", " ".join(words[:size]))
        for size in (3, 5, 9, 16, 31, 50)
    ]
    texts = [
        " ".join(words[rng.randrange(4) : rng.randrange(2, 61)]) for _ in range(300)
    ]
    best_scores = [
        max(dice(text, template.text) for template in templates) for text in texts
    ]
    rows = (
        scan_licenses(make_documents_df(spark, texts), templates)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.dice for row in rows] == [
        approx(score) if score >= 0.8 else None for score in best_scores
    ]


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark):
    matches_df = license_matches(spark, data_folder("sf0.01"))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        matches_df._jdf.queryExecution().executedPlan().toString(),
    )
    expected_ids = {
        row["doc_id"]
        for row in read_sample_rows("documents")
        if re.search("Licens|rights reserved", row["text"])
    }
    assert (
        expected_ids
        and {row.doc_id for row in matches_df.collect() if row.license} == expected_ids
    )


def test_empty_input_returns_no_matches(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []

"""Tests for license detection, including notice wordings not seen during training.

The notices and the surrounding texts are synthetic test data.
"""

import random
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
    stored,
    with_conflicting_columns,
)
from textvane.llm import queries
from textvane.llm.learning import Calibration
from textvane.llm.license_templates import Templates
from textvane.llm.licenses import fit_licenses, scan_licenses, split_paragraphs

UNSEEN_NOTICES = {
    "This project is licensed under the MIT license; see LICENSE for details.": "MIT",
    "Copyright 2020 Acme. All rights reserved. Licensed under the MIT License.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 (see the NOTICE file).": "Apache",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "Foo is distributed under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "Text is available under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Photos are licensed under CC BY 4.0.": "CC-BY",
    "Slides licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided": "BSD",
    "© 2024 Acme Ltd. ALL RIGHTS RESERVED": "proprietary",
    "License: MIT": "MIT",
    "This code is not licensed under the MIT License.": "unknown",
    "It is no longer distributed under the Apache License, Version 2.0.": "unknown",
    "Many people prefer the GNU General Public License, version 3.": "unknown",
    "Licensed under the Frobnicator License.": "unknown",
    "The Apache helicopter was shown to the general public.": "unknown",
    "She lost her license, and all her rights to the reserved seat.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    corpus = (
        [generate_prose(40, n) for n in range(50)]
        + ["Released under the MIT License."] * 50
        + EDGE_CASE_TEXTS
    )
    return fit_licenses(with_conflicting_columns(create_documents_df(spark, corpus)))


def test_split_paragraphs_joins_wrapped_lines():
    texts = pa.array(["one\ntwo.\r\nthree\n \nfour!\n\n", "", "\n\nfive"])
    assert split_paragraphs(texts).to_pylist() == [
        ["one two.", "three", "four!"],
        [],
        ["five"],
    ]


def test_classifies_unseen_notices_by_family_or_as_unknown(spark, model):
    texts = [
        f"{generate_prose(27, 0)}\n{notice}\n\n{generate_prose(27, 1)}"
        for notice in UNSEEN_NOTICES
    ]
    actual = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, texts), model).select(
            "doc_id", "license"
        )
    )
    assert {
        notice: family for notice, (_, family) in zip(UNSEEN_NOTICES, actual)
    } == UNSEEN_NOTICES


def test_classifies_full_license_texts(spark, model):
    families = {
        "GPL": "GPL",
        "LGPL": "LGPL",
        "Apache": "Apache",
        "MPL": "MPL",
        "BSD": "BSD",
        "CC0": "public-domain",
    }
    if not (files := sorted(Path("/usr/share/common-licenses").glob("*"))):
        pytest.skip("this system has no folder of licence texts")
    actual = collect_by_doc_id(
        scan_licenses(
            create_documents_df(spark, [file.read_text() for file in files]), model
        )
    )
    expected = {
        file.name: families.get(file.name.split("-")[0], "unknown") for file in files
    }
    assert {
        file.name: actual[doc_id].license for doc_id, file in enumerate(files)
    } == expected


def test_reports_dual_licenses_and_aggregates_evidence_per_document(spark, model):
    gpl = "Released under the GNU General Public License, version 2.\n"
    mit = "Released under the MIT License.\n"
    texts = [
        "SPDX-License-Identifier: MIT OR Apache-2.0",
        "Licensed under the Apache License, Version 2.0 or the MIT License, at your option.",
        mit + gpl + gpl,
        mit + gpl,
        gpl + mit,
    ]
    actual = [
        row[2]
        for row in collect_sorted_rows(
            scan_licenses(create_documents_df(spark, texts), model)
        )
    ]
    assert [set(families) for families in actual[:2]] == [
        {"MIT", "Apache"}
    ] * 2 and actual[2] == ["GPL", "MIT"]
    tied_model = replace(model, calibration=Calibration(np.zeros(1), 0.0))
    assert [
        row[1]
        for row in collect_sorted_rows(
            scan_licenses(create_documents_df(spark, texts[3:]), tied_model)
        )
    ] == ["MIT", "GPL"]


def test_features_and_similarities_match_brute_force():
    templates = Templates({"one": ["a b ... c", "d e a"], "two": ["a b c ... e d"]})
    # Weighted n-grams of each template. "a b" occurs in both families, so it gets a quarter of the weight of "b c".
    ngrams = [
        [[("a b", 1 / 3), ("c", 2 / 3)], [("d e", 0.5), ("e a", 0.5)]],
        [[("a b", 1 / 15), ("b c", 4 / 15)]],
    ]
    ngrams[1][0].append(("e d", 2 / 3))
    rng = random.Random(0)
    texts = [
        rng.choices("abcdex", [1, 1, 1, 1, 1, n % 5], k=rng.randrange(30))
        for n in range(300)
    ]

    def score_best_alignment(words, template):
        starts = [
            [
                None,
                *(i for i in range(len(words)) if " ".join(words[i:]).startswith(ng)),
            ]
            for ng, _ in template
        ]
        alignments = (
            [(i, w) for i, (_, w) in zip(row, template) if i is not None]
            for row in product(*starts)
        )
        in_order = (
            matches
            for matches in alignments
            if all(0 < b[0] - a[0] <= 12 for a, b in zip(matches, matches[1:]))
        )
        return max(sum(w for _, w in matches) for matches in in_order)

    paragraphs = pa.array(map(" ".join, texts))
    expected = [
        max(score_best_alignment(words, template) for template in family)
        for words in texts
        for family in ngrams
    ]
    np.testing.assert_allclose(
        templates.similarities(paragraphs, *np.indices((300, 2)).reshape(2, -1)),
        expected,
    )
    vocabulary = {*"abcde", "a b", "b c", "d e", "e a", "c e", "e d"}
    expected_counts = [
        len(vocabulary & {*words, *map(" ".join, zip(words, words[1:]))})
        for words in texts
    ]
    assert (
        np.bincount(templates.features(paragraphs)[0], minlength=300).tolist()
        == expected_counts
    )


def test_prediction_requires_template_confirmation(spark, model):
    docs = create_documents_df(
        spark, ["All rights reserved.\nCode: GNU Affero General Public License"]
    )
    (lenient,), (strict,) = (
        scan_licenses(docs, model, min_similarity=threshold).collect()
        for threshold in (0.5, 1.0)
    )
    assert [
        (notice.paragraph, notice.family, notice.confirmed) for notice in strict.notices
    ] == [
        (0, "proprietary", True),
        (1, "AGPL", False),
    ]
    assert (lenient.license, strict.license) == ("AGPL", "proprietary")


def test_scans_full_text_and_labels_edge_cases_unknown(spark, model):
    text_with_trailing_notice = f"{EDGE_CASE_TEXTS[-1]} Released under the ISC License"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text_with_trailing_notice), (3, "one")]
    scanned = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert len(scanned) == len(rows)
    no_notice_result = ("unknown", [], None, None, [])
    assert [
        (row.doc_id, row.license) for row in scanned if row[1:] != no_notice_result
    ] == [(None, "ISC")]


def test_fits_custom_families_on_empty_corpus(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_licenses(
        empty_df,
        {
            "house": ["For use inside the house only"],
            "garden": ["Free to plant in any garden"],
        },
    )
    assert (
        scan_licenses(
            create_documents_df(spark, ["Seeds: free to plant in any garden."]), model
        )
        .first()
        .license
        == "garden"
    )
    assert scan_licenses(empty_df, model).collect() == []


def test_license_scan_query_detects_corpus_licenses(spark, small_dir):
    markers = {
        "MIT Lic": "MIT",
        "Apache": "Apache",
        "GNU Gen": "GPL",
        "BY-NC": "CC-BY-NC",
        "All rights": "proprietary",
    }
    expected = {
        doc_id: next(
            (family for marker, family in markers.items() if marker in text), "unknown"
        )
        for doc_id, text in stored(small_dir, "documents", "text").items()
    }
    assert {
        doc_id: row.license
        for doc_id, row in collect_by_doc_id(
            queries.license_scan(spark, small_dir)
        ).items()
    } == expected

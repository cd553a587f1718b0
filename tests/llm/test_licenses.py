import re
import textwrap

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    count_ids,
    get_executed_plan,
    generate_text,
)
from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus
from tillbook.llm.licenses import (
    LicenseClassifier,
    scan_licenses,
    train_license_classifier,
)

# Synthetic examples, worded differently from the classifier's training paragraphs.
HELD_OUT = {
    "You may use my little parser under the MIT license, if you wish.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it.': "Apache",
    "Our firmware is offered under GPLv2 only.": "GPL",
    "These bindings come under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is provided under the GNU Affero General Public License.": "AGPL",
    "Photo by A. Nonym, shared under CC BY 2.0.": "CC-BY",
    "All maps here are shared under a CC BY-SA 2.5 licence.": "CC-BY-SA",
    "Course notes, made available under CC BY-NC 2.0.": "CC-BY-NC",
    "Lecture slides, made available under CC BY-NC-SA 2.0.": "CC-BY-NC-SA",
    "Open access under a Creative Commons Attribution-NonCommercial-NoDerivatives licence.": (
        "CC-BY-NC-ND"
    ),
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Copyright 2031 Nobody Ltd. ALL RIGHTS RESERVED.": "all-rights-reserved",
    "I hereby place these sounds under CC0.": "public-domain",
    "This tool is not licensed under the GPL.": None,
    "Licensed under the Frobnicator Shareware License.": None,
    "The pilot's license was issued in the year they left MIT.": None,
    "Apache helicopters flew over the public square.": None,
    "All tables are reserved, and guests have the same rights.": None,
    "The bridge was built under a public contract.": None,
}


@pytest.fixture(scope="module")
def classifier():
    return LicenseClassifier([generate_text(n, 40) for n in range(300)])


def test_classifies_held_out_paragraphs(spark, classifier):
    scanned_df = scan_licenses(documents(spark, enumerate(HELD_OUT)), classifier)
    predictions = [row.families for row in scanned_df.orderBy("doc_id").collect()]
    expected = [[family] if family else [] for family in HELD_OUT.values()]
    mismatches = [
        (text, pred)
        for text, pred, label in zip(HELD_OUT, predictions, expected)
        if pred != label
    ]
    assert len(mismatches) <= 1, mismatches
    assert "Exchange" not in get_executed_plan(scanned_df)


def test_ordinary_text_has_low_license_probability(classifier):
    probabilities = classifier.probabilities(
        [generate_text(n, 60) for n in range(900, 950)]
    )
    assert probabilities.sum(axis=1).max() < 0.02


def test_finding_offsets_match_source_paragraphs(spark, classifier):
    mit_grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in it.'
    )
    wrapped = textwrap.fill(mit_grant, 40)
    embedded = f"{'lorem ipsum ' * 3000}All rights reserved. Dolor."
    text = f"Première ligne 🙂.\n{wrapped}\n{generate_text(1, 90_000).rstrip('.')}.\n{embedded}"
    (row,) = scan_licenses(documents(spark, [(1, text)]), classifier).collect()
    assert row.families == ["MIT", "all-rights-reserved"]
    assert [
        text[finding.start : finding.start + finding.n_chars]
        for finding in row.findings
    ] == [wrapped, embedded]


def test_detects_multiple_licenses_in_one_paragraph(spark, classifier):
    # Synthetic license header.
    header = (
        "Copyright 2031 Nobody Ltd. All rights reserved. The code is released under the MIT "
        "License. Licensed under the Apache License, Version 2.0. All rights reserved."
    )
    (row,) = scan_licenses(documents(spark, [(1, header)]), classifier).collect()
    assert row.families == ["Apache", "MIT", "all-rights-reserved"]
    assert [finding.paragraph for finding in row.findings] == [0, 0, 0]


def test_prediction_without_template_match_is_unconfirmed(classifier):
    ((_, finding),) = classifier.findings(
        ["Redistribution of source code in binary forms: BSD."]
    )
    assert (finding["family"], finding["confirmed"]) == ("BSD", False)


def test_edge_case_rows_and_empty_input_have_no_findings(odd_docs, no_docs):
    rows = scan_licenses(odd_docs, train_license_classifier(odd_docs)).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_TEXTS)
    assert not any(row.families or row.findings for row in rows)
    assert scan_licenses(no_docs, train_license_classifier(no_docs)).collect() == []


def test_detects_all_corpus_notices_without_false_positives(spark, corpus):
    patterns = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "all-rights-reserved": "All rights reserved",
    }
    findings_df = queries.license_findings(spark, corpus).join(
        read_corpus(spark, corpus), "doc_id"
    )
    for row in findings_df.collect():
        assert row.families == [
            family
            for family, pattern in patterns.items()
            if re.search(pattern, row.text)
        ]

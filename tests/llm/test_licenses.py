from __future__ import annotations

import re
from itertools import product

import pytest

from swapmill.llm import licenses, queries
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text

# Synthetic license notices and hard negatives, using wordings held out from model training.
_LICENSE_NAMES = {
    "MIT": "MIT license",
    "Apache": "Apache License 2.0",
    "BSD": "BSD license",
    "ISC": "ISC license",
    "GPL": "GNU General Public License v3",
    "LGPL": "GNU Lesser General Public License v2.1",
    "AGPL": "GNU Affero General Public License",
    "MPL": "Mozilla Public License 2.0",
    "EPL": "Eclipse Public License 1.0",
    "CC0": "CC0 waiver",
    "CC-BY": "CC-BY 3.0 licence",
    "CC-BY-SA": "Creative Commons Attribution-ShareAlike 3.0 Unported",
    "CC-BY-NC": "CC BY-NC 2.5",
    "CC-BY-NC-ND": "CC-BY-NC-ND",
}
_NOTICE_TEMPLATES = (
    "Our photographs are licensed under the {}, unless noted otherwise.",
    "// (c) 2019 Somebody. RELEASED UNDER\n// THE {}",
    "The dataset is made available under the terms of the {}; enjoy!",
)
_HELD_OUT_NOTICES = [
    (family, template.format(name))
    for (family, name), template in product(_LICENSE_NAMES.items(), _NOTICE_TEMPLATES)
]
_HELD_OUT_NOTICES += [
    ("proprietary", "© 2020 Some Firm Ltd. All Rights Reserved"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"
        " provided that the following conditions\nare met:",
    ),
    ("unknown", "Licensed under the Lighthouse Community License."),
    ("unknown", "The pub lost its license and the general public was sad."),
    ("unknown", "MIT released a report under a new name."),
    ("unknown", "The Apache helicopter, version 2, was distributed to all units."),
    ("unknown", "All seats are reserved, and civil rights matter."),
]


@pytest.fixture(scope="module")
def scanned(spark, odd_documents):
    extra_rows = [
        (1000 + i, f"{random_text(i, 30)}.\n{text}")
        for i, (_, text) in enumerate(_HELD_OUT_NOTICES)
    ]
    mit_notice = "Released under the MIT License.\n"
    proprietary_notice = "All rights reserved.\n"
    extra_rows += [
        (900, f"{random_text(1, 50_000)}.\n{mit_notice}"),
        (901, mit_notice + mit_notice),
    ]
    extra_rows += [
        (902, mit_notice),
        (902, proprietary_notice),
        (None, proprietary_notice),
    ]
    documents_df = odd_documents.unionByName(
        make_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    result_df = licenses.scan_licenses(documents_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    plan += (
        licenses.extract_candidate_paragraphs(documents_df.limit(0))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert not re.search("EvalPython|InPandas|InArrow", plan)
    rows = result_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def test_classifies_held_out_notices_without_false_positives(scanned):
    pairs = [
        (family, scanned[1000 + i].license)
        for i, (family, _) in enumerate(_HELD_OUT_NOTICES)
    ]
    assert [pair for pair in pairs if pair[1] not in (pair[0], "unknown")] == []
    assert sum(family == predicted for family, predicted in pairs) >= 0.95 * len(pairs)


def test_handles_edge_case_rows(scanned):
    assert {
        scanned[doc_id].license for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None
    } == {"unknown"}
    assert (scanned[900].license, scanned[900].paragraph, scanned[901].paragraph) == (
        "MIT",
        1,
        0,
    )
    assert (scanned[902].licenses, scanned[None].license) == (
        ["MIT", "proprietary"],
        "proprietary",
    )


def test_probabilities_are_calibrated_with_empty_corpus(spark, no_documents):
    model = licenses.train_model(
        spark, licenses.extract_candidate_paragraphs(no_documents), 100
    )
    documents_df = make_documents_df(
        spark, enumerate(text for _, text in _HELD_OUT_NOTICES)
    )
    rows = licenses.classify(
        licenses.extract_candidate_paragraphs(documents_df), model
    ).collect()
    accuracy = sum(
        row.family == _HELD_OUT_NOTICES[row.doc_id][0] for row in rows
    ) / len(rows)
    assert sum(row.probability for row in rows) / len(rows) == pytest.approx(
        accuracy, abs=0.1
    )


def test_empty_input_returns_empty_result(no_documents):
    assert licenses.scan_licenses(no_documents).isEmpty()


def test_query_detects_licenses_in_sample_data(spark, sample_dir, sample_rows):
    markers = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "GNU General Public License",
    }
    markers |= {"CC-BY-NC": "CC BY-NC", "proprietary": "All rights reserved"}
    licenses_by_id = {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, sample_dir).collect()
    }
    for doc_id, text in sample_rows:
        expected_families = [
            family for family, marker in markers.items() if marker in text
        ]
        if expected_families or not re.search("(?i)licen|reserved", text):
            assert licenses_by_id[doc_id] == ",".join(sorted(expected_families))
    assert set(markers) <= set(licenses_by_id.values())

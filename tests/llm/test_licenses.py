"""Tests for license detection, using synthetic notices with wording that is not in the catalog."""

import pytest
from pyspark.sql import functions as F

from flightmart.llm import queries
from flightmart.llm.licenses import (
    generate_catalog_examples,
    classify_paragraphs,
    find_license_notices,
    train_license_model,
)
from tests.compare import rows
from tests.llm.corpus import collect_by_id, documents, generate_text, read_sample_texts

HELD_OUT_LICENSE_TEXTS = {
    "All code in this folder falls under the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software or data": "MIT",
    "We offer the toolkit under the Apache License 2.0.": "Apache",
    "Covered by a BSD 3-Clause agreement.": "BSD",
    "Share it as the GNU General\nPublic License allows.": "GPL",
    "The library comes with the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server uses the GNU Affero General Public License.": "AGPL",
    "This form is subject to the Mozilla Public License, v. 2.0.": "MPL",
    "Photo: CC BY 2.0": "CC-BY",
    "Map data (CC BY-SA 3.0)": "CC-BY-SA",
    "Reuse needs credit: Creative Commons Attribution-NonCommercial 4.0.": "CC-BY-NC",
    "(c) 1999 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "Released under the Purple Walrus License.": None,
    "My driving license has expired, and the general public is safer for it.": None,
    "Sie kam mit dem Rad.": None,
    "An Apache helicopter landed.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(generate_catalog_examples(spark))


def test_classifies_held_out_notices(spark, model):
    texts = [
        f"{generate_text(30, i)}.\n{notice}\n\n{generate_text(30, -i)}"
        for i, notice in enumerate(HELD_OUT_LICENSE_TEXTS)
    ]
    actual = collect_by_id(
        find_license_notices(documents(spark, texts), model), "position", "family"
    )
    assert actual == {
        i: (1, family)
        for i, family in enumerate(HELD_OUT_LICENSE_TEXTS.values())
        if family
    }


def test_reports_each_family_once_for_multi_license_notices(spark, model):
    families_by_notice = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "Use it under the Mozilla Public License or the GNU Lesser General Public License.": [
            "LGPL",
            "MPL",
        ],
        "Under the GNU General Public License, version 2, or any later GNU General Public License.": [
            "GPL"
        ],
        "Text under CC BY-SA 4.0 or a commercial license.": ["CC-BY-SA"],
        "Bring a driving license or an Apache helicopter.": [],
    }
    actual = rows(
        find_license_notices(documents(spark, list(families_by_notice)), model),
        "doc_id",
        "family",
    )
    assert actual == [
        (i, family)
        for i, families in enumerate(families_by_notice.values())
        for family in families
    ]


def test_probabilities_are_calibrated_on_held_out_examples(spark, model):
    held_out_df = generate_catalog_examples(spark, 8000).subtract(
        generate_catalog_examples(spark)
    )
    held_out_df = held_out_df.select(
        F.col("family").alias("truth"), F.col("paragraph").alias("example"), "paragraph"
    )
    predictions_df = classify_paragraphs(held_out_df, ["truth", "example"], model)
    is_correct = (F.col("family") == F.col("truth")).cast("int")
    calibration_df = predictions_df.groupBy(F.col("family") == "unknown").agg(
        F.avg(is_correct), F.avg("probability")
    )
    for _, accuracy, confidence in calibration_df.collect():
        assert accuracy > 0.97 and abs(accuracy - confidence) < 0.03


def test_handles_edge_case_rows(spark, model):
    mit = "Released under the MIT License."
    proprietary = "All rights reserved."
    texts = [
        None,
        "",
        "\n\n",
        f"{generate_text(200_000, 0)} {mit}",
        f"{mit}\r\n{proprietary}",
        mit,
        mit,
        mit,
    ]
    notices_df = find_license_notices(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, 5, None]), model
    )
    expected = [(3, 0, "MIT"), (4, 0, "MIT"), (4, 1, "proprietary"), (5, 0, "MIT")]
    assert rows(notices_df, "doc_id", "position", "family") == expected
    assert find_license_notices(documents(spark, []), model).collect() == []


def test_sample_corpus_matches_phrase_search(spark, sample_dir):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = read_sample_texts(sample_dir)
    expected = {
        doc_id: [family for family in phrases if phrases[family] in text]
        for doc_id, text in texts.items()
    }
    assert collect_by_id(
        queries.license_scan(spark, sample_dir), "licenses"
    ) == expected and any(expected.values())

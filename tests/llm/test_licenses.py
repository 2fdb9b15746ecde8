import math
import re
from dataclasses import replace

import pytest

from ironferry.llm import jobs
from ironferry.llm.licenses import (
    default_examples,
    fit_license_model,
    default_templates,
    license_findings,
)
from tests.llm.support import (
    corpus,
    get_physical_plan,
    generate_text,
    read_sample_texts,
    table,
)
from tests.support import assert_same_rows, collect_rows

# None of these texts appears in the training set.
HELD_OUT = {
    "The photos on this page are licenced and available under CC BY-SA 4.0, unless noted.": "cc-by-sa",
    "Our code is RELEASED UNDER THE MIT LICENCE; see the file for details": "mit",
    "// SPDX-License-Identifier: Apache-2.0 WITH an exception": "apache",
    "Copyright 2031 Example Press. All rights reserved worldwide.": "proprietary",
    "The plugin is distributed under the terms of the GNU Lesser General Public License, as before.": "lgpl",
    "# This tool is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
    "Public License as published by\n# the Free Software Foundation, either version 2 of the License.": "gpl",
    "This data is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "This work is licensed under the Frobnicator Community License.": None,
    "The pub lost its license, and the general public was not amused.": None,
    "Er kam mit dem Zug und ging mit uns.": None,
    "Apache trails run under the cliffs; all rights of way are marked.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(default_examples(spark), default_templates(spark))


def confirmed(spark, model, rows) -> list[tuple]:
    results = license_findings(corpus(spark, rows), model).collect()
    return [
        (
            doc_id,
            [
                (finding.paragraph, finding.family)
                for finding in findings
                if finding.confirmed
            ],
        )
        for doc_id, findings in results
    ]


def test_detects_all_sample_licenses_without_python_udfs(spark, sample_dir):
    phrases = {
        "apache": "apache license",
        "cc-by-nc": "cc by-nc",
        "gpl": "gnu general",
        "mit": "the mit license",
        "proprietary": "all rights reserved",
    }
    result_df = jobs.scan_licenses(spark, sample_dir)
    texts = read_sample_texts(sample_dir)
    expected = [
        (n, [family for family in phrases if phrases[family] in text.lower()])
        for n, text in texts.items()
    ]
    rows = collect_rows(result_df.select("doc_id", "families", "license"))
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        license_name in (families or ["unknown"]) for _, families, license_name in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_classifies_held_out_notices_without_false_positives(spark, model):
    expected = [
        (n, [(0, family)] if family else [])
        for n, family in enumerate(HELD_OUT.values())
    ]
    assert_same_rows(confirmed(spark, model, enumerate(HELD_OUT)), expected)


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    [row] = license_findings(
        corpus(spark, {1: "affero agpl gnu affero, agplv3 affero general"}), model
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("agpl", False)
    ]


def test_handles_null_empty_long_and_duplicate_documents(spark, model):
    long_text = "\n".join(
        [
            generate_text(100_000, 1),
            "",
            "Released under the MIT License.\r",
            generate_text(9, 2),
            "All rights reserved.",
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n?"),
        (None, long_text),
        (4, "Licensed under GPLv3."),
        (4, "Licensed under GPLv3."),
    ]
    expected = [
        (1, []),
        (2, []),
        (3, []),
        (None, [(2, "mit"), (4, "proprietary")]),
        *[(4, [(0, "gpl")])] * 2,
    ]
    assert_same_rows(confirmed(spark, model, rows), expected)
    assert confirmed(spark, model, []) == []


def test_training_requires_at_least_one_license_family(spark):
    invalid_df = table(
        spark,
        [("unknown", "Plain text."), (None, "Text."), ("mit", None)],
        "family string, text string",
    )
    with pytest.raises(ValueError, match="no licence family"):
        fit_license_model(invalid_df, invalid_df)


def test_handles_restrictions_negations_and_multiple_licenses_per_paragraph(
    spark, model
):
    cases = {
        "Released under the MIT License. The images are licensed under CC BY-NC 4.0.": [
            "cc-by-nc",
            "mit",
        ],
        "The code is licensed under MIT and the data is available under CC BY-SA 2.5.": [
            "cc-by-sa",
            "mit",
        ],
        "This work is licensed under CC BY-ND 3.0.": ["cc-by-nd"],
        "This work is licensed under CC BY-NC 3.0.": ["cc-by-nc"],
        "This work is licensed under CC BY 2.0.": ["cc-by"],
        "License: MIT": ["mit"],
        "MIT OR GPL-3.0": ["gpl", "mit"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["apache", "mit"],
        "Released under the MIT License. Do not remove this notice.": ["mit"],
        "This project is not licensed under the MIT License.": [],
        "It isn't available under GPL-2.0 or MIT.": [],
        "Licensed under the MIT License, for non-commercial use.": [],
        "She got her license at Harvard or MIT.": [],
    }
    actual = [
        sorted(family for _, family in findings)
        for _, findings in sorted(confirmed(spark, model, enumerate(cases)))
    ]
    assert dict(zip(cases, actual)) == cases


def test_assigns_most_restrictive_license_to_document(spark, tmp_path):
    corpus(spark, {1: "Licensed under MIT.\nLicense: CC BY-NC"}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(jobs.scan_licenses(spark, str(tmp_path)).select("license")) == [
        ("cc-by-nc",)
    ]


def test_probabilities_and_similarities_match_reference_implementation(spark, model):
    weights = {
        ngram: row for bucket in model.weights for ngram, row in (bucket or {}).items()
    }
    texts = [
        text
        for text, family in HELD_OUT.items()
        if family and not re.search(r"[;\n]|\. [A-Z]| and ", text)
    ]
    for doc_id, [finding] in license_findings(
        corpus(spark, enumerate(texts)), model
    ).collect():
        words = re.findall("[a-z]+", texts[doc_id].lower())
        bigrams = set(map(" ".join, zip(words, words[1:])))
        weight_rows = [
            weights[ngram] for ngram in (bigrams | set(words)) & weights.keys()
        ]
        odds = dict(
            zip(
                model.families,
                (math.exp(sum(terms)) for terms in zip(model.biases, *weight_rows)),
            )
        )
        family = max(odds, key=odds.get)
        template_bigram_sets = [
            set(template["bigrams"]) for template in model.templates[family]
        ]
        similarity = max(
            len(template & bigrams) / min(len(template), max(len(bigrams), 8))
            for template in template_bigram_sets
        )
        assert finding.family == family and len(texts) >= 3
        assert finding[2::2] == pytest.approx(
            (odds[family] / (1 + sum(odds.values())), similarity)
        )


def test_ties_resolve_to_first_family_and_sampling_preserves_templates(spark, model):
    uniform_weights = [1.0] * len(model.families)
    tied_model = replace(
        model,
        weights=[
            bucket and dict.fromkeys(bucket, uniform_weights)
            for bucket in model.weights
        ],
        biases=uniform_weights,
    )
    [row] = license_findings(corpus(spark, {1: "Licensed"}), tied_model).collect()
    assert [finding.family for finding in row.findings] == ["agpl"]
    assert (
        fit_license_model(
            default_examples(spark), default_templates(spark), max_examples=3
        ).templates
        == model.templates
    )

"""Test that license notices are detected at any position and distinguished from similar ones."""

import math
import re
from itertools import pairwise
from random import Random

import pytest

from reelyard.llm import jobs, licenses
from reelyard.llm.license_templates import TEMPLATE_SCHEMA, TEMPLATES
from reelyard.llm.tables import read_table
from reelyard.operators.frames import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose, write
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, settings


@pytest.fixture(scope="module")
def templates(spark):
    invalid_templates = [(None, "ba ke lo"), ("Short", "ba ke"), ("Blank", None)]
    return literal_frame(
        spark, [*TEMPLATES, *TEMPLATES[:2], *invalid_templates], TEMPLATE_SCHEMA
    )


def _scan(spark, texts, templates):
    result_df = licenses.scan_licenses(documents(spark, enumerate(texts)), templates)
    return [row[1:] for row in sorted(result_df.collect())]


@pytest.mark.parametrize("changed", [{}, NO_COALESCE_OR_BROADCAST_CONF])
def test_detects_every_template_at_any_position(spark, templates, monkeypatch, changed):
    monkeypatch.setattr(licenses, "SMALL_INDEX_BYTES", 0)
    paddings = [(0, 0), (1, 0), (2, 7), (3, 1), (0, 9), (80, 0)]
    texts = [
        f"{random_prose(a, a)}\n{t.upper()} {random_prose(b, b)}"
        for _, t in TEMPLATES
        for a, b in paddings
    ]
    with settings(spark, changed):
        actual = _scan(spark, texts, templates)
    assert actual == [([name], 1) for name, _ in TEMPLATES for _ in paddings]


def test_requires_matching_license_name_and_version(spark, templates):
    cases = {
        "Licensed under the GNU Affero General Public License, version 3.": [
            "AGPL-3.0"
        ],
        "Licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
        "Licensed under the GNU General Public License, version 9.": [],
        "It is subject to the terms of the Mozilla Public License, v. 1.1.": [
            "MPL-1.1"
        ],
        "Apache License\n  Version 2.0, January 2004\n\nTERMS AND CONDITIONS": [
            "Apache-2.0"
        ],
        "Licensed under the Apache License, Version 2.5": [],
        "// SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0-only"],
    }
    assert [detected for detected, _ in _scan(spark, cases, templates)] == list(
        cases.values()
    )


def _best_containment(template, text):
    """Return the highest fraction of the template's bigrams in any sliding window of the text."""
    template_bigrams, text_bigrams = (
        list(pairwise(re.findall(r"[^\W_]+", t.lower()))) for t in (template, text)
    )
    window_size = len(template_bigrams) + 2 * (
        math.ceil(len(template_bigrams) * licenses.SLACK) + licenses.STRIDE
    )
    windows = (
        text_bigrams[start : start + window_size] for start in range(len(text_bigrams))
    )
    return max(map(len, map(set(template_bigrams).intersection, windows))) / len(
        set(template_bigrams)
    )


def test_edited_licenses_match_brute_force_scan(spark):
    rng = Random(1)
    names = ("MIT", "BSD-3-Clause", "ISC", "Apache-2.0")
    full_texts = {
        name: max((t for n, t in TEMPLATES if n == name), key=len) for name in names
    }
    texts = []
    for n in range(120):
        # Apply synthetic edits: random word deletions, substitutions and insertions.
        original_words, edit_rate = full_texts[names[n % 4]].split(), n / 800
        options = (
            ["", "ra", f"{word} lo"] if rng.random() < edit_rate else [word]
            for word in original_words
        )
        edited_words = map(rng.choice, options)
        texts.append(
            " ".join([random_prose(n, n % 30), *edited_words, random_prose(-n, 20)])
        )
    containments = [
        {name: _best_containment(full_texts[name], text) for name in names}
        for text in texts
    ]
    expected = [
        [name for name in names if scores[name] >= 0.8] for scores in containments
    ]
    actual = _scan(
        spark, texts, literal_frame(spark, full_texts.items(), TEMPLATE_SCHEMA)
    )
    assert (
        60 < sum(map(len, expected)) < 120
        and [detected for detected, _ in actual] == expected
    )
    assert all(
        score in (None, max(scores.values()))
        for (_, score), scores in zip(actual, containments)
    )


def test_supports_empty_and_custom_template_tables(spark, tmp_path):
    assert _scan(
        spark, [random_prose(1)], literal_frame(spark, [], TEMPLATE_SCHEMA)
    ) == [([], None)]
    custom_templates = literal_frame(
        spark, [("LicenseRef-Made-Up", random_prose(1))], TEMPLATE_SCHEMA
    )
    source = write(
        tmp_path,
        documents=documents(spark, [(1, random_prose(1, 70))]),
        own=custom_templates,
    )
    result_df = jobs.declared_licenses(
        spark, source, template_table=f"{source}/own.parquet"
    )
    assert result_df.first().licenses == "LicenseRef-Made-Up"


def test_handles_edited_fragmented_and_multiple_notices(spark, templates):
    mit_text = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    edited, fragmented, multiple, long_doc, *edge_cases = _scan(
        spark,
        [
            mit_text.replace("any person", "any living person").replace("merge, ", ""),
            f"released under the {random_prose(1)} the MIT license",
            "All rights reserved. Licensed under CC BY-NC 4.0. All rights reserved.",
            random_prose(2, 100_000) + " Released under the MIT License",
            *EDGE_CASE_TEXTS,
        ],
        templates,
    )
    assert edited[0] == ["MIT"] and 0.9 < edited[1] < 1
    assert multiple == (["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"], 1)
    assert long_doc == (["MIT"], 1) and [fragmented, *edge_cases] == [([], None)] * 7


def test_distinguishes_overlapping_and_adjacent_licenses(spark, templates):
    names = "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC"
    bsd2, bsd3, mit, isc = (
        max((t for n, t in TEMPLATES if n == name), key=len) for name in names
    )
    # The copyright holder and the edits are synthetic test data.
    bsd3_with_holder = bsd3.replace("the copyright holder", "Example Widgets")
    cases = {
        bsd2: ["BSD-2-Clause"],
        bsd3: ["BSD-3-Clause"],
        bsd3_with_holder: ["BSD-3-Clause"],
        bsd3.partition("met:")[2]: ["BSD-3-Clause"],
        mit.partition("conditions:")[2]: ["MIT"],
        f"All rights reserved. {bsd2}": [
            "BSD-2-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"{bsd3_with_holder} Released under the MIT License.": ["BSD-3-Clause", "MIT"],
        f"{mit} {isc} {bsd2} {bsd3}": sorted(names),
    }
    assert [detected for detected, _ in _scan(spark, cases, templates)] == list(
        cases.values()
    )


def test_preserves_duplicate_rows_and_null_ids(spark, templates):
    docs = documents(spark, [(None, "Released under the MIT License")] * 2)
    actual = licenses.scan_licenses(docs, templates).collect()
    assert list(map(tuple, actual)) == [(None, ["MIT"], 1)] * 2


def test_matches_substring_search_on_sample_data(spark, sample_data):
    source = str(sample_data / "sf0.01")
    texts = dict(read_table(spark, source, "documents")["doc_id", "text"].collect())
    notices = [(name, re.sub("[{}]", "", notice)) for name, notice in TEMPLATES]
    expected = {
        doc_id: ",".join(sorted({name for name, notice in notices if notice in text}))
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(jobs.declared_licenses(spark, source)["doc_id", "licenses"].collect())
        == expected
    )

"""Test the licence scan against a brute-force comparison of all passages and templates. Documents are synthetic."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from pricewright.llm import queries
from pricewright.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from pricewright.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    run_corpus_sql,
    documents,
    generate_text,
)
from tests.support import get_executed_plan, collect_tuples


def bigrams(text):
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def reference_license_matches(text, threshold, templates=STANDARD_TEMPLATES):
    text_bigrams, best_scores = bigrams(text), {}
    for name, template_text in templates:
        template = bigrams(template_text)
        starts = range(len(text_bigrams))
        passages = [
            text_bigrams,
            *map(bigrams, text.split("\n")),
            *(text_bigrams[start : start + len(template)] for start in starts),
        ]
        dice = max(
            2
            * len(set(passage) & set(template))
            / (len(set(passage)) + len(set(template)))
            for passage in passages
        )
        best_scores[name] = max(dice, best_scores.get(name, 0))
    return sorted(
        ((name, dice) for name, dice in best_scores.items() if dice >= threshold),
        key=lambda pair: (-pair[1], pair[0]),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng, texts = random.Random(2), []
    for i, template in enumerate(STANDARD_TEMPLATES * 2):
        corrupted = " ".join(
            word if rng.random() > 0.08 else "other" for word in template.text.split()
        )
        texts.append(
            rng.choice([" ", "\n"]).join(
                [generate_text(i, i % 4), corrupted, generate_text(-i, i % 9)]
            )
        )
    result = (
        scan_licenses(documents(spark, list(enumerate(texts))), threshold=threshold)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.matches for row in result] == [
        reference_license_matches(text, threshold) for text in texts
    ]
    assert sum(0 < (row.dice or 0) < 1 for row in result) > 10


def test_detects_notice_with_reworded_opening_at_any_position(spark):
    notice = dict(STANDARD_TEMPLATES)["MPL-2.0"].replace(
        "This Source Code Form is", "This file is"
    )
    prefix = generate_text(1, 250)
    suffix = generate_text(2, 250)
    texts = [
        notice + suffix,
        prefix + notice + suffix,
        prefix + notice,
        " ".join((prefix + notice + suffix).split()),
    ]
    result = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in result] == ["MPL-2.0"] * len(texts)
    assert [row.matches for row in result] == [
        reference_license_matches(text, 0.8) for text in texts
    ]


@pytest.mark.parametrize("threshold", [0.2, 0.6, 0.8, 1.0])
def test_finds_best_window_among_repeated_bigrams(spark, threshold):
    templates = [
        LicenseTemplate(f"of {n_words} words", generate_text(-n_words, n_words, 4))
        for n_words in (2, 3, 5, 9, 20)
    ]
    texts = [generate_text(i, i % 60, 3 + i % 4) for i in range(240)]
    docs = documents(spark, list(enumerate(texts)))
    result = (
        scan_licenses(docs, templates, threshold=threshold).orderBy("doc_id").collect()
    )
    assert [row.matches for row in result] == [
        reference_license_matches(text, threshold, templates) for text in texts
    ]


def test_identifies_licenses_regardless_of_formatting(spark):
    template_texts = dict(reversed(STANDARD_TEMPLATES))
    headers = {
        name: textwrap.indent(textwrap.fill(text, 50), " * ")
        for name, text in template_texts.items()
    }
    cases = {
        f"/* Copyright 2020 A. Writer\n{header}\n */\n{generate_text(0, 300)}": name
        for name, header in headers.items()
    }
    cases |= {
        f"{LONG_TEXT} RELEASED under the MIT licence": "MIT",
        "Released under the old bridge, the boat needed no license.": None,
        "We reserved all rights of way.": None,
    }
    result = scan_licenses(documents(spark, list(enumerate(cases)))).orderBy("doc_id")
    assert collect_tuples(result.select("license", "dice")) == [
        (name, name and 1.0) for name in cases.values()
    ]


def test_size_bound_is_inclusive_and_ties_break_by_name(spark):
    templates = [
        LicenseTemplate("second", "a b c d"),
        LicenseTemplate("first", "z a b c"),
    ]
    assert scan_licenses(
        documents(spark, [(1, "a b c")]), templates
    ).first().matches == [("first", 0.8), ("second", 0.8)]


def test_edge_case_rows_and_empty_input(awkward_docs, no_docs):
    assert [row[1:] for row in scan_licenses(awkward_docs).collect()] == [
        (None, None, [])
    ] * len(EDGE_CASE_ROWS)
    assert scan_licenses(no_docs).isEmpty()


def test_query_finds_all_notices_without_python_udfs_or_joins(spark, medium_dir):
    result = queries.document_licenses(spark, medium_dir)
    expected = run_corpus_sql(
        medium_dir,
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)licens|rights reserved')",
    )
    assert set(
        collect_tuples(result.where("license IS NOT NULL").select("doc_id"))
    ) == set(expected)
    assert not re.search("Python|Arrow|Pandas|Join", get_executed_plan(result))

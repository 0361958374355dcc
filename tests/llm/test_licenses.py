from __future__ import annotations

import random
from itertools import pairwise

import pytest

from gradeloom.llm import queries
from gradeloom.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_alphanumeric,
    random_text,
    has_python_udf,
    read_stored_rows,
    with_clashing_columns,
)


def brute_force_template_matches(text, templates, percent):
    """Find matches by comparing the bigrams of every text block with those of every template."""
    words = tokenize_alphanumeric(text)
    stride = max(len(tokenize_alphanumeric(notice)) for _, notice in templates)
    template_bigrams = [
        set(pairwise(tokenize_alphanumeric(notice))) for _, notice in templates
    ]
    matches = []
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride]))
        for index, bigrams in enumerate(template_bigrams):
            overlap = len(block_bigrams & bigrams)
            if bigrams and 100 * overlap >= percent * len(bigrams):
                matches.append(
                    (start, templates[index][0], index, overlap / len(bigrams))
                )
    return sorted(matches)


def brute_force_phrase_positions(text, phrases):
    words = tokenize_alphanumeric(text)
    tokenized_phrases = [
        (label, tokenize_alphanumeric(phrase)) for label, phrase in phrases
    ]
    return sorted(
        (start, label)
        for label, phrase in tokenized_phrases
        for start in range(len(words))
        if phrase and words[start : start + len(phrase)] == phrase
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"t{i % 9}", random_text(rng, rng.randrange(2, 14), 6)) for i in range(12)
    ]
    templates += [
        ("one word", "w1"),
        ("none", ""),
        ("far", "long39998, LONG39999; long0"),
    ]
    phrases = [("twice", "W1 w1"), ("single", "w2"), ("none", "...")]
    texts = [
        random_text(rng, rng.randrange(90), 7) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    actual = collect_by_id(scan_licenses(docs, templates, phrases, percent=percent))
    assert sum(len(row.matches) for row in actual.values()) > 50
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].n_words == len(tokenize_alphanumeric(text))
        assert list(map(tuple, actual[doc_id].matches)) == brute_force_template_matches(
            text, templates, percent
        )
        assert list(map(tuple, actual[doc_id].places)) == brute_force_phrase_positions(
            text, phrases
        )


def test_detects_wrapped_and_modified_notices_with_null_or_duplicate_ids(spark):
    bsd = "# Redistribution and use in source\n# and binary forms, with or without changes"
    rows = [
        (1, bsd),
        (1, bsd),
        (None, "Photo: CC BY-NC 4.0"),
        (2, "He reserved all his rights."),
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    labels = [
        (row.doc_id or 0, {match.label for match in row.matches}) for row in actual
    ]
    assert sorted(labels) == [(0, {"cc-by-nc"}), (1, {"bsd"}), (1, {"bsd"}), (2, set())]


def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert tuple(scan_licenses(documents(spark, [(1, "a b")]), []).first()) == (
        1,
        2,
        [],
        [],
    )


def test_query_finds_all_phrases_and_adds_labels_without_python_udfs(spark, medium_dir):
    result_df = queries.license_labels(spark, medium_dir)
    actual = collect_by_id(result_df)
    for doc in read_stored_rows(medium_dir, "documents"):
        row, positions = actual[doc["doc_id"]], brute_force_phrase_positions(
            doc["text"], queries.LICENSE_PHRASES
        )
        labels = sorted({label for _, label in positions})
        starts = [start for start, _ in positions] or [None]
        assert row[2:6] == (len(positions), starts[0], starts[-1], ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)
    assert any("gpl-3" in row.labels for row in actual.values())
    assert not has_python_udf(result_df)

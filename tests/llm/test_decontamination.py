from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import decontamination, queries
from gradeloom.llm.decontamination import drop_contaminated, with_benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_alphanumeric,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(text, items, window=13):
    """Return the word count, matched word count and matched item IDs by checking every n-gram."""
    words = tokenize_alphanumeric(text)
    matched_positions = set()
    item_ids = set()
    ngram_index = {}
    for item_id, item_words in items:
        size = min(window, len(item_words))
        if size and size not in ngram_index:
            ngram_index[size] = {}
            for pos in range(len(words) - size + 1):
                ngram_index[size].setdefault(tuple(words[pos : pos + size]), []).append(
                    pos
                )
        for start in range(len(item_words) - size + 1 if size else 0):
            for pos in ngram_index[size].get(
                tuple(item_words[start : start + size]), []
            ):
                matched_positions.update(range(pos, pos + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.mark.parametrize("max_window_bytes", [10**6, 400])
def test_overlap_matches_brute_force_with_single_or_multiple_scans(
    spark, max_window_bytes
):
    rng = random.Random(1)
    items = [(i % 11, random_text(rng, rng.randrange(2, 9), 5)) for i in range(14)]
    items += [(20, None), (21, "..."), (None, "long7"), (22, "ÉMILE émile"), items[0]]
    texts = [
        random_text(rng, rng.randrange(40), 5).replace("w1 ", "W1, ") for _ in range(60)
    ] + EDGE_CASE_TEXTS
    overlap_df = with_benchmark_overlap(
        documents(spark, enumerate(texts)),
        documents(spark, items, ITEMS_SCHEMA),
        window=4,
        max_window_bytes=max_window_bytes,
    )
    actual = collect_by_id(overlap_df.select("doc_id", "overlap.*"))
    tokenized_items = [
        (item_id, tokenize_alphanumeric(text)) for item_id, text in items
    ]
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force(
            text, tokenized_items, 4
        )
        for span in row.spans:
            words = tokenize_alphanumeric(text)[
                span.first_word : span.first_word + span.n_words
            ]
            assert tokenize_alphanumeric(text[span.start : span.end]) == words


def test_long_item_is_split_across_automata_without_losing_windows(spark, monkeypatch):
    words = [f"W{i}é" for i in range(3_000)]
    batch_sizes = []
    original_scan = decontamination._scan

    def spy_scan(items, *args):
        batch_sizes.append(sum(len(text) for _, text in items.value))
        return original_scan(items, *args)

    monkeypatch.setattr(decontamination, "_scan", spy_scan)
    docs = documents(
        spark, [(pos, " ".join(words[pos : pos + 13])) for pos in range(len(words))]
    )
    items_df = documents(spark, [(1, ", ".join(words))], ITEMS_SCHEMA)
    hits_df = with_benchmark_overlap(docs, items_df, max_window_bytes=90_000).select(
        "doc_id", "overlap.n_hit"
    )
    assert [row.n_hit for row in sorted(hits_df.collect())] == [13] * (
        len(words) - 12
    ) + [0] * 12
    assert max(batch_sizes) < 0.7 * sum(batch_sizes)


def test_span_offsets_index_original_text_for_questions_and_answers(spark):
    text = "Ça 😀 — WHAT,  is\n2+2?! Perhaps: it's FOUR. Not fourteen."
    items_df = documents(
        spark, [("q1", "What is 2 + 2?", "four")], "name string, q string, a string"
    )
    overlap_df = with_benchmark_overlap(
        documents(spark, [(1, text)]), items_df, "text", "name", ["q", "a"]
    )
    overlap = overlap_df.first().overlap
    assert [text[span.start : span.end] for span in overlap.spans] == [
        "WHAT,  is\n2+2",
        "FOUR",
    ]
    assert overlap.item_ids == ["q1"]


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    rows = [
        (1, "leak" + " ok" * 19),
        (2, "leak" + " ok" * 20),
        (None, None),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, documents(spark, [(1, "leak")], ITEMS_SCHEMA))
    assert clean_df.collect() == docs.collect()[1:]
    assert clean_df.columns == docs.columns


def test_handles_empty_tables_and_invalid_utf8(spark):
    docs = documents(spark, [(1, "a b")])
    items_df = documents(spark, [(1, "a")], ITEMS_SCHEMA)
    assert with_benchmark_overlap(docs.limit(0), items_df).count() == 0
    assert tuple(with_benchmark_overlap(docs, items_df.limit(0)).first().overlap) == (
        2,
        0,
        [],
        [],
    )
    # Deliberately invalid UTF-8.
    malformed_df = docs.withColumn("text", F.expr("string(X'FF2061')"))
    assert with_benchmark_overlap(malformed_df, items_df).select(
        "overlap.n_words", "overlap.n_hit"
    ).first() == (2, 1)
    self_overlap_df = with_benchmark_overlap(
        malformed_df, malformed_df.toDF("item_id", "text")
    )
    assert self_overlap_df.select("overlap.n_hit").first() == (2,)


def test_query_matches_brute_force_on_sample_corpus(spark, medium_dir):
    benchmark = read_stored_rows(medium_dir, "benchmark")
    items = [
        (item["item_id"], tokenize_alphanumeric(item["text"])) for item in benchmark
    ]
    actual = collect_by_id(queries.benchmark_contamination(spark, medium_dir))
    for doc in read_stored_rows(medium_dir, "documents"):
        n_words, n_hit, item_ids = brute_force(doc["text"], items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected = (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        assert actual[doc["doc_id"]][1:6] == expected
    assert any(row.contaminated for row in actual.values())

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from gradeloom.llm import queries, tables
from gradeloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    has_python_udf,
    read_stored_rows,
    with_clashing_columns,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("partitions, rounds_per_shuffle", [(1, 2), (11, 1), (19, 2)])
def test_groups_match_brute_force_for_any_merge_tree(
    spark, partitions, rounds_per_shuffle
):
    rng = random.Random(partitions)
    texts = ["text" + rng.choice(" \t\n") + str(rng.randrange(150)) for _ in range(400)]
    texts += (
        ["hot  copy"] * 200
        + ["Hot copy", " hot copy", "hot copy"]
        + EDGE_CASE_TEXTS * 2
    )
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    docs = with_clashing_columns(documents(spark, rows)).repartition(partitions)
    result_df = exact_duplicates(
        docs, run_length=16, rounds_per_shuffle=rounds_per_shuffle
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(rows)


def test_keeps_one_row_per_group_and_orders_null_ids_last(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (5, "c")]
    result_df = exact_duplicates(documents(spark, rows)).drop("text_sha256")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [
            (5, 5, 3, True),
            (5, 5, 3, False),
            (None, 5, 3, False),
            (None, None, 2, True),
            (None, None, 2, False),
            (5, 5, 1, True),
        ]
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_drop_duplicates_preserves_all_columns_with_string_ids(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", max_broadcast)
    rows = [("b", "x  y"), ("a", "x y"), ("a", "x y"), ("c", None), ("d", "")]
    docs = with_clashing_columns(documents(spark, rows, "doc_id string, text string"))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.collect()) == [docs.collect()[1], docs.collect()[3]]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force_without_python_udfs(spark, medium_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_rows(medium_dir, "documents")
    ]
    result_df = queries.exact_duplicate_groups(spark, medium_dir)
    assert sorted(map(tuple, result_df.collect())) == brute_force(rows)
    assert not has_python_udf(result_df)

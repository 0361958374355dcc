from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from gradeloom.llm import queries, shards
from gradeloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    tokenize_whitespace,
    read_stored_rows,
    with_clashing_columns,
)


def shingles(text, width):
    words = tokenize_whitespace(text)
    return {
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts: dict, width=5, percent=75):
    """Return each document's shingle count and connected component, and each edge's overlap."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }
    component, edges = {doc_id: doc_id for doc_id in shingle_sets}, {}
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            edges[left, right] = overlap
            low, high = sorted((component[left], component[right]))
            component = {
                key: low if root == high else root for key, root in component.items()
            }
    return (
        sorted(
            (doc_id, len(shingle_sets[doc_id]), component[doc_id])
            for doc_id in shingle_sets
        ),
        edges,
    )


def generate_near_duplicates(seed: int) -> dict:
    """Generate near-threshold clusters, an edit chain, boilerplate, duplicates and edge cases."""
    rng = random.Random(seed)
    texts = []
    for length in (6, 30, 60, 120):
        base = random_text(rng, length)
        texts += [apply_random_edits(rng, base, rng.randrange(1, 4)) for _ in range(25)]
        texts += [
            " ".join(base.split()[rng.randrange(length // 3) :]) for _ in range(6)
        ]
    texts.append(random_text(rng, 80))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    boilerplate = random_text(rng, 40)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(1, 20))}" for _ in range(40)
    ]
    texts += [random_text(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)]
    texts += [
        "Just  TWO",
        "just two",
        *rng.sample(texts, 20),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts.append(EDGE_CASE_TEXTS[-1] + " and more")
    return dict(zip(rng.sample(range(-500, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, hot_documents, fan_out", [(5, 75, 16_384, 4_096), (2, 60, 20, 3)]
)
def test_groups_and_edges_match_brute_force(
    spark, configure, width, percent, hot_documents, fan_out
):
    configure({shards.SHARD_ENTRIES_SETTING: 10_000, shards.FAN_OUT_SETTING: fan_out})
    texts = generate_near_duplicates(seed=width)
    docs = with_clashing_columns(documents(spark, texts.items()))
    join = JaccardJoin.of(
        docs, width=width, percent=percent, hot_documents=hot_documents
    )
    groups, edges = brute_force(texts, width, percent)
    assert sorted(map(tuple, join.groups().collect())) == groups

    canonical_ids = {row.original_id for row in join.copies().collect()}
    actual = {
        (row.left_id, row.right_id): row.overlap for row in join.links().collect()
    }
    assert actual == {
        pair: overlap for pair, overlap in edges.items() if set(pair) <= canonical_ids
    }

    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    assert sorted(join.link_counts().collect()) == sorted(
        (key, degrees[key]) for key in texts
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_separate_rows(spark):
    rows = [(7, "a b c d e f g h"), (7, "a b c d e f g h"), (None, "a b c d e f g")]
    rows += [(3, "a b c d e f"), (None, "alone"), (9, None), (9, None)]
    docs = with_clashing_columns(documents(spark, rows))
    assert Counter(map(tuple, JaccardJoin.of(docs).groups().collect())) == Counter(
        [
            (7, 4, 7),
            (7, 4, 7),
            (None, 3, 7),
            (3, 2, 3),
            (None, 1, None),
            (9, 0, 9),
            (9, 0, 9),
        ]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [rows[0], *rows[3:]]
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    base = random_text(rng, 120)
    docs = documents(
        spark, [(doc_id, apply_random_edits(rng, base, 1)) for doc_id in range(600)]
    )
    pair_counts = []
    original_linked = JaccardJoin._linked

    def spy_linked(join, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_linked(join, pairs)

    join = JaccardJoin.of(docs)
    monkeypatch.setattr(JaccardJoin, "_linked", spy_linked)
    assert {row.component_id for row in join.groups().collect()} == {0}
    assert sum(pair_counts) < 5 * 600


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin.of(documents(spark, [])).groups().count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(medium_dir, "documents")
    }
    groups, edges = brute_force(texts)
    assert edges
    assert (
        sorted(map(tuple, queries.near_duplicate_groups(spark, medium_dir).collect()))
        == groups
    )

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gradeloom.llm import queries
from gradeloom.llm.mixing import MixConfig, mix, plan_mix, cyclic_weights
from tests.comparison import executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    has_python_udf,
    tokenize_whitespace,
    read_stored_rows,
    with_clashing_columns,
)

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(
    sizes: dict, weight_cycle=(5, 2, 1), budget_share=1.5, max_copies=2
) -> dict:
    """Allocate the token budget by weight, redistributing the excess from capped sources."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(names)
    }
    targets = {}
    while weights:
        tokens_per_weight = (
            budget_share * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped = [
            name
            for name in weights
            if tokens_per_weight * weights[name] > max_copies * sizes[name]
        ]
        if not capped:
            return targets | {
                name: tokens_per_weight * weight for name, weight in weights.items()
            }
        for name in capped:
            targets[name] = max_copies * sizes[name]
            del weights[name]
    return targets


def assert_meets_targets(plan_by_id: dict, rows) -> None:
    by_source = defaultdict(list)
    for doc_id, text, source in rows:
        assert plan_by_id[doc_id].size == len(tokenize_whitespace(text))
        by_source[source].append(plan_by_id[doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_capped_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-3


def test_plan_meets_targets_regardless_of_row_order(spark):
    rng = random.Random(2)
    sources = ["hot"] * 12 + ["Z", "a", "a", "é", "￮", "😀", "", None, None]
    rows = [
        (n, "word " * rng.randrange(1, 80), rng.choice(sources)) for n in range(900)
    ]
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2000, "", "blank")
    ]
    docs = with_clashing_columns(documents(spark, rows, SOURCED_DOCS_SCHEMA))
    plan_by_id = collect_by_id(plan_mix(docs, queries.MIX_CONFIG))
    assert_meets_targets(plan_by_id, rows)
    repartitioned_plan = collect_by_id(
        plan_mix(docs.repartition(5), queries.MIX_CONFIG)
    )
    assert repartitioned_plan == plan_by_id


def test_sampling_of_null_and_duplicate_ids_is_independent_of_partitioning(
    spark, configure
):
    rng = random.Random(4)
    ids = [None, *range(40)]
    rows = [
        (rng.choice(ids), "word " * rng.randrange(1, 30), "one") for _ in range(200)
    ]
    docs = with_clashing_columns(
        documents(spark, rows + rows[:1] * 100, SOURCED_DOCS_SCHEMA)
    )
    plan = plan_mix(docs, queries.MIX_CONFIG).collect()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    mixed_rows = mix(docs.repartition(3), queries.MIX_CONFIG).collect()
    expected = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(row.text.split())) for row in mixed_rows) == expected
    )


def test_sampling_follows_unequal_inclusion_probabilities(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "'two words' AS text",
        "'s' AS source",
        "array(1, 3, 50)[id % 3] AS worth",
    )
    config = MixConfig(cyclic_weights(1), budget_share=1.6, importance_column="worth")
    plan_by_id = collect_by_id(plan_mix(docs, config))
    assert sum(row.copies for row in plan_by_id.values()) == 9_000 * 1.6
    for group, inclusion_prob in enumerate([0.2, 0.6, 1.0]):
        group_rows = [plan_by_id[doc_id] for doc_id in range(group, 9_000, 3)]
        assert group_rows[0].inclusion == pytest.approx(inclusion_prob)
        assert np.mean([row.copies - 1 for row in group_rows]) == pytest.approx(
            inclusion_prob, abs=0.03
        )


def test_mix_upsamples_full_rows_and_skips_unweighted_sources(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", "kept"),
        (2, "d e f", "unnamed"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (3, None, "kept")], SOURCED_DOCS_SCHEMA)
    )
    weights_df = documents(
        spark, [(None, 1.0), ("kept", 2.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mix(docs, MixConfig(weights_df, budget_share=5.0, max_copies=3))
    assert mixed_df.columns == [*docs.columns, "copy_"]
    expected = Counter((*row, copy) for row in rows[:3] for copy in (1, 2, 3))
    assert Counter((*row[:3], row.copy_) for row in mixed_df.collect()) == expected


def test_mix_matches_plan_without_shuffling_text(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    mixed_df = mix(docs, queries.MIX_CONFIG)
    expected = Counter(
        dict(plan_mix(docs, queries.MIX_CONFIG).select("doc_id", "copies").collect())
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert "hashpartitioning" not in executed_plan(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(documents(spark, [], SOURCED_DOCS_SCHEMA), queries.MIX_CONFIG).count()
        == 0
    )


def test_query_meets_targets_without_python_udfs(spark, medium_dir):
    rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_stored_rows(medium_dir, "documents")
    ]
    plan_df = queries.source_mix(spark, medium_dir)
    assert_meets_targets(collect_by_id(plan_df), rows)
    assert not has_python_udf(plan_df)

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradeloom.llm import queries
from gradeloom.llm.additive_model import AdditiveModel, BoostingConfig
from gradeloom.llm.quality import (
    FEATURE_NAMES,
    QualityClassifier,
    extract_text_features,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_stored_rows,
    with_clashing_columns,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(pairs):
        model = AdditiveModel.fit(
            features[:4_000], labels[:4_000], BoostingConfig(pairs=pairs, cycles=60)
        )
        return model, np.mean(
            (model.probabilities(features[4_000:]) > 0.5) == labels[4_000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.9
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_univariate_term_learns_non_monotonic_function():
    features = np.random.default_rng(1).uniform(-1, 1, (3_000, 2))
    model = AdditiveModel.fit(
        features, (abs(features[:, 0]) < 0.4).astype(float), BoostingConfig(pairs=0)
    )
    low, middle, high = model.probabilities(np.array([[-0.8, 0], [0, 0], [0.8, 0]]))
    assert max(low, high) < 0.2 and middle > 0.8


def test_text_features_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Go go go,\ngo go go 42$!"), (2, None)])
    actual = collect_by_id(
        docs.select("doc_id", extract_text_features("text").alias("signals"))
    )
    char_ratios = np.array([1, 11, 1, 2, 5, 1, 0, 1, 1]) / 23
    assert actual[1].signals == pytest.approx(
        [*char_ratios, 7, *np.array([17, 6, 0, 0, 5, 4, 0]) / 7]
    )
    assert actual[2].signals == [0] * len(FEATURE_NAMES)


def test_fit_handles_edge_case_rows_and_labels_with_training_row_limit(spark):
    rows = [
        (n, "Fine words, well put." if n % 2 else "$$$ ### " * (n + 1))
        for n in range(200)
    ]
    docs = documents(
        spark, rows + rows[:9] + [(None, text) for text in EDGE_CASE_TEXTS]
    )
    labels = [(n, n % 2) for n in range(900)] + [(None, 1), (3, None), (5, 0), (7, 9)]
    docs, labels = map(
        with_clashing_columns, (docs, documents(spark, labels, LABELS_SCHEMA))
    )
    classifier = QualityClassifier.fit(docs, labels, max_training_rows=60)
    scored = docs.select("doc_id", classifier.score("text").alias("chance")).collect()
    assert len(scored) == 209 + len(EDGE_CASE_TEXTS)
    assert all(0 <= row.chance <= 1 for row in scored)
    assert all(
        round(row.chance) == row.doc_id % 2 for row in scored if row.doc_id is not None
    )
    assert classifier.influence()["symbol_share",] > 0


def test_score_is_one_half_without_training_data(spark):
    docs = documents(spark, [(1, "text")])
    classifier = QualityClassifier.fit(
        docs.limit(0), documents(spark, [], LABELS_SCHEMA)
    )
    assert docs.select(classifier.score(F.col("text"))).first()[0] == 0.5


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored = collect_by_id(queries.quality_scores(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = read_stored_rows(medium_dir, "labels")
    held_out = [label for label in labels if scored[label["doc_id"]].held_out]
    is_correct = [
        scored[label["doc_id"]].predicted == label["quality"] for label in held_out
    ]
    assert np.mean(is_correct) > 0.95

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    docs = pa.Table.from_pylist(read_stored_rows(medium_dir, "documents")[::-1])
    flipped_dir = write_tables(
        tmp_path, documents=docs, labels=pa.Table.from_pylist(labels)
    )
    assert collect_by_id(queries.quality_scores(spark, flipped_dir)) == scored

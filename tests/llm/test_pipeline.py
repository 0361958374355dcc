from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from gradeloom.llm.tables import checkpoint_to_scratch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    write_tables,
)

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return a directory of synthetic tables and the IDs each stage except the last must drop."""
    rng = random.Random(7)
    clean_texts = [random_text(rng, 90) for _ in range(120)]
    question = random_text(rng, 20)
    bad_texts_by_stage = [
        [random_text(rng, 90).replace(" ", "$$$ ") for _ in range(40)],
        [text.replace(" ", "\t", 1) for text in clean_texts[:10]],
        [apply_random_edits(rng, text, 1) for text in clean_texts[5:20]],
        [f"{random_text(rng, 70)} {question}" for _ in range(5)],
    ]
    texts, bad_ids_by_stage = list(clean_texts), []
    for bad_texts in bad_texts_by_stage:
        bad_ids_by_stage.append(set(range(len(texts), len(texts) + len(bad_texts))))
        texts += bad_texts
    ids = list(range(len(texts)))
    data_dir = write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=pa.table(
            {"doc_id": ids, "text": texts, "source": ["abc"[n % 3] for n in ids]}
        ),
        labels=pa.table(
            {"doc_id": ids, "quality": [int(n not in bad_ids_by_stage[0]) for n in ids]}
        ),
        benchmark=pa.table({"item_id": [1], "text": [question]}),
    )
    return data_dir, bad_ids_by_stage


def test_each_stage_drops_only_expected_documents(spark, planted):
    data_dir, bad_ids_by_stage = planted
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), bad_ids in zip(corpus_pipeline.STAGES, bad_ids_by_stage):
        expected = [row for row in docs.collect() if row.doc_id not in bad_ids]
        docs = checkpoint_to_scratch(stage(spark, docs, data_dir))
        assert sorted(docs.collect()) == sorted(expected)


def test_pipeline_returns_weighted_mix_of_clean_documents(spark, planted):
    mixed_rows = corpus_pipeline.run(spark, planted[0]).collect()
    assert max(row.doc_id for row in mixed_rows) < 120
    # The budget equals 180 documents. Source "a" is capped at 2 x 40; the others split the remaining 100.
    assert Counter(row.source for row in mixed_rows) == {"a": 80, "b": 67, "c": 33}
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == 180


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("quality_classifier", 12),
        ("exact_dedup", 9),
        ("ngram_jaccard_join", 10),
        ("benchmark_decontamination", 12),
        ("source_mixing", None),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, planted, name, survivors):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None)] * 2 + [(2000, "said twice", "b")] * 2
    docs = with_clashing_columns(documents(spark, rows, SOURCED_DOCS_SCHEMA))
    result_df = stage(spark, docs, planted[0])
    output_rows = [row[:3] for row in result_df.collect()]
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert set(rows[3:]) <= set(output_rows) <= set(rows)
    assert survivors in (None, len(output_rows))
    assert stage(spark, docs.limit(0), planted[0]).count() == 0

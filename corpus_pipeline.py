"""Five-stage pipeline that turns raw documents into a training mix, each stage feeding the next.

A stage takes a SparkSession, the documents and the directory of the auxiliary tables. Every stage
preserves its input columns, whatever their names, and returns an empty DataFrame for empty input.
Texts are processed without truncation, and null is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.llm.decontamination import drop_contaminated
from gradeloom.llm.exact_dedup import drop_exact_duplicates
from gradeloom.llm.jaccard import drop_near_duplicates
from gradeloom.llm.mixing import mix
from gradeloom.llm.quality import ACCEPTANCE_THRESHOLD
from gradeloom.llm.queries import MIX_CONFIG, quality_classifier, read_table
from gradeloom.llm.tables import checkpoint_to_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on ``labels``; keep all if there are no labels."""
    return docs.filter(
        quality_classifier(spark, docs, sf_dir).score("text") >= ACCEPTANCE_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, identical rows included, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id (nulls last) per near-duplicate cluster, and all texts without words."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Adds a column that numbers the copies of each row. Texts without words are dropped.
    """
    return mix(docs, MIX_CONFIG)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir))
    return docs

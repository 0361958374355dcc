"""Corpus operators with their production parameters, applied to a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.llm.decontamination import is_contaminated, with_benchmark_overlap
from gradeloom.llm.exact_dedup import exact_duplicates
from gradeloom.llm.jaccard import JaccardJoin
from gradeloom.llm.language import LanguageProfiles
from gradeloom.llm.licenses import scan_licenses
from gradeloom.llm.mixing import MixConfig, plan_mix, cyclic_weights
from gradeloom.llm.pitman_yor import PitmanYorModel
from gradeloom.llm.quality import ACCEPTANCE_THRESHOLD, QualityClassifier
from gradeloom.llm.url_filter import extract_host_links, classify_urls
from gradeloom.sources.files import join_path

# Phrases that identify a licence wherever they appear in a document.
LICENSE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

MIX_CONFIG = MixConfig(cyclic_weights(5, 2, 1), budget_share=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, items and spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    overlap = F.col("overlap")
    return with_benchmark_overlap(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(overlap.item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap.item_ids, ","), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
        F.to_json(overlap.spans).alias("spans"),
    )


def quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier on the documents, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~_is_in_holdout_fold(5, 0)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_classifier(spark, docs, data_dir).score("text")
    scored_df = docs.select("doc_id", _is_in_holdout_fold(5, 0), score.alias("score"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences by phrase matching and similarity to standard notices."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents"), phrases=LICENSE_PHRASES
    )
    phrase_score = (F.size("places") > 0).cast("double")
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"),
        F.array_max("places.first_word").alias("last_word"),
        _join_distinct_labels(F.col("places.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("places.label", "matches.label")).alias(
            "labels"
        ),
        F.greatest(F.array_max("matches.containment"), phrase_score).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    nearest = LanguageProfiles.fit(docs.filter(~_is_in_holdout_fold(4, 2))).identify(
        "text"
    )
    return docs.select(
        "doc_id", _is_in_holdout_fold(4, 2), nearest.alias("nearest")
    ).selectExpr(
        "doc_id", "held_out", "nearest.language AS lang_pred", "nearest.score AS score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, holding out one of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    model = PitmanYorModel.fit(docs.filter(~_is_in_holdout_fold(7, 2)))
    return model.score(docs).select(
        "doc_id",
        _is_in_holdout_fold(7, 2),
        "n_tokens",
        "n_known",
        F.lit(model.training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's smallest id."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).groups()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag the one to keep."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession, data_dir: str, extra_pages: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to host reputation.

    The link graph is built from the ``pages`` table plus ``extra_pages`` (url, html), if given.
    """
    pages = read_table(spark, data_dir, "pages")
    crawl_df = pages.select("url", "html")
    links = extract_host_links(
        crawl_df if extra_pages is None else crawl_df.union(extra_pages)
    )
    rules = spark.tvf.inline(
        F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    )
    return classify_urls(pages, rules, links)


def _is_in_holdout_fold(num_folds: int, holdout_fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold; false for a null id."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

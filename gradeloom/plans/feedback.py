"""Queries for candidate feedback codes and teachers' decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.distributed.parallel import concurrently
from gradeloom.operators import feedback
from gradeloom.plans.gradebook import Gradebook
from gradeloom.sources.files import join_path
from gradeloom.sources.scratch import resolve_output_folder, store

# Output tables written by the teacher code merge.
ESTIMATED_FACT = "feedback_estimado"
DECIDED_FACT = "feedback_decidido"
UNAPPLIED_DECISIONS = "decisiones_en_cuarentena"


def feedback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of candidate codes by subject and grade band."""
    return feedback.build_candidate_lookup(Gradebook(spark, data_dir).dictionary)


def candidate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each grade's candidate codes, with descriptions, for the teacher to choose from."""
    book = Gradebook(spark, data_dir)
    return feedback.explode_candidate_codes(book.fact, book.dictionary)


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject and band combinations that have grades but no dictionary code."""
    return feedback.count_dictionary_gaps(Gradebook(spark, data_dir).detailed_fact)


def teacher_codes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, merge in the teachers' final codes, and return the result."""
    book = Gradebook(spark, data_dir)
    decisions_df = book.decisions
    folder = resolve_output_folder(spark, output_dir)
    return merge_decisions(
        store(book.fact, join_path(folder, ESTIMATED_FACT)), decisions_df, folder
    )


def merge_decisions(
    fact_df: DataFrame, decisions_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write a copy of a stored fact table with final codes, and quarantine unapplied decisions.

    The merge never writes to its source table, so it is safe to rerun after an interruption.
    """
    decided_df = feedback.apply_decisions(fact_df, decisions_df)
    unapplied_df = feedback.find_unapplied_decisions(fact_df, decisions_df)
    merged_df, _ = concurrently(
        fact_df.sparkSession,
        lambda: store(decided_df, join_path(output_dir, DECIDED_FACT)),
        lambda: store(unapplied_df, join_path(output_dir, UNAPPLIED_DECISIONS)),
    )
    return merged_df


def feedback_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message and current grade for each student and activity with a final code."""
    book = Gradebook(spark, data_dir)
    return feedback.build_student_messages(book.current_fact, book.dictionary)


def feedback_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each dictionary code is proposed and chosen, to identify unused codes."""
    book = Gradebook(spark, data_dir)
    return feedback.count_code_usage(book.decided_fact, book.dictionary)


def feedback_review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending reviews and how often estimated codes were chosen, per subject and band."""
    return feedback.summarize_review_progress(Gradebook(spark, data_dir).decided_fact)

"""Academic performance queries for students, teachers and coordinators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators import performance
from gradeloom.plans.fact import grade_audit_trail
from gradeloom.plans.gradebook import Gradebook


def period_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's weighted grade, cumulative points and reported grade per period."""
    book = Gradebook(spark, data_dir)
    return performance.period_grades(book.sheet_rows, book.activities)


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's course history, with attempts per subject and running mean grade."""
    book = Gradebook(spark, data_dir)
    return performance.student_history(book.graded_rows, book.sessions)


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of grades across the six bands per subject and modality."""
    return performance.band_distribution(Gradebook(spark, data_dir).grades)


def activity_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion, mean, dispersion and exact median for each activity."""
    return performance.activity_statistics(Gradebook(spark, data_dir).grades)


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate grade quantiles for comparison with the fixed band thresholds."""
    return performance.estimate_grade_quantiles(Gradebook(spark, data_dir).grades)


def group_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, mean grade, data validity, attendance and risk for each class group."""
    book = Gradebook(spark, data_dir)
    return performance.group_scorecard(book.flagged_grades, book.student_rates)


def group_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students within their class group by recomputed final grade."""
    return performance.rank_students_in_group(grade_audit_trail(spark, data_dir))


def team_grade_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's final project grade, flagging teams whose members' grades differ."""
    return performance.team_grade_spread(Gradebook(spark, data_dir).sheet_rows)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible student sample, stratified by subject and modality, for manual review."""
    return performance.audit_sample(Gradebook(spark, data_dir).graded_rows, seed)

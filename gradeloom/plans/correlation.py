"""Reports on the correlation between attendance and grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators import correlation
from gradeloom.plans.gradebook import Gradebook
from gradeloom.sources import reports


def attendance_vs_grade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each student's attendance rate with their mean grade."""
    return reports.ATTENDANCE_AND_GRADE.publish(
        Gradebook(spark, data_dir).pairs, output_dir
    )


def attendance_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between attendance rate and mean grade, overall and per modality."""
    return correlation.fit_by_modality(Gradebook(spark, data_dir).pairs)


def trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted mean grade across the range of attendance rates, per modality."""
    return correlation.trend_line_points(attendance_grade_correlation(spark, data_dir))


def correlation_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation per subject and modality, as the overall value hides differences."""
    return correlation.fit_by_subject(Gradebook(spark, data_dir).pairs)


def risk_against_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of students across grade bands, per risk level and modality."""
    return correlation.grade_bands_by_risk(Gradebook(spark, data_dir).pairs)


def grade_by_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each activity's grades for students present and absent at its grading session."""
    gradebook = Gradebook(spark, data_dir)
    return correlation.grades_by_presence(gradebook.resolved_grades, gradebook.marks)

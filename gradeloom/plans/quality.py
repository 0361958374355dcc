"""Queries for the data quality report and its detailed findings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.parallel import concurrently
from gradeloom.operators import quality, sheets
from gradeloom.plans.gradebook import Gradebook
from gradeloom.schema import ACTIVITIES, DICTIONARY, GRADE_COLUMN, SESSIONS, STUDENT_KEY
from gradeloom.sources import reports
from gradeloom.sources.scratch import checkpoint, resolve_output_folder


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the count of valid fact rows and the findings of the five integrity checks."""
    book = Gradebook(spark, data_dir)
    book.require(ACTIVITIES, SESSIONS, DICTIONARY)
    validated_df = book.screened_rows
    folder = resolve_output_folder(spark, output_dir)
    totals_df, findings = concurrently(
        spark,
        lambda: checkpoint(quality.compute_fact_totals(book.flagged_fact)),
        lambda: publish_findings(validated_df, book, folder),
    )
    return publish_summary(totals_df, findings, book, folder)


def publish_findings(
    validated_df: DataFrame, book: Gradebook, output_dir: str
) -> dict[str, DataFrame]:
    """Write the findings that don't need the flagged fact, even if empty; return them by name."""
    unregistered_df = validated_df.filter("estudiante_inexistente")
    findings = {
        reports.UNMATCHED_ACTIVITIES: quality.unmatched_activities(
            validated_df, book.activities
        ),
        reports.ORPHAN_SESSIONS: quality.orphan_sessions(
            validated_df, book.activities, book.sessions
        ),
        reports.UNKNOWN_STUDENTS: quality.count_grades_per_student(unregistered_df),
        reports.GRADES_OUT_OF_RANGE: quality.grades_out_of_range(
            sheets.unpivot_grades(validated_df)
        ),
    }
    write_tasks = (
        partial(report.publish, df, output_dir) for report, df in findings.items()
    )
    return dict(
        zip(
            (report.name for report in findings), concurrently(book.spark, *write_tasks)
        )
    )


def publish_summary(
    totals_df: DataFrame,
    findings: dict[str, DataFrame],
    book: Gradebook,
    output_dir: str,
) -> DataFrame:
    """Write the duplicates found during flagging and the one-row summary with the run timestamp.

    Returns the summary without the timestamp column.
    """
    duplicates_df = book.duplicate_grades
    findings = findings | {reports.EXACT_DUPLICATES.name: duplicates_df}
    summary_df = quality.build_quality_summary(totals_df, findings)
    timestamped_df = summary_df.withColumn("generado_en", F.localtimestamp())
    published_df, _ = concurrently(
        book.spark,
        partial(reports.QUALITY_SUMMARY.publish, timestamped_df, output_dir),
        partial(reports.EXACT_DUPLICATES.write, duplicates_df, output_dir),
    )
    return published_df.drop("generado_en")


def fact_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row with flags for the integrity checks that it fails."""
    base_columns = [
        "uid_grupo",
        STUDENT_KEY,
        "actividad",
        "uid_actividad",
        "uid_sesion",
        GRADE_COLUMN,
    ]
    return Gradebook(spark, data_dir).flagged_grades.select(
        *base_columns, *quality.QUALITY_FLAGS, "valida"
    )


def unreadable_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade cells with non-numeric values for teachers to correct."""
    return sheets.find_unparseable_cells(Gradebook(spark, data_dir).sheet_rows)


def unmatched_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheet columns with no matching activity in the catalogue."""
    book = Gradebook(spark, data_dir)
    return quality.unmatched_activities(book.sheet_rows, book.activities)


def catalogue_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses whose weights do not sum to one, with the number of affected students."""
    book = Gradebook(spark, data_dir)
    return quality.find_unbalanced_weights(book.sheet_rows, book.activities)


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graded activities whose class session is missing from the sessions table."""
    book = Gradebook(spark, data_dir)
    return quality.orphan_sessions(book.sheet_rows, book.activities, book.sessions)


def unknown_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graded students who are missing from the students table."""
    book = Gradebook(spark, data_dir)
    return quality.unknown_students(book.sheet_rows, book.students)


def grades_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grades below 0 or above 5."""
    return quality.grades_out_of_range(Gradebook(spark, data_dir).grades)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade records that are exact duplicates."""
    return quality.exact_duplicates(Gradebook(spark, data_dir).sheet_rows)

"""Queries for grade sheets that teachers re-sent as raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.distributed.parallel import concurrently
from gradeloom.distributed.sizing import repartition_small_scan
from gradeloom.operators import fact, feedback, resent
from gradeloom.plans.gradebook import Gradebook
from gradeloom.sources.files import join_path
from gradeloom.sources.scratch import resolve_output_folder, store

# Output tables written by file ingestion.
FILE_GRADES = "calificaciones_reenviadas"
REJECTED_FILES = "hojas_en_cuarentena"


def grade_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest re-sent files with varying headers into a single long-format grades table."""
    return ingest_files(Gradebook(spark, data_dir).resent_files, output_dir)


def ingest_files(files_df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write and return the grades from accepted files, and quarantine the rejected files."""
    folder = resolve_output_folder(files_df.sparkSession, output_dir)
    grades_df = resent.parse_file_grades(
        resent.validate_file_headers(repartition_small_scan(files_df))
    ).drop("guardado_en")
    rejected_df = resent.get_rejected_files(resent.validate_file_headers(files_df))
    stored_df, _ = concurrently(
        files_df.sparkSession,
        lambda: store(grades_df, join_path(folder, FILE_GRADES)),
        lambda: store(rejected_df, join_path(folder, REJECTED_FILES)),
    )
    return stored_df


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recognized columns, missing activities and ignored columns for each file."""
    return resent.audit_headers(
        resent.validate_file_headers(Gradebook(spark, data_dir).resent_files)
    )


def grade_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade change with its old and new values, source file and validity period."""
    book = Gradebook(spark, data_dir)
    return resent.build_change_history(book.sheet_rows, book.resent_grades)


def current_feedback_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current fact table, with re-sent grades and teachers' final codes applied.

    ``id_hoja`` identifies each grade's source file and is null for the original sheets. Grades
    without a student key cannot be matched, so they are retained from every source.
    """
    return Gradebook(spark, data_dir).current_fact.select(*fact.FACT_COLUMNS, "id_hoja")


def outdated_feedback_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale final codes that need teacher review because the grade has since changed band."""
    book = Gradebook(spark, data_dir)
    changes_df = grade_change_history(spark, data_dir)
    return feedback.find_stale_decisions(changes_df, book.activities, book.decisions)

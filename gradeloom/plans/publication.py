"""End-to-end pipeline from the seven inputs to all published outputs."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import empty_frame, pad_groups, union_by_name
from gradeloom.distributed.parallel import concurrently
from gradeloom.operators import attendance, correlation, profiling, quality, ranking
from gradeloom.operators.fact import FACT_COLUMNS
from gradeloom.plans.fact import publish_fact
from gradeloom.plans.gradebook import Gradebook
from gradeloom.plans.quality import publish_findings, publish_summary
from gradeloom.rules import ActivityCodes
from gradeloom.schema import SOURCE_TABLES
from gradeloom.sources import reports
from gradeloom.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def publish_all_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    activity_codes: ActivityCodes | None = None,
) -> DataFrame:
    """Publish the eight reports and the quality findings; return each report's row count.

    Every output is fully overwritten, so an interrupted run is safe to rerun. The ``salidas``
    manifest is truncated first and populated last by reading the outputs back. While it is empty,
    the outputs may come from different runs. Unparseable input values are read as null and listed
    in ``valores_ilegibles``.
    """
    book = Gradebook(spark, data_dir, activity_codes)
    book.require(*SOURCE_TABLES)
    typed_inputs = {
        table: book.as_read(table) for table in SOURCE_TABLES if not table.is_sheet
    }
    folder = resolve_output_folder(spark, output_dir)
    reports.MANIFEST.write(empty_frame(spark, reports.MANIFEST.schema), folder)
    fact_df, student_rates_df, _ = concurrently(
        spark,
        partial(_publish_grades, book, folder),
        partial(_publish_attendance, book, folder),
        partial(
            _publish_unparseable_values,
            profiling.count_unparseable_values(spark, typed_inputs),
            folder,
        ),
    )
    attendance_grades_df = correlation.join_attendance_with_grades(
        student_rates_df, fact_df
    )
    reports.ATTENDANCE_AND_GRADE.write(attendance_grades_df, folder)
    return reports.MANIFEST.publish(_count_published_rows(spark, folder), folder)


def _publish_grades(book: Gradebook, folder: str) -> DataFrame:
    """Materialize the fact table once, write the fact and quality reports, and return the table."""
    validated_df = book.screened_rows
    fact_df, findings = concurrently(
        book.spark,
        lambda: materialize(book.flagged_fact.select(*FACT_COLUMNS, "valida")),
        lambda: publish_findings(validated_df, book, folder),
    )
    concurrently(
        book.spark,
        lambda: publish_fact(fact_df, folder),
        lambda: publish_summary(
            quality.compute_fact_totals(fact_df), findings, book, folder
        ),
    )
    return fact_df


def _publish_attendance(book: Gradebook, folder: str) -> DataFrame:
    """Write the five attendance reports from a single scan of the log; return the student rates."""
    marks_df = materialize(book.marks.select(*attendance.MARK_KEY, "asistencia_bool"))
    student_rates_df = attendance.student_rates(marks_df, book.students)
    session_rates_df, published_student_rates_df = concurrently(
        book.spark,
        lambda: materialize(attendance.session_rates(marks_df)),
        lambda: reports.STUDENT_RATES.publish(student_rates_df, folder),
    )
    concurrently(
        book.spark,
        lambda: reports.SESSION_RATES.write(session_rates_df, folder),
        lambda: reports.FULL_RANKING.write(
            ranking.rank_all_sessions(session_rates_df), folder
        ),
        lambda: reports.TOP_RANKING.write(
            ranking.top_sessions(session_rates_df), folder
        ),
        lambda: reports.AT_RISK.write(
            attendance.filter_at_risk(published_student_rates_df), folder
        ),
    )
    return published_student_rates_df


def _publish_unparseable_values(values: DataFrame, folder: str) -> None:
    published_df = reports.UNREADABLE_VALUES.publish(values, folder)
    for table, column, unparseable_count in (
        published_df.groupBy("tabla", "columna").sum("filas").collect()
    ):
        log.warning(
            "%s.%s: %d unreadable values were taken as null",
            table,
            column,
            unparseable_count,
        )


def _count_published_rows(spark: SparkSession, folder: str) -> DataFrame:
    report_rows_df = union_by_name(
        report.read_back(spark, folder).selectExpr(
            f"'{report.name}' AS salida", "true AS stored"
        )
        for report in reports.PUBLISHED_REPORTS
    )
    padded_df = pad_groups(
        report_rows_df, salida=[report.name for report in reports.PUBLISHED_REPORTS]
    )
    return padded_df.groupBy("salida").agg(F.count("stored").alias("filas"))

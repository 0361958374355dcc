"""Attendance reports: rates, risk, rankings and their trends over the term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.distributed.sizing import repartition_small_scan
from gradeloom.operators import attendance, ranking, timelines
from gradeloom.plans.gradebook import Gradebook
from gradeloom.schema import ATTENDANCE_LOG
from gradeloom.sources import reports
from gradeloom.sources.csv_files import read_csv, write_csv
from gradeloom.sources.files import join_path
from gradeloom.sources.scratch import checkpoint, resolve_output_folder


def session_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the attendance rate of every session that has marks."""
    return reports.SESSION_RATES.publish(
        Gradebook(spark, data_dir).session_rates, output_dir
    )


def student_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every registered student's attendance rate, modality and risk level."""
    return reports.STUDENT_RATES.publish(
        Gradebook(spark, data_dir).student_rates, output_dir
    )


def at_risk_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the students at moderate or critical risk, with their modality."""
    rates = Gradebook(spark, data_dir).student_rates
    return reports.AT_RISK.publish(attendance.filter_at_risk(rates), output_dir)


def session_ranking_top15(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 15 most and 15 least attended sessions that meet the minimum enrolment."""
    rates = Gradebook(spark, data_dir).session_rates
    return reports.TOP_RANKING.publish(ranking.top_sessions(rates), output_dir)


def session_ranking_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all sessions that meet the minimum enrolment, ranked by most and least attended."""
    rates = checkpoint(Gradebook(spark, data_dir).session_rates)
    return reports.FULL_RANKING.publish(ranking.rank_all_sessions(rates), output_dir)


def attendance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance per modality and recording source, to check that rates are comparable."""
    gradebook = Gradebook(spark, data_dir)
    return attendance.rates_by_source(gradebook.marks, gradebook.students)


def attendance_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each recording source's marks are corrected, and in which direction."""
    return attendance.corrections_by_source(Gradebook(spark, data_dir).log)


def weekly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly attendance per subject and modality."""
    gradebook = Gradebook(spark, data_dir)
    return attendance.weekly_rates(gradebook.marks, gradebook.students)


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attendance risk at the institution, modality, subject and group levels."""
    return attendance.risk_rollup(Gradebook(spark, data_dir).student_rates)


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streak of three or more consecutive absences, which an overall rate hides."""
    return timelines.find_absence_streaks(Gradebook(spark, data_dir).log)


def risk_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's risk level transitions over the term."""
    gradebook = Gradebook(spark, data_dir)
    return timelines.risk_trajectory(gradebook.log, gradebook.students)


def session_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance drop-off by session number for each subject."""
    gradebook = Gradebook(spark, data_dir)
    return attendance.session_dropoff(
        gradebook.marks, gradebook.students, gradebook.sessions
    )


def approx_distinct_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct attendees per subject and month, and in total."""
    gradebook = Gradebook(spark, data_dir)
    return attendance.estimate_distinct_attendees(gradebook.log, gradebook.students)


def attendance_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the whole log as CSV and read it back with an explicit schema.

    For compatibility with other tools, empty strings are written as nulls and read back as null.
    """
    log = repartition_small_scan(Gradebook(spark, data_dir).log)
    path = join_path(
        resolve_output_folder(spark, output_dir), ATTENDANCE_LOG.name.upper()
    )
    write_csv(log, path, keep_empty_text=False)
    return read_csv(spark, path, ATTENDANCE_LOG.delivered_types)

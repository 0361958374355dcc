"""Queries that detect inconsistencies between sources and suggest corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators import clashes, identity, quality, reconciliation
from gradeloom.plans.gradebook import Gradebook
from gradeloom.schema import PLATFORM_USAGE


def miscoded_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups with sessions registered under another code, the usual cause of orphan sessions."""
    book = Gradebook(spark, data_dir)
    return reconciliation.miscoded_groups(book.log, book.sessions)


def group_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster group codes linked by miscoded sessions so that they can be corrected together."""
    book = Gradebook(spark, data_dir)
    return reconciliation.group_alias_clusters(book.log, book.sessions)


def orphan_session_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each orphan session to the registered session where the group's attendance was taken."""
    book = Gradebook(spark, data_dir)
    orphans_df = quality.orphan_sessions(
        book.sheet_rows, book.activities, book.sessions
    )
    return reconciliation.orphan_session_candidates(orphans_df, book.sessions, book.log)


def orphan_grade_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grades that the warehouse rejects for a missing session, with the session to assign."""
    book = Gradebook(spark, data_dir)
    return reconciliation.recover_orphan_grades(
        book.resolved_grades, book.sessions, book.log
    )


def session_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered sessions whose times conflict with each other or with the log dates."""
    book = Gradebook(spark, data_dir)
    return reconciliation.find_schedule_anomalies(book.sessions, book.marks)


def headcount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headcounts in the sessions table with those derived from the attendance log."""
    book = Gradebook(spark, data_dir)
    return reconciliation.reconcile_headcounts(book.sessions, book.session_rates)


def missing_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions where a registered student has no attendance mark, which biases the rates."""
    book = Gradebook(spark, data_dir)
    return reconciliation.missing_marks(book.students, book.sessions, book.log)


def timetable_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with overlapping sessions, which can explain an absence or indicate a bad mark."""
    book = Gradebook(spark, data_dir)
    return clashes.timetable_clashes(book.students, book.sessions, book.log)


def submission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platform submissions without a grade and online grades without a submission."""
    book = Gradebook(spark, data_dir)
    usage_df = book.table(PLATFORM_USAGE)
    return reconciliation.reconcile_submissions(
        book.current_grades, book.activities, usage_df
    )


def enrolment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys missing from the students table, sheets or log, or spanning subjects or modalities."""
    book = Gradebook(spark, data_dir)
    return reconciliation.enrolment_coverage(book.students, book.graded_rows, book.log)


def unknown_student_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown student IDs in the sheets to registered classmates to detect typos."""
    book = Gradebook(spark, data_dir)
    return identity.fuzzy_match_classmates(book.graded_rows, book.students)


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows whose name differs from the registered name, suggesting a wrong student key."""
    book = Gradebook(spark, data_dir)
    return identity.name_mismatches(book.log, book.students)


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student IDs that belong to the same person to preserve history across ID changes."""
    return identity.cluster_student_identities(Gradebook(spark, data_dir).students)

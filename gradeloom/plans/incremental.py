"""Backfill the streaming jobs from existing data in micro-batches and return their output tables.

Each job keeps its tables and checkpoints in ``output_dir``. When rerun with the same directory, it
resumes any interrupted work and processes new rows in its streaming input. If previously processed
rows were modified or deleted, or a lookup table changed in any way, it raises ``ValueError``
naming the input. To process live data, start the job's class on
:func:`gradeloom.streaming.feeds.read_parquet_stream` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import union_by_name
from gradeloom.operators.sheets import clean_sheet
from gradeloom.plans.gradebook import Gradebook
from gradeloom.schema import (
    ACTIVITIES,
    ATTENDANCE_LOG,
    DECISIONS,
    DICTIONARY,
    RESENT_FILES,
    SESSIONS,
    SHEETS,
    STUDENTS,
    Table,
)
from gradeloom.sources.inputs import parquet_path, read_sheet, read_table
from gradeloom.sources.scratch import resolve_output_folder
from gradeloom.streaming import attendance, grades
from gradeloom.streaming.feeds import replay, require_unchanged
from gradeloom.streaming.job import StreamJob


def attendance_log_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the attendance log into a table with one row per session and student."""
    job = attendance.CurrentMarksJob(spark, resolve_output_folder(spark, output_dir))
    _backfill(job, data_dir, ATTENDANCE_LOG)
    job.marks.compact()
    return job.result()


def stream_session_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each session's participation rate as attendance marks and corrections arrive."""
    job = attendance.SessionRatesJob(spark, resolve_output_folder(spark, output_dir))
    return _backfill(job, data_dir, ATTENDANCE_LOG)


def stream_student_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the at-risk list, adding and removing students as their attendance rates change."""
    students_df = Gradebook(spark, data_dir).students
    job = attendance.RiskListJob(
        spark, resolve_output_folder(spark, output_dir), students_df
    )
    require_unchanged(job.folder, {STUDENTS.name: students_df})
    return _backfill(job, data_dir, ATTENDANCE_LOG)


def stream_absence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an open alert for each student with a current streak of three or more absences."""
    job = attendance.AbsenceAlertsJob(spark, resolve_output_folder(spark, output_dir))
    return _backfill(job, data_dir, ATTENDANCE_LOG)


def stream_daily_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct rows received per class day and mechanism to monitor the attendance feeds."""
    job = attendance.DailyCountsJob(spark, resolve_output_folder(spark, output_dir))
    return _backfill(job, data_dir, ATTENDANCE_LOG)


def stream_mark_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate required columns and session and student references; return quarantined log rows."""
    book = Gradebook(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = attendance.MarkValidationJob(spark, folder, book.sessions, book.students)
    require_unchanged(
        folder, {SESSIONS.name: book.sessions, STUDENTS.name: book.students}
    )
    return _backfill(job, data_dir, ATTENDANCE_LOG)


def stream_teacher_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the final code per student and activity as decisions are made, revised or withdrawn."""
    dictionary_df = Gradebook(spark, data_dir).dictionary
    job = grades.TeacherCodesJob(
        spark, resolve_output_folder(spark, output_dir), dictionary_df
    )
    require_unchanged(job.folder, {DICTIONARY.name: dictionary_df})
    return _backfill(job, data_dir, DECISIONS)


def stream_feedback_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append to the fact table as rows arrive from either sheet, avoiding a full rebuild."""
    book = Gradebook(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = grades.FactAppendJob(
        spark, folder, book.activities, book.sessions, book.dictionary
    )
    layouts = {table: read_sheet(spark, data_dir, table) for table in SHEETS.values()}
    # Each column layout is a separate streaming source, and sources cannot change across restarts.
    static_inputs = {
        table.name: spark.range(1).select(F.lit(str([df.columns for df in layout_dfs])))
        for table, layout_dfs in layouts.items()
    }
    static_inputs |= {
        table.name: book.table(table) for table in (ACTIVITIES, SESSIONS, DICTIONARY)
    }
    require_unchanged(folder, static_inputs)
    stream_df = union_by_name(
        clean_sheet(_replay_table(job, data_dir, table, df, layout_index), modality)
        for modality, table in SHEETS.items()
        for layout_index, df in enumerate(layouts[table])
    )
    return job.drain(stream_df)


def stream_grade_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest re-sent files as they arrive and return the ingestion status of each."""
    files_df = Gradebook(spark, data_dir).resent_files
    job = grades.FileIngestionJob(spark, resolve_output_folder(spark, output_dir))
    return job.drain(_replay_table(job, data_dir, RESENT_FILES, files_df))


def resent_grades_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the original grades, upsert the re-sent grades, and return the current grades."""
    book = Gradebook(spark, data_dir)
    job = grades.GradeUpsertJob(spark, resolve_output_folder(spark, output_dir))
    require_unchanged(
        job.folder, {table.name: book.table(table) for table in SHEETS.values()}
    )
    stream_df = _replay_table(job, data_dir, RESENT_FILES, book.resent_files)
    job.store_originals(book.grades)
    job.drain(stream_df)
    job.grades.compact()
    return job.result()


def _backfill(job: StreamJob, data_dir: str, table: Table) -> DataFrame:
    return job.drain(
        _replay_table(job, data_dir, table, read_table(job.spark, data_dir, table))
    )


def _replay_table(
    job: StreamJob, data_dir: str, table: Table, df: DataFrame, layout_index: int = 0
) -> DataFrame:
    return replay(
        df, job.folder, f"{table.name}-{layout_index}", parquet_path(data_dir, table)
    )

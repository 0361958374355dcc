"""Streaming job tests for late data, corrections and restarts. All student data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gradeloom.operators.attendance import validate_rows
from gradeloom.plans import incremental
from gradeloom.plans.gradebook import Gradebook
from gradeloom.schema import (
    ATTENDANCE_LOG,
    DECISIONS,
    DICTIONARY,
    STUDENT_KEY,
    STUDENTS,
    Table,
)
from gradeloom.streaming import attendance, feeds, grades
from gradeloom.streaming.job import STATE_STORE_SETTINGS
from tests.comparison import as_tuples, assert_same_rows, run_duckdb_statement
from tests.datasets import arrow_table, make_df, make_mark, read_rows, write_folder
from tests.workload import measure_workload


class Inbox:
    """A streaming source directory where each batch is written atomically as one Parquet file."""

    def __init__(self, folder: Path, table: Table):
        self.folder, self.table = folder, table
        folder.mkdir()

    def drop(self, *rows: dict) -> None:
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.table, list(rows)), self.folder / f".{name}")
        (self.folder / f".{name}").rename(self.folder / name)

    def deliver(self, job, *rows: dict) -> list[tuple]:
        """Write the rows, process them with a newly started query, and return the job's result."""
        self.drop(*rows)
        return as_tuples(
            job.drain(feeds.read_parquet_stream(job.spark, self.folder, self.table))
        )


def test_running_job_deduplicates_redelivered_rows_with_on_disk_state(spark, tmp_path):
    inbox = Inbox(tmp_path / "in", ATTENDANCE_LOG)
    job = attendance.DailyCountsJob(spark, tmp_path / "state")
    query = job.start(
        feeds.read_parquet_stream(spark, inbox.folder, ATTENDANCE_LOG), every="1 second"
    )
    absent = make_mark(1, "S1", "7_1", False)
    corrected = make_mark(2, "S1", "7_1", True)
    try:
        for batch in ([absent], [absent, corrected]):
            inbox.drop(*batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(date(2025, 2, 3), None, 2, 1, 1, 0)])
    assert any(Path(job.folder).rglob("*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_correction_removes_student_from_risk_list_and_stale_mark_is_ignored(
    spark, tmp_path
):
    inbox = Inbox(tmp_path / "in", ATTENDANCE_LOG)
    students = make_df(spark, STUDENTS, [{"clave_unica": "7_1", "modalidad": "V"}])
    job = attendance.RiskListJob(spark, tmp_path / "state", students)
    first_batch = [
        make_mark(10, "S1", "7_1", False),
        make_mark(11, "S2", "7_1", True),
        make_mark(12, "S1", "x", False),
    ]
    assert inbox.deliver(job, *first_batch) == [("7_1", "V", 0.5, "Moderado")]
    assert inbox.deliver(job, make_mark(20, "S1", "7_1", True)) == []
    assert inbox.deliver(job, first_batch[0], make_mark(30, "S2", "7_1", None)) == []


def test_late_arriving_marks_are_ordered_by_class_date(spark, tmp_path):
    inbox = Inbox(tmp_path / "in", ATTENDANCE_LOG)
    job = attendance.AbsenceAlertsJob(spark, tmp_path / "state")
    absences = [make_mark(day, f"S{day}", "7_1", False, day) for day in (0, 2, 3, 4)]
    end_date = date(2025, 2, 7)
    assert inbox.deliver(job, *absences) == [("7_1", 4, date(2025, 2, 3), end_date)]
    assert inbox.deliver(job, make_mark(8, "S1", "7_1", True, 1)) == [
        ("7_1", 3, date(2025, 2, 5), end_date)
    ]
    assert inbox.deliver(job, make_mark(9, "S3", "7_1", True, 3)) == []


def test_stale_decision_does_not_restore_withdrawn_code(spark, tmp_path):
    def make_decision(decision_id: int, day: int, code: str | None) -> dict:
        decided_at = datetime(2025, 3, day)
        grade_key = {STUDENT_KEY: "7_1", "uid_actividad": "Q1"}
        return grade_key | {
            "id_decision": decision_id,
            "decidido_en": decided_at,
            "cod_feedback": code,
        }

    inbox = Inbox(tmp_path / "in", DECISIONS)
    dictionary = make_df(spark, DICTIONARY, [{"orden": 1, "cod_feedback": "A"}])
    job = grades.TeacherCodesJob(spark, tmp_path / "state", dictionary)
    actual = inbox.deliver(
        job, make_decision(1, 1, "A"), make_decision(2, 2, "unlisted")
    )
    assert actual == [("7_1", "Q1", "A", datetime(2025, 3, 1), 1)]
    assert inbox.deliver(job, make_decision(3, 9, None)) == []
    assert inbox.deliver(job, make_decision(4, 5, "A")) == []
    quarantined = job.quarantine.read().select("id_decision", "motivo")
    assert_same_rows(quarantined, [(2, "CODIGO_INEXISTENTE")])


def test_each_id_is_either_accepted_or_quarantined(spark, messy_dir, tmp_path):
    gradebook = Gradebook(spark, messy_dir)
    job = attendance.MarkValidationJob(
        spark, tmp_path, gradebook.sessions, gradebook.students
    )
    job.drain(feeds.replay(gradebook.log, str(tmp_path / "copy"), batches=2))
    routed = job.accepted.read().union(job.quarantine.read().drop("motivos"))
    assert_same_rows(routed, gradebook.log.distinct())


def test_multi_file_table_is_replayed_in_batches_without_copying(
    spark, messy_dir, tmp_path
):
    rows = read_rows(messy_dir, ATTENDANCE_LOG)
    table_path = tmp_path / "data" / f"{ATTENDANCE_LOG.name}.parquet"
    table_path.mkdir(parents=True)
    for part in range(5):
        pq.write_table(
            arrow_table(ATTENDANCE_LOG, rows[part::5]), table_path / f"{part}.parquet"
        )
    state_dir = tmp_path / "state"
    marks = incremental.attendance_log_upsert(
        spark, str(table_path.parent), str(state_dir)
    )
    assert_same_rows(marks, run_duckdb_statement("marks", messy_dir))
    assert len(list(state_dir.glob("marcas/changes/batch-*"))) == feeds.REPLAY_BATCHES
    assert not (state_dir / "replay").exists()


@pytest.mark.parametrize("parts", [1, 4])
def test_rerun_ingests_new_rows_and_rejects_modified_input(spark, tmp_path, parts):
    table_path = tmp_path / "data" / f"{ATTENDANCE_LOG.name}.parquet"
    log = [make_mark(mark_id, "S1", f"{mark_id}_1", False) for mark_id in range(4)]

    def write_part(rows: list[dict], part: int) -> None:
        path = table_path / f"{part}.parquet" if parts > 1 else table_path
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(ATTENDANCE_LOG, rows), path)

    def run_upsert() -> list[tuple]:
        marks = incremental.attendance_log_upsert(
            spark, str(table_path.parent), str(tmp_path / "state")
        )
        return sorted(as_tuples(marks.select(STUDENT_KEY, "id")))

    for part in range(parts):
        write_part(log[part::parts], part)
    assert (
        run_upsert() == run_upsert() == [("0_1", 0), ("1_1", 1), ("2_1", 2), ("3_1", 3)]
    )

    new_rows = [make_mark(8, "S1", "0_1", True), make_mark(9, "S1", "4_1", True)]
    write_part(new_rows if parts > 1 else log + new_rows, parts)
    assert run_upsert() == [("0_1", 8), ("1_1", 1), ("2_1", 2), ("3_1", 3), ("4_1", 9)]

    write_part([], 0)
    with pytest.raises(ValueError, match="Input log_asistencia"):
        run_upsert()


def test_rerun_rejects_modified_student_table(spark, tmp_path):
    def run_job(modality: str):
        students = [{"clave_unica": "7_1", "modalidad": modality}]
        tables = {
            STUDENTS: students,
            ATTENDANCE_LOG: [make_mark(1, "S1", "7_1", False)],
        }
        data_dir = write_folder(tmp_path / "data", tables)
        return incremental.stream_student_risk(spark, data_dir, str(tmp_path / "state"))

    assert_same_rows(run_job("V"), [("7_1", "V", 0.0, "Crítico")])
    with pytest.raises(ValueError, match="Input registro_estudiantes"):
        run_job("P")


def test_backfill_batches_respect_byte_limit(spark, configure, tmp_path):
    configure({feeds.BATCH_BYTES_SETTING: 1})
    inbox = Inbox(tmp_path / f"{ATTENDANCE_LOG.name}.parquet", ATTENDANCE_LOG)
    for mark_id in range(5):
        inbox.drop(make_mark(mark_id, "S1", f"{mark_id}_1", True))
    state_dir = tmp_path / "state"
    assert (
        incremental.attendance_log_upsert(spark, str(tmp_path), str(state_dir)).count()
        == 5
    )
    assert len(list(state_dir.glob("marcas/changes/batch-*"))) == 5


def test_single_row_batch_scans_small_fraction_of_history(spark, tmp_path):
    history_size = 2_000_000
    job = attendance.SessionRatesJob(spark, tmp_path)
    log = spark.range(history_size).selectExpr(
        "id",
        "date '2025-02-03' AS fecha",
        "'S' || (id div 20) AS uid_sesion",
        f"string(id % 20) AS {STUDENT_KEY}",
        "true AS asistencia_bool",
    )
    job.marks.upsert(log, 0)
    batch = make_df(spark, ATTENDANCE_LOG, [make_mark(history_size, "S77", "0", False)])
    job.process(batch, 1)
    assert_same_rows(job.result(), [("S77", 19, 20, 0.95)])

    versions_df = job.marks.versions(batch)
    versions_df.collect()
    scan = versions_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < history_size / 40


def test_validation_shuffles_only_rows_with_unmatched_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    valid_rows = [make_mark(mark_id, "S1", "7_1", True) for mark_id in range(10, 1_000)]
    invalid_rows = {
        "SESION_INEXISTENTE": make_mark(1, "S2", "7_1", True),
        "ESTUDIANTE_INEXISTENTE": make_mark(2, "S1", "8_1", True),
        "CAMPO_NULO|SESION_INEXISTENTE|ESTUDIANTE_INEXISTENTE": make_mark(
            3, "S2", "8_1", None
        ),
        "CAMPO_NULO": make_mark(4, None, None, True),
    }
    log = make_df(spark, ATTENDANCE_LOG, [*valid_rows, *invalid_rows.values()])
    sessions = spark.sql("SELECT explode(array('S1', 'S1', NULL)) AS uid_sesion")
    students = make_df(spark, STUDENTS, [{"clave_unica": "7_1"}])

    workload = measure_workload(lambda: validate_rows(log, sessions, students))
    expected = [(row["id"], "") for row in valid_rows] + [
        (row["id"], reason) for reason, row in invalid_rows.items()
    ]
    assert_same_rows([(row[0], row[-1]) for row in workload.rows], expected)
    assert workload.shuffled("fecha") <= 2 * len(invalid_rows)

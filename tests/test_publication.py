"""Tests for the output of report-writing jobs, including after previous and interrupted runs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from gradeloom import cli, schema
from gradeloom.plans import feedback
from gradeloom.plans.gradebook import Gradebook
from gradeloom.plans.publication import publish_all_outputs
from gradeloom.sources import reports
from gradeloom.sources.csv_files import write_csv
from tests.comparison import as_tuples, assert_same_rows, run_duckdb_statement
from tests.datasets import read_rows

STATEMENTS = {
    reports.FEEDBACK_FACT: "feedback_fact",
    reports.QUALITY_SUMMARY: "quality_report",
    reports.SESSION_RATES: "session_attendance",
    reports.STUDENT_RATES: "student_attendance",
    reports.AT_RISK: "at_risk_students",
    reports.ATTENDANCE_AND_GRADE: "attendance_vs_grade",
    reports.FULL_RANKING: "session_ranking_full",
    reports.TOP_RANKING: "session_ranking_top15",
    reports.UNMATCHED_ACTIVITIES: "unmatched_activities",
    reports.ORPHAN_SESSIONS: "orphan_sessions",
    reports.UNKNOWN_STUDENTS: "unknown_students",
    reports.GRADES_OUT_OF_RANGE: "grades_out_of_range",
    reports.EXACT_DUPLICATES: "exact_duplicates",
}


@pytest.fixture(scope="module")
def csv_dir(spark, messy_dir, tmp_path_factory) -> str:
    """Write the messy dataset as CSV under core, staging and logs, and return the base directory."""
    base_dir = tmp_path_factory.mktemp("csv")
    gradebook = Gradebook(spark, messy_dir)
    for table in schema.SOURCE_TABLES:
        write_csv(
            gradebook.table(table), base_dir / table.layer / f"{table.name.upper()}.csv"
        )
    return str(base_dir)


@pytest.fixture(scope="module")
def published(spark, small_dir, csv_dir, tmp_path_factory) -> str:
    """Return the output directory after a run on other data, a failed run and a successful rerun."""
    publish_dir = str(tmp_path_factory.mktemp("published"))
    publish_all_outputs(spark, small_dir, publish_dir)
    original_write = reports.Report.write

    def fail_on_fact_table(report, df, output_dir):
        if report is reports.FEEDBACK_FACT:
            raise RuntimeError("stopped for the test")
        original_write(report, df, output_dir)

    with pytest.MonkeyPatch.context() as patcher, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patcher.setattr(reports.Report, "write", fail_on_fact_table)
        publish_all_outputs(spark, csv_dir, publish_dir)
    assert reports.MANIFEST.read(spark, publish_dir).isEmpty()

    assert cli.main(["publish", csv_dir, publish_dir]) == 0
    return publish_dir


def test_quality_summary_includes_run_timestamp(spark, published):
    generated_at = reports.QUALITY_SUMMARY.read(spark, published).first().generado_en
    assert abs(datetime.now() - generated_at) < timedelta(hours=1)


def test_empty_outputs_are_written(spark, empty_dir):
    row_counts = dict(as_tuples(publish_all_outputs(spark, empty_dir)))
    assert row_counts == {
        r.name: int(r is reports.QUALITY_SUMMARY) for r in reports.PUBLISHED_REPORTS
    }


def test_missing_input_preserves_published_outputs(spark, published, tmp_path):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        publish_all_outputs(spark, str(tmp_path), published)
    assert reports.MANIFEST.read(spark, published).count() == 8


def test_merge_decisions_is_idempotent_and_records_rejection_reasons(
    spark, messy_dir, tmp_path
):
    merged = feedback.teacher_codes_merge(spark, messy_dir, str(tmp_path / "first"))
    remerged = feedback.merge_decisions(
        merged, Gradebook(spark, messy_dir).decisions, str(tmp_path)
    )
    assert_same_rows(remerged, merged)

    valid_codes = {
        row["cod_feedback"] for row in read_rows(messy_dir, schema.DICTIONARY)
    } | {None}
    graded_keys = set(as_tuples(merged.select(schema.STUDENT_KEY, "uid_actividad")))
    reasons = {}
    for decision in read_rows(messy_dir, schema.DECISIONS):
        merge_key = (decision[schema.STUDENT_KEY], decision["uid_actividad"])
        if None in merge_key:
            reasons[decision["id_decision"]] = "CLAVE_NULA"
        elif decision["cod_feedback"] not in valid_codes:
            reasons[decision["id_decision"]] = "CODIGO_INEXISTENTE"
        elif merge_key not in graded_keys:
            reasons[decision["id_decision"]] = "SIN_CALIFICACION"
    unapplied_df = spark.read.parquet(str(tmp_path / feedback.UNAPPLIED_DECISIONS))
    assert_same_rows(
        unapplied_df.select("id_decision", "motivo"), list(reasons.items())
    )


def test_cli_lists_and_runs_queries_by_name(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "risk_rollup" in capsys.readouterr().out
    assert cli.main(["run", "risk_rollup", small_dir, str(tmp_path)]) == 0
    output_df = spark.read.parquet(str(tmp_path / "risk_rollup"))
    assert_same_rows(output_df, run_duckdb_statement("risk_rollup", small_dir))

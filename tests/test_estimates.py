"""Tests that sketches and samples stay within their stated error bounds."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from gradeloom.operators import attendance, performance
from gradeloom.plans.attendance import approx_distinct_attendees
from gradeloom.plans.performance import approx_grade_quantiles, audit_sample
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY
from tests.comparison import as_tuples, executed_plan, run_duckdb_statement


@pytest.mark.parametrize("data", ["medium_dir", "messy_dir", "empty_dir"])
def test_approx_distinct_attendees_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimated = {
        row[:2]: row[2] for row in as_tuples(approx_distinct_attendees(spark, data_dir))
    }
    exact = {
        row[:2]: row[2]
        for row in as_tuples(run_duckdb_statement("exact_distinct_attendees", data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_dense_sketches_deduplicate_students_across_subjects(spark):
    enrolments = spark.range(200_000).selectExpr(
        "string(id) AS clave_unica",
        "string(id div 2) AS id_estudiante",
        "string(id % 2) AS materia",
        "'V' AS modalidad",
        "'1' AS grupo",
    )
    attendance_log = enrolments.selectExpr(
        f"clave_unica AS {STUDENT_KEY}",
        "true AS asistencia_bool",
        "DATE '2025-02-03' AS fecha",
    )
    estimates = [
        row.personas
        for row in attendance.estimate_distinct_attendees(
            attendance_log, enrolments
        ).collect()
    ]
    assert estimates == pytest.approx([100_000] * 6, rel=0.02)


def test_audit_sample_is_approximately_uniform_over_students(spark):
    students = spark.range(2_000).selectExpr(
        "'AM' AS materia",
        "'V' AS modalidad",
        "IF(id < 1000, 'AM_0', 'AM_' || id) AS uid_grupo",
        f"string(id) AS {STUDENT_KEY}",
        "explode(sequence(1, IF(id < 500, 5, 1)))",
    )
    samples = [performance.audit_sample(students, seed, size=400) for seed in range(5)]
    bucket_counts = Counter(
        int(row[STUDENT_KEY]) // 500 for sample in samples for row in sample.collect()
    )
    assert [bucket_counts[bucket] for bucket in range(4)] == pytest.approx(
        [500] * 4, rel=0.12
    )


def test_audit_sample_limits_each_stratum_before_shuffle(spark, messy_dir):
    assert re.search(
        "WindowGroupLimit .* Partial", executed_plan(audit_sample(spark, messy_dir))
    )

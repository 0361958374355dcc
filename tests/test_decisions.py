"""Tests for joining teacher decisions to a fact table too large to broadcast. All students are synthetic."""

from __future__ import annotations

from datetime import datetime

from gradeloom.operators import feedback
from gradeloom.schema import DECISIONS, DICTIONARY, STUDENT_KEY
from tests.comparison import assert_same_rows
from tests.datasets import make_df
from tests.workload import measure_workload


def test_shuffles_only_grades_with_a_decision(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    fact = spark.range(1_000).selectExpr(
        f"nullif(id, 0) || '_1' AS {STUDENT_KEY}",
        "'Q' || (id % 2) AS uid_actividad",
        "'earlier' AS cod_feedback",
    )
    decision_values = [
        ("1_1", "Q1", "A"),
        ("2_1", "Q0", None),
        ("3_1", "Q1", "B"),
        ("4_1", "Q1", "A"),
    ]
    decisions = [
        dict(zip(DECISIONS.columns, (decision_id, datetime(2025, 3, 1), *values)))
        for decision_id, values in enumerate(decision_values)
    ]
    dictionary = make_df(spark, DICTIONARY, [{"orden": 1, "cod_feedback": "A"}])
    validated = feedback.validate_decisions(
        make_df(spark, DECISIONS, decisions), dictionary
    )

    merged = measure_workload(lambda: feedback.apply_decisions(fact, validated))
    overrides = {"1_1": "A", "2_1": None}
    expected = [
        (key, uid, overrides.get(key, code)) for key, uid, code in fact.collect()
    ]
    assert_same_rows(merged.rows, expected)
    assert merged.shuffled(STUDENT_KEY) < 50

    unapplied = measure_workload(
        lambda: feedback.find_unapplied_decisions(fact, validated)
    )
    reasons = [(row[0], row[-1]) for row in unapplied.rows]
    assert_same_rows(reasons, [(2, feedback.UNKNOWN_CODE), (3, feedback.NO_GRADE)])
    assert unapplied.shuffled(STUDENT_KEY) < 50

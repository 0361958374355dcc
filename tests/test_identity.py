"""Name mismatch tests for a student table too large to broadcast. All names are synthetic."""

from __future__ import annotations

from gradeloom.operators import identity
from gradeloom.schema import ATTENDANCE_LOG, STUDENTS
from tests.comparison import assert_same_rows
from tests.datasets import make_df, make_mark
from tests.workload import measure_workload


def test_only_name_mismatches_are_shuffled_at_row_level(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    names = ["Ruiz Ana", "Ruiz Ana", " ", None, *["Ana Ruíz", "ANA  RUIZ"] * 500]
    log = [
        make_mark(mark_id, "S1", "7_1", True) | {"nombre": name}
        for mark_id, name in enumerate(names)
    ]
    log += [log[0], make_mark(-1, "S1", "8_1", True) | {"nombre": "Eva"}]
    students = [
        {"clave_unica": "7_1", "nombre": "Ana Ruíz"},
        {"clave_unica": "8_1", "nombre": ""},
    ]
    tables = make_df(spark, ATTENDANCE_LOG, log), make_df(spark, STUDENTS, students * 2)

    workload = measure_workload(lambda: identity.name_mismatches(*tables))
    assert_same_rows(workload.rows, [("7_1", "Ruiz Ana", 2)])
    assert workload.shuffled("nombre", "id") < 20

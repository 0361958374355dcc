"""Tests against hand-computed results for a small campus dataset. All data is synthetic.

Ana (id 1) takes AM online and BIO in person, and the first sessions of the two courses overlap.
Luis (2) appears twice in the grade sheet, student 9 is not registered, student 5 is in a group
without a number, and student 3 never attends. AM's second session is registered twice under the
wrong group. A re-sent file lowers Ana's quiz grade after the teacher has assigned it a feedback code.
"""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradeloom import schema
from gradeloom.cli import available_queries
from gradeloom.operators.quality import QUALITY_FLAGS
from gradeloom.plans import charts, incremental
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY
from gradeloom.streaming import attendance, grades
from tests.comparison import assert_same_rows
from tests.datasets import IN_PERSON_SHEET, ONLINE_SHEET, make_mark, write_folder

QUERIES = available_queries()
FEB_3, FEB_4, FEB_10 = (date(2025, 2, day) for day in (3, 4, 10))
DECIDED = datetime(2025, 3, 1)
RESENT = datetime(2025, 3, 9)
BANDS = "NULO_PLAG DEFICIENTE INSUFICIENTE ACEPTABLE SOBRESALIENTE EXCELENTE".split()
# Pearson's r for the three (attendance rate, mean grade) pairs.
OVERALL_R = (-19 / 24) / (0.5 * 613 / 216) ** 0.5


def at(day: int, hour: int) -> datetime:
    return datetime(2025, 2, day, hour)


def named(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


SHEETS = {
    ONLINE_SHEET: named(
        "uid_grupo id_estudiante quiz_1 parcial_1 corte_1 nota_final",
        ("AM_1", "1", "4.0", "2.0", "3.0", "2.8"),
        ("AM_1", "2", "5.0", "NA", None, None),
        ("AM_1", "2", "5.0", "6.0", None, None),
        ("AM_1", "9", "3.0", "3.0", None, None),
        ("AM", "5", "1.0", None, None, None),
    ),
    IN_PERSON_SHEET: named(
        "uid_grupo id_estudiante quiz_1 idea nota_final",
        ("BIO_2", "1", "3.5", "4.0", "4.0"),
    ),
}
TABLES = {
    schema.ACTIVITIES: named(
        "uid_actividad materia modalidad actividad hito corte peso num_sesion",
        ("Q", "AM", "V", "QUIZ1", "H1", "C1", 0.4, "1"),
        ("X", "AM", "V", "PARCIAL1", "H2", "C2", 0.5, "2"),
        ("B", "BIO", "P", "QUIZ1", "H1", "C1", 1.0, "1"),
    ),
    schema.SESSIONS: named(
        "uid_sesion timestamp_inicio timestamp_fin materia grupo uid_grupo sesion",
        ("S1", at(3, 8), at(3, 10), "AM", "1", "AM_1", 1),
        ("S2", at(10, 8), at(10, 10), "AM", "1", "AM_7", 2),
        ("S2", at(10, 14), at(10, 12), "AM", "1", "AM_7", 2),
        ("T1", at(3, 9), at(3, 11), "BIO", "2", "BIO_2", 1),
    ),
    schema.STUDENTS: named(
        "clave_unica id_estudiante nombre materia modalidad grupo",
        ("1_1", "1", "Ana", "AM", "V", "1"),
        ("1_2", "1", "Ana", "BIO", "P", "2"),
        ("2_1", "2", "Luis", "AM", "V", "1"),
        ("3_1", "3", None, "AM", "V", "1"),
    ),
    schema.DICTIONARY: named(
        "orden cod_feedback concepto tipo_error coef_impacto materia mensaje",
        (1, "A1", "Bien", "Forma", 0.6, "AM", "Sigue así"),
        (2, "B1", "Casi", "Forma", 0.6, "BIO", "Repasa"),
    ),
    schema.ATTENDANCE_LOG: [
        make_mark(1, "S1", "1_1", False) | {"origen_dato": "QR"},
        make_mark(2, "S1", "1_1", True),
        make_mark(3, "S1", "2_1", False) | {"origen_dato": "QR"},
        make_mark(4, "S2", "1_1", False, day=7),
        make_mark(5, "T1", "1_2", True, day=1) | {"uid_grupo": "BIO_2"},
        make_mark(6, "S1", "8_1", True),
        make_mark(7, "S2", "2_1", None, day=7),
    ],
    schema.RESENT_FILES: named(
        "id_hoja modalidad guardado_en contenido",
        (1, "V", RESENT, "uid_grupo,id_estudiante,quiz_1\nAM_1,1,1.5\nAM,5,2.5\n"),
        (2, "V", RESENT, "uid_grupo;id_estudiante\n"),
        (3, "P", RESENT, "uid_grupo,id_estudiante,Quiz 1\nBIO_2,1,2\n"),
    ),
    schema.DECISIONS: named(
        f"id_decision decidido_en {STUDENT_KEY} uid_actividad cod_feedback",
        (1, DECIDED, "1_1", "Q", "A1"),
        (2, DECIDED, "2_1", "Q", "ZZ"),
    ),
    schema.PLATFORM_USAGE: named(
        f"id_uso fecha {STUDENT_KEY} entregas",
        (1, FEB_4, "3_1", ["Q", "Q", None]),
        (1, FEB_4, "3_1", ["Q", "Q", None]),
        (2, FEB_3, "3_1", ["Q"]),
        (3, FEB_3, "2_1", ["Q", "X"]),
        (4, FEB_3, "9_1", ["Q", "X"]),
        (5, FEB_3, "1_1", ["Q"]),
    ),
}

EXPECTED = {
    "quality_report": [(12, 2, 100 / 6, 3, 1, 3, 1, 1, 1)],
    "session_attendance": [("S1", 2, 3, 2 / 3), ("S2", 0, 1, 0.0), ("T1", 1, 1, 1.0)],
    "attendance_vs_grade": [
        ("1_1", "V", 0.5, 3.0),
        ("2_1", "V", 0.0, 16 / 3),
        ("1_2", "P", 1.0, 3.75),
    ],
    "risk_by_modality": [
        ("Crítico", 1, 1, 0, 1, 1, 3, 1 / 3),
        ("Moderado", 2, 1, 0, 1, 1, 3, 1 / 3),
        ("Bajo", 3, 0, 1, 1, 1, 3, 1 / 3),
    ],
    "key_violations": [
        ("PK_CALIF_VIRTUAL", "AM_1", "2", None, 2),
        ("PK_REGISTRO_SESIONES", "S2", None, None, 2),
        ("UQ_SESION_GRUPO", "AM_7", "2", None, 2),
        ("UQ_ASISTENCIA_NATURAL", "S1", "1_1", None, 2),
        ("UQ_FEEDBACK_NATURAL", "S1", "2_1", "Q", 2),
    ],
    "foreign_key_violations": [
        ("FK_ASISTENCIA_ESTUDIANTE", "8_1", 1),
        ("FK_FEEDBACK_ESTUDIANTE", "9_1", 2),
        ("FK_FEEDBACK_COD", "ZZ", 1),
    ],
    "period_grades": [
        ("V", "AM_1", "1_1", "C1", 0.4, 4.0, 1.6, 3.0),
        ("V", "AM_1", "1_1", "C2", 0.5, 2.0, 2.6, None),
        ("V", "AM_1", "2_1", "C1", 0.8, 5.0, 4.0, None),
        ("V", "AM_1", "2_1", "C2", 1.0, 3.0, 7.0, None),
        ("V", "AM_1", "9_1", "C1", 0.4, 3.0, 1.2, None),
        ("V", "AM_1", "9_1", "C2", 0.5, 3.0, 2.7, None),
        ("P", "BIO_2", "1_2", "C1", 1.0, 3.5, 3.5, None),
    ],
    "student_history": [
        ("1", "AM_1", "AM", at(3, 8), 2.8, 1, 1, 2.8),
        ("1", "BIO_2", "BIO", at(3, 9), 4.0, 2, 1, 3.4),
        ("2", "AM_1", "AM", at(3, 8), None, 1, 1, None),
        ("9", "AM_1", "AM", at(3, 8), None, 1, 1, None),
        ("5", "AM", "AM", None, None, 1, 1, None),
    ],
    "activity_statistics": [
        ("AM", "V", "QUIZ1", 5, 5, 3.6, 2.8**0.5, 1.0, 4.0, 5.0),
        ("AM", "V", "PARCIAL1", 5, 2, 2.5, 0.5**0.5, 2.0, 2.5, 3.0),
        ("BIO", "P", "QUIZ1", 1, 1, 3.5, None, 3.5, 3.5, 3.5),
        ("BIO", "P", "IDEA", 1, 1, 4.0, None, 4.0, 4.0, 4.0),
    ],
    "risk_trajectory": [
        ("1_1", 1, "V", FEB_3, "S1", 1.0, "Bajo", None),
        ("1_1", 2, "V", FEB_10, "S2", 0.5, "Moderado", "Bajo"),
        ("2_1", 1, "V", FEB_3, "S1", 0.0, "Crítico", None),
        ("1_2", 1, "P", FEB_4, "T1", 1.0, "Bajo", None),
    ],
    "session_dropoff": [
        ("AM", "V", 1, 2, 1, 0.5, 1),
        ("AM", "V", 2, 1, 0, 0.0, 0),
        ("BIO", "P", 1, 1, 1, 1.0, 1),
    ],
    "weekly_attendance": [
        ("AM", "V", FEB_3, 2, 1, 0.5, None, 0.5),
        ("AM", "V", FEB_10, 1, 0, 0.0, 0.5, 1 / 3),
        ("BIO", "P", FEB_3, 1, 1, 1.0, None, 1.0),
    ],
    "missing_marks": [("S1", "3_1", False), ("S2", "2_1", False), ("S2", "3_1", False)],
    "catalogue_weight_audit": [("AM", "V", 0.9, 0, 5)],
    "orphan_grade_recovery": [
        ("AM_1", "2", "1_1", "X", 2.0, "S2", True),
        ("AM_1", "2", "2_1", "X", None, "S2", False),
        ("AM_1", "2", "2_1", "X", 6.0, "S2", False),
        ("AM_1", "2", "9_1", "X", 3.0, "S2", False),
        ("AM", "1", None, "Q", 1.0, None, False),
        ("AM", "2", None, "X", None, None, False),
    ],
    "session_schedule_audit": [
        ("S2", at(10, 14), at(10, 12), FEB_10, True, False),
        ("T1", at(3, 9), at(3, 11), FEB_4, False, True),
    ],
    "attendance_corrections": [("QR", 2, 1, 1, 0, 0.5), (None, 3, 0, 0, 0, 0.0)],
    "feedback_messages": [("1_1", "Q", "A1", 1.5, "Bien", "Sigue así")],
    "current_feedback_fact": [
        ("S1", "1_1", "Q", 1.5, 0.6, "A1", "SIN_CODIGO_DISPONIBLE", 1),
        (None, "1_1", "X", 2.0, 1.0, None, "SIN_CODIGO_DISPONIBLE", None),
        ("S1", "2_1", "Q", 5.0, 2.0, None, "GEN_OK", None),
        (None, "2_1", "X", 6.0, 3.0, None, None, None),
        ("S1", "9_1", "Q", 3.0, 1.2, None, "SIN_CODIGO_DISPONIBLE", None),
        (None, "9_1", "X", 3.0, 1.5, None, "SIN_CODIGO_DISPONIBLE", None),
        (None, None, "Q", 1.0, 0.4, None, "GEN_NULO|GEN_PLAG", None),
        (None, None, "Q", 2.5, 1.0, None, "SIN_CODIGO_DISPONIBLE", 1),
        (None, None, "X", None, None, None, None, None),
        ("T1", "1_2", "B", 3.5, 3.5, None, "B1", None),
        (None, "1_2", None, 4.0, None, None, "B1", None),
    ],
    "outdated_feedback_codes": [
        ("V", "AM_1", "1_1", "QUIZ1", "Q", "A1", DECIDED, 4.0, 1.5)
    ],
    "timetable_clashes": [("1", "S1", "T1", at(3, 9), at(3, 10), True, True)],
    "submission_reconciliation": [
        ("3_1", "Q", None, 3, FEB_3, "SIN_FILA"),
        ("1_1", "X", 2.0, 0, None, "SIN_ENTREGA"),
    ],
    "run_summary": [(12, 2, 100 / 6)],
    "grade_audit_trail": [
        ("V", "AM_1", "1", "1_1", 2, 2.6, 0.9, 2.8, 0.2, True),
        ("V", "AM_1", "2", "2_1", 2, 2.0, 0.9, None, None, None),
        ("V", "AM_1", "2", "2_1", 2, 5.0, 0.9, None, None, None),
        ("V", "AM_1", "9", "9_1", 2, 2.7, 0.9, None, None, None),
        ("V", "AM", "5", None, 2, 0.4, 0.9, None, None, None),
        ("P", "BIO_2", "1", "1_2", 2, 3.5, 1.0, 4.0, 0.5, True),
    ],
    "feedback_code_usage": [("A1", 1, 1, 1), ("B1", 2, 2, 0)],
    "feedback_review_progress": [
        ("AM", "NULO_PLAG", 1, 0, 1, 0, None),
        ("AM", "DEFICIENTE", 1, 0, 1, 0, None),
        ("AM", "INSUFICIENTE", 2, 0, 2, 0, None),
        ("AM", "ACEPTABLE", 1, 1, 0, 1, 1.0),
        ("AM", "EXCELENTE", 2, 0, 2, 0, None),
        ("BIO", "ACEPTABLE", 2, 0, 2, 0, None),
    ],
    "attendance_grade_correlation": [
        ("GLOBAL", 3, OVERALL_R, -19 / 12, 145 / 36 + 19 / 24),
        ("V", 2, -1.0, -14 / 3, 16 / 3),
        ("P", 1, None, None, None),
    ],
    "correlation_by_subject": [
        ("AM", "V", 2, 0.25, 25 / 6, -1.0, -14 / 3),
        ("BIO", "P", 1, 1.0, 3.75, None, None),
    ],
    "risk_against_grades": [
        ("V", "Moderado", "INSUFICIENTE", 1, 1.0),
        ("V", "Crítico", None, 1, 1.0),
        ("P", "Bajo", "ACEPTABLE", 1, 1.0),
    ],
    "grade_by_presence": [
        ("Q", "PRESENTE", 1, 4.0),
        ("Q", "AUSENTE", 2, 5.0),
        ("Q", "SIN_MARCA", 2, 2.0),
        ("X", "SIN_MARCA", 2, 2.5),
        ("B", "PRESENTE", 1, 3.5),
    ],
    "attendance_by_modality": [("V", 2, 0.25), ("P", 1, 1.0)],
    "attendance_by_source": [
        ("V", None, 2, 1, 1, 2, 0.5),
        ("V", "QR", 1, 0, 1, 1, 0.0),
        ("P", None, 1, 1, 1, 1, 1.0),
        (None, None, 1, 1, 1, 1, 1.0),
    ],
    "grade_files_ingest": [
        (1, 1, "QUIZ1", "V", "AM_1", "AM", "1_1", 1.5),
        (1, 2, "QUIZ1", "V", "AM", "AM", None, 2.5),
    ],
    "grade_change_history": [
        ("V", "AM_1", "1_1", "QUIZ1", 1, False, 4.0, 1.5, RESENT, None)
    ],
    "miscoded_groups": [("AM_1", "AM_7", 1, 2)],
    "group_alias_clusters": [("AM_1", "AM_1", 2), ("AM_7", "AM_1", 2)],
    "orphan_session_candidates": [
        ("AM_1", "2", 1, "S2", 2),
        ("AM", "1", 0, None, 0),
        ("AM", "2", 0, None, 0),
    ],
    "band_distribution": [
        (*course, band, rank, count, count / sum(counts))
        for *course, counts in [
            ("AM", "V", (1, 1, 2, 1, 0, 2)),
            ("BIO", "P", (0, 0, 0, 2, 0, 0)),
        ]
        for rank, (band, count) in enumerate(zip(BANDS, counts), start=1)
    ],
    "group_scorecard": [
        ("AM_1", 8, 12.5, 4.0, 3, 2, 2, 0.25),
        ("AM", 2, 0.0, None, 0, 0, 0, None),
        ("BIO_2", 2, 50.0, 3.5, 1, 1, 0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def campus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("campus")
    write_folder(data_dir, TABLES)
    for table, rows in SHEETS.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, campus, name):
    assert_same_rows(QUERIES[name](spark, campus), EXPECTED[name])


def test_unreadable_grades_exclude_missing_and_numeric_values(spark, tmp_path):
    unreadable = ["4,5", "NP", "NP", "-", "3..8", " ", " NA"]
    readable = ["NA", " 3.5 ", "45", None]
    rows = named(
        "uid_grupo id_estudiante quiz_1",
        *(("AM_1", "1", cell) for cell in unreadable + readable),
    )
    result_df = QUERIES["unreadable_grades"](
        spark, write_folder(tmp_path, {ONLINE_SHEET: rows})
    )
    assert_same_rows(
        result_df, [("V", "AM_1", "1_1", "QUIZ1", cell) for cell in unreadable]
    )


def test_team_grade_spread_deduplicates_members_keeping_best_grade(spark, tmp_path):
    members = [("1", "E1", "3"), ("1", "E1", "4"), ("1", "E1", "45"), ("2", "E1", "5")]
    members += [("3", "E1", "NP"), ("4", "e1", None), ("5", "N/A", "2")]
    columns = "uid_grupo id_estudiante grupo_proyecto aca_final"
    rows = named(columns, *(("A_1", *member) for member in members))
    result_df = QUERIES["team_grade_spread"](
        spark, write_folder(tmp_path, {ONLINE_SHEET: rows})
    )
    expected = [
        ("E1", 3, 2, 4.0, 4.5, 5.0, True),
        ("e1", 1, 0, None, None, None, False),
    ]
    assert_same_rows(result_df, [("V", "A_1", *team) for team in expected])


def test_headcount_reconciliation_assigns_first_matching_status(spark, tmp_path):
    headcounts = [
        ("A", 1, 2),
        ("A", 3, 1),
        ("B", 1, 2),
        ("C", None, 1),
        ("D", None, None),
    ]
    tables = {
        schema.SESSIONS: named("uid_sesion asistentes inscritos", *headcounts),
        schema.ATTENDANCE_LOG: [
            make_mark(i, session, "1_1", True) for i, session in enumerate("ABCE")
        ],
    }
    expected = [
        ("A", 1, 1, 1, 1, "COINCIDE"),
        ("B", 1, 2, 1, 1, "DIFIERE"),
        ("C", None, 1, 1, 1, "SIN_CONTEO"),
        ("D", None, None, None, None, "SIN_MARCAS"),
        ("E", None, None, 1, 1, "SIN_REGISTRO"),
    ]
    result_df = QUERIES["headcount_reconciliation"](
        spark, write_folder(tmp_path, tables)
    )
    assert_same_rows(result_df, expected)


def test_name_matching_ignores_case_and_accents_but_not_order_or_punctuation(
    spark, tmp_path
):
    names = [
        " ANA\xa0 núnez",
        "anita",
        "Núñez Ana",
        "Núñez Ana",
        "Ana, Núñez",
        " ",
        None,
    ]
    log_rows = [
        make_mark(i, "S1", "1_1", True) | {"nombre": name}
        for i, name in enumerate(names)
    ]
    registered = [("1_1", "Ana Núñez"), ("1_1", "Anita"), ("2_1", " ")]
    tables = {
        schema.STUDENTS: named("clave_unica nombre", *registered),
        schema.ATTENDANCE_LOG: [
            *log_rows,
            *log_rows,
            make_mark(9, "S1", "2_1", True) | {"nombre": "Luis"},
        ],
    }
    result_df = QUERIES["name_mismatches"](spark, write_folder(tmp_path, tables))
    assert_same_rows(result_df, [("1_1", "Núñez Ana", 2), ("1_1", "Ana, Núñez", 1)])


def test_emails_link_ids_transitively_unless_shared_by_more_than_five(spark, tmp_path):
    id_email_pairs = [
        ("2", "a@x.test"),
        ("10", " A@X.test"),
        ("10", "b@x.test"),
        ("3", "b@x.test"),
    ]
    id_email_pairs += [(student_id, "five@x.test") for student_id in "abcde"]
    id_email_pairs += [
        (student_id, email) for student_id in "uvwxyz" for email in ("six@x.test", None)
    ]
    students = named(
        "id_estudiante email",
        *id_email_pairs,
        ("u", " "),
        ("v", " "),
        (None, "five@x.test"),
    )
    data_dir = write_folder(tmp_path, {schema.STUDENTS: students})
    clusters = [["10", "2", "3"], "abcde", *"uvwxyz"]
    expected = [
        (student_id, ids[0], len(ids)) for ids in clusters for student_id in ids
    ]
    assert_same_rows(QUERIES["student_identity_clusters"](spark, data_dir), expected)


def test_header_audit_includes_rejected_files(spark, campus):
    audit_df = QUERIES["file_header_audit"](spark, campus)
    missing_quiz_expr = "array_contains(ausentes, 'QUIZ_1')"
    select_exprs = [
        "id_hoja",
        "aceptada",
        "columnas",
        missing_quiz_expr,
        "desconocidas",
    ]
    expected = [
        (1, True, ["UID_GRUPO", "ID_ESTUDIANTE", "QUIZ_1"], False, []),
        (2, False, ["UID_GRUPO;ID_ESTUDIANTE"], True, ["UID_GRUPO;ID_ESTUDIANTE"]),
        (3, True, ["UID_GRUPO", "ID_ESTUDIANTE", "QUIZ 1"], True, ["QUIZ 1"]),
    ]
    assert_same_rows(audit_df.selectExpr(*select_exprs), expected)


def test_fact_rows_have_expected_quality_flags(spark, campus):
    rows = QUERIES["fact_row_flags"](spark, campus).collect()
    flags = [*QUALITY_FLAGS, "valida"]
    actual = [
        (r[STUDENT_KEY], r[GRADE_COLUMN], " ".join(flag for flag in flags if r[flag]))
        for r in rows
    ]
    expected = [
        ("1_1", 4.0, "valida"),
        ("1_1", 2.0, "sesion_huerfana"),
        ("2_1", 5.0, "duplicada"),
        ("2_1", 5.0, "duplicada"),
        ("2_1", None, "sesion_huerfana nota_nula"),
        ("2_1", 6.0, "sesion_huerfana fuera_de_rango"),
        ("9_1", 3.0, "estudiante_inexistente"),
        ("9_1", 3.0, "sesion_huerfana estudiante_inexistente"),
        (None, 1.0, "sesion_huerfana estudiante_inexistente"),
        (None, None, "sesion_huerfana estudiante_inexistente nota_nula"),
        ("1_2", 3.5, "valida"),
        ("1_2", 4.0, "sin_actividad"),
    ]
    assert_same_rows(actual, expected)


def test_counts_nulls_in_required_columns(spark, campus):
    fact_table = schema.FEEDBACK_FACT.name
    expected = [
        ("registro_estudiantes", "nombre", 4, 1),
        ("log_asistencia", "asistencia_bool", 7, 1),
        (fact_table, "uid_sesion", 12, 7),
        (fact_table, STUDENT_KEY, 12, 2),
        (fact_table, "uid_actividad", 12, 1),
        (fact_table, GRADE_COLUMN, 12, 2),
        (fact_table, "impacto_real", 12, 3),
    ]
    assert_same_rows(
        QUERIES["null_violations"](spark, campus).filter("nulos > 0"), expected
    )


def test_star_view_takes_attributes_only_from_dimensions(spark, campus):
    view_df = QUERIES["fact_star_view"](spark, campus)
    expected = [
        ("T1", "1_2", "B", 3.5, 3.5, "BIO", "P", "H1", "C1", "Ana", "BIO_2", at(3, 9)),
        (None, "1_2", None, 4.0, None, None, None, None, None, "Ana", None, None),
    ]
    assert_same_rows(view_df.filter(f"{STUDENT_KEY} = '1_2'"), expected)
    assert view_df.count() == 12


def test_custom_mapping_includes_extra_sheet_and_file_columns(spark, campus):
    result_df = QUERIES["custom_mapping_fact"](spark, campus).filter(
        f"{STUDENT_KEY} = '1_2'"
    )
    expected = [
        (None, "QUIZ_1", "QUIZ1", "B", 3.5),
        (None, "IDEA", "IDEA", None, 4.0),
        (None, "NOTA_FINAL", "SUPLE", None, 4.0),
        (3, "QUIZ 1", "QUIZ1", "B", 2.0),
    ]
    columns = ["id_hoja", "columna", "actividad", "uid_actividad", GRADE_COLUMN]
    assert_same_rows(result_df.select(*columns), expected)


def test_chart_figures_returns_labels_and_writes_underlying_data(
    spark, campus, tmp_path
):
    labels_df = charts.chart_figures(spark, campus, str(tmp_path))
    assert {row.etiqueta for row in labels_df.collect()} - {None} == {
        "Virtual (n=2)",
        "Presencial (n=1)",
        "25.0%",
        "100.0%",
        "1\n33.3%",
        "Correlación global de Pearson: r = -0.665",
        "r=-1.00",
    }
    means_df, correlations_df = (
        spark.read.parquet(str(tmp_path / charts.FIGURES_FOLDER / name))
        for name in (charts.MEANS_TABLE, charts.CORRELATIONS_TABLE)
    )
    assert_same_rows(
        means_df.select("modalidad", "tasa_media"), [("V", 0.25), ("P", 1.0)]
    )
    assert_same_rows(correlations_df.select("r"), [(OVERALL_R,), (-1.0,), (None,)])


@pytest.mark.parametrize(
    ("run", "job", "expected"),
    [
        (
            incremental.attendance_log_upsert,
            attendance.CurrentMarksJob,
            (7, FEB_10, "S2", "2_1"),
        ),
        (incremental.stream_grade_files, grades.FileIngestionJob, None),
        (incremental.resent_grades_upsert, grades.GradeUpsertJob, None),
    ],
)
def test_streaming_jobs_quarantine_invalid_records(
    spark, campus, tmp_path, run, job, expected
):
    expected = expected or (*TABLES[schema.RESENT_FILES][1].values(), "FALTA_UID_GRUPO")
    run(spark, campus, str(tmp_path))
    quarantined_rows = job(spark, str(tmp_path)).quarantine.read().collect()
    assert [row[: len(expected)] for row in quarantined_rows] == [expected]

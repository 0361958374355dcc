"""Operator edge case tests with hand-computed expected results. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product

from gradeloom import schema
from gradeloom.operators import (
    attendance,
    fact,
    identity,
    performance,
    quality,
    ranking,
    resent,
    sheets,
    timelines,
)
from gradeloom.schema import ATTENDANCE_LOG, STUDENT_KEY
from tests.comparison import assert_same_rows
from tests.datasets import make_df, make_mark


def make_quiz_sheet(spark, *rows: tuple):
    """Build a cleaned single-activity sheet for group ``AM_1`` from (student ID, cell) tuples."""
    raw_df = spark.createDataFrame(list(rows), "id_estudiante string, quiz_1 string")
    return sheets.clean_sheet(raw_df.selectExpr("'AM_1' AS uid_grupo", "*"), "V")


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(costs[column] + 1, prev_costs[column + 1] + 1, substitution_cost)
            )
    return costs[-1]


def test_ranking_requires_fifteen_enrolled_and_breaks_ties_by_lowest_id(spark):
    rates = spark.sql(
        "VALUES ('small', 14, 1D), ('b', 15, .8D), ('B', 20, .8D), ('c', 15, .2D)"
    )
    top = ranking.top_sessions(
        rates.toDF("uid_sesion", "inscritos", "tasa_asistencia"), length=2
    )
    highest = "MAYOR_PARTICIPACION"
    lowest = "MENOR_PARTICIPACION"
    expected = [
        (highest, 1, "B"),
        (highest, 2, "b"),
        (lowest, 1, "c"),
        (lowest, 2, "B"),
    ]
    assert_same_rows(top.select("ranking", "posicion", "uid_sesion"), expected)


def test_absence_streaks_skip_mark_corrected_with_null_date(spark):
    log = [
        make_mark(day, f"S{day}", "7_1", present=day == 1, day=day) for day in range(4)
    ]
    log.append(make_mark(9, "S1", "7_1", True) | {"fecha": None})
    streaks = timelines.find_absence_streaks(make_df(spark, ATTENDANCE_LOG, log))
    assert_same_rows(
        streaks, [("7_1", "S0", date(2025, 2, 3), date(2025, 2, 6), 3, True)]
    )


def test_four_week_rolling_window_counts_weeks_without_marks(spark):
    present_by_day = {0: True, 6: False, 7: True, 28: False}
    log = make_df(
        spark,
        ATTENDANCE_LOG,
        [make_mark(d, f"S{d}", "7_1", present_by_day[d], d) for d in present_by_day],
    )
    student = {"clave_unica": "7_1", "materia": "AM", "modalidad": "V"}
    students = make_df(spark, schema.STUDENTS, [student])
    weekly_df = attendance.weekly_rates(attendance.get_latest_marks(log), students)
    assert_same_rows(
        weekly_df.select(
            "semana", "tasa_asistencia", "tasa_anterior", "tasa_4_semanas"
        ),
        [
            (date(2025, 2, 3), 0.5, None, 0.5),
            (date(2025, 2, 10), 1.0, 0.5, 2 / 3),
            (date(2025, 3, 3), 0.0, None, 0.5),
        ],
    )


def test_duplicates_are_detected_after_cleaning_with_null_safe_equality(spark):
    cells = [
        ("12", "4.5"),
        (" 12.0", "4.50"),
        ("12", "4.6"),
        ("13", "NP"),
        ("13", None),
    ]
    duplicates = quality.exact_duplicates(make_quiz_sheet(spark, *cells))
    actual = duplicates.select(STUDENT_KEY, schema.GRADE_COLUMN, "copias")
    assert_same_rows(actual, [("12_1", 4.5, 2), ("13_1", None, 2)])


def test_ties_share_rank_and_duplicate_rows_are_not_double_counted(spark):
    sheet_df = make_quiz_sheet(
        spark, ("1", "4"), ("1", "4"), ("2", "4"), ("3", "5"), ("4", "1"), ("5", "-")
    )
    quiz = {"materia": "AM", "modalidad": "V", "actividad": "QUIZ1", "peso": 0.5}
    activities = make_df(spark, schema.ACTIVITIES, [quiz])
    sessions = make_df(spark, schema.SESSIONS, [])
    ranked_df = performance.rank_students_in_group(
        fact.build_final_grade_audit(sheet_df, activities, sessions)
    )
    expected = [
        ("3_1", 2.5, 1, 4),
        ("1_1", 2.0, 2, 4),
        ("2_1", 2.0, 2, 4),
        ("4_1", 0.5, 4, 4),
    ]
    assert_same_rows(ranked_df.drop("uid_grupo"), expected)


def test_fuzzy_match_finds_exactly_the_ids_within_edit_distance_one(spark):
    ids = [
        "".join(chars) for n in range(5) for chars in product("1ñ\U0001f600", repeat=n)
    ]
    # Each key is shared by two student rows, and no key matches one derived from the sheet.
    keys = {student_id: f"key{index // 2}" for index, student_id in enumerate(ids)}
    course = {"materia": "AM", "grupo": "1"}
    students = [
        course | {"id_estudiante": student_id, "clave_unica": key}
        for student_id, key in keys.items()
    ]

    min_distances = {}
    for sheet_id, student_id in product(ids, ids):
        if (distance := edit_distance(sheet_id, student_id)) <= 1:
            min_distances[sheet_id, keys[student_id]] = min(
                distance, min_distances.get((sheet_id, keys[student_id]), 1)
            )

    sheet_df = make_quiz_sheet(spark, *((f" {student_id}", "3") for student_id in ids))
    actual = identity.fuzzy_match_classmates(
        sheet_df, make_df(spark, schema.STUDENTS, students)
    )
    assert_same_rows(
        actual, [("AM_1", *pair, distance) for pair, distance in min_distances.items()]
    )


def test_shared_email_links_at_most_five_ids(spark):
    emails = {
        f"a{n}": " Five@campus.example" if n else "five@campus.example"
        for n in range(5)
    }
    emails |= {f"b{n}": "six@campus.example" for n in range(6)}
    students = [
        {"id_estudiante": student_id, "email": email}
        for student_id, email in emails.items()
    ]
    expected = [(f"a{n}", "a0", 5) for n in range(5)] + [
        (f"b{n}", f"b{n}", 1) for n in range(6)
    ]
    clusters = identity.cluster_student_identities(
        make_df(spark, schema.STUDENTS, students * 2)
    )
    assert_same_rows(clusters, expected)


def test_change_history_is_ordered_by_file_save_time(spark):
    def make_file(file_id: int, day: int, cell: str) -> dict:
        content = f"uid_grupo,id_estudiante,quiz_1\nAM_1,7,{cell}\n"
        saved_at = datetime(2025, 3, day)
        return {
            "id_hoja": file_id,
            "modalidad": "V",
            "guardado_en": saved_at,
            "contenido": content,
        }

    files = make_df(
        spark,
        schema.RESENT_FILES,
        [make_file(1, 3, ""), make_file(2, 1, "4.50"), make_file(3, 2, "3")],
    )
    grades = resent.parse_file_grades(resent.validate_file_headers(files))
    history = resent.build_change_history(
        make_quiz_sheet(spark, ("7", "4.5")), grades
    ).drop(*resent.CELL_KEY)
    march_2 = datetime(2025, 3, 2)
    march_3 = datetime(2025, 3, 3)
    expected = [
        (3, False, 4.5, 3.0, march_2, march_3),
        (1, False, 3.0, None, march_3, None),
    ]
    assert_same_rows(history, expected)

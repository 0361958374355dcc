"""Tests for the feedback fact table, from raw CSV files to surrogate keys. All students are synthetic."""

from __future__ import annotations

import csv
import logging
import re
from pathlib import Path

import pytest

from gradeloom import cli, rules, schema
from gradeloom.operators import fact, sheets
from gradeloom.plans.fact import fact_surrogate_ids, grades_long
from gradeloom.plans.gradebook import Gradebook
from tests.comparison import assert_same_rows, executed_plan
from tests.datasets import make_df, write_files

WORKED_EXAMPLE = {
    "staging/CALIFICACIONES_VIRTUAL.csv": (
        "\N{BYTE ORDER MARK} uid_grupo ,id_estudiante,Quiz_1,PARCIAL_1,CORTE_1,PARCIAL_2,QUIZ_2,"
        "QUIZ_3,Autoevaluación,COEVALUACION,ACA_FINAL\r\n"
        "AM_501,1001.0,1.0,2.0,1.5,3.0,4.0,4.5,1.15,,5.0\r\n"
        "AM_501,,3,3,3,3,3,3,3,3,3\r\n"
        "AM_501,NA,3,3,3,3,3,3,3,3,3\r\n"
    ),
    "staging/CALIFICACIONES_PRESENCIAL.csv": """\
UID_GRUPO,ID_ESTUDIANTE,QUIZ_1,PARCIAL_1,DEBATE,PROY_DES
GES_AMB_7,2002,4.51,-0.5,5.5,4.25
ZZ_9,3003,5.0,,,
""",
    "core/ACTIVIDADES.csv": """\
NUM_SESION,PESO,UID_ACTIVIDAD,MATERIA,MODALIDAD,ACTIVIDAD,HITO,CORTE
2,0.1,V1,AM,V,QUIZ1,H1,C1
3,0.2,V2,AM,V,PARCIAL1,H1,C1
6,0.2,V3,AM,V,PARCIAL2,H2,C2
7,0.1,V4,AM,V,QUIZ2,H2,C2
9,0.1,V5,AM,V,QUIZ3,H3,C3
11,0.025,V6,AM,V,AUTO,H4,C3
11,0.025,V7,AM,V,COE,H4,C3
10,0.25,V8,AM,V,PROY_FINAL,H4,C3
2,0.05,P1,GES_AMB,P,QUIZ1,H1,C1
3,0.15,P3,GES_AMB,P,PARCIAL1,H1,C1
05,0.075,P4,GES_AMB,P,DEBATE,H2,C2
7,0.125,P5,GES_AMB,P,PROY_DES,H3,C2
""",
    "core/REGISTRO_SESIONES.csv": "UID_SESION,MATERIA,GRUPO,UID_GRUPO,SESION\n"
    + "".join(f"A{number},AM,501,AM_501,{number}.0\n" for number in range(1, 12))
    + "".join(
        f"G{number},GES_AMB,7,GES_AMB_7,{number}\n" for number in range(1, 12, 2)
    ),
    "core/DICCIONARIO_FEEDBACK.csv": '''\
COD_FEEDBACK,CONCEPTO,TIPO_ERROR,COEF_IMPACTO,MATERIA,MENSAJE
STRUCT,c,t,0.20,AM,"Dos líneas,
con ""comillas"""
THEORY,c,t,0.50,AM,m
ARGUE,c,t,0.40,AM,m
GAP,c,t,0.30,AM,m
FORM,c,t,0.80,AM,m
STYLE,c,t,0.80,GES_AMB,m
''',
}

# Computed by hand from the input files above.
EXPECTED_FACT = """\
A2,1001_501,V1,1.0,0.1,,GEN_NULO|GEN_PLAG
A3,1001_501,V2,2.0,0.4,,STRUCT
A6,1001_501,V3,3.0,0.6,,THEORY|ARGUE
A7,1001_501,V4,4.0,0.4,,SIN_CODIGO_DISPONIBLE
A9,1001_501,V5,4.5,0.45,,FORM|GEN_TARD
A11,1001_501,V6,1.15,0.0288,,STRUCT
A11,1001_501,V7,,,,
A10,1001_501,V8,5.0,1.25,,GEN_OK
,2002_7,P1,4.51,0.2255,,GEN_OK
G3,2002_7,P3,-0.5,-0.075,,GEN_NULO|GEN_PLAG
,2002_7,P4,5.5,0.4125,,
G7,2002_7,P5,4.25,0.5312,,STYLE|GEN_TARD
,3003_9,,5.0,,,
,3003_9,,,,,
,3003_9,,,,,
,3003_9,,,,,
"""


def read_output_records(output_dir: Path) -> list[list[str]]:
    records = []
    for part_file in output_dir.glob("part-*.csv"):
        header, *rows = csv.reader(part_file.read_text(encoding="utf-8").splitlines())
        assert header == [name.upper() for name in fact.FACT_COLUMNS]
        records += rows
    return records


def test_cli_writes_expected_fact_for_worked_example(spark, tmp_path, caplog):
    data_dir = write_files(tmp_path / "data", WORKED_EXAMPLE)
    output_dir = tmp_path / "not" / "there yet"
    with caplog.at_level(logging.INFO, "gradeloom"):
        exit_codes = [cli.main(["fact", data_dir, str(output_dir)]) for _ in range(2)]
    assert exit_codes == [0, 0]
    actual = read_output_records(output_dir / "LOG_TRANSACCIONAL_FEEDBACK")
    assert_same_rows(actual, list(csv.reader(EXPECTED_FACT.splitlines())))
    assert "16 rows, of which 2 (12.5%) are GEN_OK" in caplog.text


def test_missing_input_exits_with_code_1_and_logs_path(spark, tmp_path, caplog):
    files = {
        name: text for name, text in WORKED_EXAMPLE.items() if "SESIONES" not in name
    }
    data_dir = write_files(tmp_path / "data", files)
    assert cli.main(["fact", data_dir, str(tmp_path / "out")]) == 1
    assert f"{data_dir}/core/REGISTRO_SESIONES.csv" in caplog.text
    assert not (tmp_path / "out").exists()


def test_each_sheet_file_unpivots_only_its_own_activity_columns(spark, tmp_path):
    files = {
        "CALIFICACIONES_VIRTUAL.csv/a.csv": "uid_grupo,id_estudiante,quiz_1\nAM_1,1,4\n",
        "CALIFICACIONES_VIRTUAL.csv/b.csv": "quiz_2,id_estudiante,uid_grupo\n,2,AM_2\n",
        "CALIFICACIONES_PRESENCIAL.csv": "uid_grupo,id_estudiante,nota_final\nAM_3,3,4\n",
    }
    grades = grades_long(spark, write_files(tmp_path, files))
    actual = grades.select(schema.STUDENT_KEY, "actividad", schema.GRADE_COLUMN)
    assert_same_rows(actual, [("1_1", "QUIZ1", 4.0), ("2_2", "QUIZ2", None)])


def test_supports_custom_activities_and_bands(spark):
    sheet = spark.sql(
        "SELECT 'AM_1' AS uid_grupo, '7' AS id_estudiante, '2.9' AS ensayo"
    )
    grades = sheets.unpivot_grades(sheets.clean_sheet(sheet, "H", {"ensayo": "ENSAYO"}))
    entry = {"orden": 1, "cod_feedback": "REPASA", "materia": "AM", "coef_impacto": 0.3}
    bands = [
        rules.Band("REPRUEBA", 2.99, (0.0, 0.5), ("TUTORIA",)),
        rules.Band("APRUEBA", 5.0),
    ]
    estimated = fact.add_feedback_candidates(
        grades, make_df(spark, schema.DICTIONARY, [entry]), bands
    )
    actual = estimated.select("actividad", "tramo", "cod_feedback_estimado")
    assert_same_rows(actual, [("ENSAYO", "REPRUEBA", "REPASA|TUTORIA")])


def test_fact_plan_broadcasts_small_dimensions_and_has_no_python_udfs(spark, small_dir):
    plan = executed_plan(Gradebook(spark, small_dir).fact)
    assert plan.count("BroadcastHashJoin") == 3
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)

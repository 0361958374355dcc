"""Tests for inputs with mixed schemas, nested folders and nonstandard names. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradeloom import cli, schema
from gradeloom.plans import attendance, fact, imports, publication, warehouse
from gradeloom.plans.gradebook import Gradebook
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY
from gradeloom.sources import inputs, reports
from tests.comparison import assert_same_rows
from tests.datasets import ONLINE_SHEET, arrow_table, make_mark, write_files

LOG_HEADER = (
    "FECHA,UID_GRUPO,UID_SESION,CLAVE_UNICA_ESTUDIANTE,ASISTENCIA_BOOL,NOMBRE\n"
)
LOG_ROW_PREFIX = "2025-02-03,AM_1,S1"
SESSIONS_CSV = (
    "UID_SESION,MATERIA,GRUPO,UID_GRUPO,SESION,ASISTENTES,LATENCIA_MIN\n"
    "S1,AM,1,AM_1,1,12.0,NA\n"
    "S2,AM,1,AM_1,11 y 12,3,\n"
    'S3,AM,1,AM_1,3,doce,"3,5"\n'
)


def write_csv_inputs(folder, files: dict[str, str]) -> str:
    """Write all seven inputs as CSV, using a header-only file for any input not provided."""
    tables = {f"{table.name.upper()}.csv": table for table in schema.SOURCE_TABLES}
    missing = (
        name
        for name in tables
        if not any(name.lower() in path.lower() for path in files)
    )
    return write_files(
        folder, {name: ",".join(tables[name].columns) for name in missing} | files
    )


def write_parts(folder, table: schema.Table, parts: dict[str, pa.Table]) -> str:
    for name, part in parts.items():
        path = folder / f"{table.name}.parquet" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(part, path)
    return str(folder)


@pytest.mark.parametrize("names", ["a b c later/d", "z y%20[1] x w"])
def test_sheet_parquet_parts_keep_their_own_schemas(spark, tmp_path, names):
    standard_row = {"uid_grupo": "AM_1", "id_estudiante": "4", "quiz_3": "1.0"}
    parts = [
        pa.table({"uid_grupo": ["AM_1"], "id_estudiante": ["1"], "quiz_1": ["4.0"]}),
        pa.table({"uid_grupo": ["AM_1"], "id_estudiante": ["2"], "quiz_2": ["3.0"]}),
        pa.table(
            {"Autoevaluación": [5.0], "ID_ESTUDIANTE": [3], "Uid_Grupo": ["AM_1"]}
        ),
        arrow_table(ONLINE_SHEET, [standard_row]),
    ]
    write_parts(tmp_path, ONLINE_SHEET, dict(zip(names.split(), parts)))
    grades_df = fact.grades_long(spark, write_csv_inputs(tmp_path, {})).select(
        STUDENT_KEY, "actividad", GRADE_COLUMN
    )
    expected = [("1_1", "QUIZ1", 4.0), ("2_1", "QUIZ2", 3.0), ("3_1", "AUTO", 5.0)]
    ungraded = "QUIZ1 PARCIAL1 PARCIAL2 QUIZ2 AUTO COE PROY_FINAL".split()
    expected += [("4_1", "QUIZ3", 1.0), *(("4_1", code, None) for code in ungraded)]
    assert_same_rows(grades_df, expected)


def test_parquet_parts_may_differ_in_column_case_and_type(spark, tmp_path):
    standard_part = arrow_table(
        schema.ATTENDANCE_LOG, [make_mark(1, "S1", "7_1", False)]
    )
    uppercase_columns = {
        name.upper(): [value] for name, value in make_mark(2, "S1", "8_1", 1.0).items()
    }
    parts = {"a": standard_part, "later/b": pa.table(uppercase_columns)}
    log_df = Gradebook(spark, write_parts(tmp_path, schema.ATTENDANCE_LOG, parts)).log
    assert_same_rows(log_df.select("id", "asistencia_bool"), [(1, False), (2, True)])


def test_reads_partition_column_from_folder_name(spark, tmp_path):
    table = arrow_table(schema.ATTENDANCE_LOG, [make_mark(1, "S1", "7_1", True)]).drop(
        ["fecha"]
    )
    data_dir = write_parts(
        tmp_path, schema.ATTENDANCE_LOG, {"fecha=2025-05-06/a": table}
    )
    assert_same_rows(
        Gradebook(spark, data_dir).log.select("id", "fecha"), [(1, date(2025, 5, 6))]
    )


@pytest.mark.parametrize("part", ["", "part"])
def test_rejects_parquet_missing_required_column(spark, tmp_path, caplog, part):
    table = arrow_table(schema.ATTENDANCE_LOG, [make_mark(1, "S1", "7_1", True)])
    data_dir = write_parts(
        tmp_path, schema.ATTENDANCE_LOG, {part: table.drop(["asistencia_bool"])}
    )
    assert cli.main(["run", "session_attendance", data_dir, str(tmp_path / "out")]) == 1
    assert "log_asistencia.parquet" in caplog.text
    assert "lacks the columns asistencia_bool" in caplog.text


def test_reads_nested_files_and_decimal_booleans_and_reports_cast_failures(
    spark, tmp_path, caplog
):
    files = {
        "LOG_ASISTENCIA.csv/a.csv": f"{LOG_HEADER}{LOG_ROW_PREFIX},1_1,1.0,\n{LOG_ROW_PREFIX},2_1,,\n",
        "LOG_ASISTENCIA.csv/2026/b.csv": f"{LOG_HEADER}{LOG_ROW_PREFIX},3_1,0.0,\n{LOG_ROW_PREFIX},4_1,tarde,\n",
    }
    output_dir = str(tmp_path / "out")
    publication.publish_all_outputs(
        spark, write_csv_inputs(tmp_path / "in", files), output_dir
    )
    assert_same_rows(reports.SESSION_RATES.read(spark, output_dir), [("S1", 1, 2, 0.5)])
    expected_failures = [("log_asistencia", "asistencia_bool", "tarde", 1)]
    assert_same_rows(
        reports.UNREADABLE_VALUES.read(spark, output_dir), expected_failures
    )
    assert "log_asistencia.asistencia_bool: 1 unreadable" in caplog.text


@pytest.mark.parametrize("with_ids", [True, False])
def test_log_file_is_split_into_partitions_unless_it_has_quoted_newlines(
    spark, configure, tmp_path, with_ids
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    names = ['Ana "A", 5\' 2'] * 2_000 + ["Luis\r\nPeña,\n"] * 500

    def build_csv(indices: range) -> str:
        escaped_names = (names[i].replace('"', '""') for i in indices)
        lines = [
            LOG_HEADER,
            *(
                f'{LOG_ROW_PREFIX},{i},1,"{name}"\n'
                for i, name in zip(indices, escaped_names)
            ),
        ]
        ids = ["ID", *(i + 1 for i in indices)]
        return "".join(
            f"{row_id},{line}" if with_ids else line for row_id, line in zip(ids, lines)
        )

    parts = {"1.csv": build_csv(range(2_000)), "2.csv": build_csv(range(2_000, 2_500))}
    write_files(tmp_path / "LOG_ASISTENCIA.csv", parts)
    log_df = Gradebook(spark, str(tmp_path)).log
    partition_ids_df = (
        log_df.selectExpr("id", "spark_partition_id() AS task")
        .filter("id <= 2000")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 5
    expected = [(i + 1, str(i), name) for i, name in enumerate(names)]
    assert_same_rows(log_df.select("id", STUDENT_KEY, "nombre"), expected)


def test_reads_header_with_quoted_newline(spark, tmp_path):
    sheet_csv = 'uid_grupo,"Nota\nextra",id_estudiante,quiz_1\nAM_1,,7,4\n'
    grades_df = fact.grades_long(
        spark, write_csv_inputs(tmp_path, {"CALIFICACIONES_VIRTUAL.csv": sheet_csv})
    )
    assert_same_rows(grades_df.select(STUDENT_KEY, GRADE_COLUMN), [("7_1", 4.0)])


def test_unparseable_csv_values_are_audited_and_quarantined_verbatim(spark, tmp_path):
    data_dir = write_csv_inputs(
        tmp_path / "in", {"REGISTRO_SESIONES.csv": SESSIONS_CSV}
    )
    expected_violations = [
        ("registro_sesiones", name, 1)
        for name in ("sesion", "asistentes", "latencia_min")
    ]
    assert_same_rows(warehouse.type_violations(spark, data_dir), expected_violations)
    assert warehouse.null_violations(spark, data_dir).filter("nulos > 0").isEmpty()

    output_dir = tmp_path / "out"
    warehouse.star_schema_load(spark, data_dir, str(output_dir))
    sessions_df = warehouse.read_warehouse(spark, str(output_dir))[schema.SESSIONS]
    assert_same_rows(sessions_df.select("uid_sesion", "asistentes"), [("S1", 12)])
    quarantine_df = spark.read.parquet(
        str(output_dir / warehouse.QUARANTINE / schema.SESSIONS.name)
    )
    assert {
        row.regla: json.loads(row.fila)["ilegibles"] for row in quarantine_df.collect()
    } == {
        "TIPO:sesion": {"sesion": "11 y 12"},
        "TIPO:asistentes": {"asistentes": "doce", "latencia_min": "3,5"},
    }


def test_quoted_empty_fields_can_be_read_as_null(spark, configure, tmp_path):
    log_csv = (
        f'{LOG_HEADER}"2025-02-03","AM_1","","1_1","1",""\n{LOG_ROW_PREFIX},1_1,1,\n'
    )
    data_dir = write_csv_inputs(tmp_path, {"LOG_ASISTENCIA.csv": log_csv})
    assert attendance.session_attendance(spark, data_dir).count() == 2
    configure({inputs.MISSING_TOKENS_SETTING: "true"})
    assert_same_rows(
        attendance.session_attendance(spark, data_dir), [("S1", 1, 1, 1.0)]
    )


def test_import_profiles_every_field_and_writes_data_folder(spark, tmp_path):
    later_csv = 'uid_grupo,"SESION",uid_sesion,materia\n"",4,"S4"," NA"\n'
    files = {
        "2025/REGISTRO_SESIONES.csv": SESSIONS_CSV,
        "2026/q1/registro_sesiones.csv/x/y.csv": later_csv,
    }
    exports_dir = write_csv_inputs(tmp_path / "actividades", files)
    output_dir = str(tmp_path / "out")
    profile_df = imports.import_exports(spark, exports_dir, output_dir)
    sessions_profile_df = profile_df.filter("tabla = 'registro_sesiones'").drop("tabla")
    expected = [
        ("sesion", 4, 0, 1, 3, 0),
        ("asistentes", 4, 1, 1, 2, 0),
        ("latencia_min", 4, 3, 1, 0, 0),
        ("materia", 4, 0, 0, 2, 0),
        ("uid_grupo", 4, 1, 0, 1, 0),
    ]
    assert set(expected) < set(sessions_profile_df.collect())
    assert_same_rows(
        profile_df.filter("columna = 'peso'"), [("actividades", "peso", 0, 0, 0, 0, 0)]
    )
    session_numbers_df = Gradebook(spark, output_dir).sessions.select("sesion")
    assert_same_rows(session_numbers_df, [(1.0,), (None,), (3.0,), (4.0,)])
    unparseable_df = reports.UNREADABLE_VALUES.read(spark, output_dir).select("texto")
    assert_same_rows(unparseable_df, [("11 y 12",), ("doce",), ("3,5",)])


def test_import_with_missing_input_writes_nothing(spark, tmp_path, caplog):
    exports_dir = write_files(tmp_path / "in", {"REGISTRO_SESIONES.csv": SESSIONS_CSV})
    assert cli.main(["import", exports_dir, str(tmp_path / "out")]) == 1
    assert f"{exports_dir}/REGISTRO_ESTUDIANTES.csv" in caplog.text
    assert not (tmp_path / "out").exists()


def test_fact_table_includes_newly_mapped_activity_column(spark, tmp_path):
    files = {
        "CALIFICACIONES_VIRTUAL.csv": "uid_grupo,id_estudiante,Exposición 1.º,quiz_1\nAM_1,7,4,5\n",
        "ACTIVIDADES.csv": "uid_actividad,materia,modalidad,actividad,peso,num_sesion\n"
        "E,AM,V,L'EXPO,0.25,1\n",
        "REGISTRO_SESIONES.csv": SESSIONS_CSV,
        "mapping.json": json.dumps({"V": {"exposicion 1.º ": "L'EXPO"}}),
    }
    data_dir = write_csv_inputs(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            ["fact", data_dir, output_dir, "--activities", f"{data_dir}/mapping.json"]
        )
        == 0
    )
    expected = [("S1", "7_1", "E", 4.0, 1.0, None, None)]
    assert_same_rows(reports.FEEDBACK_FACT.read(spark, output_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "audit_sample",
        "enrolment_coverage",
        "final_grade_forecast",
        "student_history",
        "unknown_student_matches",
    ],
)
def test_sheet_without_activity_columns_yields_no_rows(spark, tmp_path, name):
    sheet_csv = "uid_grupo,id_estudiante,corte_1,nota_final\nAM_1,7,3,4\n"
    files = {"CALIFICACIONES_VIRTUAL.csv": sheet_csv}
    if name == "unknown_student_matches":
        header = "clave_unica,id_estudiante,nombre,materia,modalidad,grupo"
        files["REGISTRO_ESTUDIANTES.csv"] = f"{header}\n8_1,8,Ana,AM,V,1\n"
    assert cli.available_queries()[name](
        spark, write_csv_inputs(tmp_path, files)
    ).isEmpty()

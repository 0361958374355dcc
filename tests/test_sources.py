from __future__ import annotations

import gzip
from datetime import datetime
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradeloom import cli, schema
from gradeloom.plans import resent
from gradeloom.plans.gradebook import Gradebook
from gradeloom.sources import inputs, scratch
from gradeloom.sources.csv_files import MULTI_LINE_SETTING, read_csv, write_csv
from tests.comparison import assert_same_rows
from tests.datasets import ONLINE_SHEET, write_files

TYPES = {"id": "bigint", "texto": "string"}

# Synthetic strings that commonly break CSV readers and writers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "NA",
    "a,b",
    '"',
    '""',
    ' "a" ',
    "a\nb",
    "a\r\nb",
    "\r",
    "a\\",
    '\\"x',
    "#x",
    "\x00",
    "\U0001f600",
    "n\N{COMBINING TILDE}",
    "\N{BYTE ORDER MARK}a",
    "x" * 20_000,
]


@pytest.mark.parametrize("keep_empty_text", [True, False])
def test_csv_round_trip_preserves_text(spark, tmp_path, keep_empty_text):
    rows = [(2**53 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    df = spark.createDataFrame(rows, schema.to_ddl(TYPES))
    write_csv(df.select("texto", "id"), tmp_path / "out", keep_empty_text)
    expected = rows if keep_empty_text else [(key, text or None) for key, text in rows]
    assert_same_rows(read_csv(spark, tmp_path / "out", TYPES), expected)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "a [1].csv": "ID,TEXTO\n1,uno\n",
        "b%20.csv": '\N{BYTE ORDER MARK}" Texto",sobra,íd\r\ndos,x,2.0\r\n\r\ntres\r\n',
        "c.csv": "\n\nid,texto\n2.5,cuatro\n",
        "empty.csv": "",
        "_marker": "not,data\n1,2\n",
    }
    input_dir = write_files(tmp_path, files)
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"texto,id\ncinco,5\n"))
    expected = [(1, "uno"), (2, "dos"), (None, "tres"), (None, "cuatro"), (5, "cinco")]
    assert_same_rows(read_csv(spark, input_dir, TYPES), expected)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("id\n1\n", "lacks the columns texto"),
        ("id,texto, ID\n", "named id"),
        ("", "No CSV header"),
    ],
)
def test_invalid_header_raises_error_with_file_name(spark, tmp_path, text, complaint):
    write_files(tmp_path, {"bad.csv": text})
    with pytest.raises(ValueError, match=complaint) as exc_info:
        read_csv(spark, tmp_path / "bad.csv", TYPES)
    assert "bad.csv" in str(exc_info.value)


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    output_dir = write_files(tmp_path, {"thesis.txt": "precious"})
    for write in (write_csv, scratch.store):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            write(spark.range(1), output_dir)
    assert (tmp_path / "thesis.txt").read_text() == "precious"


def test_missing_path_raises_error_with_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv(spark, tmp_path / "nowhere", TYPES)


def test_csv_is_splittable_when_multiline_is_disabled(spark, configure, tmp_path):
    configure({MULTI_LINE_SETTING: "false", "spark.sql.files.maxPartitionBytes": "4k"})
    lines = "".join(f"{number},t\n" for number in range(3_000))
    df = read_csv(
        spark, write_files(tmp_path, {"big.csv": f"id,texto\n{lines}"}), TYPES
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(df, [(number, "t") for number in range(3_000)])


def test_parses_spreadsheet_formatted_csv_values(spark, tmp_path):
    text = (
        "UID_SESION,MATERIA,GRUPO,UID_GRUPO,SESION,ASISTENTES,ICE_INDICE,BIT_DRM,TIMESTAMP_INICIO\n"
        "S1,NA,007,NA_007,4.5,12.0,NaN,True,2025-02-03 08:00:00\n"
    )
    data_dir = write_files(tmp_path, {"core/REGISTRO_SESIONES.csv": text})
    start = datetime(2025, 2, 3, 8)
    expected = [
        ("S1", start, None, "NA", "007", "NA_007", 4.5, 12, None, None, None, True)
    ]
    assert_same_rows(inputs.read_table(spark, data_dir, schema.SESSIONS), expected)


def test_missing_log_ids_are_generated_in_file_order(spark, tmp_path):
    header = "FECHA,UID_GRUPO,UID_SESION,CLAVE_UNICA_ESTUDIANTE,ASISTENCIA_BOOL\n"
    prefix = "2025-02-03,AM_1,S1"
    files = {
        "LOG_ASISTENCIA.csv/1.csv": f"{header}{prefix},7_1,1\n",
        "LOG_ASISTENCIA.csv/2.csv": f"{header}{prefix},8_1,0\n{prefix},7_1,0\n{prefix},8_1,1\n",
    }
    marks = Gradebook(spark, write_files(tmp_path, files)).marks
    actual = marks.select(schema.STUDENT_KEY, "asistencia_bool")
    assert_same_rows(actual, [("7_1", False), ("8_1", True)])

    write_files(tmp_path, {"LOG_ASISTENCIA.csv/3.csv": f"ID,{header}"})
    with pytest.raises(ValueError, match="Only some of the files"):
        inputs.read_table(spark, str(tmp_path), schema.ATTENDANCE_LOG)


def test_missing_optional_columns_are_null_filled_and_logged(spark, tmp_path, caplog):
    text = "UID_SESION,UID_GRUPO,SESION\nS1,AM_1,1\n"
    sessions = Gradebook(
        spark, write_files(tmp_path, {"REGISTRO_SESIONES.csv": text})
    ).sessions
    assert_same_rows(sessions.select("uid_sesion", "materia"), [("S1", None)])
    assert "lacks the columns materia, grupo" in caplog.text


def test_parquet_sheet_column_names_are_normalized(spark, tmp_path):
    sheet = pa.table(
        {"UID_GRUPO": ["AM_1"], "Id_Estudiante": [7], "Autoevaluación": [4.5]}
    )
    pq.write_table(sheet, tmp_path / f"{ONLINE_SHEET.name}.parquet")
    (sheet_df,) = inputs.read_sheet(spark, str(tmp_path), ONLINE_SHEET)
    expected = {"uid_grupo": "AM_1", "id_estudiante": "7", "autoevaluacion": "4.5"}
    assert sheet_df.first().asDict() == expected


def test_ingest_loads_raw_sheets_and_quarantines_invalid_files(spark, tmp_path):
    header = "uid_grupo,id_estudiante,aca_final"
    files = {
        "V/grupo 1.csv": f"{header}\nAM_1,,3\n\nAM_1,7.0,4.5\n",
        "notas_presencial.csv": f"{header}\r\nAM_2,8\r\n",
        "P/vacía.csv": "",
        "P/punto_y_coma.csv": "uid_grupo;id_estudiante\nAM_1;7\n",
        "P/doble.csv": f"{header},ACA_FINAL \n",
        "P/documento.csv": "uid_grupo,documento\n",
        "suelta.csv": f"{header}\nAM_3,9,1\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    assert cli.main(["ingest", input_dir, str(output_dir)]) == 0

    grades = spark.read.parquet(str(output_dir / resent.FILE_GRADES)).drop("id_hoja")
    online = (2, "PROY_FINAL", "V", "AM_1", "AM", "7_1", 4.5)
    in_person = (1, "FINAL", "P", "AM_2", "AM", "8_2", None)
    assert_same_rows(grades, [online, in_person])
    rejected = spark.read.parquet(str(output_dir / resent.REJECTED_FILES)).collect()
    assert sorted((row.archivo.rpartition("/")[2], row.motivo) for row in rejected) == [
        ("doble.csv", "COLUMNA_REPETIDA"),
        ("documento.csv", "FALTA_ID_ESTUDIANTE"),
        ("punto_y_coma.csv", "FALTA_UID_GRUPO"),
        ("suelta.csv", "MODALIDAD_DESCONOCIDA"),
        ("vacía.csv", "SIN_ENCABEZADO"),
    ]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        urlparse(scratch.get_shared_folder(spark)).path in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={scratch.SHARED_FOLDER_SETTING: "/shared"}
    )
    assert scratch.get_shared_folder(configured_spark) == "/shared"
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

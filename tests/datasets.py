"""Builders for small test input datasets. All IDs, names and emails are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gradeloom import schema
from gradeloom.rules import ACTIVITY_CODES
from gradeloom.schema import STUDENT_KEY, Table
from tests.comparison import INPUT_TABLES

Rows = list[dict]

ONLINE_SHEET = schema.SHEETS["V"]
IN_PERSON_SHEET = schema.SHEETS["P"]
NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with the table's source schema, filling missing columns with null."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.delivered_types.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table, rows), schema.to_ddl(table.delivered_types)
    )


def write_folder(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def write_files(data_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files, keyed by path relative to ``data_dir``, without newline translation."""
    for name, text in files.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_bytes(text.encode())
    return str(data_dir)


def read_rows(data_dir: str | Path, table: Table) -> Rows:
    return pq.read_table(Path(data_dir, f"{table.name}.parquet")).to_pylist()


def make_mark(
    row_id: int, session_id: str, student_key: str, present: bool | None, day: int = 0
) -> dict:
    """Build an attendance log row dated ``day`` days after the start of the term."""
    return {
        "id": row_id,
        "fecha": date(2025, 2, 3) + timedelta(days=day),
        "uid_sesion": session_id,
        STUDENT_KEY: student_key,
        "uid_grupo": "AM_1",
        "asistencia_bool": present,
    }


# Deliberately corrupted synthetic values, chosen to cause as many kinds of collision as possible.
_GROUPS = ["AM_1", "AM_2", "BIO_CEL_1", "AÑO_3"]
_DIRTY_GROUPS = ["SOLO", "A_", "_9", "am_1", "AM_1 ", "ZZ_9", "AM_1\n", "NA", "", None]
_IDS = [str(number) for number in range(100, 122)]
_DIRTY_IDS = [
    "100.0",
    " 101.0\xa0",
    "102.0.0",
    "103.00",
    "\t104",
    "0105",
    "1o6",
    "10",
    "1077",
    "1ñ8",
    "1\U0001f6009",
    "10_5",
    " ",
    ".0",
    "",
    "NA",
    "null",
    "9" * 31,
    None,
]
_DIRTY_CELLS = [
    "4,5",
    "45",
    "-0.5",
    "NP",
    "1e0",
    "4d",
    "0x1p1",
    "Infinity",
    "NaN",
    " NA",
    "#N/A",
    "",
    " ",
    ".",
    "+3",
    "3.",
    ".5",
    "-0",
    "3..8",
    " 3.5\xa0",
    "4.5\n",
    "٣",
    "9.995",
    "9.994",
    "5.5",
    "5.004",
    "2.9966666666666666",
    "1.15",
    None,
]
_NAMES = ["Ana Núñez", "Luis Peña"]
_DIRTY_NAMES = [
    "ANA  NUNEZ",
    "ana\xa0nu\u0301n\u0303ez ",
    "Núñez Ana",
    "Ana, Núñez",
    'Luis "Lu" Peña',
    "Luis\r\nPeña",
    "Luis Peña \U0001f600",
    "back\\slash\\",
    "NA",
    "\N{COMBINING ACUTE ACCENT}",
    " ",
    "",
    "x" * 151,
    None,
]
_CODES = [
    "GEN_OK",
    "GEN_NULO",
    "GEN_PLAG",
    "GEN_TARD",
    *(f"C{number}" for number in range(24)),
]
_START = datetime(2025, 2, 3, 8, 0, 0, 123456)


class _CampusGenerator:
    """Generates random rows with occasional edge-case values in every column."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.one_of = self.random.choice

    def pick(
        self,
        normal_values: list,
        edge_cases: list | tuple = (None,),
        share: float = 0.1,
    ):
        return self.random.choice(
            edge_cases if self.random.random() < share else normal_values
        )

    def repeated(self, rows: Rows) -> Rows:
        rows = rows + self.random.choices(rows, k=len(rows) // 12)
        return self.random.sample(rows, len(rows))

    def key(self, group: str) -> str | None:
        valid_key = f"{self.one_of(_IDS)}_{group.rpartition('_')[2]}"
        return self.pick([valid_key], [None, "", "_1", f"{valid_key} ", "100_"], 0.05)

    def sheet_row(self, table: Table) -> dict:
        grades = [
            f"{tenths / 10:.{decimals}f}"
            for tenths in range(0, 51, 5)
            for decimals in (1, 2)
        ]
        return {
            name: self.pick(grades, _DIRTY_CELLS, 0.08) for name in table.columns
        } | {
            "uid_grupo": self.pick(_GROUPS, _DIRTY_GROUPS, 0.15),
            "id_estudiante": self.pick(_IDS, _DIRTY_IDS, 0.3),
            "nombre": self.pick(_NAMES, _DIRTY_NAMES),
            "grupo_proyecto": self.pick(["E1", "E2"], ["e1", "N/A", " ", None]),
        }

    def student(self) -> dict:
        group = self.one_of(_GROUPS)
        subject, _, group_number = group.rpartition("_")
        key = self.key(group)
        email = f"u{self.random.randrange(300)}@campus.example"
        return {
            "clave_unica": key,
            "id_estudiante": self.pick([(key or "107").partition("_")[0]], _DIRTY_IDS),
            "nombre": self.pick(_NAMES, _DIRTY_NAMES, 0.2),
            "email": self.pick(
                [email, f"\xa0{email.upper()} "], ["none@campus.example", " "], 0.3
            ),
            "materia": self.pick([subject], [None, "", "AM"]),
            "modalidad": self.pick(["V", "P"], [None, "", "v", "GLOBAL"], 0.15),
            "grupo": self.pick([group_number]),
        }

    def session(self, group: str, number: int) -> dict:
        subject, _, group_number = group.rpartition("_")
        start = _START + timedelta(days=7 * number, hours=self.random.randrange(3))
        return {
            "uid_sesion": self.pick(
                [f"{group}_S{number}"], [None, "", "AM_1_S1"], 0.06
            ),
            "timestamp_inicio": self.pick([start], [None, _START]),
            "timestamp_fin": self.pick([start + timedelta(hours=2)], [None, _START]),
            "materia": self.pick([subject], share=0.03),
            "grupo": self.pick([group_number], share=0.03),
            "uid_grupo": self.pick([group], _GROUPS + _DIRTY_GROUPS),
            "sesion": self.pick(
                [number], [None, NAN, INFINITY, 3e9, -0.5, 2, number - 0.5], 0.2
            ),
            "asistentes": self.pick([5, 8, 9], [None, 40]),
            "inscritos": self.pick([14, 15, 16]),
            "latencia_min": self.pick(
                [3.25], [None, NAN, 9999.995, 9999.994, -INFINITY]
            ),
            "ice_indice": self.pick([0.5], [None, 99.99995, 99.99994]),
            "bit_drm": self.pick([True, False]),
        }

    def activity(self, subject: str, modality: str, code: str) -> dict:
        return {
            "uid_actividad": self.pick(
                [f"{subject}{modality}-{code}"], [None, "AMV-COE"], 0.05
            ),
            "materia": self.pick([subject], share=0.03),
            "modalidad": self.pick([modality], [None, "H"], 0.03),
            "actividad": self.pick([code], [None, "QUIZ1", "EXTRA"], 0.08),
            "hito": self.pick(["H1", "H2"], share=0.03),
            "corte": self.pick(["C1", "C2", "C3"], [None, "C10", ""]),
            "peso": self.pick([0.025, 0.1, 0.125], [None, NAN, 0.0, 25.0, -0.1]),
            "num_sesion": self.pick(
                list("12345678"), [None, "04", "5.0", "0", "11 y 12"]
            ),
        }

    def code(self, position: int) -> dict:
        return {
            "orden": position,
            "cod_feedback": self.pick(
                [_CODES[position % len(_CODES)]], [None, "C1", "C2|C3"]
            ),
            "concepto": self.pick([f"Concepto {position}"]),
            "tipo_error": "Forma",
            "coef_impacto": self.pick(
                [0.2, 0.4, 0.5, 0.6, 0.7, 0.8], [None, NAN, 0.3, 80.0]
            ),
            "materia": self.pick(["AM", "BIO_CEL", "SOLO"], [None, "TODAS"]),
            "mensaje": self.pick(['Revisa "esto",\nluego entrega.']),
        }

    def log_row(self, row_id: int) -> dict:
        group = self.one_of(_GROUPS)
        session_number = self.random.randint(1, 10)
        day = _START.date() + timedelta(days=7 * session_number)
        return {
            "id": 2**53 + row_id,
            "fecha": self.pick([day], [None, _START.date(), day + timedelta(days=6)]),
            "uid_sesion": self.pick(
                [f"{group}_S{session_number}"], [None, "", "NA", "\U0001f600"], 0.04
            ),
            STUDENT_KEY: self.key(group),
            "nombre": self.pick(_NAMES, _DIRTY_NAMES, 0.3),
            "uid_grupo": self.pick([group], _DIRTY_GROUPS, 0.01),
            "asistencia_bool": self.pick([True, False], share=0.05),
            "origen_dato": self.pick(["LISTA", "QR"], [None, "", "QR ", "x" * 31]),
        }

    def resent_file(self, file_id: int) -> dict:
        modality = self.one_of(["V", "P"])
        table = schema.SHEETS[modality]
        columns = table.columns[:2] + self.random.sample(
            table.columns[2:], file_id % 12
        )
        extra_columns = [["Observación"], ["quiz 1", "Pingüino"], columns[-1:], [""]]
        columns += self.pick([[]], extra_columns, 0.3)
        columns = self.random.sample(columns, len(columns) - self.pick([0], [1]))
        format_header = self.one_of(
            [str, str.upper, lambda name: f" {name.title().replace('ion', 'ión')}"]
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.one_of(["\n", "\r\n", "\n\n"]))
        writer.writerow(map(format_header, columns))
        for _ in range(self.random.randrange(12)):
            row = self.sheet_row(table)
            writer.writerow(
                [row.get(name) for name in columns][: self.pick([None], [1, 3])]
            )
        content = self.pick(["", "\ufeff"], ["\r\n"]) + buffer.getvalue()
        return {
            "id_hoja": file_id,
            "modalidad": self.pick([modality], ["v", "H"], 0.05),
            "guardado_en": _START + timedelta(seconds=self.random.randrange(20)),
            "contenido": self.pick(
                [content], ["", "\ufeff", "\n", "uid_grupo;id_estudiante\n1;2"]
            ),
        }

    def decision(self, decision_id: int) -> dict:
        group = self.one_of(_GROUPS)
        code = self.one_of(["QUIZ1", "COE"])
        activity_id = f"{group.rpartition('_')[0]}{self.one_of(['V', 'P'])}-{code}"
        return {
            "id_decision": decision_id,
            "decidido_en": _START + timedelta(minutes=self.random.randrange(4)),
            STUDENT_KEY: self.key(group),
            "uid_actividad": self.pick([activity_id], [None, "OTRA"]),
            "cod_feedback": self.pick(_CODES, [None, None, "c1", ""], 0.25),
        }

    def use(self, usage_id: int) -> dict:
        group = self.one_of(_GROUPS)
        activity_ids = [
            f"{group.rpartition('_')[0]}{code}"
            for code in ("V-QUIZ1", "V-COE", "P-IDEA")
        ]
        submissions = [
            self.pick(activity_ids, [None, f" {activity_ids[0]}"])
            for _ in range(usage_id % 3)
        ]
        return {
            "id_uso": usage_id,
            "fecha": self.pick([_START.date() + timedelta(days=usage_id % 5)]),
            STUDENT_KEY: self.key(group),
            "entregas": self.pick([submissions]),
        }


def generate_dirty_tables(seed: int) -> dict[Table, Rows]:
    """Generate all input tables for a small campus, with far more dirty values than real data."""
    generator = _CampusGenerator(seed)
    activities = [
        generator.activity(subject, modality, code)
        for subject in ("AM", "BIO_CEL", "AÑO", "SOLO")
        for modality, codes in ACTIVITY_CODES.items()
        for code in codes.values()
    ]
    base_tables = {
        ONLINE_SHEET: [generator.sheet_row(ONLINE_SHEET) for _ in range(110)],
        IN_PERSON_SHEET: [generator.sheet_row(IN_PERSON_SHEET) for _ in range(70)],
        schema.STUDENTS: [generator.student() for _ in range(80)],
        schema.SESSIONS: [
            generator.session(g, number) for g in _GROUPS for number in range(1, 12)
        ],
        schema.ACTIVITIES: activities,
        schema.ATTENDANCE_LOG: [generator.log_row(i) for i in range(1100)],
        schema.DECISIONS: [generator.decision(i) for i in range(500)],
    }
    return {table: generator.repeated(rows) for table, rows in base_tables.items()} | {
        schema.DICTIONARY: [
            generator.code(position)
            for position in generator.random.sample(range(32), 32)
        ],
        schema.RESENT_FILES: [generator.resent_file(i) for i in range(90)],
        schema.PLATFORM_USAGE: generator.repeated(
            [generator.use(i) for i in range(300)]
        ),
    }

"""Clean wide, manually entered grade sheets and unpivot them into one long table of grades.

Sheets are first cleaned into *sheet rows*: one row per student, with the activity cells packed
into arrays. Student-level operations run on these, which have about a ninth as many rows as the
long table, and column pruning skips the parsing of cells that a job does not use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.frames import count_by
from gradeloom.functions import text
from gradeloom.functions.grading import read_grade
from gradeloom.rules import ACTIVITY_CODES
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY

ENROLMENT_COLUMNS = ["modalidad", "uid_grupo", "materia", "id_estudiante", STUDENT_KEY]
LONG_COLUMNS = [*ENROLMENT_COLUMNS, "actividad", GRADE_COLUMN]

# Grades that are also kept as named columns: the teacher-reported totals and the final project.
_SUMMARY_GRADE_COLUMNS = ("corte_1", "corte_2", "nota_final", "aca_final")


def clean_sheet(
    sheet: DataFrame, modality: str, activity_codes: Mapping[str, str] | None = None
) -> DataFrame:
    """Clean a sheet of string columns into sheet rows. Works on batch and streaming input.

    Rows without an id are dropped; duplicates are kept. ``activity_codes`` maps columns to
    activities and defaults to the modality's mapping; columns missing from the sheet are skipped.

    Besides the enrolment columns, a sheet row has ``id_original``, ``grupo_proyecto``, the reported
    grades as numbers, and three parallel arrays: ``actividades`` (codes), ``celdas`` (raw cell
    text) and ``notas`` (parsed grades).
    """
    mapping = ACTIVITY_CODES[modality] if activity_codes is None else activity_codes
    sheet_columns = set(sheet.columns)
    activity_columns = {
        text.quoted(column): code
        for column, code in mapping.items()
        if column in sheet_columns
    }

    def column_or_null(name: str) -> str:
        return name if name in sheet_columns else "string(NULL)"

    group_id = text.null_if_missing("uid_grupo")
    student_id = text.normalize_student_id("id_estudiante")
    output_columns = {
        "modalidad": F.lit(modality),
        "uid_grupo": group_id,
        "materia": text.extract_group_subject(group_id),
        "id_estudiante": student_id,
        STUDENT_KEY: text.build_enrolment_key(student_id, group_id),
        "id_original": "id_estudiante",
        "grupo_proyecto": text.null_if_missing(column_or_null("grupo_proyecto")),
        **{name: read_grade(column_or_null(name)) for name in _SUMMARY_GRADE_COLUMNS},
        "actividades": F.lit(list(activity_columns.values())).cast("array<string>"),
        "celdas": F.expr(
            f"CAST(array({', '.join(activity_columns)}) AS ARRAY<STRING>)"
        ),
        "notas": F.array(*map(read_grade, activity_columns)).cast("array<double>"),
    }
    rows_with_id = sheet.filter(F.isnotnull(text.null_if_missing("id_estudiante")))
    return rows_with_id.select(*output_columns.values()).toDF(*output_columns)


def unpivot_grades(sheet_rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot to one row per sheet row and activity, keeping nulls and ``passthrough_columns``."""
    return _unpivot(sheet_rows, "notas", GRADE_COLUMN).select(
        *LONG_COLUMNS, *passthrough_columns
    )


def count_activity_rows(sheet_rows: DataFrame, *keys: str) -> DataFrame:
    """Count the long table's rows by ``keys`` and activity, without reading any grade cells."""
    counts = count_by(sheet_rows, *keys, "actividades")
    return counts.select(*keys, F.explode("actividades").alias("actividad"), "filas")


def find_unparseable_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return the raw activity cells that hold neither a number nor a missing-value token."""
    has_value = F.isnotnull(text.null_if_missing("celda"))
    return (
        _unpivot(sheet_rows, "celdas", "celda")
        .filter(has_value & F.isnull(read_grade("celda")))
        .select("modalidad", "uid_grupo", STUDENT_KEY, "actividad", "celda")
    )


def nullify_missing_tokens(sheet: DataFrame) -> DataFrame:
    """Replace the missing-value tokens in a raw sheet with null, without any other cleaning."""
    return sheet.withColumns(
        {name: text.null_if_missing(name) for name in sheet.columns}
    )


def _unpivot(sheet_rows: DataFrame, array_column: str, value_column: str) -> DataFrame:
    # An inner explode makes Spark add a "not empty" filter that would parse every cell twice.
    return (
        sheet_rows.selectExpr(
            "*", f"posexplode_outer({array_column}) AS (_index, {value_column})"
        )
        .filter("_index IS NOT NULL")
        .withColumn("actividad", F.expr("actividades[_index]"))
    )

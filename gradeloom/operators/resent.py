"""Parse and merge grade sheets that teachers resend as whole files, each with its own header."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.frames import (
    prevent_inlining,
    skew_aware_join,
    union_by_name,
)
from gradeloom.distributed.windows import SkewAwareWindow, lead_struct, lag_struct
from gradeloom.functions import text
from gradeloom.functions.csv_text import (
    csv_fields,
    extract_csv_header,
    split_csv_records,
)
from gradeloom.functions.grading import is_valid_grade, read_grade
from gradeloom.operators.sheets import unpivot_grades
from gradeloom.rules import ACTIVITY_CODES, ActivityCodes
from gradeloom.schema import GRADE_COLUMN, SHEETS, STUDENT_KEY
from gradeloom.sources.scratch import checkpoint

CELL_KEY = ["modalidad", "uid_grupo", STUDENT_KEY, "actividad"]
FILE_GRADE_COLUMNS = [
    "id_hoja",
    "registro",
    "actividad",
    "modalidad",
    "uid_grupo",
    "materia",
    STUDENT_KEY,
    GRADE_COLUMN,
]

# Sorts sources from oldest to newest. The original sheets have neither column; nulls sort first.
SOURCE_ORDER = ["guardado_en", "id_hoja"]

_REJECTION_REASON_SQL = """CASE
    WHEN esperadas IS NULL THEN 'MODALIDAD_DESCONOCIDA'
    WHEN size(columnas) = 0 THEN 'SIN_ENCABEZADO'
    WHEN size(array_distinct(columnas)) < size(columnas) THEN 'COLUMNA_REPETIDA'
    WHEN NOT array_contains(columnas, 'UID_GRUPO') THEN 'FALTA_UID_GRUPO'
    WHEN NOT array_contains(columnas, 'ID_ESTUDIANTE') THEN 'FALTA_ID_ESTUDIANTE' END"""


def validate_file_headers(
    files: DataFrame, activity_codes: ActivityCodes = ACTIVITY_CODES
) -> DataFrame:
    """Parse and validate each file's header. The other file functions take the result as input.

    Adds ``columnas`` (the normalized column names), ``esperadas`` (the activity columns expected
    for the file's modality) and ``motivo`` (the rejection reason, or null).
    """
    column_names = F.transform(csv_fields(F.col("_header")), text.header_name)
    expected_columns = {
        modality: map(str.upper, columns)
        for modality, columns in activity_codes.items()
    }
    return (
        files.withColumn("_header", extract_csv_header(F.col("contenido")))
        .withColumn("columnas", prevent_inlining(F.coalesce(column_names, F.array())))
        .withColumn("esperadas", _lookup_by_modality(expected_columns))
        .withColumn("motivo", F.expr(_REJECTION_REASON_SQL))
        .drop("_header")
    )


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full content and rejection reason."""
    return validated_files.filter("motivo IS NOT NULL").drop("columnas", "esperadas")


def audit_headers(validated_files: DataFrame) -> DataFrame:
    """List each file's columns, missing activities and unknown columns that would be ignored."""
    known_columns = {
        modality: map(str.upper, table.columns) for modality, table in SHEETS.items()
    }
    return validated_files.withColumn(
        "conocidas", _lookup_by_modality(known_columns)
    ).selectExpr(
        "id_hoja",
        "motivo IS NULL AS aceptada",
        "columnas",
        "sort_array(array_except(esperadas, columnas)) AS ausentes",
        "sort_array(array_except(columnas, conocidas)) AS desconocidas",
    )


def parse_file_grades(
    validated_files: DataFrame, activity_codes: ActivityCodes = ACTIVITY_CODES
) -> DataFrame:
    """Parse the accepted files into long-format grades, with each file's ``guardado_en``.

    Values are cleaned in the same way as the original sheets. ``registro`` is the record's
    position after the header, counting records without an id. ``activity_codes`` must match the
    codes passed to :func:`validate_file_headers`.
    """
    modality_codes = _lookup_by_modality(
        {modality: mapping.values() for modality, mapping in activity_codes.items()}
    )
    accepted_files = validated_files.filter("motivo IS NULL").withColumn(
        "codes", modality_codes
    )
    with_column_positions = accepted_files.selectExpr(
        *SOURCE_ORDER,
        "modalidad",
        "contenido",
        "int(array_position(columnas, 'UID_GRUPO')) AS group_at",
        "int(array_position(columnas, 'ID_ESTUDIANTE')) AS id_at",
        """filter(
            zip_with(codes, esperadas, (code, name) ->
                struct(code AS actividad, int(array_position(columnas, name)) AS grade_at)),
            activity -> activity.grade_at > 0) AS activities""",
    )
    group_id = text.null_if_missing("try_element_at(fields, group_at)")
    student_id = text.null_if_missing("try_element_at(fields, id_at)")
    records = (
        with_column_positions.select(
            "*",
            F.posexplode(split_csv_records(F.col("contenido"))).alias(
                "registro", "line"
            ),
        )
        .filter("registro > 0")
        .withColumn("fields", prevent_inlining(csv_fields(F.col("line"))))
        .filter(F.isnotnull(student_id))
        .withColumn("uid_grupo", group_id)
        .withColumn("materia", text.extract_group_subject("uid_grupo"))
        .withColumn(
            STUDENT_KEY,
            text.build_enrolment_key(
                text.normalize_student_id(student_id), "uid_grupo"
            ),
        )
    )
    return (
        records.select("*", F.inline_outer("activities"))
        .filter("actividad IS NOT NULL")
        .withColumn("celda", F.expr("try_element_at(fields, grade_at)"))
        .withColumn(GRADE_COLUMN, read_grade("celda"))
        .select(*FILE_GRADE_COLUMNS, "guardado_en")
    )


def build_file_receipts(validated_files: DataFrame, grades: DataFrame) -> DataFrame:
    """Return each file's acceptance status and summary counts of its rows in ``grades``."""
    counts = grades.groupBy("id_hoja").agg(
        F.expr(f"count(DISTINCT {STUDENT_KEY}) AS estudiantes"),
        F.expr("count(*) AS notas"),
        F.expr(f"count_if({GRADE_COLUMN} IS NULL) AS notas_nulas"),
        F.count_if(~is_valid_grade(GRADE_COLUMN)).alias("fuera_de_rango"),
    )
    statuses = validated_files.selectExpr("id_hoja", "motivo IS NULL AS aceptada")
    return statuses.join(counts, "id_hoja", "left").fillna(0)


def select_cell_grades(grades: DataFrame) -> DataFrame:
    """Select the cell key, source columns and grade of the rows that have a student key.

    Accepts the output of :func:`parse_file_grades` or the long table of the original sheets.
    """
    if "id_hoja" not in grades.columns:
        grades = grades.selectExpr(
            "*", "CAST(NULL AS TIMESTAMP_NTZ) AS guardado_en", "bigint(NULL) AS id_hoja"
        )
    return grades.filter(F.isnotnull(STUDENT_KEY)).select(
        *CELL_KEY, *SOURCE_ORDER, GRADE_COLUMN
    )


def get_cell_versions(grades: DataFrame) -> DataFrame:
    """Deduplicate to one row per cell and source, keeping the highest grade."""
    return (
        select_cell_grades(grades)
        .groupBy(*CELL_KEY, *SOURCE_ORDER)
        .agg(F.max(GRADE_COLUMN).alias(GRADE_COLUMN))
    )


def current_grades(original_grades: DataFrame, resent_grades: DataFrame) -> DataFrame:
    """Return each cell's grade from the latest source that contains it, along with that source.

    Grades without a student key belong to no cell, so they pass through without being merged.
    """
    latest_version = F.max(F.struct(*SOURCE_ORDER, GRADE_COLUMN)).alias("newest")
    merged = (
        union_by_name(
            [select_cell_grades(original_grades), select_cell_grades(resent_grades)]
        )
        .groupBy(*CELL_KEY)
        .agg(latest_version)
        .select(
            *CELL_KEY,
            text.extract_group_subject("uid_grupo").alias("materia"),
            "newest.*",
        )
    )
    null_key_grades = union_by_name([original_grades, resent_grades]).filter(
        F.isnull(STUDENT_KEY)
    )
    return merged.union(null_key_grades.select(*merged.columns))


def build_change_history(sheet_rows: DataFrame, resent_grades: DataFrame) -> DataFrame:
    """Return every grade change made by a resent file, with its validity interval (SCD Type 2)."""
    resent_versions = checkpoint(get_cell_versions(resent_grades))
    window = SkewAwareWindow.sized_for(resent_versions, CELL_KEY, SOURCE_ORDER)
    affected_rows = skew_aware_join(
        sheet_rows,
        resent_versions.select(STUDENT_KEY).distinct(),
        [STUDENT_KEY],
        "left_semi",
    )
    versions = union_by_name(
        [resent_versions, get_cell_versions(unpivot_grades(affected_rows))]
    )
    changes = window.apply(versions, anterior=lag_struct(GRADE_COLUMN)).filter(
        f"id_hoja IS NOT NULL AND (anterior IS NULL OR anterior.{GRADE_COLUMN} IS DISTINCT FROM {GRADE_COLUMN})"
    )
    return window.apply(changes, siguiente=lead_struct("guardado_en")).selectExpr(
        *CELL_KEY,
        "id_hoja",
        "anterior IS NULL AS es_nueva",
        f"anterior.{GRADE_COLUMN} AS nota_anterior",
        f"{GRADE_COLUMN} AS nota_nueva",
        "guardado_en AS vigente_desde",
        "siguiente.guardado_en AS vigente_hasta",
    )


def _lookup_by_modality(names_by_modality: Mapping[str, Iterable[str]]) -> Column:
    """Return the array of names for the row's modality, or null if the modality is unknown."""
    name_arrays = [
        F.lit(list(names)).cast("array<string>") for names in names_by_modality.values()
    ]
    return F.map_from_arrays(F.lit(list(names_by_modality)), F.array(*name_arrays))[
        F.col("modalidad")
    ]

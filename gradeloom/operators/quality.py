"""Data quality checks on the grades. They report findings without dropping any rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import (
    count_by,
    with_membership_flag,
    skew_aware_join,
    union_by_name,
)
from gradeloom.functions.grading import is_valid_grade
from gradeloom.functions.text import extract_group_subject
from gradeloom.operators.fact import (
    ACTIVITY_KEY,
    SESSION_KEY,
    resolve_grades,
    resolve_ids,
)
from gradeloom.operators.sheets import (
    ENROLMENT_COLUMNS,
    LONG_COLUMNS,
    count_activity_rows,
    unpivot_grades,
)
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY

QUALITY_FLAGS = [
    "sin_actividad",
    "sesion_huerfana",
    "estudiante_inexistente",
    "nota_nula",
    "fuera_de_rango",
    "duplicada",
]

# The subject is derived from the group, so it is redundant in the deduplication key.
_GRADE_DEDUP_KEY = [name for name in LONG_COLUMNS if name != "materia"]

_SALT_BUCKETS = 16


def unmatched_activities(sheet_rows: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the sheet columns that match no activity, with the number of grades affected."""
    activity_counts = count_activity_rows(sheet_rows, "materia", "modalidad")
    return _sum_row_counts(
        activity_counts.join(activities, ACTIVITY_KEY, "left_anti"), *ACTIVITY_KEY
    )


def find_unbalanced_weights(sheet_rows: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the subjects and modalities whose graded activity weights do not sum to one.

    ``inscripciones`` counts the sheet rows whose final grade cannot be recomputed as a result.
    """
    activity_counts = _sum_row_counts(
        count_activity_rows(sheet_rows, "materia", "modalidad"), *ACTIVITY_KEY
    )
    return (
        activity_counts.join(activities, ACTIVITY_KEY, "left")
        .groupBy("materia", "modalidad")
        .agg(
            F.expr("round(zeroifnull(sum(peso)), 6) AS suma_peso"),
            F.expr("count_if(peso IS NULL) AS sin_peso"),
            F.expr("max(filas) AS inscripciones"),
        )
        .filter("suma_peso <> 1")
    )


def orphan_sessions(
    sheet_rows: DataFrame, activities: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return graded activities with no registered session, and the number of fact rows affected."""
    activity_counts = count_activity_rows(
        sheet_rows, "uid_grupo", "materia", "modalidad"
    )
    resolved = resolve_ids(activity_counts, activities, sessions)
    orphans = resolved.filter("uid_actividad IS NOT NULL AND uid_sesion IS NULL")
    return _sum_row_counts(orphans, *SESSION_KEY, "uid_actividad")


def unknown_students(sheet_rows: DataFrame, students: DataFrame) -> DataFrame:
    """Return the graded student keys missing from the student register, with their grade counts."""
    registered_keys = students.selectExpr(f"clave_unica AS {STUDENT_KEY}").distinct()
    return count_grades_per_student(sheet_rows).join(
        registered_keys, STUDENT_KEY, "left_anti"
    )


def count_grades_per_student(sheet_rows: DataFrame) -> DataFrame:
    """Count the grades per student key, excluding null keys and keys without grades."""
    grade_counts = sheet_rows.groupBy(STUDENT_KEY).agg(
        F.expr("sum(size(actividades)) AS filas")
    )
    return grade_counts.filter(f"{STUDENT_KEY} IS NOT NULL AND filas > 0")


def grades_out_of_range(grades: DataFrame) -> DataFrame:
    """Return the grades outside the valid range."""
    out_of_range = grades.filter(~is_valid_grade(GRADE_COLUMN))
    return out_of_range.select(
        "modalidad", "uid_grupo", STUDENT_KEY, "actividad", GRADE_COLUMN
    )


def exact_duplicates(sheet_rows: DataFrame) -> DataFrame:
    """Return the grades that are exact duplicates after cleaning, with their count in ``copias``.

    Only the grades of students who appear more than once in a sheet are unpivoted and compared.
    """
    flagged_rows = (
        sheet_rows
        if "repetida" in sheet_rows.columns
        else _flag_duplicate_candidates(sheet_rows)
    )
    candidates = unpivot_grades(flagged_rows.filter("repetida"))
    return count_by(candidates, *_GRADE_DEDUP_KEY, name="copias").filter("copias > 1")


def validate_sheet_rows(sheet_rows: DataFrame, students: DataFrame) -> DataFrame:
    """Select the enrolment and grade columns of the sheet rows and add two row-level flags.

    The flags are ``estudiante_inexistente``, and ``repetida`` for a student who may be duplicated
    in the sheet. Every function in this module accepts the result in place of the sheet rows.
    """
    rows = _flag_duplicate_candidates(
        sheet_rows.select(*ENROLMENT_COLUMNS, "actividades", "notas")
    )
    with_registration = with_membership_flag(
        rows, STUDENT_KEY, students.select("clave_unica"), "registered"
    )
    return with_registration.selectExpr(
        *rows.columns, "NOT registered AS estudiante_inexistente"
    )


def flag_fact_rows(
    validated_rows: DataFrame,
    duplicates: DataFrame,
    activities: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Resolve validated sheet rows into fact rows with all ``QUALITY_FLAGS``.

    ``valida`` is true when no flag is set. ``validated_rows`` is read several times, so pass a
    materialized table, along with its :func:`exact_duplicates`.
    """
    passthrough_column = "estudiante_inexistente"
    unique_grades = resolve_grades(
        validated_rows.filter("NOT repetida"), activities, sessions, passthrough_column
    )
    # Struct comparison is null-safe, which matches the definition of a duplicate.
    dedup_key = F.struct(*_GRADE_DEDUP_KEY).alias("_whole")
    candidates = unpivot_grades(
        validated_rows.filter("repetida"), passthrough_column
    ).select("*", dedup_key)
    # Resolve ids once per duplicated grade, as its copies would otherwise skew the session join.
    with_subject = duplicates.withColumn("materia", extract_group_subject("uid_grupo"))
    resolved_ids = (
        resolve_ids(with_subject, activities, sessions)
        .select("*", dedup_key)
        .drop(*LONG_COLUMNS)
    )
    duplicate_grades = skew_aware_join(candidates, resolved_ids, ["_whole"], "inner")
    unique_candidates = skew_aware_join(
        candidates, duplicates.select(dedup_key), ["_whole"], "anti"
    )
    flags = {
        "sin_actividad": F.isnull("uid_actividad"),
        "sesion_huerfana": F.expr("uid_actividad IS NOT NULL AND uid_sesion IS NULL"),
        "nota_nula": F.isnull(GRADE_COLUMN),
        "fuera_de_rango": F.isnotnull(GRADE_COLUMN) & ~is_valid_grade(GRADE_COLUMN),
        "duplicada": F.isnotnull("copias"),
    }
    return (
        union_by_name(
            [
                unique_grades,
                duplicate_grades,
                resolve_ids(unique_candidates, activities, sessions),
            ]
        )
        .withColumns(flags)
        .withColumn("valida", F.expr(f"NOT ({' OR '.join(QUALITY_FLAGS)})"))
        .drop("_whole", "copias")
    )


def compute_fact_totals(flagged_fact: DataFrame) -> DataFrame:
    """Return one row counting all fact rows, the valid ones and those in a dictionary gap."""
    return flagged_fact.selectExpr(
        "count(*) AS total_filas",
        "count_if(valida) AS filas_validas",
        "try_divide(100D * count_if(valida), count(*)) AS pct_validas",
        f"count_if(cod_feedback_estimado = '{rules.DICTIONARY_GAP}') AS filas_sin_codigo",
    )


def build_quality_summary(
    totals: DataFrame, findings: Mapping[str, DataFrame]
) -> DataFrame:
    """Extend the :func:`compute_fact_totals` row with a row count column per findings table."""
    labelled_findings = [
        df.selectExpr(f"'{name}' AS hallazgo") for name, df in findings.items()
    ]
    return union_by_name([totals, *labelled_findings]).selectExpr(
        *(f"max({name}) AS {name}" for name in totals.columns),
        *(f"count_if(hallazgo = '{name}') AS {name}" for name in findings),
    )


def _sum_row_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.expr("sum(filas) AS filas"))


def _flag_duplicate_candidates(sheet_rows: DataFrame) -> DataFrame:
    # Enrolments are identified by hash; a collision only adds an extra candidate to compare.
    enrolment_hash = F.xxhash64("modalidad", "uid_grupo", "id_estudiante")
    duplicate_hashes = count_by(sheet_rows, enrolment_hash.alias("hash")).filter(
        "filas > 1"
    )
    # Salt the join key: identical rows compress so well that Spark would not detect their skew.
    salted_hashes = duplicate_hashes.selectExpr(
        f"explode(transform(sequence(0, {_SALT_BUCKETS - 1}), n -> hash ^ n))"
    )
    salted_rows = sheet_rows.withColumn(
        "_salted", enrolment_hash.bitwiseXOR(F.spark_partition_id() % _SALT_BUCKETS)
    )
    return with_membership_flag(salted_rows, "_salted", salted_hashes, "repetida").drop(
        "_salted"
    )

"""Build the feedback fact table: each grade with its activity, session, impact and candidate codes.

Ids are always looked up in a dimension, never built from strings, so a bad key shows up as an
unmatched row. Unmatched grades are kept with nulls; duplicate dimension keys fan out the grade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import count_by, skew_aware_join, row_count
from gradeloom.distributed.sizing import fits_broadcast
from gradeloom.functions import grading
from gradeloom.operators.feedback import build_candidate_lookup
from gradeloom.operators.sheets import unpivot_grades
from gradeloom.schema import FEEDBACK_FACT, GRADE_COLUMN, STUDENT_KEY
from gradeloom.sources.scratch import materialize

FACT_COLUMNS = [name for name in FEEDBACK_FACT.columns if name != "id"]
ACTIVITY_KEY = ["materia", "modalidad", "actividad"]
SESSION_KEY = ["uid_grupo", "num_sesion"]

# Maximum number of session rows a group can have and still be collected into a single map.
MAX_SCHEDULE_ROWS = 256

# A reported final grade may differ from the recomputed one by this much without being flagged.
AUDIT_TOLERANCE = 0.01


def build_session_lookup(sessions: DataFrame) -> DataFrame:
    """Select each session's group, number and id, casting the number to string to match the catalogue."""
    session_number = grading.parse_session_number().cast("string")
    return sessions.select(
        "uid_grupo", session_number.alias("num_sesion"), "uid_sesion"
    )


def resolve_ids(
    grades: DataFrame, activities: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Add ``uid_actividad``, ``peso``, ``num_sesion`` and ``uid_sesion`` to long-format rows."""
    return _join_activities(grades, activities).join(
        build_session_lookup(sessions), SESSION_KEY, "left"
    )


def resolve_grades(
    sheet_rows: DataFrame, activities: DataFrame, sessions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Unpivot sheet rows, keeping any ``extra_cols``, and resolve their ids as in :func:`resolve_ids`.

    If the session table is too large to broadcast, a direct join would shuffle and sort every
    grade. Instead, each group's sessions are collected into a map and joined to the sheet rows,
    which are nine times fewer. The maps must stay small, so groups with too many session rows fall
    back to a row-level join. A session table that can be broadcast is simply joined directly.
    """
    session_lookup = build_session_lookup(sessions).filter(
        "uid_grupo IS NOT NULL AND num_sesion IS NOT NULL"
    )
    if fits_broadcast(session_lookup) or not fits_broadcast(activities):
        return resolve_ids(
            unpivot_grades(sheet_rows, *extra_cols), activities, sessions
        )

    group_sizes = count_by(session_lookup, "uid_grupo")
    large_groups = materialize(
        group_sizes.filter(f"filas > {MAX_SCHEDULE_ROWS}").select("uid_grupo")
    )

    def join_large_groups(df: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(df, large_groups, ["uid_grupo"], how)

    schedules = (
        join_large_groups(session_lookup, "anti")
        .repartition("uid_grupo")
        .groupBy(*SESSION_KEY)
        .agg(F.expr("collect_list(struct(uid_sesion)).uid_sesion AS ids"))
        .groupBy("uid_grupo")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(num_sesion, ids))) AS _schedule"
            )
        )
    )
    with_schedule = skew_aware_join(
        join_large_groups(sheet_rows, "anti"), schedules, ["uid_grupo"]
    )
    resolved = (
        _join_activities(
            unpivot_grades(with_schedule, *extra_cols, "_schedule"), activities
        )
        .withColumn("uid_sesion", F.expr("explode_outer(_schedule[num_sesion])"))
        .drop("_schedule")
    )
    unresolved = unpivot_grades(join_large_groups(sheet_rows, "semi"), *extra_cols)
    return resolved.unionByName(
        resolve_ids(unresolved, activities, join_large_groups(sessions, "semi"))
    )


def add_weighted_grades(grades: DataFrame) -> DataFrame:
    """Add ``impacto_real``, the points that each grade contributes to the final grade."""
    return grades.withColumn(
        "impacto_real", grading.weighted_impact(F.col(GRADE_COLUMN), F.col("peso"))
    )


def add_feedback_candidates(
    grades: DataFrame, dictionary: DataFrame, bands: Sequence[rules.Band] = rules.BANDS
) -> DataFrame:
    """Add each grade's band (``tramo``) and its subject's candidate codes for that band.

    The list is null if the grade has no band or the subject is missing from the dictionary. The
    final ``cod_feedback`` stays null, because the teacher chooses among the candidates.
    """
    return (
        grades.withColumn("tramo", grading.grade_band(GRADE_COLUMN, bands))
        .join(build_candidate_lookup(dictionary, bands), ["materia", "tramo"], "left")
        .withColumn("cod_feedback", F.expr("CAST(NULL AS STRING)"))
    )


def summary_aggregates() -> list[Column]:
    """Return fact table aggregates: total rows, and the count and percentage needing no teacher review."""
    no_review_count_sql = f"count_if(cod_feedback_estimado = '{rules.NO_REVIEW_CODE}')"
    return [
        row_count("total_filas"),
        F.expr(f"{no_review_count_sql} AS filas_gen_ok"),
        F.expr(f"try_divide(100D * {no_review_count_sql}, count(*)) AS pct_gen_ok"),
    ]


def deduplicate_dimension(
    dimension: DataFrame, key: str | Column, *attributes: str
) -> DataFrame:
    """Deduplicate a dimension by key, taking the minimum non-null value of each attribute."""
    return dimension.groupBy(key).agg(
        *(F.expr(f"min({name}) AS {name}") for name in attributes)
    )


def build_denormalized_fact(
    sheet_rows: DataFrame,
    activities: DataFrame,
    students: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Build the fact table from sheet rows with dimension attributes added, one row per fact row.

    Students and sessions are joined before the unpivot to avoid shuffling individual grades: names
    are joined to the sheet rows, and session attributes are resolved along with the session id.
    """
    activity_cols = ["materia", "modalidad", "hito", "corte"]
    session_cols = ["uid_grupo", "timestamp_inicio"]
    names = deduplicate_dimension(
        students.withColumnRenamed("clave_unica", STUDENT_KEY), STUDENT_KEY, "nombre"
    )
    session_dim = deduplicate_dimension(sessions, "uid_sesion", *session_cols)
    session_structs = session_dim.select(
        "uid_sesion", F.struct(*session_dim.columns).alias("_session")
    )
    enriched_sessions = skew_aware_join(
        sessions, session_structs, ["uid_sesion"]
    ).selectExpr("uid_grupo", "sesion", "_session AS uid_sesion")
    with_names = skew_aware_join(sheet_rows, names, [STUDENT_KEY])
    grades = add_weighted_grades(
        resolve_grades(with_names, activities, materialize(enriched_sessions), "nombre")
    )

    fact_cols = [STUDENT_KEY, "uid_actividad", GRADE_COLUMN, "impacto_real"]
    activity_dim = deduplicate_dimension(activities, "uid_actividad", *activity_cols)
    joined = skew_aware_join(
        grades.select("uid_sesion.*", *fact_cols, "nombre"),
        activity_dim,
        ["uid_actividad"],
    )
    return joined.select(
        "uid_sesion", *fact_cols, *activity_cols, "nombre", *session_cols
    )


def build_final_grade_audit(
    sheet_rows: DataFrame, activities: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Recompute the final grade of every sheet row and reconcile it with the reported one.

    All rows of a group resolve to the same ids, so lookups run once per group and are joined back
    as an array of weights. Totals per sheet row then need neither a row id nor a shuffle of the grades.
    """
    sheet_key = ["modalidad", "uid_grupo", "actividades"]
    keyed_rows = sheet_rows.withColumn("_sheet", F.struct(*sheet_key))
    sheet_activities = (
        keyed_rows.select("_sheet", "materia")
        .distinct()
        .selectExpr(
            "*", "_sheet.*", "posexplode(_sheet.actividades) AS (cell, actividad)"
        )
    )
    # A group's array has at most one element per catalogue row of its subject.
    weights = (
        count_by(
            resolve_ids(sheet_activities, activities, sessions),
            "_sheet",
            "cell",
            "peso",
            name="times",
        )
        .groupBy("_sheet")
        .agg(
            F.expr("sum(times) AS filas"),
            F.expr("sum(times * peso) AS suma_peso"),
            F.expr("collect_list(struct(cell, peso, times)) AS parts"),
        )
    )

    def add_impact(acc: Column, part: Column) -> Column:
        units = grading.impact_units(F.col("notas")[part.cell], part.peso) * part.times
        return F.coalesce(F.zeroifnull(acc) + units, acc)

    total_units = F.aggregate("parts", F.expr("double(NULL)"), add_impact)
    return (
        skew_aware_join(keyed_rows, weights, ["_sheet"], "inner")
        .withColumn("suma_impacto", total_units / grading.IMPACT_UNITS_PER_POINT)
        .withColumn("diferencia", F.expr("round(nota_final - suma_impacto, 4)"))
        .selectExpr(
            "modalidad",
            "uid_grupo",
            "id_original",
            STUDENT_KEY,
            "filas",
            "suma_impacto",
            "suma_peso",
            "nota_final",
            "diferencia",
            f"abs(diferencia) > {AUDIT_TOLERANCE}D AS discrepa",
        )
    )


def _join_activities(grades: DataFrame, activities: DataFrame) -> DataFrame:
    activity_lookup = activities.select(
        *ACTIVITY_KEY, "uid_actividad", "peso", "num_sesion"
    )
    return grades.join(activity_lookup, ACTIVITY_KEY, "left")

"""Per-student attendance timelines over the term: absence streaks and risk level changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import skew_aware_join, row_count
from gradeloom.distributed.windows import (
    SkewAwareWindow,
    group_sum,
    running_count,
    running_sum,
)
from gradeloom.functions.grading import risk_level
from gradeloom.operators.attendance import (
    has_required_fields,
    get_latest_marks,
    student_profiles,
)
from gradeloom.schema import STUDENT_KEY

TERM_ORDER = ["fecha", "uid_sesion"]


def find_absence_streaks(
    log: DataFrame, min_length: int = rules.MIN_STREAK_LENGTH
) -> DataFrame:
    """Return every streak of at least ``min_length`` consecutive absences.

    ``abierta`` is true if the streak is ongoing. Uses gaps and islands: absences belong to the
    same streak when they share the same running count of attended sessions.
    """
    present_flag = F.col("asistencia_bool").cast("int")
    marks = _apply_term_window(
        log, racha=running_sum(present_flag), presentes=group_sum(present_flag)
    )
    return (
        marks.filter("NOT asistencia_bool")
        .groupBy(STUDENT_KEY, "racha", "presentes")
        .agg(
            F.min(F.struct(*TERM_ORDER)).alias("inicio"),
            F.max("fecha").alias("hasta"),
            row_count("ausencias"),
        )
        .filter(F.col("ausencias") >= min_length)
        .selectExpr(
            STUDENT_KEY,
            "inicio.uid_sesion AS sesion_inicial",
            "inicio.fecha AS desde",
            "hasta",
            "ausencias",
            "racha = presentes AS abierta",
        )
    )


def risk_trajectory(log: DataFrame, students: DataFrame) -> DataFrame:
    """Return each registered student's first mark and every mark that changed their risk level."""
    present_flag = F.col("asistencia_bool").cast("int")
    changes = (
        _apply_term_window(
            log, numero=running_count(), presentes=running_sum(present_flag)
        )
        .selectExpr(
            "*",
            "presentes / numero AS tasa_acumulada",
            "try_divide(presentes - int(asistencia_bool), numero - 1) AS tasa_anterior",
        )
        .withColumn("riesgo", risk_level("tasa_acumulada"))
        .withColumn("riesgo_anterior", risk_level("tasa_anterior"))
        .filter("riesgo IS DISTINCT FROM riesgo_anterior")
    )
    return skew_aware_join(
        changes, student_profiles(students), [STUDENT_KEY], "inner"
    ).selectExpr(
        STUDENT_KEY,
        "int(numero) AS numero",
        "modalidad",
        *TERM_ORDER,
        "tasa_acumulada",
        "riesgo",
        "riesgo_anterior",
    )


def _apply_term_window(log: DataFrame, **measures) -> DataFrame:
    # Detect hot keys on the raw log, which shows the same skew and avoids shuffling the marks.
    has_date = F.isnotnull("fecha")
    window = SkewAwareWindow.sized_for(
        log.filter(has_required_fields() & has_date), [STUDENT_KEY], TERM_ORDER
    )
    return window.apply(get_latest_marks(log).filter(has_date), **measures)

"""Correlation between grades and attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import (
    count_by,
    skew_aware_join,
    never_broadcast,
    pad_groups,
    row_count,
)
from gradeloom.functions.grading import grade_band, is_valid_grade
from gradeloom.functions.statistics import linear_regression_aggs
from gradeloom.operators.attendance import MARK_KEY
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY

PAIR_COLUMNS = [STUDENT_KEY, "modalidad", "tasa_asistencia", "nota_promedio"]
ALL_STUDENTS_LABEL = "GLOBAL"


def join_attendance_with_grades(rates: DataFrame, fact: DataFrame) -> DataFrame:
    """Join each student's attendance rate with their unweighted mean grade (null if ungraded)."""
    return rates.join(
        fact.groupBy(STUDENT_KEY).agg(F.avg(GRADE_COLUMN).alias("nota_promedio")),
        STUDENT_KEY,
    )


def fit_by_modality(pairs: DataFrame) -> DataFrame:
    """Compute the correlation and linear fit of mean grade on attendance, per modality and overall."""
    known_modality = F.when(
        F.col("modalidad").isin(rules.MODALITIES), F.col("modalidad")
    )
    segments = pairs.withColumn(
        "segmento", F.explode(F.array(known_modality, F.lit(ALL_STUDENTS_LABEL)))
    )
    return (
        pad_groups(segments, segmento=[*rules.MODALITIES, ALL_STUDENTS_LABEL])
        .filter("segmento IS NOT NULL")
        .groupBy("segmento")
        .agg(*linear_regression_aggs("tasa_asistencia", "nota_promedio"))
    )


def trend_line_points(fits: DataFrame, num_points: int = 100) -> DataFrame:
    """Evaluate each modality's regression line at evenly spaced attendance rates from 0 to 1."""
    return (
        fits.filter(f"segmento <> '{ALL_STUDENTS_LABEL}' AND pendiente IS NOT NULL")
        .withColumn("punto", F.expr(f"explode(sequence(0, {num_points - 1}))"))
        .withColumn("tasa_asistencia", F.col("punto") / (num_points - 1))
        .selectExpr(
            "segmento AS modalidad",
            "punto",
            "tasa_asistencia",
            "pendiente * tasa_asistencia + intercepto AS nota_ajustada",
        )
    )


def fit_by_subject(pairs: DataFrame) -> DataFrame:
    """Compute the means, correlation and regression slope per subject and modality."""
    return (
        pairs.filter("nota_promedio IS NOT NULL")
        .groupBy("materia", "modalidad")
        .agg(
            F.expr("avg(tasa_asistencia) AS tasa_media"),
            F.expr("avg(nota_promedio) AS nota_media"),
            *linear_regression_aggs("tasa_asistencia", "nota_promedio"),
        )
        .select(
            "materia",
            "modalidad",
            "pares",
            "tasa_media",
            "nota_media",
            "r",
            "pendiente",
        )
    )


def grade_bands_by_risk(pairs: DataFrame) -> DataFrame:
    """Compute the distribution of students across grade bands, per modality and risk level."""
    # Round so that floating-point error cannot push a mean of exactly 3 across a band boundary.
    rounded = pairs.withColumn("nota", F.round("nota_promedio", 6))
    counts = count_by(
        rounded,
        "modalidad",
        "riesgo",
        grade_band("nota").alias("tramo"),
        name="estudiantes",
    )
    risk_level_total = F.sum("estudiantes").over(
        Window.partitionBy("modalidad", "riesgo")
    )
    return counts.withColumn("proporcion", F.col("estudiantes") / risk_level_total)


def grades_by_presence(fact: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute each activity's mean grade by attendance at its session: present, absent or unmarked."""
    graded = fact.filter(F.isnotnull("uid_actividad") & is_valid_grade(GRADE_COLUMN))
    presence_sql = """CASE asistencia_bool
        WHEN true THEN 'PRESENTE' WHEN false THEN 'AUSENTE' ELSE 'SIN_MARCA' END AS presencia"""
    return (
        skew_aware_join(
            graded,
            never_broadcast(marks.select(*MARK_KEY, "asistencia_bool")),
            MARK_KEY,
        )
        .groupBy("uid_actividad", F.expr(presence_sql))
        .agg(row_count("notas"), F.avg(GRADE_COLUMN).alias("nota_promedio"))
    )

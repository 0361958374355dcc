"""Academic performance metrics for students, teams, groups and activities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import count_by, skew_aware_join, row_count
from gradeloom.distributed.windows import (
    SkewAwareWindow,
    group_sum,
    running_count,
    running_sum,
)
from gradeloom.functions.grading import grade_band, is_valid_grade, valid_grade_or_null
from gradeloom.operators.fact import ACTIVITY_KEY
from gradeloom.operators.sheets import unpivot_grades
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY
from gradeloom.sources.scratch import checkpoint

PERCENTILES = (10, 25, 50, 75, 90)
AUDIT_SAMPLE_SIZE = 20

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_COURSE_KEY = ["materia", "modalidad"]


def period_grades(sheet_rows: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute each student's weighted grade and cumulative points per period. Missing grades count as 0."""
    enrolment_key = ["modalidad", "uid_grupo", STUDENT_KEY]
    weights = activities.select(*ACTIVITY_KEY, "corte", "peso").dropna(
        subset=["corte", "peso"]
    )
    reported_grade_sql = "CASE corte WHEN 'C1' THEN corte_1 WHEN 'C2' THEN corte_2 END"
    # Each window partition has only one row per period in the catalogue.
    cumulative_window = Window.partitionBy(*enrolment_key).orderBy("corte")
    return (
        unpivot_grades(
            sheet_rows.filter(F.isnotnull(STUDENT_KEY)), "corte_1", "corte_2"
        )
        .join(weights, ACTIVITY_KEY)
        .groupBy(*enrolment_key, "corte")
        .agg(
            F.expr("sum(peso) AS peso"),
            F.expr(f"sum(coalesce({GRADE_COLUMN}, 0) * peso) AS puntos"),
            F.expr(f"max({reported_grade_sql}) AS nota_reportada"),
        )
        .select(
            *enrolment_key,
            "corte",
            "peso",
            F.try_divide("puntos", "peso").alias("nota_corte"),
            F.sum("puntos").over(cumulative_window).alias("puntos_acumulados"),
            "nota_reportada",
        )
    )


def student_history(sheet_rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Number each student's courses by start time, adding the attempt number and running mean grade."""
    start_times = sessions.groupBy("uid_grupo").agg(
        F.min("timestamp_inicio").alias("inicio")
    )
    enrolments = (
        sheet_rows.filter("id_estudiante <> '' AND uid_grupo IS NOT NULL")
        .groupBy("id_estudiante", "uid_grupo", "materia")
        .agg(F.max(valid_grade_or_null("nota_final")).alias("nota_final"))
    )
    courses = checkpoint(
        skew_aware_join(enrolments, start_times, ["uid_grupo"]).withColumn(
            "sin_inicio", F.isnull("inicio")
        )
    )
    order_cols = ["sin_inicio", "inicio", "uid_grupo"]
    window = SkewAwareWindow.sized_for(courses, ["id_estudiante"], order_cols)
    history = window.apply(
        courses,
        posicion=running_count(),
        suma=running_sum(F.zeroifnull("nota_final")),
        calificados=running_sum(F.isnotnull("nota_final").cast("int")),
    )
    return window.apply(
        history, within=["materia"], intento=running_count()
    ).selectExpr(
        "id_estudiante",
        "uid_grupo",
        "materia",
        "inicio",
        "nota_final",
        "int(posicion) AS posicion",
        "int(intento) AS intento",
        "try_divide(suma, calificados) AS promedio_acumulado",
    )


def band_distribution(
    grades: DataFrame, bands: Sequence[rules.Band] = rules.BANDS
) -> DataFrame:
    """Count the grades per band for each subject and modality, including empty bands."""
    band_counts_sql = ", ".join(
        f"struct('{band.name}' AS tramo, {position} AS posicion, count_if(tramo = '{band.name}') AS n)"
        for position, band in enumerate(bands, start=1)
    )
    return (
        grades.withColumn("tramo", grade_band(GRADE_COLUMN, bands))
        .filter("materia IS NOT NULL AND tramo IS NOT NULL")
        .groupBy(*_COURSE_KEY)
        .agg(F.expr(f"array({band_counts_sql}) AS tramos"), row_count())
        .select("*", F.inline_outer("tramos"))
        .selectExpr(
            *_COURSE_KEY, "tramo", "posicion", "n AS notas", "n / filas AS proporcion"
        )
    )


def activity_statistics(grades: DataFrame) -> DataFrame:
    """Compute completion counts, mean, stddev, min, max and exact median of each activity's valid grades.

    All statistics come from a frequency table, so no task holds all of an activity's grades.
    """
    grades_with_subject = grades.filter("materia IS NOT NULL")
    frequencies = checkpoint(
        count_by(
            grades_with_subject,
            *ACTIVITY_KEY,
            valid_grade_or_null(GRADE_COLUMN).alias("nota"),
        ).withColumn("veces", F.expr("IF(nota IS NULL, 0L, filas)"))
    )
    ranked = SkewAwareWindow.sized_for(frequencies, ACTIVITY_KEY, ["nota"]).apply(
        frequencies,
        hasta=running_sum(F.col("veces")),
        n=group_sum(F.col("veces")),
        suma=group_sum(F.expr("coalesce(nota * veces, 0D)")),
    )

    def grade_at_rank(rank: str) -> str:
        return f"min(IF(hasta >= {rank}, nota, NULL))"

    sum_of_squares_sql = (
        "IF(min(nota) = max(nota), 0D, sum(veces * pow(nota - try_divide(suma, n), 2)))"
    )
    return ranked.groupBy(*ACTIVITY_KEY).agg(
        F.expr("sum(filas) AS celdas"),
        F.expr("sum(veces) AS calificadas"),
        F.expr("try_divide(sum(nota * veces), sum(veces)) AS media"),
        F.expr(f"sqrt(try_divide({sum_of_squares_sql}, sum(veces) - 1)) AS desviacion"),
        F.expr("min(nota) AS minima"),
        F.expr(
            f"({grade_at_rank('(n + 1) div 2')} + {grade_at_rank('n div 2 + 1')}) / 2 AS mediana"
        ),
        F.expr("max(nota) AS maxima"),
    )


def estimate_grade_quantiles(
    grades: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the valid grades per subject and modality using quantile sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(GRADE_COLUMN, probabilities, QUANTILE_ACCURACY)
    return (
        grades.filter(F.isnotnull("materia") & is_valid_grade(GRADE_COLUMN))
        .groupBy(*_COURSE_KEY)
        .agg(
            row_count("notas"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("at"),
        )
        .select("*", F.explode_outer("at").alias("percentil", "nota"))
        .select(*_COURSE_KEY, "percentil", "notas", "nota")
    )


def group_scorecard(flagged_fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarise each class group: size, percentage of valid rows, mean valid grade, attendance and risk."""
    student_totals = (
        flagged_fact.filter("uid_grupo IS NOT NULL")
        .groupBy("uid_grupo", STUDENT_KEY)
        .agg(
            row_count(),
            F.expr("count_if(valida) AS validas"),
            F.expr(f"sum(IF(valida, {GRADE_COLUMN}, NULL)) AS puntos"),
        )
    )
    return (
        skew_aware_join(
            student_totals,
            rates.select(STUDENT_KEY, "tasa_asistencia", "riesgo"),
            [STUDENT_KEY],
        )
        .groupBy("uid_grupo")
        .agg(
            F.expr("sum(filas) AS filas"),
            F.expr("100D * sum(validas) / sum(filas) AS pct_validas"),
            F.expr("try_divide(sum(puntos), sum(validas)) AS nota_promedio"),
            F.expr(f"count({STUDENT_KEY}) AS estudiantes"),
            F.expr("count(tasa_asistencia) AS con_asistencia"),
            F.expr(f"count_if(riesgo <> '{rules.LOW}') AS en_riesgo"),
            F.expr("avg(tasa_asistencia) AS tasa_media"),
        )
    )


def rank_students_in_group(final_grade_audit: DataFrame) -> DataFrame:
    """Rank students within their group by recomputed final grade. Ties get the same rank."""
    max_grades = checkpoint(
        final_grade_audit.filter(F.isnotnull(STUDENT_KEY))
        .groupBy("uid_grupo", STUDENT_KEY)
        .agg(F.max("suma_impacto").alias("nota_calculada"))
        .filter("nota_calculada IS NOT NULL")
        .withColumn("best_first", -F.col("nota_calculada"))
    )
    # Also order by student key so a large tie can be split; the offset within the tie is subtracted below.
    window = SkewAwareWindow.sized_for(
        max_grades, ["uid_grupo"], ["best_first", STUDENT_KEY]
    )
    numbered = window.apply(
        max_grades, place=running_count(), estudiantes=group_sum(F.lit(1))
    )
    return window.apply(
        numbered, within=["best_first"], place_in_tie=running_count()
    ).selectExpr(
        "uid_grupo",
        STUDENT_KEY,
        "nota_calculada",
        "place - place_in_tie + 1 AS puesto",
        "estudiantes",
    )


def team_grade_spread(sheet_rows: DataFrame) -> DataFrame:
    """Summarise each team's final project grades and flag teams whose members were graded differently."""
    team_key = ["modalidad", "uid_grupo", "grupo_proyecto"]
    return (
        sheet_rows.filter(f"{STUDENT_KEY} IS NOT NULL AND grupo_proyecto IS NOT NULL")
        .groupBy(*team_key, STUDENT_KEY)
        .agg(F.max(valid_grade_or_null("aca_final")).alias("nota"))
        .groupBy(*team_key)
        .agg(
            row_count("integrantes"),
            F.expr("count(nota) AS calificados"),
            F.expr("min(nota) AS minima"),
            F.expr("avg(nota) AS media"),
            F.expr("max(nota) AS maxima"),
            F.expr("(max(nota) > min(nota)) IS TRUE AS desigual"),
        )
    )


def audit_sample(
    sheet_rows: DataFrame, seed: int = 0, size: int = AUDIT_SAMPLE_SIZE
) -> DataFrame:
    """Draw a stratified uniform sample of ``size`` students per subject and modality.

    Rows are ordered by a seeded hash of their key, so the sample does not depend on row order or
    retries. Spark applies the limit in each task before the shuffle, regardless of stratum size.
    """
    member_key = ["uid_grupo", STUDENT_KEY]
    population = (
        sheet_rows.filter(F.isnotnull(STUDENT_KEY))
        .select(*_COURSE_KEY, *member_key)
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), "modalidad", *member_key)
    sample_window = Window.partitionBy(*_COURSE_KEY).orderBy(sample_hash, *member_key)
    return (
        population.withColumn("numero", F.row_number().over(sample_window))
        .filter(F.col("numero") <= size)
        .join(count_by(population, *_COURSE_KEY, name="poblacion"), _COURSE_KEY)
        .select(*_COURSE_KEY, "numero", "poblacion", *member_key)
    )

"""Estimate the difficulty of each activity, controlling for student ability.

A grade is modelled as the global mean plus a student effect and an activity effect, with a ridge
penalty on all effects. Given the activity effects, each student effect has a closed form. That
leaves a positive definite system in the activity effects alone, which the preconditioned conjugate
gradient method solves in about ten iterations. The solver is matrix-free and its vectors stay
distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from gradeloom.distributed.frames import skew_aware_join
from gradeloom.distributed.sizing import estimate_partition_count
from gradeloom.functions.grading import is_valid_grade
from gradeloom.operators.fact import ACTIVITY_KEY
from gradeloom.schema import GRADE_COLUMN
from gradeloom.sources.scratch import materialize

RIDGE_PENALTY = 5.0
TOLERANCE = 1e-8
MAX_ITERATIONS = 200

# Compressed sheets of this size hold about a million grades.
_SHEET_BYTES_PER_PARTITION = 2 * 1024 * 1024


def estimate_activity_difficulty(
    grades: DataFrame, penalty: float = RIDGE_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each activity's valid grade count, mean and expected grade for an average student.

    Raises:
        RuntimeError: If the effects do not converge to ``tolerance`` within ``MAX_ITERATIONS``.
    """
    # Each window partition has at most one row per activity, even if the student id is duplicated.
    student_window = Window.partitionBy("id_estudiante")
    student_activities = (
        grades.filter(
            F.expr("id_estudiante <> '' AND materia IS NOT NULL")
            & is_valid_grade(GRADE_COLUMN)
        )
        .groupBy("id_estudiante", F.struct(*ACTIVITY_KEY).alias("activity"))
        .agg(F.expr("count(*) AS n"), F.sum(GRADE_COLUMN).alias("points"))
        .repartition(
            estimate_partition_count(grades, _SHEET_BYTES_PER_PARTITION),
            "id_estudiante",
        )
        .withColumn("item", F.xxhash64("activity"))
        .withColumn("share", F.col("n") / (F.sum("n").over(student_window) + penalty))
        .persist()
    )
    sum_columns = ("n", "points", "person_n", "person_points")
    try:
        activity_totals = materialize(
            student_activities.select(
                "*",
                (F.col("share") * F.sum("points").over(student_window)).alias(
                    "person_points"
                ),
                (F.col("share") * F.sum("n").over(student_window)).alias("person_n"),
            )
            .groupBy("item", "activity")
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
        )
        global_mean = F.lit(
            activity_totals.selectExpr("try_divide(sum(points), sum(n))").first()[0]
        ).cast("double")
        target = F.expr("points - person_points") - global_mean * F.expr("n - person_n")
        system = activity_totals.withColumns(
            {"weight": F.col("n") + penalty, "target": target}
        )
        effects = _solve_conjugate_gradient(system, student_activities, tolerance)
    finally:
        student_activities.unpersist()
    return activity_totals.join(effects, "item").select(
        "activity.*",
        F.expr("n AS notas"),
        F.expr("points / n AS nota_media"),
        (global_mean + F.col("effect")).alias("nota_ajustada"),
    )


def _solve_conjugate_gradient(
    system: DataFrame, student_activities: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for the activity effects with the preconditioned conjugate gradient method.

    Each iteration runs one job, which also collects the inner products as observed metrics.
    """
    state = system.selectExpr(
        "item",
        "weight",
        "0D AS effect",
        "target AS residual",
        "target / weight AS direction",
    )
    for _ in range(MAX_ITERATIONS):
        observation = Observation()
        state = materialize(
            _with_matrix_vector_product(state, student_activities).observe(
                observation,
                F.expr("sum(residual * residual / weight) AS error"),
                F.expr("sum(direction * image) AS curvature"),
                F.expr("sum(residual * image / weight) AS overlap"),
                F.expr("sum(image * image / weight) AS stretch"),
                F.expr("max(abs(residual / weight)) AS largest"),
            )
        )
        metrics = observation.get
        if not metrics.get("curvature"):
            return state.select("item", "effect")
        step_size = metrics["error"] / metrics["curvature"]
        effect_sql = f"effect + {step_size!r}D * direction AS effect"
        if metrics["largest"] <= tolerance:
            return state.selectExpr("item", effect_sql)
        next_error = (
            metrics["error"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["stretch"]
        )
        residual_sql = f"(residual - {step_size!r}D * image)"
        direction_sql = f"{residual_sql} / weight + {max(next_error, 0.0) / metrics['error']!r}D * direction"
        state = state.selectExpr(
            "item",
            "weight",
            effect_sql,
            f"{residual_sql} AS residual",
            f"{direction_sql} AS direction",
        )
    raise RuntimeError(
        f"Activity effects did not settle within {MAX_ITERATIONS} passes"
    )


def _with_matrix_vector_product(
    state: DataFrame, student_activities: DataFrame
) -> DataFrame:
    """Add ``image``, the product of the system matrix and ``direction``."""
    student_weighted_sum = F.sum(F.expr("n * direction")).over(
        Window.partitionBy("id_estudiante")
    )
    student_adjustments = (
        skew_aware_join(
            student_activities, state.select("item", "direction"), ["item"], "inner"
        )
        .select("item", (F.col("share") * student_weighted_sum).alias("absorbed"))
        .groupBy("item")
        .agg(F.expr("sum(absorbed) AS absorbed"))
    )
    product_sql = "weight * direction - absorbed AS image"
    return student_adjustments.join(state, "item").selectExpr(
        *state.columns, product_sql
    )

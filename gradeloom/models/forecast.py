"""Forecast final grades from the first grading period using ridge regression."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.functions.grading import read_grade, valid_grade_or_null
from gradeloom.models.holdout import is_held_out
from gradeloom.schema import STUDENT_KEY
from gradeloom.sources.scratch import checkpoint

FIRST_PERIOD_ACTIVITIES = ("QUIZ1", "IDEA", "PARCIAL1")

# Courses are hashed into this many features, which bounds the model size regardless of the input.
COURSE_BUCKETS = 256
RIDGE_PENALTY = 0.01

_ENROLMENT_KEY = ["modalidad", "uid_grupo", STUDENT_KEY]


def forecast_final_grades(sheet_rows: DataFrame) -> DataFrame:
    """Predict ``nota_prevista`` for every enrolment with a model fitted on the training split."""
    examples = checkpoint(_build_examples(sheet_rows))
    features = _with_features(examples)
    train_df = features.filter("NOT es_prueba AND nota_final IS NOT NULL")
    if train_df.isEmpty():
        midpoint = (rules.MIN_GRADE + rules.MAX_GRADE) / 2
        predictions = features.withColumn(
            "prediction", F.coalesce("early_mean", F.lit(midpoint))
        )
    else:
        # The normal equations are aggregated in one distributed pass over the examples.
        ridge = LinearRegression(
            labelCol="nota_final", solver="normal", regParam=RIDGE_PENALTY
        )
        predictions = ridge.fit(train_df).transform(features)
    clipped_sql = f"greatest({rules.MIN_GRADE}D, least({rules.MAX_GRADE}D, prediction))"
    return predictions.selectExpr(
        *_ENROLMENT_KEY, "es_prueba", "nota_final", f"{clipped_sql} AS nota_prevista"
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute holdout RMSE for the model and for a baseline that predicts the training mean."""
    test_filter = "FILTER (WHERE es_prueba)"
    bias = (
        f"avg(nota_final) {test_filter} - avg(nota_final) FILTER (WHERE NOT es_prueba)"
    )
    return forecast.selectExpr(
        f"count(nota_final) {test_filter} AS casos",
        f"sqrt(avg(pow(nota_prevista - nota_final, 2)) {test_filter}) AS error_modelo",
        f"sqrt(var_pop(nota_final) {test_filter} + pow({bias}, 2)) AS error_base",
    )


def _build_examples(sheet_rows: DataFrame) -> DataFrame:
    cells_by_activity = "map_from_arrays(actividades, celdas)"
    return (
        sheet_rows.filter(F.isnotnull(STUDENT_KEY))
        .withColumns(
            {
                code: read_grade(f"{cells_by_activity}['{code}']")
                for code in FIRST_PERIOD_ACTIVITIES
            }
        )
        .groupBy(*_ENROLMENT_KEY, "materia")
        .agg(
            *(
                F.max(valid_grade_or_null(name)).alias(name)
                for name in (*FIRST_PERIOD_ACTIVITIES, "nota_final")
            )
        )
        .withColumn("es_prueba", is_held_out())
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Add the features: per-modality early grades, missing and zero flags, and the hashed course.

    A missing grade is imputed with the mean of the student's other early grades. Zeros get their
    own flag because they usually indicate unsubmitted work rather than poor performance.
    """
    grade_sum = " + ".join(f"zeroifnull({code})" for code in FIRST_PERIOD_ACTIVITIES)
    grade_count = " + ".join(
        f"int({code} IS NOT NULL)" for code in FIRST_PERIOD_ACTIVITIES
    )
    base_features = ["1D", "double(early_mean IS NULL)"]
    for code in FIRST_PERIOD_ACTIVITIES:
        base_features += [
            f"coalesce({code}, early_mean, 0D)",
            f"double({code} IS NULL)",
        ]
        base_features += [f"double({code} <=> 0D)"]
    interaction_terms = {
        f"{modality}_{index}": f"IF(modalidad = '{modality}', {feature}, 0D)"
        for modality in rules.MODALITIES
        for index, feature in enumerate(base_features)
    }
    wide_df = examples.selectExpr(
        "*", f"try_divide({grade_sum}, {grade_count}) AS early_mean"
    ).selectExpr(
        "*",
        "modalidad || materia AS course",
        *(f"{sql} AS {name}" for name, sql in interaction_terms.items()),
    )
    hasher = FeatureHasher(
        numFeatures=COURSE_BUCKETS, inputCols=["course"], outputCol="courses"
    )
    assembler = VectorAssembler(
        inputCols=[*interaction_terms, "courses"], outputCol="features"
    )
    return assembler.transform(hasher.transform(wide_df))

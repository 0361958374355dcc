"""Queries that fit a model.

Predictive queries log evaluation metrics on held-out students alongside a baseline. When
``output_dir`` is set, they also write the predictions and metrics there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gradeloom.models import (
    code_suggestion,
    difficulty,
    early_risk,
    forecast,
    segments,
    underrecording,
)
from gradeloom.operators.attendance import MARK_KEY, student_rates
from gradeloom.plans.gradebook import Gradebook
from gradeloom.sources.csv_files import write_csv
from gradeloom.sources.files import join_path
from gradeloom.sources.scratch import materialize, store

log = logging.getLogger(__name__)


def final_grade_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each student's final grade from the first period to allow early intervention."""
    predictions_df = forecast.forecast_final_grades(
        Gradebook(spark, data_dir).graded_rows
    )
    metrics_df = forecast.evaluate_forecast(predictions_df)
    return _write_predictions(
        "pronostico_nota_final", predictions_df, metrics_df, output_dir
    )


def early_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each student's probability of ending at critical risk from their first four marks."""
    book = Gradebook(spark, data_dir)
    marks_df = materialize(book.marks.select(*MARK_KEY, "fecha", "asistencia_bool"))
    predictions_df = early_risk.predict_critical_risk(
        marks_df, student_rates(marks_df, book.students)
    )
    metrics_df = early_risk.evaluate_risk_model(predictions_df)
    return _write_predictions("riesgo_temprano", predictions_df, metrics_df, output_dir)


def feedback_code_suggestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest which candidate code to show first per grade. The teacher still sets the final code."""
    suggestions_df = code_suggestion.suggest_codes(
        Gradebook(spark, data_dir).decided_fact
    )
    metrics_df = code_suggestion.evaluate_suggestions(suggestions_df)
    return _write_predictions("codigo_sugerido", suggestions_df, metrics_df, output_dir)


def activity_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate activity difficulty, controlling for student ability; a lower grade means harder."""
    return difficulty.estimate_activity_difficulty(Gradebook(spark, data_dir).grades)


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four segments per modality by attendance and grades."""
    return segments.assign_engagement_segments(Gradebook(spark, data_dir).pairs)


def online_underrecording_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrecorded online participation and its effect on risk for each subject."""
    return underrecording.estimate_underrecording(Gradebook(spark, data_dir).pairs)


def _write_predictions(
    name: str, predictions_df: DataFrame, metrics_df: DataFrame, output_dir: str | None
) -> DataFrame:
    for row in metrics_df.collect():
        metrics_text = ", ".join(
            f"{metric}={value}" for metric, value in row.asDict().items()
        )
        log.info("%s on held-out students: %s", name, metrics_text)
    if output_dir is None:
        return predictions_df
    write_csv(metrics_df, join_path(output_dir, f"{name}_calidad"))
    return store(predictions_df, join_path(output_dir, name))

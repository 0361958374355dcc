"""Predict critical attendance risk from a student's first attendance marks.

Four marks allow only sixteen patterns, so the model is a table of observed frequencies. Sparse
cells are shrunk towards coarser ones (hierarchical smoothing). Fitting takes a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import skew_aware_join, row_count
from gradeloom.models.holdout import is_held_out
from gradeloom.operators.correlation import ALL_STUDENTS_LABEL
from gradeloom.operators.timelines import TERM_ORDER
from gradeloom.schema import STUDENT_KEY
from gradeloom.sources.scratch import checkpoint

EARLY_MARK_COUNT = 4

# (grouping columns, prior weight) pairs, from coarse to fine. The prior is the coarser level's
# estimate, and its weight is a pseudo-count of students.
SMOOTHING_LEVELS = (
    (("presentes",), 2),
    (("modalidad", "presentes"), 5),
    (("modalidad", "patron"), 50),
    (("modalidad", "patron", "materia"), 200),
)


def predict_critical_risk(marks: DataFrame, rates: DataFrame) -> DataFrame:
    """Predict the probability of ending at critical risk for students with enough dated marks."""
    examples = checkpoint(
        rates.join(_early_attendance_patterns(marks), STUDENT_KEY).select(
            STUDENT_KEY,
            F.expr(
                "struct(modalidad, materia, patron, bit_count(patron) AS presentes) AS cell"
            ),
            is_held_out().alias("es_prueba"),
            (F.col("riesgo") == rules.CRITICAL).alias("critico"),
        )
    )
    cell_counts = (
        examples.groupBy("cell")
        .agg(
            F.expr("count_if(NOT es_prueba) AS seen"),
            F.expr("count_if(NOT es_prueba AND critico) AS critical"),
        )
        .select("*", "cell.*")
    )
    probability = F.expr(
        f"({EARLY_MARK_COUNT} - presentes + 0.5D) / {EARLY_MARK_COUNT + 1}"
    )
    for columns, prior_weight in SMOOTHING_LEVELS:
        level_window = Window.partitionBy(*columns)
        critical_count = F.sum("critical").over(level_window)
        train_count = F.sum("seen").over(level_window)
        probability = (critical_count + prior_weight * probability) / (
            train_count + prior_weight
        )
    model = cell_counts.select("cell", probability.alias("probabilidad"))
    return skew_aware_join(examples, model, ["cell"]).select(
        STUDENT_KEY, "cell.modalidad", "es_prueba", "critico", "probabilidad"
    )


def evaluate_risk_model(predictions: DataFrame) -> DataFrame:
    """Evaluate the model on the holdout set, overall and per modality.

    Returns the ROC AUC and the mean squared error (Brier score), along with the error of a baseline
    that always predicts the segment's training base rate. All metrics are computed from counts per
    distinct probability.
    """
    segments_sql = f"explode(array('{ALL_STUDENTS_LABEL}', modalidad))"
    counts = (
        predictions.withColumn("segmento", F.expr(segments_sql))
        .filter(F.col("segmento").isin(ALL_STUDENTS_LABEL, *rules.MODALITIES))
        .groupBy("segmento", "probabilidad")
        .agg(
            F.expr("double(count_if(es_prueba AND critico)) AS pos"),
            F.expr("double(count_if(es_prueba AND NOT critico)) AS neg"),
            F.expr("count_if(NOT es_prueba) AS seen"),
            F.expr("count_if(NOT es_prueba AND critico) AS critical"),
        )
    )
    cumulative_window = Window.partitionBy("segmento").orderBy("probabilidad")
    base_rate = "try_divide(sum(critical), sum(seen))"
    model_error = "sum(pos * pow(1 - probabilidad, 2) + neg * pow(probabilidad, 2))"
    baseline_error = (
        f"sum(pos) * pow(1 - {base_rate}, 2) + sum(neg) * pow({base_rate}, 2)"
    )
    return (
        counts.withColumn(
            "outranked", F.sum("neg").over(cumulative_window) - F.col("neg") / 2
        )
        .groupBy("segmento")
        .agg(
            F.expr("bigint(sum(pos + neg)) AS casos"),
            F.expr("try_divide(sum(pos * outranked), sum(pos) * sum(neg)) AS auc"),
            F.expr(f"try_divide({model_error}, sum(pos + neg)) AS error_modelo"),
            F.expr(f"try_divide({baseline_error}, sum(pos + neg)) AS error_base"),
        )
    )


def _early_attendance_patterns(marks: DataFrame) -> DataFrame:
    # Spark applies the row_number limit in each task before the shuffle, so hot keys are safe.
    row_number = F.row_number().over(
        Window.partitionBy(STUDENT_KEY).orderBy(*TERM_ORDER)
    )
    return (
        marks.filter("fecha IS NOT NULL")
        .withColumn("place", row_number)
        .filter(f"place <= {EARLY_MARK_COUNT}")
        .groupBy(STUDENT_KEY)
        .agg(
            row_count("early"),
            F.expr("sum(shiftleft(int(asistencia_bool), place - 1)) AS patron"),
        )
        .filter(f"early = {EARLY_MARK_COUNT}")
        .select(STUDENT_KEY, "patron")
    )

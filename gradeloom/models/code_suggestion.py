"""Learn which of several candidate feedback codes teachers tend to choose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import count_by, skew_aware_join
from gradeloom.functions.grading import split_feedback_codes
from gradeloom.models.holdout import is_held_out
from gradeloom.schema import STUDENT_KEY
from gradeloom.sources.scratch import checkpoint

_CANDIDATES_COLUMN = "cod_feedback_estimado"
_CONTEXT_KEY = ["uid_actividad", _CANDIDATES_COLUMN]


def suggest_codes(resolved_fact: DataFrame) -> DataFrame:
    """Return the top-ranked code, as ``cod_sugerido``, for each grade with multiple candidates.

    Candidates are ranked by how often they were chosen from the same list in the same activity.
    Ties (e.g. in a new activity) are broken by how often they were chosen from that list across
    all activities, and then by list position.
    """
    examples = checkpoint(
        resolved_fact.dropna(subset=[STUDENT_KEY, "uid_actividad"])
        .filter(F.col(_CANDIDATES_COLUMN).contains(rules.CODE_SEPARATOR))
        .select(
            STUDENT_KEY, *_CONTEXT_KEY, is_held_out().alias("es_prueba"), "cod_feedback"
        )
        .distinct()
    )
    choice_counts = count_by(
        examples, *_CONTEXT_KEY, F.expr("IF(es_prueba, NULL, cod_feedback) AS chosen")
    )
    top_codes = (
        choice_counts.select(
            "*",
            F.posexplode(split_feedback_codes(_CANDIDATES_COLUMN)).alias(
                "place", "code"
            ),
        )
        .groupBy(*_CONTEXT_KEY, "place", "code")
        .agg(F.expr("sum(IF(chosen = code, filas, 0)) AS votes"))
        .withColumn(
            "list_votes",
            F.sum("votes").over(Window.partitionBy(_CANDIDATES_COLUMN, "place")),
        )
        .groupBy(*_CONTEXT_KEY)
        .agg(F.expr("max_by(code, struct(votes, list_votes, -place)) AS cod_sugerido"))
    )
    return skew_aware_join(examples, top_codes, _CONTEXT_KEY).select(
        *examples.columns, "cod_sugerido"
    )


def evaluate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Compute holdout accuracy for the model and for a baseline that picks the first candidate."""
    candidates = split_feedback_codes(_CANDIDATES_COLUMN)
    test_df = suggestions.filter(
        F.col("es_prueba") & F.array_contains(candidates, F.col("cod_feedback"))
    )
    return test_df.withColumn("first_code", candidates[0]).selectExpr(
        "count(*) AS casos",
        "avg(int(cod_sugerido = cod_feedback)) AS acierto_modelo",
        "avg(int(first_code = cod_feedback)) AS acierto_base",
    )

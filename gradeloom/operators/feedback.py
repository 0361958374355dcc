"""Feedback codes: candidate codes for each grade and the teacher's decision on the final code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import (
    count_by,
    with_membership_flag,
    skew_aware_join,
    never_broadcast,
    row_count,
    union_by_name,
)
from gradeloom.distributed.sizing import split_by_key_prefilter
from gradeloom.functions.grading import grade_band, split_feedback_codes
from gradeloom.functions.text import extract_group_subject
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY

DECISION_KEY = [STUDENT_KEY, "uid_actividad"]

# Rejection reasons for decisions.
MISSING_KEY = "CLAVE_NULA"
UNKNOWN_CODE = "CODIGO_INEXISTENTE"
NO_GRADE = "SIN_CALIFICACION"


def build_candidate_lookup(
    dictionary: DataFrame, bands: Sequence[rules.Band] = rules.BANDS
) -> DataFrame:
    """List the candidate codes per subject and band in dictionary order, followed by the general codes.

    A band with no codes is marked as a dictionary gap rather than given a default code.
    """

    def build_band_struct(band: rules.Band) -> Column:
        code_exprs = [f"'{code}'" for code in band.general_codes]
        if band.coefficients:
            min_coef, max_coef = band.coefficients
            in_range_sql = f"coef_impacto BETWEEN {min_coef}D AND {max_coef}D"
            subject_codes_sql = (
                f"collect_list(IF({in_range_sql}, struct(orden, cod_feedback), NULL))"
            )
            code_exprs.insert(0, f"sort_array({subject_codes_sql}).cod_feedback")
        concat_sql = (
            f"concat_ws({', '.join([repr(rules.CODE_SEPARATOR), *code_exprs])})"
        )
        codes_sql = f"coalesce(nullif({concat_sql}, ''), '{rules.DICTIONARY_GAP}')"
        return F.expr(
            f"struct('{band.name}' AS tramo, {codes_sql} AS cod_feedback_estimado)"
        )

    return (
        dictionary.filter("materia IS NOT NULL")
        .groupBy("materia")
        .agg(F.array(*map(build_band_struct, bands)).alias("tramos"))
        .select("materia", F.inline_outer("tramos"))
    )


def explode_candidate_codes(fact: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per fact row and candidate code, joined to the code's first dictionary entry."""
    entries = _deduplicate_dictionary(dictionary, "concepto", "tipo_error")
    descriptions = entries.withColumnRenamed("cod_feedback", "codigo")
    key_cols = ["uid_sesion", *DECISION_KEY]
    candidates = fact.filter(
        F.col("cod_feedback_estimado") != rules.DICTIONARY_GAP
    ).select(
        *key_cols,
        F.posexplode_outer(split_feedback_codes("cod_feedback_estimado")).alias(
            "index", "codigo"
        ),
    )
    return skew_aware_join(candidates, descriptions, ["codigo"]).selectExpr(
        *key_cols, "index + 1 AS posicion", "codigo", "concepto", "tipo_error"
    )


def count_dictionary_gaps(fact: DataFrame) -> DataFrame:
    """Count the grades with no candidate code in the dictionary, per subject and band."""
    gap_rows = fact.filter(F.col("cod_feedback_estimado") == rules.DICTIONARY_GAP)
    return count_by(gap_rows, "materia", "tramo")


def validate_decisions(decisions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``motivo``, the rejection reason, or null if valid. A withdrawal (null code) is valid."""
    reason_sql = f"""CASE
        WHEN {STUDENT_KEY} IS NULL OR uid_actividad IS NULL THEN '{MISSING_KEY}'
        WHEN cod_feedback IS NOT NULL AND NOT _known THEN '{UNKNOWN_CODE}' END AS motivo"""
    flagged = with_membership_flag(
        decisions, "cod_feedback", dictionary.select("cod_feedback"), "_known"
    )
    return flagged.selectExpr(*decisions.columns, reason_sql)


def get_latest_decisions(validated_decisions: DataFrame) -> DataFrame:
    """Return the latest valid decision per student and activity, including withdrawals."""
    return (
        validated_decisions.filter("motivo IS NULL")
        .groupBy(*DECISION_KEY)
        .agg(F.expr("max(struct(decidido_en, id_decision, cod_feedback)) AS latest"))
        .select(
            *DECISION_KEY,
            "latest.cod_feedback",
            "latest.decidido_en",
            "latest.id_decision",
        )
    )


def apply_decisions(fact: DataFrame, validated_decisions: DataFrame) -> DataFrame:
    """Update ``cod_feedback`` from the latest valid decisions. Unmatched rows keep their code.

    The fact table is prefiltered so that only rows that may match a decision are shuffled.
    """
    latest_decisions = get_latest_decisions(validated_decisions).selectExpr(
        *DECISION_KEY, "cod_feedback AS _chosen", "true AS _decided"
    )
    possible_matches, unmatched = split_by_key_prefilter(
        fact, DECISION_KEY, validated_decisions
    )
    return (
        skew_aware_join(possible_matches, latest_decisions, DECISION_KEY)
        .withColumn("cod_feedback", F.expr("IF(_decided, _chosen, cod_feedback)"))
        .select(*fact.columns)
        .unionByName(unmatched)
    )


def find_unapplied_decisions(
    fact: DataFrame, validated_decisions: DataFrame
) -> DataFrame:
    """Return the distinct decisions that are invalid or match no fact row, with the rejection reason."""
    valid = validated_decisions.filter("motivo IS NULL")
    possible_matches, _ = split_by_key_prefilter(
        fact.select(*DECISION_KEY), DECISION_KEY, valid
    )
    fact_keys = never_broadcast(possible_matches.distinct())
    unmatched = skew_aware_join(valid, fact_keys, DECISION_KEY, "left_anti")
    invalid = validated_decisions.filter("motivo IS NOT NULL")
    return invalid.unionByName(
        unmatched.withColumn("motivo", F.lit(NO_GRADE))
    ).distinct()


def find_stale_decisions(
    changes: DataFrame, activities: DataFrame, validated_decisions: DataFrame
) -> DataFrame:
    """Find active decisions whose grade has since been moved to another band by a resubmitted file.

    ``changes`` is the grade change history. The grade at decision time is the old value of the first
    change after the decision. A grade that left its band and later returned to it is not reported.
    """
    activity_lookup = activities.select(
        "materia", "modalidad", "actividad", "uid_actividad"
    ).distinct()
    active_decisions = get_latest_decisions(validated_decisions).filter(
        "cod_feedback IS NOT NULL"
    )
    resolved_changes = changes.withColumn(
        "materia", extract_group_subject("uid_grupo")
    ).join(activity_lookup, ["materia", "modalidad", "actividad"])
    grade_key = ["modalidad", "uid_grupo", STUDENT_KEY, "actividad"]
    sort_key_sql = "struct(vigente_desde, id_hoja)"
    return (
        skew_aware_join(resolved_changes, active_decisions, DECISION_KEY, "inner")
        .filter("vigente_desde > decidido_en")
        .groupBy(*grade_key, "uid_actividad", "cod_feedback", "decidido_en")
        .agg(
            F.expr(f"min_by(nota_anterior, {sort_key_sql}) AS nota_decidida"),
            F.expr(f"max_by(nota_nueva, {sort_key_sql}) AS nota_vigente"),
        )
        .filter(~grade_band("nota_decidida").eqNullSafe(grade_band("nota_vigente")))
    )


def build_student_messages(decided_fact: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build one message per student, activity and final code, with the highest matching grade."""
    messages = _deduplicate_dictionary(dictionary, "concepto", "mensaje")
    max_grades = (
        decided_fact.filter("cod_feedback IS NOT NULL")
        .groupBy(*DECISION_KEY, "cod_feedback")
        .agg(F.max(GRADE_COLUMN).alias(GRADE_COLUMN))
    )
    return skew_aware_join(max_grades, messages, ["cod_feedback"]).select(
        *max_grades.columns, "concepto", "mensaje"
    )


def count_code_usage(decided_fact: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count how often each dictionary code is a candidate, the only candidate, and the final choice."""
    candidates = split_feedback_codes("cod_feedback_estimado")
    referenced_codes = F.array_union(
        F.coalesce(candidates, F.array()), F.array("cod_feedback")
    )
    outcome_counts = count_by(decided_fact, "cod_feedback_estimado", "cod_feedback")
    code_references = outcome_counts.withColumn("codigo", F.explode(referenced_codes))
    dictionary_codes = dictionary.selectExpr("cod_feedback AS codigo", "true AS listed")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("filas")).otherwise(0))

    return (
        union_by_name([code_references, dictionary_codes])
        .filter("codigo IS NOT NULL")
        .groupBy("codigo")
        .agg(
            count_rows_where(F.array_contains(candidates, F.col("codigo"))).alias(
                "veces_candidato"
            ),
            count_rows_where(F.expr("cod_feedback_estimado = codigo")).alias(
                "veces_unico"
            ),
            count_rows_where(F.expr("cod_feedback = codigo")).alias("veces_elegido"),
            F.bool_or("listed").alias("listed"),
        )
        .filter("listed")
        .drop("listed")
        .withColumnRenamed("codigo", "cod_feedback")
    )


def summarize_review_progress(decided_fact: DataFrame) -> DataFrame:
    """Count decided grades, pending grades and decisions that match a candidate, per subject and band."""
    matches_candidate = F.array_contains(
        split_feedback_codes("cod_feedback_estimado"), F.col("cod_feedback")
    )
    return (
        decided_fact.filter("cod_feedback_estimado IS NOT NULL")
        .groupBy("materia", "tramo")
        .agg(
            row_count(),
            F.expr("count(cod_feedback) AS decididas"),
            F.expr("count(*) - count(cod_feedback) AS pendientes"),
            F.count_if(F.isnotnull("cod_feedback") & matches_candidate).alias(
                "coincidentes"
            ),
        )
        .withColumn("tasa_acuerdo", F.try_divide("coincidentes", "decididas"))
    )


def _deduplicate_dictionary(dictionary: DataFrame, *columns: str) -> DataFrame:
    first_value_aggs = (F.expr(f"min_by({name}, orden) AS {name}") for name in columns)
    return dictionary.groupBy("cod_feedback").agg(*first_value_aggs)

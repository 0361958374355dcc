"""Estimate how much online participation is missing from the attendance log.

In-person attendance is taken by roll call and treated as ground truth. The estimate assumes that
students with the same subject and mean grade participate about equally in either modality.
In-person rates per grade bin, weighted by the online grade distribution (direct standardisation),
then give the expected online rate. If online students really do attend less at equal grades,
under-recording is overestimated, so treat it as an upper bound. Published rates are not adjusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import count_by, skew_aware_join
from gradeloom.functions.grading import is_valid_grade
from gradeloom.sources.scratch import checkpoint

GRADE_LEVEL_WIDTH = 0.25

# Within a grade bin, each subject's in-person rate is smoothed towards the rate pooled across all
# subjects. This is the weight of the pooled rate, as a pseudo-count of students.
POOLED_WEIGHT = 20

_ONLINE_FILTER = f"FILTER (WHERE modalidad = '{rules.ONLINE}')"
_IN_PERSON_FILTER = f"FILTER (WHERE modalidad = '{rules.IN_PERSON}')"


def estimate_underrecording(pairs: DataFrame) -> DataFrame:
    """Return one row per subject with online students, plus a total row with a null subject.

    ``tasa_registrada`` and ``tasa_estimada`` are the recorded and estimated mean online rates, and
    ``subregistro`` is the fraction of participation not recorded. The three ``riesgo_`` columns are
    the fractions of students at risk: online as recorded, online with rates scaled up by their
    subject's estimate, and in person. ``comparables`` is the fraction of online students whose
    grade bin has at least one in-person student; the rest keep their recorded rate.
    """
    grade = F.round("nota_promedio", 6)
    is_valid = (
        F.col("modalidad").isin(rules.MODALITIES)
        & F.isnotnull("materia")
        & is_valid_grade(grade)
    )
    grade_bin = F.floor(grade / GRADE_LEVEL_WIDTH).alias("nivel")
    student_counts = checkpoint(
        count_by(
            pairs.filter(is_valid),
            "materia",
            "modalidad",
            grade_bin,
            "tasa_asistencia",
            name="n",
        )
    )

    def weighted_mean(value: str, filter_clause: str = _ONLINE_FILTER) -> str:
        return f"try_divide(sum(n * {value}) {filter_clause}, sum(n) {filter_clause})"

    def is_at_risk(rate: str) -> str:
        return f"int({rate} < {rules.MODERATE_RISK_THRESHOLD}D)"

    adjusted_rate = (
        "coalesce(tasa_asistencia * try_divide(estimada, registrada), estimada)"
    )
    metrics = {
        "virtuales": f"sum(n) {_ONLINE_FILTER}",
        "presenciales": f"zeroifnull(sum(n) {_IN_PERSON_FILTER})",
        "comparables": weighted_mean("comparable"),
        "tasa_registrada": weighted_mean("registrada"),
        "tasa_estimada": weighted_mean("estimada"),
        "subregistro": f"1 - try_divide({weighted_mean('registrada')}, {weighted_mean('estimada')})",
        "riesgo_registrado": weighted_mean(is_at_risk("tasa_asistencia")),
        "riesgo_ajustado": weighted_mean(is_at_risk(adjusted_rate)),
        "riesgo_presencial": weighted_mean(
            is_at_risk("tasa_asistencia"), _IN_PERSON_FILTER
        ),
    }
    return (
        skew_aware_join(
            student_counts,
            _estimate_subject_rates(student_counts),
            ["materia"],
            "inner",
        )
        .rollup("materia")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in metrics.items()))
    )


def _estimate_subject_rates(student_counts: DataFrame) -> DataFrame:
    """Return the recorded and expected mean attendance rates of online students per subject."""
    bin_totals = student_counts.groupBy("materia", "nivel").agg(
        F.expr(f"sum(n) {_ONLINE_FILTER} AS online"),
        F.expr(f"sum(n * tasa_asistencia) {_ONLINE_FILTER} AS logged"),
        F.expr(f"zeroifnull(sum(n) {_IN_PERSON_FILTER}) AS in_person"),
        F.expr(f"zeroifnull(sum(n * tasa_asistencia) {_IN_PERSON_FILTER}) AS attended"),
    )
    bin_window = Window.partitionBy("nivel")
    pooled_rate = F.try_divide(
        F.sum("attended").over(bin_window), F.sum("in_person").over(bin_window)
    )
    expected_rate = (F.col("attended") + POOLED_WEIGHT * pooled_rate) / (
        F.col("in_person") + POOLED_WEIGHT
    )
    return (
        bin_totals.withColumn("expected", F.col("online") * expected_rate)
        .filter("online > 0")
        .groupBy("materia")
        .agg(
            F.expr("sum(logged) / sum(online) AS registrada"),
            F.expr("sum(coalesce(expected, logged)) / sum(online) AS esperada"),
            F.expr("sum(IF(expected IS NULL, 0, online)) / sum(online) AS comparable"),
        )
        .withColumn("estimada", F.greatest("registrada", "esperada"))
    )

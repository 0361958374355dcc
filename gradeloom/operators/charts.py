"""Compute the data and labels for the published charts. Rendering is left to downstream tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.distributed.frames import pad_groups, union_by_name
from gradeloom.functions.statistics import label, unit_interval_bin
from gradeloom.operators.correlation import ALL_STUDENTS_LABEL

# The names of the four charts.
DISTRIBUTION_CHART = "distribucion_riesgo"
RISK_CHART = "riesgo_categorias"
CORRELATION_CHART = "correlacion_rendimiento"
RANKING_CHART = "top_sesiones"


def rate_histogram(rates: DataFrame, num_bins: int = 20) -> DataFrame:
    """Count students per modality in equal-width attendance rate bins, including empty bins."""
    binned_df = _filter_known_modalities(rates).withColumn(
        "intervalo", unit_interval_bin(F.col("tasa_asistencia"), num_bins)
    )
    bin_width = 1.0 / num_bins
    return (
        pad_groups(binned_df, modalidad=rules.MODALITIES, intervalo=range(num_bins))
        .filter("intervalo IS NOT NULL")
        .groupBy("modalidad", "intervalo")
        .agg(
            F.expr(f"intervalo * {bin_width}D AS desde"),
            F.expr(f"(intervalo + 1) * {bin_width}D AS hasta"),
            F.expr("count(tasa_asistencia) AS estudiantes"),
        )
    )


def mean_rates_by_modality(rates: DataFrame) -> DataFrame:
    """Return the student count and unweighted mean attendance rate per modality."""
    return (
        pad_groups(_filter_known_modalities(rates), modalidad=rules.MODALITIES)
        .groupBy("modalidad")
        .agg(
            F.expr("count(tasa_asistencia) AS estudiantes"),
            F.expr("avg(tasa_asistencia) AS tasa_media"),
        )
    )


def risk_level_distribution(rates: DataFrame) -> DataFrame:
    """Count students by risk level and modality, with each level's stacked height, total and share."""

    def build_level_struct(position: int, risk: str) -> Column:
        risk_condition = f"riesgo = '{risk}'"
        return F.expr(f"""struct('{risk}' AS riesgo, {position} AS posicion,
                count_if({risk_condition} AND modalidad = '{rules.ONLINE}') AS virtuales,
                count_if({risk_condition} AND modalidad = '{rules.IN_PERSON}') AS presenciales,
                count_if({risk_condition}) AS total)""")

    level_structs = [
        build_level_struct(position, risk)
        for position, risk in enumerate(rules.RISK_LEVELS, start=1)
    ]
    return (
        rates.filter(
            F.isnotnull("modalidad") & F.col("riesgo").isin(*rules.RISK_LEVELS)
        )
        .agg(F.array(*level_structs).alias("niveles"), F.expr("count(*) AS gran_total"))
        .select(F.inline_outer("niveles"), "gran_total")
        .selectExpr(
            "riesgo",
            "posicion",
            "virtuales",
            "presenciales",
            "virtuales + presenciales AS apilado",
            "total",
            "gran_total",
            "try_divide(total, gran_total) AS proporcion",
        )
    )


def build_chart_labels(
    mean_rates: DataFrame,
    risk_distribution: DataFrame,
    correlations: DataFrame,
    ranking: DataFrame,
) -> DataFrame:
    """Build the text of every labelled element of the four charts from their source tables."""
    display_names = rules.MODALITY_NAMES
    modality_name = F.map_from_arrays(
        F.lit(list(display_names)), F.lit(list(display_names.values()))
    )[F.col("modalidad")]
    r = F.col("r")
    correlation_label = F.when(
        F.col("segmento") == ALL_STUDENTS_LABEL,
        label("Correlación global de Pearson: r = %.3f", r),
    ).otherwise(label("r=%.2f", r))
    size_label = label("%s (n=%d)", modality_name, F.col("estudiantes"))
    mean_label = label("%.1f%%", F.expr("100 * tasa_media"))
    share_label = label("%d\n%.1f%%", F.col("total"), F.expr("100 * proporcion"))
    rate_label = label("%.0f%%", F.expr("rint(100 * tasa_asistencia)"))
    label_specs = (
        (DISTRIBUTION_CHART, mean_rates, "'n_' || modalidad", size_label),
        (DISTRIBUTION_CHART, mean_rates, "'media_' || modalidad", mean_label),
        (RISK_CHART, risk_distribution, "riesgo", share_label),
        (CORRELATION_CHART, correlations, "segmento", correlation_label),
        (RANKING_CHART, ranking, "ranking || ':' || uid_sesion", rate_label),
    )
    return union_by_name(
        df.select(F.lit(chart), F.expr(element_sql), text).toDF(
            "grafico", "elemento", "etiqueta"
        )
        for chart, df, element_sql, text in label_specs
    )


def _filter_known_modalities(rates: DataFrame) -> DataFrame:
    filtered_df = rates.filter(F.col("modalidad").isin(rules.MODALITIES))
    return filtered_df.select("modalidad", "tasa_asistencia")

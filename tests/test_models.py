"""Model tests against reference calculations, synthetic ground truth and held-out students."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradeloom.models import early_risk, forecast, segments, underrecording
from gradeloom.models.holdout import is_held_out
from gradeloom.plans import predictions
from gradeloom.plans.gradebook import Gradebook
from gradeloom.schema import GRADE_COLUMN, STUDENT_KEY
from tests.comparison import assert_same_rows, run_duckdb_statement


def table(data) -> pd.DataFrame:
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pandas()


def read_quality_report(output_dir) -> pd.DataFrame:
    parts = map(pd.read_csv, output_dir.glob("*_calidad/part-*.csv"))
    return pd.concat(parts).rename(columns=str.lower)


def test_forecast_beats_mean_baseline_and_reports_rmse(spark, medium_dir, tmp_path):
    pdf = table(predictions.final_grade_forecast(spark, medium_dir, str(tmp_path)))
    labelled = pdf.dropna(subset="nota_final")
    test = labelled[labelled.es_prueba]
    train = labelled[~labelled.es_prueba]
    rmse = np.sqrt(((test.nota_prevista - test.nota_final) ** 2).mean())
    baseline = np.sqrt(((train.nota_final.mean() - test.nota_final) ** 2).mean())
    assert len(test) >= 300 and rmse <= 0.85 * baseline
    assert read_quality_report(tmp_path).iloc[0].tolist() == pytest.approx(
        [len(test), rmse, baseline]
    )


def test_forecast_does_not_leak_test_labels_or_later_grades(spark, messy_dir):
    sheet_df = Gradebook(spark, messy_dir).sheet_rows
    early_codes = ", ".join(f"'{code}'" for code in forecast.FIRST_PERIOD_ACTIVITIES)
    mask_later_grades = f"(code, value) -> IF(code IN ({early_codes}), value, NULL)"
    masked_df = sheet_df.withColumns(
        {
            "nota_final": F.when(is_held_out(), 0.0).otherwise(F.col("nota_final")),
            "celdas": F.expr(f"zip_with(actividades, celdas, {mask_later_grades})"),
            "notas": F.expr(f"zip_with(actividades, notas, {mask_later_grades})"),
        }
    )
    before, after = (
        forecast.forecast_final_grades(df).drop("nota_final")
        for df in (sheet_df, masked_df)
    )
    assert_same_rows(after, before)
    assert table(before).nota_prevista.between(0, 5).all()
    enrolments = (
        sheet_df.select("modalidad", "uid_grupo", STUDENT_KEY).dropna().distinct()
    )
    assert_same_rows(before.select(*enrolments.columns), enrolments)


def test_forecast_falls_back_to_early_grades_without_labels(spark, messy_dir):
    unlabelled_df = Gradebook(spark, messy_dir).sheet_rows.withColumn(
        "nota_final", F.expr("double(NULL)")
    )
    forecasts = table(forecast.forecast_final_grades(unlabelled_df)).nota_prevista
    assert forecasts.between(0, 5).all() and forecasts.nunique() > 1


def test_early_risk_meets_auc_and_brier_thresholds_on_holdout(
    spark, medium_dir, tmp_path
):
    pdf = table(predictions.early_risk_model(spark, medium_dir, str(tmp_path)))
    test = pdf[pdf.es_prueba]
    score_diffs = np.subtract.outer(
        *(test.probabilidad[test.critico == c].values for c in (True, False))
    )
    auc = (np.sign(score_diffs).mean() + 1) / 2
    brier_score = ((test.probabilidad - test.critico) ** 2).mean()
    baseline = ((pdf.critico[~pdf.es_prueba].mean() - test.critico) ** 2).mean()
    assert len(test) >= 300 and auc >= 0.85 and brier_score <= 0.6 * baseline
    metrics = read_quality_report(tmp_path).set_index("segmento")
    assert sorted(metrics.index) == ["GLOBAL", "P", "V"]
    assert metrics.loc["GLOBAL"].tolist() == pytest.approx(
        [len(test), auc, brier_score, baseline]
    )


def test_early_risk_scores_edge_case_students_without_leaking_test_labels(
    spark, messy_dir
):
    gradebook = Gradebook(spark, messy_dir)
    masked_risk = F.when(is_held_out(), "Crítico").otherwise(F.col("riesgo"))
    before, after = (
        early_risk.predict_critical_risk(gradebook.marks, rates).drop("critico")
        for rates in (
            gradebook.student_rates,
            gradebook.student_rates.withColumn("riesgo", masked_risk),
        )
    )
    assert_same_rows(after, before)

    actual = table(before)
    dated_mark_counts = (
        table(run_duckdb_statement("marks", messy_dir))
        .groupby(STUDENT_KEY)
        .fecha.count()
    )
    registered_keys = table(run_duckdb_statement("student_attendance", messy_dir))[
        STUDENT_KEY
    ]
    assert sorted(actual[STUDENT_KEY]) == sorted(
        key for key in registered_keys if dated_mark_counts[key] >= 4
    )
    assert actual.probabilidad.between(0, 1).all()
    assert actual.es_prueba.equals(actual[STUDENT_KEY].str.match("[^_]*[05](_|$)"))


def test_suggested_codes_beat_first_candidate_baseline(spark, medium_dir, tmp_path):
    pdf = table(predictions.feedback_code_suggestion(spark, medium_dir, str(tmp_path)))
    pdf["options"] = pdf.cod_feedback_estimado.str.split("|")
    test = pdf[
        [row.es_prueba and row.cod_feedback in row.options for row in pdf.itertuples()]
    ]
    accuracy = (test.cod_sugerido == test.cod_feedback).mean()
    baseline = (test.options.str[0] == test.cod_feedback).mean()
    assert len(test) >= 300 and accuracy >= baseline + 0.15
    assert read_quality_report(tmp_path).iloc[0].tolist() == pytest.approx(
        [len(test), accuracy, baseline]
    )


def test_segment_count_is_reduced_only_with_too_few_distinct_points(spark):
    close_points = [(f"v{n}", "V", 0.5, 3 + (n % 5) * 1e-4) for n in range(20)]
    repeated_points = [(f"p{n}", "P", 0.1, 1.1 * (n % 2)) for n in range(20)]
    ddl = f"{STUDENT_KEY} string, modalidad string, tasa_asistencia double, nota_promedio double"
    actual = table(
        segments.assign_engagement_segments(
            spark.createDataFrame(close_points + repeated_points, ddl)
        )
    )
    segments_by_modality = actual.groupby("modalidad").segmento.agg(set).to_dict()
    assert segments_by_modality == {"P": {1, 2}, "V": {1, 2, 3, 4}}
    assert (
        actual.groupby(["modalidad", "nota_promedio"]).segmento.nunique() == 1
    ).all()


def test_recovers_known_underrecording_rate_despite_engagement_differences(spark):
    rng = np.random.default_rng(0)

    def make_cohort(
        subject: str, modality: str, engagement_alpha: float, recording_rate: float
    ) -> pd.DataFrame:
        engagement = rng.beta(engagement_alpha, 2, 5_000)
        rate = rng.binomial(12, engagement * recording_rate) / 12
        columns = {"tasa_asistencia": rate, "nota_promedio": 1 + 4 * engagement}
        return pd.DataFrame(columns).assign(materia=subject, modalidad=modality)

    cohorts = [
        ("A", "P", 4, 1.0),
        ("A", "V", 2, 0.4),
        ("B", "P", 4, 1.0),
        ("B", "V", 2, 1.0),
    ]
    samples = pa.Table.from_pandas(
        pd.concat([make_cohort(*c) for c in cohorts], ignore_index=True)
    )
    estimates = underrecording.estimate_underrecording(
        spark.createDataFrame(samples)
    ).collect()
    underrecording_by_subject = {row.materia: row.subregistro for row in estimates}
    assert underrecording_by_subject == pytest.approx(
        {"A": 0.6, "B": 0.0, None: 0.3}, abs=0.02
    )


@pytest.mark.parametrize("data", ["medium_dir", "messy_dir"])
def test_underrecording_estimate_never_lowers_attendance_or_raises_risk(
    spark, request, data
):
    pdf = table(
        predictions.online_underrecording_estimate(spark, request.getfixturevalue(data))
    )
    subjects = pdf[pdf.materia.notna()]
    total = pdf[pdf.materia.isna()]
    assert total.virtuales.tolist() == [subjects.virtuales.sum()]
    estimated = subjects.dropna()
    assert len(estimated) and estimated.subregistro.between(0, 1).all()
    assert (estimated.riesgo_ajustado <= estimated.riesgo_registrado).all()
    assert (estimated.tasa_estimada >= estimated.tasa_registrada - 1e-12).all()


@pytest.mark.parametrize(
    "query",
    [
        predictions.activity_difficulty,
        predictions.early_risk_model,
        predictions.engagement_segments,
        predictions.feedback_code_suggestion,
        predictions.final_grade_forecast,
        predictions.online_underrecording_estimate,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

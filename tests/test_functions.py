from __future__ import annotations

import csv
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradeloom.functions import csv_text, grading, statistics, text


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``v`` as ``{input: result}``."""

    def run(expression, values) -> dict:
        df = spark.createDataFrame(pa.table({"v": list(values)})).select(
            "v", expression
        )
        return dict(df.collect())

    return run


def test_normalize_student_id_strips_whitespace_and_one_float_suffix(evaluate):
    cases = {
        " 12.0 ": "12",
        "12.00": "12.00",
        "12.0.0": "12.0",
        "120": "120",
        "\t7\xa0": "7",
        "007": "007",
        " ": "",
        "12 .0": "12 ",
    }
    assert evaluate(text.normalize_student_id("v"), cases) == cases


def test_group_codes_split_on_last_underscore(evaluate):
    cases = {
        "BIO_CEL_2014": ["BIO_CEL", "7_2014"],
        "SOLO": ["SOLO", None],
        "A_": ["A", "7_"],
        "AM_1\n": ["AM", "7_1\n"],
        None: [None, None],
    }
    parts = F.array(
        text.extract_group_subject("v"), text.build_enrolment_key(F.lit("7"), "v")
    )
    assert evaluate(parts, cases) == cases


def test_header_normalization_matches_in_spark_and_python(evaluate):
    cases = {
        " Autoevaluación\xa0": "AUTOEVALUACION",
        "año": "ANO",
        "quiz 1": "QUIZ 1",
        "Pingüino": "PINGÜINO",
    }
    assert evaluate(text.header_name("v"), cases) == cases
    assert [text.normalize_column_name(header) for header in cases] == [
        n.lower() for n in cases.values()
    ]


def test_null_if_missing_matches_tokens_before_trimming(evaluate):
    cases = {"NA": None, "": None, "#N/A N/A": None, " NA": " NA", "na": "na", " ": " "}
    assert evaluate(text.null_if_missing("v"), cases) == cases


def test_normalize_person_name_ignores_case_accents_whitespace_and_unicode_form(
    evaluate,
):
    # The names are synthetic.
    cases = {
        " ANA\xa0 Núñez\n": "ana nunez",
        "Ana Nu\N{COMBINING ACUTE ACCENT}n\N{COMBINING TILDE}ez": "ana nunez",
        "Núñez, Ana": "nunez, ana",
        "Søren": "søren",
        None: None,
    }
    assert evaluate(text.normalize_person_name("v"), cases) == cases


def test_read_grade_parses_only_plain_decimals(evaluate):
    valid = {"4.5": 4.5, " 3.5\xa0": 3.5, "+3": 3.0, "3.": 3.0, "-.5": -0.5, "45": 45.0}
    invalid = ["4,5", "NP", "1e0", "4d", "NaN", "Infinity", ".", "3..8", "٣"]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate(grading.read_grade("v"), cases) == cases


def test_weighted_impact_matches_numpy_rounding_for_all_grades_and_weights(spark):
    grid = spark.range(501 * 1001).selectExpr(
        "id % 501 / 100 AS g", "(id div 501) / 1000 AS w"
    )
    actual = grid.withColumn(
        "impact", grading.weighted_impact(grid.g, grid.w)
    ).toArrow()
    expected = np.round(actual["g"].to_numpy() * actual["w"].to_numpy(), 4)
    assert np.array_equal(actual["impact"].to_numpy(), expected)


def test_grade_bands_include_upper_bound(evaluate):
    cases = {
        -1.0: "NULO_PLAG",
        1.0: "NULO_PLAG",
        1.05: "DEFICIENTE",
        3.0: "INSUFICIENTE",
        4.0: "ACEPTABLE",
        4.5: "SOBRESALIENTE",
        4.51: "EXCELENTE",
        5.0: "EXCELENTE",
        5.01: None,
        None: None,
    }
    assert evaluate(grading.grade_band("v"), cases) == cases


def test_rate_at_threshold_gets_lower_risk_level(evaluate):
    cases = {
        0.39: "Crítico",
        4 / 10: "Moderado",
        0.69: "Moderado",
        7 / 10: "Bajo",
        None: None,
    }
    assert evaluate(grading.risk_level("v"), cases) == cases


def test_session_numbers_truncate_toward_zero(evaluate):
    cases = {
        2.0: 2,
        4.9: 4,
        -0.5: 0,
        2147483647.5: 2147483647,
        3e9: None,
        float("inf"): None,
    }
    assert evaluate(grading.parse_session_number("v"), cases) == cases


def test_bins_match_numpy_histogram_for_all_small_fractions(evaluate):
    rates = {present / total for total in range(1, 61) for present in range(total + 1)}
    edges = np.linspace(0, 1, 21)
    cases = {rate: int(np.histogram([rate], edges)[0].argmax()) for rate in rates}
    cases |= {-0.1: None, 1.1: None, None: None}
    assert evaluate(statistics.unit_interval_bin(F.col("v"), 20), cases) == cases


def test_linear_regression_handles_degenerate_groups(spark):
    groups = {
        "line": [(0.0, 1.0), (0.5, 2.0), (1.0, 3.0), (0.2, None)],
        "single": [(0.5, 2.0)],
        "constant x": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (0.9, None)],
        "constant y": [(0.1, 3.3), (0.7, 3.3000000000000003)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    points = spark.createDataFrame(rows, "name string, x double, y double")
    fits = (
        points.groupBy("name")
        .agg(*statistics.linear_regression_aggs("x", "y"))
        .collect()
    )
    assert {fit.name: fit[1:] for fit in fits} == {
        "line": pytest.approx((3, 1.0, 2.0, 1.0)),
        "single": (1, None, None, None),
        "constant x": (3, None, None, None),
        "constant y": (2, None, 0.0, pytest.approx(3.3)),
    }


def test_csv_parsing_matches_stdlib_csv_module(evaluate):
    rng = random.Random(0)

    def generate_random_csv() -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\r\n", "\r\n\n"])
        )
        for _ in range(rng.randrange(5)):
            lengths = rng.choices(range(6), k=rng.randint(1, 4))
            writer.writerow("".join(rng.choices('a ñ,"\n\r\\$', k=n)) for n in lengths)
        return buffer.getvalue()

    texts = [generate_random_csv() for _ in range(400)] + [
        'a,5" b\nc,d',
        '"' + 'x"",\n' * 50_000 + '",z',
    ]
    cases = {
        t: [row for row in csv.reader(io.StringIO(t, newline="")) if row]
        for t in texts[:-1]
    }
    cases[texts[-1]] = [['x",\n' * 50_000, "z"]]
    parsed = F.transform(csv_text.split_csv_records(F.col("v")), csv_text.csv_fields)
    assert evaluate(parsed, cases) == cases

"""Parsing, weighting and classification of grades and attendance rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.rules import Band

# Impacts have four decimal places, so one unit is a ten-thousandth of a point.
IMPACT_UNITS_PER_POINT = 10_000.0

_DECIMAL_PATTERN = r"\A\p{IsWhite_Space}*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++))\p{IsWhite_Space}*+\z"


def read_grade(column: str, as_type: str = "double") -> Column:
    """Parse a sheet column as a number, returning null unless it is in plain decimal notation.

    A direct cast would also accept ``1e0``, ``4d`` and ``Infinity``, which are typos in this data.
    """
    decimal_sql = f"regexp_extract({column}, r'{_DECIMAL_PATTERN}', 1)"
    return F.expr(f"try_cast(nullif({decimal_sql}, '') AS {as_type})")


def is_valid_grade(grade: Column | str) -> Column:
    """Return whether a grade is within the valid range; null for a null grade."""
    value = F.col(grade) if isinstance(grade, str) else grade
    return value.between(rules.MIN_GRADE, rules.MAX_GRADE)


def valid_grade_or_null(column: str) -> Column:
    """Return the grade if it is within the valid range, otherwise null."""
    grade = F.col(column)
    return F.when(is_valid_grade(grade), grade)


def impact_units(grade: Column, weight: Column) -> Column:
    """Return grade times weight in ten-thousandths of a point, rounded half to even.

    Rounding is applied to the scaled double, so 1.15 x 0.025 gives 288, whereas ``round`` and
    ``bround`` would give 287. Units are whole numbers, so their sum is exact in any order.
    """
    return F.rint(grade * weight * IMPACT_UNITS_PER_POINT)


def weighted_impact(grade: Column, weight: Column) -> Column:
    """Return a grade's contribution to the final grade, in points to four decimal places."""
    return impact_units(grade, weight) / IMPACT_UNITS_PER_POINT


def grade_band(column: str, bands: Sequence[Band] = rules.BANDS) -> Column:
    """Map a grade to its band; null if the grade is null or above the last band."""
    cases = " ".join(
        f"WHEN {column} <= {band.up_to}D THEN '{band.name}'" for band in bands
    )
    return F.expr(f"CASE {cases} END")


def risk_level(column: str) -> Column:
    """Map an attendance rate to its risk level; null for a null rate."""
    return F.expr(
        f"CASE WHEN {column} < {rules.CRITICAL_RISK_THRESHOLD}D THEN '{rules.CRITICAL}'"
        f" WHEN {column} < {rules.MODERATE_RISK_THRESHOLD}D THEN '{rules.MODERATE}'"
        f" WHEN {column} IS NOT NULL THEN '{rules.LOW}' END"
    )


def parse_session_number(column: str = "sesion") -> Column:
    """Cast a session number to a 32-bit integer, truncating toward zero; null on overflow."""
    return F.expr(f"try_cast({column} AS INT)")


def split_feedback_codes(code_list: Column | str) -> Column:
    """Split a delimited string of feedback codes into an array."""
    return F.split(code_list, "\\" + rules.CODE_SEPARATOR)

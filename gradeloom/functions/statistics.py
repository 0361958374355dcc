"""Statistical aggregates and labels that handle empty and zero-variance groups safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Means of equal grades can differ by floating-point error; treat a range this small as constant.
_RELATIVE_TOLERANCE = 1e-12


def linear_regression_aggs(x: str, y: str) -> list[Column]:
    """Return least-squares regression aggregates of ``y`` on ``x``, over rows with both non-null.

    The columns are ``pares`` (count), ``r`` (Pearson), ``pendiente`` (slope) and ``intercepto``.
    All but the count are null if ``x`` is constant. If only ``y`` is constant, the slope is zero
    and ``r`` is null. Spark's ``corr`` raises an error on such groups in ANSI mode.
    """

    def has_variance(column: str) -> str:
        paired = f"IF({x} IS NOT NULL AND {y} IS NOT NULL, {column}, NULL)"
        return f"max({paired}) - min({paired}) > {_RELATIVE_TOLERANCE} * abs(max({paired}))"

    sxy, sxx, syy = (f"regr_{moment}({y}, {x})" for moment in ("sxy", "sxx", "syy"))
    pearson = f"greatest(-1D, least(1D, try_divide({sxy}, sqrt({sxx} * {syy}))))"
    slope = f"IF({has_variance(x)}, IF({has_variance(y)}, try_divide({sxy}, {sxx}), 0D), NULL)"
    return [
        F.expr(f"regr_count({y}, {x}) AS pares"),
        F.expr(f"IF({has_variance(x)} AND {has_variance(y)}, {pearson}, NULL) AS r"),
        F.expr(f"{slope} AS pendiente"),
        F.expr(f"regr_avgy({y}, {x}) - {slope} * regr_avgx({y}, {x}) AS intercepto"),
    ]


def unit_interval_bin(value: Column, num_bins: int) -> Column:
    """Return the 0-based bin of a value in [0, 1]. Bins are left-closed; the last includes 1.

    Edge ``i`` is the double ``i * (1 / num_bins)``, which can differ slightly from its exact
    decimal value. The initial estimate is therefore corrected against the actual edges.
    """
    width = 1.0 / num_bins
    estimate = F.floor(value * num_bins)
    correction = F.when(value < estimate * width, -1).when(
        value >= (estimate + 1) * width, 1
    )
    bin_index = F.least(estimate + correction.otherwise(0), F.lit(num_bins - 1))
    return F.when(value.between(0, 1), bin_index.cast("int"))


def label(template: str, *values: Column) -> Column:
    """Format values with a ``printf`` template, returning null if any value is null."""
    has_null = F.array_contains(F.array(*(value.isNull() for value in values)), True)
    return F.when(~has_null, F.format_string(template, *values))

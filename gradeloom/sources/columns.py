"""Resolve a file's columns by name and cast them to their declared types."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.text import MISSING_TOKEN_LIST, normalize_column_name

_RAW_PREFIX = "_as_written_"


def resolve_column_positions(
    header: Sequence[str],
    columns: Collection[str],
    required: Collection[str],
    source: str,
) -> dict[str, int]:
    """Map each requested column to its header index, ignoring case, padding and accents."""
    names = [normalize_column_name(name) for name in header]
    counts = Counter(names)
    if duplicates := [name for name in columns if counts[name] > 1]:
        raise ValueError(
            f"{source} has more than one column named {', '.join(duplicates)}"
        )
    if missing := sorted(name for name in required if name not in counts):
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")
    return {name: names.index(name) for name in columns if name in counts}


def cast_columns(
    df: DataFrame, types: dict[str, str], keep_unparseable: bool = False
) -> DataFrame:
    """Select and cast the given columns. NaN, missing columns and unparseable values become null.

    With ``keep_unparseable``, extra columns preserve the raw text of unparseable values for
    :func:`get_unparseable_columns`. Missing-value tokens do not count as unparseable.
    """
    source_types = dict(df.dtypes)
    exprs = {
        name: _cast_expression(name, source_types.get(name), dtype)
        for name, dtype in types.items()
    }
    if keep_unparseable:
        for name in (
            name
            for name, dtype in types.items()
            if source_types.get(name, dtype) != dtype
        ):
            cast_failed = f"{exprs[name]} IS NULL AND string({name}) NOT IN ({MISSING_TOKEN_LIST})"
            exprs[_RAW_PREFIX + name] = f"IF({cast_failed}, string({name}), NULL)"
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))


def get_unparseable_columns(df: DataFrame) -> dict[str, Column]:
    """Map each column cast by :func:`cast_columns` to its unparseable raw text, or null."""
    raw_columns = (name for name in df.columns if name.startswith(_RAW_PREFIX))
    return {name.removeprefix(_RAW_PREFIX): F.col(name) for name in raw_columns}


def _cast_expression(name: str, source_type: str | None, target_type: str) -> str:
    expr = name if source_type else "NULL"
    if source_type != target_type:
        expr = f"string({expr})"
        if target_type in ("int", "bigint", "boolean"):
            # Exports write 12 as 12.0, and true as 1.0, when the column has any missing values.
            expr = rf"regexp_replace({expr}, r'(?<=\d)\.0*\s*\z', '')"
        expr = f"try_cast({expr} AS {target_type})"
    return f"nanvl({expr}, NULL)" if target_type == "double" else expr

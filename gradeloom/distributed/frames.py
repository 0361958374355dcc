"""DataFrame join, union and count helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_KEY_DIGEST_COLUMN = "_key_digest"


def skew_aware_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join that lets Spark split a hot key's rows across tasks.

    Spark broadcasts ``other`` if it is below the broadcast threshold. Otherwise, adaptive query
    execution (AQE) splits skewed partitions, but only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. Aggregating on the join key just
    before or after the join silently disables this. Adding a hash of the key to the join keys
    gives the join its own partitioning, and lets the sort compare a number before any strings.
    """
    key_hash = F.xxhash64(*on)
    left = df.withColumn(_KEY_DIGEST_COLUMN, key_hash)
    right = other.withColumn(_KEY_DIGEST_COLUMN, key_hash)
    return left.join(right, [_KEY_DIGEST_COLUMN, *on], how).drop(_KEY_DIGEST_COLUMN)


def never_broadcast(fact_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since a well-compressed fact table can look broadcastable."""
    return fact_df.hint("merge")


def with_membership_flag(
    df: DataFrame, column: str, values: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether ``column`` occurs in the single-column ``values``.

    Nulls never match, and duplicates in ``values`` do not cause join fan-out.
    """
    lookup_df = values.toDF(column).distinct().withColumn(flag_col, F.lit(True))
    return skew_aware_join(df, lookup_df, [column]).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimiser knows is empty, from a ``name type, ...`` DDL schema."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so it is evaluated only once per row.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions.
    Spark cannot inline a generator, so this uses one that yields exactly one row.
    """
    return F.explode(F.array(expr))


def row_count(name: str = "filas") -> Column:
    """Return a ``count(*)`` aggregate aliased as ``name``."""
    return F.expr(f"count(*) AS {name}")


def count_by(df: DataFrame, *keys: str | Column, name: str = "filas") -> DataFrame:
    """Count rows per combination of keys."""
    return df.groupBy(*keys).agg(row_count(name))


def pad_groups(df: DataFrame, **values_by_column: Iterable) -> DataFrame:
    """Append one row per combination of the given column values, with all other columns null.

    Aggregates ignore nulls, so grouping by those columns then includes empty groups too.
    """
    padding_df = df.sparkSession.range(0, 1, 1, 1).drop("id")
    for column, values in values_by_column.items():
        padding_df = padding_df.withColumn(column, F.explode(F.lit(list(values))))
    return union_by_name([df, padding_df])

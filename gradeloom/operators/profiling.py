"""Column-level data profiling for tables parsed from text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import count_by, empty_frame, row_count, union_by_name
from gradeloom.schema import Table
from gradeloom.sources.columns import get_unparseable_columns
from gradeloom.sources.scratch import materialize

# Target number of fields (rows x columns) of the largest table per task when counting distinct values.
FIELDS_PER_TASK = 4_000_000


def count_unparseable_values(
    spark: SparkSession, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the rows per table, column and raw value that failed to parse as the column's type."""
    unparseable_dfs = [empty_frame(spark, "tabla string, columna string, texto string")]
    for table, df in tables.items():
        if unparseable_cols := get_unparseable_columns(df):
            raw_by_column = F.map_from_arrays(
                F.lit(list(unparseable_cols)), F.array(*unparseable_cols.values())
            )
            exploded = df.select(F.lit(table.name), F.explode(raw_by_column))
            unparseable_dfs.append(
                exploded.toDF("tabla", "columna", "texto").filter("texto IS NOT NULL")
            )
    return count_by(union_by_name(unparseable_dfs), "tabla", "columna", "texto")


def profile_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows and the missing, unparseable, distinct and true values per table and column."""
    totals = materialize(
        union_by_name(_field_counts(table, df) for table, df in tables.items())
    )
    spark = totals.sparkSession
    max_fields = max(
        num_fields for _, num_fields in totals.groupBy("tabla").sum("filas").collect()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, max_fields // FIELDS_PER_TASK
    )
    with _fixed_shuffle_partitions(spark, num_partitions):
        distinct_counts = materialize(
            union_by_name(_distinct_counts(*item) for item in tables.items())
        )
    return totals.join(distinct_counts, ["tabla", "columna"], "left").selectExpr(
        "tabla",
        "columna",
        "filas",
        "ausentes",
        "ilegibles",
        "zeroifnull(distintos) AS distintos",
        "verdaderos",
    )


def _field_counts(table: Table, df: DataFrame) -> DataFrame:
    unparseable_cols = get_unparseable_columns(df)

    def build_counts_struct(name: str, dtype: str) -> Column:
        is_unparseable = F.isnotnull(unparseable_cols.get(name, F.lit(None)))
        return F.struct(
            F.lit(name).alias("columna"),
            F.count_if(F.isnull(name) & ~is_unparseable).alias("ausentes"),
            F.count_if(is_unparseable).alias("ilegibles"),
            F.count_if(name if dtype == "boolean" else F.lit(False)).alias(
                "verdaderos"
            ),
        )

    column_counts = F.array(
        *(build_counts_struct(*column) for column in table.delivered_types.items())
    )
    aggregated = df.agg(row_count(), column_counts.alias("columns"))
    return aggregated.select(
        F.lit(table.name).alias("tabla"), "filas", F.inline("columns")
    )


def _distinct_counts(table: Table, df: DataFrame) -> DataFrame:
    """Count distinct values, scanning each column separately so a task holds one column of one split."""
    column_types = table.delivered_types

    def select_values(index: int, name: str) -> DataFrame:
        # Adding 0.0 normalises -0.0 to 0.0, so both cast to the same string.
        value = F.col(name) + 0.0 if column_types[name] == "double" else F.col(name)
        non_null_rows = df.filter(F.isnotnull(name))
        return non_null_rows.select(
            F.lit(index).alias("place"), value.cast("string").alias("valor")
        )

    distinct_values = union_by_name(
        select_values(*column) for column in enumerate(column_types)
    ).distinct()
    return count_by(distinct_values, "place", name="distintos").select(
        F.lit(table.name).alias("tabla"),
        F.get(F.lit(list(column_types)), "place").alias("columna"),
        "distintos",
    )


@contextmanager
def _fixed_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily pin the shuffle partition count, which AQE would otherwise coalesce by compressed size."""
    overrides = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Gapless sequential IDs without a global sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_BITS = 33


def with_sequential_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Prepend a column of IDs from 1 to N, in the current row order and without shuffling the rows.

    Rows are indexed within each partition and materialized before they are counted, so a retried
    task reads back the same indices; recomputing them could produce gaps or duplicates. Only one
    row count per partition is collected to the driver, to compute the partition offsets.
    """
    indexed_df = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_place", _ROW_INDEX_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(row_counts, default=0))
    first_ids = list(
        accumulate((row_counts.get(index, 0) for index in partition_ids), initial=1)
    )
    first_id = F.get(
        F.from_json(F.lit(json.dumps(first_ids)), "array<bigint>"), partition_id
    )
    row_index = F.col("_place").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return indexed_df.select((first_id + row_index).alias(id_col), *df.columns)


def with_scan_order_ids(
    df: DataFrame, id_col: str, split_cols: Sequence[str]
) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by ``split_cols`` and then by read order.

    A split is a contiguous range of one file that a single task reads. Only the per-split row
    counts are sorted globally, so the rows themselves stay distributed.
    """
    indexed_df = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    split_stats = indexed_df.groupBy(*split_cols).agg(
        F.count("*").alias("rows"), F.max("_place").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy(*split_cols)) - F.col("last")
    offsets_df = materialize(split_stats.select(*split_cols, offset.alias("_shift")))
    numbered_df = indexed_df.join(offsets_df, list(split_cols)).withColumn(
        id_col, F.col("_place") + F.col("_shift")
    )
    return numbered_df.drop("_place", "_shift")

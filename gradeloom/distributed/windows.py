"""Skew-aware window functions for groups of any size.

Spark evaluates each window partition in a single task, so a placeholder key or an open course with
a third of all rows stalls the job. :class:`SkewAwareWindow` range-partitions such groups into
slices, evaluates each slice independently, and combines the results using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Config key for the row count above which a group is treated as skewed and sliced.
SKEW_THRESHOLD_SETTING = "spark.gradeloom.window.hotRows"
DEFAULT_SKEW_THRESHOLD = 100_000

# Limits on what planning collects to the driver. They affect load balance, never results: a
# group outside the largest 1,024 holds under 0.1% of the rows and is evaluated without slicing.
MAX_SKEWED_GROUPS = 1_024
MAX_SPLIT_POINTS = 8_192

_SPLIT_POINTS_PER_THRESHOLD = 32
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be evaluated per slice.

    Attributes:
        local: Computes the value over an ordered window of rows.
        summary: Builds a slice's partial aggregate, given the sort key of its rows.
        carry: Computes a slice's carry-in, given the summaries and the ordered window of slices.
        combine: Merges the local value and the carry-in into the final value.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Return the cumulative sum of a non-null value in the group, including the current row."""
    start = Window.unboundedPreceding
    return WindowMeasure(
        local=lambda window: F.sum(value).over(
            window.rowsBetween(start, Window.currentRow)
        ),
        summary=lambda _: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(start, -1)
        ),
        combine=lambda local, carry: local + F.zeroifnull(carry),
    )


def running_count() -> WindowMeasure:
    """Return the 1-based row number within the group, as a ``bigint``."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Return the sum of a non-null value over the entire group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        local=lambda window: F.sum(value).over(window.rowsBetween(*full_frame)),
        summary=lambda _: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(*full_frame)
        ),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def preceding_max(column: str) -> WindowMeasure:
    """Return the maximum of a column over the preceding rows, or null if there are none."""
    preceding_frame = (Window.unboundedPreceding, -1)
    return WindowMeasure(
        local=lambda window: F.max(column).over(window.rowsBetween(*preceding_frame)),
        summary=lambda _: F.max(column),
        carry=lambda maxima, slice_window: F.max(maxima).over(
            slice_window.rowsBetween(*preceding_frame)
        ),
        combine=F.greatest,
    )


def lag_struct(*columns: str) -> WindowMeasure:
    """Return the given columns of the previous row as a struct; null for a group's first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        local=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        carry=lambda last_rows, slice_window: F.lag(last_rows).over(slice_window),
        combine=F.coalesce,
    )


def lead_struct(*columns: str) -> WindowMeasure:
    """Return the given columns of the next row as a struct; null for a group's last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        local=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        carry=lambda first_rows, slice_window: F.lead(first_rows).over(slice_window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window specification, ordered ascending with nulls first, with split points for hot groups.

    Group keys must be non-null, and the ordering columns must be unique within each group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot_groups: Sequence[int] = ()
    cuts: Sequence[str] = ()

    @classmethod
    def sized_for(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewAwareWindow:
        """Build a window by counting rows per group and sampling split points for any hot groups.

        Results are exact for any choice of split points, so ``df`` can be any DataFrame with a
        similar distribution, such as a log before deduplication.
        """
        threshold = int(
            df.sparkSession.conf.get(
                SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)
            )
        )
        group_sizes = df.groupBy(F.xxhash64(*keys).alias("group")).count()
        hot_groups = (
            group_sizes.filter(f"count > {threshold}")
            .orderBy(F.desc("count"))
            .take(MAX_SKEWED_GROUPS)
        )
        window = cls(keys, order, [row["group"] for row in hot_groups])
        if not hot_groups:
            return window
        hot_row_count = sum(row["count"] for row in hot_groups)
        fraction = min(
            1.0,
            _SPLIT_POINTS_PER_THRESHOLD / threshold,
            MAX_SPLIT_POINTS / 2 / hot_row_count,
        )
        sample_df = df.filter(window._is_hot()).sample(fraction, seed=0)
        sort_keys_df = sample_df.select(F.to_json(window._position()).alias("cut"))
        split_points = sort_keys_df.orderBy(F.xxhash64("cut")).take(MAX_SPLIT_POINTS)
        return cls(keys, order, window.hot_groups, [row["cut"] for row in split_points])

    def apply(
        self, df: DataFrame, within: Sequence[str] = (), **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure. ``within`` lists extra non-null columns to partition by."""
        group_cols = [*self.keys, *within]
        if not self.cuts:
            window = Window.partitionBy(*group_cols).orderBy(*self.order)
            return df.withColumns(
                {name: m.local(window) for name, m in measures.items()}
            )

        sliced_df = df.withColumn(_SLICE_COLUMN, self._slice_number(df))
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN)
        carry_cols = {name: f"_carry_{name}" for name in measures}
        summary_df = (
            sliced_df.filter(self._is_hot())
            .groupBy(*group_cols, _SLICE_COLUMN)
            .agg(
                *(
                    m.summary(sort_key).alias(carry_cols[name])
                    for name, m in measures.items()
                )
            )
        )
        carry_df = summary_df.withColumns(
            {
                carry_cols[name]: m.carry(F.col(carry_cols[name]), slice_window)
                for name, m in measures.items()
            }
        )
        window = Window.partitionBy(*group_cols, _SLICE_COLUMN).orderBy(*self.order)
        measure_exprs = {
            name: m.combine(m.local(window), F.col(carry_cols[name]))
            for name, m in measures.items()
        }
        joined_df = sliced_df.join(carry_df, [*group_cols, _SLICE_COLUMN], "left")
        return joined_df.withColumns(measure_exprs).select(
            *dict.fromkeys([*df.columns, *measures])
        )

    def _is_hot(self) -> Column:
        hashes = ", ".join(f"{group_hash}L" for group_hash in self.hot_groups)
        return F.expr(f"xxhash64({', '.join(self.keys)}) IN ({hashes})")

    def _position(self) -> Column:
        return F.struct(F.xxhash64(*self.keys).alias("_group"), *self.order)

    def _slice_number(self, df: DataFrame) -> Column:
        """Count the split points at or before each row of a hot group, using binary search."""
        sort_key = self._position()
        sort_key_type = df.select(sort_key).schema[0].dataType
        split_points_json = F.lit(f"[{','.join(self.cuts)}]")
        split_points = F.sort_array(
            F.from_json(split_points_json, ArrayType(sort_key_type))
        )
        steps = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                can_advance = F.try_element_at(split_points, index + step) <= target
                return F.when(can_advance, index + step).otherwise(index)

            return F.aggregate(F.lit(steps), F.lit(0), advance)

        # Pass the sort key as an array element so it is evaluated once rather than at every step.
        return F.zeroifnull(
            F.when(self._is_hot(), F.transform(F.array(sort_key), binary_search)[0])
        )

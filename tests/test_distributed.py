from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gradeloom.distributed import windows
from gradeloom.distributed.components import connected_components
from gradeloom.distributed.frames import with_membership_flag, skew_aware_join
from gradeloom.distributed.numbering import with_sequential_ids
from gradeloom.distributed.sizing import prefilter_rows
from tests.comparison import as_tuples, assert_same_rows, executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, and ties and nulls in the first sort column."""
    return spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS key",
        "nullif(pmod(hash(id), 40), 0) AS day",
        "id",
        "id % 7 AS value",
        "id % 2 AS part",
    )


def test_skew_aware_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, skewed
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    min_ids = skewed.groupBy("key").agg(F.min("id").alias("first"))
    total = F.sum(F.expr("id - first"))
    skew_aware_df = skew_aware_join(skewed, min_ids, ["key"]).groupBy("key").agg(total)
    baseline_df = skewed.join(min_ids, "key", "left").groupBy("key").agg(total)
    assert "skew=true" in executed_plan(skew_aware_df)
    assert "skew=true" not in executed_plan(baseline_df)
    assert_same_rows(skew_aware_df, baseline_df)


def test_membership_flag_is_false_for_null_and_ignores_duplicate_lookup_keys(spark):
    df = spark.sql("VALUES ('a'), ('b'), (NULL)").toDF("key")
    lookup_df = spark.sql("VALUES ('a'), ('a'), (NULL)")
    flagged = with_membership_flag(df, "key", lookup_df, "known")
    assert_same_rows(flagged, [("a", True), ("b", False), (None, False)])


@pytest.mark.parametrize("within", [[], ["part"]])
def test_skew_aware_window_matches_native_window(configure, skewed, within):
    configure({windows.SKEW_THRESHOLD_SETTING: 5_000})
    skew_window = windows.SkewAwareWindow.sized_for(skewed, ["key"], ["day", "id"])
    actual = skew_window.apply(
        skewed,
        within,
        place=windows.running_count(),
        so_far=windows.running_sum(F.col("value")),
        total=windows.group_sum(F.col("value")),
        before=windows.lag_struct("day", "id"),
        after=windows.lead_struct("day", "id"),
    )
    group_window = Window.partitionBy("key", *within)
    ordered_window = group_window.orderBy("day", "id")
    row_struct = F.struct("day", "id")
    expected = skewed.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("value").over(ordered_window),
        F.sum("value").over(group_window),
        F.lag(row_struct).over(ordered_window),
        F.lead(row_struct).over(ordered_window),
    )
    assert len(skew_window.hot_groups) == 1 and skew_window.cuts
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_skew_aware_window_spreads_hot_key_across_tasks(configure, skewed):
    configure(
        {
            windows.SKEW_THRESHOLD_SETTING: 5_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skew_window = windows.SkewAwareWindow.sized_for(skewed, ["key"], ["day", "id"])
    numbered = skew_window.apply(skewed, place=windows.running_count())
    rows = numbered.withColumn("task", F.spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows if row.key == "hot")
    assert max(rows_per_task.values()) < 0.35 * rows_per_task.total()


def test_sequential_ids_have_no_gaps_with_empty_partitions_and_duplicate_rows(spark):
    df = spark.range(0, 1000, 1, 10).filter("id NOT BETWEEN 100 AND 449 AND id < 880")
    numbered = with_sequential_ids(df.selectExpr("string(NULL) AS same"))
    assert_same_rows(numbered, [(row_id, None) for row_id in range(1, 531)])


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(4)
    nodes = [f"n{number}" for number in rng.sample(range(10_000), 900)]
    chain = nodes[:300]
    star = nodes[300:500]
    ring = nodes[500:520]
    rest = nodes[520:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += zip(ring, ring[1:] + ring[:1])
    edges += [tuple(rng.sample(rest, 2)) for _ in range(150)] * 2

    component_by_node = {}
    for edge in edges:
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)

    src, dst = zip(*edges, ("alone", "alone"), ("dangling", None))
    actual = connected_components(spark.createDataFrame(pa.table({"a": src, "b": dst})))
    assert_same_rows(
        actual,
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )


def test_prefilter_reduces_large_table_without_false_negatives(spark, configure):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    assert prefilter_rows(df, "id", keys_df) is df
    configure({"spark.sql.autoBroadcastJoinThreshold": 1_000})
    filtered_rows = as_tuples(prefilter_rows(df, "id", keys_df.union(keys_df)))
    assert set(filtered_rows) >= set(as_tuples(keys_df))
    assert len(filtered_rows) < 20_200

from __future__ import annotations

from gradeloom.operators import profiling
from gradeloom.schema import Field, Table
from tests.comparison import assert_same_rows
from tests.workload import measure_workload

TYPES = {
    "id": "bigint",
    "label": "string",
    "zero": "double",
    "even": "boolean",
    "blank": "string",
}
TABLE = Table(
    "sample", "core", tuple(Field(name, dtype, dtype) for name, dtype in TYPES.items())
)


def test_counts_distinct_values_per_column_and_scales_partitions_with_table_size(
    spark, monkeypatch
):
    monkeypatch.setattr(profiling, "FIELDS_PER_TASK", 100, raising=False)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    df = spark.range(0, 1_000, 1, 2).selectExpr(
        "id",
        "nullif(string(id % 10), '0') AS label",
        "IF(id % 2 = 0, 0D, double('-0.0')) AS zero",
        "id % 2 = 0 AS even",
        "IF(id < 0, 'x', NULL) AS blank",
    )
    workload = measure_workload(lambda: profiling.profile_columns({TABLE: df}))
    assert_same_rows(
        workload.rows,
        [
            ("sample", "id", 1_000, 0, 0, 1_000, 0),
            ("sample", "label", 1_000, 100, 0, 9, 0),
            ("sample", "zero", 1_000, 0, 0, 1, 0),
            ("sample", "even", 1_000, 0, 0, 2, 500),
            ("sample", "blank", 1_000, 1_000, 0, 0, 0),
        ],
    )
    shuffles = (node for node in workload.steps if node.nodeName() == "Exchange")
    (value_shuffle,) = (
        node for node in shuffles if "valor" in node.schema().fieldNames()
    )
    assert value_shuffle.numMappers() == 2 * len(TYPES)
    assert value_shuffle.numPartitions() >= 50
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"

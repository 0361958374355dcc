"""Read Parquet inputs, resolving columns by name across part files whose schemas may differ."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gradeloom.distributed.frames import empty_frame
from gradeloom.functions.text import quoted
from gradeloom.sources import files
from gradeloom.sources.columns import resolve_column_positions
from gradeloom.sources.layouts import FILE_PATH_COLUMN, group_files_by_layout


def scan_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return reader options for recursive lookup, unless the path has Hive-style partitions."""
    partition_glob = files.join_path(files.escape_glob(str(path)), "*=*")
    return {"recursiveFileLookup": not files.glob_paths(spark, partition_glob)}


def read_parquet_layouts(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    required: Collection[str],
    merge: bool = False,
) -> list[DataFrame]:
    """Return one DataFrame per distinct part file schema, with the requested columns it has.

    With ``merge``, part files with compatible schemas are read as a single DataFrame, in which a
    column is null for the files that lack it. Merging the schemas only reads the file footers.

    Raises:
        ValueError: If a DataFrame is missing a required column or has a duplicate column.
    """

    def select_columns(df: DataFrame, source: str) -> DataFrame:
        header = df.columns
        positions = resolve_column_positions(header, columns, required, source).items()
        return df.selectExpr(
            *(f"{quoted(header[index])} AS {quoted(name)}" for name, index in positions)
        )

    def read_with_schema(schema: pa.Schema, source: str, **options: bool) -> DataFrame:
        indices = sorted(
            resolve_column_positions(schema.names, columns, (), source).values()
        )
        spark_schema = from_arrow_schema(
            pa.schema(map(schema.field, indices)), prefer_timestamp_ntz=True
        )
        return spark.read.schema(spark_schema).parquet(path, **options)

    if files.is_file(spark, path):
        footer = pa.BufferReader(files.read_parquet_footer(spark, path))
        return [select_columns(read_with_schema(pq.read_schema(footer), path), path)]

    options = scan_options(spark, path)
    if merge:
        with suppress(AnalysisException, Py4JJavaError, ValueError):
            return [
                select_columns(
                    spark.read.parquet(path, mergeSchema=True, **options), path
                )
            ]
    layout_dfs = []
    for layout in group_files_by_layout(_read_part_schemas(spark, path), path):
        schema = pa.ipc.read_schema(pa.py_buffer(layout.traits.schema))
        df = read_with_schema(schema, layout.sample, **options)
        layout_dfs.append(select_columns(df.where(layout.members), layout.sample))
    return layout_dfs or [
        empty_frame(spark, ", ".join(f"{name} string" for name in required))
    ]


def _read_part_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Return each part file's serialised schema, locating the footer by its trailing length."""

    @F.udf("binary", useArrow=True)
    def extract_schema(footer):
        return (
            pq.read_schema(pa.BufferReader(footer))
            .remove_metadata()
            .serialize()
            .to_pybytes()
        )

    footer_length_sql = " || ".join(
        f"substring(content, {offset}, 1)" for offset in (-5, -6, -7, -8)
    )
    footer = F.expr(
        f"substring(content, -8 - int(conv(hex({footer_length_sql}), 16, 10)))"
    )
    part_files_df = files.list_data_files(spark, path)
    return part_files_df.select(
        F.col(FILE_PATH_COLUMN).alias("file"), extract_schema(footer).alias("schema")
    )

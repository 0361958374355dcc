"""Ingest input tables exported by other tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradeloom.distributed.parallel import concurrently
from gradeloom.operators import profiling
from gradeloom.schema import SOURCE_TABLES, Table
from gradeloom.sources import reports
from gradeloom.sources.files import join_path
from gradeloom.sources.inputs import parquet_path, read_export
from gradeloom.sources.scratch import materialize, resolve_output_folder, store

PROFILE_TABLE = "perfil_importacion"


def import_exports(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert CSV exports of the seven inputs into a data directory of typed Parquet tables.

    Every row is kept. Missing and unparseable fields become null, and the raw text of the latter
    is reported in ``valores_ilegibles``. Returns a profile of each column. Nothing is written
    unless all seven inputs exist.
    """
    export_dfs = concurrently(
        spark,
        *(partial(read_export, spark, exports_dir, table) for table in SOURCE_TABLES),
    )
    folder = resolve_output_folder(spark, output_dir)

    def ingest_table(table: Table, df: DataFrame) -> DataFrame:
        if len(df.columns) == len(table.delivered_types):
            return store(df, parquet_path(folder, table))
        parsed_df = materialize(df)
        store(parsed_df.select(*table.delivered_types), parquet_path(folder, table))
        return parsed_df

    ingested_dfs = concurrently(
        spark,
        *(partial(ingest_table, *pair) for pair in zip(SOURCE_TABLES, export_dfs)),
    )
    dfs_by_table = dict(zip(SOURCE_TABLES, ingested_dfs))
    reports.UNREADABLE_VALUES.write(
        profiling.count_unparseable_values(spark, dfs_by_table), folder
    )
    return store(
        profiling.profile_columns(dfs_by_table), join_path(folder, PROFILE_TABLE)
    )

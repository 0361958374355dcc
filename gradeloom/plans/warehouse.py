"""Validate the inputs against the warehouse constraints, load the valid rows, and export them."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom import schema
from gradeloom.distributed.frames import union_by_name
from gradeloom.distributed.parallel import concurrently
from gradeloom.operators import constraints, loading
from gradeloom.plans.gradebook import Gradebook
from gradeloom.schema import WAREHOUSE_TABLES, Table
from gradeloom.sources.database import Database, rehearsal_database
from gradeloom.sources.files import join_path
from gradeloom.sources.scratch import (
    checkpoint,
    materialize,
    resolve_output_folder,
    store,
)

QUARANTINE = "cuarentena"
DATABASE_URL_SETTING = "spark.gradeloom.warehouse.url"


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values of primary keys, unique keys and the session lookup key."""
    tables = Gradebook(spark, data_dir).warehouse_inputs(*WAREHOUSE_TABLES)
    return constraints.key_violations(tables)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values in the two fact tables that have no matching dimension row.

    Final feedback codes are validated at their source, the teachers' decisions.
    """
    related_tables = [table for table in WAREHOUSE_TABLES if not table.is_sheet]
    tables = Gradebook(spark, data_dir).warehouse_inputs(
        *related_tables, schema.DECISIONS
    )
    return constraints.foreign_key_violations(tables)


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate a check constraint."""
    checked_tables = [table for table in WAREHOUSE_TABLES if table.checks]
    return constraints.check_violations(
        Gradebook(spark, data_dir).warehouse_inputs(*checked_tables)
    )


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required warehouse column."""
    tables = Gradebook(spark, data_dir).warehouse_inputs(*WAREHOUSE_TABLES)
    return constraints.null_violations(tables)


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that do not fit the declared type, length or precision."""
    tables = Gradebook(spark, data_dir).warehouse_inputs(*WAREHOUSE_TABLES)
    return constraints.type_violations(tables)


def star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the eight typed Parquet tables with the rows that satisfy every constraint.

    Rejected rows are quarantined in ``cuarentena/<table>`` with the rejection reason. Returns
    per-table counts of rows read, rows rejected for each reason, and rows loaded.
    """
    input_dfs = Gradebook(spark, data_dir).warehouse_inputs(*WAREHOUSE_TABLES)
    folder = resolve_output_folder(spark, output_dir)
    loaded_dfs: dict[Table, DataFrame] = {}

    def validate_rows(table: Table) -> DataFrame:
        df = (
            materialize(input_dfs[table])
            if table is schema.FEEDBACK_FACT
            else input_dfs[table]
        )
        return materialize(loading.screen_rows(table, df))

    def load_table(table: Table, prevalidated_df: DataFrame | None = None) -> DataFrame:
        df = validate_rows(table) if prevalidated_df is None else prevalidated_df
        violations_df = materialize(loading.key_breaches(table, df, loaded_dfs))
        flagged_df, unflagged_df = loading.with_breaches(df, violations_df)
        validated_df = union_by_name([unflagged_df, materialize(flagged_df)])
        accepted_df = loading.accepted_rows(table, validated_df)
        rejected_df = loading.rejected_rows(table, validated_df)
        loaded_dfs[table], _ = concurrently(
            spark,
            partial(store, accepted_df, join_path(folder, table.name)),
            partial(store, rejected_df, join_path(folder, QUARANTINE, table.name)),
        )
        status_dfs = [df.select("motivo", "copias"), violations_df.select("motivo")]
        status_dfs.append(loaded_dfs[table].selectExpr("true AS cargada"))
        return union_by_name(status_dfs).withColumn("tabla", F.lit(table.name))

    # Run row-level validation on the two fact tables while the other tables load, then check
    # their foreign keys against the loaded tables.
    fact_tables = [table for table in WAREHOUSE_TABLES if table.foreign_keys]
    non_fact_tables = [table for table in WAREHOUSE_TABLES if table not in fact_tables]
    status_dfs, fact_dfs = concurrently(
        spark,
        lambda: concurrently(
            spark, *(partial(load_table, table) for table in non_fact_tables)
        ),
        lambda: concurrently(
            spark, *(partial(validate_rows, table) for table in fact_tables)
        ),
    )
    status_dfs += concurrently(
        spark, *(partial(load_table, *pair) for pair in zip(fact_tables, fact_dfs))
    )
    return loading.load_summary(union_by_name(status_dfs))


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[Table, DataFrame]:
    """Read the tables that :func:`star_schema_load` wrote to ``warehouse_dir``."""
    return {
        table: spark.read.schema(schema.to_ddl(table.stored_types)).parquet(
            join_path(warehouse_dir, table.name)
        )
        for table in WAREHOUSE_TABLES
    }


def warehouse_database_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = Database.connections,
) -> DataFrame:
    """Load the warehouse and export it to PostgreSQL or MySQL, replacing the tables' contents.

    The JDBC ``url`` defaults to the ``spark.gradeloom.warehouse.url`` setting. If neither is set,
    the export is a dry run against a new embedded Derby database with the same constraints.
    That database is only visible to this process, so a dry run needs a single-process session.
    Each table is written using at most ``connections`` connections.

    Returns each table's loaded row count (``cargadas``) and its row count in the database.
    """
    url = url or spark.conf.get(DATABASE_URL_SETTING, None)
    external_database = (
        nullcontext(Database(spark, url, properties or {})) if url else None
    )
    with external_database or rehearsal_database(spark) as database:
        folder = resolve_output_folder(spark, output_dir)
        summary_df = star_schema_load(spark, data_dir, folder)
        replace(database, connections=connections).replace_contents(
            read_warehouse(spark, folder)
        )
        export_counts_df = checkpoint(
            database.row_counts().withColumnRenamed("filas", "exportadas")
        )
    return summary_df.select("tabla", "cargadas").join(export_counts_df, "tabla")

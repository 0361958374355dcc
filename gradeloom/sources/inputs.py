"""Locate the input tables in a data folder and read them with their source data types.

A table is either ``<name>.parquet`` or CSV with a header at ``<layer>/<NAME>.csv`` or
``<NAME>.csv``. Each of these may be a single file or a folder of part files, with subfolders.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import union_by_name
from gradeloom.distributed.numbering import with_scan_order_ids
from gradeloom.functions.text import quoted
from gradeloom.rules import MODALITY_NAMES
from gradeloom.schema import RESENT_FILES, Table
from gradeloom.sources import files
from gradeloom.sources.columns import cast_columns
from gradeloom.sources.csv_files import SPLIT_COLUMNS, read_csv_layouts
from gradeloom.sources.layouts import FILE_PATH_COLUMN
from gradeloom.sources.parquet_files import read_parquet_layouts

log = logging.getLogger(__name__)

# Set this to true for CSV from tools that write a missing value as "" or NA in any column.
MISSING_TOKENS_SETTING = "spark.gradeloom.csv.missingTokens"


def parquet_path(data_dir: str, table: Table) -> str:
    """Return the table's expected Parquet path in a data folder."""
    return files.join_path(data_dir, f"{table.name}.parquet")


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the table's path in a data folder, or raise an error listing all paths tried."""
    csv_names = [f"{table.name.upper()}.csv", f"{table.name}.csv"]
    candidates = [
        parquet_path(data_dir, table),
        *(files.join_path(data_dir, table.layer, name) for name in csv_names),
        *(files.join_path(data_dir, name) for name in csv_names),
    ]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"Input {table.name} not found at any of: {', '.join(candidates)}"
    )


def read_table(
    spark: SparkSession, data_dir: str, table: Table, keep_unreadable: bool = False
) -> DataFrame:
    """Read all columns of a table, filling missing optional and descriptive columns with nulls.

    If the dictionary CSV has no ``orden``, or the log CSV has no ``id``, rows are numbered by file
    path and row order. See :func:`cast_columns` for ``keep_unreadable``.
    """
    path = resolve_table_path(spark, data_dir, table)
    if path == parquet_path(data_dir, table):
        required = [
            *_get_required_columns(table),
            *filter(None, [table.position, table.serial]),
        ]
        layout_dfs = read_parquet_layouts(
            spark, path, table.delivered_types, required, merge=True
        )
    else:
        use_null_tokens = (
            spark.conf.get(MISSING_TOKENS_SETTING, "false").lower() == "true"
        )
        layout_dfs = _read_csv_with_row_numbers(
            spark, path, table, tokens_are_missing=use_null_tokens
        )
    return _cast_and_union(layout_dfs, table, path, keep_unreadable)


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from another tool's CSV export, keeping the raw text of unparseable values.

    The folder is searched recursively for files or subfolders named after the table, ignoring
    case. Missing-value tokens, quoted or not, are read as null in every column.
    """
    prefix_pattern = rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{files.depth(spark, folder)},}}"
    path_pattern = rf"(?i){prefix_pattern}/{table.name}(\.csv[^/]*)?(/|\z)"
    try:
        layout_dfs = _read_csv_with_row_numbers(
            spark, folder, table, matching=path_pattern, tokens_are_missing=True
        )
    except FileNotFoundError:
        path = files.join_path(folder, f"{table.name.upper()}.csv")
        raise FileNotFoundError(
            f"Input {table.name} not found at {path} or below"
        ) from None
    return _cast_and_union(layout_dfs, table, folder, keep_unreadable=True)


def read_sheet(
    spark: SparkSession, data_dir: str, table: Table, extra_columns: Iterable[str] = ()
) -> list[DataFrame]:
    """Read a grade sheet as one DataFrame per layout, each with only the columns in its files.

    Missing columns are not filled with nulls: a missing column means the activity was not held,
    while an all-null one means nobody was graded. ``extra_columns`` are read in addition to the
    declared columns.
    """
    path = resolve_table_path(spark, data_dir, table)
    columns = dict.fromkeys([*table.columns, *extra_columns])
    if path != parquet_path(data_dir, table):
        return read_csv_layouts(spark, path, columns, _get_required_columns(table))
    return list(
        map(
            _cast_to_strings,
            read_parquet_layouts(spark, path, columns, _get_required_columns(table)),
        )
    )


def read_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read re-sent sheets from the raw ``hojas_reenviadas`` folder, falling back to the table."""
    folder = files.join_path(data_dir, RESENT_FILES.name)
    if files.exists(spark, folder):
        return read_sheet_folder(spark, folder)
    return read_table(spark, data_dir, RESENT_FILES)


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of raw grade sheet files as rows of ``hojas_reenviadas``, plus ``archivo``.

    A file's modality is inferred from its parent folder (``V``, ``P``, ``virtual``,
    ``presencial``) or from either word in its name. Its save time is its modification time, and
    its id is a hash of its path.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"Path not found: {folder}")
    raw_df = spark.read.text(str(folder), wholetext=True, recursiveFileLookup=True)
    contents_df = raw_df.select(
        _strip_uri_scheme(FILE_PATH_COLUMN).alias("archivo"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("guardado_en"),
        F.col("value").alias("contenido"),
    )
    # Spark skips zero-byte files. Add them back so their senders are told they were rejected.
    all_paths_df = files.get_scanned_paths(raw_df).select(
        _strip_uri_scheme("path").alias("archivo")
    )
    non_empty_paths_df = files.list_data_files(spark, folder).select(
        _strip_uri_scheme(FILE_PATH_COLUMN).alias("archivo")
    )
    empty_files_df = all_paths_df.join(
        non_empty_paths_df, "archivo", "left_anti"
    ).withColumn("contenido", F.lit(""))
    return contents_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        F.xxhash64("archivo").alias("id_hoja"),
        _infer_modality(F.col("archivo")).alias("modalidad"),
        "guardado_en",
        "contenido",
        "archivo",
    )


def _read_csv_with_row_numbers(
    spark: SparkSession, path: str, table: Table, **options
) -> list[DataFrame]:
    columns = table.delivered_types
    row_number_col = table.position or table.serial
    layout_dfs = read_csv_layouts(
        spark, path, columns, _get_required_columns(table), with_splits=True, **options
    )
    has_row_number = [row_number_col in df.columns for df in layout_dfs]
    if not row_number_col or all(has_row_number):
        return layout_dfs
    if any(has_row_number):
        raise ValueError(
            f"Only some of the files in {path} have the column {row_number_col}"
        )
    return [
        with_scan_order_ids(
            union_by_name(layout_dfs), row_number_col, list(SPLIT_COLUMNS)
        )
    ]


def _cast_and_union(
    layout_dfs: list[DataFrame], table: Table, path: str, keep_unreadable: bool
) -> DataFrame:
    common_columns = set.intersection(*(set(df.columns) for df in layout_dfs))
    if missing_columns := [
        name for name in table.descriptive if name not in common_columns
    ]:
        log.warning(
            "%s lacks the columns %s; they are read as null",
            path,
            ", ".join(missing_columns),
        )
    return union_by_name(
        cast_columns(df, table.delivered_types, keep_unreadable) for df in layout_dfs
    )


def _cast_to_strings(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, rows.columns))
    )


def _get_required_columns(table: Table) -> list[str]:
    """Return the columns that every input file of the table must have."""
    optional = (*table.descriptive, table.serial)
    required = (field.name for field in table.fields if field.required)
    return [name for name in required if name not in optional]


def _strip_uri_scheme(path: str) -> Column:
    return F.regexp_replace(path, r"\A[^:/]+:/+", "/")


def _infer_modality(path: Column) -> Column:
    modalities = MODALITY_NAMES.items()
    folder_patterns = [
        (rf"(?i)/({code}|{name})/[^/]*\z", code) for code, name in modalities
    ]
    filename_patterns = [(rf"(?i){name}[^/]*\z", code) for code, name in modalities]
    return F.coalesce(
        *(
            F.when(path.rlike(pattern), code)
            for pattern, code in folder_patterns + filename_patterns
        )
    )

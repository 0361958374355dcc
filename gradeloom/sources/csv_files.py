"""Write UTF-8 CSV files with headers losslessly, and read them with columns resolved by name."""

from __future__ import annotations

import csv
from collections.abc import Collection
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import union_by_name
from gradeloom.functions.csv_text import has_unclosed_quote, strip_bom
from gradeloom.functions.text import null_if_missing
from gradeloom.sources import files
from gradeloom.sources.columns import resolve_column_positions, cast_columns
from gradeloom.sources.layouts import FILE_PATH_COLUMN, Layout, group_files_by_layout

# Files with quoted line breaks are not splittable, so limit the size of each output file.
MAX_RECORDS_PER_FILE = 2_000_000

# Whether records may span multiple lines. If unset, this is detected per file.
MULTI_LINE_SETTING = "spark.gradeloom.csv.multiLine"

# Each row's source file and the start offset of its input split.
SPLIT_COLUMNS = {"_file": FILE_PATH_COLUMN, "_start": "_metadata.file_block_start"}

# Spark reads a quoted empty field as null unless nullValue is set to something else. Unicode
# reserves this noncharacter for internal use; an unquoted empty field is still read as null.
_NULL_SENTINEL = "\uffff"
_READ_OPTIONS = {"header": True, "escape": '"', "nullValue": _NULL_SENTINEL}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(rows: DataFrame, path: str, keep_empty_text: bool = True) -> None:
    """Overwrite the folder at ``path`` with CSV files that have an uppercase header.

    Nulls are written as empty fields and empty strings as ``""``. If ``keep_empty_text`` is false,
    empty strings are also written as empty fields and so read back as null. Surrounding
    whitespace, quotes and line breaks are preserved.
    """
    files.check_safe_to_overwrite(rows.sparkSession, path)
    (
        rows.toDF(*(name.upper() for name in rows.columns))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("timestampNTZFormat", _TIMESTAMP_FORMAT)
        .csv(
            str(path),
            header=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            emptyValue='""' if keep_empty_text else "",
        )
    )


def read_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files just written by :func:`write_csv`, skipping header inspection."""
    reader = spark.read.schema(schema).options(timestampNTZFormat=_TIMESTAMP_FORMAT)
    return reader.csv(str(path), multiLine=True, lineSep="\n", **_READ_OPTIONS)


def read_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a CSV file, or a folder of them, into the given columns and types.

    See :func:`read_csv_layouts` for how headers are resolved and :func:`cast_columns` for how
    values are cast.
    """
    return cast_columns(
        union_by_name(read_csv_layouts(spark, path, list(types), required=types)), types
    )


def read_csv_layouts(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    required: Collection[str] = (),
    matching: str = "",
    tokens_are_missing: bool = False,
    with_splits: bool = False,
) -> list[DataFrame]:
    """Read all files under ``path`` as string columns, returning one DataFrame per file layout.

    Spark maps CSV columns by position within a scan, so files are grouped by header. Files are
    split across tasks unless they contain multiline fields.

    Args:
        matching: Regular expression that must match part of a file's path.
        tokens_are_missing: Whether to treat ``""``, ``NA`` and similar as null in every column.
        with_splits: Whether to add the :data:`SPLIT_COLUMNS`.

    Raises:
        FileNotFoundError: If the path does not exist or no file matches.
        ValueError: If no file has a header, or a header has missing required or duplicate columns.
    """
    path = str(path)
    path_filter = F.col(FILE_PATH_COLUMN).rlike(matching)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Path not found: {path}")
    layouts = group_files_by_layout(_inspect_files(spark, path, path_filter), path)
    if not layouts:
        raise (FileNotFoundError if matching else ValueError)(
            f"No CSV header found in {path}"
        )

    to_column = null_if_missing if tokens_are_missing else F.col
    split_cols = [
        F.col(source).alias(name)
        for name, source in SPLIT_COLUMNS.items()
        if with_splits
    ]
    dfs = []
    for layout in layouts:
        header = _header(spark, layout)
        positions = resolve_column_positions(header, columns, required, layout.sample)
        raw_df = spark.read.csv(
            path,
            schema=", ".join(f"_{index} string" for index in range(len(header))),
            multiLine=spark.conf.get(
                MULTI_LINE_SETTING, str(layout.traits.spans_lines)
            ),
            recursiveFileLookup=True,
            **_READ_OPTIONS,
        )
        data_cols = (
            to_column(f"_{index}").alias(name) for name, index in positions.items()
        )
        dfs.append(
            raw_df.filter(path_filter & layout.members).select(*data_cols, *split_cols)
        )
    return dfs


def _inspect_files(spark: SparkSession, path: str, path_filter: Column) -> DataFrame:
    """Scan the files as text to get each one's first line and detect multiline records."""
    line = F.col("value")
    lines_df = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(path_filter & (F.trim(strip_bom(line)) != ""))
        .select(*SPLIT_COLUMNS.values(), F.monotonically_increasing_id(), line)
        .toDF("file", "start", "place", "value")
    )
    file_info_df = lines_df.groupBy("file").agg(
        F.min_by(line, F.struct("start", "place")).alias("value"),
        F.bool_or(has_unclosed_quote(line)).alias("spans_lines"),
    )
    # A multiline header cannot be identified by its first line, so its file gets its own layout.
    standalone_file = F.when(has_unclosed_quote(line), F.col("file")).alias("alone")
    return file_info_df.select(
        "file", strip_bom(line).alias("first_line"), "spans_lines", standalone_file
    )


def _header(spark: SparkSession, layout: Layout) -> list[str]:
    if not layout.traits.alone:
        return next(csv.reader([layout.traits.first_line]))
    with files.open_lines(spark, layout.sample) as lines:
        first_line = next(lines).removeprefix("\ufeff")
        return next(filter(None, csv.reader(chain([first_line], lines))))

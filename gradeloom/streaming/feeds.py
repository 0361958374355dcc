"""Streaming sources: new files in a landing folder, or a replay of a stored table."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import union_by_name
from gradeloom.distributed.sizing import (
    estimate_size_bytes,
    file_count,
    is_plain_file_scan,
    largest_input_bytes,
)
from gradeloom.schema import Table, to_ddl
from gradeloom.sources import files
from gradeloom.sources.batch_tables import AppendTable
from gradeloom.sources.parquet_files import scan_options

# Target micro-batch count for a backfill. More are used if they would exceed the size limit.
REPLAY_BATCHES = 3
BATCH_BYTES_SETTING = "spark.gradeloom.stream.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 1024**3

# A copied batch is split into one file per core, subject to these file size bounds.
_MIN_FILE_BYTES = 512 * 1024
_MAX_FILE_BYTES = 128 * 1024 * 1024


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the table's source schema."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(to_ddl(table.delivered_types))
    return reader.options(**rate_limit).parquet(str(folder))


def replay(
    df: DataFrame,
    job_folder: str,
    name: str = "rows",
    source: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the input ``name`` as a stream of micro-batches. Later runs stream only new rows.

    If ``df`` is a plain scan of the Parquet folder ``source`` and has enough files, it is streamed
    in place. Otherwise it is copied into the job's folder.

    Raises:
        ValueError: If data ingested by an earlier run has since been modified or deleted, because
            a stream cannot retract rows.
    """
    spark = df.sparkSession
    copy_dir, listing_dir = (
        files.join_path(job_folder, subdir, name) for subdir in ("replay", "listed")
    )
    is_streamable = source and files.exists(spark, source) and is_plain_file_scan(df)
    if files.exists(spark, listing_dir):
        if not is_streamable:
            raise _input_changed_error(name, job_folder)
    elif files.exists(spark, copy_dir) or not (
        is_streamable and file_count(df) >= max(batches, 2)
    ):
        _append_new_rows(df, copy_dir, name, batches * _files_per_batch(df, batches))
        return _read_micro_batches(spark, copy_dir, df, batches)
    _append_new_rows(
        files.list_data_files(spark, source).drop("content"), listing_dir, name, parts=1
    )
    return _read_micro_batches(spark, source, df, batches)


def require_unchanged(job_folder: str, inputs: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a static input has changed since the job's first run."""
    row_hash = (
        F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)").alias("content")
    )
    hash_dfs = (
        df.select(F.lit(name).alias("name"), row_hash) for name, df in inputs.items()
    )
    digests_df = (
        union_by_name(hash_dfs)
        .groupBy("name")
        .agg(F.sum("content").cast("string").alias("digest"))
    )
    digest_table = _open_append_table(digests_df, files.join_path(job_folder, "fixed"))
    if not digest_table.batch_ids():
        digest_table.append(digests_df, 0)
    elif changed_input := _diff_row_counts(digests_df, digest_table.read()).first():
        raise _input_changed_error(changed_input["name"], job_folder)


def _append_new_rows(df: DataFrame, folder: str, name: str, parts: int) -> None:
    """Append the rows that earlier runs have not already written to the folder."""
    target_table = _open_append_table(df, folder)
    next_batch_id = len(target_table.batch_ids())
    if next_batch_id:
        min_count_diff = (
            _diff_row_counts(df, target_table.read()).agg(F.min("_surplus")).first()[0]
        )
        if min_count_diff is None:
            return
        if min_count_diff < 0:
            raise _input_changed_error(name, folder)
        df = df.exceptAll(target_table.read())
    target_table.append(df.repartition(parts), next_batch_id)


def _open_append_table(df: DataFrame, folder: str) -> AppendTable:
    return AppendTable(df.sparkSession, folder, to_ddl(dict(df.dtypes)))


def _diff_row_counts(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ, with current minus previous count as ``_surplus``."""
    signed_df = union_by_name(
        [
            current_df.withColumn("_sign", F.lit(1)),
            previous_df.withColumn("_sign", F.lit(-1)),
        ]
    )
    return (
        signed_df.groupBy(*current_df.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter("_surplus <> 0")
    )


def _input_changed_error(name: str, folder: str) -> ValueError:
    return ValueError(
        f"Input {name} is no longer what {folder} took in; use a new output folder"
    )


def _read_micro_batches(
    spark: SparkSession, folder: str, template_df: DataFrame, batches: int
) -> DataFrame:
    options = scan_options(spark, folder)
    stored_df = spark.read.schema(template_df.schema).parquet(folder, **options)
    max_batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    if estimate_size_bytes(stored_df) > batches * max_batch_bytes:
        rate_limit = {"maxBytesPerTrigger": max_batch_bytes}
    else:
        rate_limit = {
            "maxFilesPerTrigger": max(1, math.ceil(file_count(stored_df) / batches))
        }
    return (
        spark.readStream.schema(template_df.schema)
        .options(**options, **rate_limit)
        .parquet(folder)
    )


def _files_per_batch(df: DataFrame, batches: int) -> int:
    batch_bytes = largest_input_bytes(df) // batches
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, batch_bytes // _MAX_FILE_BYTES, min(cores, batch_bytes // _MIN_FILE_BYTES)
    )

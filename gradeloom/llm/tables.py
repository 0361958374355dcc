"""Row key, checkpointing and Arrow batch size helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gradeloom.distributed.numbering import with_sequential_ids
from gradeloom.sources.files import join_path
from gradeloom.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# At this limit, the broadcast hash table takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Several copies of a batch are held outside the JVM heap, and full documents fill each batch to
    the limit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def checkpoint_to_scratch(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Checkpoint a DataFrame to the shared scratch folder and delete its upstream shuffle files.

    Spark would otherwise keep those files until their plan is garbage-collected, so a multi-step
    job would need disk space for all of them at once.
    """
    spark = df.sparkSession
    path = join_path(create_scratch_folder(spark), "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_row_key(
    df: DataFrame, id_column: str, key: str = "row", ties: Column | None = None
) -> DataFrame:
    """Add a unique ``bigint`` row key that sorts in id order, with null ids last.

    Integer ids are used directly if they are all non-null and distinct. Otherwise the rows are
    ranked by id, then ``ties``, then content, and materialised to keep the ranks stable. The keys
    depend only on the data, not on its partitioning, so they can seed random sampling.
    """
    id_col = F.col(id_column)
    if isinstance(df.select(id_col).schema[0].dataType, IntegralType):
        id_counts = df.groupBy(id_col.alias("id")).count()
        if not id_counts.filter("id IS NULL OR count > 1").count():
            return df.withColumn(key, id_col.cast("long"))
    row_struct = F.struct("*")
    # The partition id only orders identical rows, so that large runs of them can span several tasks.
    tiebreakers = [
        F.lit(ties),
        F.xxhash64(F.to_json(row_struct)),
        F.spark_partition_id(),
    ]
    packed_df = df.select(row_struct, id_col, *tiebreakers).toDF(
        "row", "id", "ties", "content", "partition"
    )
    sorted_df = packed_df.orderBy(
        F.asc_nulls_last("id"), "ties", "content", "partition"
    ).select("row")
    return with_sequential_ids(sorted_df, "rank").select(
        "row.*", F.col("rank").alias(key)
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``id`` and ``text`` and add the key ``row``; other columns cannot affect the result."""
    return with_row_key(docs.select(id_column, text_column).toDF("id", "text"), "id")


def exclude_keys(df: DataFrame, key: str, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join against a single-column DataFrame of keys, broadcast if small to avoid a shuffle."""
    keys_df = checkpoint_to_scratch(excluded_keys.toDF(key))
    right_df = (
        F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df
    )
    return df.join(right_df, df[key] == keys_df[key], "left_anti")

"""Size-based optimisations that estimate DataFrame size from file sizes, without running a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Maximum number of (word index, bits) rows in the prefilter bitmap. With five million lookup keys,
# the false positive rate is about 1 in 14.
_BITMAP_WORDS = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which Spark uses to choose a join strategy."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest table that a DataFrame reads."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def file_count(df: DataFrame) -> int:
    """Return the number of input files without fetching their paths from the JVM."""
    return len(df._jdf.inputFiles())


def is_plain_file_scan(df: DataFrame) -> bool:
    """Return whether a DataFrame is a file scan with no transformations applied."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark would broadcast the frame under ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_partition_count(df: DataFrame, bytes_per_partition: int) -> int:
    """Choose a partition count for data that will be cached, which Spark does not coalesce.

    Small inputs get one partition per core. The count is capped at the session's shuffle partitions.
    """
    spark = df.sparkSession
    required_partitions = estimate_size_bytes(df) // bytes_per_partition
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        shuffle_partitions,
        max(required_partitions, spark.sparkContext.defaultParallelism),
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = scan_df._jdf.queryExecution().toRdd().getNumPartitions()
    return scan_df.repartition(num_cores) if 2 * num_partitions < num_cores else scan_df


def prefilter_rows(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows whose ``column`` value is in the single-column ``keys_df``.

    This avoids shuffling an entire large table for every batch joined to it. The keys are hashed
    into a fixed-size bitmap that filters the table at scan time, like a Bloom filter. A few false
    positive keys also pass, with all their rows. A broadcastable table is returned unchanged.
    """
    return split_by_prefilter(df, column, keys_df)[0]


def split_by_prefilter(
    df: DataFrame, column: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table into candidate matches (see :func:`prefilter_rows`) and definite non-matches."""
    if fits_broadcast(df):
        return df, df.limit(0)
    # Consecutive integers share a bitmap word, so sequential IDs need up to 64 times fewer words.
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    numeric_key = f"bigint({column})" if is_integral else f"xxhash64({column})"
    block_hash = f"xxhash64(shiftright({numeric_key}, 6))"
    word_index = F.expr(f"pmod({block_hash}, {_BITMAP_WORDS})")
    bit_mask = F.expr(
        f"shiftleft(1L, int(({numeric_key} & 63) ^ shiftrightunsigned({block_hash}, 58)))"
    )
    bitmap = (
        keys_df.toDF(column)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    bitmap = F.broadcast(bitmap)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def split_by_key_prefilter(
    df: DataFrame, key_cols: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`split_by_prefilter` to a composite key, whose types must match on both sides."""
    key_hash = F.xxhash64(*key_cols)
    hashed_df = df.withColumn("_hash", key_hash)
    candidates_df, unmatched_df = split_by_prefilter(
        hashed_df, "_hash", keys_df.select(key_hash)
    )
    return candidates_df.drop("_hash"), unmatched_df.drop("_hash")

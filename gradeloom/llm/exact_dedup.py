"""Exact deduplication by tree-merging sorted digest runs, using only built-in Spark functions.

Each input partition hashes its texts into sorted runs of digests. The runs are then merged along
a binomial tree: each round combines partitions whose ids differ only in the next bit. By default,
two rounds share a shuffle, so four runs are merged at a time. Every merge keeps one entry per
text, with its smallest id, so even a text with a billion duplicates causes no skew.

Digests are range-partitioned, with a separate tree per range, so no run is much longer than
``run_length``, even at a root. The texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.frames import skew_aware_join
from gradeloom.llm.tables import (
    unique_column_name,
    checkpoint_to_scratch,
    with_row_key,
    exclude_keys,
)
from gradeloom.llm.text import collapse_whitespace

RUN_LENGTH = 256
ROUNDS_PER_SHUFFLE = 2


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    run_length: int = RUN_LENGTH,
    rounds_per_shuffle: int = ROUNDS_PER_SHUFFLE,
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Full texts are compared after collapsing ASCII whitespace; null is treated as an empty string.
    To guard against collisions, entries with the same SHA-256 are merged only if their lengths and
    a second, independent hash also match. Exactly one row per group is kept, the one with the
    smallest id, even if entire rows are duplicated. Null ids sort last. Other columns are ignored,
    and empty input produces empty output.
    """
    normalized = docs.select(id_column, collapse_whitespace(text_column)).toDF(
        "id", "text"
    )
    digests = normalized.select(
        "id", _text_digest(F.col("text")), F.spark_partition_id().alias("holder")
    )
    digests = with_row_key(checkpoint_to_scratch(digests), "id")
    row_count, max_partition_id = digests.agg(F.count("*"), F.max("holder")).first()

    runs = _build_sorted_runs(digests, ranges=row_count // run_length + 1)
    for _ in range(0, (max_partition_id or 0).bit_length(), rounds_per_shuffle):
        runs = _merge_sorted_runs(runs, rounds_per_shuffle)

    # A non-outer explode makes Spark infer a "not empty" filter that would recompute every merge.
    groups = runs.select(F.inline_outer("run"))
    return skew_aware_join(digests.drop("holder"), groups, ["digest"]).select(
        F.col("id").alias(id_column),
        F.col("keeper.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.expr("row = keeper.row AS kept"),
        F.expr("lower(hex(digest.sha256)) AS text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, preserving the input schema."""
    key_column = unique_column_name(docs, "row_key")
    keyed_docs = with_row_key(docs, id_column, key_column)
    duplicate_keys = (
        exact_duplicates(keyed_docs, key_column, text_column)
        .filter("NOT kept")
        .select(key_column)
    )
    return exclude_keys(keyed_docs, key_column, duplicate_keys).drop(key_column)


def _text_digest(text: Column) -> Column:
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.octet_length(text).alias("length"),
        F.xxhash64(text).alias("witness"),
    ).alias("digest")


def _build_sorted_runs(digests: DataFrame, ranges: int) -> DataFrame:
    """Build a sorted run of distinct digests for each input partition and digest range."""
    entries = digests.groupBy("holder", "digest").agg(
        F.min(F.struct("row", "id")).alias("keeper"), F.count("*").alias("copies")
    )
    leading_bits = F.expr("bigint(conv(hex(substring(digest.sha256, 1, 6)), 16, 10))")
    digest_range = F.floor(leading_bits / 2.0**48 * ranges).alias("range")
    run = F.sort_array(F.collect_list(F.struct("digest", "keeper", "copies")))
    return entries.groupBy(digest_range, "holder").agg(run.alias("run"))


def _merge_sorted_runs(runs: DataFrame, rounds: int) -> DataFrame:
    """Merge and deduplicate sibling runs. Equal digests sort together, smallest id first."""
    merged = runs.groupBy("range", F.shiftright("holder", rounds).alias("holder")).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("met")
    )
    group_starts_sql = "filter(sequence(0, size(met) - 1), i -> i = 0 OR met[i].digest <> met[i - 1].digest)"
    deduplicate_sql = """
        transform(firsts, (head, n) -> named_struct(
            'digest', met[head].digest,
            'keeper', met[head].keeper,
            'copies', aggregate(
                sequence(head, coalesce(get(firsts, n + 1), size(met)) - 1),
                0L, (total, i) -> total + met[i].copies)))
    """
    with_group_starts = merged.withColumn("firsts", F.expr(group_starts_sql))
    return with_group_starts.select(
        "range", "holder", F.expr(deduplicate_sql).alias("run")
    )

"""Crash-safe Parquet tables that are updated incrementally, one batch at a time.

Each batch is written to its own folder and is committed only once Spark writes the success marker.
Batch writes are therefore idempotent, readers never see a partial batch, and the cost of a write
scales with the size of the batch rather than the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.distributed.frames import count_by, empty_frame
from gradeloom.sources import files

_SUCCESS_MARKER = "_SUCCESS"

# Number of hash buckets that clustered rows are sorted by, and the maximum number of bucket ranges
# in a read filter.
_CLUSTERS = 1 << 16
_MAX_RANGES = 64

# Target number of rows that each task sorts during deduplication. The task count is capped at
# _MAX_TASKS or the session's shuffle partition count, whichever is higher.
ROWS_PER_TASK = 500_000
_MAX_TASKS = 200

# Rows sampled per task to detect skew. A key is hot if it has at least about 20% of a task's rows.
_SAMPLES_PER_TASK = 100


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`write_with_success_marker` has finished writing the folder."""
    return files.exists(spark, files.join_path(folder, _SUCCESS_MARKER))


def write_with_success_marker(df: DataFrame, folder: str) -> None:
    """Write Parquet with a success marker, overwriting any partial output.

    The marker is written even if the cluster configuration disables it.
    """
    files.check_safe_to_overwrite(df.sparkSession, folder)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.mode("overwrite").parquet(folder)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. ``schema`` is a DDL string of the form ``name type, ...``."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return the stored batch."""
        if not is_complete(self.spark, self.folder(batch_id)):
            write_with_success_marker(df.select(*self.columns), self.folder(batch_id))
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not selected_ids:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder, selected_ids)
        )

    def batch_ids(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        pattern = files.join_path(
            files.escape_glob(self.path), "batch-*", _SUCCESS_MARKER
        )
        folders = (
            marker.split("/")[-2] for marker in files.glob_paths(self.spark, pattern)
        )
        return sorted(int(folder.removeprefix("batch-")) for folder in folders)

    def folder(self, batch_id: int) -> str:
        return files.join_path(self.path, f"batch-{batch_id}")


_Part = tuple[AppendTable, int]


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as batches of changes.

    Args:
        version: Columns whose highest value determines the current row for a key, regardless of
            arrival order. By default, the latest batch wins.
        snapshot_every: Number of batches between incremental compactions ("folds"), which merge
            changes into one folder. Every second compaction spans twice as many batches, every
            fourth four times as many, and so on. Each row is therefore rewritten O(log n) times,
            and a reader opens O(log n) folders.
        cluster_by: Key column whose hash is used to cluster the rows, enabling data skipping in
            :meth:`versions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = ("_batch",),
        snapshot_every: int = 32,
        cluster_by: str | None = None,
    ):
        storage_schema = f"{schema}, _batch bigint, _removed boolean, _cluster int"
        self._changes, self._folds, self._snapshots = (
            AppendTable(spark, files.join_path(path, name), storage_schema)
            for name in ("changes", "folds", "snapshots")
        )
        self._columns = self._changes.columns[:-3]
        self._key = list(key)
        self._version = version
        self._snapshot_every = snapshot_every
        self._cluster_by = cluster_by

    def upsert(
        self, df: DataFrame, batch_id: int, remove_where: str = "false"
    ) -> DataFrame:
        """Upsert rows, deleting the keys of those that match the ``remove_where`` SQL predicate.

        Rows with the same key and version must be exact duplicates. Returns the stored batch.
        """
        changes_df = df.selectExpr(
            "*", f"{batch_id}L AS _batch", f"{remove_where} AS _removed"
        )
        stored_df = self._changes.append(self._laid_out(changes_df), batch_id)
        if span := self._fold_span(batch_id):
            recent_parts = [
                part for part in self._live_parts() if part[1] > batch_id - span
            ]
            self._folds.append(
                self._laid_out(self._resolve(self._stored(recent_parts))), batch_id
            )
        return stored_df.select(*self._columns)

    def replace(self, keys: DataFrame, df: DataFrame, batch_id: int) -> None:
        """Upsert the row in ``df`` for each of the distinct ``keys``, deleting unmatched keys."""
        changes_df = keys.join(df.withColumn("_kept", F.lit(True)), self._key, "left")
        self.upsert(changes_df, batch_id, remove_where="_kept IS NULL")

    def compact(self) -> None:
        """Rewrite the whole table as a snapshot with one row per key, e.g. after a backfill."""
        parts = self._live_parts()
        if not self._is_resolved(parts):
            self._snapshots.append(
                self._laid_out(self._resolve(self._stored(parts))), parts[0][1]
            )

    def read(self) -> DataFrame:
        """Return the current rows. Immediately after a full compaction this is a plain scan."""
        parts = self._live_parts()
        df = self._stored(parts)
        return self._visible(df if self._is_resolved(parts) else self._resolve(df))

    def versions(self, lookup_df: DataFrame) -> DataFrame:
        """Return current and outdated rows without a shuffle, for the caller to select by version.

        The result includes all rows whose ``cluster_by`` value appears in ``lookup_df``. Parquet
        statistics let the scan skip the files and pages of other clusters.
        """
        cluster_ids = lookup_df.agg(F.collect_set(self._cluster())).first()[0]
        width = 1
        while (
            len(starts := {cluster - cluster % width for cluster in cluster_ids})
            > _MAX_RANGES
        ):
            width *= 2
        ranges = [
            f"_cluster BETWEEN {start} AND {start + width - 1}"
            for start in sorted(starts)
        ]
        # Rows written before the table was clustered have a null cluster and are always read.
        predicate = " OR ".join(["_cluster IS NULL", *ranges])
        if len(starts) * width == _CLUSTERS:
            predicate = "true"
        return self._visible(self._stored(self._live_parts()).filter(predicate))

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need. Deletion is left to retention."""
        # Keep the last change batch even if it has been compacted, because a restart looks for it.
        retained = self._live_parts() + [
            (self._changes, n) for n in self._changes.batch_ids()[-1:]
        ]
        return [
            table.folder(n)
            for table, n in self._all_parts()
            if (table, n) not in retained
        ]

    def _fold_span(self, batch_id: int) -> int:
        """Return the number of batches in the compaction ending at this batch, or 0 if none."""
        ordinal, remainder = divmod(batch_id + 1, self._snapshot_every)
        return 0 if remainder else (ordinal & -ordinal) * self._snapshot_every

    def _all_parts(self) -> list[_Part]:
        """List all committed folders, latest first, breaking ties by the widest batch range."""
        tables = (self._snapshots, self._folds, self._changes)
        parts = [
            (table, batch_id) for table in tables for batch_id in table.batch_ids()
        ]
        return sorted(parts, key=lambda part: -part[1])

    def _live_parts(self) -> list[_Part]:
        """Return the minimal set of folders that covers all batches, latest first."""
        live_parts, max_uncovered_id = [], math.inf
        for table, batch_id in self._all_parts():
            if batch_id <= max_uncovered_id:
                live_parts.append((table, batch_id))
                if table is self._snapshots:
                    break
                max_uncovered_id = batch_id - (
                    self._fold_span(batch_id) if table is self._folds else 1
                )
        return live_parts

    def _is_resolved(self, parts: list[_Part]) -> bool:
        return not parts or len(parts) == 1 and parts[0][0] is not self._changes

    def _stored(self, parts: list[_Part]) -> DataFrame:
        spark = self._changes.spark
        schema = self._changes.schema
        folders = [table.folder(batch_id) for table, batch_id in parts]
        return (
            spark.read.schema(schema).parquet(*folders)
            if parts
            else empty_frame(spark, schema)
        )

    def _cluster(self) -> Column:
        return F.pmod(F.xxhash64(self._cluster_by), F.lit(_CLUSTERS)).cast("int")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if not self._cluster_by:
            return df.withColumn("_cluster", F.lit(0))
        clustered_df = df.withColumn("_cluster", self._cluster())
        return clustered_df.repartitionByRange(
            "_cluster", *self._key
        ).sortWithinPartitions("_cluster")

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _removed").select(*self._columns)

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key, sizing partitions by row count.

        The data compresses so well that a partition sized by bytes would have many millions of
        rows to sort.
        """
        spark = df.sparkSession
        num_tasks = math.ceil(df.count() / ROWS_PER_TASK)
        if num_tasks <= 1:
            return self._newest(df)
        max_tasks = max(_MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
        num_tasks = max(
            min(num_tasks, max_tasks), spark.sparkContext.defaultParallelism
        )
        return self._newest(self._thinned(df).repartition(num_tasks, *self._key))

    def _thinned(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate each hot key to one row to avoid skew when repartitioning by key."""
        key_hash = F.xxhash64(*self._key)
        sample_df = df.sample(min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK), seed=0)
        hot_keys_df = count_by(sample_df, key_hash.alias("digest")).filter(
            f"5 * filas >= {_SAMPLES_PER_TASK}"
        )
        if not (hot_key_hashes := [row.digest for row in hot_keys_df.collect()]):
            return df
        is_hot_key = key_hash.isin(hot_key_hashes)
        return df.filter(~is_hot_key).unionByName(self._newest(df.filter(is_hot_key)))

    def _newest(self, df: DataFrame) -> DataFrame:
        version = f"({', '.join(self._version)})"
        value_columns = [name for name in df.columns if name not in self._key]
        return df.groupBy(*self._key).agg(
            *(F.expr(f"max_by({name}, {version}) AS {name}") for name in value_columns)
        )

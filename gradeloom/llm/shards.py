"""Shuffle per-token data as compressed blocks of integer columns.

One Spark row per token or n-gram is many times larger than the source text. Each task therefore
packs all its entries for a shard into a single row, and Spark groups those rows by shard. The
number of shards scales with the data, so that each shard fits in a task's memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gradeloom.llm.arrays import splitmix64, run_starts

# Target number of entries per shard. A task needs about 150 bytes of memory per entry.
SHARD_ENTRIES_SETTING = "spark.gradeloom.llm.shardEntries"
DEFAULT_SHARD_ENTRIES = 1_200_000
# Above this shard count, blocks would be too small, so a two-stage shuffle is used instead.
FAN_OUT_SETTING = "spark.gradeloom.llm.shardFanOut"
DEFAULT_FAN_OUT = 4_096

BLOCK_SCHEMA = "kind string, shard long, entries long, block binary"

_MIN_SHARDS = 8
_FORWARD_TAG = "_onward"

ColumnArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash-partitions 64-bit keys into ``count`` shards of about ``capacity`` entries each.

    When the shard count exceeds the fan-out limit, a task builds one block per group of
    ``district`` adjacent shards and sends it to a relay shard in that group, which redistributes
    the entries. Routing does not depend on row order, so it is deterministic across task retries.
    """

    count: int
    capacity: int
    district: int = 1

    @classmethod
    def holding(cls, spark: SparkSession, num_entries: int) -> ShardPartitioner:
        capacity = int(
            spark.conf.get(SHARD_ENTRIES_SETTING, str(DEFAULT_SHARD_ENTRIES))
        )
        fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT)))
        num_shards = max(_MIN_SHARDS, -(-num_entries // capacity))
        return cls(num_shards, capacity, -(-num_shards // fan_out))

    def of(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys) & 0xFFFFFFFF) * self.count >> 32

    def send(
        self, kind: str, target_shards: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries into blocks for their target shards; :meth:`delivered` completes routing."""
        if self.district == 1:
            return _blocks(kind, target_shards, columns)
        target_offsets = target_shards % self.district
        relay_offset = TaskContext.get().partitionId() % self.district
        return _blocks(
            kind,
            target_shards - target_offsets + relay_offset,
            columns | {_FORWARD_TAG: target_offsets},
        )

    def delivered(self, blocks_df: DataFrame) -> DataFrame:
        """Forward blocks built by :meth:`send` from relay shards to their targets, if needed."""

        def forward(shard: Shard) -> Iterable[pa.RecordBatch]:
            group_start = shard.number - shard.number % self.district
            for kind in shard.blocks["kind"].unique().to_pylist():
                columns = shard.columns(kind)
                yield _blocks(kind, group_start + columns.pop(_FORWARD_TAG), columns)

        return blocks_df if self.district == 1 else apply_per_shard(forward, blocks_df)


@dataclass(frozen=True)
class Shard:
    """The blocks shuffled to one shard."""

    number: int
    blocks: pa.Table

    def columns(self, kind: str) -> ColumnArrays:
        """Decompress all entries of a kind. Order is preserved within blocks, not across them."""
        blocks = self.blocks["block"].filter(pc.equal(self.blocks["kind"], kind))
        codec = zstandard.ZstdDecompressor()
        parts = [_decompress_block(codec, block.as_py()) for block in blocks]
        names = list(parts[0]) if parts else []
        return {
            name: np.concatenate([part.pop(name) for part in parts]) for name in names
        }

    def read(self, kind: str, *names: str) -> list[np.ndarray]:
        """Return the named columns of a kind, or empty arrays if the shard has no such blocks."""
        columns = self.columns(kind)
        return [columns[name] if columns else np.zeros(0, np.int64) for name in names]

    def keep(self, kind: str, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack columns into one block addressed to this shard, for use in a later step."""
        return _blocks(
            kind, np.full(len(next(iter(columns.values()))), self.number), columns
        )


def apply_per_shard(
    func: Callable[[Shard], Iterable[pa.RecordBatch]],
    blocks_df: DataFrame,
    extra_df: DataFrame | None = None,
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Group blocks by shard and apply ``func`` to each shard.

    ``extra_df`` is shuffled separately, so Spark can reuse the ``blocks_df`` shuffle across steps.
    """

    def process_group(key, table):
        return pa.Table.from_batches(list(func(Shard(key[0].as_py(), table))))

    def process_cogroup(key, left, right):
        return process_group(
            key, pa.concat_tables([left, right], promote_options="default")
        )

    if extra_df is None:
        return blocks_df.groupBy("shard").applyInArrow(process_group, schema)
    return (
        blocks_df.groupBy("shard")
        .cogroup(extra_df.groupBy("shard"))
        .applyInArrow(process_cogroup, schema)
    )


def build_partial_sums_batch(
    kind: str, keys: Sequence[int], values: Sequence[int]
) -> pa.RecordBatch:
    """Build a batch of partial sums in the block schema, for Spark to aggregate by kind and key."""
    return _build_block_batch(kind, keys, values, [None] * len(keys))


def _build_block_batch(
    kind: str, shard_ids: Sequence, entry_counts: Sequence, blocks: Sequence
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "kind": pa.repeat(kind, len(shard_ids)),
            "shard": pa.array(shard_ids, pa.int64()),
            "entries": pa.array(entry_counts, pa.int64()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _blocks(
    kind: str, target_shards: np.ndarray, columns: ColumnArrays
) -> pa.RecordBatch:
    order = np.argsort(
        target_shards.astype(np.min_scalar_type(target_shards.max(initial=0))),
        kind="stable",
    )
    bounds = np.append(run_starts(target_shards[order]), len(target_shards))
    codec = zstandard.ZstdCompressor(level=1)
    blocks = [
        _compress_block(
            codec, {name: column[order[start:end]] for name, column in columns.items()}
        )
        for start, end in pairwise(bounds)
    ]
    return _build_block_batch(
        kind, target_shards[order[bounds[:-1]]], np.diff(bounds), blocks
    )


def _compress_block(codec: zstandard.ZstdCompressor, columns: ColumnArrays) -> bytes:
    """Compress columns one byte plane at a time, delta-encoding those in ascending order."""
    layout, planes = {}, []
    for name, values in columns.items():
        base = int(values.min())
        is_sorted = bool((values[1:] >= values[:-1]).all())
        deltas = np.diff(values, prepend=base) if is_sorted else values - base
        byte_width = (int(deltas.view(np.uint64).max()).bit_length() + 7) // 8
        layout[name] = (len(values), base, is_sorted, byte_width)
        planes += [deltas.view(np.uint8)[byte::8].copy() for byte in range(byte_width)]
    stream = codec.compressobj(sum(map(len, planes)))
    body = [
        stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join([json.dumps(layout).encode(), b"\n", *body, stream.flush()])


def _decompress_block(codec: zstandard.ZstdDecompressor, block: bytes) -> ColumnArrays:
    layout, _, body = block.partition(b"\n")
    planes = np.frombuffer(codec.decompress(body), np.uint8)
    columns = {}
    for name, (size, base, is_sorted, byte_width) in json.loads(layout).items():
        deltas = np.zeros(size, np.int64)
        for byte in range(byte_width):
            deltas.view(np.uint8)[byte::8], planes = planes[:size], planes[size:]
        columns[name] = (np.cumsum(deltas) if is_sorted else deltas) + base
    return columns

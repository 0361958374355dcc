"""Base classes for restartable streaming jobs that store tables and checkpoints in one folder."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradeloom.distributed.frames import empty_frame
from gradeloom.schema import to_ddl
from gradeloom.sources import files
from gradeloom.sources.batch_tables import AppendTable, KeyedTable
from gradeloom.sources.scratch import is_single_process

# State never expires, so keep it on disk instead of the heap and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job with a dedicated folder on shared storage.

    When restarted on the same folder, it resumes from its checkpoint. Spark may replay the last
    micro-batch with the same id and rows, which is safe because table writes are idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with an ``availableNow`` trigger, or an interval like ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = dict(STATE_STORE_SETTINGS)
        if is_single_process(self.spark):
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", files.join_path(self.folder, "progress"))
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with _default_settings(self.spark, settings):
            return writer.start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to a cloned session in which Spark may have disabled AQE, and with
        # it skew join handling. A union uses its left side's session, which rebinds the batch.
        empty_df = empty_frame(self.spark, to_ddl(dict(batch_df.dtypes)))
        self.process(empty_df.union(batch_df), batch_id)

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, files.join_path(self.folder, name), schema)

    def _keyed_table(
        self, name: str, schema: str, key: list[str], **options
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, files.join_path(self.folder, name), schema, key, **options
        )


class StatefulJob(StreamJob):
    """A job whose prepared stream keeps state in Spark's state store."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is only updated when the batch is evaluated, so force evaluation even if the tables
        # committed this batch before a restart. Persist it to avoid re-evaluating it per table.
        batch_df.persist()
        try:
            batch_df.select().write.format("noop").mode("append").save()
            super()._handle(batch_df, batch_id)
        finally:
            batch_df.unpersist()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query keeps the configs it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

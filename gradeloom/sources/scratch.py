"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gradeloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate data.

    If none is set, local mode falls back to a temporary folder and any other mode raises an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_single_process(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradeloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = files.join_path(get_shared_folder(spark), f"gradeloom-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, folder)
    return folder


def resolve_output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return the requested output folder, or a new scratch folder if none was given."""
    return str(requested) if requested else create_scratch_folder(spark)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with the rows and read it back."""
    files.check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch Parquet once, so downstream queries reuse them with column pruning."""
    return store(
        rows, files.join_path(create_scratch_folder(rows.sparkSession), "rows")
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with an eager, reliable checkpoint, for use in iterative algorithms."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()

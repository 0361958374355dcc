"""Group a table's files by layout, i.e. the schema and options needed to read them.

Spark applies one schema and set of options to all files in a scan. A separate job therefore
inspects the files first, and each group gets its own scan, with a file path filter that prunes
the other files at planning time.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

FILE_PATH_COLUMN = "_metadata.file_path"

# Each layout adds a branch to the query plan.
MAX_LAYOUTS = 1_000


@dataclass(frozen=True)
class Layout:
    """A group of files: their shared properties, the first path, and a filter for their rows."""

    traits: Row
    sample: str
    members: Column


def group_files_by_layout(file_metadata_df: DataFrame, path: str) -> list[Layout]:
    """Group a DataFrame with one row per ``file`` by its other columns, ordered by first path."""
    layout_key = F.struct(*file_metadata_df.drop("file").columns)
    path_hashes = F.concat_ws(",", F.collect_list(F.xxhash64("file").cast("string")))
    groups_df = file_metadata_df.groupBy(layout_key).agg(
        F.min("file").alias("sample"), path_hashes
    )
    groups = groups_df.orderBy("sample").take(MAX_LAYOUTS + 1)
    if len(groups) > MAX_LAYOUTS:
        raise ValueError(
            f"The files in {path} have more than {MAX_LAYOUTS} different headers"
        )

    def build_file_filter(hashes: str) -> Column:
        return F.expr(
            f"xxhash64({FILE_PATH_COLUMN}) IN ({hashes})" if len(groups) > 1 else "true"
        )

    return [
        Layout(key, unquote(sample), build_file_filter(hashes))
        for key, sample, hashes in groups
    ]

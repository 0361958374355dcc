"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Null, blank, punctuation-only and non-ASCII texts, one huge token and one very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?! ...",
    "Émile ÉMILE émile İ K 😀",
    "nul\x00byte",
    "x" * 70_000,
    " ".join(f"long{number % 40_000}" for number in range(90_000)),
]

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "id row ROW_KEY key size count label score found overlap copy words digest importance weight "
    "host rule url_ shard kind"
).split()


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in rows.columns]
    return rows.withColumns({name: F.lit("extra") for name in extra_columns})


def collect_by_id(rows: DataFrame, id_column: str = "doc_id") -> dict:
    collected = rows.collect()
    rows_by_id = {row[id_column]: row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def has_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))

"""Tests for the typed warehouse and its export to an embedded, in-process database."""

from __future__ import annotations

import json

import pytest

from gradeloom import cli, schema
from gradeloom.plans import warehouse
from gradeloom.sources.scratch import materialize
from tests.comparison import run_duckdb_statement
from tests.datasets import make_mark


@pytest.fixture(scope="module")
def expected_counts(messy_dir) -> dict[str, dict]:
    return {
        row["tabla"]: row
        for row in run_duckdb_statement("star_schema_load", messy_dir).to_pylist()
    }


@pytest.mark.parametrize("dialect", ["postgresql", "mysql"])
def test_ddl_declares_all_constraints_and_creates_parent_tables_first(dialect, capsys):
    assert cli.main(["ddl", dialect]) == 0
    ddl = capsys.readouterr().out
    keywords = (
        "CREATE TABLE",
        "PRIMARY KEY",
        " UNIQUE ",
        "FOREIGN KEY",
        " CHECK ",
        "NOT NULL",
    )
    assert [ddl.count(keyword) for keyword in keywords] == [8, 8, 3, 6, 6, 41]
    for foreign_key in schema.FEEDBACK_FACT.foreign_keys:
        parent_table = foreign_key.parent.name.upper()
        assert ddl.index(f"CREATE TABLE {parent_table}") < ddl.index(
            f"REFERENCES {parent_table}"
        )

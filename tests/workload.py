"""Measure how much data a job shuffles and holds, using metrics from its executed plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from gradeloom.sources import scratch


@dataclass
class Workload:
    """A job's output rows and the executed plan nodes of its result and intermediate tables."""

    rows: list[tuple]
    steps: list[JavaObject]

    def shuffled(self, *columns: str) -> int:
        """Return the total records written by shuffles whose schema includes all given columns."""
        return sum(
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in self.steps
            if node.nodeName() == "Exchange"
            and set(columns) <= set(node.schema().fieldNames())
        )


def measure_workload(job: Callable[[], DataFrame]) -> Workload:
    """Run a job and capture its plan metrics.

    Each intermediate table is computed one extra time so that it can be measured.
    """
    plan_nodes = []

    def collect_and_record_plan(df: DataFrame) -> list[tuple]:
        rows = list(map(tuple, df.collect()))
        plan_nodes.extend(_walk_plan(df._jdf.queryExecution().executedPlan()))
        return rows

    def instrument(materialize_fn: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: str) -> DataFrame:
            collect_and_record_plan(df.select("*"))
            return materialize_fn(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(scratch, "store", instrument(scratch.store))
        monkeypatch.setattr(
            ClassicFrame, "checkpoint", instrument(ClassicFrame.checkpoint)
        )
        return Workload(collect_and_record_plan(job()), plan_nodes)


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        for i in range(node.children().size()):
            yield from _walk_plan(node.children().apply(i))

"""Test helpers for counting the rows read by a job's file scans."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter


class Scan(NamedTuple):
    folder: str
    columns: list[str]
    rows: int


@contextmanager
def recorded_scans() -> Iterator[list[Scan]]:
    """Record the file scans in the executed plan of each DataFrame written to Parquet within this context."""
    scans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.collect()
        scans.extend(_iter_scans(writer._df._jdf.queryExecution().executedPlan()))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield scans


def _iter_scans(plan) -> Iterator[Scan]:
    node_name = plan.nodeName()
    children = plan.children()
    if node_name.startswith("Scan parquet"):
        root_path = plan.relation().location().rootPaths().head().toString()
        yield Scan(
            root_path,
            list(plan.schema().fieldNames()),
            plan.metrics().apply("numOutputRows").value(),
        )
    elif node_name == "AdaptiveSparkPlan":
        yield from _iter_scans(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _iter_scans(plan.plan())
    for i in range(children.size()):
        yield from _iter_scans(children.apply(i))

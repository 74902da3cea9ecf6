"""Test helpers for counting the rows written by a job's shuffles."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[Shuffle]]:
    """Record the shuffles for each Parquet write in this context, disabling auto-broadcast to simulate large tables."""
    shuffles = []
    original_write = DataFrameWriter.parquet
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.collect()
        shuffles.extend(_iter_shuffles(writer._df._jdf.queryExecution().executedPlan()))
        original_write(writer, *args, **kwargs)

    spark.conf.set(_BROADCAST_THRESHOLD_KEY, -1)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            yield shuffles
    finally:
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)


def _iter_shuffles(plan) -> Iterator[Shuffle]:
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "Exchange":
        yield Shuffle(
            list(plan.schema().fieldNames()),
            plan.metrics().apply("shuffleRecordsWritten").value(),
        )
    elif node_name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _iter_shuffles(plan.plan())
    for i in range(children.size()):
        yield from _iter_shuffles(children.apply(i))

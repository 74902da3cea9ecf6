"""Tests that scratch directories are created under the shared checkpoint directory and cleaned up per scope."""

from types import SimpleNamespace

import pytest

from orderwake.queries.state import status_transition_times
from orderwake.queries.state_sql import STATUS_TRANSITION_TIMES
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.scratch import create_scratch_folder, scratch_scope
from tests.compare import assert_matches_sql


def test_scratch_scope_removes_only_folders_it_created(spark):
    checkpoint_dir = HadoopPath(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    )
    before = HadoopPath(spark, create_scratch_folder(spark))
    with scratch_scope():
        inside = HadoopPath(spark, create_scratch_folder(spark))
        assert inside.exists() and inside.uri.startswith(f"{checkpoint_dir.uri}/")
    after = HadoopPath(spark, create_scratch_folder(spark))
    assert [folder.exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_result_survives_loss_of_shuffle_output_and_cache(spark, hostile_data):
    result = status_transition_times(spark, hostile_data)
    result.collect()

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_sql(result, STATUS_TRANSITION_TIMES, hostile_data)

"""Tests for checkpoint directory resolution and materialization of intermediate results."""

from types import SimpleNamespace

import pytest

from dockside import session


def fake_session(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: next(iter(checkpoint_dirs), None)
    )
    context.setCheckpointDir = checkpoint_dirs.append
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda key, default: configured_dir),
    )


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = fake_session("yarn", "hdfs:///checkpoints/")
    assert session.resolve_output_folder(cluster_session).startswith(
        "hdfs:///checkpoints/dockside-"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///checkpoints/"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(fake_session("yarn", None))


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(9):
        df = session.materialize(df.join(df.toDF("id"), "id"))
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert estimated_bytes.bit_length() <= 160 and df.count() == 3

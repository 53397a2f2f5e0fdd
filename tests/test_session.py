"""Tests for the shared checkpoint directory and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from tillworks.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    run_concurrently,
    shared_folder,
)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or shared_folder(spark)
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(fake_session)


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]

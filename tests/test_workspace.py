from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tests.builders import values
from tremorlake import workspace


def fake_cluster_session(conf):
    """Return a stub of a SparkSession running on a cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    assert workspace.scratch_dir(session, "lake").startswith(
        "hdfs://cluster/shared/tremorlake/lake-"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_dir(fake_cluster_session({}))


def test_materialize_writes_to_shared_dir_and_returns_stable_rows(spark):
    df = workspace.materialize(spark.range(5).select(expr("uuid()").alias("token")))
    shared_path = urlparse(workspace.shared_dir(spark)).path
    assert all(urlparse(file).path.startswith(shared_path) for file in df.inputFiles())
    assert values(df) == values(df)


def test_staged_files_are_removed_after_use(spark):
    with workspace.staged(spark.range(5)) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 5
    assert files and not any(file.exists() for file in files)

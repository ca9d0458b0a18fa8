"""Where jobs put their working folders."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from sparkprep.session import TASK_BYTES, new_run_dir, prepare, scratch_dir


def test_scratch_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert scratch_dir(spark) == configured.rstrip("/")
    a, b = new_run_dir(spark, "a b"), new_run_dir(spark, "a b")
    assert a != b and a.startswith(f"{configured.rstrip('/')}/a_b-")


def test_cluster_session_without_shared_folder_is_refused():
    # A stand-in for a cluster session that names no checkpoint folder.
    sc = SimpleNamespace(
        master="spark://cluster:7077",
        getConf=lambda: SimpleNamespace(get=lambda key, default=None: default),
        getCheckpointDir=lambda: None,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(sparkContext=sc))


@pytest.mark.parametrize("setting", ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"])
def test_tasks_are_kept_small(spark, setting):
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "128m")
        assert int(prepare(spark).conf.get(setting)) == TASK_BYTES
        spark.conf.set(setting, "1m")
        assert prepare(spark).conf.get(setting) == "1m"
    finally:
        spark.conf.set(setting, before)

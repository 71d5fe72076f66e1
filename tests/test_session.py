"""Where written intermediate tables may lie."""

from types import SimpleNamespace

import pytest

from tripwise.session import checkpoint_dir


def _session(master, configured=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: configured), sparkContext=context)


def test_a_cluster_must_name_its_shared_folder():
    assert checkpoint_dir(_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    assert checkpoint_dir(_session("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_session("yarn"))

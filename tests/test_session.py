"""The shared work folder comes from the session, with a local-only fallback."""

from __future__ import annotations

import os

import pytest

from tillroll.session import new_warehouse_root, run_id, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, d):
        self.checkpoint = d


class _Session:
    """Stands in for a SparkSession: only the parts ``shared_dir`` reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_setting_is_read_from_the_session():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert shared_dir(s) == "hdfs:///shared/ckpt"
    assert new_warehouse_root(s, "x").startswith("hdfs:///shared/ckpt/tillroll/x-")


def test_context_checkpoint_dir_is_used_when_conf_is_missing():
    assert shared_dir(_Session("yarn", checkpoint="hdfs:///c")) == "hdfs:///c"


def test_local_session_without_setting_gets_a_fresh_folder():
    s = _Session("local[2]")
    d = shared_dir(s)
    assert os.path.isdir(d)
    assert s.conf.get("spark.checkpoint.dir") == d and s.sparkContext.checkpoint == d


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("spark://master:7077"))


def test_run_ids_sort_by_time():
    a, b = run_id(), run_id()
    assert a < b or a[:20] == b[:20]

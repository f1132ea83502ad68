"""Session helpers: checkpoint folder rules."""

from __future__ import annotations

import types

import pytest

from cabstream.session import checkpoint_root, clear_settled, settle


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


def test_cluster_session_needs_a_shared_checkpoint_folder():
    # a stand-in session that reports a cluster master and no checkpoint setting
    fake = types.SimpleNamespace(conf=_Conf({}), sparkContext=types.SimpleNamespace(master="yarn"))
    with pytest.raises(ValueError):
        checkpoint_root(fake)


def test_configured_checkpoint_folder_is_used():
    # a stand-in session whose cluster names a shared checkpoint folder
    ctx = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: "set", setCheckpointDir=None)
    fake = types.SimpleNamespace(conf=_Conf({"spark.checkpoint.dir": "/shared/ckpt"}), sparkContext=ctx)
    assert checkpoint_root(fake) == "/shared/ckpt"


def test_local_session_reuses_one_private_folder(spark):
    import os
    if spark.conf.get("spark.checkpoint.dir", None):
        pytest.skip("the session names a checkpoint folder")
    first = checkpoint_root(spark)
    assert os.path.isdir(first) and checkpoint_root(spark) == first


def test_settled_tables_are_read_back_and_cleared_together(spark):
    import os
    from urllib.parse import urlparse
    tables = [settle(spark.range(n).withColumnRenamed("id", "n")) for n in (3, 0)]
    assert [t.count() for t in tables] == [3, 0]
    folders = {os.path.dirname(os.path.dirname(urlparse(f).path)) for f in tables[0].inputFiles() + tables[1].inputFiles()}
    assert len(folders) == 1
    clear_settled(spark)
    assert not os.path.exists(folders.pop())
    clear_settled(spark)

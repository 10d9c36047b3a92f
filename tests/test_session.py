"""Where jobs write: the session's shared checkpoint folder, or a local one only in local mode."""

import pytest

from xmlflux.session import checkpoint_root, scratch_path


class _Conf:
    def __init__(self, value, settable):
        self.value, self.settable = value, settable

    def get(self, key, default=None):
        return self.value if self.value is not None else default

    def set(self, key, value):
        if not self.settable:
            raise RuntimeError("cannot modify a core setting at runtime")
        self.value = value


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path + "/ctx"


class _Session:
    """A stand-in exposing the few session calls the folder lookup uses."""

    def __init__(self, conf_value, master="local[2]", settable=False):
        self.conf = _Conf(conf_value, settable)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    assert checkpoint_root(_Session("hdfs:///shared/ck/")) == "hdfs:///shared/ck"
    assert scratch_path(_Session("hdfs:///shared/ck"), "x").startswith("hdfs:///shared/ck/xmlflux/x-")


def test_local_mode_without_folder_gets_one_even_if_the_setting_is_fixed():
    session = _Session(None, settable=False)
    root = checkpoint_root(session)
    assert root.startswith("file:") and checkpoint_root(session) == root


def test_cluster_without_folder_refuses():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None, master="yarn"))

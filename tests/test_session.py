"""Where jobs keep what they write between steps."""

from types import SimpleNamespace

import pytest

from lakeshelf.session import checkpoint_root


def session(master, configured=None, registered=None):
    """A stand-in for a session with the given settings."""
    folders = [registered]
    context = SimpleNamespace(master=master, getConf=lambda: {"spark.checkpoint.dir": configured} if configured else {},
                              getCheckpointDir=lambda: folders[-1], setCheckpointDir=folders.append)
    return SimpleNamespace(sparkContext=context), folders


def test_the_configured_folder_is_used_and_registered():
    spark, folders = session("spark://host:7077", "/shared/steps/")
    assert checkpoint_root(spark) == "/shared/steps"
    assert folders[-1] == "/shared/steps/"


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_without_a_shared_folder_is_refused(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session(master)[0])


@pytest.mark.parametrize("master", ["local", "local[8]"])
def test_a_local_session_gets_a_folder(master):
    spark, folders = session(master)
    assert checkpoint_root(spark) == folders[-1]

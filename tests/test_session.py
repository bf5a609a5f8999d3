import os

from hourlake.session import ensure_checkpoint_dir, local_path, new_work_dir, shared_root


def test_shared_root_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_root(spark) == configured.rstrip("/")
    assert ensure_checkpoint_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()


def test_work_dirs_are_fresh_and_under_the_root(spark):
    a, b = new_work_dir(spark, "probe"), new_work_dir(spark, "probe")
    assert a != b
    for p in (a, b):
        assert p.startswith(shared_root(spark) + "/probe-")
        assert os.path.isdir(local_path(p))


def test_local_path_strips_file_scheme():
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"

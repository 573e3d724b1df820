"""Session helpers: the checkpoint root and fresh scratch folders."""

import os

from eventide.session import checkpoint_root, ensure_checkpoint_root, scratch_dir, shared_path


def test_scratch_folders_are_new_and_under_the_checkpoint_root(spark):
    root = ensure_checkpoint_root(spark)
    assert checkpoint_root(spark) == root
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    local_root = root[len("file:"):] if root.startswith("file:") else root
    assert a != b and os.path.isdir(a) and os.path.isdir(b)
    assert os.path.commonpath([a, local_root]) == local_root
    assert os.listdir(a) == []


def test_paths_name_their_file_system(spark):
    assert shared_path(spark, "/a/b") == shared_path(spark, "file:///a/b") == "/a/b"
    assert os.path.isabs(shared_path(spark, "a"))
    # With another default file system, as on a cluster, a bare path belongs to that one.
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://127.0.0.1:8020")
    try:
        assert shared_path(spark, "/a/b") == "hdfs://127.0.0.1:8020/a/b"
    finally:
        conf.set("fs.defaultFS", before)

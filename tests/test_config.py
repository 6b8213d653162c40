"""Choosing the shared working folder."""

from __future__ import annotations

import pytest

from custpulse.config import checkpoint_root, choose_checkpoint_root, job_dir, work_dir


def test_configured_folder_wins():
    assert choose_checkpoint_root("hdfs:///shared/ck/", None, False) == "hdfs:///shared/ck"
    assert choose_checkpoint_root(None, "file:/x/y", False) == "file:/x/y"


def test_local_session_may_use_a_temporary_folder():
    assert choose_checkpoint_root(None, None, True) is None


def test_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        choose_checkpoint_root("", None, False)


def test_work_dirs_are_fresh_and_below_the_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_job_dirs_stay_the_same_for_the_same_tables(spark):
    first = job_dir(spark, "/tables/a", "export")
    assert first == job_dir(spark, "/tables/a/", "export")
    assert first != job_dir(spark, "/tables/b", "export")

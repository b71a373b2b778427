"""Shared folders come from the session's checkpoint setting."""

from __future__ import annotations

from playmart.session import checkpoint_root, fresh_dir


def test_checkpoint_root_follows_the_session(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert root == spark.sparkContext.getCheckpointDir()
    if configured:
        assert configured.rstrip("/").split(":")[-1] in root


def test_fresh_dirs_are_new_and_under_the_root(spark):
    root = checkpoint_root(spark).rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)

"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from loginlens.session import checkpoint_root, job_folder


def test_job_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    first, second = job_folder(spark, "report"), job_folder(spark, "report")
    assert first.startswith(root) and second.startswith(root) and first != second

"""Shared folders for job output come from the session's checkpoint setting."""

from cinefactor.session import ensure_checkpoint_dir, work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)

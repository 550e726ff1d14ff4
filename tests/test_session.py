"""Run folders live under the session's checkpoint folder and never repeat."""

from refectory.session import checkpoint_root, new_work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)

"""Work folders live under the session's shared checkpoint folder and are fresh for every run."""

from __future__ import annotations

import os

from statsync.sources.tables import new_work_dir, shared_folder


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = shared_folder(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and os.path.isdir(a) and os.path.isdir(b)
    assert a.startswith(base.removeprefix("file:")) or a.startswith(base)

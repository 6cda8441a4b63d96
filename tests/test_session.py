from types import SimpleNamespace

import pytest

from kerbside import session
from kerbside.errors import KerbsideError


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = session.scratch_path(spark)
    second_path = session.scratch_path(spark)

    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(KerbsideError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )

    assert results == [3]

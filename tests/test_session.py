from pathlib import Path
from unittest.mock import Mock

import pytest

from shoal.session import (
    MAX_TASKS,
    run_concurrently,
    default_settings,
    shared_folder,
    task_count,
)


def create_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_session("yarn", None))
    configured_session = create_session("yarn", "hdfs:///scratch")
    assert shared_folder(configured_session) == "hdfs:///scratch"
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch"
    )


def test_local_session_creates_checkpoint_dir():
    assert Path(shared_folder(create_session("local[2]", None))).is_dir()


def test_task_count_scales_with_row_count_up_to_max_tasks(spark):
    assert [task_count(spark, row_count) for row_count in (0, 10**9, 10**13)] == [
        1,
        5000,
        MAX_TASKS,
    ]


def test_default_settings_are_temporary_and_do_not_override_session_config(
    spark, settings
):
    settings({"spark.shoal.chosen": "own"})
    with default_settings(
        spark, {"spark.shoal.chosen": "default", "spark.shoal.open": "default"}
    ):
        assert (
            spark.conf.get("spark.shoal.chosen"),
            spark.conf.get("spark.shoal.open"),
        ) == ("own", "default")
    assert spark.conf.get("spark.shoal.open", None) is None


def test_run_concurrently_propagates_error_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

"""Tests for the shared workspace, concurrent steps and retries."""

from __future__ import annotations

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.steps import RetryPolicy, run_concurrently
from starloom.workspace import (
    cleanup_materialized_on_exit,
    materialize,
    materialize_with_count,
    get_shared_folder,
)
from tests.comparing import list_input_files


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df, even_count = materialize_with_count(
        spark.range(7), F.col("id") % 2 == 0
    )
    assert even_count == 4 and materialized_df.count() == 7
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_files_materialized_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    with cleanup_materialized_on_exit():
        scoped_files = [
            path
            for df in run_concurrently(spark, materialize, [existing_df, existing_df])
            for path in list_input_files(df)
        ]
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert materialize(existing_df).count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_spark)


def test_steps_run_concurrently_and_return_results_in_input_order(spark):
    start_barrier = threading.Barrier(3, timeout=30)
    assert run_concurrently(
        spark, lambda n: (start_barrier.wait(), n)[1], [3, 1, 2]
    ) == [3, 1, 2]


def test_no_step_starts_after_a_failure(spark):
    started = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: (started.append(n), 1 / n), [1, 0, 2], concurrency=1
        )
    assert started == [1, 0]


@pytest.mark.parametrize(
    ("error", "attempts"), [(OSError, 3), (KeyError, 1), (KeyboardInterrupt, 1)]
)
def test_only_transient_errors_are_retried(error, attempts):
    calls = []

    def failing_step():
        calls.append(1)
        raise error

    with pytest.raises(error):
        RetryPolicy(times=2, never_on=(KeyError,)).run("Step", failing_step)
    assert len(calls) == attempts

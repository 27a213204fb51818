"""Tests for intermediate result storage and limits on collecting to the driver."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from gangway import runtime
from gangway.scratch import scratch_space
from gangway.session import SHUFFLE_CLEANUP_SETTING
from gangway.sources import files
from tests.support import assert_rows, assert_same_rows, settings


def mock_session_without_shared_folder(master: str) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context, chosen=checkpoint_dirs)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_session_without_shared_folder("yarn"))


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_session_without_shared_folder("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert runtime.new_scratch_path(session, "table").startswith(
        "hdfs:///shared/table-"
    )


def test_local_mode_falls_back_to_temp_dir():
    session = mock_session_without_shared_folder("local[2]")
    assert [runtime.get_shared_folder(session)] == session.chosen


@pytest.mark.parametrize("keep", [runtime.checkpoint, runtime.store])
def test_materialized_results_are_not_recomputed(spark, keep):
    materialized_df = keep(
        spark.range(3).select(
            "id", expr("reflect('java.lang.System', 'nanoTime') AS moment")
        )
    )
    assert_same_rows(
        materialized_df.filter("id >= 0"), materialized_df.filter("id < 9")
    )


def test_only_intermediates_created_inside_context_are_deleted(spark, tmp_path):
    existing_df = runtime.store(spark.range(3))
    with runtime.discarding_intermediates(spark):
        (intermediate_df,) = runtime.run_in_parallel(
            spark, lambda: runtime.store(existing_df)
        )
        result = runtime.store(intermediate_df, str(tmp_path / "result"))
        intermediate_files = intermediate_df.inputFiles()
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert_same_rows(result, existing_df)


def test_collect_at_most_enforces_row_limit(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "too many")) == 3
    with pytest.raises(ValueError, match="too many"):
        runtime.collect_at_most(spark.range(4), 3, "too many")


def test_parallel_jobs_preserve_order_and_propagate_errors(spark):
    assert runtime.run_in_parallel(
        spark, spark.range(5).count, spark.range(2).count
    ) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, spark.range(5).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    "wrong", [[(1, 0.5001)], [(2, 0.5)], [(1, None)], [(1, 0.5), (1, 0.5)]]
)
def test_assert_rows_detects_mismatches(frame, wrong):
    with pytest.raises(AssertionError):
        assert_rows(frame("key int, x double", [(1, 0.5)]), wrong)


def test_scratch_space_is_cleaned_up_after_failure(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with pytest.raises(ZeroDivisionError), scratch_space(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() / 0
    assert not files.exists(spark, scratch.folder)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_overlapping_scratch_spaces_restore_session_config(spark):
    first = scratch_space(spark)
    second = scratch_space(spark)
    with settings(spark, {SHUFFLE_CLEANUP_SETTING: "false"}):
        first.__enter__()
        with second:
            first.__exit__(None, None, None)
            assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"

"""Test that multi-step jobs return the same rows when executors are lost between steps."""

import pytest

from flightlens.llm import jobs
from flightlens.sources import scratch
from tests.helpers import assert_same_rows
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize("job", [jobs.near_duplicates, jobs.document_shards])
def test_job_recovers_from_shuffle_file_loss_before_each_materialization(
    spark, small_data, monkeypatch, job
):
    expected = job(spark, small_data).toArrow()
    original_scratch_folder = scratch.scratch_folder

    def scratch_folder_with_executor_loss(spark) -> str:
        simulate_executor_loss(spark)
        return original_scratch_folder(spark)

    monkeypatch.setattr(scratch, "scratch_folder", scratch_folder_with_executor_loss)
    result_df = job(spark, small_data)
    assert_same_rows(result_df, expected)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)

"""Tests that job results are unchanged when shuffle output is lost mid-run, simulating executor loss."""

import pytest

from ironferry.cli import jobs
from tests.support import assert_matches_model


@pytest.mark.parametrize(
    "name",
    ["extract_to_lake", "eod_routing", "snapshot_rotation", "numbered_file_list"],
)
def test_job_recovers_from_lost_shuffle_output(
    spark, sample_dir, losing_shuffle_output, name
):
    assert_matches_model(spark, jobs()[name], sample_dir)

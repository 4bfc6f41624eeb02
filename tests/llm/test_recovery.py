"""Tests that the corpus jobs return the same rows when shuffle output is lost mid-stage."""

import pytest

from pagestrata.llm import jobs
from tests.llm.corpora import sample_folder
from tests.losses import losing_shuffle_output


@pytest.mark.parametrize(
    "job",
    [
        jobs.substring_dedup,
        jobs.minhash_near_dedup,
        jobs.warc_round_trip,
        jobs.language_id,
    ],
)
def test_job_recovers_from_lost_shuffle_output(spark, job):
    expected = sorted(job(spark, sample_folder("sf0.001")).collect())
    with losing_shuffle_output(spark):
        assert sorted(job(spark, sample_folder("sf0.001")).collect()) == expected

"""Test that the corpus operators return the same rows when shuffle output is lost mid-job."""

import pytest

import corpus_pipeline
from linestate.llm import queries
from tests.lost_executors import losing_shuffles
from tests.support import collect_sorted_rows


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_and_file_writers_recover_from_shuffle_loss(spark, small_dir):
    jobs = [
        corpus_pipeline.run,
        queries.token_store_round_trip,
        queries.warc_round_trip,
    ]
    baseline_results = [collect_sorted_rows(job(spark, small_dir)) for job in jobs]
    with losing_shuffles(spark):
        for job, expected in zip(jobs, baseline_results):
            assert collect_sorted_rows(job(spark, small_dir)) == expected

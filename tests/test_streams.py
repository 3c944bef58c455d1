"""The streams agree with the same rules applied to the bounded log."""

import os

import pytest
from ridelake.plans import batch_jobs, stream_jobs
from tests.frames import assert_same, spark_rows


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def test_bronze_stream_equals_incremental_load(spark, sf0001):
    got = stream_jobs.bronze_stream_ingest(spark, sf0001)
    want = batch_jobs.bronze_incremental_load(spark, sf0001)
    assert_same(spark_rows(got), spark_rows(want.select(*got.columns)))

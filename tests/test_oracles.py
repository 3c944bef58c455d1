"""Every job with expected-result SQL returns exactly what the SQL returns."""

import pytest

from ridelake.plans import batch_jobs, ingest_jobs, report_jobs, stream_jobs
from ridelake.plans.oracles import oracle_queries
from tests.frames import assert_same, duck_rows, duck_views, spark_rows

JOB_MODULES = (batch_jobs, report_jobs, ingest_jobs, stream_jobs)


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck_views(sf001)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_expected_sql(spark, sf001, con, name):
    got = spark_rows(job(name)(spark, sf001))
    want = duck_rows(con, oracle_queries()[name])
    assert_same(got, want)

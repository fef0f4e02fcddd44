"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from twinrows.plans import jobs
from twinrows.plans.reference_sql import reference_queries

from tests.frames import assert_same_rows

QUERIES = sorted(reference_queries())


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), reference_queries()[name], sf001)


@pytest.mark.parametrize("name", [q for q in QUERIES if q not in ("kernel_density",)])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), reference_queries()[name], odd)

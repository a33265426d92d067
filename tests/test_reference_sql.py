"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from ferry.plans import estate, migration, reference_sql, shared
from tests.compare import assert_same, duck

SQL = reference_sql()


def job(name):
    return next(getattr(jobs, name) for jobs in (estate, shared, migration) if hasattr(jobs, name))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, con, name):
    assert_same(job(name)(spark, sf001), con, SQL[name])

"""The jobs keep their answers on tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ferry.plans import reference_sql
from tests.compare import assert_same, duck
from tests.test_reference_sql import job

SQL = reference_sql()


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_tables(spark, odd, con, name):
    assert_same(job(name)(spark, odd), con, SQL[name])

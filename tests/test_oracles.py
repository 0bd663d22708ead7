"""Every fully determined analysis against its DuckDB statement, on the smallest scale and on
the odd tables (NULLs, repeated rows and repeated keys)."""

import pytest

from tests.compare import assert_same
from tests.oracle_cases import CASES


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)

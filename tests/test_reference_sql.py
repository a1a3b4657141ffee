import pytest

from leadfunnel.plans import jobs, oracles
from tests.compare import duckdb_result, frames_equal

NAMES = sorted(oracles.reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, small_dir, name):
    sql = oracles.reference_sql()[name]
    assert frames_equal(getattr(jobs, name)(spark, small_dir), duckdb_result(small_dir, sql)) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    sql = oracles.reference_sql()[name]
    assert frames_equal(getattr(jobs, name)(spark, odd_dir), duckdb_result(odd_dir, sql)) == []

"""Each job with expected-result SQL returns exactly what the SQL returns."""

import pytest

from compare import compare
from pasarlens import jobs
from pasarlens.oracles import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_expected_sql(spark, tables_dir, name):
    ok, msg = compare(getattr(jobs, name)(spark, tables_dir), tables_dir, ORACLE_SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    ok, msg = compare(getattr(jobs, name)(spark, odd_dir), odd_dir, ORACLE_SQL[name])
    assert ok, msg

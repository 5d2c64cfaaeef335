"""Each query against its expected-result SQL in DuckDB, on two landing folders."""

import pytest

from ordermart import jobs
from ordermart.plans.expected_sql import EXPECTED_SQL
from tests.helpers import data_dir, diff, duckdb_rows, normalized_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_expected_sql(spark, name, folder):
    d = data_dir(folder)
    got = normalized_rows(getattr(jobs, name)(spark, d).collect())
    want = normalized_rows(duckdb_rows(d, EXPECTED_SQL[name]))
    assert got == want, diff(got, want)

"""Check that every job with a reference SQL query returns the same rows as that query in DuckDB."""

import pytest

from millwright.plans.catalog import JOBS
from tests.support import assert_same_rows, get_reference_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(default_result, db, name):
    actual = default_result(name)
    expected = db.sql(get_reference_sql(JOBS[name]))
    assert actual.column_names == expected.columns
    assert_same_rows(zip(*actual.to_pydict().values()), expected)

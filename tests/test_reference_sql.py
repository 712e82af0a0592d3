"""Every job with reference SQL returns the same rows as DuckDB running it,
over the tables with NULLs, repeated rows and repeated keys."""

import pytest

from compare import duckdb_rows, same_rows
from sessionkit.plans import jobs
from sessionkit.plans.reference_sql import reference_sql


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(reference_sql()[name], odd)
    assert df.columns == cols
    ok, msg = same_rows(got, expected)
    assert ok, msg

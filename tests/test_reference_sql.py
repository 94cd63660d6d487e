"""Each job with reference SQL returns exactly the rows the SQL states."""

import pytest
from frames import diff, duckdb_rows

from lotwatch.plans import outcomes, queries
from lotwatch.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    cols, expected = duckdb_rows(sf001, REFERENCE_SQL[name])
    df = getattr(queries if hasattr(queries, name) else outcomes, name)(spark, sf001)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    extra, missing = diff(got, expected, 4)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])

"""Every job with SQL definitions returns exactly the rows that SQL states."""

import pytest

from kpiloom.plans import analytics, history, incident, quality, questions, reports, retail, streams
from kpiloom.plans.sql_definitions import sql_definitions
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {}
for module in (incident, retail, reports, questions, quality, analytics, streams, history):
    for name in sql_definitions():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(sql_definitions()))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql_definitions(spark, request, folder, name):
    if name not in JOBS:
        pytest.skip(f"{name} stages its input outside the library")
    base = request.getfixturevalue(folder)
    job = JOBS[name]
    df = job(spark, base)
    got = df.collect()
    want = duckdb_rows(base, sql_definitions()[name])
    assert [f.name for f in df.schema.fields] == [c for c in df.columns]
    assert_same_rows(got, want)

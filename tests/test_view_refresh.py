"""A published view after a load equals one built anew, and only changed months are written."""

import os

import pytest
from pyspark.sql import functions as F

from kpiloom.plans.common import flat_view
from kpiloom.plans.published import incident_view_refresh, refresh_incident_view
from kpiloom.sources.months import apply_load, read_months, write_months
from kpiloom.sources.tables import Tables
from tests.compare import assert_same_rows

ROWS = "id long, year_month string, amount double"


def files(path) -> dict[str, set]:
    return {month: set(os.listdir(path / month)) for month in os.listdir(path) if "=" in month}


def test_a_load_replaces_the_rows_of_its_keys(spark, tmp_path):
    path = tmp_path / "view"
    before = [(1, "2024-01", 1.0), (2, "2024-01", 2.0), (2, "2024-01", 2.0), (3, "2024-02", None), (4, "2024-03", 4.0), (5, "2024-04", 5.0)]
    write_months(spark.createDataFrame(before, ROWS), str(path))
    stored = files(path)
    # 2 loses a copy, 3 comes again as it was, 4 moves and leaves its month empty, 5 drops out with its month, 6 is new
    new = spark.createDataFrame([(2, "2024-01", 2.0), (3, "2024-02", None), (4, "2024-05", 4.0), (6, "2024-05", 6.0)], ROWS)
    loaded = spark.createDataFrame([(2,), (2,), (3,), (4,), (5,), (6,)], "id long")
    found = {tuple(r) for r in apply_load(str(path), new, loaded, "id").collect()}
    assert found == {("2024-01", 2, 0, 1), ("2024-02", 1, 0, 0), ("2024-03", 0, 0, 1), ("2024-04", 0, 0, 1), ("2024-05", 2, 2, 0)}
    after = {tuple(r) for r in read_months(spark, str(path), new.schema).collect()}
    assert after == {(1, "2024-01", 1.0), (2, "2024-01", 2.0), (3, "2024-02", None), (4, "2024-05", 4.0), (6, "2024-05", 6.0)}
    assert files(path)["year_month=2024-02"] == stored["year_month=2024-02"]
    again = apply_load(str(path), new, loaded, "id").collect()
    assert {(r["added"], r["removed"]) for r in again} == {(0, 0)} and sum(r["view_rows"] for r in again) == 5


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_the_refreshed_view_equals_a_rebuilt_one(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    report = incident_view_refresh(spark, base, out_dir=str(tmp_path)).collect()
    whole = flat_view(spark, base)
    published = read_months(spark, str(tmp_path / "incident_flat"), whole.schema)
    assert_same_rows(published.collect(), whole.collect())
    assert sum(r["view_rows"] for r in report) == whole.count() and sum(r["added"] for r in report) > 0


def test_an_empty_load_and_an_empty_view(spark, sf0001, tmp_path):
    feed, path = Tables(spark, sf0001).fact_incident, str(tmp_path / "incident_flat")
    everything = incident_view_refresh(spark, sf0001, since="1970-01-01T00:00:00Z", out_dir=str(tmp_path))
    assert everything.where(F.col("view_rows") != F.col("added")).isEmpty() and not everything.isEmpty()
    assert refresh_incident_view(spark, sf0001, feed.limit(0), path).where("added + removed > 0").isEmpty()

"""Jobs over a flat view written by month give the same results as over the raw feed, and read fewer months."""

import pytest

from kpiloom.operators.periods import in_months, latest_windows
from kpiloom.plans import incident, reports, retail
from kpiloom.sources.tables import Tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def written(spark, sf0001, tmp_path_factory):
    return incident.write_flat_view(spark, sf0001, str(tmp_path_factory.mktemp("flat")))


@pytest.mark.parametrize("job", [incident.incident_breach_rate_in_range, incident.breach_rate_7day_comparison, incident.incident_count_7day_comparison, incident.zone_breach_rate_comparison])
def test_same_results_from_the_written_view(spark, sf0001, written, job):
    assert_same_rows(job(spark, sf0001, flat=written).collect(), job(spark, sf0001).collect())


def test_only_the_months_asked_for_are_read(written):
    plan = in_months(written, "2025-01-15", "2025-02-03")._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year_month" in filters and "2025-01" in filters and "2025-02" in filters


@pytest.mark.parametrize("job", [reports.kpi_7day_comparisons, reports.kpi_segment_comparisons])
def test_all_comparisons_read_the_last_months_only(spark, sf0001, written, tmp_path, job):
    lines = retail.write_clean_lines(spark, sf0001, str(tmp_path))
    found = job(spark, sf0001, flat=written, lines=lines)
    assert_same_rows(found.collect(), job(spark, sf0001).collect())
    for view, column in ((written, "date"), (lines, "order_date")):
        recent = latest_windows(view, 7, column)[0]
        months = {path.split("year_month=")[1][:7] for (path,) in recent.select("_metadata.file_path").distinct().collect()}
        assert 1 <= len(months) <= 2 and "year_month" in recent._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_zones_of_the_segment_comparison_equal_their_own_job(spark, sf0001):
    zones = reports.kpi_segment_comparisons(spark, sf0001).where("metric = 'sla_breach_rate'").withColumnRenamed("segment", "zone")
    own = incident.zone_breach_rate_comparison(spark, sf0001)
    assert_same_rows(zones.select(own.columns).collect(), own.collect())


def test_comparison_of_an_empty_view_is_empty(spark, sf0001, written):
    assert incident.breach_rate_7day_comparison(spark, sf0001, flat=written.limit(0)).isEmpty()


def test_values_are_released_for_reconciled_projects_only(spark, sf0001, tmp_path):
    known = {(r["project"], r["metric"]): r["value"] for r in reports.facts(spark, sf0001).collect()}
    one = sorted({project for project, _ in known})[0]
    # Made up for the test: one project's figures all reconcile, the other's are all off by half.
    tables = Tables(spark, sf0001)
    rows = [(project, metric, value if project == one else value * 1.5) for (project, metric), value in known.items() if value]
    spark.createDataFrame(rows, "project string, kpi string, expected double").write.parquet(str(tmp_path / "kpi_expectations.parquet"))
    for name in ("fact_incident", "dim_date", "dim_site", "dim_vendortechnology", "retail_lines", "kpi_model"):
        getattr(tables, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    released = reports.released_kpi_values(spark, str(tmp_path)).collect()
    assert {r["project"] for r in released} == {one} and len(released) == sum(project == one for project, _ in known)

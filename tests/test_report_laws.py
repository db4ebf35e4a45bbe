"""Laws that tie the report jobs to each other (findings carry exactly what the standalone jobs compute)."""

import pathlib

import pytest

from kpiloom.plans import incident, questions, reports, retail, streams
from kpiloom.plans.common import flat_view
from kpiloom.sources.storage import work_root
from kpiloom.streaming.ingest import daily_kpis
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incident_findings_carry_values_comparison_and_diagnostics(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = {r.metric: r for r in reports.incident_findings(spark, base).collect()}
    kpis = {r.metric: r for r in incident.incident_kpis(spark, base).collect() if r.value is not None}
    assert list(found) == [m for m in sorted(kpis, key=lambda m: kpis[m].position)]
    for m, r in found.items():
        assert r.value == pytest.approx(kpis[m].value, rel=1e-12)
        assert r.status == ("Descriptive" if m != "sla_breach_rate" else r.status)
        assert r.business_meaning and r.interpretation
    rate = found["sla_breach_rate"]
    assert rate.status == incident.sla_breach_rate_status(spark, base).collect()[0].status
    assert rate.display_value in rate.interpretation
    assert found["customers_impacted"].display_value in found["customers_impacted"].interpretation
    assert found["dispatch_cost"].display_value in found["dispatch_cost"].interpretation
    cmp = incident.breach_rate_7day_comparison(spark, base).collect()
    assert (rate.change_pct, rate.direction) == ((cmp[0].change_pct, cmp[0].direction) if cmp else (None, None))
    order = {"top_state": 0, "top_vendor": 1, "top_fault": 2}
    diags = sorted(incident.incident_breach_diagnostics(spark, base).collect(), key=lambda r: (order[r.diagnostic], r.rank))
    assert [(d.diagnostic, d.rank, d.category, d.display) for d in rate.diagnostics] == [
        (d.diagnostic, d.rank, d.category, d.display) for d in diags
    ]
    assert all(found[m].diagnostics is None for m in found if m != "sla_breach_rate")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retail_findings_carry_rankings_and_headline(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = {r.metric: r for r in reports.retail_findings(spark, base).collect()}
    order = ["top_sales_market", "top_profit_category", "bottom_profit_subcategory", "top_shipping_cost_ship_mode"]
    diags = sorted(retail.retail_diagnostics(spark, base).collect(), key=lambda r: (order.index(r.diagnostic), r.rank))
    want = [(d.diagnostic, d.rank, d.category, d.display) for d in diags]
    for m, r in found.items():
        if m in ("sales", "profit", "shipping_cost"):
            assert [(d.diagnostic, d.rank, d.category, d.display) for d in r.diagnostics] == want
        else:
            assert r.diagnostics is None
        assert r.status == "Descriptive"
    headline = retail.lowest_profit_subcategory_headline(spark, base).collect()[0].headline
    assert found["sales"].headline == headline
    assert all(found[m].headline is None for m in found if m != "sales")


def test_prioritized_findings_classes(spark, sf001):
    got = reports.prioritized_findings(spark, sf001).collect()
    by_project = {}
    for r in got:
        by_project.setdefault(r.project, []).append(r)
    for rows in by_project.values():
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
        classes = [r.priority_class for r in sorted(rows, key=lambda r: r.rank)]
        assert classes == sorted(classes)
    tele = {r.metric: r.priority_class for r in by_project["Telecom Service Assurance"]}
    assert tele["sla_breach_rate"] in (1, 3)
    assert tele["total_cost"] == 4 and tele["incident_count"] == 5


def test_threshold_status_labels(spark, sf001):
    got = {r.metric: r for r in reports.kpi_threshold_status(spark, sf001).collect()}
    assert got["sales"].status == "Not Configured"
    assert got["sla_breach_rate"].status in ("Good", "Warning", "Critical")
    assert all(r.metric in r.finding and r.status in r.finding for r in got.values())


def test_evidence_sheet_covers_every_request(spark, sf001):
    sheet = reports.evidence_sheet(spark, sf001).collect()
    results = reports.report_metric_results(spark, sf001).collect()
    assert len(sheet) == len(results)
    for r in sheet:
        assert (r.unavailable is None) == bool(r.available)
        assert r.start_date is not None and r.version == "1.0"


def test_brief_run_gate(spark, sf001):
    opened = reports.incident_brief_run(spark, sf001).collect()
    assert_same_rows(opened, reports.incident_scorecard(spark, sf001).collect())
    bad = spark.createDataFrame([("Telecom Service Assurance", "incident_count", -1.0)], "project string, kpi string, expected double")
    assert reports.incident_brief_run(spark, sf001, bad).collect() == []
    other = spark.createDataFrame([("Retail Sales Analytics", "sales", -1.0)], "project string, kpi string, expected double")
    assert len(reports.incident_brief_run(spark, sf001, other).collect()) == 7


def test_closed_gate_writes_nothing_and_open_gate_writes_both_tables(spark, sf0001, tmp_path):
    shared = pathlib.Path(work_root(spark).removeprefix("file:"))
    for run, name, project, kpi in (
        (reports.incident_brief_run, "incident", "Telecom Service Assurance", "incident_count"),
        (reports.retail_brief_run, "retail", "Retail Sales Analytics", "sales"),
    ):
        wrong = spark.createDataFrame([(project, kpi, -1.0)], "project string, kpi string, expected double")
        before = set(shared.rglob("*.parquet"))
        assert run(spark, sf0001, wrong, str(tmp_path / name)).isEmpty()
        assert set(shared.rglob("*.parquet")) == before and not (tmp_path / name).exists()
        opened = run(spark, sf0001, None, str(tmp_path / name)).collect()
        assert spark.read.parquet(str(tmp_path / name / f"{name}_scorecard")).count() == len(opened) > 0
        assert spark.read.parquet(str(tmp_path / name / f"{name}_evidence_sheet")).count() >= len(opened)


def test_streamed_tables_equal_batch_on_odd_rows(spark, odd):
    assert_same_rows(streams.incident_stream_ingest(spark, odd).collect(), incident.incident_current_upsert(spark, odd).collect())
    assert_same_rows(streams.stream_daily_incident_kpis(spark, odd).collect(), daily_kpis(flat_view(spark, odd)).collect())
    routed = questions.routed_questions(spark, odd).select("question_id", "asked_at", "project", "kpis", "routed")
    assert_same_rows(streams.stream_question_routing(spark, odd).collect(), routed.collect())


def test_written_flat_view_equals_the_lazy_one(spark, odd):
    import tempfile

    out = tempfile.mkdtemp(prefix="kpiloom-flat-")
    written = incident.write_flat_view(spark, odd, out)
    assert written.columns == flat_view(spark, odd).columns
    assert_same_rows(written.collect(), flat_view(spark, odd).collect())

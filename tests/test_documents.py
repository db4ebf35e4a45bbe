"""Documents written from invented evidence, and the laws between documents, scorecards and evidence."""

import re

import pytest

from kpiloom.operators.documents import TOO_FEW, report_texts
from kpiloom.plans import incident, reports
from tests.compare import assert_same_rows

EVIDENCE = (
    "report_id long, position int, project string, version string, start_date string, end_date string, kpi string, display_value string, status string, business_meaning string, "
    "interpretation string, headline string, diagnostics array<struct<diagnostic:string,rank:int,category:string,display:string>>, previous string, current string, change_pct double, direction string, unavailable string"
)
HEADINGS = ["Executive Summary", "Operational Performance", "Financial Performance", "Business Implications", "Recommendations"]


def test_a_document_says_what_its_evidence_says(spark):
    def request(report, position, kpi, value=None, status="Descriptive", ranked=None, weeks=(None, None)):
        facts = (value, status, "Meaning.", "Reading.", None, ranked, *weeks, None, "Increase" if weeks[0] else None, None) if value else (None,) * 10 + (f"Unavailable: Unknown KPI: '{kpi}'",)
        return (report, position, "Shop", "2", "2024-01-01", "2024-02-01", kpi, *facts)

    late = request(1, 2, "late", "12.00%", "Critical", [("top", 1, None, "50.00%"), ("top", 2, "b", "4.00%")], ("9.00%", "12.00%"))
    rows = [request(1, 10, "cost", "$5.00"), late, request(1, 3, "ghost"), (*late[:1], 4, *late[2:]), request(2, 1, "ghost"), request(2, 2, "ghoul"), request(2, 3, "cost", "$5.00")]
    model = spark.createDataFrame([("Shop", "late", "Late Share", "percent"), ("Shop", "cost", "Cost", "currency")], "project string, kpi string, label string, display_format string")
    first, second = report_texts(spark.createDataFrame(rows, EVIDENCE), model).orderBy("report_id").collect()
    head = "## Executive KPI Scorecard\n\n| KPI | Value | Status |\n|---|---:|---|\n"
    assert first["sufficient"] and first["scorecard"] == head + "| Late Share | 12.00% | Critical |\n| Late Share | 12.00% | Critical |\n| Cost | $5.00 | Descriptive |"
    assert first["document"] == first["scorecard"] + (
        "\n\nProject: Shop\nModel version: 2\nReporting period: 2024-01-01 to 2024-02-01"
        "\n\n- Unavailable: Unknown KPI: 'ghost'"
        "\n\n## Executive Summary\n\n- Late Share: 12.00% (Critical)"
        "\n\n## Operational Performance\n\n- Late Share: 12.00%. Reading. Latest week 12.00%, the week before 9.00%."
        "\n\n## Financial Performance\n\n- Cost: $5.00. Reading."
        "\n\n## Business Implications\n\n- Late Share is led by unnamed (50.00%)."
        "\n\n## Recommendations\n\n- Bring Late Share back within its threshold."
    )
    assert tuple(second)[2:] == (False, head + "| Cost | $5.00 | Descriptive |", head + "| Cost | $5.00 | Descriptive |\n\n" + TOO_FEW)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_evidence_columns_agree_with_other_jobs(spark, request, folder):
    base = request.getfixturevalue(folder)
    sheet = reports.evidence_sheet_columns(spark, base)
    rows = sheet.collect()
    results = reports.report_metric_results(spark, base)
    assert_same_rows([r[:] for r in sheet.select("report_id", "position", "project", "kpi", "display_value", "status").collect()], [r[:] for r in results.select("report_id", "position", "project", "kpi", "display_value", "status").collect()])
    facts = {(r["project"], r["kpi"], str(r[7:])) for r in rows}
    assert len({f[:2] for f in facts}) == len(facts)
    weeks = incident.breach_rate_7day_comparison(spark, base).first()
    breach = next(r for r in rows if r["kpi"] == "sla_breach_rate" and r["unavailable"] is None)
    assert len(breach["diagnostics"]) == 9 and (weeks is None or (breach["previous"], breach["current"], breach["change_pct"]) == (f"{weeks['previous']:.2%}", f"{weeks['current']:.2%}", weeks["change_pct"]))


def test_documents_use_verified_figures_only(spark, sf0001, tmp_path):
    shown: dict = {}
    for r in reports.evidence_sheet_columns(spark, sf0001).collect():
        shown[r["report_id"], r["project"]] = shown.get((r["report_id"], r["project"]), "") + str(tuple(r))
    found = reports.report_documents(spark, sf0001, out_dir=str(tmp_path)).collect()
    assert {(r["report_id"], r["project"]) for r in found} == set(shown)
    for r in found:
        brief = r["document"][len(r["scorecard"]):]
        assert r["document"].startswith(r["scorecard"]) and re.findall("^## (.*)$", brief, re.M) == (HEADINGS if r["sufficient"] else [])
        assert all(figure in shown[r["report_id"], r["project"]] for figure in re.findall(r"₹?\d[\d,]*\.\d+%?", brief))


def test_a_project_whose_figures_are_off_gets_no_document(spark, sf0001, tmp_path):
    off = spark.createDataFrame([(reports.TELECOM, "incident_count", 1.0)], "project string, kpi string, expected double")
    assert {r["project"] for r in reports.report_documents(spark, sf0001, off, str(tmp_path)).select("project").distinct().collect()} == {reports.RETAIL}

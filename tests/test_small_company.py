"""Whole jobs over a company of four incidents and four order lines, invented so that every answer can be worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiloom.functions.formats import display_text
from kpiloom.model import RETAIL, TELECOM
from kpiloom.operators.star import FLAT_COLUMNS
from kpiloom.plans import incident, questions, reports, retail
from kpiloom.sources.schemas import TABLE_SCHEMAS
from kpiloom.sources.tables import Tables

TABLES = {
    "dim_date": (("date_id", "date", "year_month"), [(20240101, dt.date(2024, 1, 1), "2024-01"), (20240108, dt.date(2024, 1, 8), "2024-01")]),
    "dim_site": (("site_id", "zone", "state_ut"), [(1, "North", "Goa"), (2, "North", "Kerala"), (3, "South", "Punjab")]),
    "dim_vendortechnology": (("vendortech_id", "vendor"), [(1, "Acme"), (2, "Bolt")]),
    "fact_incident": (
        ("incident_id", "date_id", "site_id", "vendortech_id", "severity", "resolution_minutes", "sla_breach", "fault_category", "dispatch_cost", "estimated_service_impact_cost", "estimated_total_incident_cost", "dispatch_required", "repeat_fault", "escalation"),
        [
            (1, 20240101, 1, 1, "High", 100.0, "Yes", "Power", 10, 20, 100, "Yes", "No", "YES "),
            (2, 20240101, 1, 2, "high ", 50.0, "no", "Power", None, 30, 100, "No", "Yes", "No"),
            (3, 20240108, 2, 2, "Low", 30.0, "yes", "Fibre", 30, 0, 200, "No", "No", "No"),
            (4, 20240108, 3, 2, "Low", 10.0, "No", "Fibre", 0, 50, 100, "no", "no", "no"),
            (5, 20240108, 9, 2, "Low", 999.0, "Yes", "Fibre", 999, 999, 999, "Yes", "Yes", "Yes"),  # no such site
        ],
    ),
    "retail_lines": (
        ("line_id", "order_id", "order_date", "market", "category", "sub_category", "ship_mode", "sales", "profit", "shipping_cost"),
        [
            (1, "a", "01-02-2024", "EU", "Paper", "Pens", "Air", 100, 10, 5),
            (2, "a", "01-02-2024", "EU", "Paper", "Ink", "Sea", 50, -30, None),
            (3, "b", "29-02-2024", "US", "Tech", "Phones", "Air", 200, -5, 7),
            (4, "c", "05-02-2024", "US", "Tech", "Phones", "Sea", 10, None, 1),
            (5, "d", "30-02-2024", "US", "Tech", "Phones", "Sea", 999, 999, 999),  # no such day
        ],
    ),
    "report_requests": (("report_id", "position", "project", "kpi"), [(1, 1, TELECOM, "total_cost"), (1, 2, TELECOM, "customers_impacted"), (1, 3, TELECOM, "sla_breach_rate"), (1, 4, TELECOM, "ghost"), (2, 1, RETAIL, None)]),
    "questions": (("question_id", "asked_at", "project", "question"), [(1, dt.datetime(2024, 3, 1), TELECOM, " What is our TOTAL COST? "), (2, dt.datetime(2024, 3, 1), TELECOM, "Hello"), (3, dt.datetime(2024, 3, 1), None, "total cost")]),
}


@pytest.fixture(scope="module")
def company(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("company"))
    for name, (columns, rows) in TABLES.items():
        schema = TABLE_SCHEMAS[name]
        money = {f.name for f in schema.fields if f.dataType.typeName() == "decimal"}
        filled = [{c: Decimal(v) if c in money and v is not None else v for c, v in zip(columns, row, strict=True)} for row in rows]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in filled], schema).write.parquet(f"{base}/{name}.parquet")
    Tables(spark, sf0001).kpi_model.write.parquet(f"{base}/kpi_model.parquet")
    return base


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_flat_view_has_its_columns_and_known_sites_only(spark, company):
    view = incident.incident_flat_view(spark, company)
    assert view.columns == FLAT_COLUMNS and {r["incident_id"] for r in view.collect()} == {1, 2, 3, 4}
    assert set(rows(reports.reporting_periods(spark, company))) == {(TELECOM, "2024-01-01", "2024-01-08"), (RETAIL, "2024-02-01", "2024-02-29")}


def test_shares_rates_and_weeks(spark, company):
    assert rows(incident.kpi_cost_shares(spark, company)) == [(500.0, 0.08, 0.2)]
    assert rows(incident.kpi_flag_rates(spark, company)) == [(0.25, 0.25, 0.25)]
    weeks = incident.incident_weekly_series(spark, company).select("week_start", "incident_count", "sla_breach_rate", "avg_resolution_time", "total_cost", "cost_per_incident")
    assert set(rows(weeks)) == {(dt.date(2024, 1, 1), 2, 0.5, 75.0, 200.0, 100.0), (dt.date(2024, 1, 8), 2, 0.5, 20.0, 300.0, 150.0)}


def test_zones_against_their_mix_of_severities(spark, company):  # high ones take 75 minutes on average, low ones 20
    found = {r[0]: r[1:] for r in rows(incident.resolution_vs_severity_baseline(spark, company))}
    assert found == {"North": (3, 60.0, pytest.approx(170 / 3), pytest.approx(180 / 170)), "South": (1, 10.0, 20.0, 0.5)}


def test_rankings_and_headline(spark, company):
    places = {(r["diagnostic"], r["rank"]): (r["category"], r["display"]) for r in incident.incident_breach_diagnostics(spark, company).collect()}
    assert places == {
        ("top_state", 1): ("Kerala", "100.00%"),
        ("top_state", 2): ("Goa", "50.00%"),
        ("top_state", 3): ("Punjab", "0.00%"),
        ("top_vendor", 1): ("Acme", "100.00%"),
        ("top_vendor", 2): ("Bolt", "33.33%"),
        ("top_fault", 1): ("Fibre", "50.00%"),
        ("top_fault", 2): ("Power", "50.00%"),
    }
    places = {(r["diagnostic"], r["rank"]): (r["category"], r["value"]) for r in retail.retail_diagnostics(spark, company).collect()}
    assert places == {
        ("top_sales_market", 1): ("US", 210.0),
        ("top_sales_market", 2): ("EU", 150.0),
        ("top_profit_category", 1): ("Tech", -5.0),
        ("top_profit_category", 2): ("Paper", -20.0),
        ("bottom_profit_subcategory", 1): ("Ink", -30.0),
        ("bottom_profit_subcategory", 2): ("Phones", -5.0),
        ("bottom_profit_subcategory", 3): ("Pens", 10.0),
        ("top_shipping_cost_ship_mode", 1): ("Air", 12.0),
        ("top_shipping_cost_ship_mode", 2): ("Sea", 1.0),
    }
    assert rows(retail.lowest_profit_subcategory_headline(spark, company)) == [("Lowest Profit Subcategory: Ink (-₹30.00)",)]


def test_reports_and_evidence(spark, company):
    labels = {r["kpi"]: r["label"] for r in Tables(spark, company).kpi_model.collect()}
    assert rows(reports.report_scorecards(spark, company)) == [(1, 1, labels["total_cost"], "₹500.00", "Descriptive"), (1, 3, labels["sla_breach_rate"], "50.00%", "Critical")]
    assert set(rows(reports.report_coverage(spark, company))) == {(1, 4, 2, 0.5, True), (2, 1, 0, 0.0, False)}
    sheet = {(r["report_id"], r["position"]): r.asDict() for r in reports.evidence_sheet(spark, company).collect()}
    breach = sheet[1, 3]
    assert breach.pop("business_meaning") and "50.00%" in breach.pop("interpretation")
    ranked = "top_state #1: Kerala (100.00%); top_state #2: Goa (50.00%); top_state #3: Punjab (0.00%); top_vendor #1: Acme (100.00%); top_vendor #2: Bolt (33.33%); top_fault #1: Fibre (50.00%); top_fault #2: Power (50.00%)"
    assert tuple(breach.values()) == (1, 3, TELECOM, "1.0", "2024-01-01", "2024-01-08", "sla_breach_rate", True, 0.5, "50.00%", "Critical", None, ranked, "Stable (0.00% vs previous period)", None)
    reasons = {key: row["unavailable"] for key, row in sheet.items() if not row["available"]}
    assert reasons == {(1, 2): "Unavailable: No data available for this KPI.", (1, 4): "Unavailable: Unknown KPI: 'ghost'", (2, 1): "Unavailable: Unknown KPI: None"}


def test_answers(spark, company):
    found = set(rows(questions.question_answer_evidence(spark, company)))
    nothing = (None,) * 7
    assert found == {(1, True, 1, "total_cost", 500.0, "₹500.00", "Descriptive", "2024-01-01", "2024-01-08"), (2, False, *nothing), (3, False, *nothing)}


def test_a_value_without_a_known_format_is_shown_plainly(spark):
    assert rows(spark.range(1).select(display_text(F.lit(2.5), "volts"), display_text(F.lit(2.5), F.lit(None).cast("string")))) == [("2.5", "2.5")]

"""Hand-built edge cases of the operators, on small rows made up for each test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.functions.formats import display_text
from kpiloom.functions.routing import ROUTING_RULES, routed_kpis
from kpiloom.functions.rules import change_pct, lower_is_better_grade, trend_direction, yes_flag
from kpiloom.model import RETAIL, TELECOM, KpiModel, ModelError, ProjectSettings
from kpiloom.operators.current import latest_versions, merge_latest
from kpiloom.operators.kpis import kpi_table, kpi_values
from kpiloom.operators.periods import rolling_rate_comparison, window_comparison
from kpiloom.operators.reports import is_close, metric_results, reconcile
from kpiloom.operators.retail import parse_order_date

SETTINGS = {"p": ProjectSettings(date_column="d", grain="order_id", dimensions=("cat",))}


def model(*kpis):
    rows = [dict(project="p", position=i + 1, **k) for i, k in enumerate(kpis)]
    return KpiModel.from_rows(rows, SETTINGS).project("p")


def test_yes_flag(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), ("No",), (None,), ("No ",), (" YES ",), ("yes\t\n",), ("y e s",)], "x string")
    got = [r[0] for r in df.select(yes_flag(F.col("x"))).collect()]
    assert got == [1, 1, 0, 0, 0, 1, 1, 0]


def test_each_simple_kpi_type_by_hand(spark):
    df = spark.createDataFrame(
        [(11, 7.5, 1, "n"), (12, None, 0, "n"), (13, 4.5, 1, "s"), (14, 12.0, None, "s"), (15, 0.0, 1, None)],
        "ticket bigint, hours double, urgent int, area string",
    )
    p = model(
        dict(kpi="tickets", kpi_type="count"),
        dict(kpi="hours_spent", kpi_type="sum", column_name="hours"),
        dict(kpi="mean_hours", kpi_type="average", column_name="hours"),
        dict(kpi="urgent_share", kpi_type="rate", column_name="urgent"),
    )
    got = {r.metric: r.value for r in kpi_values(df.where("urgent is not null"), p).collect()}
    assert got == {"tickets": 4.0, "hours_spent": 12.0, "mean_hours": 4.0, "urgent_share": 0.75}


def test_empty_input_counts_zero_and_nulls(spark):
    df = spark.createDataFrame([], "order_id string, sales decimal(12,2), profit decimal(12,2)")
    p = model(
        dict(kpi="orders", kpi_type="count"),
        dict(kpi="sales", kpi_type="sum", column_name="sales"),
        dict(kpi="avg_sales", kpi_type="average", column_name="sales"),
        dict(kpi="margin", kpi_type="calculated", formula="profit / sales"),
        dict(kpi="aov", kpi_type="calculated", formula="sales / order_id"),
    )
    got = {r.metric: r.value for r in kpi_values(df, p).collect()}
    assert got == {"orders": 0.0, "sales": None, "avg_sales": None, "margin": None, "aov": None}


def test_ratio_zero_denominator_and_grain_count(spark):
    df = spark.createDataFrame(
        [("A", 10.0, 5.0), ("A", 20.0, -5.0), ("B", 30.0, 0.0)], "order_id string, sales double, profit double"
    )
    p = model(
        dict(kpi="aov", kpi_type="calculated", formula="sales / order_id"),
        dict(kpi="inverse", kpi_type="calculated", formula="sales / profit"),
    )
    got = {r.metric: r.value for r in kpi_values(df, p).collect()}
    assert got["aov"] == 20.0
    assert got["inverse"] is None


def test_kpi_over_kpi_divides_by_all_rows(spark):
    df = spark.createDataFrame([(10.0,), (None,)], "cost double")
    p = model(
        dict(kpi="n", kpi_type="count"),
        dict(kpi="total", kpi_type="sum", column_name="cost"),
        dict(kpi="avg_cost", kpi_type="average", column_name="cost"),
        dict(kpi="per", kpi_type="calculated", formula="total / n"),
    )
    got = {r.metric: r.value for r in kpi_values(df, p).collect()}
    assert got["per"] == 5.0 and got["avg_cost"] == 10.0


def test_model_rejects_malformed_definitions():
    with pytest.raises(ModelError):
        model(dict(kpi="x", kpi_type="median", column_name="c"))
    with pytest.raises(ModelError):
        model(dict(kpi="x", kpi_type="sum"))
    with pytest.raises(ModelError):
        model(dict(kpi="x", kpi_type="calculated", formula="a / b / c"))
    with pytest.raises(ModelError):
        model(dict(kpi="x", kpi_type="calculated"))


def test_missing_column_is_an_error_row_not_a_failure(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    p = model(dict(kpi="ok", kpi_type="sum", column_name="a"), dict(kpi="bad", kpi_type="sum", column_name="zzz"))
    got = {r.metric: r.value for r in kpi_values(df, p).collect()}
    assert got == {"ok": 1.0, "bad": None}


def _days(spark, offsets, last=dt.date(2024, 3, 31)):
    return spark.createDataFrame([(last - dt.timedelta(days=o), 1) for o in offsets], "d date, flag int")


def test_window_edges(spark):
    p = model(dict(kpi="n", kpi_type="count"))
    df = _days(spark, [0, 6, 7, 13, 14, 14])
    row = window_comparison(df, p, days=7, date_column="d").collect()[0]
    assert (row.current, row.previous, row.change_pct, row.direction) == (2.0, 2.0, 0.0, "Stable")


def test_window_no_row_when_previous_empty_or_input_empty(spark):
    p = model(dict(kpi="n", kpi_type="count"))
    assert window_comparison(_days(spark, [0, 1]), p, days=7, date_column="d").count() == 0
    empty = spark.createDataFrame([], "d date, flag int")
    assert window_comparison(empty, p, days=7, date_column="d").count() == 0


def test_trend_direction_boundaries(spark):
    df = spark.createDataFrame([(100.5, 100.0), (101.0, 100.0), (5.0, 0.0), (-50.0, -100.0)], "c double, p double")
    rows = df.select(trend_direction(change_pct(F.col("c"), F.col("p"))).alias("d")).collect()
    assert [r.d for r in rows] == ["Stable", "Increase", None, "Decrease"]


def test_grading_boundaries(spark):
    df = spark.createDataFrame([(0.06,), (0.0601,), (0.10,), (0.1001,), (None,)], "v double")
    got = [r[0] for r in df.select(lower_is_better_grade(F.col("v"), F.lit(0.06), F.lit(0.10))).collect()]
    assert got == ["Good", "Warning", "Warning", "Critical", None]


def test_display_rounding(spark):
    df = spark.createDataFrame(
        [(2.675, "currency"), (-64083.55, "currency"), (1248.84, "minutes"), (12.5, "percent"), (25000.0, "integer"), (4.925, "days"), (None, "integer")],
        "v double, f string",
    )
    got = [r[0] for r in df.select(display_text(F.col("v"), F.col("f"))).collect()]
    assert got == ["₹2.67", "-₹64,083.55", "1248.84 minutes", "1250.00%", "25,000", f"{4.925:.2f} days", None]


def test_reconciliation_outcomes(spark):
    facts = spark.createDataFrame(
        [("p", "a", 1000000.5), ("p", "b", 1000002.0), ("p", "c", None), ("p", "d", 3.0)], "project string, metric string, value double"
    )
    expected = spark.createDataFrame(
        [("p", "a", 1000000.0), ("p", "b", 1000000.0), ("p", "c", 1.0), ("p", "zz", 1.0), ("p", "d", None)],
        "project string, kpi string, expected double",
    )
    got = {r.kpi: (r.passed, r.reason) for r in reconcile(expected, facts).collect()}
    assert got == {
        "a": (True, None),
        "b": (False, "Value does not match ground truth"),
        "c": (False, "No data returned"),
        "zz": (False, "Calculation failed: Unknown KPI: 'zz'"),
        "d": (False, "No expected value"),
    }


def test_is_close_nan_and_infinity(spark):
    df = spark.createDataFrame(
        [(float("nan"), float("nan")), (float("inf"), float("inf")), (float("inf"), 1.0), (0.0, 1e-10)], "a double, e double"
    )
    assert [r[0] for r in df.select(is_close(F.col("a"), F.col("e"))).collect()] == [False, True, False, True]


def test_metric_results_errors(spark):
    facts = spark.createDataFrame(
        [("p", "a", 1.0, "1", "Descriptive"), ("p", "n", None, None, None)],
        "project string, metric string, value double, display_value string, status string",
    )
    req = spark.createDataFrame(
        [(1, 1, "p", "a"), (1, 2, "p", "A"), (1, 3, "p", None), (1, 4, "p", "n"), (1, 5, "q", "a")],
        "report_id bigint, position int, project string, kpi string",
    )
    got = {r.position: (r.success, r.error) for r in metric_results(req, facts).collect()}
    assert got == {
        1: (True, None),
        2: (False, "Unknown KPI: 'A'"),
        3: (False, "Unknown KPI: None"),
        4: (False, "No data available for this KPI."),
        5: (False, "Unknown KPI: 'a'"),
    }


def _route(spark, project, questions):
    kpis = {
        RETAIL: ["sales", "profit", "profit_margin", "average_order_value", "orders", "quantity", "avg_shipping_days", "shipping_cost"],
        TELECOM: ["incident_count", "sla_breach_rate", "avg_resolution_time", "total_cost", "dispatch_cost", "customers_impacted", "cost_per_incident"],
    }[project]
    df = spark.createDataFrame([(q,) for q in questions], "question string")
    return [r[0] for r in df.select(routed_kpis(F.col("question"), ROUTING_RULES[project], kpis)).collect()]


def test_routing_laws(spark):
    assert _route(spark, RETAIL, ["Sales and profit margin?", "How many orders?", "SALES", None, ""]) == [
        ["profit_margin"], [], ["sales"], [], []
    ]
    assert _route(spark, TELECOM, ["How many incidents breached SLA?", "What is our goal?", "Customer count?", "Customer impact?"]) == [
        ["incident_count"], ["sla_breach_rate"], [], ["customers_impacted"]
    ]
    assert len(_route(spark, TELECOM, ["Give me a SUMMARY"])[0]) == 7


def test_order_date_parsing(spark):
    df = spark.createDataFrame([("31-02-2024",), (None,), ("2024/01/02",), ("01-01-2024",), ("1-01-2024",), ("29-02-2024",)], "s string")
    got = [r[0] for r in df.select(parse_order_date(F.col("s"))).collect()]
    assert got == [None, None, None, dt.date(2024, 1, 1), None, dt.date(2024, 2, 29)]


def test_merge_is_order_independent_and_idempotent(spark):
    schema = "incident_id bigint, v string, load_ts timestamp"
    t = dt.datetime
    old = spark.createDataFrame([(1, "old", t(2024, 1, 1)), (2, "only", t(2024, 1, 1))], schema)
    new = spark.createDataFrame([(1, "new", t(2024, 1, 5)), (1, "new", t(2024, 1, 5))], schema)
    once = latest_versions(old.unionByName(new))
    forward = merge_latest(merge_latest(spark.createDataFrame([], schema), old), new)
    backward = merge_latest(merge_latest(spark.createDataFrame([], schema), new), old)
    again = merge_latest(forward, new)
    for df in (forward, backward, again):
        assert sorted(df.collect()) == sorted(once.collect())
    assert {r.incident_id: r.v for r in once.collect()} == {1: "new", 2: "only"}


def test_rolling_includes_days_without_rows(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 1), 0), (dt.date(2024, 1, 10), 1)], "d date, flag int"
    )
    rows = rolling_rate_comparison(df, "d", "flag").orderBy("day").collect()
    assert len(rows) == 10
    assert rows[4].current_rows == 2 and rows[4].current_rate == 0.5
    assert rows[7].current_rows == 0 and rows[7].current_rate is None and rows[7].previous_rows == 2
    assert rows[9].current_rows == 1 and rows[9].previous_rows == 2 and rows[9].direction == "Increase"


def test_segments_sum_to_total(spark, sf001):
    from kpiloom.plans.common import flat_view, telecom

    flat = flat_view(spark, sf001)
    p = telecom(spark, sf001)
    total = kpi_table(flat, p).collect()[0]
    by_zone = kpi_table(flat, p, by=["zone"]).collect()
    assert sum(r.incident_count for r in by_zone) == total.incident_count
    assert abs(sum(r.total_cost for r in by_zone) - total.total_cost) < 1e-3
    again = kpi_table(flat.repartition(3, "site_id"), p).collect()[0]
    assert again.incident_count == total.incident_count and abs(again.total_cost - total.total_cost) < 1e-6


def test_strict_check_names_undeclared_columns(spark):
    from kpiloom.operators.kpis import check_kpis

    df = spark.createDataFrame([(1.0,)], "mileage double")
    good = model(dict(kpi="distance", kpi_type="sum", column_name="mileage"))
    check_kpis(good, df.schema)
    bad = model(dict(kpi="distance", kpi_type="sum", column_name="odometer"))
    with pytest.raises(ModelError, match="odometer"):
        check_kpis(bad, df.schema)


def test_threshold_status_labels_for_missing_and_unsupported_rules(spark):
    from kpiloom.functions.rules import report_status, threshold_status

    df = spark.createDataFrame(
        [
            (0.05, "lower_is_better", 0.06, 0.10),
            (0.05, "higher_is_better", 0.06, 0.10),
            (0.05, None, None, None),
            (None, "lower_is_better", 0.06, 0.10),
        ],
        "v double, d string, g double, w double",
    )
    args = (F.col("v"), F.col("d"), F.col("g"), F.col("w"))
    rows = df.select(threshold_status(*args).alias("t"), report_status(*args).alias("r")).collect()
    assert [r.t for r in rows] == ["Good", "Invalid Rule", "Not Configured", None]
    assert [r.r for r in rows] == ["Good", "Invalid Rule", "Descriptive", None]


def test_segmented_comparison_on_empty_and_partial_input(spark):
    p = model(dict(kpi="n", kpi_type="count"))
    empty = spark.createDataFrame([], "d date, seg string, flag int")
    assert window_comparison(empty, p, days=7, by=["seg"], date_column="d").count() == 0
    last = dt.date(2024, 3, 31)
    rows = [(last, "a", 1), (last - dt.timedelta(days=8), "a", 1), (last, "b", 1)]
    df = spark.createDataFrame(rows, "d date, seg string, flag int")
    got = {r.seg: (r.current, r.previous) for r in window_comparison(df, p, days=7, by=["seg"], date_column="d").collect()}
    assert got == {"a": (1.0, 1.0)}


def test_withhold_closed_keeps_only_open_projects(spark):
    from kpiloom.operators.reports import withhold_closed

    gate = spark.createDataFrame([("p", True), ("q", False)], "project string, open boolean")
    rows = spark.createDataFrame([("p", 1), ("q", 2), ("r", 3)], "project string, v int")
    assert [r.v for r in withhold_closed(rows, gate).collect()] == [1]


def test_flat_view_drops_unknown_keys_and_repeats_doubled_ones(spark):
    from kpiloom.operators.star import flat_incident_view
    from kpiloom.sources.schemas import TABLE_SCHEMAS

    def table(name, *rows):
        schema = TABLE_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)

    def incident(i, **keys):
        return {"incident_id": i, "date_id": 20240105, "site_id": 1, "vendortech_id": 1, "sla_breach": "Yes", **keys}

    facts = table("fact_incident", incident(1), incident(2, site_id=2), incident(3, site_id=None), incident(4, date_id=20990101), incident(5, vendortech_id=99))
    dates = table("dim_date", {"date_id": 20240105, "date": dt.date(2024, 1, 5), "year_month": "2024-01"})
    sites = table("dim_site", {"site_id": 1, "zone": "North"}, {"site_id": 2, "zone": "South"}, {"site_id": 2, "zone": "South"})
    vendors = table("dim_vendortechnology", {"vendortech_id": 1, "vendor": "Invented"})
    flat = flat_incident_view(facts, dates, sites, vendors)
    assert sorted((r["incident_id"], r["zone"]) for r in flat.collect()) == [(1, "North"), (2, "South"), (2, "South")]

"""Comparisons of like with like and of year with year, on small invented rows with answers worked out by hand."""

import datetime as dt
from math import sqrt

import pytest

from kpiloom.model import Kpi, Project, ProjectSettings
from kpiloom.operators.likeness import like_for_like
from kpiloom.operators.periods import window_comparison
from kpiloom.operators.retail import profit_bridge
from kpiloom.plans.history import vendor_like_for_like
from kpiloom.plans.retail import retail_profit_bridge

LAST = dt.date(2024, 12, 30)


def ago(days: int) -> dt.date:
    return LAST - dt.timedelta(days=days)


def test_members_are_compared_on_like_rows(spark):
    rows = [("a", 1, None, 1)] * 3 + [("a", 1, None, 0)] + [("b", 1, None, 1), ("b", 1, None, 0)]  # a NULL is like a NULL
    rows += [("a", 2, "x", 1)] * 5 + [("c", 3, "x", 0)]  # nobody else has such rows
    rows += [("b", 4, "x", 0), ("d", 4, "x", 0)]  # nothing to be explained by chance
    found = {r[0]: tuple(r)[1:] for r in like_for_like(spark.createDataFrame(rows, "who string, fault int, level string, late int"), "who", ["fault", "level"], "late").collect()}
    assert found["a"] == (9, 4, 0.75, 0.5, round((3 - 2) / sqrt(4 * 0.25), 6))
    assert found["b"] == (3, 3, pytest.approx(1 / 3), pytest.approx(0.5), round((1 - 1.5) / sqrt(2 * 0.1875), 6))
    assert found["c"] == (1, 0, None, None, None)
    assert found["d"] == (1, 1, 0.0, 0.0, None)


def test_profit_changes_by_volume_mix_and_margin(spark):
    rows = [
        ("EU", "Pens", ago(0), 300, 60),
        ("EU", "Pens", ago(364), 0, None),
        ("EU", "Pens", ago(365), 100, 10),
        ("EU", "Ink", ago(729), 100, -20),
        ("US", "Pens", ago(5), 100, 7),  # new this year
        ("US", "Ink", ago(730), 999, 999),  # too old
    ]
    lines = spark.createDataFrame(rows, "market string, sub_category string, order_date date, sales int, profit int")
    found = {r[:2]: tuple(r)[2:] for r in profit_bridge(lines, LAST).collect()}
    assert found == {  # all sales doubled, from 200 to 400
        ("EU", "Pens"): (10.0, 60.0, 10.0, 10.0, 30.0),
        ("EU", "Ink"): (-20.0, 0.0, -20.0, 40.0, 0.0),
        ("US", "Pens"): (0.0, 7.0, 0.0, 0.0, 7.0),
    }
    assert profit_bridge(lines.where("sales = 300"), LAST).isEmpty() and profit_bridge(lines.limit(0), None).isEmpty()


def test_a_segment_without_rows_this_week_counts_as_none(spark):
    kpis = (Kpi("Shop", "visits", 1, "count"), Kpi("Shop", "spent", 2, "sum", column="spent"))
    rows = spark.createDataFrame([("a", ago(0), 5), ("a", ago(7), 4), ("b", ago(13), 3), ("c", ago(6), 1)], "area string, day date, spent int")
    found = {tuple(r) for r in window_comparison(rows, Project("Shop", kpis, ProjectSettings("day", "id", ())), by=["area"]).select("area", "metric", "current", "previous", "direction").collect()}
    assert found == {("a", "visits", 1.0, 1.0, "Stable"), ("a", "spent", 5.0, 4.0, "Increase"), ("b", "visits", 0.0, 1.0, "Decrease")}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_effects_add_up_and_vendors_are_whole(spark, request, folder):
    base = request.getfixturevalue(folder)
    parts = retail_profit_bridge(spark, base).collect()
    change = sum(r["current_profit"] - r["previous_profit"] for r in parts)
    assert change == pytest.approx(sum(r["volume_effect"] + r["mix_effect"] + r["margin_effect"] for r in parts), abs=0.01)
    vendors = vendor_like_for_like(spark, base).collect()
    assert vendors and len({r["vendor"].strip().upper() for r in vendors}) == len(vendors) and all(0 <= r["compared"] <= r["incidents"] for r in vendors)

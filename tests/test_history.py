"""Restated months, workload baselines and rate changes on small invented incidents with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.operators.history import month_restatements, rate_change_breakdown, weekly_baseline, with_validity


def test_a_month_is_closed_with_the_versions_known_then(spark):
    rows = [
        (1, "2024-01", "2024-01-10 08:00", 0, 10),  # in time, never changed
        (2, "2024-01", "2024-01-11 08:00", 0, 20),  # corrected after the close, in a copy sent twice
        (2, "2024-01", "2024-02-05 00:00", 1, 25),
        (2, "2024-01", "2024-02-05 00:00", 1, 25),
        (3, "2024-01", "2024-02-04 23:59", 1, None),  # the last minute before the close
        (4, "2024-01", "2024-03-01 00:00", 1, 40),  # late
        (5, "2024-01", "2024-01-20 00:00", 0, 50),  # moved to February before January closed
        (5, "2024-02", "2024-02-01 00:00", 0, 50),
        (6, "2024-02", "2024-05-01 00:00", 1, 60),
        (7, "2023-12", "2024-06-01 00:00", 1, 70),  # a month without incidents at its close
    ]
    feed = spark.createDataFrame(rows, "incident_id long, year_month string, load_ts string, sla_breach_flag int, estimated_total_incident_cost int")
    feed = feed.withColumn("load_ts", F.to_timestamp(F.concat("load_ts", F.lit("+00:00")), "yyyy-MM-dd HH:mmXXX"))
    found = {r[0]: tuple(r)[1:] for r in month_restatements(with_validity(feed)).collect()}
    assert found == {
        "2023-12": (0, 1, None, 1.0, None, 70.0),
        "2024-01": (3, 4, pytest.approx(1 / 3), 0.75, 30.0, 75.0),
        "2024-02": (1, 2, 0.0, 0.5, 50.0, 110.0),
    }


def test_weeks_without_incidents_count_in_the_baseline(spark):
    last = dt.date(2024, 3, 31)
    counts = [4, 0, 2, 2, 9]  # the latest week first; the ninth incident day back lies in a week that is covered in part
    rows = [("North", last - dt.timedelta(days=7 * back + i % 3)) for back, n in enumerate(counts[:4]) for i in range(n)]
    rows += [("South", last), ("North", last - dt.timedelta(days=30))]
    view = spark.createDataFrame(rows, "circle string, date date")
    found = {(r["circle"], (last - r["week_end"]).days // 7): r[2:] for r in weekly_baseline(view, weeks=2).collect()}
    assert len(found) == 8
    assert found["North", 0] == (4, 1.0, 1.0, 3.0)
    assert found["North", 1] == (0, 2.0, 0.0, None)
    assert found["North", 2] == (2, None, None, None)
    assert found["South", 0] == (1, 0.0, 0.0, None) and found["South", 1][0] == 0
    assert weekly_baseline(view.where("circle = 'none'")).isEmpty()


def test_contributions_add_up_to_the_change(spark):
    last = dt.date(2024, 3, 31)
    rows = [(last, "a", 1)] * 3 + [(last, "b", 0)] * 1 + [(last - dt.timedelta(days=7), "a", 0)] * 6 + [(last - dt.timedelta(days=13), None, 1)] * 2 + [(last - dt.timedelta(days=14), "a", 1)]
    view = spark.createDataFrame(rows, "date date, zone string, sla_breach_flag int")
    found = {r["value"]: r for r in rate_change_breakdown(view, ["zone"]).collect()}
    assert tuple(found["a"])[2:] == (3, 6, 3, 0, 0.75)  # (3 - 0.25 * 3) / 4 - (0 - 0.25 * 6) / 8
    assert tuple(found["b"])[2:] == (1, 0, 0, 0, -0.0625)
    assert tuple(found[None])[2:] == (0, 2, 0, 2, -0.1875)
    assert sum(r["contribution"] for r in found.values()) == pytest.approx(3 / 4 - 2 / 8)
    assert rate_change_breakdown(view.where("zone = 'b'"), ["zone"]).isEmpty() and rate_change_breakdown(view.limit(0), ["zone"]).isEmpty()

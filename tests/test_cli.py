"""The command-line runner lists jobs and writes a job's result."""

import tempfile

from kpiloom.__main__ import jobs, main


def test_lists_every_plan_job():
    names = jobs()
    assert {"incident_kpis", "retail_findings", "stream_late_incidents", "incident_brief_run"} <= set(names)


def test_runs_a_job_and_writes_its_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="kpiloom-cli-") + "/kpis"
    assert main(["run", "retail_kpis", "--data", sf0001, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r.metric for r in rows) == sorted(
        ["sales", "profit", "profit_margin", "average_order_value", "orders", "quantity", "avg_shipping_days", "shipping_cost"]
    )


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "--data", "x", "--out", "y"]) == 2
    assert "unknown job" in capsys.readouterr().err

"""Physical-plan checks: one pass over the detail where promised, and no Python evaluation anywhere."""

import contextlib
import io

import pytest

from kpiloom.operators.kpis import kpi_values
from kpiloom.plans import analytics, incident, quality, questions, reports, retail
from kpiloom.plans.common import flat_view, telecom

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def executed_plan_text(df) -> str:
    """The final adaptive plan after running ``df`` (exchange reuse is only visible there)."""
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    text = buf.getvalue()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return text


@pytest.mark.parametrize(
    "job",
    [
        incident.incident_kpis,
        incident.incident_breach_diagnostics,
        incident.breach_rate_7day_comparison,
        incident.zone_breach_rate_comparison,
        incident.daily_breach_rate_rolling_7day,
        incident.incident_dimension_profile,
        incident.incident_weekly_series,
        analytics.approx_resolution_quantiles,
        analytics.incident_repeat_chains,
        quality.flat_view_row_audit,
    ],
)
def test_one_pass_over_the_incident_feed(spark, sf001, job):
    # At most once: jobs that write a small intermediate table (segmented
    # comparisons) make their single pass in that write, not in the final plan.
    text = executed_plan_text(job(spark, sf001))
    assert text.count("fact_incident.parquet") <= 1, text


@pytest.mark.parametrize(
    "job",
    [
        incident.incident_kpis,
        retail.retail_kpis,
        retail.retail_diagnostics,
        reports.report_metric_results,
        reports.incident_findings,
        reports.retail_findings,
        questions.question_answer_evidence,
        questions.unrouted_question_digest,
        quality.incident_feed_validation,
        quality.dimension_duplicate_keys,
        analytics.approx_order_value_quantiles,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_batch_equals_kpis_run_singly(spark, sf001):
    flat = flat_view(spark, sf001)
    project = telecom(spark, sf001)
    batch = {r.metric: r.value for r in kpi_values(flat, project).collect()}
    for name in project.kpi_names:
        single = kpi_values(flat, project, kpis=[name]).collect()
        assert len(single) == 1 and single[0].value == pytest.approx(batch[name], rel=1e-12)

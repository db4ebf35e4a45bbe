"""Report jobs: KPI facts of both projects, grading, reconciliation, findings, scorecards, evidence."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model import RETAIL, TELECOM, KpiModel
from kpiloom.operators import reports as R
from kpiloom.operators.documents import evidence_columns, report_texts
from kpiloom.operators.kpis import kpi_values
from kpiloom.operators.periods import latest_windows, window_comparison
from kpiloom.operators.summary import ProjectSummary, computed
from kpiloom.plans.common import clean_lines, flat_view, load_model
from kpiloom.plans.incident import BREACH_DIAGNOSTICS, incident_reporting_period
from kpiloom.plans.retail import RETAIL_DIAGNOSTICS, headline_from_ranked, retail_reporting_period
from kpiloom.sources.storage import new_run_dir
from kpiloom.sources.tables import Tables, read_table

INCIDENT_DIAGNOSTIC_ORDER = [r.name for r in BREACH_DIAGNOSTICS]
RETAIL_DIAGNOSTIC_ORDER = [r.name for r in RETAIL_DIAGNOSTICS]
RETAIL_DIAGNOSED = ["sales", "profit", "shipping_cost"]


def project_values(spark: SparkSession, base_dir: str, model: KpiModel | None = None) -> DataFrame:
    """``project, position, metric, value`` for every KPI of both projects."""
    model = model or load_model(spark, base_dir)
    parts = []
    if TELECOM in model.projects:
        parts.append(kpi_values(flat_view(spark, base_dir), model.project(TELECOM)).withColumn("project", F.lit(TELECOM)))
    if RETAIL in model.projects:
        parts.append(kpi_values(clean_lines(spark, base_dir), model.project(RETAIL)).withColumn("project", F.lit(RETAIL)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("project", "position", "metric", "value")


def facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI facts (value, display, status) of both projects."""
    return R.kpi_facts(project_values(spark, base_dir), Tables(spark, base_dir).kpi_model)


def kpi_display_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every KPI value of both projects with the display text the reports print."""
    return R.kpi_display_values(facts(spark, base_dir))


def kpi_threshold_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every KPI graded against its threshold rule, with a one-sentence finding."""
    return R.kpi_threshold_status(facts(spark, base_dir))


def kpi_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every expected figure against the recomputed KPI: pass, or the reason it failed."""
    return R.reconcile(Tables(spark, base_dir).kpi_expectations, facts(spark, base_dir))


def kpi_reconciliation_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project: may results be released? Open only when every expected figure reconciles."""
    t = Tables(spark, base_dir)
    return R.reconciliation_gate(R.reconcile(t.kpi_expectations, facts(spark, base_dir)), t.kpi_model)


def released_kpi_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI values with display text and grade, of those projects only whose expected figures all reconcile."""
    t, known = Tables(spark, base_dir), facts(spark, base_dir)
    gate = R.reconciliation_gate(R.reconcile(t.kpi_expectations, known), t.kpi_model)
    return R.withhold_closed(known, gate).select("project", "metric", "value", "display_value", "status")


def _telecom_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    model = load_model(spark, base_dir)
    values = kpi_values(flat_view(spark, base_dir), model.project(TELECOM)).withColumn("project", F.lit(TELECOM))
    return R.kpi_facts(values, Tables(spark, base_dir).kpi_model)


def telecom_summary(spark: SparkSession, base_dir: str) -> ProjectSummary:
    """One pass over the flat incident view: KPI partials per day and the breach-rate rankings."""
    return ProjectSummary(flat_view(spark, base_dir), load_model(spark, base_dir).project(TELECOM), BREACH_DIAGNOSTICS).settle()


def retail_summary(spark: SparkSession, base_dir: str) -> ProjectSummary:
    """One pass over the clean lines: KPI partials per day and the four retail rankings."""
    return ProjectSummary(clean_lines(spark, base_dir), load_model(spark, base_dir).project(RETAIL), RETAIL_DIAGNOSTICS).settle()


def both_summaries(spark: SparkSession, base_dir: str) -> tuple[ProjectSummary, ProjectSummary]:
    """The telecom and retail summaries, built concurrently (two independent Spark jobs)."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        tele = pool.submit(telecom_summary, spark, base_dir)
        ret = pool.submit(retail_summary, spark, base_dir)
        return tele.result(), ret.result()


def summary_facts(spark: SparkSession, base_dir: str, summary: ProjectSummary) -> DataFrame:
    if "facts" not in summary.settled:
        summary.settled["facts"] = computed(R.kpi_facts(summary.kpi_values(), Tables(spark, base_dir).kpi_model))
    return summary.settled["facts"]


def incident_findings_all(spark: SparkSession, base_dir: str, summary: ProjectSummary | None = None) -> DataFrame:
    """Incident findings in the common findings schema (with project and display format)."""
    s = summary or telecom_summary(spark, base_dir)
    return R.findings(
        summary_facts(spark, base_dir, s),
        diagnostics=s.ranked(),
        diagnostic_order=INCIDENT_DIAGNOSTIC_ORDER,
        attach_diagnostics=["sla_breach_rate"],
        comparison=s.comparison(7, ["sla_breach_rate"]),
        attach_comparison=["sla_breach_rate"],
    )


def retail_findings_all(spark: SparkSession, base_dir: str, summary: ProjectSummary | None = None) -> DataFrame:
    """Retail findings in the common findings schema."""
    s = summary or retail_summary(spark, base_dir)
    ranked = s.ranked()
    return R.findings(
        summary_facts(spark, base_dir, s),
        diagnostics=ranked,
        diagnostic_order=RETAIL_DIAGNOSTIC_ORDER,
        attach_diagnostics=RETAIL_DIAGNOSED,
        headline=headline_from_ranked(spark, ranked),
        attach_headline=["sales"],
    )


def incident_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of the seven incident KPIs, with comparison and diagnostics for the breach rate."""
    return incident_findings_all(spark, base_dir).select(
        "position",
        "metric",
        "value",
        "display_value",
        "status",
        "business_meaning",
        "interpretation",
        "change_pct",
        "direction",
        "diagnostics",
    ).orderBy("position")


def retail_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of the eight retail KPIs, with rankings and the loss headline attached."""
    return retail_findings_all(spark, base_dir).select(
        "position",
        "metric",
        "value",
        "display_value",
        "status",
        "business_meaning",
        "interpretation",
        "headline",
        "diagnostics",
    ).orderBy("position")


def all_findings(
    spark: SparkSession,
    base_dir: str,
    telecom: ProjectSummary | None = None,
    retail: ProjectSummary | None = None,
) -> DataFrame:
    """Findings of both projects, one summary pass per project."""
    if telecom is None or retail is None:
        telecom, retail = both_summaries(spark, base_dir)
    return incident_findings_all(spark, base_dir, telecom).unionByName(retail_findings_all(spark, base_dir, retail))


def prioritized_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of both projects in narrative order."""
    return R.prioritize(all_findings(spark, base_dir)).orderBy("project", "rank")


def report_metric_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One success or error row per requested KPI of every report request."""
    return R.metric_results(Tables(spark, base_dir).report_requests, facts(spark, base_dir))


def report_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scorecard of every report request: successful KPIs in request order."""
    f = facts(spark, base_dir)
    return R.scorecards(R.metric_results(Tables(spark, base_dir).report_requests, f), f).orderBy("report_id", "position")


def report_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of requested KPIs that succeeded per report."""
    return R.coverage(report_metric_results(spark, base_dir))


def incident_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incident project's scorecard: label, display value and status in model order."""
    return (
        _telecom_facts(spark, base_dir)
        .where(F.col("value").isNotNull())
        .select("position", "label", "display_value", "status")
        .orderBy("position")
    )


def reporting_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each project's reporting period (earliest and latest date), as 'yyyy-MM-dd' text."""
    return incident_reporting_period(spark, base_dir).unionByName(retail_reporting_period(spark, base_dir))


def model_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model version per project, from the project settings."""
    model = load_model(spark, base_dir)
    rows = [(p.name, p.settings.version) for p in model.projects.values()]
    return spark.createDataFrame(rows, "project string, version string")


def evidence_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verified facts behind every report request row, or why a KPI is unavailable.

    Each project's detail rows are read once (its summary); values, findings,
    comparisons, rankings and periods all come from the two summaries.
    """
    tele, ret = both_summaries(spark, base_dir)
    f = summary_facts(spark, base_dir, tele).unionByName(summary_facts(spark, base_dir, ret))
    results = R.metric_results(Tables(spark, base_dir).report_requests, f)
    periods = tele.period().unionByName(ret.period())
    return R.evidence(results, all_findings(spark, base_dir, tele, ret), periods, model_versions(spark, base_dir))


def _evidence_columns(spark: SparkSession, base_dir: str, tele: ProjectSummary, ret: ProjectSummary) -> DataFrame:
    known = summary_facts(spark, base_dir, tele).unionByName(summary_facts(spark, base_dir, ret))
    results = R.metric_results(Tables(spark, base_dir).report_requests, known)
    breaches = tele.comparison(7, ["sla_breach_rate"]).withColumn("project", F.lit(TELECOM))
    versions = read_table(spark, base_dir, "project_settings").select("project", "version")
    return evidence_columns(results, all_findings(spark, base_dir, tele, ret), breaches, tele.period().unionByName(ret.period()), versions)


def evidence_sheet_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evidence sheet with a column for each fact: rankings as a list, and the breach rate's two latest weeks as text."""
    return _evidence_columns(spark, base_dir, *both_summaries(spark, base_dir))


def report_documents(spark: SparkSession, base_dir: str, expected: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Writes every requested report as Markdown, its scorecard first, and returns the written documents.

    A project whose ``expected`` figures don't all reconcile gets no document. They are written under ``out_dir`` (default: a fresh
    folder of the shared work root).
    """
    tele, ret = both_summaries(spark, base_dir)
    sound = [s.project.name for s in (tele, ret) if _gate_open(spark, expected, s.project.name, summary_facts(spark, base_dir, s))]
    withheld = [name for name in (TELECOM, RETAIL) if name not in sound]
    evidence = _evidence_columns(spark, base_dir, tele, ret).where(~F.coalesce(F.col("project").isin(withheld), F.lit(False)))
    path = f"{out_dir or new_run_dir(spark, 'report_documents')}/documents"
    texts = report_texts(evidence, R.model_catalogue(Tables(spark, base_dir).kpi_model))
    texts.write.mode("overwrite").parquet(path)
    return spark.read.schema(texts.schema).parquet(path)


def _latest_comparisons(spark: SparkSession, base_dir: str, flat: DataFrame | None, lines: DataFrame | None, segments: dict[str, str]) -> DataFrame:
    """Every KPI's latest week against the week before, for each value of the column that ``segments`` names for the project, if any.

    ``flat`` and ``lines`` are the two views written by month, of which the last months are read; without them the raw tables are.
    """
    model = load_model(spark, base_dir)
    parts = []
    for name, view, written in ((TELECOM, flat_view, flat), (RETAIL, clean_lines, lines)):
        if name in model.projects:
            project, by = model.project(name), segments.get(name)
            rows, latest = (view(spark, base_dir), None) if written is None else latest_windows(written, 7, project.settings.date_column)
            compared = window_comparison(rows, project, days=7, by=[by] if by else [], as_of=latest)
            segment = F.col(by) if by else F.lit(None).cast("string")
            parts.append(compared.select(F.lit(name).alias("project"), segment.alias("segment"), "metric", "window", "current", "previous", "change_pct", "direction"))
    return reduce(DataFrame.unionByName, parts)


def kpi_7day_comparisons(spark: SparkSession, base_dir: str, flat: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Latest week against the week before for every KPI of both projects, each on its own latest date.

    With ``flat`` and ``lines``, the views written by month, only their last months are read.
    """
    return _latest_comparisons(spark, base_dir, flat, lines, {}).drop("segment")


def kpi_segment_comparisons(spark: SparkSession, base_dir: str, flat: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Latest week against the week before for every KPI in each zone (incidents) and market (retail), all over the same dates."""
    return _latest_comparisons(spark, base_dir, flat, lines, {TELECOM: "zone", RETAIL: "market"})


BRIEF_SCHEMA = "position int, label string, display_value string, status string"


def _gate_open(spark: SparkSession, expected: DataFrame | None, project: str, project_facts: DataFrame) -> bool:
    """Whether every expected figure of the project reconciles; nothing is written to find out."""
    if expected is None:
        return True
    own = expected.where(F.col("project") == project).select("project", "kpi", "expected")
    return R.reconcile(own, project_facts).where(~F.coalesce("passed", F.lit(False))).isEmpty()


def _write_brief(spark: SparkSession, base_dir: str, project: str, name: str, out_dir: str | None) -> DataFrame:
    """Writes a project's scorecard and evidence sheet, both from one summary pass, and returns the scorecard."""
    summary, all_findings_of = (telecom_summary, incident_findings_all) if project == TELECOM else (retail_summary, retail_findings_all)
    summary = summary(spark, base_dir)
    project_facts = summary_facts(spark, base_dir, summary)
    out_dir = out_dir or new_run_dir(spark, f"{name}_brief")
    scorecard = project_facts.where(F.col("value").isNotNull()).select("position", "label", "display_value", "status").orderBy("position")
    scorecard.write.mode("overwrite").parquet(f"{out_dir}/{name}_scorecard")

    requests = Tables(spark, base_dir).kpi_model.where(F.col("project") == project).dropDuplicates(["project", "kpi"])
    requests = requests.select(F.lit(0).cast("bigint").alias("report_id"), "position", "project", "kpi")
    sheet = R.evidence(R.metric_results(requests, project_facts), all_findings_of(spark, base_dir, summary), summary.period(), model_versions(spark, base_dir))
    sheet.write.mode("overwrite").parquet(f"{out_dir}/{name}_evidence_sheet")
    return spark.read.parquet(f"{out_dir}/{name}_scorecard").orderBy("position")


def incident_brief_run(spark: SparkSession, base_dir: str, expected: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Reconcile expected figures, then write the incident scorecard and evidence sheet.

    The gate opens only when every expected row of the incident project reconciles (no
    expectations: open). A closed gate writes nothing and returns an empty scorecard. Otherwise
    ``incident_scorecard`` and ``incident_evidence_sheet`` are written under ``out_dir``
    (default: a fresh folder of the shared work root) and the written scorecard is returned.
    """
    if not _gate_open(spark, expected, TELECOM, _telecom_facts(spark, base_dir)):
        return spark.createDataFrame([], BRIEF_SCHEMA)
    return _write_brief(spark, base_dir, TELECOM, "incident", out_dir)


def retail_brief_run(spark: SparkSession, base_dir: str, expected: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Reconcile expected figures, then write the retail scorecard and evidence sheet; gated like the incident brief."""
    if not _gate_open(spark, expected, RETAIL, facts(spark, base_dir).where(F.col("project") == RETAIL)):
        return spark.createDataFrame([], BRIEF_SCHEMA)
    return _write_brief(spark, base_dir, RETAIL, "retail", out_dir)

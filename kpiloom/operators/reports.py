"""Report layer: KPI facts, display, grading, reconciliation, results, scorecards, findings.

Everything here works on *KPI facts*: one row per KPI of the model with its value,
display text and status. That table is bounded by the size of the model (never by
the data), so joining it to growing tables such as report requests or questions
is a broadcast join with a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.catalogue import wording_columns
from kpiloom.functions.formats import display_text
from kpiloom.functions.rules import report_status, threshold_status

REL_TOL = 1e-6
ABS_TOL = 1e-9

DIAGNOSTIC_TYPE = "array<struct<diagnostic:string,rank:int,category:string,display:string>>"


def model_catalogue(model: DataFrame) -> DataFrame:
    """The model table with one row per (project, kpi)."""
    return model.dropDuplicates(["project", "kpi"])


def kpi_facts(values: DataFrame, model: DataFrame) -> DataFrame:
    """Join KPI values (``project, position, metric, value``) to the model.

    Output: project, position, metric, label, display_format, direction, good,
    warning, value, display_value, status (grade for KPIs with a rule, else
    'Descriptive'; NULL value gives NULL display and status).
    """
    cat = model_catalogue(model).select(
        "project",
        F.col("kpi").alias("metric"),
        "label",
        "display_format",
        "direction",
        "good",
        "warning",
    )
    joined = values.join(cat, ["project", "metric"], "inner")
    status = report_status(F.col("value"), F.col("direction"), F.col("good"), F.col("warning"))
    return joined.select(
        "project",
        "position",
        "metric",
        "label",
        "display_format",
        "direction",
        "good",
        "warning",
        "value",
        display_text(F.col("value"), F.col("display_format")).alias("display_value"),
        F.when(F.col("value").isNotNull(), status).alias("status"),
    )


def kpi_display_values(facts: DataFrame) -> DataFrame:
    return facts.select("project", "metric", "value", "display_format", "display_value")


def kpi_threshold_status(facts: DataFrame) -> DataFrame:
    """Grade every KPI; KPIs without a rule are 'Not Configured'."""
    status = threshold_status(F.col("value"), F.col("direction"), F.col("good"), F.col("warning"))
    graded = facts.withColumn("status", status)
    finding = F.concat(
        F.coalesce(F.col("label"), F.col("metric")),
        F.lit(" ("),
        F.col("metric"),
        F.lit(") is "),
        F.coalesce(F.col("status"), F.lit("without a value")),
        F.when(F.col("display_value").isNotNull(), F.concat(F.lit(" at "), F.col("display_value"))).otherwise(F.lit("")),
        F.lit("."),
    )
    return graded.select("project", "metric", "value", "status", finding.alias("finding"))


def is_close(actual: Column, expected: Column, rel_tol: float = REL_TOL, abs_tol: float = ABS_TOL) -> Column:
    """``math.isclose`` semantics: NaN never matches, an infinity matches only itself."""
    a, e = actual.cast("double"), expected.cast("double")
    inf = F.lit(float("inf"))
    finite = (F.abs(a) < inf) & (F.abs(e) < inf)
    tol = F.greatest(F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(e)), F.lit(abs_tol))
    finite_close = finite & (F.abs(a - e) <= tol)
    return ~F.isnan(a) & ~F.isnan(e) & ((a == e) | finite_close)


def reconcile(expectations: DataFrame, facts: DataFrame, rel_tol: float = REL_TOL, abs_tol: float = ABS_TOL) -> DataFrame:
    """Compare every expected figure with the recomputed KPI; one row per expectation."""
    actual = F.broadcast(facts.select("project", F.col("metric").alias("kpi"), F.col("value").alias("actual"), F.lit(True).alias("__known")))
    joined = expectations.join(actual, ["project", "kpi"], "left")
    close = is_close(F.col("actual"), F.col("expected"), rel_tol, abs_tol)
    reason = (
        F.when(F.col("__known").isNull(), F.concat(F.lit("Calculation failed: Unknown KPI: '"), F.col("kpi"), F.lit("'")))
        .when(F.col("actual").isNull(), F.lit("No data returned"))
        .when(F.col("expected").isNull(), F.lit("No expected value"))
        .when(close, F.lit(None).cast("string"))
        .otherwise(F.lit("Value does not match ground truth"))
    )
    return joined.select(
        "project",
        "kpi",
        F.col("expected").cast("double").alias("expected"),
        "actual",
        reason.isNull().alias("passed"),
        reason.alias("reason"),
    )


def reconciliation_gate(reconciled: DataFrame, model: DataFrame) -> DataFrame:
    """Per project of the model: how many figures were checked and failed; open when none failed."""
    counts = reconciled.groupBy("project").agg(
        F.count(F.lit(1)).alias("checked"), F.count(F.when(~F.col("passed"), F.lit(1))).alias("failed")
    )
    projects = model.select("project").distinct()
    return projects.join(counts, "project", "left").select(
        "project",
        F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"),
        (F.coalesce(F.col("failed"), F.lit(0)) == 0).alias("open"),
    )


def withhold_closed(df: DataFrame, gate: DataFrame) -> DataFrame:
    """Keep only rows of projects whose gate is open (``df`` needs a ``project`` column)."""
    return df.join(F.broadcast(gate.where(F.col("open")).select("project")), "project", "left_semi")


def metric_results(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """One success or error row per requested KPI, repeats kept."""
    known = F.broadcast(
        facts.select(
            "project",
            F.col("metric").alias("kpi"),
            "value",
            "display_value",
            "status",
            F.lit(True).alias("__known"),
        )
    )
    joined = requests.join(known, ["project", "kpi"], "left")
    error = (
        F.when(F.col("kpi").isNull(), F.lit("Unknown KPI: None"))
        .when(F.col("__known").isNull(), F.concat(F.lit("Unknown KPI: '"), F.col("kpi"), F.lit("'")))
        .when(F.col("value").isNull(), F.lit("No data available for this KPI."))
    )
    ok = error.isNull()
    return joined.select(
        "report_id",
        "position",
        "project",
        "kpi",
        ok.alias("success"),
        error.alias("error"),
        F.when(ok, F.col("value")).alias("value"),
        F.when(ok, F.col("display_value")).alias("display_value"),
        F.when(ok, F.col("status")).alias("status"),
    )


def scorecards(results: DataFrame, facts: DataFrame) -> DataFrame:
    """Label, display value and status per successful request row, in request order."""
    labels = F.broadcast(facts.select("project", F.col("metric").alias("kpi"), "label"))
    return (
        results.where(F.col("success"))
        .join(labels, ["project", "kpi"], "left")
        .select("report_id", "position", "label", "display_value", "status")
    )


def coverage(results: DataFrame) -> DataFrame:
    """Share of requested KPIs that succeeded per report; under half is insufficient."""
    per_report = results.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count(F.when(F.col("success"), F.lit(1))).alias("succeeded"),
    )
    share = F.col("succeeded") / F.col("requested")
    return per_report.select("report_id", "requested", "succeeded", share.alias("coverage"), (share >= 0.5).alias("sufficient"))


def diagnostics_array(diagnostics: DataFrame, order: list[str]) -> DataFrame:
    """One row holding every diagnostic row as an array, ordered by ``order`` then rank.

    The input is a handful of top-k rows per ranking, so collecting it into one
    array is bounded by (number of rankings x k).
    """
    idx = F.coalesce(*[F.when(F.col("diagnostic") == name, F.lit(i)) for i, name in enumerate(order)], F.lit(len(order)))
    entries = F.sort_array(
        F.collect_list(F.struct(idx.alias("o"), F.col("rank").alias("r"), "diagnostic", "category", "display"))
    )
    packed = F.transform(
        entries,
        lambda x: F.struct(
            x["diagnostic"].alias("diagnostic"),
            x["r"].cast("int").alias("rank"),
            x["category"].alias("category"),
            x["display"].alias("display"),
        ),
    )
    return diagnostics.agg(packed.cast(DIAGNOSTIC_TYPE).alias("__diagnostics"))


def findings(
    facts: DataFrame,
    diagnostics: DataFrame | None = None,
    diagnostic_order: list[str] | None = None,
    attach_diagnostics: list[str] | None = None,
    comparison: DataFrame | None = None,
    attach_comparison: list[str] | None = None,
    headline: DataFrame | None = None,
    attach_headline: list[str] | None = None,
) -> DataFrame:
    """Findings of one project: one row per KPI with a value, in model order.

    Columns: project, position, metric, value, display_value, status,
    display_format, business_meaning, interpretation, change_pct, direction,
    headline, diagnostics. Diagnostics, comparison and headline are one-row (or
    per-KPI) results attached only to the KPIs named in the ``attach_*`` lists.
    """
    base = facts.where(F.col("value").isNotNull())
    meaning, interpretation = wording_columns(F.col("metric"), F.col("display_value"))
    base = base.withColumn("business_meaning", meaning).withColumn("interpretation", interpretation)

    if diagnostics is not None:
        arr = diagnostics_array(diagnostics, diagnostic_order or [])
        base = base.crossJoin(F.broadcast(arr)).withColumn(
            "diagnostics",
            F.when(F.col("metric").isin(*(attach_diagnostics or [])), F.col("__diagnostics")),
        ).drop("__diagnostics")
    else:
        base = base.withColumn("diagnostics", F.lit(None).cast(DIAGNOSTIC_TYPE))

    if comparison is not None:
        cmp = F.broadcast(comparison.select("metric", F.col("change_pct").alias("__c"), F.col("direction").alias("__d")))
        attach = F.col("metric").isin(*(attach_comparison or []))
        base = (
            base.join(cmp, "metric", "left")
            .withColumn("change_pct", F.when(attach, F.col("__c")))
            .withColumn("direction", F.when(attach, F.col("__d")))
            .drop("__c", "__d")
        )
    else:
        base = base.withColumn("change_pct", F.lit(None).cast("double")).withColumn("direction", F.lit(None).cast("string"))

    if headline is not None:
        one = F.broadcast(headline.select(F.col("headline").alias("__h")).limit(1))
        base = base.crossJoin(one).withColumn(
            "headline", F.when(F.col("metric").isin(*(attach_headline or [])), F.col("__h"))
        ).drop("__h")
    else:
        base = base.withColumn("headline", F.lit(None).cast("string"))

    return base.select(
        "project",
        "position",
        "metric",
        "value",
        "display_value",
        "status",
        "display_format",
        "business_meaning",
        "interpretation",
        "change_pct",
        "direction",
        "headline",
        "diagnostics",
    )


def prioritize(all_findings: DataFrame) -> DataFrame:
    """Order findings per project: graded problems, losses, diagnosed, financial, the rest."""
    cls = (
        F.when(F.col("status").isin("Critical", "Warning"), F.lit(1))
        .when(F.col("value") < 0, F.lit(2))
        .when(F.col("diagnostics").isNotNull(), F.lit(3))
        .when(F.col("display_format") == "currency", F.lit(4))
        .otherwise(F.lit(5))
    )
    w = Window.partitionBy("project").orderBy("priority_class", "position", "metric")
    return (
        all_findings.withColumn("priority_class", cls)
        .withColumn("rank", F.row_number().over(w))
        .select("project", "rank", "metric", "priority_class")
    )


def evidence(results: DataFrame, all_findings: DataFrame, periods: DataFrame, versions: DataFrame) -> DataFrame:
    """The verified facts behind each report request row.

    Per request row: the KPI's value, display, status, meaning, interpretation,
    headline, diagnostics and comparison as text, or ``Unavailable: <error>``;
    plus the project, the model version and the reporting period.
    """
    diag_text = F.when(
        F.col("diagnostics").isNotNull(),
        F.array_join(
            F.transform(
                F.col("diagnostics"),
                lambda d: F.concat(d["diagnostic"], F.lit(" #"), d["rank"].cast("string"), F.lit(": "), F.coalesce(d["category"], F.lit("NULL")), F.lit(" ("), d["display"], F.lit(")")),
            ),
            "; ",
        ),
    )
    cmp_text = F.when(
        F.col("direction").isNotNull(),
        F.concat(F.col("direction"), F.lit(" ("), F.regexp_replace(F.format_number(F.col("change_pct"), 2), ",", ""), F.lit("% vs previous period)")),
    )
    facts = F.broadcast(
        all_findings.select(
            "project",
            F.col("metric").alias("kpi"),
            "business_meaning",
            "interpretation",
            "headline",
            diag_text.alias("diagnostics"),
            cmp_text.alias("comparison"),
        )
    )
    return (
        results.join(facts, ["project", "kpi"], "left")
        .join(F.broadcast(periods), "project", "left")
        .join(F.broadcast(versions), "project", "left")
        .select(
            "report_id",
            "position",
            "project",
            "version",
            "start_date",
            "end_date",
            F.col("kpi").alias("metric"),
            F.col("success").alias("available"),
            "value",
            "display_value",
            "status",
            F.when(F.col("success"), F.col("business_meaning")).alias("business_meaning"),
            F.when(F.col("success"), F.col("interpretation")).alias("interpretation"),
            F.when(F.col("success"), F.col("headline")).alias("headline"),
            F.when(F.col("success"), F.col("diagnostics")).alias("diagnostics"),
            F.when(F.col("success"), F.col("comparison")).alias("comparison"),
            F.when(~F.col("success"), F.concat(F.lit("Unavailable: "), F.col("error"))).alias("unavailable"),
        )
    )

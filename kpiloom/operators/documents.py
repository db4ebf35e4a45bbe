"""Reports as their readers get them: the evidence of every requested KPI, and Markdown written from that evidence alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.formats import percent_text

SHARE = 0.5  # of a report's requests must succeed for a brief
TOO_FEW = "Too few of the requested figures are available to write a brief."


def evidence_columns(results: DataFrame, findings: DataFrame, comparisons: DataFrame, periods: DataFrame, versions: DataFrame) -> DataFrame:
    """Each request's verified facts in a column each, or why its KPI is unavailable.

    ``findings`` and ``comparisons`` (of rates; project, metric, previous, current) hold a row a KPI, ``periods`` and ``versions`` a row a project.
    """
    compared = comparisons.select("project", "metric", percent_text(F.col("previous")).alias("previous"), percent_text(F.col("current")).alias("current"))
    known = findings.join(compared, ["project", "metric"], "left").withColumnRenamed("metric", "kpi")
    facts = ["business_meaning", "interpretation", "headline", "diagnostics", "previous", "current", "change_pct", "direction"]
    rows = results.join(F.broadcast(known.select("project", "kpi", *facts)), ["project", "kpi"], "left")
    rows = rows.join(F.broadcast(versions), "project", "left").join(F.broadcast(periods), "project", "left")
    unavailable = F.when(~F.col("success"), F.concat(F.lit("Unavailable: "), "error"))
    return rows.select("report_id", "position", "project", "version", "start_date", "end_date", "kpi", "display_value", "status", *facts, unavailable.alias("unavailable"))


def _lines(requests: Column, chosen, text, otherwise: str) -> Column:
    """A line for each of the requests that ``chosen`` picks, repeats once; ``otherwise`` if there is none."""
    lines = F.array_distinct(F.transform(F.filter(requests, chosen), text))
    return F.when(F.size(lines) > 0, F.array_join(lines, "\n")).otherwise(otherwise)


def _leaders(request: Column) -> Column:
    """The first places of a KPI's rankings as text."""
    first = F.filter(request["diagnostics"], lambda d: d["rank"] == 1)
    return F.array_join(F.transform(first, lambda d: F.concat(F.coalesce(d["category"], F.lit("unnamed")), F.lit(" ("), d["display"], F.lit(")"))), ", ")


def report_texts(evidence: DataFrame, model: DataFrame) -> DataFrame:
    """``report_id, project, sufficient, scorecard, document`` for every report, from its evidence rows.

    ``model`` gives each KPI's label and display format. A report's requests are as many as its reader wanted, so they fit a row.
    """
    named = evidence.join(F.broadcast(model.select("project", "kpi", "label", "display_format")), ["project", "kpi"], "left")
    facts = ["position", "kpi", "label", "display_format", "display_value", "status", "business_meaning", "interpretation", "headline", "diagnostics", "previous", "current", "direction", "unavailable"]
    about = [F.first(name).alias(name) for name in ("version", "start_date", "end_date")]
    reports = named.groupBy("report_id", "project").agg(*about, F.array_sort(F.collect_list(F.struct(*facts))).alias("requests"))

    requests = F.col("requests")
    found = F.filter(requests, lambda r: r["unavailable"].isNull())
    row = F.transform(found, lambda r: F.concat(F.lit("| "), F.concat_ws(" | ", r["label"], r["display_value"], r["status"]), F.lit(" |")))
    scorecard = F.array_join(F.concat(F.array(*map(F.lit, ("## Executive KPI Scorecard", "", "| KPI | Value | Status |", "|---|---:|---|"))), row), "\n")

    def value(r: Column) -> Column:
        return F.concat(F.lit("- "), r["label"], F.lit(": "), r["display_value"])

    def trend(r: Column) -> Column:
        return F.when(r["direction"].isNull(), "").otherwise(F.concat(F.lit(" Latest week "), r["current"], F.lit(", the week before "), r["previous"], F.lit(".")))

    def graded(r: Column) -> Column:
        return r["status"] != "Descriptive"

    def money(r: Column) -> Column:
        return F.coalesce(r["display_format"] == "currency", F.lit(False))

    sections = {
        "Executive Summary": _lines(found, graded, lambda r: F.concat(value(r), F.lit(" ("), r["status"], F.lit(")")), "None of the requested KPIs is graded against a threshold."),
        "Operational Performance": _lines(found, lambda r: ~money(r), lambda r: F.concat(value(r), F.lit(". "), r["interpretation"], trend(r)), "No operational KPI was requested."),
        "Financial Performance": _lines(found, money, lambda r: F.concat(value(r), F.lit(". "), r["interpretation"], F.coalesce(F.concat(F.lit(" "), r["headline"]), F.lit(""))), "No financial KPI was requested."),
        "Business Implications": _lines(found, lambda r: F.size(r["diagnostics"]) > 0, lambda r: F.concat(F.lit("- "), r["label"], F.lit(" is led by "), _leaders(r), F.lit(".")), "The requested KPIs have no rankings to draw on."),
        "Recommendations": _lines(found, lambda r: r["status"].isin("Critical", "Warning"), lambda r: F.concat(F.lit("- Bring "), r["label"], F.lit(" back within its threshold.")), "No requested KPI is outside its threshold."),
    }
    period = F.concat(F.lit("Reporting period: "), F.coalesce("start_date", F.lit("no data")), F.lit(" to "), F.coalesce("end_date", F.lit("no data")))
    opening = F.concat_ws("\n", F.concat(F.lit("Project: "), "project"), F.concat(F.lit("Model version: "), "version"), period)
    missing = _lines(requests, lambda r: r["unavailable"].isNotNull(), lambda r: F.concat(F.lit("- "), r["unavailable"]), "All requested KPIs are available.")
    brief = F.concat_ws("\n\n", opening, missing, *(part for heading, text in sections.items() for part in (F.lit(f"## {heading}"), text)))
    sufficient = F.size(found) >= SHARE * F.size(requests)
    document = F.concat_ws("\n\n", scorecard, F.when(sufficient, brief).otherwise(TOO_FEW))
    return reports.select("report_id", "project", sufficient.alias("sufficient"), scorecard.alias("scorecard"), document.alias("document"))

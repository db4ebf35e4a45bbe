"""Bulk question routing and the tables built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.routing import ROUTING_RULES, RoutingRule, route_by_project, routed_kpis
from kpiloom.model import KpiModel

# Whitespace for normalising question text: Unicode white space plus the ASCII
# information separators that Python's str.isspace also counts.
_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def routing_expression(model: KpiModel, rules: dict[str, list[RoutingRule]] | None = None) -> Column:
    """``array<string>`` of routed KPIs for columns ``question`` and ``project``."""
    rules = ROUTING_RULES if rules is None else rules
    routes = {
        name: routed_kpis(F.col("question"), project_rules, model.project(name).kpi_names)
        for name, project_rules in rules.items()
        if name in model.projects
    }
    return route_by_project(F.col("question"), F.col("project"), routes)


def route_questions(questions: DataFrame, model: KpiModel, rules: dict[str, list[RoutingRule]] | None = None) -> DataFrame:
    """Add ``kpis`` (routed KPI names) and ``routed`` to every question row."""
    kpis = routing_expression(model, rules)
    return questions.withColumn("kpis", kpis).withColumn("routed", F.size(F.col("kpis")) > 0)


def normalized_text(question: Column) -> Column:
    """Lower-case, collapse white space runs to one space, trim."""
    collapsed = F.regexp_replace(F.lower(question), _SPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def unrouted_digest(routed: DataFrame) -> DataFrame:
    """Unrouted questions grouped by normalised text, so analysts can extend the rules."""
    candidates = routed.where(~F.col("routed") & F.col("question").isNotNull()).withColumn(
        "normalized", normalized_text(F.col("question"))
    )
    return (
        candidates.where(F.col("normalized") != "")
        .groupBy("project", "normalized")
        .agg(
            F.count(F.lit(1)).alias("n_questions"),
            F.min("asked_at").alias("first_asked"),
            F.min("question_id").alias("example_id"),
        )
    )


def utc_month(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")), "yyyy-MM")


def demand_by_kpi(routed: DataFrame) -> DataFrame:
    """How many questions ask about each KPI per month and project."""
    exploded = routed.where(F.col("routed")).select(
        utc_month(F.col("asked_at")).alias("month"),
        "project",
        F.explode(F.array_distinct(F.col("kpis"))).alias("metric"),
    )
    return exploded.groupBy("month", "project", "metric").agg(F.count(F.lit(1)).alias("questions"))


def answer_evidence(routed: DataFrame, facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Per routed question, one row per KPI that has a value; one marker row per unrouted question.

    ``facts`` (one row per model KPI) and ``periods`` (one row per project) are
    bounded by the model, so both are broadcast.
    """
    ok = F.broadcast(
        facts.where(F.col("value").isNotNull()).select("project", "metric", "value", "display_value", "status")
    )
    answered = (
        routed.where(F.col("routed"))
        .select("question_id", "project", F.posexplode(F.col("kpis")).alias("__pos", "metric"))
        .join(ok, ["project", "metric"], "inner")
        .join(F.broadcast(periods), "project", "left")
        .select(
            "question_id",
            F.lit(True).alias("routed"),
            (F.col("__pos") + 1).cast("int").alias("kpi_position"),
            "metric",
            "value",
            "display_value",
            "status",
            "start_date",
            "end_date",
        )
    )
    unrouted = routed.where(~F.col("routed")).select(
        "question_id",
        F.lit(False).alias("routed"),
        F.lit(None).cast("int").alias("kpi_position"),
        F.lit(None).cast("string").alias("metric"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("string").alias("display_value"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("start_date"),
        F.lit(None).cast("string").alias("end_date"),
    )
    return answered.unionByName(unrouted)

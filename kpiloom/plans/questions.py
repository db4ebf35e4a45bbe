"""Question jobs: bulk routing, answer evidence, unrouted digest, demand per KPI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model import RETAIL, TELECOM
from kpiloom.operators.questions import answer_evidence, demand_by_kpi, route_questions, unrouted_digest
from kpiloom.plans.common import load_model
from kpiloom.operators.reports import kpi_facts
from kpiloom.plans.reports import both_summaries
from kpiloom.sources.tables import Tables


def routed_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every question with its routed KPIs (by its project's rules) and a routed flag."""
    return route_questions(Tables(spark, base_dir).questions, load_model(spark, base_dir))


def _project_routes(spark: SparkSession, base_dir: str, project: str) -> DataFrame:
    return routed_questions(spark, base_dir).where(F.col("project") == project).select("question_id", "kpis", "routed")


def route_retail_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail questions routed to the KPIs they ask about."""
    return _project_routes(spark, base_dir, RETAIL)


def route_incident_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telecom questions routed to the KPIs they ask about."""
    return _project_routes(spark, base_dir, TELECOM)


def question_answer_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every question with the verified KPI findings it routes to and its project's period.

    Each project's rows are read once (its summary gives both values and period).
    """
    tele, ret = both_summaries(spark, base_dir)
    f = kpi_facts(tele.kpi_values().unionByName(ret.kpi_values()), Tables(spark, base_dir).kpi_model)
    periods = tele.period().unionByName(ret.period())
    return answer_evidence(routed_questions(spark, base_dir), f, periods)


def unrouted_question_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions no rule understood, grouped by normalised text."""
    return unrouted_digest(routed_questions(spark, base_dir))


def question_demand_by_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each KPI is asked about per month."""
    return demand_by_kpi(routed_questions(spark, base_dir))

"""Analytical jobs: approximate statistics, repeat-fault chains, learned models and site clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators.approx import approx_distinct, group_quantiles, heavy_hitters
from kpiloom.operators.chains import repeat_chains
from kpiloom.operators.models import breach_risk, resolution_estimate, risk_clusters
from kpiloom.plans.common import clean_lines, flat_view


def approx_resolution_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of resolution minutes per fault category."""
    return group_quantiles(
        flat_view(spark, base_dir), ["fault_category"], "resolution_minutes", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_distinct_orders_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact lines and approximate distinct orders and states per market."""
    return approx_distinct(
        clean_lines(spark, base_dir), ["market"], {"distinct_orders": "order_id", "distinct_states": "state"}
    )


def approx_heavy_hitter_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites that each generate at least one percent of the flat view's rows."""
    return heavy_hitters(flat_view(spark, base_dir), "site_id", 0.01)


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile order value per market (an order's value sums its lines)."""
    orders = clean_lines(spark, base_dir).groupBy("market", "order_id").agg(F.sum("sales").cast("double").alias("order_value"))
    q = group_quantiles(orders, ["market"], "order_value", {"p50": 0.5, "p95": 0.95})
    return q.select("market", F.col("n").alias("orders"), "p50", "p95")


def incident_repeat_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents of the same fault at the same site within a week, linked transitively into chains."""
    return repeat_chains(flat_view(spark, base_dir))


def sla_breach_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breach probability of every incident from 2025-07-01 on, learned from earlier incidents."""
    return breach_risk(flat_view(spark, base_dir))


def resolution_time_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected resolution minutes of every incident from 2025-07-01 on, learned from earlier incidents."""
    return resolution_estimate(flat_view(spark, base_dir))


def site_risk_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites grouped into four risk profiles (1 = highest risk) for maintenance planning."""
    return risk_clusters(flat_view(spark, base_dir))

"""Jobs that hold incidents against their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.rules import normalized_label
from kpiloom.operators.history import month_restatements, rate_change_breakdown, weekly_baseline, with_validity
from kpiloom.operators.likeness import like_for_like
from kpiloom.operators.profiles import risk_profiles, site_measures
from kpiloom.operators.star import flat_incident_view
from kpiloom.plans.common import current_incidents, flat_view
from kpiloom.plans.incident import PROFILE_DIMENSIONS
from kpiloom.sources.tables import Tables


def monthly_close_restatements(spark: SparkSession, base_dir: str, close_day: int = 5) -> DataFrame:
    """How far late and corrected incidents have moved each month's figures since its books closed."""
    t = Tables(spark, base_dir)
    versions = flat_incident_view(with_validity(t.fact_incident), t.dim_date, t.dim_site, t.dim_vendortechnology, keep=["load_ts", "replaced_at"])
    return month_restatements(versions, close_day)


def incident_workload_baseline(spark: SparkSession, base_dir: str, weeks: int = 12) -> DataFrame:
    """Whether a circle's workload is abnormal: its weekly incidents against the weeks before."""
    return weekly_baseline(flat_view(spark, base_dir), "circle", weeks)


def breach_rate_change_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the SLA breach rate moved in the latest week, by every dimension of the incident view."""
    return rate_change_breakdown(flat_view(spark, base_dir), PROFILE_DIMENSIONS)


def site_risk_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites in four risk profiles by incident rate, breach rate, resolution time and cost, the riskiest first."""
    t = Tables(spark, base_dir)
    once = flat_incident_view(current_incidents(spark, base_dir), t.dim_date, t.dim_site.dropDuplicates(["site_id"]), t.dim_vendortechnology)
    return risk_profiles(site_measures(once))


def vendor_like_for_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vendor's SLA breach rate against that of other vendors on incidents of the same fault, severity and zone."""
    named = flat_view(spark, base_dir).withColumns({name: normalized_label(F.col(name)) for name in ("vendor", "severity")})
    found = like_for_like(named, "vendor", ["fault_id", "severity", "zone"], "sla_breach_flag")
    return found.withColumnsRenamed({"rows": "incidents", "rate": "breach_rate"})

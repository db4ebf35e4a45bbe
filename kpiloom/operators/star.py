"""The flat incident view: current incidents joined to their three dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.rules import yes_flag

DATE_COLUMNS = ["date_id", "date", "year", "quarter", "month_number", "month_name", "month_short", "year_month"]
SITE_COLUMNS = ["site_id", "zone", "state_ut", "circle", "city", "site_cluster", "site_type"]
VENDOR_COLUMNS = ["vendortech_id", "vendor", "technology"]
INCIDENT_COLUMNS = [
    "incident_id",
    "fault_id",
    "fault_name",
    "fault_category",
    "network_layer",
    "fault_type",
    "severity",
    "resolution_type",
    "resolution_minutes",
    "sla_target_minutes",
    "sla_breach_flag",
    "customers_impacted",
    "dispatch_required",
    "dispatch_cost",
    "estimated_operational_cost",
    "estimated_service_impact_cost",
    "estimated_total_incident_cost",
    "repeat_fault",
    "escalation",
]
FLAT_COLUMNS = DATE_COLUMNS + SITE_COLUMNS + VENDOR_COLUMNS + INCIDENT_COLUMNS


def flat_incident_view(
    current: DataFrame, dim_date: DataFrame, dim_site: DataFrame, dim_vendortechnology: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Inner-join current incidents to date, site and vendor-technology. ``keep`` names further incident columns to pass on.

    An incident with a NULL or unknown key drops out; a dimension key held by two
    rows yields the incident twice. Join strategy is left to Spark: the calendar
    and vendor catalogue are tiny and fall under the broadcast threshold, while the
    site dimension (which grows with the network) is broadcast only when its
    measured size allows it and otherwise shuffled, with adaptive execution
    splitting the hub site's oversized partition.
    """
    fact = current.withColumn("sla_breach_flag", yes_flag(F.col("sla_breach"))).drop("sla_breach")
    joined = (
        fact.join(dim_date.select(*DATE_COLUMNS), "date_id")
        .join(dim_site.select(*SITE_COLUMNS), "site_id")
        .join(dim_vendortechnology.select(*VENDOR_COLUMNS), "vendortech_id")
    )
    return joined.select(*FLAT_COLUMNS, *(keep or []))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL users and return the named view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

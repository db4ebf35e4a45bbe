"""Incident (telecom service assurance) jobs over the flat incident view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions.formats import percent_text
from kpiloom.functions.rules import lower_is_better_grade, normalized_label, yes_flag
from kpiloom.model import TELECOM
from kpiloom.operators.kpis import kpi_table, kpi_values
from kpiloom.operators.periods import (
    filter_date_range,
    in_months,
    kpi_series,
    latest_windows,
    reporting_period,
    rolling_rate_comparison,
    week_start,
    window_comparison,
)
from kpiloom.operators.rankings import Ranking, rank_contributors
from kpiloom.operators.star import FLAT_COLUMNS, publish_view
from kpiloom.operators.current import upsert_batch
from kpiloom.plans.common import flat_view, telecom
from kpiloom.sources.schemas import FACT_INCIDENT
from kpiloom.sources.storage import PartitionedVersionedTable, new_run_dir
from kpiloom.sources.tables import Tables

FLAT_VIEW_NAME = "incident_flat"

# Threshold rule of the breach rate when no model row is at hand (lower is better).
BREACH_GOOD, BREACH_WARNING = 0.06, 0.10

# The breach-rate diagnostics: top three states, vendors and fault categories.
BREACH_DIAGNOSTICS = [
    Ranking("top_state", "state_ut", "sla_breach_flag", "avg"),
    Ranking("top_vendor", "vendor", "sla_breach_flag", "avg"),
    Ranking("top_fault", "fault_category", "sla_breach_flag", "avg"),
]

# Dimensions profiled by incident_dimension_profile, in output order.
PROFILE_DIMENSIONS = [
    "state_ut",
    "city",
    "zone",
    "vendor",
    "technology",
    "severity",
    "fault_category",
    "resolution_type",
]


def incident_current_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the current-incident table (one row per incident, newest version) and return it.

    The whole feed is merged as one batch into the versioned table under ``out_dir``, which keeps what
    earlier runs put there (default: a fresh folder of the shared work root); the streaming ingest
    applies the same merge per micro-batch.
    """
    table = PartitionedVersionedTable(spark, f"{out_dir or new_run_dir(spark, 'incident_current')}/current", FACT_INCIDENT)
    latest = table.latest()
    version = 0 if latest is None else latest + 1
    upsert_batch(table, Tables(spark, base_dir).fact_incident, version)
    return table.read(version)


def incident_flat_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the flat incident view and publish it as the temp view ``incident_flat``."""
    return publish_view(flat_view(spark, base_dir), FLAT_VIEW_NAME)


def write_flat_view(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat incident view as a table partitioned by ``year_month`` and return it.

    Built once per load, it spares later jobs the deduplication and joins, and
    reads with a filter on ``year_month`` skip whole months. ``out_dir`` defaults to a fresh folder of
    the shared work root.
    """
    path = f"{out_dir or new_run_dir(spark, 'incident_flat_view')}/incident_flat"
    flat_view(spark, base_dir).write.mode("overwrite").partitionBy("year_month").parquet(path)
    return spark.read.parquet(path).select(*FLAT_COLUMNS)


def incident_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The telecom KPIs of the model, one row per KPI in model order."""
    return kpi_values(flat_view(spark, base_dir), telecom(spark, base_dir)).orderBy("position")


def sla_breach_rate_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Is the SLA breach rate acceptable? Value, display text and grade in one row."""
    rate = flat_view(spark, base_dir).agg(F.avg("sla_breach_flag").alias("value"))
    return rate.select(
        F.lit("sla_breach_rate").alias("metric"),
        "value",
        F.when(F.col("value").isNotNull(), percent_text(F.col("value"))).alias("display_value"),
        lower_is_better_grade(F.col("value"), F.lit(BREACH_GOOD), F.lit(BREACH_WARNING)).alias("status"),
    )


def incident_kpis_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven incident KPIs per zone, side by side."""
    return kpi_table(flat_view(spark, base_dir), telecom(spark, base_dir), by=["zone"])


def incident_breach_rate_in_range(
    spark: SparkSession,
    base_dir: str,
    start_date: str | dt.date = "2025-01-01",
    end_date: str | dt.date = "2025-03-31",
    flat: DataFrame | None = None,
) -> DataFrame:
    """Incidents, breach rate and resolution time between two dates, both included.

    With ``flat``, a view written by ``write_flat_view``, only the months in question are read; without it, the whole feed.
    """
    lo, hi = F.to_date(F.lit(str(start_date))), F.to_date(F.lit(str(end_date)))
    rows = filter_date_range(flat_view(spark, base_dir), "date", start_date, end_date) if flat is None else in_months(flat, start_date, end_date)
    return rows.agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("sla_breach_flag").alias("breach_rate"),
        F.avg("resolution_minutes").alias("avg_resolution_time"),
    ).select(lo.alias("start_date"), hi.alias("end_date"), "incidents", "breach_rate", "avg_resolution_time")


def incident_dimension_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, breach rate, resolution time and cost per value of every model dimension.

    All dimensions are profiled in one scan through grouping sets.
    """
    flat = flat_view(spark, base_dir)
    dims = PROFILE_DIMENSIONS
    grouped = flat.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("sla_breach_flag").alias("breach_rate"),
        F.avg("resolution_minutes").alias("avg_resolution_time"),
        F.sum("estimated_total_incident_cost").cast("double").alias("total_cost"),
        F.grouping_id().alias("__gid"),
    )
    n = len(dims)
    gid = {d: (1 << n) - 1 - (1 << (n - 1 - j)) for j, d in enumerate(dims)}
    dimension = F.coalesce(*[F.when(F.col("__gid") == gid[d], F.lit(d)) for d in dims])
    value = F.coalesce(*[F.when(F.col("__gid") == gid[d], F.col(d).cast("string")) for d in dims])
    return grouped.select(
        dimension.alias("dimension"),
        value.alias("value"),
        "incidents",
        "breach_rate",
        "avg_resolution_time",
        "total_cost",
    )


def kpi_cost_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispatch and service-impact cost as shares of total cost (ratios of exact sums)."""
    sums = flat_view(spark, base_dir).agg(
        F.sum("estimated_total_incident_cost").cast("double").alias("total_cost"),
        F.sum("dispatch_cost").cast("double").alias("__dispatch"),
        F.sum("estimated_service_impact_cost").cast("double").alias("__impact"),
    )
    return sums.select(
        "total_cost",
        F.try_divide(F.col("__dispatch"), F.col("total_cost")).alias("dispatch_cost_share"),
        F.try_divide(F.col("__impact"), F.col("total_cost")).alias("service_impact_cost_share"),
    )


def kpi_flag_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Escalation, repeat-fault and dispatch rates (a yes in any case or spacing counts)."""
    return flat_view(spark, base_dir).agg(
        F.avg(yes_flag(F.col("escalation"))).alias("escalation_rate"),
        F.avg(yes_flag(F.col("repeat_fault"))).alias("repeat_fault_rate"),
        F.avg(yes_flag(F.col("dispatch_required"))).alias("dispatch_rate"),
    )


def monthly_circle_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service assurance KPIs per month and circle."""
    kpis = ["incident_count", "sla_breach_rate", "avg_resolution_time", "total_cost", "customers_impacted", "cost_per_incident"]
    return kpi_table(flat_view(spark, base_dir), telecom(spark, base_dir), by=["year_month", "circle"], kpis=kpis)


def _latest_rows(spark: SparkSession, base_dir: str, flat: DataFrame | None) -> tuple[DataFrame, str | None]:
    """What a seven-day comparison reads: the last months of a view written by ``write_flat_view``, or without one the whole feed."""
    return (flat_view(spark, base_dir), None) if flat is None else latest_windows(flat, 7)


def _single_comparison(spark: SparkSession, base_dir: str, kpi: str, flat: DataFrame | None) -> DataFrame:
    rows, latest = _latest_rows(spark, base_dir, flat)
    cmp = window_comparison(rows, telecom(spark, base_dir), days=7, kpis=[kpi], as_of=latest)
    return cmp.select("window", "current", "previous", "change_pct", "direction")


def breach_rate_7day_comparison(spark: SparkSession, base_dir: str, flat: DataFrame | None = None) -> DataFrame:
    """Breach rate of the latest seven days in the data against the seven before."""
    return _single_comparison(spark, base_dir, "sla_breach_rate", flat)


def incident_count_7day_comparison(spark: SparkSession, base_dir: str, flat: DataFrame | None = None) -> DataFrame:
    """Incident count of the latest seven days against the seven before."""
    return _single_comparison(spark, base_dir, "incident_count", flat)


def zone_breach_rate_comparison(spark: SparkSession, base_dir: str, flat: DataFrame | None = None) -> DataFrame:
    """Seven-day breach rate comparison per zone, all zones over the same dates."""
    rows, latest = _latest_rows(spark, base_dir, flat)
    cmp = window_comparison(rows, telecom(spark, base_dir), days=7, kpis=["sla_breach_rate"], by=["zone"], as_of=latest)
    return cmp.select("zone", "current", "previous", "change_pct", "direction")


def incident_weekly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incident KPIs per week (Monday start)."""
    return kpi_series(flat_view(spark, base_dir), telecom(spark, base_dir), week_start(F.col("date")), "week_start")


def daily_breach_rate_rolling_7day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar day: seven-day breach rate ending that day against the seven days before."""
    return rolling_rate_comparison(flat_view(spark, base_dir), "date", "sla_breach_flag", days=7)


def incident_breach_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three states, vendors and fault categories by breach rate."""
    return rank_contributors(flat_view(spark, base_dir), BREACH_DIAGNOSTICS)


def top_vendors_by_breach_per_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, the three vendors with the highest breach rate."""
    per_vendor = flat_view(spark, base_dir).groupBy("zone", "vendor").agg(
        F.avg("sla_breach_flag").alias("value"), F.count(F.lit(1)).alias("incidents")
    )
    order = Window.partitionBy("zone").orderBy(F.col("value").desc(), F.col("vendor").asc_nulls_last())
    return (
        per_vendor.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= 3)
        .select("zone", "rank", "vendor", "value", "incidents", percent_text(F.col("value")).alias("display"))
    )


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Global top ``k`` by ``order`` with a 1-based ``rank`` (a sorted take, no full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_cost_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten sites with the highest total incident cost."""
    per_site = flat_view(spark, base_dir).groupBy("site_id").agg(
        F.sum("estimated_total_incident_cost").cast("double").alias("total_cost"),
        F.count(F.lit(1)).alias("incidents"),
        F.avg("sla_breach_flag").alias("breach_rate"),
        F.min("zone").alias("zone"),
        F.min("state_ut").alias("state_ut"),
    ).where(F.col("total_cost").isNotNull())
    ranked = _ranked(per_site, [F.col("total_cost").desc(), F.col("site_id").asc()], 10)
    return ranked.select("rank", "site_id", "zone", "state_ut", "incidents", "breach_rate", "total_cost")


def repeat_fault_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty sites with the most repeat faults."""
    per_site = flat_view(spark, base_dir).groupBy("site_id").agg(
        F.sum(yes_flag(F.col("repeat_fault"))).cast("bigint").alias("repeat_incidents"),
        F.count(F.lit(1)).alias("incidents"),
    )
    ranked = _ranked(per_site, [F.col("repeat_incidents").desc(), F.col("site_id").asc()], 20)
    return ranked.select(
        "rank",
        "site_id",
        "repeat_incidents",
        "incidents",
        (F.col("repeat_incidents") / F.col("incidents")).alias("repeat_rate"),
    )


def vendor_technology_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, breach rate with its grade, resolution time and cost per vendor and technology."""
    per_vt = flat_view(spark, base_dir).groupBy("vendor", "technology").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("sla_breach_flag").alias("sla_breach_rate"),
        F.avg("resolution_minutes").alias("avg_resolution_time"),
        F.sum("estimated_total_incident_cost").cast("double").alias("total_cost"),
    )
    grade = lower_is_better_grade(F.col("sla_breach_rate"), F.lit(BREACH_GOOD), F.lit(BREACH_WARNING))
    return per_vt.withColumn("status", grade)


def escalation_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Escalation, dispatch and breach rates per severity (spelling normalised)."""
    sev = normalized_label(F.col("severity")).alias("severity")
    return flat_view(spark, base_dir).groupBy(sev).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg(yes_flag(F.col("escalation"))).alias("escalation_rate"),
        F.avg(yes_flag(F.col("dispatch_required"))).alias("dispatch_rate"),
        F.avg("sla_breach_flag").alias("sla_breach_rate"),
        F.avg("resolution_minutes").alias("avg_resolution_time"),
    )


def resolution_vs_severity_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each zone's mean resolution time against the mean its severity mix predicts.

    One aggregate per (zone, severity) feeds both the network severity means and the
    zone figures, so the detail rows are scanned once.
    """
    rows = flat_view(spark, base_dir).where(
        F.col("resolution_minutes").isNotNull() & F.col("severity").isNotNull()
    )
    cells = rows.groupBy("zone", normalized_label(F.col("severity")).alias("sev")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("resolution_minutes").alias("s")
    )
    means = cells.groupBy("sev").agg((F.sum("s") / F.sum("n")).alias("m"))
    return (
        cells.join(means, "sev")
        .groupBy("zone")
        .agg(F.sum("n").alias("incidents"), F.sum("s").alias("__s"), F.sum(F.col("n") * F.col("m")).alias("__e"))
        .select(
            "zone",
            "incidents",
            (F.col("__s") / F.col("incidents")).alias("actual"),
            (F.col("__e") / F.col("incidents")).alias("expected"),
            F.try_divide(F.col("__s"), F.col("__e")).alias("ratio"),
        )
    )


def incident_reporting_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest incident date."""
    return reporting_period(flat_view(spark, base_dir), "date").select(
        F.lit(TELECOM).alias("project"), "start_date", "end_date"
    )

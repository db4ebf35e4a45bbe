"""Data quality jobs over the incident feed and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.operators.quality import duplicate_dimension_keys, flat_view_audit, validate_feed
from kpiloom.plans.common import current_incidents
from kpiloom.sources.storage import new_run_dir
from kpiloom.sources.tables import Tables


def incident_feed_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every arriving incident row that breaks a rule, with its reasons and number of copies.

    The rejected rows are written to a quarantine table under ``out_dir``
    (default: a fresh folder of the shared work root) and returned from there.
    """
    t = Tables(spark, base_dir)
    rejected = validate_feed(t.fact_incident, t.dim_date, t.dim_site, t.dim_vendortechnology)
    path = f"{out_dir or new_run_dir(spark, 'incident_feed_validation')}/incident_quarantine"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dimension_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys held by more than one row and how many incidents they repeat."""
    t = Tables(spark, base_dir)
    dims = {
        "dim_date": (t.dim_date, "date_id"),
        "dim_site": (t.dim_site, "site_id"),
        "dim_vendortechnology": (t.dim_vendortechnology, "vendortech_id"),
    }
    return duplicate_dimension_keys(current_incidents(spark, base_dir), dims)


def flat_view_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account for every current incident: dropped per missing key, kept, and extra rows."""
    t = Tables(spark, base_dir)
    return flat_view_audit(current_incidents(spark, base_dir), t.dim_date, t.dim_site, t.dim_vendortechnology)

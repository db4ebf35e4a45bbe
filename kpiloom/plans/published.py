"""The incident view as a published table that follows its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators.current import latest_versions
from kpiloom.operators.star import flat_incident_view
from kpiloom.sources.months import apply_load, write_months
from kpiloom.sources.storage import new_run_dir
from kpiloom.sources.tables import Tables


def refresh_incident_view(spark: SparkSession, base_dir: str, load: DataFrame, path: str) -> DataFrame:
    """Applies newly arrived feed rows to the view at ``path`` and reports each month's rows, added and removed ones.

    The other tables are read from ``base_dir``; the feed's earlier rows are not needed.
    """
    return apply_load(path, incident_view_of(spark, base_dir, load), load, "incident_id")


def incident_view_of(spark: SparkSession, base_dir: str, feed: DataFrame) -> DataFrame:
    """The flat incident view of some rows of the feed."""
    t = Tables(spark, base_dir)
    return flat_incident_view(latest_versions(feed), t.dim_date, t.dim_site, t.dim_vendortechnology)


def incident_view_refresh(spark: SparkSession, base_dir: str, since: str = "2025-12-01T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Publishes the incident view as it stood at ``since``, applies everything that arrived later as one load, and reports what changed.

    The view lies by month under ``out_dir`` (default: a fresh folder of the shared work root).
    """
    feed, late = Tables(spark, base_dir).fact_incident, F.col("load_ts") >= F.lit(since).cast("timestamp")
    path = f"{out_dir or new_run_dir(spark, 'incident_view')}/incident_flat"
    write_months(incident_view_of(spark, base_dir, feed.where(~late)), path, anew=True)
    return refresh_incident_view(spark, base_dir, feed.where(late), path)

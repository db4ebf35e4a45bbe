"""Streaming jobs: each runs its stream over the available feed and returns the resulting table.

``out_dir`` holds a job's tables and its stream checkpoint: run again on the same folder, a
job applies only what is new or was left undone. Without it, a run takes a fresh
folder of the shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.plans.common import load_model
from kpiloom.sources.storage import new_run_dir
from kpiloom.sources.tables import Tables, table_path
from kpiloom.streaming.ingest import incident_feed, run_incident_ingest
from kpiloom.streaming.monitors import (
    LATE_SCHEMA,
    run_alarm_sessions,
    run_hourly_arrivals,
    run_late_records,
)
from kpiloom.streaming.questions import question_stream, run_question_routing


def _ingest(spark: SparkSession, base_dir: str, out_dir: str, with_daily: bool):
    t = Tables(spark, base_dir)
    feed = incident_feed(spark, table_path(base_dir, "fact_incident"))
    return run_incident_ingest(spark, feed, out_dir, t.dim_date, t.dim_site, t.dim_vendortechnology, with_daily)


def incident_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the incident feed into the current-incident table (with quarantine); return the table."""
    sink = _ingest(spark, base_dir, out_dir or new_run_dir(spark, "incident_stream_ingest"), with_daily=False)
    return sink.current.read_latest()


def stream_daily_incident_kpis(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily incident KPIs kept current while the feed streams; return the final daily table."""
    sink = _ingest(spark, base_dir, out_dir or new_run_dir(spark, "stream_daily_incident_kpis"), with_daily=True)
    return sink.daily.read_latest()


def stream_breach_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Days whose breach rate is in the critical band, kept current while the feed streams."""
    sink = _ingest(spark, base_dir, out_dir or new_run_dir(spark, "stream_breach_alerts"), with_daily=True)
    return sink.alerts.read_latest()


def stream_arrival_hourly_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arrivals, distinct incidents and late arrivals per arrival hour."""
    feed = incident_feed(spark, table_path(base_dir, "fact_incident"))
    return run_hourly_arrivals(spark, feed, out_dir or new_run_dir(spark, "stream_arrival_hourly_counts"))


def stream_late_incidents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incident records that arrived 48 hours or more after their incident day began."""
    feed = incident_feed(spark, table_path(base_dir, "fact_incident"))
    return run_late_records(spark, feed, out_dir or new_run_dir(spark, "stream_late_incidents")).read_all(LATE_SCHEMA)


def stream_site_alarm_storms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bursts of new incidents at one site, no more than six hours apart, of three or more."""
    feed = incident_feed(spark, table_path(base_dir, "fact_incident"))
    return run_alarm_sessions(spark, feed, out_dir or new_run_dir(spark, "stream_site_alarm_storms"))


def stream_question_routing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Questions routed to KPIs as they are asked; returns the appended table."""
    model = load_model(spark, base_dir)
    stream = question_stream(spark, table_path(base_dir, "questions"))
    table = run_question_routing(spark, stream, model, out_dir or new_run_dir(spark, "stream_question_routing"))
    return spark.read.parquet(table)

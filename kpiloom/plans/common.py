"""Shared building blocks of the jobs: the model, current incidents, the flat view, clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.model import RETAIL, TELECOM, KpiModel, Project
from kpiloom.operators.current import latest_versions
from kpiloom.operators.retail import clean_retail_lines
from kpiloom.operators.star import flat_incident_view
from kpiloom.sources.storage import modification_time
from kpiloom.sources.tables import Tables, table_path


_MODELS: dict[tuple[str, int], KpiModel] = {}


def load_model(spark: SparkSession, base_dir: str) -> KpiModel:
    """The KPI model of a data folder, parsed once per version of its table.

    The model is configuration: it is read with a bounded collect and kept until
    the table's modification time changes, so a job that needs it several times
    does not run a Spark job each time.
    """
    path = table_path(base_dir, "kpi_model")
    key = (path, modification_time(spark, path))
    model = _MODELS.get(key)
    if model is None:
        model = KpiModel.from_dataframe(Tables(spark, base_dir).kpi_model, projects=(TELECOM, RETAIL))
        _MODELS[key] = model
    return model


def telecom(spark: SparkSession, base_dir: str) -> Project:
    return load_model(spark, base_dir).project(TELECOM)


def retail(spark: SparkSession, base_dir: str) -> Project:
    return load_model(spark, base_dir).project(RETAIL)


def current_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every incident in the feed."""
    return latest_versions(Tables(spark, base_dir).fact_incident)


def flat_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat incident view every incident KPI reads."""
    t = Tables(spark, base_dir)
    return flat_incident_view(current_incidents(spark, base_dir), t.dim_date, t.dim_site, t.dim_vendortechnology)


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted retail lines, one per line, with real order dates."""
    return clean_retail_lines(Tables(spark, base_dir).retail_lines)

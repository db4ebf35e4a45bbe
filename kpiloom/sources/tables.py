"""Parquet table access with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one ``<name>.parquet`` file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; tables without one are read as stored."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder.

    Every property returns a fresh lazy DataFrame, so nothing is read until an
    action runs, and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def fact_incident(self) -> DataFrame:
        return self.read("fact_incident")

    @property
    def dim_date(self) -> DataFrame:
        return self.read("dim_date")

    @property
    def dim_site(self) -> DataFrame:
        return self.read("dim_site")

    @property
    def dim_vendortechnology(self) -> DataFrame:
        return self.read("dim_vendortechnology")

    @property
    def retail_lines(self) -> DataFrame:
        return self.read("retail_lines")

    @property
    def questions(self) -> DataFrame:
        return self.read("questions")

    @property
    def report_requests(self) -> DataFrame:
        return self.read("report_requests")

    @property
    def kpi_model(self) -> DataFrame:
        return self.read("kpi_model")

    @property
    def kpi_expectations(self) -> DataFrame:
        return self.read("kpi_expectations")

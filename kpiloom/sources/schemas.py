"""Declared schemas of the raw tables the engine reads.

Reading with a declared schema (instead of trusting whatever a file carries) makes
a drifted export fail at scan time with a clear message and lets Spark skip schema
inference on large folders.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RETAIL_MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACT_INCIDENT = _schema(
    ("incident_id", LongType()),
    ("fault_id", LongType()),
    ("date_id", IntegerType()),
    ("site_id", LongType()),
    ("vendortech_id", LongType()),
    ("fault_name", StringType()),
    ("fault_category", StringType()),
    ("network_layer", StringType()),
    ("fault_type", StringType()),
    ("severity", StringType()),
    ("resolution_type", StringType()),
    ("resolution_minutes", DoubleType()),
    ("sla_target_minutes", DoubleType()),
    ("customers_impacted", LongType()),
    ("sla_breach", StringType()),
    ("dispatch_required", StringType()),
    ("dispatch_cost", MONEY),
    ("estimated_operational_cost", MONEY),
    ("estimated_service_impact_cost", MONEY),
    ("estimated_total_incident_cost", MONEY),
    ("repeat_fault", StringType()),
    ("escalation", StringType()),
    ("load_ts", TimestampType()),
)

DIM_DATE = _schema(
    ("date_id", IntegerType()),
    ("date", DateType()),
    ("year", IntegerType()),
    ("quarter", StringType()),
    ("month_number", IntegerType()),
    ("month_name", StringType()),
    ("month_short", StringType()),
    ("year_month", StringType()),
)

DIM_SITE = _schema(
    ("site_id", LongType()),
    ("zone", StringType()),
    ("state_ut", StringType()),
    ("circle", StringType()),
    ("city", StringType()),
    ("site_cluster", StringType()),
    ("site_type", StringType()),
)

DIM_VENDORTECHNOLOGY = _schema(
    ("vendortech_id", LongType()),
    ("vendor", StringType()),
    ("technology", StringType()),
)

RETAIL_LINES = _schema(
    ("line_id", LongType()),
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("market", StringType()),
    ("region", StringType()),
    ("country", StringType()),
    ("state", StringType()),
    ("segment", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("ship_mode", StringType()),
    ("order_priority", StringType()),
    ("sales", RETAIL_MONEY),
    ("profit", RETAIL_MONEY),
    ("quantity", IntegerType()),
    ("discount", DecimalType(4, 2)),
    ("shipping_cost", RETAIL_MONEY),
    ("time_for_shipping", IntegerType()),
)

QUESTIONS = _schema(
    ("question_id", LongType()),
    ("asked_at", TimestampType()),
    ("project", StringType()),
    ("question", StringType()),
)

REPORT_REQUESTS = _schema(
    ("report_id", LongType()),
    ("position", IntegerType()),
    ("project", StringType()),
    ("kpi", StringType()),
)

KPI_MODEL = _schema(
    ("project", StringType()),
    ("position", IntegerType()),
    ("kpi", StringType()),
    ("label", StringType()),
    ("kpi_type", StringType()),
    ("column_name", StringType()),
    ("formula", StringType()),
    ("display_format", StringType()),
    ("direction", StringType()),
    ("good", DoubleType()),
    ("warning", DoubleType()),
)

KPI_EXPECTATIONS = _schema(
    ("project", StringType()),
    ("kpi", StringType()),
    ("expected", DoubleType()),
    ("source", StringType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "fact_incident": FACT_INCIDENT,
    "dim_date": DIM_DATE,
    "dim_site": DIM_SITE,
    "dim_vendortechnology": DIM_VENDORTECHNOLOGY,
    "retail_lines": RETAIL_LINES,
    "questions": QUESTIONS,
    "report_requests": REPORT_REQUESTS,
    "kpi_model": KPI_MODEL,
    "kpi_expectations": KPI_EXPECTATIONS,
}

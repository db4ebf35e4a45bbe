"""kpiloom: KPI analytics on Spark.

Declarative KPI models evaluated as Spark aggregates: KPI values, period
comparisons, rankings, grading, reconciliation, findings, scorecards, evidence,
question routing, data-quality checks and streaming ingest.
"""

__version__ = "0.1.0"

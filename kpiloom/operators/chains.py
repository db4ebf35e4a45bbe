"""Chains of repeat faults: incidents of one fault at one site linked when at most a week apart.

Linking is transitive, so a chain is a run of dates in which consecutive
incidents of the same (site, fault) are at most ``gap_days`` apart: a
gaps-and-islands problem, not a general graph. The expensive part is reduced
first: incidents collapse to distinct (site, fault, date) triples, whose number
per (site, fault) is bounded by the calendar span, so the ordered window never
holds more than one row per day, however many incidents a hot site produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_chains(flat: DataFrame, gap_days: int = 7, min_size: int = 2) -> DataFrame:
    """``incident_id, chain_id, chain_size, chain_start, chain_end`` for chains of ``min_size`` or more."""
    nodes = flat.select("incident_id", "site_id", "fault_id", "date").dropDuplicates(["incident_id"])
    # One row per (site, fault, day): the day's smallest incident and its count.
    days = nodes.groupBy("site_id", "fault_id", "date").agg(
        F.min("incident_id").alias("__min_id"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy("site_id", "fault_id").orderBy("date")
    gap = F.datediff(F.col("date"), F.lag("date").over(w))
    runs = days.withColumn("__new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0)).withColumn(
        "__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # Chain figures per run, computed over the same (site, fault) partitioning.
    chain = Window.partitionBy("site_id", "fault_id", "__run")
    chain_days = (
        runs.withColumn("chain_id", F.min("__min_id").over(chain))
        .withColumn("chain_size", F.sum("__n").over(chain))
        .withColumn("chain_start", F.min("date").over(chain))
        .withColumn("chain_end", F.max("date").over(chain))
        .where(F.col("chain_size") >= min_size)
        .select("site_id", "fault_id", "date", "chain_id", "chain_size", "chain_start", "chain_end")
    )
    return nodes.join(chain_days, ["site_id", "fault_id", "date"]).select(
        "incident_id", "chain_id", F.col("chain_size").cast("bigint").alias("chain_size"), "chain_start", "chain_end"
    )

"""Streaming ingest of the incident feed: current table, quarantine, daily KPIs and breach alerts.

The feed is read with Structured Streaming and every micro-batch is applied by a
``foreachBatch`` function that is safe to replay:

* the current table is upserted on ``incident_id`` (newest ``load_ts`` wins), a
  commutative and idempotent merge, so batch sizes and order do not matter and
  late rows land however late they are (no watermark ever drops them); only the
  incident months a batch touches are rewritten;
* each output is written as version ``n`` of a versioned table, computed only
  from versions below ``n``, so replaying batch ``n`` after a crash rewrites the
  same content; the stream checkpoint makes Spark replay exactly the batches that
  were not committed;
* daily KPIs are revised only for the days the batch touches (the days of the new
  rows and of the versions they replace), and alerts follow from the daily table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators.current import PARTITION, incident_month, upsert_batch
from kpiloom.operators.quality import validate_feed
from kpiloom.operators.star import flat_incident_view
from kpiloom.sources.schemas import FACT_INCIDENT
from kpiloom.sources.storage import PartitionedVersionedTable, VersionedTable, list_partition_values, stream_parquet

DAILY_SCHEMA = "date date, incident_count bigint, sla_breach_rate double, total_cost double"
ALERT_SCHEMA = "date date, incident_count bigint, sla_breach_rate double"
EVENT_SCHEMA = "date date, event string, incident_count bigint, sla_breach_rate double, batch_id bigint"
QUARANTINE_SCHEMA = "incident_id bigint, load_ts timestamp, reasons array<string>, n_copies bigint"

# Breach rate above this is in the critical band (the model's warning limit, lower is better).
ALERT_ABOVE = 0.10


def incident_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The incident feed as a stream, read with its declared schema (files in arrival order)."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    return stream_parquet(spark, path, FACT_INCIDENT, options)


def daily_kpis(flat: DataFrame) -> DataFrame:
    """Incident count, breach rate and total cost per incident date."""
    return flat.groupBy("date").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg("sla_breach_flag").alias("sla_breach_rate"),
        F.sum("estimated_total_incident_cost").cast("double").alias("total_cost"),
    )


@dataclass
class IncidentIngest:
    """The per-batch function of the ingest stream, and the tables it maintains under ``out_dir``."""

    spark: SparkSession
    out_dir: str
    dim_date: DataFrame
    dim_site: DataFrame
    dim_vendortechnology: DataFrame
    with_daily: bool = True

    def alert_log(self) -> DataFrame:
        """Every alert event so far: a day 'raised' when it entered the critical band,
        'retracted' when a correction took it out, with the batch that did it."""
        return self.alert_events.read_all(EVENT_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Every quarantined row written so far (each rejected arrival once)."""
        versions = self.quarantine.versions()
        months = sorted({m for v in versions for m in list_partition_values(self.spark, self.quarantine.path(v), PARTITION)})
        return self.quarantine.read_partitions(QUARANTINE_SCHEMA, PARTITION, months)

    def __post_init__(self):
        self.current = PartitionedVersionedTable(self.spark, f"{self.out_dir}/current", FACT_INCIDENT)
        self.quarantine = VersionedTable(self.spark, f"{self.out_dir}/quarantine")
        self.daily = PartitionedVersionedTable(self.spark, f"{self.out_dir}/daily", DAILY_SCHEMA)
        self.alerts = PartitionedVersionedTable(self.spark, f"{self.out_dir}/alerts", ALERT_SCHEMA)
        self.alert_events = VersionedTable(self.spark, f"{self.out_dir}/alert_events")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Several outputs read the batch; keep it in memory (recomputed from the
        # source files if an executor is lost, which is deterministic).
        batch = batch.select(*FACT_INCIDENT.fieldNames()).persist()
        try:
            before = self.current.latest(before=batch_id)
            touched = upsert_batch(self.current, batch, batch_id)
            self._quarantine(batch, batch_id, touched)
            if self.with_daily:
                self._revise_days(self.current.read(before, touched), batch, batch_id, touched)
        finally:
            batch.unpersist()

    def _quarantine(self, batch: DataFrame, batch_id: int, touched: list[str]) -> None:
        """Write the batch's rejected rows that earlier batches have not written yet.

        The quarantine log is partitioned by incident month like the current table,
        so the check against earlier batches reads only the months this batch touches.
        """
        rejected = validate_feed(batch, self.dim_date, self.dim_site, self.dim_vendortechnology, keep=["date_id"])
        rejected = rejected.withColumn(PARTITION, incident_month(F.col("date_id"))).drop("date_id")
        seen = self.quarantine.read_partitions(QUARANTINE_SCHEMA, PARTITION, touched, upto=batch_id - 1).select(
            "incident_id", "load_ts"
        )
        fresh = rejected.join(seen, ["incident_id", "load_ts"], "left_anti")
        fresh.write.mode("overwrite").partitionBy(PARTITION).parquet(self.quarantine.path(batch_id))

    def _revise_days(self, previous: DataFrame, batch: DataFrame, batch_id: int, touched: list[str]) -> None:
        """Recompute the days the batch touches; daily KPIs and alerts rewrite only touched months."""
        replaced = previous.join(batch.select("incident_id").distinct(), "incident_id", "left_semi")
        touched_ids = batch.select("date_id").union(replaced.select("date_id")).where(F.col("date_id").isNotNull()).distinct()
        touched_days = touched_ids.join(self.dim_date.select("date_id", "date"), "date_id").select("date").distinct()
        current = self.current.read(batch_id, touched)
        in_days = current.join(touched_ids, "date_id", "left_semi")
        fresh = daily_kpis(flat_incident_view(in_days, self.dim_date, self.dim_site, self.dim_vendortechnology))
        kept = self.daily.read_latest(before=batch_id, partitions=touched).join(touched_days, "date", "left_anti")
        month = F.date_format(F.col("date"), "yyyyMM")
        self.daily.commit(batch_id, kept.unionByName(fresh).withColumn(PARTITION, month), PARTITION, touched)

        before = self.alerts.read_latest(before=batch_id, partitions=touched)
        alerts = self.daily.read(batch_id, touched).where(F.col("sla_breach_rate") > ALERT_ABOVE)
        self.alerts.commit(
            batch_id, alerts.select("date", "incident_count", "sla_breach_rate").withColumn(PARTITION, month), PARTITION, touched
        )
        now = self.alerts.read(batch_id, touched)
        raised = now.join(before.select("date"), "date", "left_anti").withColumn("event", F.lit("raised"))
        retracted = before.join(now.select("date"), "date", "left_anti").withColumn("event", F.lit("retracted"))
        events = raised.unionByName(retracted).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.alert_events.write(events.select("date", "event", "incident_count", "sla_breach_rate", "batch_id"), batch_id)


def run_incident_ingest(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    dim_date: DataFrame,
    dim_site: DataFrame,
    dim_vendortechnology: DataFrame,
    with_daily: bool = True,
    available_now: bool = True,
) -> IncidentIngest:
    """Run the ingest stream until the available feed is consumed (or start it continuously).

    ``out_dir`` holds the stream checkpoint and every table; restarting with the
    same ``out_dir`` resumes from the checkpoint without losing or repeating a batch.
    """
    sink = IncidentIngest(spark, out_dir, dim_date, dim_site, dim_vendortechnology, with_daily)
    writer = feed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return sink


"""Feed monitors on the incident stream: hourly arrivals, late records, alarm storms.

Time here is arrival time (``load_ts``). Files may reach the feed in any order, so
the hourly counts and the late records use no watermark: each batch is written as one version
of a table, and a file that comes late revises its hours. Incident days come from ``date_id`` read as a UTC date; all
times are computed from epoch seconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.sources.storage import VersionedTable

LATE_AFTER_HOURS = 48


def incident_day_start(date_id: Column) -> Column:
    """00:00 UTC of the day ``date_id`` (yyyyMMdd) names, as epoch seconds; NULL if unreadable."""
    day = F.try_to_date(date_id.cast("string"), "yyyyMMdd")
    return F.unix_date(day).cast("bigint") * 86400


def delay_hours(date_id: Column, load_ts: Column) -> Column:
    """Hours from the start of the incident day to the arrival."""
    return (F.unix_micros(load_ts) - incident_day_start(date_id) * 1_000_000) / 3_600_000_000.0


def is_late(date_id: Column, load_ts: Column) -> Column:
    """Arrived 48 hours or more after the start of its incident day (unreadable days are not late)."""
    return F.coalesce(delay_hours(date_id, load_ts) >= LATE_AFTER_HOURS, F.lit(False))


def late_records(feed: DataFrame) -> DataFrame:
    """One row per distinct (incident_id, load_ts) arriving 48 hours or more after its day started."""
    late = feed.where(is_late(F.col("date_id"), F.col("load_ts"))).dropDuplicates(["incident_id", "load_ts"])
    return late.select("incident_id", "load_ts", "date_id", delay_hours(F.col("date_id"), F.col("load_ts")).alias("delay_hours"))


LATE_SCHEMA = "incident_id bigint, load_ts timestamp, date_id int, delay_hours double"


def _run_batches(feed: DataFrame, sink, out_dir: str) -> None:
    """Applies ``sink`` to the available batches that ``out_dir`` hasn't had yet."""
    writer = feed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def run_late_records(spark: SparkSession, feed: DataFrame, out_dir: str) -> VersionedTable:
    """Stream the feed and write each late record once; returns the log of late records.

    A batch is compared with the records written before it in its own range of arrival times only.
    """
    log = VersionedTable(spark, f"{out_dir}/late_incidents")

    def sink(batch: DataFrame, batch_id: int) -> None:
        late = late_records(batch).persist()
        try:
            first, last = late.agg(F.min("load_ts"), F.max("load_ts")).first()
            if first is not None:
                known = log.read_all(LATE_SCHEMA, upto=batch_id - 1).where(F.col("load_ts").between(first, last))
                log.write(late.join(known.select("incident_id", "load_ts"), ["incident_id", "load_ts"], "left_anti"), batch_id)
        finally:
            late.unpersist()

    _run_batches(feed, sink, out_dir)
    return log


PARTIAL_SCHEMA = "window_start timestamp, incident_id bigint, n bigint, late bigint"


def hourly_incident_partials(feed: DataFrame) -> DataFrame:
    """Rows and late rows per (arrival hour, incident); partials of several batches add up."""
    late = is_late(F.col("date_id"), F.col("load_ts")).cast("bigint")
    grouped = feed.groupBy(F.window("load_ts", "1 hour").alias("w"), "incident_id").agg(F.count(F.lit(1)).alias("n"), F.sum(late).alias("late"))
    return grouped.select(F.col("w.start").alias("window_start"), "incident_id", "n", "late")


def hourly_rows(partials: DataFrame) -> DataFrame:
    """Hourly windows from the partials of any number of batches."""
    merged = partials.groupBy("window_start", "incident_id").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    return merged.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("arrivals"),
        F.count(F.lit(1)).alias("distinct_incidents"),
        F.sum("late").cast("bigint").alias("late_arrivals"),
    ).select(
        "window_start",
        F.timestamp_seconds(F.unix_seconds(F.col("window_start")) + 3600).alias("window_end"),
        "arrivals",
        "distinct_incidents",
        "late_arrivals",
    )


def run_hourly_arrivals(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Stream the feed, write each batch's hourly partials, and return the hours of all batches so far."""
    log = VersionedTable(spark, f"{out_dir}/hourly_partials")
    _run_batches(feed, lambda batch, batch_id: log.write(hourly_incident_partials(batch), batch_id), out_dir)
    return hourly_rows(log.read_all(PARTIAL_SCHEMA))


ARRIVAL_SCHEMA = "incident_id bigint, site_id bigint, load_ts timestamp"


def run_alarm_sessions(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Stream the feed, write each batch's first arrivals, and return the sessions of all batches so far.

    A session is closed once six hours pass at its site without a new incident. Sessions follow from
    all first arrivals, so a file that comes late revises those that it touches.
    """
    log = VersionedTable(spark, f"{out_dir}/first_arrivals")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(first_arrivals(batch).withColumnRenamed("first_ts", "load_ts"), batch_id)

    _run_batches(feed, sink, out_dir)
    return alarm_sessions(first_arrivals(log.read_all(ARRIVAL_SCHEMA)))


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Each incident's first arrival (site and time) from its arrival rows."""
    return arrivals.groupBy("incident_id").agg(
        F.min_by("site_id", "load_ts").alias("site_id"), F.min("load_ts").alias("first_ts")
    )


def alarm_sessions(first_arrivals: DataFrame, gap_hours: int = 6, min_incidents: int = 3, block_hours: int = 6) -> DataFrame:
    """Sessions of first arrivals per site: consecutive arrivals at most ``gap_hours`` apart.

    A hub site can hold a large share of all arrivals, so the ordered windows never
    run over a whole site: arrivals are cut into (site, ``block_hours``) blocks,
    each block's first row is stitched to the previous non-empty block of the same
    site through a per-block summary (one row per site and block, a count bounded
    by the calendar), and session ids come from the latest session start at or
    before each arrival.
    """
    hour = 3_600_000_000
    gap = gap_hours * hour
    a = first_arrivals.where(F.col("site_id").isNotNull()).withColumn("__t", F.unix_micros("first_ts"))
    a = a.withColumn("__block", F.floor(F.col("__t") / (block_hours * hour)).cast("bigint"))
    in_block = Window.partitionBy("site_id", "__block").orderBy("__t", "incident_id")
    a = a.withColumn("__prev", F.lag("__t").over(in_block))
    blocks = a.groupBy("site_id", "__block").agg(F.max("__t").alias("__last"))
    by_site = Window.partitionBy("site_id").orderBy("__block")
    blocks = blocks.withColumn("__prev_block_last", F.lag("__last").over(by_site))
    a = a.join(blocks.select("site_id", "__block", "__prev_block_last"), ["site_id", "__block"])
    prev = F.coalesce(F.col("__prev"), F.col("__prev_block_last"))
    a = a.withColumn("__start", F.when(prev.isNull() | (F.col("__t") - prev > gap), F.col("__t")))
    a = a.withColumn(
        "__block_start", F.max("__start").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    starts = a.groupBy("site_id", "__block").agg(F.max("__start").alias("__last_start"))
    starts = starts.withColumn(
        "__carried",
        F.max("__last_start").over(by_site.rowsBetween(Window.unboundedPreceding, -1)),
    )
    a = a.join(starts.select("site_id", "__block", "__carried"), ["site_id", "__block"])
    a = a.withColumn("__session", F.coalesce(F.col("__block_start"), F.col("__carried")))
    sessions = a.groupBy("site_id", "__session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("first_ts").alias("session_end"),
        F.count(F.lit(1)).alias("incidents"),
    )
    return sessions.where(F.col("incidents") >= min_incidents).select("site_id", "session_start", "session_end", "incidents")

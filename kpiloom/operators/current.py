"""Current versions of a versioned feed: the latest row per key wins.

Incident records arrive more than once (corrections with a later ``load_ts``,
exact re-sends with the same one). The current table keeps, per key, the row with
the greatest version column. Picking the maximum is commutative and idempotent,
so applying the feed in batches of any size, in any grouping, or twice, gives the
same table as one pass over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(feed: DataFrame, key: str = "incident_id", version: str = "load_ts") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Expressed as ``row_number() = 1`` so that Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle: duplicates collapse map-side and only
    one candidate per key and input partition crosses the network. Rows equal in
    key and version are copies, so the pick among them does not matter.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        feed.withColumn("__version_rank", F.row_number().over(w))
        .where(F.col("__version_rank") == 1)
        .drop("__version_rank")
    )


def merge_latest(current: DataFrame, batch: DataFrame, key: str = "incident_id", version: str = "load_ts") -> DataFrame:
    """Upsert ``batch`` into ``current``: a newer version replaces the stored one, an older one is ignored."""
    return latest_versions(current.unionByName(batch.select(*current.columns)), key, version)


def incident_month(date_id):
    """Partition of an incident: the month of its day ``yyyyMM``, or 'none' without a day."""
    return F.coalesce(F.substring(date_id.cast("string"), 1, 6), F.lit("none"))


PARTITION = "incident_month"


def upsert_batch(table, batch: DataFrame, batch_id: int, key: str = "incident_id", version: str = "load_ts") -> DataFrame:
    """Apply ``batch`` to the partitioned current table ``table`` as version ``batch_id``.

    Only the partitions (incident months) the batch touches are read, merged and
    rewritten; untouched partitions are carried over unchanged. A correction may move an incident to
    another month, so the months that hold the batch's incidents so far are touched as well; they are
    found by a scan of ids and days alone, within the batch's range of ids. The new
    version is computed only from committed versions below ``batch_id``, so
    re-applying a batch (a replay after a failure) rewrites the same content, and a
    batch carrying an older version of a row leaves the stored row in place.
    Returns the touched partitions.
    """
    months = batch.select(incident_month(F.col("date_id")).alias(PARTITION)).distinct()
    low, high = batch.agg(F.min(key), F.max(key)).first()
    if low is not None:
        stored = table.read_latest(before=batch_id).where(F.col(key).between(low, high)).select(key, incident_month(F.col("date_id")).alias(PARTITION))
        months = months.union(stored.join(batch.select(key).distinct(), key, "left_semi").select(PARTITION)).distinct()
    # One value per calendar month in the batch: a list bounded by the calendar.
    touched = sorted(r[0] for r in months.collect())
    previous = table.read_latest(before=batch_id, partitions=touched)
    merged = merge_latest(previous, batch.select(*previous.columns), key, version)
    table.commit(batch_id, merged.withColumn(PARTITION, incident_month(F.col("date_id"))), PARTITION, touched)
    return touched

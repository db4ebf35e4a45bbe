"""Views kept as plain Parquet by month: a load rewrites the months whose rows it changes, and no others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiloom.sources.storage import new_run_dir

MONTH = "year_month"


def write_months(rows: DataFrame, path: str, anew: bool = False) -> None:
    """Makes ``rows`` the whole content of the months they lie in; files of other months stay as they are, unless the view is written ``anew``."""
    mode = "static" if anew else "dynamic"
    # Rebalancing gives each month few files, and splits a month that is too large for one task.
    rows.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(MONTH).parquet(path)


def read_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def apply_load(path: str, new: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Brings the view at ``path`` up to date with a load and returns ``year_month, view_rows, added, removed``.

    ``loaded`` holds the keys that the load names, ``new`` their rows in the view from now on: all of a key's earlier rows go, in
    whatever month they are. The load must be newer than what the view holds. Rows count as added or removed only where a column
    differs, so applying a load again changes nothing; a run that broke off is finished that way.
    """
    spark, schema = new.sparkSession, new.schema
    run = new_run_dir(spark, "view_load")
    new.write.parquet(f"{run}/rows")
    loaded.select(key).distinct().write.parquet(f"{run}/keys")
    new, keys, view = spark.read.schema(schema).parquet(f"{run}/rows"), spark.read.parquet(f"{run}/keys"), read_months(spark, path, schema)

    # Lists of months are bounded by the calendar. Only keys and months are read to find those that hold earlier rows.
    held = [r[0] for r in view.select(key, MONTH).join(keys, key, "left_semi").select(MONTH).distinct().collect()]
    old = view.where(F.col(MONTH).isin(held)).join(keys, key, "left_semi")
    each = new.withColumn("copies", F.lit(1)).unionByName(old.withColumn("copies", F.lit(-1))).groupBy(*schema.names).agg(F.sum("copies").alias("copies"))
    moved = each.where("copies != 0").groupBy(MONTH).agg(F.sum(F.greatest("copies", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed"))
    changes = {r[0]: (r["added"], r["removed"]) for r in moved.collect()}

    changed = F.col(MONTH).isin(list(changes))
    before = {r[0]: r[1] for r in view.where(changed).groupBy(MONTH).count().collect()}
    if changes:
        write_months(view.where(changed).join(keys, key, "left_anti").unionByName(new.where(changed)), path)
    for month, (added, removed) in changes.items():
        if before.get(month, 0) + added == removed:  # no row is left that could replace the month's files
            nothing = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != MONTH]))
            nothing.write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")

    now = read_months(spark, path, schema).groupBy(MONTH).agg(F.count("*").alias("view_rows"))
    moved = F.broadcast(spark.createDataFrame([(month, *counts) for month, counts in changes.items()], f"{MONTH} string, added long, removed long"))
    return now.join(moved, MONTH, "full").select(MONTH, *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("view_rows", "added", "removed")))

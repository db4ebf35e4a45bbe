"""Incidents against their own past: restated months, workload baselines, and where a rate moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.sources.storage import new_run_dir

MICROS_A_DAY = 86_400_000_000


def with_validity(feed: DataFrame, key: str = "incident_id", version: str = "load_ts") -> DataFrame:
    """``feed`` with ``replaced_at``: when a later version of the same key arrived (NULL: still current).

    Of copies with equal key and version all but one are replaced at once, so they are never in force.
    """
    return feed.withColumn("replaced_at", F.lead(version).over(Window.partitionBy(key).orderBy(version)))


def month_restatements(versions: DataFrame, close_day: int = 5) -> DataFrame:
    """Each month's figures as of its own close and as of now, in one pass.

    ``versions`` holds flat view rows of all incident versions with load_ts and replaced_at. A month closes at 00:00 UTC on
    ``close_day`` of the following month. A version counts in the closed figures of its month if it was in force then, whatever
    came later, and in the current ones if nothing has replaced it.
    """
    closes = F.unix_date(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 1)).cast("long") + (close_day - 1)
    closes = closes * MICROS_A_DAY
    current = F.col("replaced_at").isNull()
    closed = (F.unix_micros("load_ts") < closes) & (current | (F.unix_micros("replaced_at") >= closes))
    marked = versions.select("year_month", closed.alias("closed"), current.alias("current"), "sla_breach_flag", F.col("estimated_total_incident_cost").alias("cost"))

    def figures(view: str) -> list[Column]:
        inside = F.col(view)
        return [
            F.count_if(inside).alias(f"{view}_incidents"),
            F.avg(F.when(inside, F.col("sla_breach_flag"))).alias(f"{view}_breach_rate"),
            F.sum(F.when(inside, F.col("cost"))).cast("double").alias(f"{view}_total_cost"),
        ]

    months = marked.where("closed or current").groupBy("year_month").agg(*figures("closed"), *figures("current"))
    return months.select("year_month", *(f"{view}_{name}" for name in ("incidents", "breach_rate", "total_cost") for view in ("closed", "current")))


def weekly_baseline(view: DataFrame, segment: str = "circle", weeks: int = 12) -> DataFrame:
    """Each segment's incidents a week against the ``weeks`` weeks before, weeks without incidents included.

    Weeks are counted back from the latest date; a first week that the data covers only in part is left out.
    ``deviation`` is in standard deviations of those weeks (NULL with fewer weeks before, or if they were all equal).
    """
    spark, path = view.sparkSession, new_run_dir(view.sparkSession, "workload")
    view.groupBy(segment, "date").agg(F.count("*").alias("n")).write.parquet(path)
    daily = spark.read.parquet(path)  # a row a segment and day
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    full = ((last - first).days + 1) // 7 if last else 0
    back = F.floor(F.datediff(F.lit(last).cast("date"), "date") / 7)
    counted = daily.groupBy(segment, back.alias("back")).agg(F.sum("n").alias("n"))
    # Every segment also has an empty row for each full week, so that no week is missing.
    every_week = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(full - 1).cast("long")))
    empty = daily.select(segment).distinct().select(segment, every_week.alias("back"), F.lit(0).cast("long").alias("n")) if full else counted.limit(0)
    grid = counted.where(F.col("back") < full).unionByName(empty).groupBy(segment, "back").agg(F.sum("n").alias("incidents"))

    before = Window.partitionBy(segment).orderBy(F.desc("back")).rowsBetween(-weeks, -1)
    total, squares = F.sum("incidents").over(before), F.sum(F.col("incidents") * F.col("incidents")).over(before)
    known = F.count("*").over(before) == weeks
    # From whole numbers, so that equal weeks have a spread of exactly 0.
    spread = F.sqrt((weeks * squares - total * total).cast("double")) / weeks
    rows = grid.select(segment, F.date_sub(F.lit(last).cast("date"), (F.col("back") * 7).cast("int")).alias("week_end"), "incidents", F.when(known, total / weeks).alias("baseline"), F.when(known, spread).alias("spread"))
    return rows.withColumn("deviation", F.when(F.col("spread") > 0, (F.col("incidents") - F.col("baseline")) / F.col("spread")))


def rate_change_breakdown(view: DataFrame, dimensions: list[str], flag: str = "sla_breach_flag", days: int = 7) -> DataFrame:
    """Where the share of ``flag`` moved between the latest ``days`` days and those before, for every value of every dimension.

    A value's contribution is what it adds to the change of the overall share: how far its flagged rows exceed what the earlier overall
    share would give, per row of the window, now less before. In each dimension the contributions sum to the whole change.
    """
    latest = view.agg(F.max("date")).first()[0]
    back = F.datediff(F.lit(latest).cast("date"), "date")
    recent = view.where(F.col("date").between(F.date_sub(F.lit(latest).cast("date"), 2 * days - 1), F.lit(latest).cast("date"))).withColumn("now", back < days)
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).cast("string").alias("value")) for name in dimensions)))
    counted = recent.select(values.alias("of"), "now", F.col(flag).alias("flag")).groupBy("of.dimension", "of.value").agg(
        F.count_if("now").alias("current_incidents"),
        F.count_if(~F.col("now")).alias("previous_incidents"),
        F.coalesce(F.sum(F.when(F.col("now"), F.col("flag"))), F.lit(0)).cast("long").alias("current_breaches"),
        F.coalesce(F.sum(F.when(~F.col("now"), F.col("flag"))), F.lit(0)).cast("long").alias("previous_breaches"),
    )
    of_dimension = Window.partitionBy("dimension")  # every row has a value in each dimension, so its values add up to the window
    totals = {f"all_{name}": F.sum(name).over(of_dimension) for name in ("current_incidents", "previous_incidents", "previous_breaches")}

    def excess(window: str) -> Column:
        return (F.col(f"{window}_breaches") - F.col("rate") * F.col(f"{window}_incidents")) / F.col(f"all_{window}_incidents")

    rated = counted.withColumns(totals).where("all_current_incidents > 0 and all_previous_incidents > 0").withColumn("rate", F.col("all_previous_breaches") / F.col("all_previous_incidents"))
    return rated.select(*counted.columns, F.round(excess("current") - excess("previous"), 8).alias("contribution"))

"""Time-axis operators: reporting period, window comparisons, series, rolling windows.

The comparison operators never re-scan the detail rows per window. The detail
table is reduced once to KPI partials per day (and segment); the anchor date,
both windows and every KPI are then derived from that small daily table, whose
size is bounded by the calendar span times the number of segments, not by the
number of rows.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.rules import comparison_columns, trend_direction, change_pct
from kpiloom.model import Project
from kpiloom.operators.kpis import KpiPlan, kpi_rows, plan_kpis
from kpiloom.sources.storage import new_run_dir

DAY = "__day"
WINDOW = "__window"


def reporting_period(df: DataFrame, date_column: str) -> DataFrame:
    """Earliest and latest date as 'yyyy-MM-dd' text; NULL for both when ``df`` is empty."""
    return df.agg(
        F.date_format(F.min(date_column), "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.max(date_column), "yyyy-MM-dd").alias("end_date"),
    )


AGGREGATES = {"sum": F.sum, "avg": F.avg, "count": F.count, "min": F.min, "max": F.max}


def latest_date(df: DataFrame, date_column: str) -> DataFrame:
    """One row: the latest date in the data (the comparison anchor; never the clock)."""
    return df.agg(F.max(date_column).alias("latest_date"))


def filter_date_range(df: DataFrame, date_column: str, start, end) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included.

    Timestamps are cast to dates first, so the last day is kept whole; literal
    bounds reach the scan as pushed filters.
    """
    day = F.col(date_column).cast("date")
    return df.where(day.between(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))))


def in_months(flat: DataFrame, start, end, date_column: str = "date") -> DataFrame:
    """Rows of a view with ``year_month`` dated from ``start`` to ``end``, both included.

    The filter names the months as well, so a view that was written by month is read for those months only.
    """
    months = F.col("year_month").isNull() | F.col("year_month").between(str(start)[:7], str(end)[:7])
    return filter_date_range(flat.where(months), date_column, start, end)


def latest_windows(flat: DataFrame, days: int, date_column: str = "date") -> tuple[DataFrame, str | None]:
    """The rows of the latest two windows of ``days`` days in a view written by month, and the latest date."""
    month = flat.agg(F.max("year_month")).first()[0]
    latest = flat.where(F.col("year_month") == month).agg(F.max(date_column)).first()[0] if month else None
    if latest is None:
        return flat.limit(0), None
    return in_months(flat, latest - dt.timedelta(days=2 * days - 1), latest, date_column), str(latest)


def period_aggregate(df: DataFrame, aggregation: str, column: str | None, date_column: str, start, end) -> DataFrame:
    """One row ``value``: ``aggregation`` (sum, avg, count, min, max) of ``column`` over a date range.

    ``count`` with no column counts rows. NULL when the range holds no value.
    """
    if aggregation not in AGGREGATES:
        raise ValueError(f"unsupported aggregation '{aggregation}'")
    target = F.lit(1) if column is None else F.col(column)
    rows = filter_date_range(df, date_column, start, end)
    return rows.agg(AGGREGATES[aggregation](target).cast("double").alias("value"))


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.date_trunc("week", date).cast("date")


def window_comparison(
    df: DataFrame,
    project: Project,
    days: int = 7,
    kpis: list[str] | None = None,
    by: list[str] | tuple[str, ...] = (),
    date_column: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Compare each KPI over the latest ``days`` days with the ``days`` days before.

    The anchor ``L`` is the latest date in ``df`` (one global anchor, so every
    segment is compared over the same dates) unless ``as_of`` gives it. The current
    window is ``[L-(days-1), L]`` and the previous one ``[L-(2*days-1), L-days]``,
    both inclusive. A KPI (and segment) gets a row only when both values exist and
    the previous one is not 0; a count over no rows is 0. Output: ``by`` columns, ``position``, ``metric``,
    ``window``, ``current``, ``previous``, ``change_pct``, ``direction``.
    """
    date_column = date_column or project.settings.date_column
    by = list(by)
    plan = plan_kpis(project, df.schema, kpis)
    daily = df.groupBy(*by, F.col(date_column).alias(DAY)).agg(*plan.partial_aggregates())
    if by and as_of is None:
        # With segments the daily table is days x segments rows: write it once (it is
        # small next to the detail) so the anchor can be a separate one-row
        # aggregate of it, with no step gathering the whole table into one task.
        path = f"{new_run_dir(df.sparkSession, 'comparison')}/daily"
        daily.write.mode("overwrite").parquet(path)
        daily = df.sparkSession.read.parquet(path)
        anchor = daily.agg(F.max(DAY).alias("__anchor")).first()["__anchor"]
        if anchor is None:
            return compare_daily(daily, plan, days, kpis, by, as_of="1970-01-01")
        return compare_daily(daily, plan, days, kpis, by, as_of=str(anchor))
    return compare_daily(daily, plan, days, kpis, by, as_of)


def compare_daily(
    daily: DataFrame,
    plan: KpiPlan,
    days: int = 7,
    kpis: list[str] | None = None,
    by: list[str] | tuple[str, ...] = (),
    as_of: str | None = None,
) -> DataFrame:
    """``window_comparison`` over a table of per-day KPI partials (column ``__day`` plus ``by``)."""
    by = list(by)
    project = plan.project
    if as_of is None:
        # The anchor is the latest day of the small daily table, taken by a window
        # over that table rather than by a separate aggregate: a separate branch
        # would be pruned differently and make Spark scan the detail rows twice.
        # The window sees one row per (segment, day), a size bounded by the
        # calendar span times the number of segments.
        anchored = daily.withColumn("__anchor", F.max(DAY).over(Window.partitionBy()))
    else:
        # A literal anchor needs no pass at all.
        anchored = daily.withColumn("__anchor", F.to_date(F.lit(as_of)))
    lag = F.datediff(F.col("__anchor"), F.col(DAY))
    labelled = anchored.withColumn(
        WINDOW,
        F.when((lag >= 0) & (lag < days), F.lit("current")).when((lag >= days) & (lag < 2 * days), F.lit("previous")),
    ).where(F.col(WINDOW).isNotNull())
    per_window = labelled.groupBy(*by, WINDOW).agg(*plan.merged_aggregates()).select(
        *by, WINDOW, *plan.final_columns()
    )
    long = kpi_rows(per_window, project, by + [WINDOW], kpis)
    paired = long.groupBy(*by, "position", "metric").agg(
        F.max(F.when(F.col(WINDOW) == "current", F.col("value"))).alias("__cur"),
        F.max(F.when(F.col(WINDOW) == "previous", F.col("value"))).alias("__prev"),
    )
    counts = F.col("metric").isin([k.name for k in plan.kpis if k.kpi_type == "count"])
    paired = paired.withColumn("__cur", F.when(counts, F.coalesce("__cur", F.lit(0.0))).otherwise(F.col("__cur")))
    return paired.where(
        F.col("__cur").isNotNull() & F.col("__prev").isNotNull() & (F.col("__prev") != 0)
    ).select(
        *by,
        "position",
        "metric",
        F.lit(f"Last {days} Days").alias("window"),
        *comparison_columns(F.col("__cur"), F.col("__prev")),
    )


def kpi_series(
    df: DataFrame,
    project: Project,
    bucket: Column,
    name: str,
    by: list[str] | tuple[str, ...] = (),
    kpis: list[str] | None = None,
) -> DataFrame:
    """Wide KPI table per time bucket (``bucket`` is an expression of the date, e.g. ``week_start``)."""
    plan = plan_kpis(project, df.schema, kpis)
    return (
        df.groupBy(bucket.alias(name), *by)
        .agg(*plan.partial_aggregates())
        .select(name, *by, *plan.final_columns())
    )


def rolling_rate_comparison(df: DataFrame, date_column: str, flag: str, days: int = 7) -> DataFrame:
    """For every calendar day ``d`` from the first to the last date: rows and mean ``flag``
    over ``[d-(days-1), d]`` against ``[d-(2*days-1), d-days]``, days without rows included.

    Works on per-day partials; empty days between the first and last date are generated.
    The ordered window runs over one row per calendar day, a size bounded by the
    date span, never by the number of detail rows.
    """
    daily = df.groupBy(F.col(date_column).alias(DAY)).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(F.col(flag)).alias("__s")
    )
    # Fill the calendar in the same pass: every day row also emits the empty days
    # since the previous day that has rows (one generator, no second branch).
    by_day = Window.orderBy(DAY)
    daily = daily.withColumn("__prev_day", F.lag(DAY).over(by_day))
    gap_start = F.date_add(F.col("__prev_day"), 1)
    gap_end = F.date_sub(F.col(DAY), 1)
    empty_days = F.when(
        gap_start <= gap_end,
        F.transform(
            F.sequence(gap_start, gap_end),
            lambda d: F.struct(d.alias(DAY), F.lit(0).cast("bigint").alias("__n"), F.lit(None).cast("bigint").alias("__s")),
        ),
    ).otherwise(F.array().cast(f"array<struct<{DAY}:date,__n:bigint,__s:bigint>>"))
    this_day = F.array(F.struct(F.col(DAY), F.col("__n").cast("bigint").alias("__n"), F.col("__s").cast("bigint").alias("__s")))
    filled = daily.select(F.explode(F.concat(empty_days, this_day)).alias("__d")).select("__d.*").withColumn(
        "__i", F.unix_date(F.col(DAY))
    )
    cur = Window.orderBy("__i").rangeBetween(-(days - 1), 0)
    prev = Window.orderBy("__i").rangeBetween(-(2 * days - 1), -days)
    out = filled.select(
        F.col(DAY).alias("day"),
        F.coalesce(F.sum("__n").over(cur), F.lit(0)).cast("bigint").alias("current_rows"),
        F.try_divide(F.sum("__s").over(cur).cast("double"), F.sum("__n").over(cur).cast("double")).alias("current_rate"),
        F.coalesce(F.sum("__n").over(prev), F.lit(0)).cast("bigint").alias("previous_rows"),
        F.try_divide(F.sum("__s").over(prev).cast("double"), F.sum("__n").over(prev).cast("double")).alias("previous_rate"),
    )
    change = change_pct(F.col("current_rate"), F.col("previous_rate"))
    return out.withColumn("direction", trend_direction(change))

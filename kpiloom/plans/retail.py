"""Retail sales jobs over the clean order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions.formats import currency_text
from kpiloom.model import RETAIL
from kpiloom.operators.kpis import kpi_table, kpi_values
from kpiloom.operators.periods import kpi_series, reporting_period, week_start, window_comparison
from kpiloom.operators.rankings import Ranking, rank_contributors
from kpiloom.operators.retail import clean_retail_lines, parse_order_date, profit_bridge, retail_quarantine
from kpiloom.plans.common import clean_lines, retail
from kpiloom.sources.months import MONTH, read_months, write_months
from kpiloom.sources.storage import new_run_dir
from kpiloom.sources.tables import Tables

# The four retail rankings attached to sales, profit and shipping cost findings.
RETAIL_DIAGNOSTICS = [
    Ranking("top_sales_market", "market", "sales", "sum"),
    Ranking("top_profit_category", "category", "profit", "sum"),
    Ranking("bottom_profit_subcategory", "sub_category", "profit", "sum", descending=False),
    Ranking("top_shipping_cost_ship_mode", "ship_mode", "shipping_cost", "sum"),
]


def retail_lines_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw export: write the clean sales table and the quarantine, return the clean table.

    Clean lines have one row per ``line_id`` and real order dates; lines whose
    date is missing or unreadable go to ``quarantine`` instead.
    """
    out_dir = out_dir or new_run_dir(spark, "retail_lines_ingest")
    raw = Tables(spark, base_dir).retail_lines
    retail_quarantine(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean_lines(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/clean_lines")
    return spark.read.parquet(f"{out_dir}/clean_lines")


def retail_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines rejected at load for a missing or unreadable order date."""
    return retail_quarantine(Tables(spark, base_dir).retail_lines)


def retail_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retail KPIs of the model, one row per KPI in model order."""
    return kpi_values(clean_lines(spark, base_dir), retail(spark, base_dir)).orderBy("position")


def retail_kpis_by_market_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retail KPIs per market and customer segment, as stored."""
    return kpi_table(clean_lines(spark, base_dir), retail(spark, base_dir), by=["market", "segment"])


def retail_reporting_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest order date of the clean lines."""
    return reporting_period(clean_lines(spark, base_dir), "order_date").select(
        F.lit(RETAIL).alias("project"), "start_date", "end_date"
    )


def retail_monthly_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales, profit, margin, lines and distinct orders per market."""
    month = F.date_format(F.col("order_date"), "yyyy-MM").alias("month")
    per_month = clean_lines(spark, base_dir).groupBy(month, "market").agg(
        F.sum("sales").cast("double").alias("sales"),
        F.sum("profit").cast("double").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
    return per_month.select(
        "month",
        "market",
        "sales",
        "profit",
        F.try_divide(F.col("profit"), F.col("sales")).alias("profit_margin"),
        "lines",
        "distinct_orders",
    )


def market_sales_28day_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each market's sales over the latest 28 days of orders against the 28 days before."""
    cmp = window_comparison(
        clean_lines(spark, base_dir), retail(spark, base_dir), days=28, kpis=["sales"], by=["market"]
    )
    return cmp.select("market", "window", "current", "previous", "change_pct", "direction")


def retail_weekly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retail KPIs per week (Monday start)."""
    return kpi_series(clean_lines(spark, base_dir), retail(spark, base_dir), week_start(F.col("order_date")), "week_start")


def retail_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top markets by sales, categories by profit, bottom subcategories by profit, ship modes by cost."""
    return rank_contributors(clean_lines(spark, base_dir), RETAIL_DIAGNOSTICS)


LOSS_RANKING = RETAIL_DIAGNOSTICS[2]


def headline_from_ranked(spark: SparkSession, ranked: DataFrame) -> DataFrame:
    """One row: the lowest-profit subcategory headline from ranked diagnostics, or a NULL headline."""
    worst = ranked.where((F.col("diagnostic") == LOSS_RANKING.name) & (F.col("rank") == 1))
    text = F.concat(F.lit("Lowest Profit Subcategory: "), F.col("category"), F.lit(" ("), F.col("display"), F.lit(")"))
    return spark.range(1).join(worst.select(text.alias("headline")), how="left").select("headline")


def lowest_profit_headline(lines: DataFrame) -> DataFrame:
    """One row: the subcategory with the lowest profit and the amount, or a NULL headline."""
    return headline_from_ranked(lines.sparkSession, rank_contributors(lines, [LOSS_RANKING]))


def lowest_profit_subcategory_headline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline attached to total sales: the lowest-profit subcategory."""
    return lowest_profit_headline(clean_lines(spark, base_dir))


def bottom_profit_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five countries with the lowest total profit."""
    per_country = clean_lines(spark, base_dir).groupBy("country").agg(
        F.sum("profit").cast("double").alias("value"), F.sum("sales").cast("double").alias("sales")
    ).where(F.col("value").isNotNull())
    order = [F.col("value").asc(), F.col("country").asc_nulls_last()]
    top = per_country.orderBy(*order).limit(5).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top.select("rank", "country", "value", "sales", currency_text(F.col("value")).alias("display"))


def loss_making_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and subcategory: loss-making lines, their share and total profit."""
    return clean_lines(spark, base_dir).groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("profit") < 0, F.lit(1))).alias("loss_lines"),
        F.sum("profit").cast("double").alias("total_profit"),
        F.sum("sales").cast("double").alias("total_sales"),
    ).select(
        "category",
        "sub_category",
        "lines",
        "loss_lines",
        (F.col("loss_lines") / F.col("lines")).alias("loss_share"),
        "total_profit",
        "total_sales",
    )


def discount_margin_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit margin at each discount level."""
    return clean_lines(spark, base_dir).groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").cast("double").alias("sales"),
        F.sum("profit").cast("double").alias("profit"),
    ).withColumn("profit_margin", F.try_divide(F.col("profit"), F.col("sales")))


def shipping_by_mode_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average shipping days and shipping cost per ship mode and order priority, as stored."""
    return clean_lines(spark, base_dir).groupBy("ship_mode", "order_priority").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("time_for_shipping").alias("avg_shipping_days"),
        F.sum("shipping_cost").cast("double").alias("shipping_cost"),
    ).withColumn("shipping_cost_per_line", F.col("shipping_cost") / F.col("lines"))


def write_clean_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the clean lines as a table partitioned by ``year_month`` and returns it; comparisons then read its last months only."""
    path = f"{out_dir or new_run_dir(spark, 'retail_lines')}/clean_lines"
    lines = clean_lines(spark, base_dir).withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))
    write_months(lines, path, anew=True)
    return read_months(spark, path, lines.schema)


def retail_profit_bridge(spark: SparkSession, base_dir: str, days: int = 365) -> DataFrame:
    """Why profit differs from the year before: volume, mix and margin effects for each market and subcategory."""
    lines, ordered = Tables(spark, base_dir).retail_lines, parse_order_date(F.col("order_date"))
    latest = lines.agg(F.max(ordered)).first()[0]
    # Copies of a line share its date, so rows out of range go before the shuffle that drops copies.
    return profit_bridge(clean_retail_lines(lines.where(ordered > F.date_sub(F.lit(latest).cast("date"), 2 * days))), latest, days)

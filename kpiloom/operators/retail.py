"""Loading raw retail order lines: real dates, one row per line, quarantine of the rest.

Copies of a line are equal, so dates are tested first and only the rows that a table keeps are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Accepted order date text: two-digit day, two-digit month, four-digit year, hyphens.
ORDER_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
ORDER_DATE_FORMAT = "dd-MM-yyyy"


def parse_order_date(text: Column) -> Column:
    """The date ``text`` denotes, or NULL when it is missing, malformed or impossible (31-02)."""
    return F.when(text.rlike(ORDER_DATE_PATTERN), F.try_to_date(text, ORDER_DATE_FORMAT))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Count a re-sent line once: rows equal in ``line_id`` are copies."""
    return lines.dropDuplicates(["line_id"])


def clean_retail_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines, one per ``line_id``, with ``order_date`` as a date."""
    dated = lines.withColumn("order_date", parse_order_date(F.col("order_date")))
    return distinct_lines(dated.where(F.col("order_date").isNotNull()))


def retail_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines, one per ``line_id``: raw date text and 'missing_date' or 'bad_date'."""
    parsed = parse_order_date(F.col("order_date"))
    reason = F.when(F.col("order_date").isNull(), F.lit("missing_date")).otherwise(F.lit("bad_date"))
    rejected = lines.select("line_id", "order_id", "order_date").where(parsed.isNull())
    return distinct_lines(rejected).select("line_id", "order_id", "order_date", reason.alias("reason"))


def profit_bridge(lines: DataFrame, latest, days: int = 365) -> DataFrame:
    """What moved profit between the latest ``days`` days and those before, for each market and subcategory.

    Volume: profit had it grown as all sales did. Mix: the part's sales grew more or less than all sales, at its old margin.
    Margin: the rest. The three add up to the part's change in profit. Without sales in the earlier window there are no rows.
    """
    back = F.datediff(F.lit(latest).cast("date"), "order_date")
    windows = {"1": back.between(0, days - 1), "0": back.between(days, 2 * days - 1)}
    sums = [F.coalesce(F.sum(F.when(inside, F.col(name))), F.lit(0)).cast("double").alias(name[0] + window) for window, inside in windows.items() for name in ("sales", "profit")]
    parts = lines.where(windows["0"] | windows["1"]).groupBy("market", "sub_category").agg(*sums)
    everything = Window.partitionBy()  # over a row a market and subcategory
    growth = F.col("all1") / F.col("all0")
    volume = F.col("p0") * (growth - 1)
    mix = F.when(F.col("s0") == 0, 0.0).otherwise(F.try_divide((F.col("s1") - F.col("s0") * growth) * F.col("p0"), F.col("s0")))
    return (
        parts.withColumns({"all0": F.sum("s0").over(everything), "all1": F.sum("s1").over(everything)})
        .where("all0 != 0")
        .withColumns({"volume": volume, "mix": mix})
        .select(
            "market",
            "sub_category",
            F.col("p0").alias("previous_profit"),
            F.col("p1").alias("current_profit"),
            F.round("volume", 4).alias("volume_effect"),
            F.round("mix", 4).alias("mix_effect"),
            F.round(F.col("p1") - F.col("p0") - F.col("volume") - F.col("mix"), 4).alias("margin_effect"),
        )
    )

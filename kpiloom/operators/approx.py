"""Approximate statistics that stay one cheap pass at any scale.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``); both aggregate
map-side, so no group is ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def group_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``by`` columns, ``n`` (non-NULL values) and one approximate quantile column per entry."""
    names = list(quantiles)
    qs = F.percentile_approx(F.col(value), [quantiles[n] for n in names], accuracy)
    grouped = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), qs.alias("__q"))
    return grouped.select(*by, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, by: list[str], columns: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """``by`` columns, exact ``lines`` and an approximate distinct count per named column."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.approx_count_distinct(F.col(c), rsd).alias(name) for name, c in columns.items()],
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts and shares.

    The detail rows are read once: per-key counts are combined map-side, and the
    total is the sum of those counts (the shuffled per-key table is reused, not
    re-scanned). The total is one row, so broadcasting it is safe.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("incidents"))
    total = per_key.agg(F.sum("incidents").alias("__n"))
    return (
        per_key.crossJoin(F.broadcast(total))
        .where(F.col("incidents") >= F.lit(min_share) * F.col("__n"))
        .select(key, "incidents", (F.col("incidents") / F.col("__n")).alias("share"))
    )

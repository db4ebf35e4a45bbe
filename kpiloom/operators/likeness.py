"""Rates of a group against what others achieve on like rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def like_for_like(rows: DataFrame, member: str, alike: list[str], flag: str) -> DataFrame:
    """Each member's share of ``flag`` against that of the other members on rows that are equal in ``alike`` (NULL equals NULL).

    Only rows with a like row of another member are compared. ``deviation`` tells how many standard deviations the member lies from
    what chance explains; NULL where the others' shares leave no room for chance.
    """
    counted = rows.groupBy(member, *alike).agg(F.count("*").alias("n"), F.sum(flag).alias("flagged"))
    kind = Window.partitionBy(*alike)  # over a row a member
    others = {"others": F.sum("n").over(kind) - F.col("n"), "others_flagged": F.sum("flagged").over(kind) - F.col("flagged")}
    compared = F.when(F.col("others") > 0, F.col("n"))
    rated = counted.withColumns(others).withColumns({"compared": compared, "rate": F.try_divide("others_flagged", "others")})
    sums = rated.groupBy(member).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum("compared"), F.lit(0)).alias("compared"),
        F.sum(F.when(F.col("compared").isNotNull(), F.col("flagged"))).alias("flagged"),
        F.sum(F.col("compared") * F.col("rate")).alias("expected"),
        F.sum(F.col("compared") * F.col("rate") * (1 - F.col("rate"))).alias("variance"),
    )
    deviation = F.when(F.col("variance") > 0, F.round((F.col("flagged") - F.col("expected")) / F.sqrt("variance"), 6))
    return sums.select(member, "rows", "compared", F.try_divide("flagged", "compared").alias("rate"), F.try_divide("expected", "compared").alias("expected_rate"), deviation.alias("deviation"))

"""Risk profiles of sites: rank shares of a few measures, grouped around centres until both agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.operators.ordering import numbered
from kpiloom.sources.storage import new_run_dir

MEASURES = ["incident_rate", "breach_rate", "avg_resolution_time", "avg_cost"]
PROFILES = 4
#: Grouping stops when one site in so many at most is nearer to another profile's centre than to its own.
SETTLED = 1000
MOST_ROUNDS = 200


def site_measures(view: DataFrame) -> DataFrame:
    """site_id and its measures over a flat view that holds each incident once."""
    first, last = view.agg(F.min("date"), F.max("date")).first()
    days = (last - first).days + 1 if last else 1
    return view.groupBy("site_id").agg(
        (F.count("*") / days).alias("incident_rate"),
        F.avg("sla_breach_flag").alias("breach_rate"),
        F.avg("resolution_minutes").alias("avg_resolution_time"),
        F.avg(F.col("estimated_total_incident_cost").cast("double")).alias("avg_cost"),
    )


def with_smaller(rows: DataFrame, measure: str, key: str) -> DataFrame:
    """``rows`` with the number of rows whose ``measure`` is strictly smaller, as ``smaller_<measure>``. No task sees all rows."""
    placed = numbered(rows, [F.col(measure), F.col(key)], "place")
    first = placed.groupBy(F.col(measure).alias("value")).agg((F.min("place") - 1).alias(f"smaller_{measure}"))
    return placed.join(first, F.col(measure) == F.col("value")).drop("place", "value")


def _nearest(centres: list[list[float]]) -> Column:
    """The place in ``centres`` of the one nearest to a row's counts; ties go to the first."""
    distances = [F.struct(sum(((F.col(f"smaller_{m}") - x) * (F.col(f"smaller_{m}") - x) for m, x in zip(MEASURES, centre, strict=True)), F.lit(0.0)).alias("d"), F.lit(i).alias("i")) for i, centre in enumerate(centres)]
    return F.array_min(F.array(*distances))["i"]


def risk_profiles(measured: DataFrame) -> DataFrame:
    """``measured`` (site_id and ``MEASURES``) with ``profile``: 1 for the riskiest sites to ``PROFILES``; NULL where a measure is missing.

    A measure counts by the share of sites below it, so that an extreme site can't stretch the scale. Centres start along the
    diagonal from all low to all high and move to the mean of their sites until sites and centres agree. Sums are of whole numbers, so repeated runs agree.
    """
    spark = measured.sparkSession

    def kept(rows: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "profiles")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    measured = kept(measured)
    scored = measured.dropna(subset=MEASURES)
    for measure in MEASURES:
        scored = with_smaller(scored, measure, "site_id")
    scored = kept(scored.select("site_id", *(f"smaller_{measure}" for measure in MEASURES)))

    sites = scored.count()
    centres = [[sites * (i + 0.5) / PROFILES] * len(MEASURES) for i in range(PROFILES)]
    before = F.lit(-1)
    for _ in range(MOST_ROUNDS):
        profile = _nearest(centres)
        sums = [F.sum(f"smaller_{measure}") for measure in MEASURES]
        groups = scored.groupBy(profile.alias("profile")).agg(F.count("*"), F.count_if(before != profile), *sums).collect()  # a row a profile
        if sum(group[2] for group in groups) * SETTLED <= sites:
            break
        for group in groups:
            centres[group[0]] = [total / group[1] for total in group[3:]]
        before = profile
    riskiest = sorted(range(PROFILES), key=lambda i: -sum(centres[i]))
    number = F.array(*(F.lit(riskiest.index(i) + 1) for i in range(PROFILES)))[before]
    profiles = scored.select("site_id", (number if sites else F.lit(None).cast("int")).alias("profile"))
    return measured.join(profiles, "site_id", "left").select("site_id", *MEASURES, "profile")

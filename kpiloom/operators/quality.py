"""Data quality: feed validation against the star, duplicate dimension keys, row audit of the flat view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COSTS = ["dispatch_cost", "estimated_operational_cost", "estimated_service_impact_cost", "estimated_total_incident_cost"]

# Validation rules in the order their names appear in ``reasons``.
REASONS = [
    "missing_date",
    "unknown_date",
    "missing_site",
    "unknown_site",
    "unknown_vendortech",
    "missing_resolution",
    "negative_measure",
    "total_mismatch",
]


def _key_presence(dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct keys of a dimension with a marker column (the join side of a membership test)."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def validate_feed(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_site: DataFrame,
    dim_vendortechnology: DataFrame,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Rejected arriving rows with the rules they break; identical rows collapse with ``n_copies``.

    ``keep`` names extra feed columns to carry into the output (after ``n_copies``).

    Copies of a row are equal and break the same rules, so each row is tested as it is read and
    only the few rejected ones are grouped. The dimension key sets are joined with outer joins
    whose strategy Spark picks from their measured size.
    """
    cols = ["date_id", "site_id", "vendortech_id", "resolution_minutes", "customers_impacted", *COSTS]
    cols += [c for c in keep if c not in cols]
    arrivals = fact.select("incident_id", "load_ts", *cols)
    checked = (
        arrivals.join(_key_presence(dim_date, "date_id", "__date_ok"), "date_id", "left")
        .join(_key_presence(dim_site, "site_id", "__site_ok"), "site_id", "left")
        .join(_key_presence(dim_vendortechnology, "vendortech_id", "__vt_ok"), "vendortech_id", "left")
    )
    negative = F.lit(False)
    for c in ["resolution_minutes", "customers_impacted", *COSTS]:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    all_costs = F.col(COSTS[0]).isNotNull()
    for c in COSTS[1:]:
        all_costs = all_costs & F.col(c).isNotNull()
    parts = F.col("dispatch_cost") + F.col("estimated_operational_cost") + F.col("estimated_service_impact_cost")
    mismatch = all_costs & (F.col("estimated_total_incident_cost") != parts)
    tests: list[tuple[str, Column]] = [
        ("missing_date", F.col("date_id").isNull()),
        ("unknown_date", F.col("date_id").isNotNull() & F.col("__date_ok").isNull()),
        ("missing_site", F.col("site_id").isNull()),
        ("unknown_site", F.col("site_id").isNotNull() & F.col("__site_ok").isNull()),
        ("unknown_vendortech", F.col("__vt_ok").isNull()),
        ("missing_resolution", F.col("resolution_minutes").isNull()),
        ("negative_measure", negative),
        ("total_mismatch", mismatch),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in tests]), lambda x: x.isNotNull())
    return (
        checked.withColumn("reasons", reasons)
        .where(F.size(F.col("reasons")) > 0)
        .groupBy("incident_id", "load_ts")
        .agg(F.any_value("reasons").alias("reasons"), F.count(F.lit(1)).alias("n_copies"), *[F.any_value(c).alias(c) for c in keep])
    )


def duplicate_dimension_keys(current: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Dimension keys held by more than one row, with the current incidents they affect.

    ``current`` has one row per incident; ``dims`` maps a table name to (dimension DataFrame, key column).
    Incidents are counted per key before the shuffle, and the few duplicated keys look up their counts.
    """
    dup_parts = []
    for name, (dim, key) in dims.items():
        per_row = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("__n"))
        dup_parts.append(
            per_row.groupBy(F.col(key).cast("bigint").alias("key_value"))
            .agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1)
            .withColumn("table_name", F.lit(name))
        )
    dups = dup_parts[0]
    for p in dup_parts[1:]:
        dups = dups.unionByName(p)
    names = {key: name for name, (_, key) in dims.items()}
    table = F.coalesce(*[F.when(F.grouping(key) == 0, F.lit(name)) for key, name in names.items()])
    affected = (
        current.groupingSets([[F.col(key)] for key in names], *names)
        .agg(table.alias("table_name"), F.count("incident_id").alias("incidents_affected"))
        .select("table_name", F.coalesce(*[F.col(key).cast("bigint") for key in names]).alias("key_value"), "incidents_affected")
    )
    return dups.join(affected, ["table_name", "key_value"], "left").select(
        "table_name",
        "key_value",
        "n_rows",
        "n_distinct_rows",
        F.coalesce(F.col("incidents_affected"), F.lit(0)).cast("bigint").alias("incidents_affected"),
    )


def _key_counts(dim: DataFrame, key: str, name: str) -> DataFrame:
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def flat_view_audit(current: DataFrame, dim_date: DataFrame, dim_site: DataFrame, dim_vendortechnology: DataFrame) -> DataFrame:
    """Where current incidents go in the flat view: dropped per first failing key, kept, and extra rows.

    The flat view's row count is derived from key multiplicities (rows per key in
    each dimension), so the audit needs one pass and no materialised view.
    """
    joined = (
        current.select("incident_id", "date_id", "site_id", "vendortech_id")
        .join(_key_counts(dim_date, "date_id", "__nd"), "date_id", "left")
        .join(_key_counts(dim_site, "site_id", "__ns"), "site_id", "left")
        .join(_key_counts(dim_vendortechnology, "vendortech_id", "__nv"), "vendortech_id", "left")
    )
    d_bad = F.col("__nd").isNull()
    s_bad = F.col("__ns").isNull()
    v_bad = F.col("__nv").isNull()
    kept = ~d_bad & ~s_bad & ~v_bad
    return joined.agg(
        F.count(F.lit(1)).alias("current_incidents"),
        F.count(F.when(d_bad, F.lit(1))).alias("dropped_date"),
        F.count(F.when(~d_bad & s_bad, F.lit(1))).alias("dropped_site"),
        F.count(F.when(~d_bad & ~s_bad & v_bad, F.lit(1))).alias("dropped_vendortech"),
        F.count(F.when(kept, F.lit(1))).alias("kept_incidents"),
        F.coalesce(F.sum(F.when(kept, F.col("__nd") * F.col("__ns") * F.col("__nv"))), F.lit(0)).cast("bigint").alias("flat_rows"),
    ).withColumn("extra_rows", F.col("flat_rows") - F.col("kept_incidents"))

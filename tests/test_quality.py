"""Data quality operators on small tables whose answers are written in the test."""

from pyspark.sql import functions as F

from kpiloom.operators.quality import duplicate_dimension_keys, flat_view_audit

DATES = [(1, "mon"), (2, "tue"), (2, "tue")]
SITES = [(10, "north"), (10, "south"), (11, "east"), (None, "lost"), (None, "found")]
VENDORS = [(5, "a"), (6, "b")]


def _tables(spark):
    current = spark.createDataFrame(
        [(1, 1, 10, 5), (2, 2, 10, 5), (3, 2, 11, 6), (4, None, 10, 9), (5, 2, None, None), (6, 3, 11, 5)],
        "incident_id long, date_id int, site_id long, vendortech_id long",
    )
    return current, [spark.createDataFrame(rows, f"{key} {kind}, name string") for rows, key, kind in ((DATES, "date_id", "int"), (SITES, "site_id", "long"), (VENDORS, "vendortech_id", "long"))]


def test_duplicate_keys_and_the_incidents_they_repeat(spark):
    current, (dates, sites, vendors) = _tables(spark)
    found = duplicate_dimension_keys(current, {"dates": (dates, "date_id"), "sites": (sites, "site_id"), "vendors": (vendors, "vendortech_id")})
    rows = {tuple(r) for r in found.where(F.col("key_value").isNotNull()).collect()}
    assert rows == {("dates", 2, 2, 1, 3), ("sites", 10, 2, 2, 3)}


def test_audit_accounts_for_every_incident(spark):
    current, dims = _tables(spark)
    # Dropped: 4 and 6 for their date, 5 for its site. Kept: 1 (two site rows), 2 (two dates, two sites), 3 (two dates).
    assert tuple(flat_view_audit(current, *dims).first()) == (6, 2, 1, 0, 3, 8, 5)

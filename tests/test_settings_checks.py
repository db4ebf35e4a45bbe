"""Faults of invented project models, and spellings of invented values."""

import pytest
from kpiloom.plans.settings_checks import dimension_spellings, project_model_check, spellings


def test_spellings_are_united_under_the_most_frequent(spark):
    texts = ["New  Delhi", "New  Delhi", "new delhi", " NEW\tDELHI\n", "Newdelhi", "Goa", "goa", "Pune", None, "", " ", "Malmö", "Malmo"]
    rows = spark.createDataFrame([(text, "same") for text in texts], "city string, other string")
    found = {r["value"]: (r["source_rows"], r["preferred"]) for r in spellings(rows, ["city", "other"]).collect()}
    delhi = "New  Delhi"
    assert found == {delhi: (2, delhi), "new delhi": (1, delhi), " NEW\tDELHI\n": (1, delhi), "Goa": (1, "Goa"), "goa": (1, "Goa"), "": (1, ""), " ": (1, "")}

"""Risk profiles: rank shares by brute force, centres that agree with their sites, and the same result on every run."""

import math

import pytest

from kpiloom.operators.profiles import MEASURES, risk_profiles
from kpiloom.plans.history import site_risk_profiles


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sites_are_near_their_own_centre(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = site_risk_profiles(spark, base).collect()
    sites = [r for r in rows if all(r[m] is not None for m in MEASURES)]
    assert len({r["site_id"] for r in rows}) == len(rows) and all((r["profile"] is None) == (r not in sites) for r in rows)
    scores = {r["site_id"]: [sum(other[m] < r[m] for other in sites) / len(sites) for m in MEASURES] for r in sites}
    centres = {}
    for profile in (1, 2, 3, 4):
        own = [scores[r["site_id"]] for r in sites if r["profile"] == profile]
        centres[profile] = [sum(column) / len(own) for column in zip(*own, strict=True)]
    astray = sum(min(centres, key=lambda p: math.dist(centres[p], scores[r["site_id"]])) != r["profile"] for r in sites)
    assert astray <= len(sites) / 100
    assert sorted(centres, key=lambda p: -sum(centres[p])) == [1, 2, 3, 4]
    assert sorted(map(str, site_risk_profiles(spark, base).collect())) == sorted(map(str, rows))


def test_missing_measures_have_no_profile(spark):
    rows = [(i, float(i), float(i), float(i), float(i)) for i in range(8)] + [(9, None, 1.0, 1.0, 1.0)]
    measured = spark.createDataFrame(rows, "site_id long, " + ", ".join(f"{m} double" for m in MEASURES))
    # The centres start at 1, 3, 5 and 7 sites below. Sites 2, 4 and 6 lie between two of them and go to the first, which then holds them.
    assert {r["site_id"]: r["profile"] for r in risk_profiles(measured).collect()} == {0: 4, 1: 4, 2: 4, 3: 3, 4: 3, 5: 2, 6: 2, 7: 1, 9: None}
    assert risk_profiles(measured.limit(0)).isEmpty()

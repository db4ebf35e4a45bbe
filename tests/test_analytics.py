"""Analytical jobs checked against brute force on the detail rows and against held-out quality bars."""

import math

import numpy as np
import pandas as pd
import pytest

from kpiloom.plans import analytics
from kpiloom.plans.common import clean_lines, flat_view


@pytest.fixture(scope="module")
def flat_pd(spark, sf001):
    return flat_view(spark, sf001).toPandas()


def test_repeat_chains_match_union_find(spark, sf001, flat_pd):
    got = analytics.incident_repeat_chains(spark, sf001).toPandas()
    nodes = flat_pd.drop_duplicates("incident_id")[["incident_id", "site_id", "fault_id", "date"]]
    parent = {i: i for i in nodes.incident_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in nodes.groupby(["site_id", "fault_id"]):
        rows = list(g.itertuples(index=False))
        for i in range(len(rows)):
            for j in range(i + 1, len(rows)):
                if abs((rows[i].date - rows[j].date).days) <= 7:
                    a, b = find(rows[i].incident_id), find(rows[j].incident_id)
                    if a != b:
                        parent[a] = b
    comp = pd.DataFrame({"incident_id": list(parent), "root": [find(x) for x in parent]}).merge(nodes, on="incident_id")
    agg = comp.groupby("root").agg(chain_id=("incident_id", "min"), chain_size=("incident_id", "count"),
                                   chain_start=("date", "min"), chain_end=("date", "max")).reset_index()
    want = comp.merge(agg, on="root")
    want = want[want.chain_size >= 2][["incident_id", "chain_id", "chain_size", "chain_start", "chain_end"]]
    got = got.sort_values("incident_id").reset_index(drop=True)
    want = want.sort_values("incident_id").reset_index(drop=True)
    assert len(got) == len(want)
    assert (got.incident_id.values == want.incident_id.values).all()
    assert (got.chain_id.values == want.chain_id.values).all()
    assert (got.chain_size.values == want.chain_size.values).all()
    assert (got.chain_start.values == want.chain_start.values).all()
    assert (got.chain_end.values == want.chain_end.values).all()


def _rank_ok(values: np.ndarray, picked: float, q: float) -> bool:
    v = np.sort(values)
    n = len(v)
    target = math.ceil(q * n)
    lo = np.searchsorted(v, picked, side="left") + 1
    hi = np.searchsorted(v, picked, side="right")
    if hi < lo:
        return False
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_resolution_quantiles_within_rank_tolerance(spark, sf001, flat_pd):
    got = analytics.approx_resolution_quantiles(spark, sf001).toPandas()
    rows = flat_pd[flat_pd.resolution_minutes.notna()]
    assert set(got.fault_category) == set(rows.fault_category)
    for r in got.itertuples():
        vals = rows[rows.fault_category == r.fault_category].resolution_minutes.values
        assert r.n == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, p, q)


def test_order_value_quantiles_within_rank_tolerance(spark, sf001):
    lines = clean_lines(spark, sf001).toPandas()
    orders = lines.groupby(["market", "order_id"]).sales.agg(lambda s: float(sum(s))).reset_index()
    got = analytics.approx_order_value_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        vals = orders[orders.market == r.market].sales.values
        assert r.orders == len(vals)
        assert r.p50 <= r.p95
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_distinct_estimates_within_five_percent(spark, sf001):
    lines = clean_lines(spark, sf001).toPandas()
    got = analytics.approx_distinct_orders_by_market(spark, sf001).toPandas()
    for r in got.itertuples():
        part = lines[lines.market == r.market]
        assert r.lines == len(part)
        assert abs(r.distinct_orders - part.order_id.nunique()) <= 0.05 * part.order_id.nunique()
        assert abs(r.distinct_states - part.state.nunique()) <= 0.05 * part.state.nunique()


def test_heavy_hitters_bounds(spark, sf001, flat_pd):
    got = analytics.approx_heavy_hitter_sites(spark, sf001).toPandas()
    n = len(flat_pd)
    counts = flat_pd.groupby("site_id").size()
    must = set(counts[counts >= 0.01 * n].index)
    assert must <= set(got.site_id)
    for r in got.itertuples():
        assert counts[r.site_id] >= 0.009 * n
        assert abs(r.incidents - counts[r.site_id]) <= 0.001 * n


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_breach_risk_model_quality(spark, sf001, flat_pd):
    got = analytics.sla_breach_risk_model(spark, sf001).toPandas()
    truth = flat_pd.drop_duplicates("incident_id")
    later = truth[truth.date >= pd.Timestamp("2025-07-01").date()]
    assert set(got.incident_id) == set(later.incident_id)
    m = got.merge(later[["incident_id", "sla_breach_flag"]], on="incident_id")
    assert m.breach_probability.between(0, 1).all()
    assert _auc(m.sla_breach_flag.values, m.breach_probability.values) >= 0.65
    assert abs(m.breach_probability.mean() - m.sla_breach_flag.mean()) <= 0.02


def test_resolution_model_beats_median(spark, sf001, flat_pd):
    got = analytics.resolution_time_model(spark, sf001).toPandas()
    truth = flat_pd.drop_duplicates("incident_id")
    truth = truth[truth.resolution_minutes > 0]
    cutoff = pd.Timestamp("2025-07-01").date()
    train, later = truth[truth.date < cutoff], truth[truth.date >= cutoff]
    m = got.merge(later[["incident_id", "resolution_minutes"]], on="incident_id")
    assert len(m) == len(later) and (m.predicted_minutes > 0).all()
    mae = np.abs(np.log(m.predicted_minutes) - np.log(m.resolution_minutes)).mean()
    base = np.abs(np.log(train.resolution_minutes.median()) - np.log(m.resolution_minutes)).mean()
    assert mae <= 0.9 * base


def test_site_clusters_cover_every_site(spark, sf001, flat_pd):
    got = analytics.site_risk_clusters(spark, sf001).toPandas()
    assert set(got.site_id) == set(flat_pd.site_id)
    assert got.site_id.is_unique
    assert set(got.risk_profile) <= {1, 2, 3, 4}

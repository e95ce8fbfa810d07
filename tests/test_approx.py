"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import bisect
import os

import pytest

from retentio.plans import jobs


def _rank_ok(values: list, v, p: float) -> bool:
    """v occurs in sorted `values` at some 1-based rank r with |r - p n| <= 0.01 n + 1."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target = p * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n + 1


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ltv_deciles(spark, folder):
    got = jobs.approx_ltv_quantiles(spark, folder).collect()
    revenue = sorted(r.total_revenue for r in jobs.behavior_summary(spark, folder).collect()
                     if r.total_revenue is not None)
    assert [round(r.quantile, 1) for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in got:
        assert _rank_ok(revenue, r.total_revenue, r.quantile)


def test_gap_percentiles(spark, folder):
    w = jobs.warehouse(spark, folder)
    tiers = {r.customer_id: r.value_segment for r in w.summary.collect()}
    gaps: dict[str, list] = {}
    for r in w.facts.collect():
        if r.customer_id is not None and r.days_since_last_order is not None:
            gaps.setdefault(tiers[r.customer_id], []).append(r.days_since_last_order)
    got = {r.value_segment: r for r in jobs.approx_gap_percentiles(spark, folder).collect()}
    assert set(got) == set(gaps)
    for tier, values in gaps.items():
        values.sort()
        assert got[tier].gaps == len(values)
        assert _rank_ok(values, got[tier].median_gap_days, 0.5)
        assert _rank_ok(values, got[tier].p90_gap_days, 0.9)


def test_monthly_active_within_five_percent(spark, folder):
    exact = {r.month: r.active_customers
             for r in jobs.monthly_active_customers(spark, folder).collect()}
    approx = {r.month: r.approx_active_customers
              for r in jobs.approx_monthly_active_customers(spark, folder).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n

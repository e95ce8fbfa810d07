"""The twelve-line export through every layer, against hand-checked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import golden_rows
from raw_lines import lines_frame
from retentio.operators import insights
from retentio.plans.warehouse import Warehouse

D = Decimal


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(lines_frame(spark, golden_rows()))


@pytest.fixture(scope="module")
def wh_by_line(spark):
    return Warehouse(lines_frame(spark, golden_rows()), count_lines_once=True)


def test_facts(wh):
    got = {(r.customer_id, r.order_id): r for r in wh.facts.collect()}
    expected = {
        ("C1", "O01"): (D("1500.00"), 3, D("100.0000"), D("80.00"), 1, None),
        ("C1", "O02"): (D("500.00"), 1, D("100.0000"), D("50.00"), 2, 0),
        ("C1", "O03"): (D("1000.00"), 4, D("0.0000"), D("200.00"), 3, 181),
        ("C2", "O04"): (D("1000.00"), 2, D("0.0000"), D("10.00"), 1, None),
        ("C3", "O05"): (D("999.99"), 3, D("149.9985"), D("5.00"), 1, None),
        ("C4", "O06"): (D("3200.00"), 6, D("200.0000"), D("100.00"), 1, None),
        ("C5", "O07"): (D("300.02"), 4, D("0.0000"), D("6.00"), 1, None),
        ("C5", "O08"): (D("0.01"), 1, D("0.0000"), D("0.00"), 2, 3),
        ("C6", "O09"): (None, 1, None, None, 1, None),
    }
    assert set(got) == set(expected)
    for key, (rev, qty, disc, profit, number, gap) in expected.items():
        r = got[key]
        assert (r.order_revenue, r.total_quantity, r.discount_amount, r.profit,
                r.order_number, r.days_since_last_order) == (rev, qty, disc, profit, number, gap)
        assert r.is_first_order == (number == 1)


def test_customers(wh):
    dim = {r.customer_id: r for r in wh.dimension.collect()}
    summ = {r.customer_id: r for r in wh.summary.collect()}
    expected = {
        "C1": (3, D("3000.00"), D("1000.00"), D("90.5"), 181, "Active", "High Value"),
        "C2": (1, D("1000.00"), D("1000.00"), None, 90, "Active", "Mid Value"),
        "C3": (1, D("999.99"), D("999.99"), None, 91, "Churned", "Low Value"),
        "C4": (1, D("3200.00"), D("3200.00"), None, 212, "Churned", "High Value"),
        "C5": (2, D("300.03"), D("150.02"), D("3.0"), 150, "Churned", "Low Value"),
        "C6": (1, None, None, None, 60, "Active", "Low Value"),
    }
    assert set(dim) == set(expected) == set(summ)
    for cid, (orders, ltv, aov, gap, age, status, tier) in expected.items():
        s, d = summ[cid], dim[cid]
        assert (s.total_orders, s.total_revenue, s.avg_order_value, s.avg_days_between_orders,
                s.customer_status, s.value_segment) == (orders, ltv, aov, gap, status, tier)
        assert (d.customer_age_days, d.customer_status, d.total_orders) == (age, status, orders)
    assert wh.anchor.first()[0] == dt.date(2020, 6, 30)


def test_business_answers(wh):
    s, d = wh.summary, wh.dimension
    assert sorted(r.customer_id for r in insights.top_customers(s).collect()) == ["C4", "C6"]
    assert insights.one_time_buyers(s).first()[0] == 4
    assert {r[0]: r[1] for r in insights.status_distribution(s).collect()} == {
        "Active": 3, "Churned": 3}
    assert {r[0]: r[1] for r in insights.purchase_gap_by_value(s).collect()} == {
        "High Value": D("90.5"), "Mid Value": None, "Low Value": D("3.0")}
    assert {r[0]: r[1] for r in insights.ltv_by_segment(s, d).collect()} == {
        "Consumer": D("1650.02"), "Corporate": D("1000.00"), "Home Office": D("3200.00")}
    assert [r.customer_id for r in insights.at_risk_customers(s).collect()] == ["C4"]


def test_corrected_mode(wh_by_line):
    s, d = wh_by_line.summary, wh_by_line.dimension
    ltv = {r.customer_id: r.total_revenue for r in s.collect()}
    assert ltv["C4"] == D("1600.00") and ltv["C5"] == D("150.02")
    assert sorted(r.customer_id for r in insights.top_customers(s).collect()) == ["C1", "C6"]
    assert {r[0]: r[1] for r in insights.ltv_by_segment(s, d).collect()} == {
        "Consumer": D("1575.01"), "Corporate": D("1000.00"), "Home Office": D("1600.00")}
    assert insights.at_risk_customers(s).count() == 0


def test_checks(wh):
    from retentio.operators import entities, facts, staging

    prof = staging.null_profile(wh.staged).first()
    assert (prof.null_order_dates, prof.null_sales) == (0, 1)
    counts = entities.entity_counts(wh.orders, wh.customers, wh.products, wh.items).first()
    assert tuple(counts) == (10, 6, 3, 12)
    assert facts.duplicate_keys(wh.facts, ["customer_id", "order_id"]).count() == 0
    assert facts.first_order_gap_violations(wh.facts).count() == 0

"""Customers over time, against calculations customer by customer in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

import expected
from golden import golden_rows
from oracle import compare_rows, duckdb_rows
from raw_lines import lines_frame
from retentio.operators import lifecycle
from retentio.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _history(lines):
    """Versions from (customer, batch, loaded_at, name, segment) rows."""
    batches = defaultdict(Counter)
    for customer, batch, loaded_at, *pair in lines:
        if customer is not None:
            batches[customer, loaded_at, batch][tuple(pair)] += 1
    versions = defaultdict(list)
    for (customer, loaded_at, _), pairs in sorted(batches.items()):
        pair = min(pairs, key=lambda p: (-pairs[p], *[(v is None, v or "") for v in p]))
        if not versions[customer] or versions[customer][-1][:2] != pair:
            versions[customer].append((*pair, loaded_at))
    return [(customer, i + 1, *v, found[i + 1][2] if i + 1 < len(found) else None, i + 1 == len(found))
            for customer, found in versions.items() for i, v in enumerate(found)]


HISTORY = ["customer_id", "version", "customer_name", "segment", "valid_from", "valid_to", "is_current"]


def test_attribute_history(spark, folder):
    lines = duckdb_rows("SELECT customer_id, batch_id, loaded_at, customer_name, segment FROM order_lines", folder)[1]
    assert compare_rows(jobs.customer_attribute_history(spark, folder), HISTORY, _history(lines)) == []


def test_a_pair_that_returns_starts_a_version_and_ties_go_to_the_smaller(spark):
    # Names and segments are made up for the test.
    batches = [["Ann", "Ann", "Bo"], ["Bo", "Ann"], ["Bo"], [None, "Zoe"], ["Ann"], [None]]
    frames, lines = [], []
    for i, names in enumerate(batches):
        day = dt.datetime(2024, 1, 1 + i // 2)  # two batches were loaded at the same time
        rows = [r[:5] + ("C", name, "S") + r[8:] for r, name in zip(golden_rows(), names)]
        frames.append(lines_frame(spark, rows, i, day))
        lines += [("C", i, day, name, "S") for name in names]
    history = lifecycle.attribute_history(frames[0].unionByName(frames[1]).unionByName(frames[2])
                                          .unionByName(frames[3]).unionByName(frames[4]).unionByName(frames[5]))
    assert compare_rows(history, HISTORY, _history(lines)) == []
    assert [r.customer_name for r in history.orderBy("version").collect()] == ["Ann", "Bo", "Zoe", "Ann", None]


def _transitions(customers, snapshots, churn_days=90):
    def status(days, as_of):
        known = [d for d in days if d <= as_of]
        return "New" if not known else "Active" if (as_of - known[-1]).days <= churn_days else "Churned"

    found = Counter()
    for days in customers:
        before = "New"
        for as_of in sorted(snapshots):
            now = status(days, as_of)
            found[as_of, before, now] += now != "New"
            before = now
    return [(*k, n) for k, n in found.items() if n]


TRANSITIONS = ["as_of_date", "from_status", "to_status", "customers"]


def test_transitions_between_dates_far_apart(spark):
    # Orders are made up for the test; some come and lapse between two snapshots.
    day = dt.date(2020, 1, 1)
    orders = {"a": [0, 5, 300], "b": [120], "c": [400, 401, 800], "d": [1500], "e": [200, 290, 381], "f": [99]}
    snapshots = [day + dt.timedelta(n) for n in (100, 190, 400, 490, 491, 1000)]
    dates = {c: [day + dt.timedelta(n) for n in days] for c, days in orders.items()}
    facts = spark.createDataFrame([(c, d) for c, days in dates.items() for d in days] + [(None, day), ("g", None)],
                                  "customer_id string, order_date date")
    found = lifecycle.lifecycle_transitions(facts, spark.createDataFrame([(d,) for d in snapshots], "as_of_date date"))
    rows = _transitions(dates.values(), snapshots)
    assert ("New", "Churned") in {r[1:3] for r in rows}
    assert compare_rows(found, TRANSITIONS, rows) == []

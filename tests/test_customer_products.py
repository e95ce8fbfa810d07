"""Baskets, customer identities, feature snapshots and current lines."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest

import expected
from golden import golden_rows
from oracle import compare, compare_rows, duckdb_rows, normalise
from raw_lines import lines_frame
from retentio.operators import baskets, identity
from retentio.plans import jobs
from retentio.schemas import RAW_COLUMNS


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _lines(spark, changes, **options):
    """Made-up order lines: the first golden row with some columns changed."""
    base = dict(zip(RAW_COLUMNS, golden_rows()[0]))
    return lines_frame(spark, [tuple((base | c)[name] for name in RAW_COLUMNS) for c in changes], **options)


def test_lift_counts_baskets_of_one_product(spark):
    orders = {"1": "ab", "2": "ab", "3": "a", "4": "c"}
    lines = _lines(spark, [{"order_id": o, "product_id": p} for o, products in orders.items() for p in products * 2]
                   + [{"order_id": None, "product_id": "a"}, {"order_id": "1", "product_id": None}])
    assert [tuple(r) for r in baskets.bought_together(lines).collect()] == [("a", "b", 2, 3, 2, 2 * 4 / 6)]
    assert baskets.bought_together(lines.limit(0)).count() == 0


def _groups(lines):
    """Groups from (customer_id, name, country, state, city) rows, one link at a time."""
    def plain(text):
        letters = unicodedata.normalize("NFD", text.lower())
        return " ".join("".join(c for c in letters if unicodedata.category(c) != "Mn").split())

    group, first = {c: {c} for c, *_ in lines if c is not None}, {}
    for customer, *texts in lines:
        if customer is None or None in texts:
            continue
        if texts[0].count(",") == 1:
            last, given = texts[0].split(",")
            texts[0] = f"{given} {last}"
        key = tuple(map(plain, texts))
        other = first.setdefault(key, customer) if all(key) else customer
        if group[other] is not group[customer]:
            group[other] |= group[customer]
            for member in group[customer]:
                group[member] = group[other]
    return [(c, min(members), len(members)) for c, members in group.items()]


GROUPS = ["customer_id", "person_id", "ids"]


def test_identity_groups(spark, folder):
    lines = duckdb_rows("SELECT customer_id, customer_name, country, state, city FROM order_lines", folder)[1]
    assert compare_rows(jobs.customer_identity_groups(spark, folder), GROUPS, _groups(lines)) == []


def test_identities_chain_through_spellings(spark):
    # Names are made up for the test.
    names = [("5", "José  Pérez"), ("4", "perez, jose"), ("4", "J. Perez"), ("3", "j. PEREZ "), ("2", "Jose, Perez, Jr"),
             ("1", None), ("0", " , "), ("00", " , "), (None, "Jose Perez")]
    found = identity.identity_groups(_lines(spark, [{"customer_id": c, "customer_name": n} for c, n in names]))
    assert normalise(found.collect()) == normalise(
        [(c, "3", 3) for c in "345"] + [(c, c, 1) for c in ("0", "00", "1", "2")])

"""Distributed tiles equal ntile over one sorted list, ties and NULLs included."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio.operators.ranking import assign_tiles, first_tile


def brute_tiles(values, k):
    order = sorted(values, key=lambda v: (v[1] is not None, -(v[1] or 0), v[0]))
    n = len(order)
    q, r = divmod(n, k)
    tiles, i = {}, 0
    for t in range(1, k + 1):
        size = q + 1 if t <= r else q
        for v in order[i:i + size]:
            tiles[v[0]] = t
        i += size
    return tiles


# Customer ids and revenues below are made up for the tests.
@pytest.mark.parametrize("n", [0, 1, 3, 5, 7, 23, 200])
def test_tiles_match_ntile(spark, n):
    rnd = random.Random(n)
    rows = [(f"C{i:04d}", None if rnd.random() < 0.1 else Decimal(rnd.choice([5, 10, 10, 25, 40])))
            for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, total_revenue decimal(30,2)")
    order = [F.col("total_revenue").desc_nulls_first(), F.col("customer_id").asc_nulls_last()]
    got = {r.customer_id: r.t for r in assign_tiles(df, order, 5, "t", partitions=3).collect()}
    assert got == brute_tiles(rows, 5)
    top = {r.customer_id for r in first_tile(df, order, 5, "t", partitions=3).collect()}
    assert top == {c for c, t in got.items() if t == 1}


def test_three_and_seven_rows(spark):
    for n, sizes in [(3, [1, 1, 1]), (7, [2, 2, 1, 1, 1])]:
        df = spark.createDataFrame([(f"C{i}", Decimal(i)) for i in range(n)],
                                   "customer_id string, total_revenue decimal(30,2)")
        tiles = assign_tiles(df, [F.col("total_revenue").desc()], 5, "t")
        counts = sorted(tiles.groupBy("t").count().collect())
        assert [c["count"] for c in counts] == sizes

"""Two-level fact sequencing equals one window per customer."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from retentio.operators.facts import sequence_orders
from retentio.schemas import TOTALS_COLUMNS


# Customers, orders and amounts below are made up for the tests.
def test_matches_single_window(spark):
    rnd = random.Random(11)
    customers = [None, "", "KA-000001"] + [f"C{i}" for i in range(30)]
    rows = set()
    while len(rows) < 600:
        c = "KA-000001" if rnd.random() < 0.4 else rnd.choice(customers)
        d = None if rnd.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(rnd.randint(0, 60))
        rows.add((c, f"O{rnd.randint(1, 400)}", d))
    data = [(c, o, d, Decimal("1.00"), 1, Decimal("0.0000"), Decimal("0.10")) for c, o, d in rows]
    totals = spark.createDataFrame(
        data, "customer_id string, order_id string, order_date date, order_revenue decimal(20,2), "
              "total_quantity bigint, discount_amount decimal(25,4), profit decimal(20,2)")
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_last(), "order_id")
    expected = totals.select(
        *TOTALS_COLUMNS, F.row_number().over(w).cast("bigint").alias("order_number"),
        F.datediff("order_date", F.lag("order_date").over(w)).alias("days_since_last_order"))
    expected = sorted(map(tuple, expected.collect()), key=str)
    # A wholesale account and its undated orders, in one task and over range partitions.
    for group_rows in (1000, 3):
        got = sequence_orders(totals, group_rows).select(*TOTALS_COLUMNS, "order_number", "days_since_last_order")
        assert sorted(map(tuple, got.collect()), key=str) == expected


def test_numbers_run_one_to_n_and_gaps_telescope(spark):
    rnd = random.Random(5)
    data = []
    for c in range(20):
        days = sorted(rnd.sample(range(500), rnd.randint(1, 12)))
        data += [(f"C{c}", f"O{c}-{d}", dt.date(2021, 1, 1) + dt.timedelta(d), Decimal("1.00"),
                  1, Decimal("0"), Decimal("0")) for d in days]
    totals = spark.createDataFrame(
        data, "customer_id string, order_id string, order_date date, order_revenue decimal(20,2), "
              "total_quantity bigint, discount_amount decimal(25,4), profit decimal(20,2)")
    per = (sequence_orders(totals).groupBy("customer_id")
           .agg(F.max("order_number").alias("n"), F.count("*").alias("rows"),
                F.sum("days_since_last_order").alias("gaps"),
                F.datediff(F.max("order_date"), F.min("order_date")).alias("span")))
    for r in per.collect():
        assert r.n == r.rows and (r.gaps or 0) == r.span

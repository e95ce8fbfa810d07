"""Exact half-away-from-zero means against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from retentio.functions.numeric import rounded_mean, rounded_ratio


def test_rounded_mean_matches_decimal(spark):
    rnd = random.Random(3)
    rows = [(Decimal(rnd.randint(-10**9, 10**9)) / 100, rnd.randint(1, 40_001)) for _ in range(300)]
    rows += [(Decimal("1.00"), 200), (Decimal("-1.00"), 200), (Decimal("100.00"), 20_001),
             (Decimal("0.00"), 3)]
    df = spark.createDataFrame(rows, "s decimal(20,2), n bigint")
    got = df.select("s", "n", rounded_mean(F.col("s"), F.col("n"), 2, 20).alias("m")).collect()
    for r in got:
        exact = (r.s / r.n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.m == exact, (r.s, r.n)


def test_ratio_guards_zero_and_signs(spark):
    df = spark.createDataFrame([(Decimal("5.00"), Decimal("0.00")), (Decimal("-1.00"), Decimal("-3.00")),
                                (Decimal("1.00"), Decimal("-8.00"))], "a decimal(10,2), b decimal(10,2)")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 2, 10)).collect()]
    assert got == [None, Decimal("0.33"), Decimal("-0.13")]

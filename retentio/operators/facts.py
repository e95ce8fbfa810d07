"""Sequencing each customer's orders into the fact table.

Within a customer, facts are ordered by order_date (NULL last) then order_id.
A single window over customer_id would sort each customer's whole history in
one task, and one wholesale account may hold a large share of all orders. So
the sequence is built in two levels:

1. A window over (customer, order day) numbers the orders within each day.
   Undated orders count as one more day. If any such group is too large for
   one task, ranks over range partitions number the orders instead, so that
   no task holds a whole group.
2. A per-(customer, day) count table, one row per active day, gets a running
   total and the previous active day through a window over customer. A
   customer has at most one row per calendar day here, so the largest group
   is bounded by the calendar, not by the data.
3. Joining the two on (customer, day) gives the global order number and the
   gap since the previous order. The join keys equal the first window's
   partitioning keys, so the large side is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.ranking import global_rank
from retentio.schemas import FACT_COLUMNS, TOTALS_COLUMNS

#: Most orders of one customer and day that a single task numbers.
GROUP_ROWS = 2_000_000

_NO_DAY = 2**31 - 1  # day key of undated orders: after every real date


def _with_keys(totals: DataFrame) -> DataFrame:
    """The totals with customer and date as keys without NULLs, which `_from_keys` turns back."""
    return totals.select(
        *[c for c in TOTALS_COLUMNS if c not in _from_keys()],
        F.coalesce("customer_id", F.lit("")).alias("_ck"),
        F.col("customer_id").isNull().alias("_cn"),
        F.coalesce(F.unix_date("order_date"), F.lit(_NO_DAY)).alias("_dk"),
    )


def _from_keys() -> dict[str, Column]:
    return {"customer_id": F.when(~F.col("_cn"), F.col("_ck")),
            "order_date": F.when(F.col("_dk") != _NO_DAY, F.date_from_unix_date("_dk"))}


def _numbered_in_day(keyed: DataFrame, group_rows: int) -> DataFrame:
    """Add `_rn`, the place of each order among its customer's orders of the day."""
    day = ["_ck", "_cn", "_dk"]
    largest = 0
    if keyed.count() > group_rows:
        largest = keyed.groupBy(*day).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if largest <= group_rows:
        return keyed.withColumn("_rn", F.row_number().over(
            Window.partitionBy(*day).orderBy(F.col("order_id").asc_nulls_last())))
    ranked = global_rank(keyed, [*map(F.col, day), F.col("order_id").asc_nulls_last()], "_rank")
    first = ranked.groupBy(*day).agg(F.min("_rank").alias("_first"))
    # Adaptive execution splits a large day on the ranked side of this join.
    return ranked.join(first, day).withColumn("_rn", F.col("_rank") - F.col("_first") + 1).drop("_rank", "_first")


def sequence_orders(totals: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add order_number, days_since_last_order and is_first_order to order totals."""
    local = _numbered_in_day(_with_keys(totals), group_rows)

    days = local.groupBy("_ck", "_cn", "_dk").agg(F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy("_ck", "_cn").orderBy("_dk")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "_ck", "_cn", "_dk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lag("_dk").over(by_day).alias("_prev_day"),
    )

    joined = local.join(offsets, ["_ck", "_cn", "_dk"])
    restored = _from_keys()
    gap = F.when(F.col("_dk") != _NO_DAY, F.when(F.col("_rn") == 1, F.col("_dk") - F.col("_prev_day")).otherwise(0))
    number = (F.col("_offset") + F.col("_rn")).cast("bigint")
    return joined.select(
        *[restored[c].alias(c) if c in restored else F.col(c) for c in TOTALS_COLUMNS],
        number.alias("order_number"),
        gap.cast("int").alias("days_since_last_order"),
        (number == 1).alias("is_first_order"),
    )


def first_order_gap_violations(facts: DataFrame) -> DataFrame:
    """First orders that carry a gap since a previous order; correct facts give none."""
    return facts.filter(F.col("is_first_order") & F.col("days_since_last_order").isNotNull())


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once, with their `count`; NULLs group together."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 1))


__all__ = ["sequence_orders", "first_order_gap_violations", "duplicate_keys", "FACT_COLUMNS"]

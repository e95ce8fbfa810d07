"""Monthly cohorts, monthly activity and churn trends over the facts.

All of these group facts by customer or by month. Facts are first reduced
to one row per customer and month (partial aggregation on every task), so a
customer with a large share of the orders never lands in one task; the
month-level tables are bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.numeric import rounded_percent, rounded_ratio
from retentio.schemas import LTV_TYPE


def _dated(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _months_between(start: str, end: str):
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def _customer_months(facts: DataFrame) -> DataFrame:
    """One row per (customer, order month) with its facts, revenue and cohort.

    Facts are first reduced to customer-months (partial aggregation), so the
    window that finds each customer's first month sees at most one row per
    calendar month per customer, however many orders a customer has.
    """
    per_month = _dated(facts).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_revenue").alias("rev"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return (per_month.withColumn("cohort_month", first)
            .withColumn("months_since", _months_between("cohort_month", "order_month")))


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Per cohort month and months since: buyers, cohort size and retention %."""
    buyers = (_customer_months(facts).groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("buyers")))
    sizes = buyers.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("buyers").alias("cohort_size"))
    return buyers.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "buyers", "cohort_size",
        rounded_percent(F.col("buyers"), F.col("cohort_size")).alias("retention_pct"))


def cohort_revenue(facts: DataFrame) -> DataFrame:
    """Per cohort month and months since: customers, orders and revenue."""
    return _customer_months(facts).groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").cast("bigint").alias("orders"),
        F.sum("rev").cast(LTV_TYPE).alias("revenue"))


def lifetime_value_curve(facts: DataFrame) -> DataFrame:
    """Cumulative revenue per cohort customer by months since the first order.

    Per (cohort_month, months_since): the cohort's size, its revenue that
    month, the running revenue up to that month, and the running revenue per
    cohort customer, to 2 places. The running sum is a window over one
    cohort's months, a table bounded by the calendar.
    """
    per_month = cohort_revenue(facts)
    sizes = (per_month.filter(F.col("months_since") == 0)
             .select("cohort_month", F.col("customers").alias("cohort_size")))
    upto = (Window.partitionBy("cohort_month").orderBy("months_since")
            .rowsBetween(Window.unboundedPreceding, 0))
    running = per_month.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "revenue",
        F.sum("revenue").over(upto).cast(LTV_TYPE).alias("cumulative_revenue"))
    return running.select(
        "*", rounded_ratio(F.col("cumulative_revenue"), F.col("cohort_size"), 2, 30)
        .alias("cumulative_revenue_per_customer"))


def monthly_active_customers(facts: DataFrame) -> DataFrame:
    """Per month: active customers, first-time customers, orders and revenue."""
    dated = _dated(facts).withColumn("month", F.trunc("order_date", "month"))
    per_customer = dated.groupBy("month", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_revenue").alias("rev"))
    active = per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("n").cast("bigint").alias("orders"),
        F.sum("rev").cast(LTV_TYPE).alias("revenue"))
    firsts = (dated.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month")
                                               .alias("month"))
              .groupBy("month").agg(F.count(F.lit(1)).alias("new_customers")))
    return active.join(firsts, "month", "left").select(
        "month", "active_customers",
        F.coalesce("new_customers", F.lit(0).cast("bigint")).alias("new_customers"),
        "orders", "revenue")


def churn_snapshots(facts: DataFrame, snapshots: DataFrame, churn_days: int = 90) -> DataFrame:
    """Known, active and churned customers at each as-of date, from orders up to it.

    A customer is active at date s when one of its orders falls in
    [s - churn_days, s]. Each dated fact covers [d, d + churn_days]; with the
    facts of a customer in date order and g the gap to the previous one, the
    part of that cover not already covered by earlier facts is
    [d + max(0, churn_days + 1 - g), d + churn_days] (all of it for the first
    fact). Those pieces are disjoint per customer, so the active count at s is
    (pieces starting on or before s) - (pieces ending before s), and the known
    count is (first orders on or before s). Both are running sums over a
    per-day event table, which has at most one row per calendar day.
    """
    dated = _dated(facts)
    gap = F.col("days_since_last_order")
    start_offset = F.when(gap.isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.lit(churn_days + 1) - gap))
    pieces = dated.select(
        F.date_add("order_date", start_offset).alias("piece_start"),
        F.date_add("order_date", churn_days).alias("piece_end"),
        gap.isNull().alias("is_first"),
        "order_date",
    ).filter(F.col("piece_start") <= F.col("piece_end"))
    events = (
        pieces.select(F.col("piece_start").alias("day"), F.lit(1).alias("d_active"),
                      F.lit(0).alias("d_known"))
        .unionByName(pieces.select(F.date_add("piece_end", 1).alias("day"),
                                   F.lit(-1).alias("d_active"), F.lit(0).alias("d_known")))
        .unionByName(pieces.filter("is_first").select(F.col("order_date").alias("day"),
                                                      F.lit(0).alias("d_active"),
                                                      F.lit(1).alias("d_known")))
        # The first dated fact of a customer always has a NULL gap and never an
        # empty piece, so every known customer is counted exactly once.
    )
    per_day = events.groupBy("day").agg(F.sum("d_active").alias("d_active"),
                                        F.sum("d_known").alias("d_known"))
    timeline = per_day.select("day", "d_active", "d_known", F.lit(None).cast("string")
                              .alias("period"), F.lit(False).alias("is_snapshot")).unionByName(
        snapshots.select(F.col("as_of_date").alias("day"), F.lit(0).alias("d_active"),
                         F.lit(0).alias("d_known"), "period", F.lit(True).alias("is_snapshot")))
    # Events of a day count for a snapshot of the same day, so they sort first.
    upto = Window.orderBy("day", "is_snapshot").rowsBetween(Window.unboundedPreceding, 0)
    running = timeline.select(
        "day", "period", "is_snapshot",
        F.sum("d_active").over(upto).alias("active"),
        F.sum("d_known").over(upto).alias("customers"))
    return running.filter("is_snapshot").select(
        F.col("day").alias("as_of_date"), "period",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("active").cast("bigint").alias("active"),
        (F.col("customers") - F.col("active")).cast("bigint").alias("churned"))

"""Customer dimension and behaviour summary.

Both read one per-customer aggregate of the facts (`customer_stats`), so
Spark aggregates the facts once, partially on each task before the shuffle.
The dimension joins it to the customer entity, one row per name or segment
variant of an id; the summary carries the same rows with money figures.
The anchor date (the latest order date of the whole fact table) enters as a
scalar subquery, computed once and broadcast as a single value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.numeric import rounded_mean
from retentio.schemas import DIMENSION_COLUMNS, LTV_TYPE, SUMMARY_COLUMNS

# Value tier thresholds on lifetime value, and the idle days before churn.
HIGH_VALUE = 3000
MID_VALUE = 1000
CHURN_DAYS = 90


def value_tier(revenue: Column, high: int = HIGH_VALUE, mid: int = MID_VALUE) -> Column:
    """'High Value', 'Mid Value' or 'Low Value' (also for NULL or negative LTV)."""
    return (F.when(revenue >= high, F.lit("High Value"))
            .when(revenue >= mid, F.lit("Mid Value"))
            .otherwise(F.lit("Low Value")))


def customer_tiers(facts: DataFrame, high: int = HIGH_VALUE, mid: int = MID_VALUE) -> DataFrame:
    """One (customer_id, value_segment) row per non-NULL customer id of the facts."""
    return customer_stats(facts).select(
        "customer_id", value_tier(F.col("total_revenue"), high, mid).alias("value_segment"))


def customer_stats(facts: DataFrame) -> DataFrame:
    """Per non-NULL customer id: dates, fact count, revenue and gap sums."""
    return (facts.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.sum("order_revenue").cast(LTV_TYPE).alias("total_revenue"),
                 F.count("order_revenue").alias("revenue_n"),
                 F.sum("days_since_last_order").alias("gap_sum"),
                 F.count("days_since_last_order").alias("gap_n")))


def dataset_anchor(facts: DataFrame) -> DataFrame:
    """One row, `dataset_last_date`: the latest order date over all facts."""
    return facts.agg(F.max("order_date").alias("dataset_last_date"))


def anchor_value(facts: DataFrame) -> Column:
    """The latest fact order date as a scalar subquery column."""
    return facts.agg(F.max("order_date")).scalar()


def _as_date(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def customer_profile(customers: DataFrame, facts: DataFrame,
                     as_of: dt.date | str | Column | None = None,
                     use_anchor: bool = True, churn_days: int = CHURN_DAYS,
                     high: int = HIGH_VALUE, mid: int = MID_VALUE) -> DataFrame:
    """Dimension rows with every per-customer figure the later layers need.

    The as-of date is the dataset anchor by default; with
    use_anchor=False it is `as_of` (the current date when None). Orders after
    that date are not excluded.
    """
    ref = anchor_value(facts) if use_anchor else _as_date(as_of)
    stats = customer_stats(facts)
    rows = customers.filter(F.col("customer_id").isNotNull()).join(stats, "customer_id")
    active = F.col("last_order_date") >= F.date_sub(ref, churn_days)
    tier = value_tier(F.col("total_revenue"), high, mid)
    return rows.select(
        "customer_id", "customer_name", "segment", "first_order_date", "last_order_date",
        "total_orders", F.datediff(ref, F.col("first_order_date")).alias("customer_age_days"),
        F.when(active, F.lit("Active")).otherwise(F.lit("Churned")).alias("customer_status"),
        "total_revenue", "revenue_n", "gap_sum", "gap_n",
        tier.alias("value_segment"),
    )


def customer_dimension(profile: DataFrame) -> DataFrame:
    """The customer dimension columns of a profile."""
    return profile.select(*DIMENSION_COLUMNS)


def behavior_summary(profile: DataFrame, rounded: bool = True) -> DataFrame:
    """Per dimension row: orders, LTV, mean order value, mean gap, dates, status, tier.

    Rounded (the default): order value to 2 places and gap to 1, half away
    from zero from the exact mean. Unrounded: both as doubles.
    """
    if rounded:
        order_value = rounded_mean(F.col("total_revenue"), F.col("revenue_n"), 2, 20)
        gap = rounded_mean(F.col("gap_sum"), F.col("gap_n"), 1, 11, input_scale=0)
    else:
        order_value = F.when(F.col("revenue_n") > 0,
                             F.col("total_revenue").cast("double") / F.col("revenue_n"))
        gap = F.when(F.col("gap_n") > 0, F.col("gap_sum").cast("double") / F.col("gap_n"))
    return profile.select(
        "customer_id", "total_orders", "total_revenue",
        order_value.alias("avg_order_value"), gap.alias("avg_days_between_orders"),
        "first_order_date", "last_order_date", "customer_status", "value_segment",
    )


__all__ = [
    "customer_stats", "dataset_anchor", "anchor_value", "customer_profile",
    "customer_dimension", "behavior_summary", "SUMMARY_COLUMNS",
]

"""Approximate statistics that stay cheap over the full history.

Spark's `percentile_approx` keeps a bounded quantile sketch per group and
merges sketches across tasks; `approx_count_distinct` is HyperLogLog++.
Neither ever gathers a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: relative rank error of about 1 / ACCURACY.
ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def ltv_deciles(summary: DataFrame, probabilities: list[float] = DECILES) -> DataFrame:
    """Approximate quantiles of non-NULL lifetime value, one row per probability."""
    qs = summary.filter(F.col("total_revenue").isNotNull()).agg(
        F.percentile_approx("total_revenue", probabilities, ACCURACY).alias("qs"))
    probs = F.array(*[F.lit(p) for p in probabilities])
    return (qs.filter(F.col("qs").isNotNull())
            .select(F.explode(F.arrays_zip(probs.alias("quantile"), F.col("qs").alias("v")))
                    .alias("z"))
            .select(F.col("z.quantile").alias("quantile"),
                    F.col("z.v").alias("total_revenue")))


def gap_percentiles(facts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile gap per value tier.

    `tiers` holds one (customer_id, value_segment) row per customer id.
    """
    gaps = facts.filter(F.col("customer_id").isNotNull()
                        & F.col("days_since_last_order").isNotNull()).select(
        "customer_id", "days_since_last_order")
    tagged = gaps.join(tiers, "customer_id")
    return tagged.groupBy("value_segment").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("days_since_last_order", [0.5, 0.9], ACCURACY).alias("p"),
    ).select("value_segment", "gaps",
             F.col("p")[0].cast("int").alias("median_gap_days"),
             F.col("p")[1].cast("int").alias("p90_gap_days"))


def approx_monthly_active(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog++)."""
    dated = facts.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_active_customers"))

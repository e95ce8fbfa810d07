"""Business questions and customer-behaviour reports over the summary layers.

Means and percentages are exact decimals rounded half away from zero
(`retentio.functions.numeric`). Tile questions use the distributed tiles of
`retentio.operators.ranking`, never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.numeric import rounded_mean, rounded_percent, rounded_ratio
from retentio.operators.ranking import assign_tiles, first_tile
from retentio.schemas import LTV_TYPE

TILES = 5


def _ltv_order():
    return [F.col("total_revenue").desc_nulls_first(), F.col("customer_id").asc_nulls_last()]


def top_customers(summary: DataFrame, tiles: int = TILES) -> DataFrame:
    """The first of `tiles` near-equal tiles of customers by LTV, highest first."""
    rows = summary.select("customer_id", "total_revenue")
    return first_tile(rows, _ltv_order(), tiles, "revenue_bucket")


def one_time_buyers(summary: DataFrame) -> DataFrame:
    """One row: summary rows with exactly one order."""
    return summary.agg(F.count_if(F.col("total_orders") == 1).alias("one_time_customers"))


def status_distribution(df: DataFrame) -> DataFrame:
    """Rows per customer_status present."""
    return df.groupBy("customer_status").agg(F.count(F.lit(1)).alias("customers"))


def purchase_gap_by_value(summary: DataFrame) -> DataFrame:
    """Mean of the rounded per-customer gaps per value tier, to 1 place."""
    return summary.groupBy("value_segment").agg(
        rounded_mean(F.sum("avg_days_between_orders"), F.count("avg_days_between_orders"),
                     1, 11, input_scale=1).alias("avg_purchase_gap"))


def ltv_by_segment(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mean LTV per dimension segment over summary-to-dimension pairs, to 2 places.

    An id with k name or segment variants has k summary rows and k dimension
    rows, so it contributes k * k pairs, as the pairing defines.
    """
    pairs = summary.select("customer_id", "total_revenue").join(
        dimension.select("customer_id", "segment"), "customer_id")
    return pairs.groupBy("segment").agg(
        rounded_mean(F.sum("total_revenue"), F.count("total_revenue"), 2, 30)
        .alias("avg_ltv"))


def at_risk_customers(summary: DataFrame) -> DataFrame:
    """High Value customers whose status is already Churned."""
    return summary.filter((F.col("value_segment") == "High Value")
                          & (F.col("customer_status") == "Churned"))


def one_time_buyer_share(summary: DataFrame) -> DataFrame:
    """One row: one-time buyers, all customers and their percentage."""
    counts = summary.agg(F.count_if(F.col("total_orders") == 1).alias("one_time_customers"),
                         F.count(F.lit(1)).alias("customers"))
    return counts.select("*", rounded_percent(F.col("one_time_customers"), F.col("customers"))
                         .alias("one_time_pct"))


def first_purchase_churn(summary: DataFrame) -> DataFrame:
    """One row: single-order customers who churned, all customers, and the share."""
    hit = (F.col("total_orders") == 1) & (F.col("customer_status") == "Churned")
    counts = summary.agg(F.count_if(hit).alias("one_time_churned"),
                         F.count(F.lit(1)).alias("customers"))
    return counts.select("*", rounded_percent(F.col("one_time_churned"), F.col("customers"))
                         .alias("churned_pct"))


def revenue_concentration(summary: DataFrame, tiles: int = TILES) -> DataFrame:
    """Customers, revenue and revenue share per LTV tile."""
    rows = summary.select("customer_id", "total_revenue")
    tiled = assign_tiles(rows, _ltv_order(), tiles, "revenue_bucket")
    total = summary.agg(F.sum("total_revenue")).scalar()
    per_tile = tiled.groupBy("revenue_bucket").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").cast(LTV_TYPE).alias("revenue"))
    return per_tile.select(
        "revenue_bucket", "customers", "revenue",
        rounded_ratio(F.col("revenue") * 100, total, 2, 7).alias("revenue_share"))


def value_segment_distribution(summary: DataFrame) -> DataFrame:
    """Summary rows per value tier."""
    return summary.groupBy("value_segment").agg(F.count(F.lit(1)).alias("customers"))


def churn_by_segment(dimension: DataFrame) -> DataFrame:
    """Dimension rows, churned rows and churned percentage per segment."""
    counts = dimension.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("customer_status") == "Churned").alias("churned"))
    return counts.select("*", rounded_percent(F.col("churned"), F.col("customers"))
                         .alias("churn_pct"))


def purchase_frequency_by_value(summary: DataFrame) -> DataFrame:
    """Customers, mean orders and mean rounded gap per value tier."""
    return summary.groupBy("value_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        rounded_mean(F.sum("total_orders"), F.count("total_orders"), 2, 20, input_scale=0)
        .alias("avg_orders"),
        rounded_mean(F.sum("avg_days_between_orders"), F.count("avg_days_between_orders"),
                     1, 11, input_scale=1).alias("avg_purchase_gap"))


def segment_value_status_counts(profile: DataFrame) -> DataFrame:
    """Dimension rows over every roll-up of (segment, value tier, status)."""
    return (profile.cube("segment", "value_segment", "customer_status")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.count(F.lit(1)).alias("customers")))


def top_ltv_per_segment(profile: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-LTV dimension rows of each segment, ranked 1..k.

    Spark plans `row_number() <= k` over a window as a group limit that
    each task applies before the shuffle, so no segment ships more than k
    rows per task however large it is.
    """
    w = Window.partitionBy("segment").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last())
    ranked = profile.select("segment", "customer_id", "customer_name", "total_revenue",
                            F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select(
        "segment", "rank", "customer_id", "customer_name", "total_revenue")


def reactivated_customers(facts: DataFrame, churn_days: int = 90) -> DataFrame:
    """Customers with a gap longer than the churn window, their count and longest gap."""
    gaps = facts.filter(F.col("customer_id").isNotNull()
                        & (F.col("days_since_last_order") > churn_days))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.max("days_since_last_order").alias("longest_gap_days"))


def rfm_scores(facts: DataFrame, tiles: int = TILES) -> DataFrame:
    """Recency, frequency and monetary tiles 1..5 per customer (5 is best)."""
    anchor = facts.agg(F.max("order_date")).scalar()
    base = (facts.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("order_date").alias("last_date"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("order_revenue").cast(LTV_TYPE).alias("monetary"))
            .select("customer_id",
                    F.datediff(anchor, F.col("last_date")).alias("recency_days"),
                    "frequency", "monetary"))
    tie = F.col("customer_id").asc_nulls_last()
    scored = assign_tiles(base, [F.col("recency_days").desc_nulls_first(), tie], tiles, "r_score")
    scored = assign_tiles(scored, [F.col("frequency").asc_nulls_first(), tie], tiles, "f_score")
    scored = assign_tiles(scored, [F.col("monetary").asc_nulls_first(), tie], tiles, "m_score")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_cell"))

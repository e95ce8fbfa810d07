"""What customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.sources.tables import checkpointed


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance.

    A basket is the set of distinct products of one order, so repeated lines
    change nothing; lines without an order or a product are left out. `lift`
    compares the baskets that hold both products with what independent
    purchases would give: 1 is chance, more is affinity. Every pair that
    occurs is returned, with the smaller product id first.
    """
    baskets = checkpointed(lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                           .select("order_id", "product_id").distinct())
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    # Joining an order's products with each other, rather than listing them in
    # one row, lets Spark split an order with very many products.
    first, second = (baskets.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    together = (first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in "ab":
        together = together.join(per_product.select(F.col("product_id").alias(f"product_{side}"),
                                                    F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together").cast("double") * total / chance).alias("lift"))

"""Splitting staged lines into the four entity tables, and their audits.

Each entity is a whole-row DISTINCT over its columns, so name or date
variants of one id stay as separate rows: the downstream layers multiply by
them on purpose, and the conflict reports below say where that happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.schemas import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS
from retentio.sources.tables import rows_with_keys, stored_copy


def header_fingerprint() -> list[Column]:
    """Two 64-bit hashes, header_a and header_b, of the order header columns after id and order date."""
    # Hashes pass over NULLs, so each column is followed by whether it is one.
    rest = [part for c in ORDER_COLUMNS[2:] for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*rest).alias("header_a"), F.xxhash64(F.lit(1), *reversed(rest)).alias("header_b")]


def order_headers(staged: DataFrame) -> DataFrame:
    """Distinct order headers as id, dates and fingerprint, for checks that needn't show the address."""
    return staged.select("order_id", "order_date", "ship_date", *header_fingerprint()).distinct()


def extract_orders(staged: DataFrame) -> DataFrame:
    """Distinct order headers: id, both dates, ship mode and address."""
    return staged.select(*ORDER_COLUMNS).distinct()


def extract_customers(staged: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, segment) combinations."""
    return staged.select(*CUSTOMER_COLUMNS).distinct()


def extract_products(staged: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, category, sub_category) combinations."""
    return staged.select(*PRODUCT_COLUMNS).distinct()


def extract_order_items(staged: DataFrame) -> DataFrame:
    """One row per staged line: order id, product id and the four measures."""
    return staged.select(*ITEM_COLUMNS)


def entity_counts(orders: DataFrame, customers: DataFrame, products: DataFrame,
                  items: DataFrame) -> DataFrame:
    """One row with the sizes of the four entity tables (scalar subqueries)."""
    def size(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    return orders.sparkSession.range(1).select(
        size(orders).alias("orders"),
        size(customers).alias("customers"),
        size(products).alias("products"),
        size(items).alias("order_items"),
    )


def _grain(df: DataFrame, entity: str, keys: list[str]) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(entity).alias("entity"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("duplicated_keys"),
    ).select("entity", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
             "distinct_keys", "duplicated_keys")


def grain_audit(orders: DataFrame, customers: DataFrame, products: DataFrame,
                items: DataFrame) -> DataFrame:
    """Rows, distinct keys (NULL is one value) and duplicated keys per entity."""
    return (_grain(orders, "orders", ["order_id"])
            .unionByName(_grain(customers, "customers", ["customer_id"]))
            .unionByName(_grain(products, "products", ["product_id"]))
            .unionByName(_grain(items, "order_items", ["order_id", "product_id"])))


def order_header_conflicts(orders: DataFrame) -> DataFrame:
    """Order ids with more than one header row, and their distinct dates.

    Dates are only compared for orders that may have several headers.
    """
    headers = stored_copy(orders.filter(F.col("order_id").isNotNull())
                          .select(F.xxhash64("order_id").alias("_order"), "order_id", "order_date", "ship_date"))
    several = stored_copy(headers.groupBy("_order").agg(F.count(F.lit(1)).alias("n"))
                          .filter(F.col("n") > 1).select("_order"))
    return (rows_with_keys(headers, several, "_order")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("header_rows"),
                 F.count_distinct("order_date").alias("order_dates"),
                 F.count_distinct("ship_date").alias("ship_dates"))
            .filter(F.col("header_rows") > 1))


def customer_attribute_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids with more than one name or segment variant."""
    return (customers.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.count_distinct("customer_name").alias("names"),
                 F.count_distinct("segment").alias("segments"))
            .filter(F.col("variants") > 1))


def product_attribute_conflicts(products: DataFrame) -> DataFrame:
    """Product ids with more than one name, category or sub-category variant."""
    return (products.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.count_distinct("product_name").alias("names"),
                 F.count_distinct("category", "sub_category").alias("sub_categories"))
            .filter(F.col("variants") > 1))

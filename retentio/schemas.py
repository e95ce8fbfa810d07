"""Column layouts shared by every layer of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of an order-line export, in file order.
RAW_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Typed form of each staged column; columns not listed stay text.
STAGED_TYPES = {
    "row_id": T.IntegerType(),
    "order_date": T.DateType(),
    "ship_date": T.DateType(),
    "sales": T.DecimalType(10, 2),
    "quantity": T.IntegerType(),
    "discount": T.DecimalType(4, 2),
    "profit": T.DecimalType(10, 2),
}

ORDER_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode",
    "country", "city", "state", "postal_code", "region",
]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]
ITEM_COLUMNS = ["order_id", "product_id", "sales", "quantity", "discount", "profit"]

TOTALS_COLUMNS = [
    "customer_id", "order_id", "order_date", "order_revenue",
    "total_quantity", "discount_amount", "profit",
]
FACT_COLUMNS = TOTALS_COLUMNS + ["order_number", "days_since_last_order", "is_first_order"]

DIMENSION_COLUMNS = [
    "customer_id", "customer_name", "segment", "first_order_date",
    "last_order_date", "total_orders", "customer_age_days", "customer_status",
]
SUMMARY_COLUMNS = [
    "customer_id", "total_orders", "total_revenue", "avg_order_value",
    "avg_days_between_orders", "first_order_date", "last_order_date",
    "customer_status", "value_segment",
]

# Money types of the order-level and customer-level tables.
REVENUE_TYPE = T.DecimalType(20, 2)
DISCOUNT_AMOUNT_TYPE = T.DecimalType(25, 4)
LTV_TYPE = T.DecimalType(30, 2)

"""Order-level totals: one row per customer, order and order date.

`order_totals` reproduces the warehouse's classic definition, in which every
line is paired with every header row of its order and every item line of its
order and product. Repeated lines and extra header rows therefore multiply
the totals. Writing that join literally makes an order whose product repeats
k times emit k * k pairs, so it is computed from pre-aggregated counts and
sums instead, which gives the same numbers exactly:

    total(c, o, d) = m(o, d) * sum over p of n(c, o, p) * S(o, p)

where m counts the header rows of order o with date d, n counts customer c's
lines of o with product p, and S sums the measure over all lines of o with p.
Most orders have one customer and one header. There m is 1 and every product
has a single group of lines, so the total is the sum of n * S over those
groups. Only the other orders need the joins, which are on order_id, whose
groups are small, and between inputs that are already aggregated.

`order_totals_by_line` is the corrected mode: every line counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.operators.entities import header_fingerprint
from retentio.schemas import DISCOUNT_AMOUNT_TYPE, REVENUE_TYPE, TOTALS_COLUMNS
from retentio.sources.tables import checkpointed, rows_with_keys


def _keyed_lines(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def _hundredths(column: str) -> Column:
    return (F.col(column) * 100).cast("bigint")


def _measure_sums() -> dict[str, Column]:
    """Sums of the four measures of the lines, as whole numbers.

    Sales and profit are in hundredths, the discount amount in ten-thousandths.
    Whole numbers add up faster than decimals of 20 digits and take less room
    in a shuffle. They hold the sum of 900 million of the largest amounts.
    """
    return {"sales": F.sum(_hundredths("sales")), "quantity": F.sum("quantity"),
            "discount": F.sum(_hundredths("sales") * _hundredths("discount")),
            "profit": F.sum(_hundredths("profit"))}


def _finish(df: DataFrame) -> DataFrame:
    """Order totals from measures in whole numbers."""
    def amount(column: str, unit: str) -> Column:
        return F.col(column).cast("decimal(38,0)") * F.lit(Decimal(unit))

    return df.select(
        "customer_id", "order_id", "order_date",
        amount("order_revenue", "0.01").cast(REVENUE_TYPE).alias("order_revenue"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        amount("discount_amount", "0.0001").cast(DISCOUNT_AMOUNT_TYPE).alias("discount_amount"),
        amount("profit", "0.01").cast(REVENUE_TYPE).alias("profit"),
    )


def order_line_groups(staged: DataFrame) -> DataFrame:
    """Lines of orders added up by customer, product and order header: all that the totals need.

    The totals only count an order's headers, so a header's other columns are
    carried as a 128-bit fingerprint.

    Aggregation is partial on every task before the shuffle, so an order
    holding a large share of all lines (or many identical copies of one line)
    is combined where it is read. Lines without an order id pair with nothing
    and are left out.
    """
    return (staged.filter(F.col("order_id").isNotNull())
            .groupBy("customer_id", "product_id", "order_id", "order_date", *header_fingerprint())
            .agg(F.count(F.lit(1)).alias("n"), *[s.alias(f"s_{name}") for name, s in _measure_sums().items()]))


_MEASURES = {"order_revenue": "s_sales", "total_quantity": "s_quantity",
             "discount_amount": "s_discount", "profit": "s_profit"}


def _times_lines(measure: str) -> Column:
    # Many copies of a line multiply to more than a bigint holds.
    return F.col("n") * (F.col(measure) if measure == "s_quantity" else F.col(measure).cast("decimal(19,0)"))


def _plain_total(measure: str) -> Column:
    """Sum of `_times_lines` where every product of an order has one group; only repeated lines need decimals."""
    if measure == "s_quantity":
        return F.sum(_times_lines(measure))
    repeats = F.when(F.col("n") > 1, _times_lines(measure) - F.col(measure))
    return F.sum(measure).cast("decimal(38,0)") + F.coalesce(F.sum(repeats), F.lit(0))


def _mixed_orders(groups: DataFrame) -> DataFrame:
    """Hashes (`_order`) of the orders that name several customers or headers."""
    owner = [F.col("customer_id"), F.col("customer_id").isNull(), F.col("order_date"),
             F.col("order_date").isNull(), F.col("header_a"), F.col("header_b")]
    # One hash is enough here, as only the few owners of one order are compared.
    return (groups.select("_order", F.xxhash64(*owner).alias("owner")).groupBy("_order")
            .agg(F.min("owner").alias("least"), F.max("owner").alias("greatest"))
            .filter(F.col("least") != F.col("greatest")).select("_order"))


def order_totals(staged: DataFrame, reuse: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Order totals with the header and item fan-out of the classic join.

    Line counts, item sums and header counts all come from one table of line
    groups. `reuse` may store it, so that the lines are read and parsed once.
    """
    groups = reuse(order_line_groups(staged)).withColumn("_order", F.xxhash64("order_id"))
    mixed = checkpointed(_mixed_orders(groups))
    plain = (rows_with_keys(groups, mixed, "_order", "left_anti")
             .filter(F.col("product_id").isNotNull())
             .groupBy("customer_id", "order_id", "order_date")
             .agg(*[_plain_total(s).alias(total) for total, s in _MEASURES.items()]))
    return _finish(plain).unionByName(_finish(_joined_totals(rows_with_keys(groups, mixed, "_order"))))


def _joined_totals(groups: DataFrame) -> DataFrame:
    """Totals of orders with any number of customers and headers."""
    lines = groups.filter(F.col("product_id").isNotNull())
    item_sums = lines.groupBy("order_id", "product_id").agg(
        *[F.sum(s).alias(s) for s in _MEASURES.values()])
    per_customer = (lines.select("customer_id", "order_id", "product_id", "n")
                    .join(item_sums, ["order_id", "product_id"])
                    .groupBy("customer_id", "order_id")
                    .agg(*[F.sum(_times_lines(s)).alias(s) for s in _MEASURES.values()]))
    headers = (groups.select("order_id", "order_date", "header_a", "header_b").distinct()
               .groupBy("order_id", "order_date")
               .agg(F.count(F.lit(1)).alias("m")))
    return per_customer.join(headers, "order_id").select(
        "customer_id", "order_id", "order_date",
        *[(F.col("m") * F.col(s)).alias(total) for total, s in _MEASURES.items()])


def order_totals_by_line(staged: DataFrame) -> DataFrame:
    """Order totals in which every staged line with both ids counts once."""
    sums = _measure_sums()
    return _finish(_keyed_lines(staged).groupBy("customer_id", "order_id", "order_date").agg(
        *[sums[s.removeprefix("s_")].alias(total) for total, s in _MEASURES.items()]))


def fanout_inflation_report(joined: DataFrame, by_line: DataFrame) -> DataFrame:
    """Keys whose classic and by-line totals disagree on revenue or quantity."""
    keys = ["customer_id", "order_id", "order_date"]
    left = joined.select(*keys, F.col("order_revenue").alias("revenue_joined"),
                         F.col("total_quantity").alias("quantity_joined"),
                         F.lit(True).alias("in_joined"))
    right = by_line.select(*[F.col(k).alias(f"r_{k}") for k in keys],
                           F.col("order_revenue").alias("revenue_by_line"),
                           F.col("total_quantity").alias("quantity_by_line"),
                           F.lit(True).alias("in_by_line"))
    cond = [left[k].eqNullSafe(right[f"r_{k}"]) for k in keys]
    both = left.join(right, cond, "full_outer")
    differs = (F.col("in_joined").isNull() | F.col("in_by_line").isNull()
               | ~F.col("revenue_joined").eqNullSafe(F.col("revenue_by_line"))
               | ~F.col("quantity_joined").eqNullSafe(F.col("quantity_by_line")))
    return both.filter(differs).select(
        *[F.when(F.col("in_joined"), F.col(k)).otherwise(F.col(f"r_{k}")).alias(k) for k in keys],
        "revenue_joined", "revenue_by_line", "quantity_joined", "quantity_by_line",
    )


__all__ = ["order_totals", "order_totals_by_line", "fanout_inflation_report", "TOTALS_COLUMNS"]

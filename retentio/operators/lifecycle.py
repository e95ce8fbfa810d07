"""How customers change over time: their attributes, their status, and their way back to a second order.

Everything is first reduced to one row per customer and batch, date or
snapshot, so an account with a large share of all lines never fills a task.
Windows without a partition only see tables that the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.numeric import rounded_mean, rounded_percent
from retentio.operators.customers import CHURN_DAYS, anchor_value, customer_stats
from retentio.schemas import LTV_TYPE


def attribute_history(lines: DataFrame) -> DataFrame:
    """Versions of each customer's name and segment, with the time from which each one held.

    `lines` are order lines with batch_id and loaded_at; batches count in the
    order of loaded_at, then batch_id. In every batch the pair on most of the
    customer's lines counts, and among equals the smaller one (NULL last). A
    pair that differs from the one of the customer's batch before starts a new
    version, also if it was there earlier. Lines without a customer are left out.
    """
    per_pair = (lines.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "batch_id", "customer_name", "segment")
                .agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("loaded_at")))
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("customer_name").isNull().alias("no_name"), "customer_name",
                          F.col("segment").isNull().alias("no_segment"), "segment"))
    per_batch = (per_pair.groupBy("customer_id", "batch_id")
                 .agg(best.alias("best"), F.min("loaded_at").alias("valid_from"))
                 .select("customer_id", "batch_id", "valid_from", "best.customer_name", "best.segment"))
    in_order = Window.partitionBy("customer_id").orderBy("valid_from", "batch_id")
    pair = F.struct("customer_name", "segment")
    versions = (per_batch.withColumn("before", F.lag(pair).over(in_order))
                .where(F.col("before").isNull() | ~pair.eqNullSafe(F.col("before"))))
    until = F.lead("valid_from").over(in_order)
    return (versions.withColumn("version", F.row_number().over(in_order).cast("bigint"))
            .withColumn("valid_to", until)
            .withColumn("is_current", F.lead("batch_id").over(in_order).isNull())
            .select("customer_id", "version", "customer_name", "segment", "valid_from", "valid_to", "is_current"))


def repeat_purchase_curve(facts: DataFrame) -> DataFrame:
    """Share of first-time customers who have not ordered again, by days since their first order.

    A product-limit estimate: on each day on which someone's second order came,
    only customers who were followed that long are at risk. One without a
    second order is followed until the latest order date of all facts.
    """
    dated = F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    first_two = facts.where(dated & (F.col("order_number") <= 2))
    followed = F.datediff(anchor_value(facts), F.max(F.when(F.col("order_number") == 1, F.col("order_date"))))
    waits = first_two.groupBy("customer_id").agg(
        F.max(F.when(F.col("order_number") == 2, F.col("days_since_last_order"))).alias("wait"),
        followed.alias("followed"))
    per_day = waits.groupBy(F.coalesce("wait", "followed").alias("days_since_first")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("wait").alias("reordered"))
    longest_first = Window.orderBy(F.desc("days_since_first")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = (per_day.withColumn("at_risk", F.sum("customers").over(longest_first))
               .where(F.col("reordered") > 0))
    so_far = Window.orderBy("days_since_first").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("days_since_first", "at_risk", "reordered",
                          F.product(1 - F.col("reordered") / F.col("at_risk")).over(so_far)
                          .alias("not_reordered_share"))


def _days_on_snapshots(facts: DataFrame, snapshots: DataFrame, churn_days: int) -> DataFrame:
    """Per order date: the number of the first snapshot that knows it, and of the last one on which it is recent."""
    days = facts.select("order_date").distinct()
    known = days.select("order_date", F.col("order_date").alias("day"), F.lit(0).alias("turn"))
    recent = days.select("order_date", F.date_add("order_date", churn_days).alias("day"), F.lit(2).alias("turn"))
    marks = snapshots.select(F.lit(None).cast("date").alias("order_date"), F.col("as_of_date").alias("day"),
                             F.lit(1).alias("turn"))
    so_far = Window.orderBy("day", "turn").rowsBetween(Window.unboundedPreceding, 0)
    passed = (known.unionByName(recent).unionByName(marks)
              .withColumn("passed", F.count_if(F.col("turn") == 1).over(so_far)).where(F.col("turn") != 1))
    return passed.groupBy("order_date").agg(
        (F.max(F.when(F.col("turn") == 0, F.col("passed"))) + 1).alias("enters"),
        F.max(F.when(F.col("turn") == 2, F.col("passed"))).alias("leaves"))


def _status_changes(facts: DataFrame, snapshots: DataFrame, churn_days: int) -> DataFrame:
    """Rows (number, from_status, to_status, customers) for every change of status at a numbered snapshot."""
    n_snapshots = snapshots.agg(F.count(F.lit(1))).scalar()
    dated = facts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    spells = (dated.join(F.broadcast(_days_on_snapshots(dated, snapshots, churn_days)), "order_date")
              .where(F.col("enters") <= n_snapshots)
              .groupBy("customer_id", "enters").agg(F.max("leaves").alias("leaves")))
    in_order = Window.partitionBy("customer_id").orderBy("enters")
    spells = (spells.withColumn("left_before", F.lag("leaves").over(in_order))
              .withColumn("next_enters", F.coalesce(F.lead("enters").over(in_order), n_snapshots + 1)))

    def status(active: Column) -> Column:
        return F.when(active, "Active").otherwise("Churned")

    was = F.when(F.col("left_before").isNull(), "New").otherwise(status(F.col("left_before") >= F.col("enters") - 1))
    arrives = F.struct(F.col("enters").alias("number"), was.alias("from_status"),
                       status(F.col("leaves") >= F.col("enters")).alias("to_status"))
    lapses = F.when((F.col("leaves") >= F.col("enters")) & (F.col("leaves") + 1 < F.col("next_enters")), F.struct(
        (F.col("leaves") + 1).alias("number"), F.lit("Active").alias("from_status"), F.lit("Churned").alias("to_status")))
    return (spells.select(F.explode(F.array(arrives, lapses)).alias("change")).where(F.col("change").isNotNull())
            .select("change.*").where(F.col("from_status") != F.col("to_status"))
            .groupBy("number", "from_status", "to_status").agg(F.count(F.lit(1)).alias("customers")))


def _numbered(snapshots: DataFrame) -> DataFrame:
    """Distinct as-of dates, numbered from 1 in order."""
    return snapshots.select("as_of_date").distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("as_of_date")).cast("bigint"))


def lifecycle_transitions(facts: DataFrame, snapshots: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Customers by their status on the snapshot before and on this one.

    New before the first order, then Active up to `churn_days` after the latest
    one, otherwise Churned. Only changes are counted customer by customer; how
    many stay as they are follows from running totals over the snapshots.
    """
    numbered = _numbered(snapshots)
    changes = _status_changes(facts, numbered, churn_days)

    def moved(source: str, target: str) -> Column:
        hit = (F.col("from_status") == source) & (F.col("to_status") == target)
        return F.coalesce(F.sum(F.when(hit, F.col("customers"))), F.lit(0))

    kinds = [("New", "Active"), ("New", "Churned"), ("Active", "Churned"), ("Churned", "Active")]
    per_date = numbered.join(changes, "number", "left").groupBy("number", "as_of_date").agg(
        *[moved(*k).alias("_".join(k)) for k in kinds])
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)

    def stayed(status: str, other: str) -> Column:
        net = F.col(f"New_{status}") + F.col(f"{other}_{status}") - F.col(f"{status}_{other}")
        return F.coalesce(F.sum(net).over(earlier), F.lit(0)) - F.col(f"{status}_{other}")

    per_date = (per_date.withColumn("Active_Active", stayed("Active", "Churned"))
                .withColumn("Churned_Churned", stayed("Churned", "Active")))
    rows = [F.struct(F.lit(a).alias("from_status"), F.lit(b).alias("to_status"),
                     F.col(f"{a}_{b}").cast("bigint").alias("customers"))
            for a, b in [*kinds, ("Active", "Active"), ("Churned", "Churned")]]
    return (per_date.select("as_of_date", F.inline(F.array(*rows))).where(F.col("customers") > 0))


def feature_snapshots(facts: DataFrame, snapshots: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """What was known of every customer on each as-of date, and whether they ordered in the `days` after it.

    Features use only orders up to the date. The outcome is NULL where the
    days after it reach past the latest order date of all facts. A customer
    appears from the first snapshot on or after the first order; undated
    orders never count.

    Orders are first added up by customer and day, which the calendar bounds.
    A day's running totals then hold for the snapshots up to the customer's
    next day, and its own orders are recent on those within `days`.
    """
    numbered = _numbered(snapshots)
    dated = facts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_day = (dated.groupBy("customer_id", "order_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("order_revenue").alias("day_revenue"))
               .join(F.broadcast(_days_on_snapshots(dated, numbered, days)), "order_date"))
    in_order = Window.partitionBy("customer_id").orderBy("order_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("enters").over(in_order), numbered.agg(F.count(F.lit(1))).scalar() + 1) - 1
    totals = per_day.select(
        "customer_id", "order_date", "n", "enters", "leaves", until.alias("until"),
        F.sum("n").over(so_far).alias("orders"), F.sum("day_revenue").over(so_far).cast(LTV_TYPE).alias("revenue"),
        F.min("order_date").over(so_far).alias("first_date"), F.lead("order_date").over(in_order).alias("next_date"))
    last = F.greatest("until", "leaves")
    held = (totals.where(F.col("enters") <= last)
            .withColumn("number", F.explode(F.sequence("enters", last))))

    def latest(name: str) -> Column:
        return F.max(F.when(F.col("number") <= F.col("until"), F.col(name))).alias(name)

    known = held.groupBy("customer_id", "number").agg(
        *[latest(c) for c in ("orders", "revenue", "first_date", "order_date", "next_date")],
        F.sum(F.when(F.col("number") <= F.col("leaves"), F.col("n")).otherwise(0)).alias("recent"))
    horizon = F.date_add("as_of_date", days)
    return known.join(F.broadcast(numbered), "number").select(
        "as_of_date", "customer_id", "orders", "revenue",
        F.datediff("as_of_date", "first_date").alias("days_since_first"),
        F.datediff("as_of_date", "order_date").alias("days_since_last"),
        F.col("recent").alias(f"orders_{days}_days"),
        F.when(horizon <= anchor_value(facts), F.coalesce(F.col("next_date") <= horizon, F.lit(False)))
        .alias(f"ordered_next_{days}_days"))


def first_order_category_value(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """What customers were worth later, by the product categories in their first order.

    A customer counts under every category and sub-category of that order: how
    many there are, how many ordered again, and their mean lifetime value.
    """
    firsts = (facts.where(F.col("is_first_order") & F.col("customer_id").isNotNull())
              .select("customer_id", "order_id")
              .join(customer_stats(facts).select("customer_id", "total_orders", "total_revenue"), "customer_id"))
    baskets = (staged.where(F.col("product_id").isNotNull())
               .select("customer_id", "order_id", "category", "sub_category").distinct())
    counts = (baskets.join(firsts, ["customer_id", "order_id"]).groupBy("category", "sub_category")
              .agg(F.count(F.lit(1)).alias("customers"),
                   F.count_if(F.col("total_orders") > 1).alias("repeat_customers"),
                   rounded_mean(F.sum("total_revenue"), F.count("total_revenue"), 2, 30).alias("avg_ltv")))
    return counts.select("category", "sub_category", "customers", "repeat_customers",
                         rounded_percent(F.col("repeat_customers"), F.col("customers")).alias("repeat_pct"), "avg_ltv")

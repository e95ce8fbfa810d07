"""Ready-to-run jobs: each takes a Spark session and the folder holding the
input tables, and returns the job's result as a DataFrame.

Jobs that produce a warehouse table store it under the job's folder of the
warehouse location (see `retentio.sources.tables.warehouse_path`) before
returning it, replacing any table an earlier run left there.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import (
    approx, baskets, cohorts, entities, facts, identity, insights, lifecycle, staging, totals,
)
from retentio.operators import customers as cust
from retentio.plans.warehouse import Warehouse, layer_row_counts
from retentio.schemas import RAW_COLUMNS
from retentio.sources import csv_export
from retentio.sources.tables import (
    checkpointed, read_table, rows_with_keys, save_table, stored_copy, warehouse_path,
)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line export table."""
    return read_table(spark, data_dir, "order_lines")


def warehouse(spark: SparkSession, data_dir: str, **options) -> Warehouse:
    """Lazy warehouse layers over the order-line table."""
    return Warehouse(order_lines(spark, data_dir), **options)


def _store(spark: SparkSession, job: str, table: str, df: DataFrame,
           warehouse_dir: str | None = None) -> DataFrame:
    return save_table(df, os.path.join(warehouse_path(spark, job, warehouse_dir), table))


# Staging and line-level checks

def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly typed staged lines; the job fails on any unreadable value."""
    strict = staging.stage_lines_strict(order_lines(spark, data_dir))
    return _store(spark, "stage_sales", "staged_lines", strict)


def stage_sales_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staged lines with NULLs for unreadable values and `bad_columns`."""
    return _store(spark, "stage_sales_safe", "staged_lines",
                  warehouse(spark, data_dir).staged)


def staging_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input column, how many staged lines failed to parse it."""
    return staging.staging_reject_report(warehouse(spark, data_dir).staged)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines holding unreadable values, stored as a quarantine table."""
    return _store(spark, "quarantine_bad_lines", "quarantined_lines",
                  staging.quarantine_lines(order_lines(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with NULL order date and with NULL sales."""
    return staging.null_profile(warehouse(spark, data_dir).staged)


def null_key_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with NULL ids and the sales the order totals drop."""
    return staging.null_key_lines(warehouse(spark, data_dir).staged)


def batch_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export batch: lines, flagged lines, lines missing ids, sales."""
    return staging.batch_quality_summary(warehouse(spark, data_dir).staged)


def late_line_profile(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per export batch: lines that arrived more than `late_days` after their order."""
    return staging.late_line_profile(warehouse(spark, data_dir).staged, late_days)


def preview_staged_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n staged lines in ascending order of all columns."""
    return staging.preview(warehouse(spark, data_dir).staged, n)


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line contents delivered more than once, with copies and batches."""
    # A hash tells which lines may have copies, so the others never travel.
    # Copies of one line within a batch are combined on each task before the
    # first shuffle, so neither does a line repeated many times.
    hashed = order_lines(spark, data_dir).withColumn("_line", F.xxhash64(*RAW_COLUMNS))
    repeated = stored_copy(hashed.groupBy("_line").agg(F.count(F.lit(1)).alias("n"))
                           .filter(F.col("n") > 1).select("_line"))
    raw = rows_with_keys(hashed, repeated, "_line")
    per_batch = raw.groupBy(*RAW_COLUMNS, "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("loaded_at"))
    per_line = per_batch.groupBy(*RAW_COLUMNS).agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("batches"),
        F.min(F.struct("loaded_at", "batch_id"))["batch_id"].alias("first_batch_id"))
    return per_line.filter(F.col("copies") > 1)


def orders_with_many_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids whose lines name more than one customer id."""
    staged = warehouse(spark, data_dir).staged
    return (staged.filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count_distinct("customer_id").alias("customers"))
            .filter(F.col("customers") > 1))


# Entities

def entity_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order headers, stored."""
    return _store(spark, "entity_orders", "entity_orders", warehouse(spark, data_dir).orders)


def entity_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer id, name and segment combinations, stored."""
    return _store(spark, "entity_customers", "entity_customers",
                  warehouse(spark, data_dir).customers)


def entity_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product id, name, category and sub-category combinations, stored."""
    return _store(spark, "entity_products", "entity_products",
                  warehouse(spark, data_dir).products)


def entity_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One item row per staged line, stored."""
    return _store(spark, "entity_order_items", "entity_order_items",
                  warehouse(spark, data_dir).items)


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the four entity tables in one row."""
    w = warehouse(spark, data_dir)
    return entities.entity_counts(w.orders, w.customers, w.products, w.items)


def grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and duplicated keys of each entity table."""
    w = warehouse(spark, data_dir)
    return entities.grain_audit(w.orders, w.customers, w.products, w.items)


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with more than one header row."""
    return entities.order_header_conflicts(entities.order_headers(warehouse(spark, data_dir).staged))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids with more than one name or segment."""
    return entities.customer_attribute_conflicts(warehouse(spark, data_dir).customers)


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids with more than one name, category or sub-category."""
    return entities.product_attribute_conflicts(warehouse(spark, data_dir).products)


# Order totals and facts

def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic fan-out order totals, stored as the order-level base table."""
    return _store(spark, "order_totals", "order_level_base", warehouse(spark, data_dir).totals)


def order_totals_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals with every line counted once."""
    return warehouse(spark, data_dir, count_lines_once=True).totals


def fanout_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where classic and by-line order totals disagree."""
    staged = warehouse(spark, data_dir).staged
    return totals.fanout_inflation_report(totals.order_totals(staged),
                                          totals.order_totals_by_line(staged))


def fact_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequenced customer order facts, stored."""
    return _store(spark, "fact_customer_orders", "fact_customer_orders",
                  warehouse(spark, data_dir).facts)


def fact_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and order pairs with more than one fact."""
    return facts.duplicate_keys(warehouse(spark, data_dir).facts, ["customer_id", "order_id"])


def first_order_gap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """First orders carrying a gap; expected empty."""
    return facts.first_order_gap_violations(warehouse(spark, data_dir).facts)


def dataset_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fact order date."""
    return warehouse(spark, data_dir).anchor


# Customer layers

def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension against the dataset anchor, stored (replacing)."""
    return _store(spark, "dim_customers", "dim_customers", warehouse(spark, data_dir).dimension)


def dim_customers_as_of(spark: SparkSession, data_dir: str,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Customer dimension against `as_of` (today when None)."""
    return warehouse(spark, data_dir, as_of=as_of, use_anchor=False).dimension


def dim_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows per status."""
    return insights.status_distribution(warehouse(spark, data_dir).dimension)


def behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer behaviour summary, stored (replacing)."""
    return _store(spark, "behavior_summary", "customer_behavior_summary",
                  warehouse(spark, data_dir).summary)


def behavior_summary_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary with unrounded means as doubles."""
    return cust.behavior_summary(warehouse(spark, data_dir).profile, rounded=False)


def behavior_summary_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary built on order totals that count every line once."""
    return warehouse(spark, data_dir, count_lines_once=True).summary


# Business questions

def top_ltv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifth of customers by lifetime value."""
    return insights.top_customers(warehouse(spark, data_dir).summary)


def one_time_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with exactly one order."""
    return insights.one_time_buyers(warehouse(spark, data_dir).summary)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active versus churned summary rows."""
    return insights.status_distribution(warehouse(spark, data_dir).summary)


def purchase_gap_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase gap per value tier."""
    return insights.purchase_gap_by_value(warehouse(spark, data_dir).summary)


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lifetime value per market segment."""
    w = warehouse(spark, data_dir)
    return insights.ltv_by_segment(w.summary, w.dimension)


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value customers who have churned."""
    return insights.at_risk_customers(warehouse(spark, data_dir).summary)


def one_time_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who bought once."""
    return insights.one_time_buyer_share(warehouse(spark, data_dir).summary)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue and revenue share per LTV fifth."""
    return insights.revenue_concentration(warehouse(spark, data_dir).summary)


def first_purchase_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who churned after a single order, and their share."""
    return insights.first_purchase_churn(warehouse(spark, data_dir).summary)


def value_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows per value tier."""
    return insights.value_segment_distribution(warehouse(spark, data_dir).summary)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per market segment."""
    return insights.churn_by_segment(warehouse(spark, data_dir).dimension)


def purchase_frequency_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean orders and mean gap per value tier."""
    return insights.purchase_frequency_by_value(warehouse(spark, data_dir).summary)


def segment_value_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer counts over every roll-up of segment, tier and status."""
    return insights.segment_value_status_counts(warehouse(spark, data_dir).profile)


def top_ltv_per_segment(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-value customers of each segment."""
    return insights.top_ltv_per_segment(warehouse(spark, data_dir).profile, k)


def reactivated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who came back after a gap longer than the churn window."""
    return insights.reactivated_customers(warehouse(spark, data_dir).facts)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary fifths per customer."""
    return insights.rfm_scores(warehouse(spark, data_dir).facts)


# Cohorts and trends

def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention."""
    return cohorts.cohort_retention(warehouse(spark, data_dir).facts)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort revenue and orders."""
    return cohorts.cohort_revenue(warehouse(spark, data_dir).facts)


def customer_lifetime_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per cohort customer by months since the first order."""
    return cohorts.lifetime_value_curve(warehouse(spark, data_dir).facts)


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active and new customers, orders and revenue."""
    return cohorts.monthly_active_customers(warehouse(spark, data_dir).facts)


def churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known, active and churned customers at each snapshot date."""
    return cohorts.churn_snapshots(warehouse(spark, data_dir).facts,
                                   read_table(spark, data_dir, "snapshot_dates"))


# Customers over time

def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each customer's name and segment, stored."""
    return _store(spark, "customer_attribute_history", "customer_attribute_history",
                  lifecycle.attribute_history(order_lines(spark, data_dir)))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of first-time customers who have not ordered again, by days since the first order."""
    return lifecycle.repeat_purchase_curve(warehouse(spark, data_dir).facts)


def lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between new, active and churned from one snapshot date to the next."""
    return lifecycle.lifecycle_transitions(warehouse(spark, data_dir).facts,
                                           read_table(spark, data_dir, "snapshot_dates"))


def first_order_category_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat purchases and lifetime value by the categories of the first order."""
    w = warehouse(spark, data_dir)
    return lifecycle.first_order_category_value(w.staged, w.facts)


def customer_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of every customer on each snapshot date, and whether they ordered again; stored."""
    return _store(spark, "customer_feature_snapshots", "customer_feature_snapshots",
                  lifecycle.feature_snapshots(warehouse(spark, data_dir).facts,
                                              read_table(spark, data_dir, "snapshot_dates")))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that likely belong to one person."""
    return identity.identity_groups(order_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance."""
    return baskets.bought_together(order_lines(spark, data_dir))


# Approximate statistics

def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of lifetime value."""
    return approx.ltv_deciles(warehouse(spark, data_dir).summary)


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile gap per value tier."""
    f = warehouse(spark, data_dir).facts
    return approx.gap_percentiles(f, cust.customer_tiers(f))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month."""
    return approx.approx_monthly_active(warehouse(spark, data_dir).facts)


# Whole-warehouse runs

def warehouse_build(spark: SparkSession, data_dir: str,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Build and store every layer; one row count per stored table."""
    target = warehouse_path(spark, "warehouse_build", warehouse_dir)
    tables = warehouse(spark, data_dir).build(target)
    return layer_row_counts(tables)


# The six business questions and how each is answered from the stored layers.
BUSINESS_QUESTIONS = [
    "top_ltv_customers", "one_time_buyers", "status_distribution",
    "purchase_gap_by_value", "ltv_by_segment", "at_risk_customers",
]


def answer_business_questions(summary: DataFrame, dimension: DataFrame) -> dict[str, DataFrame]:
    """The six business answers over a summary and dimension."""
    return {
        "top_ltv_customers": insights.top_customers(summary),
        "one_time_buyers": insights.one_time_buyers(summary),
        "status_distribution": insights.status_distribution(summary),
        "purchase_gap_by_value": insights.purchase_gap_by_value(summary),
        "ltv_by_segment": insights.ltv_by_segment(summary, dimension),
        "at_risk_customers": insights.at_risk_customers(summary),
    }


def business_question_report(spark: SparkSession, data_dir: str,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Build the warehouse, store each business answer, report answer sizes."""
    target = warehouse_path(spark, "business_question_report", warehouse_dir)
    tables = warehouse(spark, data_dir).build(os.path.join(target, "warehouse"))
    answers = answer_business_questions(tables["behavior_summary"], tables["dim_customers"])
    with ThreadPoolExecutor(max_workers=len(answers)) as pool:
        stored = dict(zip(answers, pool.map(
            lambda item: save_table(item[1], os.path.join(target, "answers", item[0])),
            answers.items())))
    counts = layer_row_counts(stored)
    return counts.select(F.col("table_name").alias("question"),
                         F.col("row_count").alias("answer_rows"))


# Landed CSV files

def _csv_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, data_dir, "csv_files")
    return files, csv_export.parse_records(files)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All CSV records as raw lines; the load fails on any ragged record."""
    _, records = _csv_records(spark, data_dir)
    return _store(spark, "csv_ingest", "raw_lines", csv_export.strict_records(records))


def raw_path_load(spark: SparkSession, path: str, delimiter: str = ",", header: bool = True,
                  warehouse_dir: str | None = None) -> DataFrame:
    """Delimited files under `path` as the stored raw line table.

    A record with other than 21 fields fails the load, which leaves the
    earlier table as it was.
    """
    return _store(spark, "raw_path_load", "raw_lines",
                  csv_export.read_sales_csv(spark, path, delimiter, header), warehouse_dir)


def csv_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good CSV records as raw lines; ragged records go to a quarantine table."""
    _, records = _csv_records(spark, data_dir)
    target = warehouse_path(spark, "csv_ingest_quarantine")
    parsed = save_table(records, os.path.join(target, "parsed_records"))
    save_table(csv_export.ragged_records(parsed), os.path.join(target, "quarantined_records"))
    return save_table(csv_export.good_records(parsed), os.path.join(target, "raw_lines"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: data records and ragged records."""
    files, records = _csv_records(spark, data_dir)
    return csv_export.file_audit(files, records)


def csv_warehouse_build(spark: SparkSession, data_dir: str,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Landed CSV files to the customer summary, storing every layer."""
    _, records = _csv_records(spark, data_dir)
    target = warehouse_path(spark, "csv_warehouse_build", warehouse_dir)
    parsed = save_table(records, os.path.join(target, "parsed_records"))
    save_table(csv_export.ragged_records(parsed), os.path.join(target, "quarantined_records"))
    lines = csv_export.good_records(parsed)
    tables = Warehouse(lines).build(target)
    return tables["behavior_summary"]


# Models

CHURN_CUTOFF = dt.date(2024, 6, 30)


def churn_propensity_model(spark: SparkSession, data_dir: str,
                           cutoff: dt.date = CHURN_CUTOFF) -> DataFrame:
    """Churn probability in the 90 days after `cutoff`; stores the fitted model."""
    from retentio.operators import models

    scored, model = models.churn_propensity(warehouse(spark, data_dir).facts, cutoff)
    model.write().overwrite().save(os.path.join(
        warehouse_path(spark, "churn_propensity_model"), "model"))
    return scored


def customer_value_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Behavioural KMeans clusters on recency, frequency and monetary value."""
    from retentio.operators import models

    clusters, model = models.value_clusters(warehouse(spark, data_dir).facts, k)
    model.write().overwrite().save(os.path.join(
        warehouse_path(spark, "customer_value_clusters"), "model"))
    return clusters


def next_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted next order date for each Active customer."""
    from retentio.operators import models

    w = warehouse(spark, data_dir)
    return models.next_order_forecast(w.facts, w.dimension)


def probabilistic_ltv_model(spark: SparkSession, data_dir: str,
                            horizon_weeks: float = 52.0) -> DataFrame:
    """Expected purchases and revenue per customer over the next `horizon_weeks`."""
    from retentio.operators import lifetime

    facts = warehouse(spark, data_dir, count_lines_once=True).facts
    history = checkpointed(lifetime.purchase_history(facts))
    params = lifetime.fit(history)
    target = warehouse_path(spark, "probabilistic_ltv_model")
    spark.createDataFrame([params]).write.mode("overwrite").json(os.path.join(target, "params"))
    return lifetime.score(history, params, horizon_weeks)

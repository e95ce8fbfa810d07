"""Physical plans keep the properties that matter on large data."""

from __future__ import annotations

from pyspark.sql import functions as F

from retentio.functions.parsing import STAGED_PARSERS
from retentio.operators import facts, insights, staging, totals
from retentio.plans import jobs
from retentio.sources.tables import checkpointed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_segment_limits_before_the_shuffle(spark, sample_dir):
    w = jobs.warehouse(spark, sample_dir, materialize=False)
    assert "WindowGroupLimit" in _plan(insights.top_ltv_per_segment(w.profile))


def test_scans_read_only_needed_columns(spark, sample_dir):
    w = jobs.warehouse(spark, sample_dir)
    plan = _plan(staging.null_profile(w.staged))
    assert "ReadSchema: struct<order_date:string,sales:string>" in plan


def test_staging_matches_each_value_once(spark, sample_dir):
    lines = jobs.order_lines(spark, sample_dir)
    for column, parse in STAGED_PARSERS.items():
        plan = _plan(lines.select(parse(F.col(column)).alias("value")))
        assert plan.count("regexp_") + plan.count("RLIKE") == 1, column


def test_warehouse_layers_stay_in_the_jvm(spark, sample_dir):
    w = jobs.warehouse(spark, sample_dir, materialize=False)
    for df in (w.staged, w.totals, w.facts, w.summary, w.dimension):
        assert "Python" not in _plan(df)


def test_fact_windows_never_span_a_whole_customer(spark, sample_dir):
    plan = _plan(jobs.warehouse(spark, sample_dir, materialize=False).facts)
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows
    for line in windows:
        spec = line.split("windowspecdefinition(")[1]
        # Every window is keyed by the day key: row numbers within a customer's
        # day, or running counts over one row per customer day.
        assert "_dk" in spec


def test_order_totals_read_the_lines_once(spark, sample_dir):
    staged = jobs.warehouse(spark, sample_dir).staged
    stored = []
    plan = _plan(totals.order_totals(staged, lambda groups: stored.append(groups) or checkpointed(groups)))
    assert "FileScan" not in plan and len(stored) == 1
    assert _plan(stored[0]).split("Initial Plan")[0].count("FileScan") == 1


def test_line_measures_are_added_up_as_whole_numbers(spark, sample_dir):
    groups = totals.order_line_groups(jobs.warehouse(spark, sample_dir).staged)
    assert {kind for name, kind in groups.dtypes if name.startswith("s_")} == {"bigint"}
    aggregates = [line for line in _plan(groups).splitlines() if "HashAggregate" in line]
    assert aggregates and not any("decimal(20,2)" in line for line in aggregates)


def test_fact_windows_sort_each_key_once(spark, sample_dir):
    plan = _plan(facts.sequence_orders(jobs.warehouse(spark, sample_dir, materialize=False).totals))
    windows = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert windows and not any("customer_id" in line or "order_date" in line for line in windows)
    assert not {"customer_id", "order_date"} & set(facts._with_keys(jobs.warehouse(spark, sample_dir).totals).columns)

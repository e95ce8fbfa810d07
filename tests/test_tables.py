"""Storing tables, the command-line entry, and row counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retentio.__main__ import job_names, main
from retentio.operators.entities import order_header_conflicts, order_headers
from retentio.schemas import ORDER_COLUMNS
from retentio.sources.tables import row_count, rows_with_keys, save_table, stored_copy, stored_table


def test_create_refuses_an_existing_table_and_replace_overwrites(spark, scratch):
    path = os.path.join(scratch, "t")
    first = save_table(spark.range(3), path, replace=False)
    assert first.count() == 3
    with pytest.raises(Exception):
        save_table(spark.range(5), path, replace=False)
    assert save_table(spark.range(5), path, replace=True).count() == 5
    assert row_count(stored_table(spark, path)).first().row_count == 5
    assert first.count() == 3


def test_failed_write_leaves_the_earlier_table(spark, scratch):
    path = os.path.join(scratch, "t")
    save_table(spark.range(3), path)
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("bad row")))
                                   .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="bad row"):
        save_table(broken, path)
    assert stored_table(spark, path).count() == 3


def test_command_line_lists_and_runs_jobs(spark, sample_dir, scratch, capsys):
    names = job_names()
    assert "behavior_summary" in names and "warehouse" not in names
    out = os.path.join(scratch, "answer")
    assert main(["one_time_buyers", sample_dir, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["one_time_customers"]


def test_rows_with_few_keys_stay_where_they_are(spark):
    rows = spark.range(1000).withColumn("_key", F.col("id") % 10)
    keys = stored_copy(spark.range(3).select(F.col("id").alias("_key")))
    for how, expected in (("left_semi", 300), ("left_anti", 700)):
        found = rows_with_keys(rows, keys, "_key", how)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == expected


def test_headers_differ_by_which_column_is_null(spark):
    schema = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
    rest = [None] * (len(ORDER_COLUMNS) - 5)
    rows = [("O1", "d", "s", "x", None, *rest), ("O1", "d", "s", None, "x", *rest), ("O2", "d", "s", "x", "x", *rest)]
    found = order_header_conflicts(order_headers(spark.createDataFrame(rows + rows, schema)))
    assert [tuple(r) for r in found.collect()] == [("O1", 2, 1, 1)]

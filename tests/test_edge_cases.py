"""Parsing rules and warehouse edge cases on small hand-built lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from raw_lines import lines_frame
from retentio.functions.parsing import parse_amount, parse_day_month_year, parse_int
from retentio.operators import insights, staging, totals
from retentio.plans.warehouse import Warehouse


# Order lines built here (names, ids, amounts) are made up for the tests.
def line(order="O1", date="01-01-2020", customer="C1", product="P1", sales="10.00",
         name="Ann", segment="Consumer", ship="03-01-2020", quantity="1", row="1"):
    return (row, order, date, ship, "Standard", customer, name, segment, "US", "Dover", "NH",
            "03820", "East", product, "Office", "Paper", "Paper", sales, quantity, "0", "1.00")


@pytest.mark.parametrize("text,expected", [
    ("08-01-2016", dt.date(2016, 1, 8)), ("8-1-2016", dt.date(2016, 1, 8)),
    ("08/01/2016", dt.date(2016, 1, 8)), ("8.1.2016", dt.date(2016, 1, 8)),
    ("  08-01-2016 ", dt.date(2016, 1, 8)), ("31-02-2016", None), ("2016-01-08", None),
    ("", None), ("08-01-16", None), ("001-01-2016", None), (None, None),
])
def test_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_day_month_year(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("3", 3), (" 3 ", 3), ("+3", 3), ("-3", -3), ("3.0", None), ("2147483648", None),
    ("1e3", None), ("", None),
])
def test_ints(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_int(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("1.005", Decimal("1.01")), ("-1.005", Decimal("-1.01")), ("1.0049999", Decimal("1.00")),
    ("2.5", Decimal("2.50")), (" 12.345 ", Decimal("12.35")), ("99999999.99", Decimal("99999999.99")),
    ("99999999.995", None), ("100000000", None), ("NaN", None), ("n/a", None),
    ("1,204.50", None), ("20%", None), (".5", None), ("5.", None),
])
def test_amounts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_amount(F.col("s"), 10, 100_000_000)).first()[0] == expected


def test_bad_columns_and_strict_staging(spark):
    raw = lines_frame(spark, [line(date="31-02-2022", quantity="2.0"), line(sales=None)])
    staged = staging.stage_lines(raw).collect()
    assert [r.bad_columns for r in staged] == ["order_date,quantity", ""]
    assert staged[0].order_date is None and staged[1].sales is None
    with pytest.raises(Exception, match="unparseable"):
        staging.stage_lines_strict(raw).collect()
    assert staging.stage_lines_strict(lines_frame(spark, [line()])).count() == 1


def test_null_ids_and_two_dates(spark):
    rows = [line(order=None), line(product=None, order="O2"), line(customer=None, order="O3"),
            line(order="O4", date="01-01-2020"), line(order="O4", date="05-01-2020", row="2",
                                                     product="P2")]
    wh = Warehouse(lines_frame(spark, rows))
    facts = wh.facts.collect()
    keys = sorted((r.customer_id or "-", r.order_id, str(r.order_date)) for r in facts)
    # O1 has no order id and O2 no keyed line; O3 keeps its NULL customer;
    # O4 has two header dates, so each becomes a fact carrying the whole order.
    assert keys == [("-", "O3", "2020-01-01"), ("C1", "O4", "2020-01-01"),
                    ("C1", "O4", "2020-01-05")]
    assert {r.order_revenue for r in facts if r.order_id == "O4"} == {Decimal("20.00")}
    assert [r.customer_id for r in wh.dimension.collect()] == ["C1"]


def test_sequence_ties_and_null_dates(spark):
    rows = [line(order="O9"), line(order="O10", row="2"), line(order="O11", date="", row="3")]
    facts = {r.order_id: r for r in Warehouse(lines_frame(spark, rows)).facts.collect()}
    assert facts["O10"].order_number == 1 and facts["O9"].order_number == 2
    assert facts["O9"].days_since_last_order == 0
    assert facts["O11"].order_number == 3 and facts["O11"].days_since_last_order is None


def test_name_variants_multiply_rows(spark):
    rows = [line(name="Ann"), line(name="ANN", order="O2", row="2")]
    wh = Warehouse(lines_frame(spark, rows))
    assert wh.dimension.count() == 2 and wh.summary.count() == 2
    # Two summary rows pair with two dimension rows: four pairs, same mean.
    assert insights.ltv_by_segment(wh.summary, wh.dimension).first().avg_ltv == Decimal("20.00")


def test_only_order_is_undated_then_churned(spark):
    rows = [line(order="O1", date=""), line(order="O2", customer="C2", row="2")]
    dim = {r.customer_id: r for r in Warehouse(lines_frame(spark, rows)).dimension.collect()}
    assert dim["C1"].customer_status == "Churned" and dim["C1"].last_order_date is None


def test_negative_and_zero_orders(spark):
    rows = [line(order="O1", sales="-0.01"), line(order="O2", sales="0.00", row="2",
                                                  date="02-01-2020")]
    s = Warehouse(lines_frame(spark, rows)).summary.first()
    assert s.avg_order_value == Decimal("-0.01") and s.value_segment == "Low Value"


def test_header_only_input(spark):
    wh = Warehouse(lines_frame(spark, []))
    assert insights.one_time_buyers(wh.summary).first()[0] == 0
    assert wh.anchor.first()[0] is None
    assert wh.facts.count() == 0


def test_only_orders_with_several_customers_or_headers_need_the_joins(spark):
    raw = lines_frame(spark, [line(), line(product="P2"), line(order="O2"), line(order="O2", customer="C2"),
                              line(order="O3"), line(order="O3", ship="04-01-2020")])
    groups = totals.order_line_groups(staging.stage_lines(raw)).withColumn("_order", F.xxhash64("order_id"))
    mixed = groups.join(totals._mixed_orders(groups), "_order", "left_semi")
    assert {r.order_id for r in mixed.collect()} == {"O2", "O3"}


def test_many_copies_of_a_large_line_multiply_exactly(spark):
    # Made up for the test: 40,000 copies, whose total in hundredths passes 64 bits.
    copies = 40_000
    raw = lines_frame(spark, [line(sales="99999999.99")]).crossJoin(spark.range(copies).select())
    total = totals.order_totals(staging.stage_lines(raw)).collect()
    assert [t.order_revenue for t in total] == [copies * copies * Decimal("99999999.99")]

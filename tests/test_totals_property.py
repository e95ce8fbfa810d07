"""Classic order totals from aggregated counts equal the literal row-pairing join."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import normalise
from retentio.operators import entities, totals
from retentio.operators.staging import stage_lines
from retentio.schemas import RAW_COLUMNS

# Generated order lines are made up for the test.
_line = st.tuples(
    st.sampled_from(["O1", "O2", "O3", None]),                        # order id
    st.sampled_from(["01-01-2020", "02-01-2020", None]),               # order date
    st.sampled_from(["03-01-2020", "05-01-2020"]),                     # ship date
    st.sampled_from(["C1", "C2", None]),                               # customer id
    st.sampled_from(["P1", "P2", None]),                               # product id
    st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=2)),  # sales
    st.integers(min_value=1, max_value=5),                             # quantity
    st.sampled_from(["0", "0.1", "0.25"]),                             # discount
)


def _rows(lines):
    out = []
    for i, (order, date, ship, cust, prod, sales, qty, disc) in enumerate(lines):
        values = {c: None for c in RAW_COLUMNS}
        values.update(row_id=str(i), order_id=order, order_date=date, ship_date=ship,
                      customer_id=cust, product_id=prod, customer_name="N", segment="S",
                      sales=None if sales is None else str(sales), quantity=str(qty),
                      discount=disc, profit="1.00")
        out.append(tuple(values[c] for c in RAW_COLUMNS))
    return out


def _literal_join(staged):
    headers = entities.extract_orders(staged).alias("o")
    items = entities.extract_order_items(staged).alias("i")
    s = staged.alias("s")
    pairs = (s.join(headers, F.col("s.order_id") == F.col("o.order_id"))
             .join(items, (F.col("s.order_id") == F.col("i.order_id"))
                   & (F.col("s.product_id") == F.col("i.product_id"))))
    return pairs.groupBy(F.col("s.customer_id"), F.col("o.order_id"), F.col("o.order_date")).agg(
        F.sum("i.sales").cast("decimal(20,2)"), F.sum("i.quantity"),
        F.sum(F.col("i.sales") * F.col("i.discount")).cast("decimal(25,4)"),
        F.sum("i.profit").cast("decimal(20,2)"))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_line, min_size=0, max_size=14))
def test_order_totals_equal_literal_join(spark, lines):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    staged = stage_lines(spark.createDataFrame(_rows(lines), schema))
    got = totals.order_totals(staged).collect()
    want = _literal_join(staged).collect()
    assert normalise(got) == normalise(want)

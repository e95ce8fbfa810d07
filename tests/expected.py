"""Expected warehouse tables, worked out row by row from staged lines in plain Python."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

_TOTALS = [("customer_id", pa.string()), ("order_id", pa.string()), ("order_date", pa.date32()),
           ("order_revenue", pa.decimal128(20, 2)), ("total_quantity", pa.int64()),
           ("discount_amount", pa.decimal128(25, 4)), ("profit", pa.decimal128(20, 2))]
_FACTS = [*_TOTALS, ("order_number", pa.int64()), ("days_since_last_order", pa.int32()),
          ("is_first_order", pa.bool_())]
_DIM = [("customer_id", pa.string()), ("customer_name", pa.string()), ("segment", pa.string()),
        ("first_order_date", pa.date32()), ("last_order_date", pa.date32()),
        ("total_orders", pa.int64()), ("customer_age_days", pa.int32()),
        ("customer_status", pa.string())]
_SUMMARY = [("customer_id", pa.string()), ("total_orders", pa.int64()),
            ("total_revenue", pa.decimal128(30, 2)), ("avg_order_value", pa.decimal128(20, 2)),
            ("avg_days_between_orders", pa.decimal128(11, 1)), ("first_order_date", pa.date32()),
            ("last_order_date", pa.date32()), ("customer_status", pa.string()),
            ("value_segment", pa.string())]


def _total(values):
    """Sum of the values that are not None; None if there are none."""
    known = [v for v in values if v is not None]
    return sum(known[1:], known[0]) if known else None


def _mean(values, places: str):
    known = [v for v in values if v is not None]
    if not known:
        return None
    return (Decimal(sum(known)) / len(known)).quantize(Decimal(places), ROUND_HALF_UP)


def _measures(line: dict):
    off = None if line["sales"] is None or line["discount"] is None else line["sales"] * line["discount"]
    return line["sales"], line["quantity"], off, line["profit"]

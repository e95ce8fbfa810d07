"""Raw order lines as DataFrames, from rows that tests make up."""

from __future__ import annotations

import datetime as dt

from retentio.schemas import RAW_COLUMNS


def lines_frame(spark, rows, batch_id=1, loaded_at=dt.datetime(2020, 7, 1, 3, 0)):
    """Raw order lines from 21-tuples of text; every line in one export batch."""
    data = [tuple(r) + (batch_id, loaded_at) for r in rows]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", batch_id bigint, loaded_at timestamp_ntz"
    return spark.createDataFrame(data, schema)

"""Deterministic jobs return what SQL or a plain-Python calculation gives on sample data."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import expected
from oracle import compare
from retentio.plans import jobs


def test_strict_staging_refuses_dirty_lines(spark, data_root):
    with pytest.raises(Exception, match="unparseable"):
        jobs.stage_sales(spark, os.path.join(data_root, "sf0.001"))


def _rows(rows: list[dict]) -> tuple[list[str], list[tuple]]:
    return list(rows[0]), [tuple(r.values()) for r in rows]

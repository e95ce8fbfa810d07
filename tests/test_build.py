"""A stored build equals the lazy layers, and rebuilding changes nothing."""

from __future__ import annotations

import os

from oracle import normalise
from retentio.plans.warehouse import LAYER_NAMES, Warehouse


def test_stored_layers_equal_lazy_layers_and_rebuild_is_stable(spark, sample_dir, scratch):
    lines = spark.read.parquet(os.path.join(sample_dir, "order_lines.parquet"))
    target = os.path.join(scratch, "wh")
    stored = Warehouse(lines).build(target)
    assert list(stored) == LAYER_NAMES
    lazy = Warehouse(lines, materialize=False)
    pairs = {"staged_lines": lazy.staged, "entity_orders": lazy.orders,
             "order_totals": lazy.totals, "fact_customer_orders": lazy.facts,
             "dim_customers": lazy.dimension, "behavior_summary": lazy.summary}
    first = {name: normalise(stored[name].collect()) for name in pairs}
    for name, df in pairs.items():
        assert first[name] == normalise(df.collect()), name
    again = Warehouse(lines).build(target)
    for name in pairs:
        assert normalise(again[name].collect()) == first[name], name

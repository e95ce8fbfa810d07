"""The warehouse layers, declared once and built lazily from raw lines.

    raw lines -> staged lines -> orders, customers, products, items
              -> order totals -> facts -> anchor -> dimension -> summary

Every property is a lazy DataFrame; nothing runs until a caller acts.
`build` stores each layer as a table and rebinds the later layers to the
stored copies, which cuts lineage so each layer is computed exactly once.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.operators import customers as cust
from retentio.operators import entities, facts, staging, totals
from retentio.schemas import RAW_COLUMNS
from retentio.sources.tables import save_table, stored_copy

# Stored tables of a full build, in dependency order.
LAYER_NAMES = [
    "raw_lines", "staged_lines", "entity_orders", "entity_customers",
    "entity_products", "entity_order_items", "order_totals",
    "fact_customer_orders", "dim_customers", "behavior_summary",
]


class Warehouse:
    """All layers over one set of raw order lines.

    count_lines_once selects the corrected order totals, in which every
    line counts once, instead of the classic fan-out totals.
    """

    def __init__(self, raw: DataFrame, count_lines_once: bool = False,
                 as_of: dt.date | str | Column | None = None, use_anchor: bool = True,
                 materialize: bool = True):
        self.raw = raw
        self.count_lines_once = count_lines_once
        self.as_of = as_of
        self.use_anchor = use_anchor
        self.materialize = materialize
        self._building = False
        self._stored: dict[str, DataFrame] = {}

    def _reuse(self, df: DataFrame) -> DataFrame:
        """Store a layer that later plans read more than once.

        Order totals feed both levels of the fact sequencing, and facts feed
        the anchor, dimension and summary; without this each reader would
        recompute them from the raw lines. The copy is written to the
        shared checkpoint folder, so it survives the loss of an executor.
        """
        return stored_copy(df) if self.materialize and not self._building else df

    def _reuse_within_layer(self, df: DataFrame) -> DataFrame:
        """Store a step that its own layer reads more than once, also while a build stores the layers."""
        return stored_copy(df) if self.materialize or self._building else df

    def _layer(self, name: str, build) -> DataFrame:
        stored = self._stored.get(name)
        return stored if stored is not None else build()

    @cached_property
    def staged(self) -> DataFrame:
        return self._layer("staged_lines", lambda: staging.stage_lines(self.raw))

    @cached_property
    def orders(self) -> DataFrame:
        return self._layer("entity_orders", lambda: entities.extract_orders(self.staged))

    @cached_property
    def customers(self) -> DataFrame:
        return self._layer("entity_customers", lambda: entities.extract_customers(self.staged))

    @cached_property
    def products(self) -> DataFrame:
        return self._layer("entity_products", lambda: entities.extract_products(self.staged))

    @cached_property
    def items(self) -> DataFrame:
        return self._layer("entity_order_items",
                           lambda: entities.extract_order_items(self.staged))

    @cached_property
    def totals(self) -> DataFrame:
        def build():
            if self.count_lines_once:
                return totals.order_totals_by_line(self.staged)
            return totals.order_totals(self.staged, self._reuse_within_layer)
        stored = self._stored.get("order_totals")
        return stored if stored is not None else self._reuse(build())

    @cached_property
    def facts(self) -> DataFrame:
        stored = self._stored.get("fact_customer_orders")
        return stored if stored is not None else self._reuse(facts.sequence_orders(self.totals))

    @cached_property
    def anchor(self) -> DataFrame:
        return cust.dataset_anchor(self.facts)

    @cached_property
    def profile(self) -> DataFrame:
        return self._layer("customer_profile", lambda: cust.customer_profile(
            self.customers, self.facts, as_of=self.as_of, use_anchor=self.use_anchor))

    @cached_property
    def dimension(self) -> DataFrame:
        return self._layer("dim_customers", lambda: cust.customer_dimension(self.profile))

    @cached_property
    def summary(self) -> DataFrame:
        return self._layer("behavior_summary", lambda: cust.behavior_summary(self.profile))

    def build(self, target: str, replace: bool = True) -> dict[str, DataFrame]:
        """Store every layer under `target` in dependency order.

        Each layer is written, read back, and used as the input of the next,
        so no layer is computed twice. Layers that depend only on earlier
        waves (the four entities and the order totals; the dimension and the
        summary) are written as concurrent Spark jobs. Returns the stored
        tables by name.
        """
        makers = {
            "raw_lines": lambda: self.raw.select(*RAW_COLUMNS),
            "staged_lines": lambda: self.staged,
            "entity_orders": lambda: self.orders,
            "entity_customers": lambda: self.customers,
            "entity_products": lambda: self.products,
            "entity_order_items": lambda: self.items,
            "order_totals": lambda: self.totals,
            "fact_customer_orders": lambda: self.facts,
            "customer_profile": lambda: self.profile,
            "dim_customers": lambda: self.dimension,
            "behavior_summary": lambda: self.summary,
        }
        # Stored layers are read back, so they need no other copy meanwhile.
        self._building = True
        for wave in _BUILD_WAVES:
            self._forget_derived()
            frames = {name: makers[name]() for name in wave}
            with ThreadPoolExecutor(max_workers=len(wave)) as pool:
                stored = dict(zip(wave, pool.map(
                    lambda name: save_table(frames[name], os.path.join(target, name),
                                            replace=replace), wave)))
            self._stored.update(stored)
            if "raw_lines" in stored and not [c for c in self.raw.columns
                                              if c not in RAW_COLUMNS]:
                self.raw = stored["raw_lines"]
        self._building = False
        self._forget_derived()
        return {name: self._stored[name] for name in LAYER_NAMES}

    def _forget_derived(self) -> None:
        for prop in _PROPERTY_OF.values():
            self.__dict__.pop(prop, None)


# Layers written together: each wave reads only tables stored by earlier waves.
_BUILD_WAVES = [
    ["raw_lines"],
    ["staged_lines"],
    ["entity_orders", "entity_customers", "entity_products", "entity_order_items",
     "order_totals"],
    ["fact_customer_orders"],
    ["customer_profile"],
    ["dim_customers", "behavior_summary"],
]

_PROPERTY_OF = {
    "staged_lines": "staged", "entity_orders": "orders", "entity_customers": "customers",
    "entity_products": "products", "entity_order_items": "items", "order_totals": "totals",
    "fact_customer_orders": "facts", "customer_profile": "profile",
    "dim_customers": "dimension", "behavior_summary": "summary",
}


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table: table_name and row_count."""
    parts = [df.agg(F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

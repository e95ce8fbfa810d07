"""Which customer ids likely belong to one person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retentio.operators.components import component_roots
from retentio.sources.tables import checkpointed

#: Lines that agree in all of these name the same person.
PERSON_COLUMNS = ["customer_name", "country", "state", "city"]


def plain_text(text: str | None) -> str | None:
    """Lower case without accents, and single blanks between words; None if nothing is left."""
    if text is None:
        return None
    letters = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in letters if unicodedata.category(c) != "Mn").split()) or None


def plain_name(name: str | None) -> str | None:
    """`plain_text` of a name, with 'Last, First' read as 'First Last'."""
    if name is not None and name.count(",") == 1:
        name = " ".join(reversed(name.split(",")))
    return plain_text(name)


@F.pandas_udf(StringType())
def _plain_texts(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text)


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def identity_groups(lines: DataFrame) -> DataFrame:
    """Groups of customer ids whose lines carry the same name and place.

    Names and places compare without case, accents or extra blanks; a line
    that lacks any of them links nothing. Links chain: ids that are linked
    through others share a group. Returns one row per distinct customer_id
    with the group's smallest id (`person_id`) and its size (`ids`).
    """
    known = lines.where(F.col("customer_id").isNotNull())
    ids = known.select("customer_id").distinct()
    # Texts are made plain once per distinct spelling, not once per line.
    spelled = known.select("customer_id", *PERSON_COLUMNS).dropna().distinct()
    persons = checkpointed(spelled.select(
        "customer_id", _plain_names("customer_name").alias("customer_name"),
        *[_plain_texts(c).alias(c) for c in PERSON_COLUMNS[1:]]).dropna().distinct())
    # Linking each id with the smallest one of the same name and place connects
    # them all with one link per id, however many share a common name.
    smallest = persons.groupBy(*PERSON_COLUMNS).agg(F.min("customer_id").alias("a"))
    links = persons.join(smallest, PERSON_COLUMNS).select("a", F.col("customer_id").alias("b"))
    roots = component_roots(links).select(F.col("node").alias("customer_id"), F.col("root").alias("person_id"))
    placed = ids.join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    sizes = placed.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    return placed.join(sizes, "person_id").select("customer_id", "person_id", "ids")

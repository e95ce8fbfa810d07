"""Find secrets in versioned texts, scanning every distinct text once per rule.

Texts are addressed by their content (SHA-256), so copies and unchanged
versions share one address. A stored ledger holds which address was scanned
with which version of which rule, and what was found. A run scans only pairs
of text and rule version that the ledger lacks, appends them, and joins the
findings back to every row that has the text.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEDGER_SCHEMA = ("blob string, scanned array<string>, "
                 "found array<struct<start: bigint, end: bigint, rule_version: string>>")
#: Rows with one text are joined in this many parts, so a text that fills a third of a table is split.
COPY_PARTS = 32


class Rule(NamedTuple):
    """A pattern whose leftmost, non-overlapping matches are secrets.

    A match whose `group` (0: all of it) has fewer than `min_chars` characters
    is dropped after it took up its place.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """Changes with the rule, so texts scanned by an older form are scanned again."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further public formats: private keys, signed web tokens, and addresses with a password.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"://[^/\s:@]{1,256}:[^/\s:@]{1,256}@"),
)


def content_address(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as hexadecimal digits (null text: that of an empty one)."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """What was scanned so far: blob, scanned (rule versions) and found (often nothing).

    Only completely written parts count. A text has a row for every run that
    scanned it with new rules.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(ledger_dir)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [f.getPath().toString() for f in store.listStatus(folder)] if store.exists(folder) else []
    parts = [p for p in parts if store.exists(path(p + "/_SUCCESS"))]
    if not parts:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*parts)


def _matches(rule: Rule) -> Column:
    """Per match of the rule in `text`: place in the list, characters since the match before, and length."""
    hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else hits
    cut = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))
    found = F.transform(cut, lambda m, at: F.struct(
        at.alias("at"), F.char_length(m["gap"]).alias("gap"), F.char_length(m["hit"]).alias("size"),
        (F.char_length(m["value"]) >= rule.min_chars).alias("counts"), F.lit(rule.version).alias("rule_version")))
    # Most texts hold no secret: one search tells, and they need no cutting up.
    return F.when(F.col("text").rlike(rule.pattern) & ~F.array_contains("scanned", rule.version),
                  F.filter(found, lambda m: m["size"].isNotNull()))


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """New ledger rows for texts (blob, text, scanned) under the rules they were not scanned with."""
    versions = F.array(*[F.lit(r.version) for r in rules])
    nothing = F.array().cast("array<struct<at: int, gap: int, size: int, counts: boolean, rule_version: string>>")
    every = F.concat(*[F.coalesce(_matches(r), nothing) for r in rules])
    upto = (Window.partitionBy("blob", "match.rule_version").orderBy("match.at")
            .rowsBetween(Window.unboundedPreceding, 0))
    end = F.sum((F.col("match.gap") + F.col("match.size")).cast("bigint")).over(upto)
    span = F.struct((F.col("end") - F.col("match.size")).alias("start"), "end", "match.rule_version")
    return (blobs.select("blob", F.array_except(versions, "scanned").alias("new"),
                         F.explode_outer(every).alias("match"))
            .withColumn("end", end)
            .groupBy("blob").agg(F.first("new").alias("scanned"),
                                 F.collect_list(F.when(F.col("match.counts"), span)).alias("found")))


def find_secrets(texts: DataFrame, key: str, ledger_dir: str,
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets in the column `text` of every row.

    Returns one row per row of `texts`: its `key` and `secrets`, an array of
    (start, rank, end, kind) in that order, where start and end count
    characters (end exclusive) and rank is the rule's place in `rules`. Null
    and empty texts have no secrets, and rows with one text have the same ones.
    Texts that the ledger lacks are scanned and added to it; runs on one
    ledger at the same time may scan a text twice, which changes nothing.
    Other columns are not read.
    """
    spark = texts.sparkSession
    current = [r.version for r in rules]
    rows = texts.select(key, content_address(F.col("text")).alias("blob"),
                        F.coalesce("text", F.lit("")).alias("text"))
    seen = (read_ledger(spark, ledger_dir).select("blob", F.explode("scanned").alias("rule_version"))
            .where(F.col("rule_version").isin(current))
            .groupBy("blob").agg(F.collect_set("rule_version").alias("scanned")))
    unseen = (rows.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left")
              .withColumn("scanned", F.coalesce("scanned", F.array().cast("array<string>")))
              .where(F.size("scanned") < len(rules)))
    _scan(unseen, rules).write.parquet(os.path.join(ledger_dir, f"part-{uuid.uuid4().hex}"))

    rule_of = F.create_map(*[F.lit(x) for r in enumerate(rules) for x in (
        r[1].version, F.struct(F.lit(r[0]).alias("rank"), F.lit(r[1].kind).alias("kind")))])
    secret = F.struct("hit.start", rule_of[F.col("hit.rule_version")]["rank"].alias("rank"), "hit.end",
                      rule_of[F.col("hit.rule_version")]["kind"].alias("kind"))
    found = (read_ledger(spark, ledger_dir).select("blob", F.explode("found").alias("hit"))
             .where(F.col("hit.rule_version").isin(current))
             .groupBy("blob").agg(F.sort_array(F.collect_set(secret)).alias("secrets"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1)))))
    return (rows.select(key, "blob", F.pmod(F.xxhash64(key), F.lit(COPY_PARTS)).cast("int").alias("part"))
            .join(found, ["blob", "part"], "left")
            .select(key, F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)).alias("secrets")))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind))


def secret_report(docs: DataFrame, ledger_dir: str) -> DataFrame:
    """How many secrets of the base kinds each document holds, and where all of them are.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (hash of the base
    secrets, written like `spans`) and spans: kind:start:end of all secrets,
    joined by commas. Otherwise as `find_secrets`.
    """
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return find_secrets(docs, "doc_id", ledger_dir).select(
        "doc_id",
        *[_count(r.kind).cast("bigint").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))

"""Typed staging of raw order lines, plus the checks that read it.

`stage_lines` keeps every raw line: unreadable values become NULL and the
line's `bad_columns` names them. `stage_lines_strict` refuses the whole input
instead when any value is unreadable. Both are narrow projections, so they
run in the same stage as the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.parsing import STAGED_PARSERS
from retentio.schemas import RAW_COLUMNS


def _flags_from(raw_text: dict[str, Column], parsed: dict[str, Column]) -> Column:
    parts = [F.when(raw_text[c].isNotNull() & parsed[c].isNull(), F.lit(c))
             for c in STAGED_PARSERS]
    return F.concat_ws(",", *parts)


def bad_columns(raw: DataFrame) -> Column:
    """The `bad_columns` value of each raw line, parsing each column afresh."""
    return _flags_from({c: F.col(c) for c in STAGED_PARSERS},
                       {c: p(F.col(c)) for c, p in STAGED_PARSERS.items()})


def stage_lines(raw: DataFrame) -> DataFrame:
    """Type the 21 export columns; keep other columns; add `bad_columns`.

    Text columns pass through untouched (no trimming, empty stays empty).
    Columns of `raw` beyond the 21, such as batch_id and loaded_at, follow
    them unchanged. Each value is parsed once: a first projection keeps the
    text beside the parsed value and a second one compares them. Spark keeps
    the two projections apart because merging them would parse twice.
    """
    extra = [c for c in raw.columns if c not in RAW_COLUMNS]
    first = raw.select(
        *[STAGED_PARSERS[c](F.col(c)).alias(c) if c in STAGED_PARSERS else F.col(c)
          for c in RAW_COLUMNS],
        *[F.col(c) for c in extra],
        *[F.col(c).alias(f"_text_{c}") for c in STAGED_PARSERS])
    flags = _flags_from({c: F.col(f"_text_{c}") for c in STAGED_PARSERS},
                        {c: F.col(c) for c in STAGED_PARSERS})
    return first.select(*RAW_COLUMNS, *extra, flags.alias("bad_columns"))


def stage_lines_strict(raw: DataFrame) -> DataFrame:
    """Typed staging that fails the job on the first unreadable value.

    The check is a filter, so it runs whatever columns a caller reads later.
    """
    flags = bad_columns(raw)
    guard = F.when(
        flags != "",
        F.raise_error(F.concat(F.lit("unparseable value in order line, columns: "), flags)),
    ).otherwise(F.lit(True))
    checked = raw.filter(guard)
    typed = [
        STAGED_PARSERS[c](F.col(c)).alias(c) if c in STAGED_PARSERS else F.col(c)
        for c in RAW_COLUMNS
    ]
    return checked.select(*typed)


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Raw lines holding any unreadable value, as received, with `bad_columns`."""
    keep = [c for c in ("batch_id",) if c in raw.columns]
    return (raw.withColumn("bad_columns", bad_columns(raw))
            .filter(F.col("bad_columns") != "")
            .select(*RAW_COLUMNS, *keep, "bad_columns"))


def staging_reject_report(staged: DataFrame) -> DataFrame:
    """Per flagged column name, how many staged lines flag it."""
    return (staged.filter(F.col("bad_columns") != "")
            .select(F.explode(F.split("bad_columns", ",")).alias("column_name"))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("bad_values")))


def null_profile(staged: DataFrame) -> DataFrame:
    """Lines with a NULL staged order date and with NULL staged sales, in one pass."""
    return staged.agg(
        F.count_if(F.col("order_date").isNull()).alias("null_order_dates"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
    )


def null_key_lines(staged: DataFrame) -> DataFrame:
    """Lines with NULL ids, and the sales of lines the order totals drop."""
    dropped = F.col("order_id").isNull() | F.col("product_id").isNull()
    return staged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.sum(F.when(dropped, F.col("sales"))).cast("decimal(20,2)").alias("dropped_sales"),
    )


def batch_quality_summary(staged: DataFrame) -> DataFrame:
    """Per export batch: lines, flagged lines, lines missing an id, and sales."""
    missing = (F.col("order_id").isNull() | F.col("product_id").isNull()
               | F.col("customer_id").isNull())
    return staged.groupBy("batch_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("bad_columns") != "").alias("flagged_lines"),
        F.count_if(missing).alias("missing_id_lines"),
        F.sum("sales").cast("decimal(20,2)").alias("sales"),
    )


def late_line_profile(staged: DataFrame, late_days: int = 30) -> DataFrame:
    """Per export batch: lines, undated lines, lines older than `late_days` on arrival."""
    lateness = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    return staged.groupBy("batch_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_date").isNull()).alias("undated_lines"),
        F.count_if(lateness > late_days).alias("late_lines"),
        F.max(lateness).alias("max_lateness_days"),
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows in ascending order of every column, NULLs last.

    Spark runs this as a distributed top-n: each task keeps its own n best
    rows and only those reach the final merge.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)

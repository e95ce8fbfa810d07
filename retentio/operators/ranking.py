"""Global ranks and near-equal tiles without a single-partition window.

`ntile(k) OVER (ORDER BY ...)` with no PARTITION BY makes Spark move every
row into one task. `assign_tiles` computes the same tile numbers in a
distributed way:

1. Range-partition the rows on the full sort order. Spark samples the keys
   to pick the range bounds, so a value shared by many rows is still split
   across partitions by the tie-breaking columns.
2. Sort within each partition; `monotonically_increasing_id` then encodes
   (partition index, position in partition) in that order. The result is
   checkpointed to the shared folder so every later step reads the same
   rows and the input is computed once.
3. Count rows per partition (one row per partition) and turn the counts into
   starting offsets. That table has as many rows as there are partitions,
   so broadcasting it is bounded by configuration, not by data.
4. The global rank is the partition's offset plus the local position. With
   n rows, q = n div k and r = n mod k, the first r tiles hold q + 1 rows
   and the rest q rows, exactly as ntile does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.sources.tables import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in 33 bits


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranked_with_total(df: DataFrame, order: list[Column], rank_col: str,
                       partitions: int | None) -> tuple[DataFrame, Column]:
    parts = partitions or _partitions(df)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ided = ranged.select(*df.columns, F.monotonically_increasing_id().alias("_mid"))
    # Materialise once in the shared checkpoint folder: the per-partition
    # counts and the ranks must read the very same partitioning, and later
    # steps must not recompute the input.
    ided = checkpointed(ided)
    ided = ided.select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _LOCAL_BITS), _LOCAL_BITS) + 1)
        .alias("_pos"),
    )
    counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0))
                            .alias("_offset"))
    ranked = ided.join(F.broadcast(offsets), "_pid")
    total = counts.agg(F.coalesce(F.sum("_cnt"), F.lit(0))).scalar()
    return (ranked.select(*df.columns, (F.col("_offset") + F.col("_pos")).alias(rank_col)),
            total)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "_rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank in the total order `order` (ties in arbitrary order)."""
    return _ranked_with_total(df, order, rank_col, partitions)[0]


def tile_of(rank: Column, n: Column, k: int) -> Column:
    """Tile number of the 1-based `rank` among `n` rows cut into `k` tiles."""
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rank - 1 - big) / q) + 1).cast("int")


def assign_tiles(df: DataFrame, order: list[Column], k: int, tile_col: str,
                 partitions: int | None = None) -> DataFrame:
    """Add `tile_col`: the ntile(k) bucket of each row in the total order `order`."""
    ranked, n = _ranked_with_total(df, order, "_rank", partitions)
    return ranked.select(*df.columns, tile_of(F.col("_rank"), n, k).alias(tile_col))


def first_tile(df: DataFrame, order: list[Column], k: int, tile_col: str,
               partitions: int | None = None) -> DataFrame:
    """Rows of tile 1 of ntile(k): the first ceil(n / k) rows of the order."""
    ranked, n = _ranked_with_total(df, order, "_rank", partitions)
    return (ranked.filter(F.col("_rank") <= F.ceil(n / k))
            .select(*df.columns, F.lit(1).alias(tile_col)))

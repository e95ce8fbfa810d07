"""Link documents whose word shingle sets are similar, and group linked documents.

Documents and shingles form a sparse incidence matrix, and the entries of its
product with its transpose are overlap counts. Only blocks of that product
that can reach the required similarity are computed:

* equal sets are one row of the matrix;
* two sets that share enough must share one of their first shingles in a
  common order, so only those columns propose pairs (shingles found in many
  documents come last in that order);
* in each column, the rows are paired with the column's hub, the row whose
  first shingles others share most. The shingles a pair shares that way are
  counted, and the pair is discarded when count and sizes bound its overlap
  below what is needed. Every row then joins its best partner, which forms
  blocks of rows that are likely alike;
* each block is multiplied with itself, in tiles, and only the links that
  connect its rows leave the task, however many rows are alike;
* pairs of rows from different blocks are counted over all columns that they
  share, and those that stay possible are decided by their exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.decontamination import small_enough
from retentio.llm.storage import settled
from retentio.llm.text_arrays import find_words, mix, shingle_hashes, text_chunks, word_hashes
from retentio.operators.components import component_roots
from retentio.sources.tables import checkpointed

SHINGLE_WORDS = 5
PERCENT = 75
#: A shingle in more than one of this many documents counts as frequent.
FREQUENT_ONE_IN = 1000
#: Sets join the block of a hub that has one in this many of their first shingles.
BLOCK_ONE_IN = 10
_WINDOW_SHINGLES = 2_000_000
_TILE_ROWS = 1000
_TILE_COLUMNS = 2048


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text in ascending order."""
    for chunk in text_chunks(texts):
        words = find_words(chunk)
        shingles, offsets = shingle_hashes(word_hashes(chunk, words, fold_case=True),
                                           words.offsets, SHINGLE_WORDS)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield np.unique(shingles[start:end])


def _set_key(shingles: np.ndarray) -> int:
    """One number for the whole set; equal sets have equal keys."""
    total = mix(shingles + np.uint64(0x632BE59BD9B4E019)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))]))[0].view(np.int64))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows about documents (doc_id, n_shingles, set_key) and frequent shingles (shingle, found)."""
    recent: list[np.ndarray] = []
    amount = 0

    def frequent() -> pa.RecordBatch:
        values, found = np.unique(np.concatenate(recent), return_counts=True)
        often = found > max(2, len(recent) // FREQUENT_ONE_IN)
        n = int(often.sum())
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(n, pa.int64()), "n_shingles": pa.nulls(n, pa.int64()),
            "set_key": pa.nulls(n, pa.int64()), "shingle": values[often].view(np.int64),
            "found": found[often].astype(np.int64)})

    for batch in batches:
        sizes, keys = [], []
        for shingles in _shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            keys.append(_set_key(shingles) if len(shingles) else None)
            recent.append(shingles)
            amount += len(shingles)
            if amount > _WINDOW_SHINGLES:
                yield frequent()
                recent, amount = [], 0
        n = len(sizes)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0).cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
            "set_key": pa.array(keys, pa.int64()), "shingle": pa.nulls(n, pa.int64()),
            "found": pa.nulls(n, pa.int64())})
    if recent:
        yield frequent()


def _proposing_columns(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The first shingles of every set: (shingle, set_key, size)."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        seen: set[int] = set()
        for batch in batches:
            values, keys, sizes = [], [], []
            for shingles in _shingle_sets(batch.column(0)):
                size = len(shingles)
                key = _set_key(shingles) if size else None
                if size == 0 or key in seen:
                    continue
                seen.add(key)
                if len(often):
                    at = np.minimum(np.searchsorted(often, shingles), len(often) - 1)
                    late = often[at] == shingles
                    shingles = np.concatenate((shingles[~late], shingles[late]))
                values.append(shingles[:size - -(-size * PERCENT // 100) + 1])
                keys.append(key)
                sizes.append(size)
            if not values:
                continue
            counts = np.array([len(v) for v in values])
            yield pa.RecordBatch.from_pydict({
                "shingle": np.concatenate(values).view(np.int64),
                "set_key": np.repeat(np.array(keys, np.int64), counts),
                "size": np.repeat(np.array(sizes, np.int32), counts)})

    return docs.select("text").mapInArrow(
        first_shingles, "shingle bigint, set_key bigint, size int")


def _needed_overlap(size_a: Column, size_b: Column) -> Column:
    """Smallest overlap with which two sets of these sizes are similar enough."""
    return F.ceil((size_a + size_b) * PERCENT / F.lit(100 + PERCENT))


def _first_shingles(size: Column) -> Column:
    """How many of a set's shingles propose pairs; a similar set shares one of them."""
    return size - F.ceil(size * PERCENT / F.lit(100)) + 1


def _can_be_similar(size_a: Column, size_b: Column, found: Column) -> Column:
    """Whether sets with `found` common first shingles can overlap enough.

    Whatever else they share is among the later shingles of one of them.
    """
    later = F.greatest(size_a - _first_shingles(size_a), size_b - _first_shingles(size_b))
    return found + later >= _needed_overlap(size_a, size_b)


def _found_pairs(pairs: DataFrame) -> DataFrame:
    """Add up common shingles of pairs (a, b with set_key and size)."""
    return (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.count(F.lit(1)).alias("found")))


def _counted_pairs(pairs: DataFrame) -> DataFrame:
    """Add up common shingles of pairs (a, b with set_key and size) and drop hopeless ones."""
    return (_found_pairs(pairs)
            .where(_can_be_similar(F.col("a.size"), F.col("b.size"), F.col("found")))
            .select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b"), "found"))


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of each column's sets with the column's hub among sets of about their size.

    The hub is the set with the largest share of its first shingles in other
    sets, too. Among edited copies of one text that is the least edited one,
    which is the most similar to the others. Pairs only decide which sets are
    compared as a block, so edited copies need not be similar enough to it.
    """
    common = shared.groupBy("set_key").agg(F.count(F.lit(1)).alias("common"))
    if small_enough(common):
        common = F.broadcast(common)
    ranked = shared.join(common, "set_key").select(
        "shingle", "size", F.struct("set_key", "size").alias("a"),
        F.struct((F.col("common") / _first_shingles(F.col("size"))).alias("share"), "set_key", "size")
        .alias("rank"))
    alike = Window.partitionBy("shingle", F.floor(F.log(100 / PERCENT, F.col("size"))))
    hubs = ranked.select("a", F.max("rank").over(alike).alias("hub"))
    pairs = (hubs.where(F.col("a.set_key") != F.col("hub.set_key"))
             .select("a", F.struct("hub.set_key", "hub.size").alias("b")))
    return (_found_pairs(pairs)
            .where(F.col("found") * BLOCK_ONE_IN >= _first_shingles(F.least("a.size", "b.size")))
            .select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b"), "found"))


def _block_overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """Overlap count of each pair of rows: the block's incidence matrices multiplied row by row."""
    result = np.zeros(len(left), dtype=np.int64)
    for i in range(len(left)):
        a = np.frombuffer(left[i].as_buffer(), np.uint64)
        b = np.frombuffer(right[i].as_buffer(), np.uint64)
        if len(a) > len(b):
            a, b = b, a
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        result[i] = np.count_nonzero(b[at] == a)
    return pa.array(result)


def _incidence_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole rows of the matrix, (set_key, row), for the wanted (doc_id, set_key)."""
    if small_enough(wanted):
        wanted = F.broadcast(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "set_key": batch.column(0),
                "row": pa.array([s.tobytes() for s in _shingle_sets(batch.column(1))], pa.binary())})

    return (docs.join(wanted, "doc_id").select("set_key", "text")
            .mapInArrow(sets, "set_key bigint, row binary"))


def _tile_links(rows: pa.Table) -> pa.Table:
    """Multiply a tile with itself and return links (a, b) that connect all similar rows."""
    keys = rows["set_key"].to_numpy()
    keys, first = np.unique(keys, return_index=True)
    sets = [np.frombuffer(rows["row"][int(i)].as_buffer(), np.uint64) for i in first]
    sizes = np.array([len(s) for s in sets])
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    used = found > 1
    number = np.cumsum(used) - 1
    row, column = row[used[column]], number[column[used[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(used.sum()), _TILE_COLUMNS):
        low, high = np.searchsorted(column, [start, start + _TILE_COLUMNS])
        part = np.zeros((len(sets), _TILE_COLUMNS), dtype=np.float32)
        part[row[low:high], column[low:high] - start] = 1
        overlap += part @ part.T
    similar = overlap.astype(np.int64) * (100 + PERCENT) >= PERCENT * (sizes[:, None] + sizes)
    np.fill_diagonal(similar, True)
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(similar, label, len(sets)).min(axis=1)
    linked = label != np.arange(len(sets))
    return pa.table({"a": keys[label[linked]], "b": keys[linked]})


def _links_in_blocks(blocks: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Links that connect the similar rows of every block (set_key, root).

    Small blocks share a tile. A large one is spread over chunks, and each
    pair of its chunks is a tile, so no task holds more than two chunks.
    """
    total = blocks.count()
    tiles = total // _TILE_ROWS + 1
    sizes = blocks.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / _TILE_ROWS).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_key"), F.col("chunks")).cast("int")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    tile = F.when(F.col("chunks") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("root"), F.lit(tiles)).alias("block"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
    )).otherwise(F.transform(every, lambda other: F.struct(
        F.col("root").alias("block"), F.least(chunk, other).alias("i"), F.greatest(chunk, other).alias("j"))))
    placed = blocks.join(sizes, "root").select("set_key", F.inline(tile))
    found = _incidence_rows(docs, checkpointed(rows.join(blocks.select("set_key"), "set_key")
                                               .select("doc_id", "set_key")))
    return (placed.join(found, "set_key").groupBy("block", "i", "j")
            .applyInArrow(_tile_links, "a bigint, b bigint"))


def _similar(pairs: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) of set keys whose exact overlap is large enough."""
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
              .join(rows, "set_key").select("doc_id", "set_key"))
    found = _incidence_rows(docs, checkpointed(wanted))
    left = found.select(F.col("set_key").alias("a"), F.col("row").alias("row_a"))
    right = found.select(F.col("set_key").alias("b"), F.col("row").alias("row_b"))
    overlap = F.arrow_udf(_block_overlaps, "bigint")
    size = F.octet_length("row_a") / 8, F.octet_length("row_b") / 8
    return (pairs.join(left, "a").join(right, "b")
            .where(overlap("row_a", "row_b") >= _needed_overlap(*size)).select("a", "b"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents connected by links of Jaccard similarity 0.75 or more.

    `docs` has a unique integer doc_id and text. A document's set holds its
    distinct runs of five words, A-Z read as a-z; with fewer words, the whole
    sequence is its only member. Returns one row per document: doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to. A
    document without words or with a null text has an empty set and is its
    own component. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    profile = checkpointed(docs.mapInArrow(
        _profile, "doc_id bigint, n_shingles bigint, set_key bigint, shingle bigint, found bigint"))
    members = profile.where(F.col("doc_id").isNotNull()).select("doc_id", "n_shingles", "set_key")
    rows = members.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"))
    many = members.count() // FREQUENT_ONE_IN
    frequent = (profile.where(F.col("shingle").isNotNull()).groupBy("shingle")
                .agg(F.sum("found").alias("found")).where(F.col("found") > many)
                .select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))

    column = Window.partitionBy("shingle")
    shared = settled(_proposing_columns(docs, np.sort(frequent))
                          .withColumns({"low": F.min("set_key").over(column),
                                        "high": F.max("set_key").over(column)})
                          .where(F.col("low") != F.col("high"))
                          # Copies in different tasks propose the same set more than once.
                          .select("shingle", "set_key", "size").distinct())
    pairs = _hub_pairs(shared)
    partners = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("a"), F.struct("found", "b").alias("best")),
        F.struct(F.col("b").alias("a"), F.struct("found", F.col("a").alias("b")).alias("best")))))
    best = partners.groupBy("a").agg(F.max("best").alias("best")).select("a", F.col("best.b").alias("b"))
    blocks = component_roots(best)
    blocks = settled(blocks.unionByName(blocks.select(F.col("root").alias("node"), "root")).distinct()
                     .withColumnRenamed("node", "set_key"))
    links = settled(_links_in_blocks(blocks, docs, rows))

    near = F.broadcast(blocks) if small_enough(blocks) else blocks
    placed_rows = shared.join(near, "set_key", "left")
    one, two = (placed_rows.select("shingle", F.struct("set_key", "size").alias(side),
                                   F.coalesce("root", "set_key").alias(f"block_{side}")) for side in "ab")
    size_a, size_b = F.col("a.size"), F.col("b.size")
    across = (one.join(two, "shingle")
              .where((F.col("a.set_key") < F.col("b.set_key")) & (F.col("block_a") != F.col("block_b"))
                     & (F.least(size_a, size_b) >= _needed_overlap(size_a, size_b))))
    across = settled(_counted_pairs(across).select("a", "b"))
    roots = component_roots(links.unionByName(_similar(across, docs, rows)))

    placed = (members.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("group", F.coalesce("root", "set_key")))
    first = (placed.where(F.col("group").isNotNull()).groupBy("group")
             .agg(F.min("doc_id").alias("component_id")))
    return placed.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

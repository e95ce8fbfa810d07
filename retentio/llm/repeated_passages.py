"""Find passages that documents repeat from documents with a smaller id.

A passage is a window of `length` consecutive units of one text: bytes or
words. Comparing every window of a corpus would shuffle it many times over,
so windows are routed by anchors. The anchor of a window is the run of `seed`
units inside it with the smallest hash: equal windows have equal anchors, and
neighbouring windows mostly share theirs.

1. Anchors found in many documents are counted; the list is short whatever
   the size of the corpus, as few anchors can each be in many documents.
2. The other anchors are shuffled once, with a hash of the text around them.
   That settles windows no other document can have, and those around which a
   smaller document has the very same text.
3. The text around the remaining anchors is cut out and grouped by anchor.
   Text around a very common anchor is grouped by a longer anchor instead, and
   a task sends equal pieces of that kind only once: later documents of the
   task repeat an earlier one for certain.
4. A comparison function finds, within each group of such pieces, the windows
   that also occur in a piece of a smaller document.

Every window is decided exactly; nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.storage import settled
from retentio.llm.text_arrays import (
    Chunk,
    byte_values,
    find_words,
    range_hashes,
    run_values,
    text_chunks,
    word_hashes,
)

#: An anchor in more than one of this many documents counts as common.
COMMON_ONE_IN = 1000
_TEXT_BYTES_PER_GROUP = 1 << 20
_RECENT_ANCHORS = 1_000_000

#: (pieces, doc ids) -> for every window of every piece, whether a smaller document has it.
Comparison = Callable[[pa.Array, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


class Passages(NamedTuple):
    """What counts as a repeated passage and how pieces of text are compared."""

    by_word: bool
    length: int
    seed: int
    long_seed: int
    compare: Comparison


class _Units(NamedTuple):
    """A chunk as units: a value per unit, unit offsets per text, bytes of each unit."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None


def _units(chunk: Chunk, by_word: bool) -> _Units:
    if not by_word:
        return _Units(byte_values(chunk.data), chunk.offsets, None, None)
    words = find_words(chunk)
    return _Units(word_hashes(chunk, words, fold_case=False), words.offsets, words.starts, words.ends)


def _anchors(units: _Units, length: int, seed: int,
             among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor hash, text, first window, last window + 1.

    `among` limits the windows that count.
    """
    least, reach = run_values(units.values, seed), 1
    width = length - seed + 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:len(least) - width + reach], least[width - reach:])
    n = len(least)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = True if among is None else among[:n]
    across = (units.offsets[1:-1, None] - np.arange(1, length)).ravel()  # windows that leave their text
    inside[across[(across >= 0) & (across < n)]] = False
    turns = inside.copy()  # where a run begins, or the windows after one do not count
    turns[1:n] &= (least[1:] != least[:-1]) | ~inside[:n - 1]
    turns[1:] |= inside[:-1] & ~inside[1:]
    turns = np.flatnonzero(turns)
    begins = np.flatnonzero(inside[turns])
    starts, ends = turns[begins], turns[np.minimum(begins + 1, len(turns) - 1)]
    return least[starts], np.searchsorted(units.offsets, starts, side="right") - 1, starts, ends


def _common_anchors(docs: DataFrame, rule: Passages, least: int) -> np.ndarray:
    """Sorted hashes of anchors in more than `least` documents, counted where they cluster."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: list[np.ndarray] = []
        amount = texts = 0

        def common() -> pa.RecordBatch:
            values, found = np.unique(np.concatenate(recent), return_counts=True)
            often = found > max(2, texts // COMMON_ONE_IN)
            return pa.RecordBatch.from_pydict({"anchor": values[often].view(np.int64),
                                               "found": found[often].astype(np.int64)})

        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                anchor, text, _, _ = _anchors(_units(chunk, rule.by_word), rule.length, rule.seed)
                recent.append(anchor)
                amount += len(anchor)
                texts += len(chunk.offsets) - 1
                if amount > _RECENT_ANCHORS:
                    yield common()
                    recent, amount, texts = [], 0, 0
        if recent:
            yield common()

    found = (docs.select("text").mapInArrow(count, "anchor bigint, found bigint")
             .groupBy("anchor").agg(F.sum("found").alias("found"))
             .where(F.col("found") > least).select("anchor").toPandas())
    return np.sort(found["anchor"].to_numpy(np.int64).view(np.uint64))


def _is_in(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values


def _shared_anchors(docs: DataFrame, rule: Passages, common) -> DataFrame:
    """What other documents say about a document's runs: (doc_id, repeated, open).

    A run whose whole text a smaller document has is `repeated`, listed by the
    hash of its text. Of the others, `open` lists the anchors that documents
    share with different text around them. All other runs are settled.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                units = _units(chunk, rule.by_word)
                anchor, text, first, last = _anchors(units, rule.length, rule.seed)
                rare = ~_is_in(anchor, common.value)
                content = range_hashes(units.values, first[rare], last[rare] + rule.length - 1)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[rare].view(np.int64), "content": content.view(np.int64),
                    "doc_id": ids[chunk.first + text[rare]].astype(np.int64)})

    same_text = Window.partitionBy("anchor", "content")
    same_anchor = Window.partitionBy("anchor")
    repeated = F.col("doc_id") > F.col("earliest")
    return (docs.mapInArrow(post, "anchor bigint, content bigint, doc_id bigint")
            .withColumn("earliest", F.min("doc_id").over(same_text))
            .withColumns({"low": F.min("content").over(same_anchor),
                          "high": F.max("content").over(same_anchor)})
            .where(repeated | (F.col("low") != F.col("high")))
            .groupBy("doc_id").agg(
                F.collect_set(F.when(repeated, F.col("content"))).alias("repeated"),
                F.collect_set(F.when(~repeated, F.col("anchor"))).alias("open")))


def _owned(anchor: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each anchor is in the list of its own text."""
    listed = np.asarray(lists.flatten()).astype(np.int64).view(np.uint64)
    sizes = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(lists), 0))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    step = np.uint64(0x9E3779B97F4A7C15)
    return _is_in(anchor ^ (text.astype(np.uint64) * step),
                  np.sort(listed ^ (owner.astype(np.uint64) * step)))


def _cut_pieces(rule: Passages, common, groups: int):
    """Function from (doc_id, text, repeated, open) to pieces (group, doc_id, at, until, piece).

    `at` is the piece's first unit in the document. A row without a piece
    reports units already known to be repeated: `at` to `until`.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, int] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                units = _units(chunk, rule.by_word)
                anchor, text, first, last = _anchors(units, rule.length, rule.seed)
                if not len(anchor):
                    continue
                repeated, open_anchors = (batch.column(i).slice(chunk.first, len(chunk.offsets) - 1)
                                          for i in (2, 3))
                content = range_hashes(units.values, first, last + rule.length - 1)
                known = _owned(content, text, repeated)
                unsure = _owned(anchor, text, open_anchors) & ~known

                often = _is_in(anchor, common.value)
                around = np.zeros(len(units.values) + 1, dtype=np.int32)
                around[first[often]] += 1
                np.subtract.at(around, last[often], 1)
                key, owner, start, end = _anchors(units, rule.length, rule.long_seed,
                                                  np.cumsum(around[:-1]) > 0)
                content = range_hashes(units.values, start, end + rule.length - 1)
                doc = ids[chunk.first + owner].astype(np.int64)
                earliest = np.array([sent.setdefault(c, d) for c, d in
                                     zip(content.tolist(), doc.tolist())], dtype=np.int64)
                sent_before = doc > earliest

                def gathered(of_runs, runs, of_longer, longer):
                    return np.concatenate((of_runs[runs], of_longer[longer]))

                owners = gathered(text, known, owner, sent_before)
                yield _known_rows(
                    ids[chunk.first + owners].astype(np.int64),
                    gathered(first, known, start, sent_before) - units.offsets[owners],
                    gathered(last, known, end, sent_before) + rule.length - 1 - units.offsets[owners],
                    groups)
                new = ~sent_before
                owners = gathered(text, unsure, owner, new)
                begin = gathered(first, unsure, start, new)
                stop = gathered(last, unsure, end, new) + rule.length - 1
                at = begin - units.offsets[owners]
                if rule.by_word:
                    begin, stop = units.starts[begin], units.ends[stop - 1]
                data = chunk.data.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "group": (gathered(anchor, unsure, key, new) % np.uint64(groups)).astype(np.int32),
                    "doc_id": ids[chunk.first + owners].astype(np.int64),
                    "at": at.astype(np.int32), "until": pa.nulls(len(at), pa.int32()),
                    "piece": pa.array([data[i:j] for i, j in zip(begin.tolist(), stop.tolist())],
                                      pa.binary())})

    return cut


def _known_rows(doc, start, end, groups: int) -> pa.RecordBatch:
    """Repeated ranges of units, with ranges of one document that touch joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
        firsts = np.flatnonzero(new)
        doc, start, end = doc[firsts], start[firsts], np.maximum.reduceat(end, firsts)
    return pa.RecordBatch.from_pydict({
        "group": (doc % groups).astype(np.int32), "doc_id": doc, "at": start.astype(np.int32),
        "until": end.astype(np.int32), "piece": pa.nulls(len(doc), pa.binary())})


def repeated_ranges(docs: DataFrame, rule: Passages) -> DataFrame:
    """Ranges of units that repeat a smaller document: (doc_id, ranges).

    `docs` has a unique integer doc_id and text. `ranges` lists (at, until)
    unit numbers, in no order and possibly overlapping. Documents without a
    repeated passage have no row.
    """
    docs = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    amount = docs.agg(F.count(F.lit(1)).alias("docs"),
                      F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    groups = max(amount["bytes"] // _TEXT_BYTES_PER_GROUP, context.defaultParallelism)
    common = context.broadcast(_common_anchors(docs, rule, amount["docs"] // COMMON_ONE_IN))
    shared = settled(_shared_anchors(docs, rule, common))
    pieces = (docs.join(shared, "doc_id", "left").select("doc_id", "text", "repeated", "open")
              .sortWithinPartitions("doc_id")
              .mapInArrow(_cut_pieces(rule, common, groups),
                          "group int, doc_id bigint, at int, until int, piece binary"))

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_null(table["piece"]))
        open_rows = table.filter(pa.compute.is_valid(table["piece"]))
        ids, at = open_rows["doc_id"].to_numpy(), open_rows["at"].to_numpy()
        rows, windows = rule.compare(open_rows["piece"].combine_chunks(), ids, rule.length)
        start = at[rows] + windows
        found = _known_rows(ids[rows], start, start + rule.length, 1)
        result = pa.Table.from_batches([found]).select(["doc_id", "at", "until"])
        return pa.concat_tables([result, known.select(["doc_id", "at", "until"])])

    return (pieces.groupBy("group").applyInArrow(compare, "doc_id bigint, at int, until int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("at", "until")).alias("ranges")))


def covered_units(ranges: list[dict] | None, size: int) -> tuple[np.ndarray, int]:
    """Mask of covered units among `size`, and the number of maximal covered runs."""
    change = np.zeros(size + 1, dtype=np.int32)
    if ranges is not None and len(ranges):
        at, until = ranges
        np.add.at(change, at, 1)
        np.add.at(change, until, -1)
    mask = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(size > 0 and mask[0])
    return mask, runs

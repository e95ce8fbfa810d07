"""Remove byte passages that repeat an earlier document, found with suffix arrays.

Pieces of text that may repeat each other are gathered by
`repeated_passages`; each group of pieces gets one suffix array, built by
two-stage sorting. Only suffixes smaller than their successor are sorted
directly. The others follow from scanning the buckets of first bytes in
order: the suffix before each scanned one, if it is the larger of the two,
takes the next free place in its own bucket. Adjacent suffixes with a common
prefix of the full length are then the repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.repeated_passages import Passages, covered_units, repeated_ranges

LENGTH_BYTES = 50
SEED_BYTES = 16
LONG_SEED_BYTES = 40


def _word_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Eight bytes from each place on as one number that orders like the bytes."""
    view = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    return view[places].astype(np.uint64)


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first `depth` bytes, eight at a time among those still tied."""
    keys = _word_at(data, suffixes)
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    new = np.ones(len(suffixes), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    for offset in range(8, depth, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        keys = _word_at(data, suffixes[tied] + offset)
        order = np.lexsort((keys, group))
        suffixes[tied] = suffixes[tied][order]
        group, keys = group[order], keys[order]
        new[tied[1:]] |= (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
    return suffixes


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Order the wanted suffixes of `data` by their first `depth` bytes or more.

    `wanted` has an entry for each byte of the text and for one zero byte that
    ends it; at least depth + 16 more zero bytes follow in `data`. Suffixes that agree so far stand together in any order.
    """
    n = len(wanted)
    if not wanted.any():
        return np.zeros(0, dtype=np.int64)
    rises = np.sign(data[1:n + 1].astype(np.int16) - data[:n])
    turns = np.flatnonzero(rises)
    following = np.searchsorted(turns, np.arange(n))
    smaller = np.ones(n, dtype=bool)  # than the suffix that starts one byte later
    known = following < len(turns)
    smaller[known] = rises[turns[following[known]]] > 0
    smaller[n - 1] = True
    # an induced suffix needs its successors up to the next directly sorted one
    direct = np.flatnonzero(smaller)
    upto = direct[np.searchsorted(direct, np.arange(n))]
    marks = np.zeros(n + 1, dtype=np.int32)
    places = np.flatnonzero(wanted)
    np.add.at(marks, places, 1)
    np.add.at(marks, upto[places] + 1, -1)
    used = np.cumsum(marks[:-1]) > 0

    sorted_directly = _sort_directly(data, np.flatnonzero(used & smaller), depth)
    first = data[sorted_directly]
    induced = used & ~smaller
    buckets: dict[int, list[np.ndarray]] = {}
    result = []
    for byte in np.unique(data[:n][used]).tolist():
        part = np.concatenate(buckets.pop(byte, [np.zeros(0, dtype=np.int64)]))
        scanned = [part]
        while len(part):  # suffixes that begin with a run of this byte induce each other
            part = part[part > 0] - 1
            part = part[induced[part] & (data[part] == byte)]
            scanned.append(part)
        low, high = np.searchsorted(first, [byte, byte + 1])
        scanned.append(sorted_directly[low:high])
        whole = np.concatenate(scanned)
        result.append(whole)
        before = whole[whole > 0] - 1
        before = before[induced[before] & (data[before] > byte)]
        heads = data[before]
        order = np.argsort(heads, kind="stable")
        before, heads = before[order], heads[order]
        cuts = np.flatnonzero(heads[1:] != heads[:-1]) + 1
        for group in np.split(before, cuts) if len(before) else ():
            buckets.setdefault(int(data[group[0]]), []).append(group)
    order = np.concatenate(result) if result else np.zeros(0, dtype=np.int64)
    return order[wanted[order]]


def repeated_windows(pieces: pa.Array, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of `length` bytes that a piece of a smaller id has, too: (piece, first byte)."""
    texts = pieces.to_pylist()
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"\0".join(texts) + bytes(length + 24), np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    wanted = np.arange(len(owner)) - begins[owner] + length <= sizes[owner]
    order = suffix_order(data, wanted, length)
    if not len(order):
        return order, order
    common = np.ones(len(order) - 1, dtype=bool)  # with the suffix before
    for offset in [*range(0, length - 7, 8), length - 8]:
        part = _word_at(data, order + offset)
        common &= part[1:] == part[:-1]
    firsts = np.flatnonzero(np.concatenate(([True], ~common)))
    holder = ids[owner[order]]
    least = np.repeat(np.minimum.reduceat(holder, firsts), np.diff(np.append(firsts, len(order))))
    found = order[holder > least]
    return owner[found], found - begins[owner[found]]


RULE = Passages(by_word=False, length=LENGTH_BYTES, seed=SEED_BYTES,
                long_seed=LONG_SEED_BYTES, compare=repeated_windows)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list, list, list]]:
    """Each batch with its kept texts as bytes, removed bytes and removed runs."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            if not ranges.is_valid:
                kept.append(data)
                removed.append(0)
                spans.append(0)
                continue
            at, until = ranges.values.flatten()
            mask, runs = covered_units((at.to_numpy(), until.to_numpy()), len(data))
            kept.append(np.frombuffer(data, np.uint8)[~mask].tobytes())
            removed.append(int(mask.sum()))
            spans.append(runs)
        yield batch, kept, removed, spans


def removal_report(docs: DataFrame) -> DataFrame:
    """What removing repeated passages of 50 bytes leaves of every document.

    `docs` has a unique integer doc_id and text (null: empty). Every byte is
    removed that lies in a run of 50 bytes, within one text, which also
    starts in a document with a smaller doc_id; repeats inside one document
    stay. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and kept_sha256 of the remaining bytes. Texts under 50 bytes stay whole.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, kept, removed, spans in _kept(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).cast(pa.int64()),
                "n_bytes": pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())})

    return (docs.select("doc_id", "text").join(repeated_ranges(docs, RULE), "doc_id", "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(report, "doc_id bigint, n_bytes bigint, n_removed bigint, "
                                "n_spans bigint, kept_sha256 string"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut from `text`; documents left empty are dropped.

    Passages are those of `removal_report`. A character that a cut divides is
    dropped whole. Documents that were null or empty before are dropped, too;
    all other columns are kept.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, texts, ranges], names=["id", "text", "ranges"])
        return pa.array([k.decode(errors="ignore") for _, kept, _, _ in _kept([batch]) for k in kept],
                        pa.string())

    found = repeated_ranges(docs, RULE).withColumnRenamed("ranges", "__ranges")
    joined = docs.join(found, "doc_id", "left")
    text = F.when(F.col("__ranges").isNull(), F.col("text")).otherwise(cut("text", "__ranges"))
    return joined.withColumn("text", text).where(F.col("text") != "").select(*docs.columns)

"""MinHash fingerprints of documents and near-duplicate pairs from them.

A fingerprint holds, for each of 64 universal hash functions, the smallest
value over the text's five-word shingles (A-Z read as a-z), hashed to 16 bits.
The share of equal values in two fingerprints estimates the Jaccard
similarity of the two shingle sets, and equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.text_arrays import find_words, shingle_hashes, text_chunks, word_hashes

SHINGLE_WORDS = 5
FUNCTIONS = 64
BAND_VALUES = 4

_rng = np.random.Generator(np.random.PCG64(5381))
_MULTIPLIERS = _rng.integers(0, 2**31, size=FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SPREAD = np.uint32(0x9E3779B1)
_SHIFTS = _rng.integers(0, 2**32, size=FUNCTIONS, dtype=np.uint32)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of 64 16-bit values per text; a text without words gets the largest value."""
    result = np.full((len(texts), FUNCTIONS), 0xFFFF, dtype=np.uint16)
    for chunk in text_chunks(texts):
        words = find_words(chunk)
        shingles, offsets = shingle_hashes(word_hashes(chunk, words, fold_case=True),
                                           words.offsets, SHINGLE_WORDS)
        filled = np.flatnonzero(np.diff(offsets) > 0)
        if not len(filled):
            continue
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = offsets[filled]
        for i in range(FUNCTIONS):
            least = np.minimum.reduceat(values * _MULTIPLIERS[i] + _SHIFTS[i], starts)
            result[chunk.first + filled, i] = (least * _SPREAD) >> np.uint32(16)
    return result


def as_hex(values: np.ndarray) -> list[str]:
    """Each signature as 256 hexadecimal digits, four per value."""
    return [row.tobytes().hex() for row in values.astype(">u2")]


def _id_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents with `block`, a range of ids, plus the row that follows each block.

    Blocks run in descending order of doc_id. Each block also gets a copy of
    the document after its last one (`follows` = true), so a task that reads
    a block in order knows every document's successor.
    """
    cuts = docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.001)
    cuts = sorted({int(c) for c in cuts})
    block = F.lit(0)
    if cuts:
        block = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]),
                                lambda cut: cut < F.col("doc_id")))
    placed = docs.select("doc_id", "text", block.alias("block"))
    heads = sorted((r["block"], r["head"]) for r in
                   placed.groupBy("block").agg(F.max("doc_id").alias("head")).collect())
    if not heads:
        return placed.withColumn("follows", F.lit(False))
    before = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    receiver = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("doc_id")]
    own = F.struct("block", F.lit(False).alias("follows"))
    copy = F.struct(receiver.alias("block"), F.lit(True).alias("follows"))
    rows = F.when(F.col("doc_id").isin(list(before)), F.array(own, copy)).otherwise(F.array(own))
    return placed.select("doc_id", "text", F.inline(rows))


EDITED_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its second half overwritten.

    `docs` has a unique integer doc_id and text (null: empty). The last
    floor(n_chars / 2) characters are replaced by the first as many, or all,
    of the next document in descending order of doc_id; the last document is
    followed by the first, and a single document by itself. Returns n_chars,
    the edited text's SHA-256, both fingerprints, and the likeness (0 to 1)
    of the text's fingerprint to the edited text's and to the next
    document's. Two texts without words have equal fingerprints. Other
    columns of `docs` are not read.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (_id_blocks(docs, blocks)
               .repartition(blocks, "block")
               .sortWithinPartitions("block", "follows", F.desc("doc_id")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                prints = signatures(part.column(1))
                rows = waiting + [(i, t or "", f, p) for i, t, f, p in
                                  zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                      part.column(3).to_pylist(), prints)]
                waiting = rows[-1:]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[2]]
                if pairs:
                    yield _compare_pairs(pairs)

    return ordered.select("doc_id", "text", "block", "follows").mapInArrow(compare, EDITED_SCHEMA)


def _compare_pairs(pairs: list[tuple]) -> pa.RecordBatch:
    edited = []
    for (_, text, _, _), (_, following, _, _) in pairs:
        half = len(text) // 2
        edited.append(text[:len(text) - half] + following[:half])
    own = np.array([a[3] for a, _ in pairs])
    after = np.array([b[3] for _, b in pairs])
    changed = signatures(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([a[0] for a, _ in pairs], pa.int64()),
        "n_chars": pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": as_hex(own),
        "edited_fingerprint": as_hex(changed),
        "near_edited": (own == changed).mean(axis=1),
        "near_next": (own == after).mean(axis=1),
    })


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Near-duplicate links (a, b, similarity) with a < b, proposed by fingerprints.

    `docs` has a unique integer doc_id and text. Fingerprints are cut into
    bands of four values, and documents that share a band are linked with the
    smallest id in it, so a band of many copies gives one link each and not
    all pairs. The Jaccard similarity of the five-word shingles decides each
    link. Texts without words have none.
    """
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = signatures(batch.column(1))
            filled = np.flatnonzero((values != 0xFFFF).any(axis=1))
            rows = values[filled].reshape(len(filled), FUNCTIONS // BAND_VALUES, BAND_VALUES).astype(np.uint64)
            codes = (rows << np.arange(0, 64, 16, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.repeat(batch.column(0).to_numpy()[filled].astype(np.int64), codes.shape[1]),
                "band": np.tile(np.arange(codes.shape[1], dtype=np.int32), len(filled)),
                "code": codes.ravel().view(np.int64)})

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(_shingle_sets(left), _shingle_sets(right))
        return pa.array([len(np.intersect1d(a, b, assume_unique=True)) / len(np.union1d(a, b))
                         for a, b in pairs], pa.float64())

    docs = docs.select("doc_id", "text")
    banded = docs.mapInArrow(bands, "doc_id bigint, band int, code bigint")
    first = banded.groupBy("band", "code").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    links = (banded.join(first.where(F.col("a") < F.col("last")), ["band", "code"])
             .where(F.col("doc_id") > F.col("a")).select("a", F.col("doc_id").alias("b")).distinct())
    sides = (links.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return (sides.select("a", "b", jaccard("text_a", "text_b").alias("similarity"))
            .where(F.col("similarity") >= similarity))


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in text_chunks(texts):
        words = find_words(chunk)
        shingles, offsets = shingle_hashes(word_hashes(chunk, words, fold_case=True),
                                           words.offsets, SHINGLE_WORDS)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield np.unique(shingles[start:end])

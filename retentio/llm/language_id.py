"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to two bytes. A byte seen in
a context costs -log2(count / (total + distinct)); an unseen one pays the
escape, -log2(distinct / (total + distinct)), and is predicted from the next
shorter context, down to a uniform byte. The statistics are frozen after
training, so the exact code length of a text is a sum of table entries, and
the language that codes a text in the fewest bits is predicted.

Training reads a bounded sample of the labelled texts: about
`rows_per_language` whole texts of each language, chosen by a hash of their
id. Spark counts the byte triples; the driver receives at most one count per
language and triple of the reduced byte alphabet, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.text_arrays import text_chunks

ROWS_PER_LANGUAGE = 2000
ALPHABET = 128
UNKNOWN = "und"

PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class LanguageModel(NamedTuple):
    """Code lengths in bits: costs[a * A * A + b * A + c, language] of byte c after a, b."""

    languages: list[str]
    symbols: np.ndarray
    costs: np.ndarray


def sample_labelled(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """About `rows_per_language` labelled texts of each language, the same on every run."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    amounts = {r["lang"]: r["n"] for r in
               labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not amounts:
        return labelled.select("lang", "text").limit(0)
    share = F.create_map(*[x for lang, n in amounts.items()
                           for x in (F.lit(lang), F.lit(min(1.0, rows_per_language / n)))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return labelled.where(draw < share[F.col("lang")]).select("lang", "text")


def _fold(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, dtype=np.int64)
    for batch in batches:
        for chunk in text_chunks(batch.column(0)):
            total += np.bincount(_fold(chunk.data), minlength=256)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"byte": seen.astype(np.int32), "n": total[seen]})


def _triples(chunk, symbols: np.ndarray) -> np.ndarray:
    """Index of (two bytes before, byte) for every byte; before a text stand zeros."""
    codes = symbols[chunk.data].astype(np.int32)
    before = np.concatenate(([0], codes[:-1])) if len(codes) else codes
    starts = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    before[starts] = 0
    earlier = np.concatenate(([0], before[:-1])) if len(codes) else codes
    earlier[starts] = 0
    return (earlier * ALPHABET + before) * ALPHABET + codes


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit context trees to the labelled rows of `docs` (doc_id, text, lang).

    Rows with a null text or language are not used. Without any labelled row
    the model knows no language and predicts `und` for everything.
    """
    sample = sample_labelled(docs, rows_per_language)
    seen = (sample.select("text").mapInArrow(_count_bytes, "byte int, n bigint")
            .groupBy("byte").agg(F.sum("n").alias("n")).collect())
    frequent = sorted(seen, key=lambda r: (-r["n"], r["byte"]))[:ALPHABET - 2]
    symbols = np.ones(256, dtype=np.uint8)  # 0 stands before a text, 1 for every rare byte
    for i, row in enumerate(frequent):
        symbols[row["byte"]] = i + 2
    symbols[65:91] = symbols[97:123]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for chunk in text_chunks(batch.column(1)):
                triples = _triples(chunk, symbols)
                own = np.array(langs[chunk.first:chunk.first + len(chunk.offsets) - 1])
                by_byte = np.repeat(own, np.diff(chunk.offsets))
                for lang in set(own.tolist()):
                    total = totals.setdefault(lang, np.zeros(ALPHABET ** 3, dtype=np.int64))
                    total += np.bincount(triples[by_byte == lang], minlength=ALPHABET ** 3)
        for lang, total in totals.items():
            codes = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(codes), pa.string()),
                "triple": codes.astype(np.int32), "n": total[codes]})

    counted = (sample.mapInArrow(count, "lang string, triple int, n bigint")
               .groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique().tolist())
    costs = np.zeros((ALPHABET ** 3, len(languages)), dtype=np.float32)
    for i, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        total = np.zeros(ALPHABET ** 3)
        total[own["triple"].to_numpy()] = own["n"].to_numpy()
        costs[:, i] = _code_lengths(total.reshape(ALPHABET, ALPHABET, ALPHABET)).ravel()
    return LanguageModel(languages, symbols, costs)


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each byte in each context of two bytes, by escaping to shorter contexts."""
    chance = np.full(ALPHABET, 1 / 256)
    for level in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = level.sum(axis=-1, keepdims=True)
        distinct = (level > 0).sum(axis=-1, keepdims=True)
        size = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, distinct / size, 1.0)
        chance = np.where(level > 0, level / size, escape * chance)
    return -np.log2(chance)


def predicted_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct (lang_pred, score, bits_per_byte) predicted for a text column.

    score is the probability of the predicted language when all learned
    languages are equally likely beforehand; bits_per_byte is the mean code
    length. A null text, a text without a letter, or a model without
    languages gives `und`, 0 and null. Equal code lengths go to the language
    whose name comes first.
    """
    text = F.col(text) if isinstance(text, str) else text
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def code(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        languages, symbols, costs = shared.value
        usable = has_letter.to_numpy(zero_copy_only=False)
        best = np.full(len(texts), len(languages))
        score = np.zeros(len(texts))
        bits = np.full(len(texts), np.nan)
        for chunk in text_chunks(texts) if languages else ():
            sizes = np.diff(chunk.offsets)
            filled = np.flatnonzero(sizes > 0)
            if not len(filled):
                continue
            totals = np.add.reduceat(costs[_triples(chunk, symbols)], chunk.offsets[filled],
                                     axis=0, dtype=np.float64)
            counted = usable[chunk.first + filled]
            totals, at = totals[counted], chunk.first + filled[counted]
            least = totals.min(axis=1, keepdims=True)
            best[at] = totals.argmin(axis=1)
            score[at] = 1 / np.exp2(np.maximum(least - totals, -1000)).sum(axis=1)
            bits[at] = least[:, 0] / sizes[filled[counted]]
        names = np.array([*languages, UNKNOWN], dtype=object)[best]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(bits, mask=np.isnan(bits))],
            names=["lang_pred", "score", "bits_per_byte"])

    return code(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))

"""Mine word phrases that occur together more often than their parts suggest.

Phrases of up to five words are counted in suffix trees that reach no deeper
than that. One tree over a corpus fits no machine, so it is cut vertically:
prefixes are counted word by word, and only those that occur often enough are
followed further. What hangs below them is dealt into groups by a memory
budget; a prefix over the budget is cut again at its next word. Every group
builds its subtrees on its own and reads a phrase's count from the total of the
leaves below it.

Words travel as 64-bit codes of their language and spelling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.storage import settled
from retentio.llm.text_arrays import Chunk, Words, find_words, mix, text_chunks, word_hashes

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Suffixes whose subtrees one task builds at a time.
GROUP_SUFFIXES = 1 << 20
#: Most bits in a filter sent to every task. A full filter lets more words through, and changes no result.
FILTER_BITS = 1 << 27
NO_LANGUAGE = "und"

_CHUNK_BYTES = 1 << 21
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_APART = _BREAKS.copy()
_APART[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = [f"c{i}" for i in range(1, MAX_WORDS + 1)]


def _coded_words(batch: pa.RecordBatch) -> Iterator[tuple[Chunk, Words, np.ndarray, np.ndarray, list[str]]]:
    """Per chunk of texts: its words, their codes, how many words follow each in its piece, and the texts' languages."""
    for chunk in text_chunks(batch.column(1), _CHUNK_BYTES):
        words = find_words(chunk, _APART)
        languages = batch.column(0).slice(chunk.first, len(chunk.offsets) - 1).to_pylist()
        seeds = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(languages)}
        owner = np.repeat(np.arange(len(languages)), np.diff(words.offsets))
        codes = mix(word_hashes(chunk, words, fold_case=True)
                    ^ np.array([seeds[lang] for lang in languages], dtype=np.uint64)[owner])
        breaks = np.concatenate(([0], np.cumsum(_BREAKS[chunk.data])))[words.starts]
        ends = np.append(np.flatnonzero((np.diff(breaks) != 0) | (np.diff(owner) != 0)), len(owner) - 1)
        follow = ends[np.searchsorted(ends, np.arange(len(owner)))] - np.arange(len(owner)) if len(owner) else owner
        yield chunk, words, codes, follow, languages


def _over_texts(docs: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in rows(batch):
                yield pa.RecordBatch.from_pydict(found)

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(run, schema)


def _word_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """Frequent words (lang, word, c1, n), and one row per language without a word that counts all of them."""
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk, words, codes, _, languages in _coded_words(batch):
            distinct, first, n = np.unique(codes, return_index=True, return_counts=True)
            text = _LOWER[chunk.data].tobytes()
            owner = np.searchsorted(words.offsets, first, side="right") - 1
            yield {"lang": [languages[i] for i in owner],
                   "word": [text[s:e].decode() for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())],
                   "c1": distinct.view(np.int64), "n": n}
            yield {"lang": languages, "word": pa.nulls(len(languages), pa.string()),
                   "c1": np.zeros(len(languages), np.int64), "n": np.diff(words.offsets)}

    counted = _over_texts(docs, rows, "lang string, word string, c1 bigint, n bigint")
    return (counted.groupBy("lang", "word", "c1").agg(F.sum("n").alias("n"))
            .where(F.col("word").isNull() | (F.col("n") >= min_count)))


def _pair_code(first, second):
    """One 64-bit value for two neighbouring words; works on columns and on arrays alike."""
    if isinstance(first, Column):
        return first.bitwiseXOR(F.shiftrightunsigned(second, 7))
    return first ^ (second >> np.uint64(7))


class _Filter:
    """A set of codes as bits: it may hold others too, but never lacks one of its own."""

    def __init__(self, codes: DataFrame, max_bits: int) -> None:
        """`codes` has one column, `code`. At most `max_bits` / 64 numbers reach the driver."""
        self.bits = min(max_bits, 1 << max(10, (16 * codes.count()).bit_length()))
        place = F.col("code").bitwiseAND(F.lit(self.bits - 1))
        words = (codes.select(F.shiftright(place, 6).alias("at"),
                              F.expr("shiftleft(1L, CAST(code & 63 AS INT))").alias("bit"))
                 .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
        self.words = np.zeros(self.bits // 64, dtype=np.uint64)
        self.words[np.asarray(words.column("at"))] = np.asarray(words.column("bits")).view(np.uint64)

    def having(self, codes: np.ndarray) -> np.ndarray:
        place = codes & np.uint64(self.bits - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pair_counts(docs: DataFrame, frequent: _Filter, min_count: int) -> DataFrame:
    """Frequent pairs of neighbouring words: c1, c2 and n."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for _, _, codes, follow, _ in _coded_words(batch):
            known = shared.value.having(codes)
            at = np.flatnonzero(known[:-1] & known[1:] & (follow[:-1] > 0))
            yield {"c1": codes[at].view(np.int64), "c2": codes[at + 1].view(np.int64)}

    return (_over_texts(docs, rows, "c1 bigint, c2 bigint").groupBy("c1", "c2")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _suffixes(docs: DataFrame, frequent_pairs: _Filter) -> DataFrame:
    """Distinct suffixes of three to five words with their count, cut at the first pair that is not frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pairs)

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for _, _, codes, follow, _ in _coded_words(batch):
            goes_on = np.zeros(len(codes) + MAX_WORDS, dtype=bool)
            goes_on[:max(len(codes) - 1, 0)] = (
                shared.value.having(_pair_code(codes[:-1], codes[1:])) & (follow[:-1] > 0))
            at = np.flatnonzero(goes_on[:len(codes)] & goes_on[1:len(codes) + 1])
            columns, alive = {}, np.ones(len(at), dtype=bool)
            for depth, name in enumerate(_CODES):
                if depth:
                    alive &= goes_on[at + depth - 1]
                columns[name] = np.where(alive, codes[np.minimum(at + depth, len(codes) - 1)], 0).view(np.int64) \
                    if len(at) else np.zeros(0, np.int64)
            yield columns

    return (_over_texts(docs, rows, ", ".join(f"{c} bigint" for c in _CODES))
            .groupBy(*_CODES).agg(F.count(F.lit(1)).alias("n")))


def subtree_counts(codes: np.ndarray, totals: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """First rows and leaf totals of all nodes at `depth`, for sorted suffixes (rows of `codes`, 0: ended before)."""
    change = np.any(codes[1:, :depth] != codes[:-1, :depth], axis=1)
    starts = np.concatenate(([0], np.flatnonzero(change) + 1)) if len(codes) else np.zeros(0, dtype=np.int64)
    sums = np.add.reduceat(totals, starts) if len(codes) else totals
    deep = codes[starts, depth - 1] != 0
    return starts[deep], sums[deep]


def _longer_phrases(suffixes: DataFrame, min_count: int, group_suffixes: int) -> DataFrame:
    """Counts of frequent phrases of three to five words, from subtrees built group by group."""
    prefix = _CODES[:3]
    leaves = suffixes.groupBy(*prefix).agg(F.count(F.lit(1)).alias("leaves"))
    # There is at most one such prefix for every full group, so this list stays far smaller than the groups.
    over_budget = F.broadcast(leaves.where(F.col("leaves") > group_suffixes).select(*prefix, F.lit(True).alias("cut")))
    n_groups = suffixes.count() // group_suffixes + 1
    parallel = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64(*prefix, F.when(F.col("cut"), F.col(_CODES[3]))), F.lit(max(n_groups, parallel)))

    def build(table: pa.Table) -> pa.Table:
        codes = np.column_stack([np.asarray(table.column(c)) for c in _CODES])
        order = np.lexsort(codes.T[::-1])
        codes, totals = codes[order], np.asarray(table.column("n"))[order]
        cut = np.asarray(table.column("cut").combine_chunks().cast(pa.int8())).astype(bool)[order]
        found = []
        for depth in range(len(prefix), MAX_WORDS + 1):
            starts, sums = subtree_counts(codes, totals, depth)
            # Other groups hold the rest of a prefix that was cut, so its share counts however small it is.
            kept = (sums >= min_count) | (cut[starts] & (depth == len(prefix)))
            nodes = codes[starts[kept]].copy()
            nodes[:, depth:] = 0
            found.append(np.column_stack([nodes, sums[kept]]))
        return pa.table(list(np.concatenate(found).T.copy()), names=[*_CODES, "n"])

    return (suffixes.join(over_budget, prefix, "left").withColumn("cut", F.coalesce("cut", F.lit(False)))
            .groupBy(group.alias("group")).applyInArrow(build, ", ".join(f"{c} bigint" for c in [*_CODES, "n"]))
            .groupBy(*_CODES).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _phrase(*codes: str) -> Column:
    return F.filter(F.array(*codes), lambda c: c != 0)


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, group_suffixes: int = GROUP_SUFFIXES,
                  filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to five words that occur at least `min_count` times in a language.

    Returns two stored tables: words (lang, word, c1, n), in which the row of a
    language without a word holds the number of all its words, and phrases
    (codes, n), with one code for each word.
    """
    words = settled(_word_counts(docs, min_count))
    frequent = _Filter(words.where(F.col("word").isNotNull()).select(F.col("c1").alias("code")), filter_bits)
    pairs = settled(_pair_counts(docs, frequent, min_count))
    frequent_pairs = _Filter(pairs.select(_pair_code(F.col("c1"), F.col("c2")).alias("code")), filter_bits)
    longer = _longer_phrases(settled(_suffixes(docs, frequent_pairs)), min_count, group_suffixes)
    phrases = (words.where(F.col("word").isNotNull()).select(F.array("c1").alias("codes"), "n")
               .unionByName(pairs.select(F.array("c1", "c2").alias("codes"), "n"))
               .unionByName(longer.select(_phrase(*_CODES).alias("codes"), "n")))
    return words, settled(phrases)


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT,
                 group_suffixes: int = GROUP_SUFFIXES, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The `top` phrases of every language whose words belong together most.

    `docs` has text and lang. Capital letters A-Z are read as small ones;
    punctuation and line breaks end a piece, and phrases never cross pieces. A
    phrase of two to five words with `a` occurrences (at least `min_count`) is
    cut in two where that gives the lowest score floor(1000 a n / (l r)), with l
    and r the occurrences of its parts and n all words of the language; the
    first such cut counts. Phrases that occur only inside one longer phrase are
    left out. Returns lang, rank, phrase, a, l, r, n and score, ranked by score,
    then a, then phrase.

    A null language is `und`. Null and empty texts have no words, repeated
    documents count each time, and other columns are not read.
    """
    words, counts = count_phrases(docs, min_count, group_suffixes, filter_bits)
    size = F.size("codes")
    phrases = counts.where(size > 1).withColumnRenamed("n", "a")
    inner = (phrases.where(size > 2)
             .select(F.explode(F.array(F.slice("codes", F.lit(1), size - 1), F.slice("codes", F.lit(2), size - 1)))
                     .alias("codes"), "a")
             .groupBy("codes").agg(F.max("a").alias("longer")))
    kept = phrases.join(inner, "codes", "left").where(F.coalesce("longer", F.lit(0)) < F.col("a")).drop("longer")

    spelled = (kept.select("codes", "a", F.posexplode("codes").alias("at", "c1"))
               .join(words.select("lang", "word", "c1"), "c1")
               .groupBy("codes", "a", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("codes", "a", "lang", F.array_join("words.word", " ").alias("phrase")))
    totals = words.where(F.col("word").isNull()).select("lang", F.col("n").alias("all_words"))
    cut = F.col("cut")
    parts = (spelled.join(totals, "lang").withColumnRenamed("all_words", "n")
             .select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
             .select("*", F.slice("codes", F.lit(1), cut).alias("left"), F.slice("codes", cut + 1, size - cut).alias("right"))
             .join(counts.select(F.col("codes").alias("left"), F.col("n").alias("l")), "left")
             .join(counts.select(F.col("codes").alias("right"), F.col("n").alias("r")), "right"))
    exact = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "anlr"}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) DIV ({exact['l']} * {exact['r']})")
    scored = (parts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

"""Score documents by masked pseudo-likelihood under a small neural network.

The network sees two words on either side of each word and predicts the word
between them; a document's score is the sum of the log-probabilities of all
its words. The network has a fixed number of tokens: the most frequent words of
the corpus have one each, and the rest share 64 tokens by hash. All words are
counted in a table that grows with the corpus, and a word's probability is that
of its token times the word's share of the token's occurrences.

Training is data-parallel. In each round every Spark task starts from the
same weights, takes gradient steps over every word of its own documents, and
Spark averages the weights by the number of words behind them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.text_arrays import find_words, text_chunks, word_hashes
from retentio.sources.tables import checkpointed

FREQUENT_WORDS = 192
SHARED_TOKENS = 64
TOKENS = FREQUENT_WORDS + SHARED_TOKENS
EDGE = TOKENS  # stands before and after a text
PLACES = (-2, -1, 1, 2)
HIDDEN = 32
#: Every task holds the shares of words that are at least one in this many; others are joined.
COMMON_ONE_IN = 1 << 20
ROUNDS = 2
_BATCH = 512
_RATE = 0.1
#: Products of so few rows run on one thread, so tasks that share a machine do not contend for cores.
_PRODUCT_ROWS = 32


class Network(NamedTuple):
    """Weights: a table per neighbouring place, then one layer over all tokens."""

    neighbours: np.ndarray  # (places, tokens + 1, hidden)
    output: np.ndarray  # (hidden, tokens)
    bias: np.ndarray  # (tokens,)

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self])

    @staticmethod
    def from_flat(values: np.ndarray) -> Network:
        first = len(PLACES) * (TOKENS + 1) * HIDDEN
        second = first + HIDDEN * TOKENS
        return Network(values[:first].reshape(len(PLACES), TOKENS + 1, HIDDEN),
                       values[first:second].reshape(HIDDEN, TOKENS), values[second:])


def _initial() -> Network:
    rng = np.random.Generator(np.random.PCG64(17))
    return Network(rng.normal(0, 0.1, (len(PLACES), TOKENS + 1, HIDDEN)).astype(np.float32),
                   rng.normal(0, 0.1, (HIDDEN, TOKENS)).astype(np.float32),
                   np.zeros(TOKENS, dtype=np.float32))


def _tokens(chunk, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts with two edge tokens around each text, where words stand, and their hashes."""
    words = find_words(chunk)
    hashes = word_hashes(chunk, words, fold_case=True)
    found = (FREQUENT_WORDS + hashes % np.uint64(SHARED_TOKENS)).astype(np.int64)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        found = np.where(vocabulary[at] == hashes, at, found)
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    places = np.arange(len(found)) + 2 * (text + 1)
    tokens = np.full(len(found) + 2 * len(words.offsets), EDGE)
    tokens[places] = found
    return tokens, places, hashes


def _product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """rows @ matrix, a few rows at a time."""
    whole = len(rows) - len(rows) % _PRODUCT_ROWS
    result = np.empty((len(rows), matrix.shape[1]), dtype=rows.dtype)
    np.matmul(rows[:whole].reshape(whole // _PRODUCT_ROWS, _PRODUCT_ROWS, rows.shape[1]), matrix,
              out=result[:whole].reshape(whole // _PRODUCT_ROWS, _PRODUCT_ROWS, matrix.shape[1]))
    np.matmul(rows[whole:], matrix, out=result[whole:])
    return result


def _hidden(network: Network, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
    total = network.neighbours[0][tokens[places + PLACES[0]]]
    for table, step in zip(network.neighbours[1:], PLACES[1:]):
        total += table[tokens[places + step]]
    return np.tanh(total, out=total)


def _log_chances(network: Network, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log-probability of each word given its neighbours."""
    result = np.empty(len(places), dtype=np.float32)
    for start in range(0, len(places), 4096):
        part = places[start:start + 4096]
        scores = _product(_hidden(network, tokens, part), network.output)
        scores += network.bias
        own = scores[np.arange(len(part)), tokens[part]]
        scores -= scores.max(axis=1, keepdims=True)
        top = own - np.take_along_axis(scores, tokens[part][:, None], axis=1)[:, 0]
        np.exp(scores, out=scores)
        result[start:start + 4096] = own - top - np.log(scores.sum(axis=1))
    return result


def _learn(network: Network, squares: Network, tokens: np.ndarray, places: np.ndarray) -> None:
    """One gradient step on a batch of words, scaled per weight by its past gradients."""
    hidden = _hidden(network, tokens, places)
    scores = _product(hidden, network.output) + network.bias
    scores -= scores.max(axis=1, keepdims=True)
    error = np.exp(scores)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(places)), tokens[places]] -= 1
    error /= len(places)
    back = _product(error, network.output.T) * (1 - hidden * hidden)
    columns = np.arange(HIDDEN)
    tables = [np.bincount((tokens[places + step][:, None] * HIDDEN + columns).ravel(), back.ravel(),
                          (TOKENS + 1) * HIDDEN) for step in PLACES]
    slopes = [np.array(tables, dtype=np.float32).reshape(network.neighbours.shape),
              sum(hidden[i:i + _PRODUCT_ROWS].T @ error[i:i + _PRODUCT_ROWS]
                  for i in range(0, len(places), _PRODUCT_ROWS)), error.sum(axis=0)]
    for weights, past, slope in zip(network, squares, slopes):
        past += slope * slope
        weights -= _RATE * slope / (np.sqrt(past) + 1e-6)


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows (word, n): hash and number of occurrences of every word (A-Z read as a-z)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [word_hashes(chunk, find_words(chunk), fold_case=True)
                      for chunk in text_chunks(batch.column(0))]
            if hashes:
                values, found = np.unique(np.concatenate(hashes), return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": values.view(np.int64), "n": found})

    return checkpointed(docs.select("text").mapInArrow(count, "word bigint, n bigint")
                        .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that have a token each."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64))


def word_shares(counts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Rows (word, n, log_share) of all words that share a token with others."""
    rest = (counts.where(~F.col("word").isin(vocabulary.view(np.int64).tolist()))
            .withColumn("token", F.pmod("word", F.lit(SHARED_TOKENS))))
    totals = rest.groupBy("token").agg(F.sum("n").alias("total"))
    return (rest.join(F.broadcast(totals), "token")
            .select("word", "n", F.ln(F.col("n") / F.col("total")).alias("log_share")))


def train(docs: DataFrame, vocabulary: np.ndarray, rounds: int = ROUNDS) -> Network:
    """Fit the network to all documents in `rounds` rounds of averaged local training."""
    weights = _initial().flat()
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((weights, vocabulary))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            start, words = shared.value
            network = Network.from_flat(start.copy())
            squares = Network.from_flat(np.zeros_like(start))
            seen = 0
            for batch in batches:
                for chunk in text_chunks(batch.column(0)):
                    tokens, places, _ = _tokens(chunk, words)
                    for first in range(0, len(places), _BATCH):
                        _learn(network, squares, tokens, places[first:first + _BATCH])
                    seen += len(places)
            if seen:
                values = network.flat()
                yield pa.RecordBatch.from_pydict({
                    "place": np.arange(len(values), dtype=np.int32),
                    "total": values.astype(np.float64) * seen,
                    "seen": np.full(len(values), seen, dtype=np.int64)})

        averaged = (docs.select("text").mapInArrow(learn, "place int, total double, seen bigint")
                    .groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("weight")).toPandas())
        weights = weights.copy()
        weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy(np.float32)
    return Network.from_flat(weights)


def score_documents(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Pseudo-log-likelihood of every whole text under a network trained on all of them.

    `docs` has doc_id and text. Returns doc_id, n_words, log_likelihood (sum
    over all words, natural logarithm) and mean_log_likelihood, by which
    texts of any length compare: the higher, the more like the corpus. A null
    text, or one without words, scores 0 with a null mean. Other columns are
    not read.
    """
    counts = word_counts(docs)
    vocabulary = frequent_words(counts)
    shares = word_shares(counts, vocabulary)
    n_words = counts.agg(F.sum("n")).first()[0] or 0
    common = shares.where(F.col("n") * COMMON_ONE_IN >= n_words).toPandas().sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast((
        train(docs, vocabulary, rounds), vocabulary,
        common["word"].to_numpy(np.int64), common["log_share"].to_numpy(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, words, known, log_shares = shared.value
        for batch in batches:
            totals, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            rare, n_rare = [np.zeros(0, np.int64)], np.zeros(batch.num_rows, dtype=np.int64)
            for chunk in text_chunks(batch.column(2)):
                tokens, places, hashes = _tokens(chunk, words)
                cuts = np.searchsorted(places, np.flatnonzero(tokens == EDGE)[1::2])
                counts = np.diff(cuts)
                rows = chunk.first + np.arange(len(counts))
                sizes[rows] = counts
                chances = _log_chances(network, tokens, places).astype(np.float64)
                sharing = np.flatnonzero(tokens[places] >= FREQUENT_WORDS)
                codes = hashes[sharing].view(np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    found = known[at] == codes
                    chances[sharing[found]] += log_shares[at[found]]
                    sharing, codes = sharing[~found], codes[~found]
                rare.append(codes)
                n_rare[rows] = np.diff(np.searchsorted(sharing, cuts))
                totals[rows] = np.add.reduceat(np.append(chances, 0), cuts[:-1]) * (counts > 0)
            ends = np.concatenate(([0], np.cumsum(n_rare))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column(0), "doc_id": batch.column(1).cast(pa.int64()), "n_words": sizes,
                "total": totals, "rare": pa.ListArray.from_arrays(ends, np.concatenate(rare))})

    scored = checkpointed(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(score, "row bigint, doc_id bigint, n_words bigint, total double, rare array<bigint>"))
    rest = (scored.select("row", F.explode("rare").alias("word")).join(shares, "word")
            .groupBy("row").agg(F.sum("log_share").alias("rest")))
    return (scored.join(rest, "row", "left")
            .select("doc_id", "n_words", (F.col("total") + F.coalesce("rest", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.when(
                F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))

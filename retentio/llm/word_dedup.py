"""Remove word passages that repeat an earlier document, found with suffix automata.

Pieces of text that may repeat each other are gathered by
`repeated_passages`; each group of pieces is one reference shard. Documents
are read in ascending order: a document's pieces stream through the
automaton of all smaller documents, which yields the longest match ending at
every word, and are added to it afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retentio.llm.repeated_passages import Passages, covered_units, repeated_ranges
from retentio.llm.text_arrays import find_words, text_chunks, word_hashes

LENGTH_WORDS = 13
SEED_WORDS = 6
LONG_SEED_WORDS = 11


class SuffixAutomaton:
    """All runs of symbols that occur in the sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def matches(self, symbols: Sequence[int]) -> list[int]:
        """Length of the longest known run that ends at each symbol."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        found = []
        for symbol in symbols:
            while state and symbol not in steps[state]:
                state = links[state]
                length = lengths[state]
            if symbol in steps[state]:
                state = steps[state][symbol]
                length += 1
            found.append(length)
        return found

    def add(self, symbols: Sequence[int]) -> None:
        """Make every run of this sequence known."""
        last = 0
        for symbol in symbols:
            last = self._extend(last, symbol)

    def _extend(self, last: int, symbol: int) -> int:
        steps, links, lengths = self.steps, self.links, self.lengths
        if symbol in steps[last]:
            after = steps[last][symbol]
            return after if lengths[after] == lengths[last] + 1 else self._split(last, symbol, after)
        new = len(steps)
        steps.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = links[state]
        if state >= 0:
            after = steps[state][symbol]
            links[new] = (after if lengths[after] == lengths[state] + 1
                          else self._split(state, symbol, after))
        return new

    def _split(self, state: int, symbol: int, after: int) -> int:
        """Give the shorter runs of `after` that come from `state` a state of their own."""
        steps, links = self.steps, self.links
        copy = len(steps)
        steps.append(dict(steps[after]))
        links.append(links[after])
        self.lengths.append(self.lengths[state] + 1)
        links[after] = copy
        while state >= 0 and steps[state].get(symbol) == after:
            steps[state][symbol] = copy
            state = links[state]
        return copy


def repeated_windows(pieces: pa.Array, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of `length` words that a piece of a smaller id has, too: (piece, first word)."""
    sequences: list[list[int]] = []
    for chunk in text_chunks(pieces):
        words = find_words(chunk)
        values = word_hashes(chunk, words, fold_case=False).tolist()
        cuts = words.offsets.tolist()
        sequences += [values[a:b] for a, b in zip(cuts, cuts[1:])]
    automaton = SuffixAutomaton()
    rows, windows = [], []
    waiting: list[list[int]] = []
    reading = None
    for row in np.argsort(ids, kind="stable").tolist():
        if ids[row] != reading:
            for sequence in waiting:
                automaton.add(sequence)
            waiting, reading = [], ids[row]
        sequence = sequences[row]
        found = automaton.matches(sequence)
        ends = [i for i, n in enumerate(found) if n >= length]
        rows += [row] * len(ends)
        windows += [i - length + 1 for i in ends]
        if found and found[-1] < len(sequence):
            waiting.append(sequence)
    return np.array(rows, dtype=np.int64), np.array(windows, dtype=np.int64)


RULE = Passages(by_word=True, length=LENGTH_WORDS, seed=SEED_WORDS,
                long_seed=LONG_SEED_WORDS, compare=repeated_windows)


def removal_report(docs: DataFrame) -> DataFrame:
    """What removing repeated passages of 13 words leaves of every document.

    `docs` has a unique integer doc_id and text (null: no words). Words are
    maximal runs without white space, compared as they are. Every word is
    removed that lies in a run of 13 words which also starts in a document
    with a smaller doc_id; repeats inside one document stay. Returns doc_id,
    n_words, n_removed and kept_sha256 of the kept words joined by one space.
    Texts under 13 words stay whole. Other columns are not read.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, digests = [], [], []
            for chunk in text_chunks(batch.column(1)):
                words = find_words(chunk)
                data = chunk.data.tobytes()
                cuts = words.offsets.tolist()
                starts, ends = words.starts.tolist(), words.ends.tolist()
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    ranges = batch.column(2)[chunk.first + i]
                    own = [data[s:e] for s, e in zip(starts[a:b], ends[a:b])]
                    gone = 0
                    if ranges.is_valid:
                        at, until = ranges.values.flatten()
                        mask, _ = covered_units((at.to_numpy(), until.to_numpy()), b - a)
                        gone = int(mask.sum())
                        own = [w for w, m in zip(own, mask.tolist()) if not m]
                    sizes.append(b - a)
                    removed.append(gone)
                    digests.append(hashlib.sha256(b" ".join(own)).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).cast(pa.int64()), "n_words": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())})

    return (docs.select("doc_id", "text").join(repeated_ranges(docs, RULE), "doc_id", "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(report, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"))

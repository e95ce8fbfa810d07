"""Passage removal and similar groups against direct calculations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from llm_texts import texts, words
from retentio.llm import jaccard_join, suffix_dedup, word_dedup
from retentio.operators.components import component_roots


def _covered(units, length: int, seen: set) -> list[bool]:
    """Units in a window that an earlier document has; adds this document's windows."""
    gone, own = [False] * len(units), []
    for i in range(len(units) - length + 1):
        window = tuple(units[i:i + length])
        if window in seen:
            gone[i:i + length] = [True] * length
        own.append(window)
    seen.update(own)
    return gone


@pytest.fixture(scope="module")
def shared_passages(spark, odd_docs):
    """Odd texts and 150 made-up ones that share passages in many combinations."""
    rng = random.Random(9)
    passages = [words(100 + i, 25) for i in range(6)]
    rows = [(1000 + i, " ".join(rng.choice([passages[rng.randrange(6)], words(rng.random(), 15)])
                                for _ in range(5))) for i in range(150)]
    return odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_repeated_bytes_equal_a_direct_search(shared_passages):
    seen, expected = set(), {}
    for doc, text in sorted(texts(shared_passages).items()):
        data = text.encode()
        gone = _covered(data, 50, seen)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    found = {r[0]: tuple(r[1:]) for r in suffix_dedup.removal_report(shared_passages).collect()}
    assert found == expected
    assert sum(v[1] for v in expected.values()) > 10000


def test_repeated_words_equal_a_direct_search(shared_passages):
    seen, expected = set(), {}
    for doc, text in sorted(texts(shared_passages).items()):
        units = re.findall(rb"[^\x20\x09-\x0D]+", text.encode())
        gone = _covered(units, 13, seen)
        kept = b" ".join(w for w, g in zip(units, gone) if not g)
        expected[doc] = (len(units), sum(gone), hashlib.sha256(kept).hexdigest())
    found = {r[0]: tuple(r[1:]) for r in word_dedup.removal_report(shared_passages).collect()}
    assert found == expected


def test_cut_texts_keep_columns_and_first_occurrences(odd_docs, no_docs):
    kept = suffix_dedup.without_repeats(odd_docs)
    assert kept.dtypes == odd_docs.dtypes
    rows = {r.doc_id: r.text for r in kept.collect()}
    before = texts(odd_docs)
    assert all(rows.values())
    first = min(doc for doc, text in before.items() if text)
    assert rows[first] == before[first]
    assert suffix_dedup.without_repeats(no_docs).count() == 0


def test_suffix_order_sorts_wanted_suffixes():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 5):
        data = rng.integers(97, 97 + letters, 400).astype(np.uint8)
        wanted = rng.random(400) < 0.6
        data[-1], wanted[-1] = 0, False
        padded = np.concatenate((data, np.zeros(40, np.uint8)))
        order = suffix_dedup.suffix_order(padded, wanted, 16)
        found = [padded[i:i + 16].tobytes() for i in order]
        assert found == sorted(padded[i:i + 16].tobytes() for i in np.flatnonzero(wanted))


def test_automaton_matches_equal_a_direct_search():
    rng = random.Random(4)
    automaton, known = word_dedup.SuffixAutomaton(), []
    for _ in range(30):
        sequence = [rng.randrange(3) for _ in range(rng.randrange(12))]
        expected = [max(n for n in range(i + 2) if n == 0 or any(
            sequence[i + 1 - n:i + 1] == k[j:j + n] for k in known for j in range(len(k))))
            for i in range(len(sequence))]
        assert automaton.matches(sequence) == expected
        automaton.add(sequence)
        known.append(sequence)


def _shingles(text: str) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_similar_groups_equal_a_comparison_of_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = []
    for i in range(120):  # edited copies of a few texts, around the similarity that links
        text = words(200 + i % 8, 80).split()
        for _ in range(rng.randrange(6)):
            text[rng.randrange(len(text))] = f"edit{i}"
        rows.append((1000 + i, " ".join(text)))
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(rows, "doc_id bigint, text string"))
    sets = {doc: _shingles(text) for doc, text in texts(docs).items()}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert found == {doc: (len(sets[doc]), group[doc]) for doc in sets}
    assert 3 < sum(n > 1 for n in Counter(group.values()).values())
    assert jaccard_join.similar_groups(no_docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = component_roots(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.root for r in found.collect()} == (
        {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)})

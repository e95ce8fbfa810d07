"""Phrases, counts and scores equal a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from retentio.llm import collocations


def expected(rows, top, min_count):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= found[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min(
                    (1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                    for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def prose():
    """Texts made up for the tests: few words, set phrases, odd white space, and ties."""
    rng = random.Random(8)
    phrases = ["New York City", "as well as", "on the other hand side", "a a a a", "été à la mer", "x"]
    rows = []
    for _ in range(300):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for p in parts)
        rows.append((text, rng.choice(["en", "fr", None])))
    return rows + [(None, "en"), ("", None), ("word " * 30000, "long"), (rows[0][0], rows[0][1]), ("b", "b")]


@pytest.mark.parametrize("top,min_count,group_suffixes,filter_bits", [
    (2000, 5, 1 << 20, 1 << 20), (7, 2, 20, 1 << 10)])
def test_collocations_equal_a_direct_count(spark, prose, top, min_count, group_suffixes, filter_bits):
    docs = spark.createDataFrame([(*r, "x", 1) for r in prose], "text string, lang string, word string, n int")
    found = collocations.collocations(docs, top, min_count, group_suffixes, filter_bits)
    assert sorted(map(tuple, found.collect())) == expected(prose, top, min_count)


def test_odd_and_missing_documents(odd_docs, no_docs):
    rows = [(r.text, r.lang) for r in odd_docs.collect()]
    assert sorted(map(tuple, collocations.collocations(odd_docs).collect())) == expected(rows, 2000, 100)
    assert collocations.collocations(no_docs).count() == 0

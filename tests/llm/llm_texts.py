"""Texts made up for the tests, odd ones included."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in ("ba", "co", "di", "fe", "gu") for b in ("la", "me", "no", "ri", "st")
         for c in ("", "n", "rk", "s")]


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


#: Null, empty, blank and repeated texts, ties, white space of every kind, and a very long text.
ODD_TEXTS = [None, "", " \n\t ", "a", "a", "...", " é ", "one two three", "One  TWO\nthree",
             words(1, 60), words(1, 60), words(1, 59) + " end", words(2, 12), words(3, 13),
             words(2, 30) + "\n" + words(4, 40), words(5, 50) + "\t" + words(4, 40),
             words(6, 200).replace(" ", ", "), "x" * 60, "x" * 130, "日本語のテキスト " * 20, words(7, 30000),
             words(7, 300), "🙂 " * 30, "\x00" * 55, "Same line here.\n" * 12]


def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}

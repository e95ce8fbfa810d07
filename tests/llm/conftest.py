"""Documents made up for the tests, with the odd rows that every operator must accept."""

from __future__ import annotations

import pytest

from llm_texts import ODD_TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with ids out of order and columns whose names operators use themselves."""
    rows = [((i * 7) % len(ODD_TEXTS) * 10, t, i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        [(i, t, None if n % 5 == 0 else "xy"[n % 2], "s", n, -1.0, None) for i, t, n in rows],
        "doc_id bigint, text string, lang string, score string, n_words int, size double, ranges string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)

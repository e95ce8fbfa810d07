"""Find benchmark passages in training documents with spaced seeds.

A spaced seed hashes chosen positions of eight consecutive words and ignores
the others, so a passage still matches when some of its words were replaced.
Test and training hashes are joined, and around each hit the two word
sequences are laid side by side: an overlap counts when some 13 aligned words
agree in at least 11 places. The two default masks are hit by every such
overlap, whichever two words differ.

Items and documents of 8 to 12 words have masks of their own, which their
first eight words hit whichever two words differ. Shorter items are found by
the hash of their whole word sequence.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.sources.tables import checkpointed

MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
WINDOW_WORDS = 13
WINDOW_MATCHES = 11
#: Texts with fewer words must be repeated word for word.
REPLACEABLE_WORDS = 8
#: Two of four pairs of places each: two replaced words spoil two pairs at most.
SHORT_MASKS = tuple(tuple(sorted(a + b)) for a, b in combinations(((0, 4), (1, 5), (2, 6), (3, 7)), 2))
BROADCAST_ROWS = 1_000_000

_SPACES = r"[\x20\x09-\x0D]+"


def word_codes(text: Column) -> Column:
    """Array with a 64-bit hash of each lower-cased word (null text: no words)."""
    folded = F.lower(F.coalesce(text, F.lit("")))
    trimmed = F.regexp_replace(folded, r"^[\x20\x09-\x0D]+", "")
    return F.transform(F.filter(F.split(trimmed, _SPACES), lambda w: w != ""),
                       lambda w: F.xxhash64(w))


def _seed_hits(words: DataFrame, key: str, masks: Sequence[Sequence[int]],
               only_first: bool = False) -> DataFrame:
    """Rows (key, start, seed): every mask's hash at every word position, or only at the first."""
    span = max(m[-1] for m in masks) + 1
    places = F.size("codes") - span + 1
    if only_first:
        places = F.least(places, F.lit(1))

    def hashes(number: int, mask: Sequence[int]) -> Column:
        return F.transform(F.sequence(F.lit(0), places - 1), lambda i: F.xxhash64(
            *[F.get(F.col("codes"), i + offset) for offset in mask], F.lit(number)))

    found = F.concat(*[hashes(n, m) for n, m in enumerate(masks)])
    return (words.where(places > 0)
            .select(key, places.alias("places"), F.posexplode(found).alias("at", "seed"))
            .select(key, (F.col("at") % F.col("places")).alias("start"), "seed"))


def small_enough(df: DataFrame, rows: int = BROADCAST_ROWS) -> bool:
    """Whether `df` has at most `rows` rows, counting no further than that."""
    return df.limit(rows + 1).count() <= rows


def _common_seeds(words: DataFrame, items: DataFrame, masks: Sequence[Sequence[int]],
                  first_of: str = "") -> DataFrame:
    """Rows (doc_id, item_id, first_word) of equal seeds; `first_of` names a side that starts at its first word."""
    seeds = _seed_hits(items, "item_id", masks, first_of == "item").withColumnRenamed("start", "item_start")
    if small_enough(seeds):
        seeds = F.broadcast(seeds)
    return (_seed_hits(words, "doc_id", masks, first_of == "doc").join(seeds, "seed")
            .select("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("first_word")))


def contaminated(docs: DataFrame, benchmark: DataFrame,
                 masks: Sequence[Sequence[int]] = MASKS) -> DataFrame:
    """Benchmark items that documents repeat, allowing for replaced words.

    `docs` has doc_id and text, `benchmark` item_id and text. Returns one row
    per document and item with an overlap: doc_id, item_id, first_word (where
    the item would start in the document; negative if its beginning is cut
    off) and matching_words (equal words of the whole alignment), taking the
    alignment with most equal words and then the earliest. Repeated items are
    reported each. A text of 8 to 12 words must agree in all but two words, and
    an item of fewer than eight words in all. A shorter document matches only
    items that it contains; empty and null texts never match. Other columns
    are not read.
    """
    items = checkpointed(benchmark.select("item_id", word_codes(F.col("text")).alias("codes"))
                         .where(F.col("item_id").isNotNull()))
    n_words = F.size("codes")
    lengths = {r[0] for r in items.select(F.least(n_words, F.lit(WINDOW_WORDS))).distinct().collect()}
    words = docs.select("doc_id", word_codes(F.col("text")).alias("codes"))
    # Splitting no further than needed tells short documents from others at little cost.
    few = F.size(F.split("text", _SPACES, WINDOW_WORDS + 2)) < WINDOW_WORDS + 2
    short = (docs.where(few).select("doc_id", word_codes(F.col("text")).alias("codes"))
             .where(n_words < WINDOW_WORDS))
    found = [_common_seeds(words, items, masks), _common_seeds(short, items, SHORT_MASKS, "doc")]
    if any(REPLACEABLE_WORDS <= n < WINDOW_WORDS for n in lengths):
        found.append(_common_seeds(words, items.where(n_words.between(REPLACEABLE_WORDS, WINDOW_WORDS - 1)),
                                   SHORT_MASKS, "item"))
    found += [_common_seeds(words, items.where(n_words == n), [range(n)], "item")
              for n in sorted(lengths) if 0 < n < REPLACEABLE_WORDS]
    hits = reduce(DataFrame.unionByName, found).distinct()
    hits = checkpointed(hits)
    if small_enough(hits):
        hits = F.broadcast(hits)
    sides = (words.join(hits, "doc_id")
             .select("doc_id", "item_id", "first_word", F.col("codes").alias("doc_codes"))
             .join(items, "item_id"))
    return _verified(sides)


def _verified(sides: DataFrame) -> DataFrame:
    """Keep alignments with enough equal words in some window.

    The window is as long as the shorter text, up to 13 words, so an item that
    hangs over a document's edge must still share a whole window with it.
    """
    first = F.greatest(F.lit(0), -F.col("first_word"))
    last = F.least(F.size("codes"), F.size("doc_codes") - F.col("first_word")) - 1
    equal = F.transform(F.sequence(first, last), lambda i: F.when(
        F.get(F.col("codes"), i) == F.get(F.col("doc_codes"), i + F.col("first_word")), 1).otherwise(0))
    width = F.least(F.lit(WINDOW_WORDS), F.size("codes"), F.size("doc_codes"))
    aligned = (sides.where(last - first + 1 >= width)
               .select("doc_id", "item_id", "first_word", width.alias("width"), equal.alias("equal")))
    width = F.col("width")
    replaced = F.when(width < REPLACEABLE_WORDS, 0).otherwise(WINDOW_WORDS - WINDOW_MATCHES)
    complete = F.transform(
        F.sequence(F.lit(1), F.size("equal") - width + 1),
        lambda i: F.aggregate(F.slice("equal", i, width), F.lit(0), lambda a, x: a + x))
    matching = F.aggregate("equal", F.lit(0), lambda a, x: a + x)
    return (aligned.where((F.array_max(complete) >= width - replaced))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct(matching.alias("matching"), (-F.col("first_word")).alias("place")))
                 .alias("best"))
            .select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"),
                    F.col("best.matching").alias("matching_words")))

"""Prepare a document corpus for training, one stored stage at a time.

Each stage takes the documents its predecessor kept and returns the documents
it keeps, with the columns of the documents table; the last one returns the
encoded texts. `run` stores every stage as Parquet in the shared folder and
reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import (
    decontamination,
    jaccard_join,
    language_id,
    piece_transducer,
    suffix_dedup,
)
from retentio.llm.jobs import held_out
from retentio.sources.tables import read_table, save_table, shared_root

#: Text that every learned language codes in more bits than plain bytes is in none of them.
PLAIN_BITS_PER_BYTE = 8.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit no learned language.

    Null and empty texts have no letter. Without labelled documents there is
    no language to fit, and every document with a letter stays.
    """
    model = language_id.train(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predicted_language("text", model)
    return (docs.withColumn("__found", found)
            .where((F.col("__found.lang_pred") != language_id.UNKNOWN)
                   & (F.col("__found.bits_per_byte") < PLAIN_BITS_PER_BYTE))
            .drop("__found"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of similar ones.

    Documents without words are similar to nothing and stay.
    """
    groups = jaccard_join.similar_groups(docs)
    later = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents with nothing left."""
    kept = suffix_dedup.without_repeats(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    leaks = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return piece_transducer.encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents table and return the last one's rows."""
    folder = os.path.join(shared_root(spark), "corpus-pipeline", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, data_dir), os.path.join(folder, f"stage-{number}"))
    return docs

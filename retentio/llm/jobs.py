"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import (
    collocations,
    decontamination,
    fingerprints,
    jaccard_join,
    language_id,
    license_digests,
    page_text,
    piece_transducer,
    pseudo_likelihood,
    secret_ledger,
    suffix_dedup,
    token_alignment,
    word_dedup,
)
from retentio.sources.tables import read_table, save_table, warehouse_path


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the quarter that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"),
                        language_id.predicted_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprints.compare_with_edited(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, also with some words replaced."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents consist of or name in a line of their own."""
    return license_digests.find_licenses(read_table(spark, data_dir, "documents"),
                                         license_digests.known_licenses(spark))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and the group of similar documents it belongs to."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte passages of earlier ones."""
    return suffix_dedup.removal_report(read_table(spark, data_dir, "documents"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier ones."""
    return word_dedup.removal_report(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return piece_transducer.encode_documents(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on the corpus."""
    return pseudo_likelihood.score_documents(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where two tokenizers cut every document alike. The links between their tokens are stored."""
    tokenizers = token_alignment.load_tokenizers(tokenizer_dir)
    linked = token_alignment.linked_documents(read_table(spark, data_dir, "documents"), tokenizers)
    return token_alignment.link_report(
        save_table(linked, warehouse_path(spark, "tokenizer_alignment")), tokenizers)


def document_secrets(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Credentials in every document. Texts that the stored ledger knows are not scanned again."""
    return secret_ledger.secret_report(read_table(spark, data_dir, "documents"),
                                       ledger_dir or warehouse_path(spark, "secret_ledger"))

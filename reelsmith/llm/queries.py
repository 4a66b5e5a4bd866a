"""Corpus jobs over a folder of Parquet tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm import (
    audit, exact, language, minhash, mixing, neighbours, packing, phrases, quality, repeats, reputation, simhash)

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated so that small sources gain weight against large ones, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; every fifth is held out from training, to measure accuracy."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(_fold(5) != 0))
    return language.detect_languages(docs, *model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document; a third of the labels is held out from training, to measure accuracy."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    machine = quality.learn(docs, labels.where(_fold(3) != 1))
    return quality.score_quality(docs, machine).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by url rules and by the labelled quality of other pages of the host."""
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return reputation.filter_urls(_table(spark, folder, "pages"), labels, URL_RULES)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one kept of all with the same text but for white space."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses because 20 or more in a row occur earlier, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), depth=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fingerprint_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how alike it is to that of a half-replaced copy and of another document."""
    return minhash.compare_with_edits(_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, per language, and each filter's fair share of it."""
    return audit.audit_text_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return phrases.collocations(_table(spark, folder, "documents"), top=2000)

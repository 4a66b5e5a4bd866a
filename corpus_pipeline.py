"""From raw documents to packed training sequences: identify, de-duplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns they came with; the last returns pieces of sequences.  Any
column may hold nulls, and columns the stages don't know pass through all but
the last.  An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm import exact, language, mixing, packing, simhash
from reelsmith.session import scratch_path

LEAST_CERTAIN = 0.5


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; clean text of any learned language stays.

    The languages are those of column ``lang``.  Null, empty and letterless texts
    go.  If no document has a language, nothing is learned and all stay.
    """
    return language.keep_recognised(docs, *language.learn(docs), least_score=LEAST_CERTAIN)


def exact_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text but for white space; null and empty texts are the same."""
    return exact.drop_exact_duplicates(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents whose SimHash fingerprints differ by at most four bits.

    Texts without a word, nulls included, have the same fingerprint.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources meet their target shares, and shuffle them; null is a source like any other."""
    return mixing.mix_sources(docs).select(*docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences of 2,048 tokens; a text without tokens is a lone end mark."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identified_languages),
    ("exact de-duplication", exact_deduplication),
    ("near de-duplication", near_deduplication),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in folder ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

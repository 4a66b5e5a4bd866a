"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

UNKNOWN = "und"
GRAMS = (1, 2, 3)
BUCKETS = 1 << 16
TRAINING_DOCS = 3000
SMOOTHING = 0.5
CHARACTERS = 1 << 20  # of text that are scored at a time


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point, whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)


def _slices(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-case code points of up to about ``CHARACTERS`` characters, and the text each belongs to.

    Anything but letters is 0, and so is the gap between texts.  Long texts go
    on in the next slice, which repeats their last characters so that no n-gram
    is lost or counted twice.
    """
    codes, owners, size = [], [], 0
    overlap = max(GRAMS) - 1
    for i, text in enumerate(texts):
        text = " " + (text or "").lower() + " " * overlap
        for at in range(0, len(text) - overlap, CHARACTERS):
            part = np.frombuffer(text[at : at + CHARACTERS + overlap].encode("utf-32-le", "replace"), np.uint32)
            codes.append(np.where(_letters()[part], part, 0))
            owners.append(np.full(len(part), i))
            owners[-1][-overlap:] = -1  # these start n-grams that the next slice counts, or none
            size += len(part)
            if size >= CHARACTERS:
                yield np.concatenate(codes), np.concatenate(owners)
                codes, owners, size = [], [], 0
    if codes:
        yield np.concatenate(codes), np.concatenate(owners)


def _hashed(codes: np.ndarray, owners: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the n-grams that start or end in a letter, and their texts, for each n."""
    for n in GRAMS:
        count = len(codes) - n + 1
        if count <= 0:
            continue
        mixed = np.full(count, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ codes[k : k + count]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        good = (owners[:count] >= 0) & ((codes[:count] > 0) | (codes[n - 1 : n - 1 + count] > 0))
        yield mixed[good] & np.uint32(BUCKETS - 1), owners[:count][good]


def learn(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages, and their log-probability per n-gram bucket, from ``labelled(doc_id, text, lang, ...)``.

    At most about ``training_docs`` documents of each language are read, drawn
    by a hash of ``doc_id``; ``lang`` is a code list, so the model is a small
    matrix.  Rows without text or language teach nothing.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {row.lang: row.n for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    languages = sorted(sizes)
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, training_docs / sizes[lang]))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = np.zeros(BUCKETS, np.int64)
                for codes, owners in _slices(texts):
                    for buckets, _ in _hashed(codes, owners):
                        seen += np.bincount(buckets, minlength=BUCKETS)
                used = np.flatnonzero(seen)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": seen[used]})

    counted = rows.where(draw < shares[F.col("lang")]).mapInPandas(count, "lang string, bucket int, n long")
    counted = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[counted["bucket"], [languages.index(lang) for lang in counted["lang"]]] += counted["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def detect_languages(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text, ...)``, from its whole text.

    ``score`` is the posterior probability of the predicted language, all
    languages being equally likely before; of equal ones the first by name wins.
    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no language was learned.
    """
    score = _scorer(docs, languages, table)

    def result(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield score(batch.pop("text")).assign(doc_id=batch["doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(result, f"doc_id {kind}, lang_pred string, score double")


def keep_recognised(docs: DataFrame, languages: list[str], table: np.ndarray, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with a posterior of at least ``least_score``.

    Columns and values stay as they are.  Null and empty texts and texts without
    a letter go, repeated rows are judged alike, and an empty table stays empty.
    Where no language was learned, nothing can be rejected: all rows stay, and a
    warning is logged.
    """
    if not languages:
        log.warning("no language was learned, so no document is rejected")
        return docs
    score = _scorer(docs, languages, table)

    @F.pandas_udf("boolean")
    def recognised(texts: pd.Series) -> pd.Series:
        found = score(texts)
        return (found["lang_pred"] != UNKNOWN) & (found["score"] >= least_score)

    return docs.where(recognised("text"))


def _scorer(docs: DataFrame, languages: list[str], table: np.ndarray) -> Callable[[pd.Series], pd.DataFrame]:
    """Predicts ``(lang_pred, score)`` for texts, on the executors.

    The model goes to each executor once.
    """
    model = docs.sparkSession.sparkContext.broadcast(table)

    def score(texts: pd.Series) -> pd.DataFrame:
        evidence, known = np.zeros((len(texts), len(languages))), np.zeros(len(texts), bool)
        for codes, owners in _slices(texts) if languages else ():
            for buckets, own in _hashed(codes, owners):
                if not len(own):
                    continue
                start = np.flatnonzero(np.diff(own, prepend=-1))
                evidence[own[start]] += np.add.reduceat(model.value[buckets], start, axis=0, dtype=np.float64)
                known[own[start]] = True
        best = evidence.argmax(axis=1) if languages else np.zeros(len(texts), int)
        odds = np.exp(evidence - evidence.max(axis=1, keepdims=True)).sum(axis=1) if languages else 1.0
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array([*languages, UNKNOWN], object)[best], UNKNOWN),
            "score": np.where(known, 1 / odds, 0.0)})

    return score

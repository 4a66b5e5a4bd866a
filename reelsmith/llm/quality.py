"""Document quality by a factorisation machine over words and text structure."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 15
RANK = 8
TRAINING_DOCS = 6000
LEAST_STEPS = 200  # small samples are passed over more often
SHAPES = ("length", "word length", "upper case", "digits", "marks", "repeated words", "lines", "repeated lines")
STEPS = 10  # buckets of each structure statistic
FEATURES = WORD_BUCKETS + len(SHAPES) * STEPS
WORDS_AT_ONCE = 1 << 20
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, one weight and one vector per feature; a pair of features adds the product of its vectors."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, texts: np.ndarray, features: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
        """Linear time: half of (sum of vectors) squared less the sum of squared vectors."""
        linear = np.bincount(texts, self.weights[features] * values, count)
        pairs = np.zeros(count)
        for vector in self.vectors.T:
            part = vector[features] * values
            pairs += np.bincount(texts, part, count) ** 2 - np.bincount(texts, part * part, count)
        return self.bias + linear + pairs / 2


def _shape(text: bytes, words: list[bytes]) -> list[int]:
    """The bucket of each statistic in ``SHAPES``."""
    size, lines = max(1, len(text)), text.split(b"\n")

    def share(part: float) -> int:
        return min(STEPS - 1, int(part * STEPS))

    def without(characters: bytes) -> float:
        return 1 - len(text.translate(None, characters)) / size

    return [
        min(STEPS - 1, int(np.log2(size) / 2)), min(STEPS - 1, int(len(text) / max(1, len(words)) / 2)),
        share(without(UPPER)), share(without(DIGITS)), share(3 * without(MARKS)),
        share(1 - len(set(words)) / max(1, len(words))), min(STEPS - 1, int(np.log2(len(lines)))),
        share(1 - len(set(lines)) / len(lines))]


def _features(texts: pd.Series) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first text, texts, text numbers, features, values)`` for runs of texts of bounded size.

    A text has each of its words once, valued by the square root of its share of
    the words, and one feature for the bucket of each structure statistic.
    """
    hashes, shapes, size, begin = [], [], 0, 0
    for i, text in enumerate(texts):
        text = (text or "").encode("utf-8", "replace")
        words = text.split()
        hashes.append(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_BUCKETS)
        shapes.append(_shape(text, words))
        size += len(words)
        if size >= WORDS_AT_ONCE or i == len(texts) - 1:
            counts = np.array([len(part) for part in hashes])
            owner = np.repeat(np.arange(len(hashes)), counts)
            used, times = np.unique(owner * WORD_BUCKETS + np.concatenate(hashes), return_counts=True)
            owner, word = used // WORD_BUCKETS, used % WORD_BUCKETS
            shape = WORD_BUCKETS + np.array(shapes) + STEPS * np.arange(len(SHAPES))
            yield (begin, len(hashes), np.concatenate([owner, np.repeat(np.arange(len(hashes)), len(SHAPES))]),
                   np.concatenate([word, shape.ravel()]),
                   np.concatenate([np.sqrt(times / counts[owner]), np.full(shape.size, 0.5)]))
            hashes, shapes, size, begin = [], [], 0, i + 1


def fit(texts: pd.Series, labels: np.ndarray, passes: int = 6, rate: float = 0.02, seed: int = 0) -> FactorisationMachine:
    """Train on 0/1 labels by Adam over small batches; both labels weigh the same.

    With a single label the machine scores everything as that label; with none, 0.5.
    """
    draw = np.random.default_rng(seed)
    params = np.concatenate([np.zeros((FEATURES, 1)), draw.normal(0, 0.05, (FEATURES, RANK))], axis=1)
    bias, labels = 0.0, np.asarray(labels, float)
    if len(set(labels)) < 2:
        return FactorisationMachine(float(8 * labels[0] - 4) if len(labels) else 0.0, params[:, 0], params[:, 1:] * 0)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    parts = []
    for begin, count, owner, features, values in _features(texts):
        order = np.argsort(owner, kind="stable")
        cuts = np.cumsum(np.bincount(owner, minlength=count))[:-1]
        parts += zip(np.split(features[order], cuts), np.split(values[order], cuts))
    moment, spread, step = np.zeros_like(params), np.zeros_like(params), 0
    batches = max(1, len(labels) // 128)
    for _ in range(max(passes, LEAST_STEPS // batches)):
        for batch in np.array_split(draw.permutation(len(labels)), batches):
            step += 1
            owner = np.repeat(np.arange(len(batch)), [len(parts[i][0]) for i in batch])
            features, values = (np.concatenate([parts[i][k] for i in batch]) for k in (0, 1))
            machine = FactorisationMachine(bias, params[:, 0], params[:, 1:])
            error = (1 / (1 + np.exp(-machine.logits(owner, features, values, len(batch)))) - labels[batch]) * balance[batch] / len(batch)
            vectors = params[features, 1:] * values[:, None]
            sums = np.stack([np.bincount(owner, column, len(batch)) for column in vectors.T], axis=1)
            slope = np.concatenate([np.ones((len(features), 1)), sums[owner] - vectors], axis=1) * (error[owner] * values)[:, None]
            used, inverse = np.unique(features, return_inverse=True)
            slope = np.stack([np.bincount(inverse, column, len(used)) for column in slope.T], axis=1) + 1e-5 * params[used]
            moment[used] = 0.9 * moment[used] + 0.1 * slope
            spread[used] = 0.99 * spread[used] + 0.01 * slope**2
            params[used] -= rate * (moment[used] / (1 - 0.9**step)) / (np.sqrt(spread[used] / (1 - 0.99**step)) + 1e-8)
            bias -= rate * error.sum()
    return FactorisationMachine(bias, params[:, 0].copy(), params[:, 1:].copy())


def learn(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> FactorisationMachine:
    """Fit to ``labels(doc_id, quality)`` and the texts of ``docs(doc_id, text, ...)``.

    At most about ``training_docs`` labelled documents are read, drawn by a hash
    of ``doc_id``, so the sample fits the driver at any corpus size.  Rows with
    a null label or id teach nothing.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = training_docs / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "text", "quality").toPandas().sort_values("doc_id")
    return fit(sample["text"], sample["quality"].to_numpy())


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text, ...)``: the probability of label 1.

    Whole texts are scored; null counts as empty, and an empty text is scored by
    its structure alone.  An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.zeros(len(batch))
            for begin, count, owner, features, values in _features(batch["text"]):
                out[begin : begin + count] = model.value.logits(owner, features, values, count)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(out, -500, 500)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")

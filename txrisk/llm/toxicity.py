"""Toxicity scores from averaged subword embeddings and a linear softmax, trained jointly."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
BUCKETS = 1 << 14
DIMENSIONS = 4
ROUNDS = 120
RATE = 0.02
DECAY = 0.01
#: Subwords found in fewer training documents have no pull.
LEAST_DOCUMENTS = 3
TOXIC_WEIGHT = 0.4
#: The classifier is fitted on at most so many labelled documents of either class,
#: none longer than so many characters.
TRAIN_ROWS = 2000
TRAIN_CHARS = 20_000
THRESHOLD = 0.7
CACHED_WORDS = 200_000
CHUNK_CHARS = 2_000_000

_PUNCTUATION = bytes(32 if chr(b) in string.punctuation else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words as UTF-8, split at white space and ASCII punctuation."""
    return (text or "").lower().encode().translate(_PUNCTUATION).split()


def _gram_buckets(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of similar length at a time: their positions in ``words``, and a matrix with
    the bucket of each of their character n-grams (-1: none). ``<`` and ``>`` mark word ends."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for wide in np.unique(np.ceil(np.log2(sizes + 2))).astype(int):
        at = np.flatnonzero(np.ceil(np.log2(sizes + 2)) == wide)
        letters = np.array([b"<" + words[i] + b">" for i in at], f"S{2 ** wide}")
        letters = letters.view(np.uint8).reshape(len(at), -1).astype(np.uint32)
        columns = []
        for n in GRAMS:
            if letters.shape[1] < n:
                continue
            code = np.full((len(at), letters.shape[1] - n + 1), n, np.uint32)
            for k in range(n):
                code = (code ^ letters[:, k:k + code.shape[1]]) * np.uint32(16777619)
            inside = np.arange(code.shape[1]) + n <= (sizes[at] + 2)[:, None]
            columns.append(np.where(inside, (code ^ (code >> 15)) % BUCKETS, -1).astype(np.int32))
        yield at, np.concatenate(columns, axis=1)


def _document_vector(text: str) -> np.ndarray:
    """The weight of each bucket: words count alike, and so do the n-grams of a word."""
    words, counts = np.unique(np.array(words_of(text), object), return_counts=True)
    out = np.zeros(BUCKETS)
    for at, grams in _gram_buckets(list(words)):
        share = counts[at] / (grams >= 0).sum(axis=1)
        rows, columns = np.nonzero(grams >= 0)
        out += np.bincount(grams[rows, columns], share[rows], BUCKETS)
    return out / max(counts.sum(), 1)


@dataclass
class ToxicityModel:
    """``weights`` holds each subword's pull towards the toxic class: its embedding times the
    difference of the two softmax columns."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros(len(words))
        padded = np.append(self.weights, 0.0)
        for at, grams in _gram_buckets(words):
            out[at] = padded[grams].sum(axis=1) / (grams >= 0).sum(axis=1)
        return out

    def probability(self, pull: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pull + self.bias, -500, 500)))


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Fit embeddings and softmax together by full-batch Adam on the cross-entropy.

    With fewer than two classes every text is as toxic as those given (not at all without any).
    """
    truth = np.asarray(toxic, int)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 10.0 if truth.any() else -10.0)
    bags = np.empty((len(texts), BUCKETS), np.float32)
    for row, text in zip(bags, texts):
        row[:] = _document_vector(text or "")
    scale = np.where((bags > 0).sum(axis=0) >= LEAST_DOCUMENTS, np.einsum("ij,ij->j", bags, bags) / len(bags), 0) ** 0.25
    scale = np.divide(1, scale * scale[scale > 0].mean() if scale.any() else 1, where=scale > 0, out=np.zeros(BUCKETS))
    bags *= scale.astype(np.float32)
    centre = bags.mean(axis=0)
    bags -= centre
    weight = np.where(truth == 1, TOXIC_WEIGHT / truth.sum(), (1 - TOXIC_WEIGHT) / (len(truth) - truth.sum()))
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    params = [embeddings, softmax, np.zeros(2, np.float32)]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    for step in range(1, ROUNDS + 1):
        averaged = bags @ embeddings
        logits = averaged @ softmax + params[2]
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(truth)), truth] -= 1
        error = (error * weight[:, None]).astype(np.float32)
        slopes = [bags.T @ (error @ softmax.T) + DECAY * embeddings, averaged.T @ error + DECAY * softmax,
                  error.sum(axis=0)]
        for p, g, m, v in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    pull = embeddings @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(pull * scale, float(params[2][1] - params[2][0] - centre @ pull))


def fit_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
           label: str = "toxic") -> ToxicityModel:
    """Train on a fixed pseudo-random choice of labelled documents of each class.

    Rows with a NULL key or label, and labels without a document, are ignored.
    """
    given = labels.select(key, F.col(label).cast("int").alias("_toxic")).where(F.col(key).isNotNull())
    order = F.xxhash64(F.col(key).cast("string")), F.col(key)
    chosen = (given.where("_toxic = 1").orderBy(*order).limit(TRAIN_ROWS)
              .unionByName(given.where("_toxic = 0").orderBy(*order).limit(TRAIN_ROWS)))
    rows = (docs.select(key, text).where(F.char_length(F.coalesce(F.col(text), F.lit(""))) <= TRAIN_CHARS)
            .join(F.broadcast(chosen), key).limit(2 * TRAIN_ROWS).collect())
    rows.sort(key=lambda r: (str(r[key]), r[text] or ""))
    return train([r[text] for r in rows], [r["_toxic"] for r in rows])


def _scores(model: ToxicityModel, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Words keep their score between documents until too many are held."""
    known: dict[bytes, float] = {}
    for batch in batches:
        texts, pulls = list(batch), []
        while len(pulls) < len(texts):
            chunk, size = [], 0
            while size < CHUNK_CHARS and len(pulls) + len(chunk) < len(texts):
                text = texts[len(pulls) + len(chunk)] or ""
                chunk.append(words_of(text))
                size += len(text)
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list(set().union(*chunk) - known.keys())
            known.update(zip(new, model.word_scores(new).tolist()))
            pulls += [sum(map(known.__getitem__, words)) / max(len(words), 1) for words in chunk]
        yield pd.Series(model.probability(np.array(pulls)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the column ``score``: how likely each whole text is toxic, 0 to 1.

    NULL, empty and wordless texts get the score of a text whose words say nothing. An input
    column named like ``score`` is replaced. Documents are never shuffled.
    """
    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _scores(model, texts)

    return docs.withColumn(score, scored(F.col(text)))

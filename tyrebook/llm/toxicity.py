"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the stems of its longer words.  Besides
a weight for each term the machine has a short vector for each, and the dot
products of these vectors score pairs of terms: a word that is harmless alone
can count next to another one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.llm.labelled import sample_per_label

BITS = 20
FACTORS = 4
#: A stem has so many characters, and its word at least one more.
STEMS = (4, 5, 6, 7)
#: Terms in fewer sampled documents have no weight; of the others, only so many that tell most about the label have one.
LEAST_DOCUMENTS = 4
KEPT_TERMS = 1000
CACHED_WORDS = 300_000
_WORD = re.compile(r"[^\W_]+")


class _Terms(dict):
    """Word -> packed hashed terms."""

    def __missing__(self, word: str) -> bytes:
        terms = [word, *(f"{word[:n]}+" for n in STEMS if len(word) > n)]
        packed = np.array([xxhash.xxh3_64_intdigest(t) >> 64 - BITS for t in terms], np.uint32).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = packed
        return packed


_TERMS = _Terms()


def terms_of(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a whole text."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.frombuffer(b"".join(map(_TERMS.__getitem__, words)), np.uint32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> dict:
    """A model from at most ``per_label`` toxic and as many clean labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out).
    Without both kinds of label every text gets the share of toxic ones, or 0.
    """
    chosen = sample_per_label(labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic"),
                              "toxic", per_label)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([terms_of(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())],
                ["toxic", "terms"])

    # The sample has at most two times per_label rows, so it can go to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
            .mapInArrow(terms, "toxic int, terms binary").collect())
    rows.sort(key=lambda r: (r.toxic, bytes(r.terms)))
    return train([np.frombuffer(r.terms, np.uint32) for r in rows], np.array([r.toxic for r in rows], np.float32))


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 20, batch: int = 64, rate: float = 0.02,
          decay: float = 2e-4, seed: int = 7) -> dict:
    """Fits the machine by AdaGrad on the logistic loss."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return {"terms": np.array([], np.uint32), "weights": np.zeros((1, 1 + FACTORS), np.float32), "bias": None, "share": share}
    known = telling_terms(texts, toxic)
    rng = np.random.default_rng(seed)
    weights = np.zeros((len(known) + 1, 1 + FACTORS), np.float32)
    weights[:-1, 1:] = rng.normal(0, 0.01, (len(known), FACTORS))
    squares, bias, bias_squares = np.full_like(weights, 1e-3), 0.0, 1e-3
    rows = [_places(t, known) for t in texts]
    evenly = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for first in range(0, len(order), batch):
            own = order[first:first + batch]
            places = np.concatenate([rows[i] for i in own])
            text = np.repeat(np.arange(len(own)), [len(rows[i]) for i in own])
            scale = _scale(np.bincount(text, minlength=len(own)))
            raw, sums = _raw(weights[places], text, len(own), scale)
            error = ((1 / (1 + np.exp(-(raw + bias))) - toxic[own]) * evenly[own]).astype(np.float32)
            step = np.empty((len(places), 1 + FACTORS), np.float32)
            step[:, 0] = (error * scale)[text]
            step[:, 1:] = (error * scale ** 2)[text, None] * (sums[text] - weights[places, 1:])
            used, at = np.unique(places, return_inverse=True)
            slope = np.stack([np.bincount(at, step[:, k], len(used)) for k in range(1 + FACTORS)], axis=1)
            slope = slope / len(own) + decay * weights[used]
            squares[used] += slope ** 2
            weights[used] -= rate * slope / np.sqrt(squares[used])
            bias_squares += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(bias_squares)
    weights[-1] = 0
    return {"terms": known, "weights": weights, "bias": float(bias), "share": share}


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms whose presence depends most on the label, by the chi-squared statistic."""
    known, at, held = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    in_toxic = np.bincount(at, np.repeat(toxic, [len(t) for t in texts]), len(known))
    expected = held * toxic.mean()
    spread = expected * (1 - toxic.mean()) * (1 - held / len(texts))
    score = (in_toxic - expected) ** 2 / np.maximum(spread, 1e-9)
    score[held < min(LEAST_DOCUMENTS, len(texts))] = -1
    best = np.argsort(-score, kind="stable")[:KEPT_TERMS]
    return np.sort(known[best[score[best] >= 0]])


def _places(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of a text's terms among the known ones; others are left out."""
    at = np.searchsorted(known, terms)
    at[at == len(known)] = 0
    return at[known[at] == terms] if len(known) else at[:0]


def _scale(counts: np.ndarray) -> np.ndarray:
    return (1 / np.maximum(counts, 1) ** 0.25).astype(np.float32)


def _raw(weights: np.ndarray, text: np.ndarray, count: int, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linear and pairwise score of each text, and the sums of its terms' vectors."""
    sums = np.stack([np.bincount(text, weights[:, k], count) for k in range(weights.shape[1])], axis=1)
    squares = np.bincount(text, (weights[:, 1:] ** 2).sum(axis=1), count)
    pairs = ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
    return sums[:, 0] * scale + pairs * scale ** 2, sums[:, 1:].astype(np.float32)


def toxicity(texts: list[str | None], model: dict) -> np.ndarray:
    """Scores from 0 to 1; null and empty texts are scored by the bias alone."""
    if model["bias"] is None:
        return np.full(len(texts), model["share"])
    rows = [_places(terms_of(t), model["terms"]) for t in texts]
    counts = np.array([len(r) for r in rows])
    text = np.repeat(np.arange(len(rows)), counts)
    raw, _ = _raw(model["weights"][np.concatenate(rows)], text, len(rows), _scale(counts))
    return 1 / (1 + np.exp(-(raw + model["bias"])))


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5) for every row; only texts are read."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # at most 2**BITS terms

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = toxicity(part.column(1).to_pylist(), sent.value)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "score": found,
                                                  "predicted": pa.array((found >= 0.5).astype(np.int32))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")

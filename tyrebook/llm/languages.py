"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its hashed byte trigrams.  Each
language has several centroids, found by spherical k-means, since one language
can hold quite different kinds of text.  A text gets the language of the
centroid with the highest cosine, and is marked as rejected if even that one
is far away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.llm.labelled import sample_per_label
from tyrebook.llm.storage import stored

SIZE = 1 << 13
#: ASCII letters in lower case, bytes of other letters unchanged, anything else a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: A prediction under this cosine is marked as rejected.
LEAST_COSINE = 0.1
UNKNOWN = "und"


def trigram_counts(text: str) -> np.ndarray:
    """Damped counts of a whole text's hashed byte trigrams."""
    values = np.frombuffer(b" " + text.encode().translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    grams = (values[:-2] * np.uint32(0x9E3779B1) + values[1:-1] * np.uint32(0x85EBCA6B)
             + values[2:] * np.uint32(0xC2B2AE35))
    return np.log1p(np.bincount(grams >> np.uint32(19), minlength=SIZE)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def _centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors that lie far from those chosen before."""
    chosen = [_unit(vectors.mean(axis=0))]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    middle = np.array(chosen)
    for _ in range(rounds):
        own = (vectors @ middle.T).argmax(axis=1)
        middle = np.array([_unit(vectors[own == k].mean(axis=0)) if (own == k).any() else middle[k]
                           for k in range(len(middle))])
    return middle


def fit_languages(docs: DataFrame, per_language: int = 500, centroids: int = 4) -> dict:
    """Centroids from the ``lang`` and ``text`` of at most ``per_language`` documents of each language.

    Rows without an id, a language or a letter are left out.  Without any usable row the
    model has no centroid and predicts ``und`` everywhere.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    chosen = sample_per_label(usable.select("doc_id", "lang"), "lang", per_language).select("doc_id")
    # The chosen ids are at most per_language for each language, so they can go to every task.
    sample = stored(usable.join(F.broadcast(chosen), "doc_id", "left_semi"), "language-sample")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(SIZE, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                held += trigram_counts(text.as_py()) > 0
                total += 1
        if total:
            yield pa.RecordBatch.from_pydict({"gram": np.arange(-1, SIZE), "texts": np.append(total, held)})

    found = {r.gram: r.texts for r in sample.select("text").mapInArrow(spread, "gram long, texts long")
             .groupBy("gram").agg(F.sum("texts").alias("texts")).collect()}
    weights = np.array([np.log((1 + found.get(-1, 0)) / (1 + found.get(g, 0))) + 0.1 for g in range(SIZE)], np.float32)

    def cluster(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(np.array([trigram_counts(t) for t in rows["text"]]) * weights)
        return pd.DataFrame({"lang": key[0], "centroid": [c.astype("<f4").tobytes() for c in _centroids(vectors, centroids)]})

    rows = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.centroid)))
    return {"weights": weights, "langs": [r.lang for r in rows],
            "centroids": np.array([np.frombuffer(r.centroid, "<f4") for r in rows]).reshape(-1, SIZE)}


def predict_languages(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` for every row.

    Texts that are null or have no letter get ``und`` and score 0.  Only the
    text is read; ids may be null or repeat.
    """
    weights, langs = model["weights"], np.array([*model["langs"], UNKNOWN], object)
    centroids = model["centroids"].T.copy()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                best, score = np.full(part.num_rows, len(langs) - 1), np.zeros(part.num_rows)
                texts = [t or "" for t in part.column(1).to_pylist()]
                known = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
                if known and len(langs) > 1:
                    cosines = _unit(np.array([trigram_counts(texts[i]) for i in known]) * weights) @ centroids
                    best[known], score[known] = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "lang_pred": pa.array(langs[best], pa.string()), "score": score,
                    "rejected": score < LEAST_COSINE})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")

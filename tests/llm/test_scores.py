"""Toxicity and language scores against loops that follow their formulas term by term."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tyrebook.llm import languages, toxicity

# made-up texts
TEXTS = ["You are a walnut, you people!", "a calm and useful remark about gardens", "people", "", None, "Été à Paris, été à Rome",
         "der Hund und die Katze", "gardens gardens people remark"]


def plain_terms(text):
    words = set(re.findall(r"[^\W_]+", (text or "").lower()))
    terms = words | {w[:n] + "+" for w in words for n in (4, 5, 6, 7) if len(w) > n}
    return {xxhash.xxh3_64_intdigest(t) >> 44 for t in terms}


def test_toxicity_sums_terms_and_pairs_of_terms():
    draw = np.random.default_rng(3)
    known = np.array(sorted(set().union(*map(plain_terms, TEXTS[:3] + TEXTS[6:]))), np.uint32)
    weights = draw.normal(0, 1, (len(known) + 1, 1 + toxicity.FACTORS)).astype(np.float32)
    weights[-1] = 0
    found = toxicity.toxicity(TEXTS, {"terms": known, "weights": weights, "bias": -0.3, "share": 0.5})
    row = {int(term): weights[i] for i, term in enumerate(known)}
    for text, score in zip(TEXTS, found):
        own = [row[t] for t in plain_terms(text) if t in row]
        size = max(len(own), 1) ** -0.25
        raw = -0.3 + size * sum(float(r[0]) for r in own)
        raw += size ** 2 * sum(float(np.dot(a[1:], b[1:])) for a, b in combinations(own, 2))
        assert score == pytest.approx(1 / (1 + math.exp(-raw)), abs=1e-4)


def test_a_pair_of_harmless_words_can_be_toxic():
    texts = ["red stone", "blue stone", "red water", "blue water"] * 60
    toxic = np.array([1, 0, 0, 1] * 60, np.float32)
    model = toxicity.train([toxicity.terms_of(t) for t in texts], toxic, epochs=200)
    assert ((toxicity.toxicity(texts[:4], model) >= 0.5) == toxic[:4]).all()


def plain_vector(text, weights):
    letters = [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in f" {text} ".encode()]
    grams = Counter((a * 0x9E3779B1 + b * 0x85EBCA6B + c * 0xC2B2AE35) % 2 ** 32 >> 19
                    for a, b, c in zip(letters, letters[1:], letters[2:]))
    return {g: math.log1p(n) * float(weights[g]) for g, n in grams.items()}


def test_language_is_that_of_the_nearest_centroid(spark):
    draw = np.random.default_rng(4)
    weights = draw.uniform(0.1, 3, languages.SIZE).astype(np.float32)
    centroids = draw.uniform(0, 1, (6, languages.SIZE)).astype(np.float32)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    langs = ["de", "de", "en", "en", "fr", "fr"]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in languages.predict_languages(docs, {"weights": weights, "centroids": centroids, "langs": langs}).collect()}
    for i, text in enumerate(TEXTS):
        if not text:
            assert (found[i].lang_pred, found[i].score) == ("und", 0)
            continue
        vector = plain_vector(text, weights)
        length = math.sqrt(sum(v * v for v in vector.values()))
        cosines = [sum(v * float(c[g]) for g, v in vector.items()) / length for c in centroids]
        assert found[i].lang_pred == langs[int(np.argmax(cosines))]
        assert found[i].score == pytest.approx(max(cosines), abs=1e-4)

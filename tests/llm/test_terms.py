"""Search, n-gram similarity and phrases against plain versions over small tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tyrebook.llm import jaccard, phrases, search
from tyrebook.llm.words import in_pieces, text_hashes

TABLE = "doc_id long, text string, lang string, source string, score string, rank int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def made_up(spark):
    """Made up for the test: random texts, copies, edited copies, and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "straße", "is", "THE", "the", "x\x00y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.randint(1, 90))) for _ in range(150)]
    texts += [t.replace("w1 ", "w1, ").replace("w3 ", "w3\t w2\n") for t in texts[:60]]
    for text in texts[:40]:  # chains of small edits
        for _ in range(4):
            edited = text.split(" ")
            edited[draw.randrange(len(edited))] = draw.choice(words)
            text = " ".join(edited)
            texts.append(text)
    texts += texts[:30] + [None, "", " \n\t", "?!", "w1", "w1", "w1 w2", "a" * 200_000, "long tail " * 60_000]
    rows = [(i + 3, t, draw.choice(["en", "de", None]), "s", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TABLE).repartition(5), [(r[0], r[1], r[2]) for r in rows]


def test_words_are_hashed_alike_in_any_piece():
    data = b"ab cd\tab " + b"x" * 5000 + b"\n ab  cd" * 700
    assert b"".join(in_pieces(data, size=64)) == data
    hashes = text_hashes(data)
    numbers = {}
    assert [numbers.setdefault(h, len(numbers)) for h in hashes.tolist()] == [
        (names := {b"ab": 0, b"cd": 1})[w] if w in (b"ab", b"cd") else 2 for w in data.split()]
    assert len(text_hashes(b"")) == len(text_hashes(b" \n")) == 0


def plain_search(docs, items, k):
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(d, Counter(term.findall(lowered(t)))) for d, t, _ in docs]
    n, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        found = []
        for doc, counts in held:
            norm = 50 + (50 * sum(counts.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) *
                        ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 20 * norm))
                        for t in set(term.findall(lowered(text))) if t in counts)
            found += [(-score, doc)] if score > 0 else []
        out |= {(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark, made_up):
    docs, rows = made_up
    items = [(1, "w0 w1 THE w40 Été"), (2, "w3"), (3, None), (4, "nowhere"), (5, " ".join(f"w{i}" for i in range(60))),
             (6, "w0 w1 w2 w3 w4 w5"), (7, "tail, LONG")]
    index = search.SearchIndex(docs, paired=12)
    found = index.search(spark.createDataFrame(items, "item_id long, text string"), 9)
    assert {tuple(r) for r in found.collect()} == plain_search(rows, items, 9)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_pair_bounds_hold_and_skip_documents():
    docs = [f"common usual {'rare ' * (i == 7)}{'usual ' * (i % 5)}" for i in range(200)]
    row = search._block(list(range(200)), [d.encode() for d in docs])
    held, words = row.column("held")[0].as_py(), row.column("words")[0].as_py()
    names, weights = ["common", "rare", "usual"], np.array([5, 900, 4])
    built = next(search._with_bounds(held, words, ["common", "usual"], [5, 4])(iter([row.drop_columns(["held", "words"])])))
    block = search._Block(next(search._rows([built])), search.pa.array(names), weights, {0: 0, 2: 1}, 2)
    everything, scores = block.scores([0, 1, 2], 0)
    assert len(everything) == 200
    bounds = sum(b for b, _ in block.units([0, 1, 2]))
    assert all(bounds[d // search.RUN] >= s for d, s in zip(everything, scores))
    best, top = block.scores([0, 1, 2], int(scores.max()))
    assert best.tolist() == [7] and top.tolist() == [scores.max()]


def plain_groups(rows, words, percent):
    sets = {}
    for doc, text, _ in rows:
        own = lowered(text).encode().split()
        sets[doc] = {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    group = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {(d, len(s), group[d]) for d, s in sets.items()}


@pytest.mark.parametrize("percent, part_size", [(90, 1000), (80, 3)])
def test_similar_sets_equal_comparing_all(made_up, percent, part_size):
    docs, rows = made_up
    found = [tuple(r) for r in jaccard.similar_sets(docs, 3, percent, part_size).collect()]
    assert len(found) == len(rows)
    assert set(found) == plain_groups(rows, 3, percent)


def test_crowd_of_edited_copies_in_small_parts(spark):
    # made up: one text with two words changed in each copy, and one unlike text
    words = [f"t{i}" for i in range(80)]
    texts = [" ".join(words[:i] + ["new"] + words[i + 1:j] + ["other"] + words[j + 1:])
             for i in range(0, 38, 3) for j in range(41, 79, 4)] + ["something else altogether here"]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    found = jaccard.similar_sets(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 3, 90, 7)
    assert {tuple(r) for r in found.collect()} == plain_groups(rows, 3, 90)


def plain_phrases(rows, longest, threshold, covered, best):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    out = set()
    for lang, held in counts.items():
        frequent = {p: a for p, a in held.items() if len(p) > 1 and a >= threshold}
        around = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], a)
        found = []
        for p, a in frequent.items():
            if not around[p] or 100 * around[p] < covered * a:
                score, _, left, right = min((1_000_000 * a * a // (held[p[:k]] * held[p[k:]]), k, held[p[:k]], held[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)}
    return out


@pytest.mark.parametrize("longest, threshold, best", [(3, 10, 2000), (4, 3, 25)])
def test_collocations_equal_counting_everything(made_up, longest, threshold, best):
    docs, rows = made_up
    found = [tuple(r) for r in phrases.collocations(docs, longest, threshold, 50, best).collect()]
    want = plain_phrases(rows, longest, threshold, 50, best)
    assert len(found) == len(want) > 20 and set(found) == want


def test_phrases_hold_their_words_as_written(spark):
    # made up: odd blanks, signs that only look like blanks, and missing texts and languages
    texts = [("a  b\t c", "en"), ("A b c\r\na b", "en"), ("a\u00a0b \x1cc\x85", "en"), ("a b", None), ("", "en"), (None, None)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    found = {(r["lang"], r["size"], r["phrase"]): r["count"] for r in phrases.frequent_phrases(docs, 3, 1).collect()}
    assert found == {
        ("en", 0, ""): 10, ("en", 1, "a"): 3, ("en", 1, "b"): 3, ("en", 1, "c"): 2, ("en", 2, "a b"): 3, ("en", 2, "b c"): 2,
        ("en", 3, "a b c"): 2, ("en", 1, "a\u00a0b"): 1, ("en", 1, "\x1cc\x85"): 1, ("en", 2, "a\u00a0b \x1cc\x85"): 1,
        ("und", 0, ""): 2, ("und", 1, "a"): 1, ("und", 1, "b"): 1, ("und", 2, "a b"): 1}


def test_phrase_texts_are_joined_in_bulk():
    grams = phrases.Grams("en", b"a  b\nlong " + b"x" * 200_000 + b" c", 2)
    assert grams.texts().to_pylist() == [b"a", b"b", b"long", b"x" * 200_000, b"c"]
    assert len(grams.texts()) == len(grams.words)


def test_summaries_keep_every_frequent_value_in_bounded_room():
    draw = np.random.default_rng(3)
    values = np.concatenate([np.repeat(np.arange(30), 40), draw.integers(100, 100_000, 8000)]).astype(np.uint32)
    draw.shuffle(values)
    capacity = len(values) // 40 + 1
    held, counts, taken = np.array([], np.uint32), np.array([], np.int64), 0
    for part in np.array_split(values, 50):
        held, counts, less = phrases.merge_summaries(np.concatenate((held, part)), np.concatenate(
            (counts, np.ones(len(part), np.int64))), capacity)
        taken += less
        assert len(held) <= capacity
    passed = dict(zip(held.tolist(), (counts + taken).tolist()))
    assert taken < 40 and all(passed.get(v, 0) >= 40 for v in range(30))


def test_empty_tables(spark):
    none = spark.createDataFrame([], TABLE)
    items = spark.createDataFrame([(1, "any")], "item_id long, text string")
    assert search.SearchIndex(none).search(items).count() == 0
    assert jaccard.similar_sets(none).count() == 0
    assert phrases.collocations(none).count() == 0

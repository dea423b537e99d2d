"""Training documents that hold benchmark items, also edited or paraphrased ones.

Smith-Waterman alignment scores how much of an item is in a document.  A passage
that reaches the least score keeps at least a known number of the item's word
pairs, however its edits are spread.  So it has one of the seeds, which are all
the item's pairs but the most frequent ones of the corpus, one fewer than that
number; documents without a seed need no alignment, and none is lost by it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 2
#: Least alignment score for each of the item's words: 1 is a whole copy, and an edited word costs 2.
LEAST_SCORE = 0.5
#: Least alignment score of any item that has so many words; a shorter one must be there whole.
LEAST_WORDS = 3
#: Items are taken in blocks of about so many words, each small enough to go to every task.
BLOCK_WORDS = 2_000_000
#: ASCII letters, digits and bytes of other characters unchanged, marks as blanks.
PLAIN = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))

MATCH = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                   ("start", pa.int32()), ("stop", pa.int32())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").casefold().encode().translate(PLAIN).split()


def grams(words: list[bytes]) -> Iterator[tuple[bytes, ...]]:
    """Word n-grams; a shorter text is one gram."""
    return zip(*(islice(words, i, None) for i in range(min(GRAM, len(words)))))


def align(item: list[bytes], passage: list[bytes]) -> tuple[int, int]:
    """Best local alignment (1 for an equal word, -1 for another, a missing or an added one):
    its score and the place in ``passage`` after its last word."""
    ids: dict[bytes, int] = {}
    a, b = (np.array([ids.setdefault(w, len(ids)) for w in words]) for words in (item, passage))
    steps = np.arange(1, len(b) + 1)
    above, best, stop = np.zeros(len(b) + 1, np.int64), 0, 0
    for word in a:
        row = np.maximum(above[:-1] + np.where(b == word, 1, -1), np.maximum(above[1:] - 1, 0))
        above[1:] = np.maximum.accumulate(row + steps) - steps  # words added to the passage
        top = int(above.argmax())
        if above[top] > best:
            best, stop = int(above[top]), top
    return best, stop


def least_score(size: int) -> int:
    """Least alignment score at which an item of so many words counts as held."""
    return max(ceil(LEAST_SCORE * size), min(size, LEAST_WORDS))


def least_grams(size: int) -> int:
    """So many of an item's word pairs are whole in any passage that reaches the least score.

    Each edit costs a point and splits the equal words once, and every unbroken
    run of them has one pair fewer than words.
    """
    return max(1, least_score(size) - 1)


def _regions(hits: list[int], size: int) -> Iterator[tuple[int, int]]:
    """Places in a text where an item of ``size`` words may be, from the sorted places of its pairs."""
    more, reach = least_grams(size) - 1, 2 * size - least_score(size)  # the longest passage with the least score
    low = high = None
    for first, last in zip(hits, hits[more:]):
        if last - first < reach:
            begin = max(0, last + min(GRAM, size) - reach)
            if high is not None and begin > high:
                yield low, high
                low = None
            low, high = begin if low is None else low, first + reach
    if high is not None:
        yield low, high


def _matches(words: list[bytes], seeds: dict, items: dict[int, list[bytes]],
             alone: dict[bytes, list[int]]) -> Iterator[tuple[int, float, int, int]]:
    """Each item found in a text: its id, score and the words it covers.  ``alone`` has the items of one word."""
    for word in alone.keys() & set(words):
        at = words.index(word)
        yield from ((item, 1.0, at, at + 1) for item in alone[word])
    held = set(grams(words))
    places = None
    for item in {item for gram in seeds.keys() & held for item in seeds[gram]}:
        size = len(items[item])
        own = set(grams(items[item]))
        if len(own - held) > max(1, size - GRAM + 1) - least_grams(size):
            continue
        if places is None:
            places = defaultdict(list)
            for i, gram in enumerate(grams(words)):
                places[gram].append(i)
        best = (0, 0, 0)
        for low, high in _regions(sorted(i for gram in own & held for i in places[gram]), size):
            score, stop = align(items[item], words[low:high])
            best = max(best, (score, max(low, low + stop - size), low + stop))
        if best[0] >= least_score(size):
            yield item, best[0] / size, best[1], best[2]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and the words ``start`` to ``stop`` of the best place, for each
    benchmark item that a document holds.

    Letters are compared without case, marks are ignored.  An item of one word
    is held by every text that has the word.  Items without a
    word, an id or text match nothing; neither do null and empty documents.
    Rows that repeat with one id and text give equal rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = wanted.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = size // BLOCK_WORDS + 1
    found = spark.createDataFrame([], "doc_id long, item_id long, score double, start int, stop int")
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()
        numbered = dict(enumerate((r.item_id, words_of(r.text)) for r in rows))
        found = found.unionByName(_held(texts, {n: x for n, x in numbered.items() if x[1]}))
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "start", "stop")).alias("best")).select(
        "doc_id", "item_id", "best.*") if blocks > 1 else found


def _held(texts: DataFrame, items: dict[int, tuple[int, list[bytes]]]) -> DataFrame:
    """The matches of one block of items."""
    all_grams = sorted({g for _, words in items.values() for g in grams(words)})
    numbers = texts.sparkSession.sparkContext.broadcast({g: n for n, g in enumerate(all_grams)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(numbers.value), np.int64)
        for batch in batches:
            for text in batch.column(0):
                own = numbers.value.keys() & set(grams(words_of(text.as_py())))
                held[[numbers.value[g] for g in own]] += 1
        there = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"gram": there, "texts": held[there]})

    counted = {r.gram: r.texts for r in texts.select("text").mapInArrow(count, "gram long, texts long")
               .groupBy("gram").agg(F.sum("texts").alias("texts")).collect()}  # one row for each n-gram of the items
    seeds, alone = defaultdict(list), defaultdict(list)
    for item, (_, words) in items.items():
        if len(words) == 1:
            alone[words[0]].append(item)
            continue
        ranked = sorted(grams(words), key=lambda g: counted.get(numbers.value[g], 0))
        for gram in set(ranked[:len(ranked) + 1 - least_grams(len(words))]):
            seeds[gram].append(item)
    sent = texts.sparkSession.sparkContext.broadcast((dict(seeds), {n: w for n, (_, w) in items.items()}, dict(alone),
                                                      {n: i for n, (i, _) in items.items()}))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, words, alone, ids = sent.value
        for batch in batches:
            best: dict[tuple, tuple] = {}
            for row, text in enumerate(batch.column(1)):
                for item, *place in _matches(words_of(text.as_py()), seeds, words, alone):
                    best[row, ids[item]] = max(best.get((row, ids[item]), (0.0, 0, 0)), tuple(place))
            yield pa.RecordBatch.from_pylist([
                {"doc_id": batch.column(0)[row].as_py(), "item_id": item, "score": score, "start": start, "stop": stop}
                for (row, item), (score, start, stop) in best.items()], MATCH)

    return texts.mapInArrow(match, "doc_id long, item_id long, score double, start int, stop int")

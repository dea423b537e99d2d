"""Word sequences that occur together more often than their parts would by chance.

The first pass finds which n-grams can be frequent at all.  Each task counts
n-grams in bounded pieces, and every hash partition merges what it gets into
one Misra-Gries summary.  A summary holds more counters than its partition's
mass divided by the threshold, so no frequent n-gram drops out.  The survivors
set bits in a filter of fixed size, in which every partition owns a slice.
The second pass counts, by their text, the n-grams that the filter lets pass:
what it lets pass in error costs a row and is dropped by its exact count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.llm.storage import stored
from tyrebook.llm.words import in_pieces, mixed, word_hashes
from tyrebook.operators.topk import top_k_per_group

#: No phrase goes across one of these.
MARKS = b".,;:!?\n\v\f\r"
_LINES = bytes.maketrans(MARKS + b"\t", b"\n" * len(MARKS) + b" ")
UNKNOWN = "und"
#: Bytes of text whose n-grams are counted together in a task.
TEXT_AT_ONCE = 4 << 20
#: Bytes of the corpus for each hash partition, at most.
PARTITION_BYTES = 64 << 20
FILTER_BYTES = 16 << 20
SUMMARY = pa.schema([("part", pa.int32()), ("filled", pa.int32()), ("mass", pa.int64()),
                     ("hashes", pa.binary()), ("counts", pa.binary())])
COUNTED = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("count", pa.int64())])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Lower-cased texts of one language, joined up to a bounded size, with line ends for all marks."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode()
            held[lang].append(data)
            size += len(data)
            if size >= TEXT_AT_ONCE:
                yield from ((k, b"\n".join(v).lower().translate(_LINES)) for k, v in held.items())
                held.clear()
                size = 0
    yield from ((k, b"\n".join(v).lower().translate(_LINES)) for k, v in held.items())


class Grams:
    """The n-grams of a text: their hashes and places, for each number of words."""

    def __init__(self, lang: str, data: bytes, longest: int):
        self.data, found, at = data, [], 0
        for piece in in_pieces(data, b" \n"):
            hashes, starts, _ = word_hashes(piece, b" \n")
            found.append((hashes, starts + at))
            at += len(piece)
        self.words, starts = map(np.concatenate, zip(*found))
        line = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)
        self.hashes: dict[int, np.ndarray] = {}
        self.places: dict[int, np.ndarray] = {}
        value = self.words ^ mixed(word_hashes(b"%d:" % longest + lang.encode(), b"")[0])
        for size in range(1, longest + 1):
            if size > 1:
                value = mixed(value[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[size - 1:])
            whole = np.flatnonzero(line[size - 1:] == line[:len(line) - size + 1])
            self.hashes[size], self.places[size] = value[whole], whole

    def texts(self) -> pa.BinaryArray:
        """The text of every word, from which phrases are joined in bulk."""
        return pa.concat_arrays([pa.array(piece.split(), pa.binary()) for piece in in_pieces(self.data, b" \n")])


def _places(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Hash partition in the upper half, place inside it in the lower half."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return (part << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def merge_summaries(values: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Adds up equal values and keeps at most ``capacity`` of them, as Misra-Gries summaries merge.

    Returns the values, their counts and what was taken from every count.
    """
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.array([], int)
    values, counts = values[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(values) <= capacity:
        return values, counts, 0
    taken = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    kept = counts > taken
    return values[kept], counts[kept] - taken, taken


def _summaries(longest: int, threshold: int, parts: int):
    """Texts -> for each piece and hash partition, the n-grams' places and counts.

    A count goes no higher than the threshold: that is enough to pass, and
    keeps the mass that a very common n-gram adds small.
    """
    kind = np.min_scalar_type(threshold)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _texts(batches):
            grams = Grams(lang, data, longest)
            values, counts = np.unique(_places(np.concatenate(list(grams.hashes.values())), parts), return_counts=True)
            counts = np.minimum(counts, threshold)
            own = (values >> np.uint64(32)).astype(np.int32)
            edges = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1, [len(own)])) if len(own) else [0]
            hashes, small = values.astype(np.uint32), counts.astype(kind)
            rows = [(int(own[a]), int(counts[a:b].sum()), hashes[a:b].tobytes(), small[a:b].tobytes())
                    for a, b in zip(edges[:-1], edges[1:])]
            part, mass, told, times = zip(*rows) if rows else ((), (), (), ())
            none = [None] * len(part)
            # The masses come first in their partition, so that the summary's capacity is known before it fills.
            for filled, columns in ((0, (mass, none, none)), (1, (none, told, times))):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                    (part, [filled] * len(part), *columns), SUMMARY)], schema=SUMMARY)

    return summarise


def _survivors(threshold: int, parts: int):
    """Summaries sorted by partition -> each partition's slice of the filter."""
    kind = np.min_scalar_type(threshold)
    size = FILTER_BYTES // parts

    def bits(values: np.ndarray, counts: np.ndarray, taken: int) -> bytes:
        slice_ = np.zeros(size, np.uint8)
        passed = values[counts + taken >= threshold].astype(np.uint64)
        at = (passed * np.uint64(size * 8)) >> np.uint64(32)
        np.bitwise_or.at(slice_, (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, (at & np.uint64(7)).astype(np.uint8), dtype=np.uint8))
        return slice_.tobytes()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, taken = None, 0, 0
        values, counts = np.array([], np.uint32), np.array([], np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        n_waiting = 0

        def merged() -> tuple[np.ndarray, np.ndarray, int]:
            found = merge_summaries(np.concatenate([values, *(v for v, _ in waiting)]),
                                    np.concatenate([counts, *(c for _, c in waiting)]), mass // threshold + 1)
            return *found[:2], taken + found[2]

        def sliced() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [bits(*merged())]})

        for batch in batches:
            for own, _, more, hashes, times in zip(*(c.to_pylist() for c in batch.columns)):
                if own != part:
                    if part is not None:
                        yield sliced()
                    part, mass, taken, values, counts, waiting, n_waiting = own, 0, 0, values[:0], counts[:0], [], 0
                if hashes is None:
                    mass += more
                    continue
                waiting.append((np.frombuffer(hashes, np.uint32), np.frombuffer(times, kind).astype(np.int64)))
                n_waiting += len(waiting[-1][0])
                if n_waiting > max(mass // threshold, 1_000_000):
                    values, counts, taken = merged()
                    waiting, n_waiting = [], 0
        if part is not None:
            yield sliced()

    return merge


def _counts(lang: str, size: int, phrases: pa.BinaryArray, times: Sequence[int]) -> pa.RecordBatch:
    rows = len(phrases)
    return pa.RecordBatch.from_arrays([pa.repeat(lang, rows), pa.repeat(pa.scalar(size, pa.int32()), rows),
                                       phrases.cast(pa.string()), pa.array(times, pa.int64())], schema=COUNTED)


def _counted(longest: int, parts: int, shared):
    """Texts -> counts of the n-grams that the filter lets pass; size 0 counts all words."""
    size = FILTER_BYTES // parts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for lang, data in _texts(batches):
            grams = Grams(lang, data, longest)
            texts = grams.texts()
            yield _counts(lang, 0, pa.array([b""]), [len(grams.words)])
            for n, hashes in grams.hashes.items():
                place = _places(hashes, parts)
                at = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(size * 8)) >> np.uint64(32)
                byte = bits[((place >> np.uint64(32)) * np.uint64(size) + (at >> np.uint64(3))).astype(np.int64)]
                passed = np.flatnonzero((byte >> (at & np.uint64(7)).astype(np.uint8)) & 1)
                _, first, times = np.unique(hashes[passed], return_index=True, return_counts=True)
                places = grams.places[n][passed[first]]
                words = [texts.take(pa.array(places + i)) for i in range(n)]
                yield _counts(lang, n, pc.binary_join_element_wise(*words, b" "), times)

    return count


def frequent_phrases(docs: DataFrame, longest: int = 3, threshold: int = 10) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and exact ``count`` of all n-grams of 1 to ``longest`` words that
    occur ``threshold`` times or more in a language; the row of size 0 counts all of its words.

    A-Z are lower-cased, words end at spaces and tabs, and no phrase goes
    across a mark or line end.  Null texts are empty, and a null ``lang`` is
    ``und``.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-corpus_bytes // PARTITION_BYTES))
    slices = (texts.mapInArrow(_summaries(longest, threshold, parts),
                               "part int, filled int, mass long, hashes binary, counts binary")
              .repartition(parts, "part").sortWithinPartitions("part", "filled")
              .mapInArrow(_survivors(threshold, parts), "part int, bits binary"))
    bits = bytearray(FILTER_BYTES)
    for part, own in slices.toLocalIterator():  # FILTER_BYTES in all, at any size of the corpus
        bits[part * len(own):(part + 1) * len(own)] = own
    shared = spark.sparkContext.broadcast(bytes(bits))
    return (texts.mapInArrow(_counted(longest, parts, shared), "lang string, size int, phrase string, count long")
            .groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= threshold) | (F.col("size") == 0)))


def _part(start: Column | int, size: Column | int) -> Column:
    """``size`` words of the phrase from the word at ``start`` (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def collocations(docs: DataFrame, longest: int = 3, threshold: int = 10, covered: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of every language.

    ``a`` is how often the phrase occurs.  Cut in two where that says least,
    its parts occur ``l`` and ``r`` times, and ``score`` is a million times
    ``a * a / (l * r)``, rounded down.  ``n`` counts the language's words.  A
    phrase goes if a longer frequent one around it occurs at least ``covered``
    percent as often.  Ranks go by score, then ``a``, then the phrase.
    Texts are read as :func:`frequent_phrases` does; a table without a
    frequent phrase gives no row.
    """
    counts = stored(frequent_phrases(docs, longest, threshold), "phrase-counts")
    phrases = counts.where("size >= 2").withColumnRenamed("count", "a")
    known = counts.where(F.col("size").between(1, longest - 1))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"),
                    _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # Decimals hold the products exactly; the score itself is a million at most.
    wide = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    scored = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * (wide["a"] * wide["a"]),
                               "below": wide["l"] * wide["r"]}).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (phrases.where("size > 2")
             .withColumn("width", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)))
             .select("lang", _part(F.col("start"), F.col("width")).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = (lowest.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True))))
    ranked = top_k_per_group(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    words = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

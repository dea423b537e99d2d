"""Removal of long passages that an earlier document already holds.

Every run of ``window`` words gets a Rabin-Karp hash.  Hashes travel in runs:
neighbouring windows that share the smallest hash of their half-length inner
windows go together as one row keyed by it, and equal windows always meet,
since their inner windows are equal too.  In each key the smallest document of
every window hash is found, and a document's repeated windows merge into
maximal removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WORDS_AT_ONCE = 1_000_000
RUN = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("size", pa.int32()),
                 ("hashes", pa.binary())])
INTERVAL = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Rabin-Karp hashes, modulo 2**64, of all windows of each length over hashed words."""
    powers = np.full(len(words), BASE)
    back = np.full(len(words), INVERSE)
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers), np.cumprod(back)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers)))
    return [_mixed((sums[n:] - sums[:-n]) * back[:len(words) - n + 1]) for n in lengths]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    size, done = values, 1
    while 2 * done <= width:
        size, done = np.minimum(size[:-done], size[done:]), 2 * done
    return np.minimum(size[:len(values) - width + 1], size[width - done:]) if done < width else size


def _runs(window: int):
    """Texts -> runs of windows.  Of equal runs in a batch only the first document's carries
    its hashes; the others are known to repeat and say so."""
    inner = (window + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in np.argsort(batch.column(0).to_numpy(), kind="stable").tolist():
                text = batch.column(1)[i].as_py()
                words = text.encode().split() if text else []
                if len(words) < window:
                    continue
                hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                whole, parts = window_hashes(hashed, (window, inner))
                keys = _least(parts, window - inner + 1)
                starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                held.append((batch.column(0)[i].as_py(), whole, keys[starts], starts))
                size += len(words)
                if size >= WORDS_AT_ONCE:
                    yield _combined(held)
                    held, size = [], 0
            if held:
                yield _combined(held)

    return run


def _combined(held: list[tuple]) -> pa.RecordBatch:
    counts = [len(starts) for *_, starts in held]
    docs = np.repeat(np.array([d for d, *_ in held], np.int64), counts)
    keys = np.concatenate([k for _, _, k, _ in held])
    starts = np.concatenate([s for *_, s in held])
    sizes = np.concatenate([np.diff(np.append(s, len(w))) for _, w, _, s in held])
    hashes = np.concatenate([w for _, w, *_ in held])
    edges = np.concatenate(([0], np.cumsum(sizes)))
    same = _mixed(np.add.reduceat(_mixed(hashes), edges[:-1]) + sizes.astype(np.uint64))
    _, first, at = np.unique(same, return_index=True, return_inverse=True)
    repeated = docs[first][at] < docs
    sent = np.repeat(~repeated, sizes)
    offsets = np.concatenate(([0], np.cumsum(np.where(repeated, 0, sizes) * 8))).astype(np.int32)
    blobs = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.tobytes()),
                                                            pa.py_buffer(hashes[sent].tobytes())])
    spread = np.where(repeated, _mixed(docs.view(np.uint64) + starts.astype(np.uint64)), keys)
    return pa.RecordBatch.from_arrays(
        [pa.array(spread.view(np.int64)), pa.array(docs), pa.array(starts.astype(np.int32)),
         pa.array(sizes.astype(np.int32)), blobs], schema=RUN)


def _intervals(docs: np.ndarray, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """Windows in order of document and start -> the word intervals they cover together."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + window)
    last = np.roll(new, -1)  # where the next window, or the first one after the end, is new
    return pa.RecordBatch.from_arrays([pa.array(docs[new]), pa.array(starts[new].astype(np.int32)),
                                       pa.array((starts[last] + window).astype(np.int32))], schema=INTERVAL)


def _repeats(window: int):
    """Runs sorted by key and document -> intervals of words that an earlier document has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the last key, which the next batch may go on with: its distinct windows and their first documents.
        open_key, seen, owners = None, np.array([], np.uint64), np.array([], np.int64)
        for batch in batches:
            keys, docs, starts, sizes = (batch.column(i).to_numpy() for i in range(4))
            told = pc.binary_length(batch.column(4)).to_numpy(zero_copy_only=False) == 0
            out_docs, out_starts = [np.repeat(docs[told], sizes[told])], [_each(starts[told], sizes[told])]
            shared = np.zeros(len(keys), bool)
            shared[1:] |= keys[1:] == keys[:-1]
            shared[:-1] |= keys[1:] == keys[:-1]
            shared |= (keys == keys[-1]) | (keys == open_key if open_key is not None else False)
            rows = np.flatnonzero(shared & ~told)
            if len(rows):
                hashes = np.concatenate([seen, *(np.frombuffer(batch.column(4)[i].as_buffer(), np.uint64)
                                                 for i in rows.tolist())])
                own = np.concatenate((owners, np.repeat(docs[rows], sizes[rows])))
                values, first, at = np.unique(hashes, return_index=True, return_inverse=True)
                again = (own[first][at] < own)[len(seen):]
                out_docs.append(own[len(seen):][again])
                out_starts.append(_each(starts[rows], sizes[rows])[again])
                of_last = np.repeat(keys[rows] == keys[-1], sizes[rows])
                keep = np.concatenate((np.full(len(seen), open_key == keys[-1]), of_last))[first]
                seen, owners = values[keep], own[first][keep]
            elif open_key != keys[-1]:
                seen, owners = seen[:0], owners[:0]
            open_key = keys[-1]
            yield _intervals(np.concatenate(out_docs), np.concatenate(out_starts), window)

    return find


def _each(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The window starts of runs: ``start``, ``start + 1``, ... for each."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


CLEANED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("removed", pa.list_(pa.list_(pa.int32()))), ("text", pa.string())])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            rows = []
            for doc_id, text, spans in zip(*(c.slice(first, 1000) for c in batch.columns)):
                words = (text.as_py() or "").encode().split()
                merged: list[list[int]] = []
                for span in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                    if merged and span["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["stop"])
                    else:
                        merged.append([span["start"], span["stop"]])
                kept, at = [], 0
                for start, stop in merged:
                    kept += words[at:start]
                    at = stop
                kept += words[at:]
                rows.append({"doc_id": doc_id.as_py(), "n_words": len(words), "n_removed": len(words) - len(kept),
                             "removed": merged, "text": b" ".join(kept).decode()})
            yield pa.RecordBatch.from_pylist(rows, CLEANED)


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, start, stop)``: word intervals covered by windows that also start in a document
    with a smaller doc_id.  Intervals of one document may overlap."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = texts.mapInArrow(_runs(window), "key long, doc_id long, start int, size int, hashes binary")
    return (runs.repartition("key").sortWithinPartitions("key", "doc_id")
            .mapInArrow(_repeats(window), "doc_id long, start int, stop int"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the passages of ``window`` or more words that an earlier one has.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (word intervals) and ``text`` (the kept
    words joined by single spaces).  Words end at ASCII white space and are compared unchanged.  A passage
    stays in the document with the smallest id, also where it repeats inside it; rows repeated with one id
    are one document and keep theirs.  Null texts have no word, and rows without an id lose none.
    """
    spans = repeated_passages(docs, window).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (texts.join(spans, texts.doc_id == spans.of, "left").select("doc_id", "text", "spans")
            .mapInArrow(_without, "doc_id long, n_words long, n_removed long, removed array<array<int>>, text string"))

"""Ranked lexical search with skipping by pair-bound MaxScore.

The corpus is indexed in blocks of documents, each one row: which terms occur
where, and how much each can add to a score.  For every pair of the most
frequent terms a block also has their intersection list: the runs of documents
that hold both, with the most that the two add together there.  A search takes
a block's terms from the largest bound down and stops reading whole lists when
what is left can lift no new document into the best ``k``.  Because two
frequent terms are seldom both at their best in one document, bounds of pairs
get there sooner than the sum of the terms' own maxima.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.llm.storage import stored
from tyrebook.llm.words import in_pieces, word_hashes
from tyrebook.operators.topk import top_k_per_group

#: All ASCII characters but letters and digits end a term.
BLANKS = bytes(b for b in range(128) if not chr(b).isalnum())
#: A block closes at either.
BLOCK_DOCS, BLOCK_BYTES = 2048, 6 << 20
#: Documents that share one bound in an intersection list.
RUN = 64
#: Frequent terms whose pairs are indexed.
PAIRED = 48
QUERIES_AT_ONCE = 5000
#: Keeps the index's long rows in small files, which are read a file at a time.
ROWS_A_FILE = 16
POSTINGS = ("held bigint, words bigint, docs binary, lengths binary, terms array<string>, df array<bigint>, "
            "places binary, times binary")
INDEX = "docs binary, terms array<string>, df array<bigint>, places binary, impacts binary, joint binary"


def _block(docs: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """The postings of some documents: for each term, its documents and how often they hold it."""
    hashes, names, counts = [], {}, np.zeros(len(docs), np.int64)
    for i, text in enumerate(texts):
        for piece in in_pieces(text, BLANKS):
            found, starts, stops = word_hashes(piece, BLANKS)
            hashes.append(found)
            counts[i] += len(found)
            own, first = np.unique(found, return_index=True)
            for value, a, b in zip(own.tolist(), starts[first].tolist(), stops[first].tolist()):
                if value not in names:
                    names[value] = piece[a:b]
    values, term = np.unique(np.concatenate(hashes), return_inverse=True)
    both, times = np.unique(term * len(docs) + np.repeat(np.arange(len(docs)), counts), return_counts=True)
    terms = pa.array([names[v] for v in values.tolist()], pa.binary()).cast(pa.string())
    df = pa.array(np.bincount(both // len(docs), minlength=len(values)))
    return _row(held=int((counts > 0).sum()), words=int(counts.sum()), docs=np.array(docs, np.int64), lengths=counts,
                terms=terms, df=df, places=(both % len(docs)).astype(np.uint16), times=times.astype(np.uint32))


def _row(**columns) -> pa.RecordBatch:
    """One row: Arrow arrays become lists, NumPy arrays their bytes."""
    def cell(value):
        if isinstance(value, pa.Array):
            return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value)
        return pa.array([value.tobytes()], pa.binary()) if isinstance(value, np.ndarray) else pa.array([value])

    return pa.RecordBatch.from_arrays([cell(v) for v in columns.values()], list(columns))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The reverse of :func:`_row`, but for the types of binary columns."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].values if pa.types.is_list(column.type) else column[i].as_buffer()
                   for name, column in zip(batch.schema.names, batch.columns)}


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append(doc)
            texts.append((text.as_py() or "").encode().lower())
            size += len(texts[-1])
            if len(docs) == BLOCK_DOCS or size >= BLOCK_BYTES:
                yield _block(docs, texts)
                docs, texts, size = [], [], 0
    if docs:
        yield _block(docs, texts)


def _peaks(gains: np.ndarray, places: np.ndarray, n_runs: int) -> np.ndarray:
    """The largest gain in every run of documents."""
    out = np.zeros(n_runs, np.int64)
    if len(places):
        run = places // RUN
        first = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
        out[run[first]] = np.maximum.reduceat(gains, first)
    return out


def _pairs(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two terms of every intersection list, in the order of the lists."""
    return np.triu_indices(size, 1)


def _with_bounds(n: int, total: int, frequent: list[str], weights: list[int]):
    """Postings -> the searchable index: impacts for counts, and the intersection lists of frequent terms."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lengths = np.frombuffer(row["lengths"], np.int64)
            places = np.frombuffer(row["places"], np.uint16)
            times = np.frombuffer(row["times"], np.uint32).astype(np.int64)
            norm = 50 + (50 * lengths * n) // max(total, 1)
            impacts = (1_000_000_000 * times) // (1000 * times + 20 * norm[places])
            stops = np.cumsum(row["df"].to_numpy())
            dense = np.zeros((len(frequent), len(lengths)), np.int64)
            for i, at in enumerate(pc.index_in(pa.array(frequent, pa.string()), row["terms"]).to_pylist()):
                if at is not None:
                    own = slice(stops[at - 1] if at else 0, stops[at])
                    dense[i, places[own]] = weights[i] * impacts[own]
            runs = np.arange(0, len(lengths), RUN)
            joint = [np.maximum.reduceat(np.where((dense[i] > 0) & (dense[i + 1:] > 0), dense[i] + dense[i + 1:], 0),
                                         runs, axis=1) for i in range(len(frequent) - 1)]
            yield _row(docs=np.frombuffer(row["docs"], np.int64), terms=row["terms"], df=row["df"], places=places,
                       impacts=impacts.astype(np.uint32), joint=np.concatenate(joint) if joint else np.zeros(0, np.int64))

    return bound


def term_weight(n: int, df: int) -> int:
    """Weight of a term that ``df`` of ``n`` documents hold."""
    return math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))


def terms_of(text: str | None) -> set[str]:
    """The distinct terms of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    data = (text or "").encode().lower()
    return {w.decode() for w in data.translate(_SPACED).split(b" ") if w}


_SPACED = bytes(32 if b in BLANKS else b for b in range(256))


class _Block:
    """One row of the index while it is searched; a term's list is read when first needed."""

    def __init__(self, row: dict, terms: pa.Array, weights: np.ndarray, frequent: dict[int, int], paired: int):
        self.docs = np.frombuffer(row["docs"], np.int64)
        self.n_runs = -(-len(self.docs) // RUN)
        self.places, self.impacts = np.frombuffer(row["places"], np.uint16), np.frombuffer(row["impacts"], np.uint32)
        self.stops = np.concatenate(([0], np.cumsum(row["df"].to_numpy())))
        self.at = pc.fill_null(pc.index_in(terms, row["terms"]), -1).to_numpy()
        self.weights, self.frequent, self.lists = weights, frequent, {}
        peaks = np.zeros((paired, self.n_runs), np.int64)
        for term, i in frequent.items():
            if self.at[term] >= 0:
                peaks[i] = self.list(term)[2]
        left, right = _pairs(paired)
        # A document that holds only one of the two adds no more than that one's peak.
        self.pair_bounds = np.maximum(np.frombuffer(row["joint"], np.int64).reshape(len(left), self.n_runs),
                                      np.maximum(peaks[left], peaks[right]))
        most = peaks.max(axis=1, initial=0)
        self.pair_at = np.zeros((paired, paired), np.int64)
        self.pair_at[left, right] = np.arange(len(left))
        self.saved = most[left] + most[right] - self.pair_bounds.max(axis=1, initial=0)

    def list(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents, what it adds to each, and the most it adds in every run."""
        if term not in self.lists:
            own = slice(self.stops[self.at[term]], self.stops[self.at[term] + 1])
            places = self.places[own].astype(np.int64)
            gains = self.weights[term] * self.impacts[own].astype(np.int64)
            self.lists[term] = places, gains, _peaks(gains, places, self.n_runs)
        return self.lists[term]

    def units(self, terms: list[int]) -> list[tuple[np.ndarray, list[int]]]:
        """Disjoint pairs, those that tighten the bound most first, and the terms left over, each with its bounds."""
        common = sorted((t for t in terms if t in self.frequent), key=self.frequent.get)
        offers = [(self.saved[pair], s, t, pair) for i, s in enumerate(common) for t in common[i + 1:]
                  if self.saved[pair := self.pair_at[self.frequent[s], self.frequent[t]]] > 0]
        units, used = [], set()
        for _, s, t, pair in sorted(offers, reverse=True):
            if s not in used and t not in used:
                used |= {s, t}
                units.append((self.pair_bounds[pair], [s, t]))
        return units + [(self.list(t)[2], [t]) for t in terms if t not in used]

    def scores(self, terms: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (places) that score ``least`` or more, and their scores; others may be left out."""
        units = sorted(self.units([t for t in terms if self.at[t] >= 0]), key=lambda u: -u[0].max())
        bounds = np.zeros((len(units) + 1, self.n_runs), np.int64)
        for i, (bound, _) in enumerate(reversed(units)):
            bounds[-i - 2] = bounds[-i - 1] + bound
        total, run, found = np.zeros(len(self.docs), np.int64), np.arange(len(self.docs)) // RUN, None
        for rest, (_, own) in zip(bounds, units):
            if found is None and rest.max() < least:  # no new document can get there
                found = np.flatnonzero(total)
            if found is not None:
                found = found[total[found] + rest[run[found]] >= least]
                if not len(found):
                    break
            for places, gains, _ in map(self.list, own):
                if found is None:
                    total[places] += gains
                else:
                    at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                    total[found] += np.where(places[at] == found, gains[at], 0)
        found = np.flatnonzero(total) if found is None else found
        found = found[total[found] >= max(least, 1)]
        return found, total[found]


def _best(queries: list[tuple[int, list[int]]], terms: list[str], weights: np.ndarray, frequent: dict[int, int],
          paired: int, k: int):
    """The index -> each task's ``k`` best documents for every query; a block starts from the scores of those before."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.array([], np.int64)
        best, names = {item: (none, none) for item, _ in queries}, pa.array(terms, pa.string())
        for row in _rows(batches):
            block = _Block(row, names, weights, frequent, paired)
            for item, own in queries:
                scores, docs = best[item]
                places, new = block.scores(own, int(scores[-1]) if len(scores) == k else 0)
                if len(places):
                    scores, docs = np.concatenate((scores, new)), np.concatenate((docs, block.docs[places]))
                    order = np.lexsort((docs, -scores))[:k]
                    best[item] = scores[order], docs[order]
        for item, (scores, docs) in best.items():
            yield pa.RecordBatch.from_pydict({"item_id": np.full(len(docs), item), "doc_id": docs, "score": scores})

    return search


class SearchIndex:
    """The index of a table of documents, kept in the session's shared folder."""

    def __init__(self, docs: DataFrame, paired: int = PAIRED):
        """Indexes every row that has a ``doc_id``.

        Null and empty texts hold no term.  Rows that share an id are
        documents of their own.  The ``paired`` most frequent terms get
        intersection lists.
        """
        texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        postings = stored(texts.mapInArrow(_postings, POSTINGS), "postings", ROWS_A_FILE)
        held, words = postings.agg(F.sum("held"), F.sum("words")).first()
        self.n, self.total = held or 0, words or 0
        self.df = stored(postings.select(F.explode(F.arrays_zip("terms", "df")).alias("t"))
                         .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.df").alias("df")), "document-counts")
        top = self.df.orderBy(F.desc("df"), "term").limit(paired).collect()
        self.frequent = [t.term for t in top]
        self.blocks = stored(postings.drop("held", "words").mapInArrow(
            _with_bounds(self.n, self.total, self.frequent, [term_weight(self.n, t.df) for t in top]), INDEX),
            "search-index", ROWS_A_FILE)

    def search(self, queries: DataFrame, k: int = 50) -> DataFrame:
        """The ``k`` best documents for every ``item_id`` of ``queries(item_id, text)``.

        Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for
        scores above 0; equal scores go by ``doc_id``.  Rows that share an
        item_id are one query with the terms of all their texts.  A query
        without a term finds nothing.  Queries are read in blocks, and each
        block is one pass over the index.
        """
        rows = queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text").orderBy("item_id")
        items = ((item, set().union(*(terms_of(r.text) for r in own)))
                 for item, own in groupby(rows.toLocalIterator(), key=lambda r: r.item_id))
        found = []
        while block := list(islice(items, QUERIES_AT_ONCE)):
            found.append(self._search(block, k))
        best = reduce(DataFrame.union, found or [self._search([], k)])
        return (top_k_per_group(best, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
                .select("item_id", "rank", "doc_id", "score"))

    def _search(self, items: list[tuple[int, set[str]]], k: int) -> DataFrame:
        spark = self.blocks.sparkSession
        asked = spark.createDataFrame([(t,) for t in sorted(set().union(*(t for _, t in items)))], "term string")
        known = asked.join(self.df, "term").orderBy("term").collect()
        number = {t.term: i for i, t in enumerate(known)}
        weights = np.array([term_weight(self.n, t.df) for t in known], np.int64)
        frequent = {number[t]: i for i, t in enumerate(self.frequent) if t in number}
        queries = [(item, sorted(number[t] for t in own if t in number)) for item, own in items]
        return self.blocks.mapInArrow(_best(queries, list(number), weights, frequent, len(self.frequent), k),
                                      "item_id bigint, doc_id bigint, score bigint")

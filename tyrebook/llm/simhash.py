"""Near duplicates by SimHash fingerprints, found through BK-trees.

Two fingerprints that differ in at most ``distance`` bits agree in at least
two of ``distance + 2`` blocks of bits.  Every distinct fingerprint therefore
goes to one shard for each pair of blocks, keyed by their bits, and a BK-tree
over each shard (children keyed by their Hamming distance to the parent) finds
its neighbours by following only edges within the allowed distance.  A shard
over a fixed size is split into several trees, and each tree is sent to every
other part of the shard, so no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.llm.storage import stored
from tyrebook.operators.components import connected_components

HASHED_AT_ONCE = 50_000


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles; 0 where it has no word.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle.  A bit is set if over half of the
    shingles' XXH64 values, repeats included, have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
    count = max(1, len(words) - shingle + 1)
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    begins = starts[:count].tolist()
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, count, HASHED_AT_ONCE):
        values = np.array([hashed(line[a:b], seed) for a, b in
                           zip(begins[i:i + HASHED_AT_ONCE], stops[i:i + HASHED_AT_ONCE])], ">u8")
        set_bits += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def tree_links(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each distinct fingerprint, the index of one it is linked to, directly or through others.

    Builds the BK-tree over ``prints`` level by level and sends all queries
    down together.  A subtree is left out once it and its queries are known to
    hang together, which keeps crowds of near-equal fingerprints cheap.
    """
    group = np.arange(len(prints))
    todo = [(group.copy(), group.copy())]
    while todo:
        tree, queries = todo.pop()
        label = group[tree[0]]
        if (group[tree] == label).all() and (group[queries] == label).all():
            continue
        away = np.bitwise_count(prints[queries] ^ prints[tree[0]])
        met = np.unique(group[queries[away <= distance]])
        if len(met) > 1 or (len(met) and met[0] != label):
            met = np.union1d(met, label)
            group[np.isin(group, met)] = met[0]
        rest = tree[1:]
        edges = np.bitwise_count(prints[rest] ^ prints[tree[0]]).astype(np.int64)
        for edge in np.unique(edges):
            near = queries[np.abs(away.astype(np.int64) - edge) <= distance]
            if len(near):
                todo.append((rest[edges == edge], near))
    return group


def _linked(distance: int):
    """Rows sorted by shard -> links inside each shard, none of them twice."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(shards: np.ndarray, prints: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1], [True])))
            found: list[tuple] = []
            for i in np.flatnonzero(np.diff(edges) > 1):
                own = slice(edges[i], edges[i + 1])
                group = tree_links(prints[own], distance)
                moved = np.flatnonzero(group != np.arange(len(group)))
                found.append((docs[own][moved], docs[own][group[moved]]))
            node, other = map(np.concatenate, zip(*found)) if found else (np.array([], np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other)], ["node", "other"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            if not len(columns[0]):
                continue
            last = int(np.searchsorted(columns[0], columns[0][-1]))  # the last shard may go on
            held = [c[last:] for c in columns]
            if last:
                shards, prints, docs = (c[:last] for c in columns)
                yield links(shards, prints.view(np.uint64), docs)
        if held:
            yield links(held[0], held[1].view(np.uint64), held[2])

    return link


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, part_size: int = 50_000) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links.  Null, empty
    and blank texts have fingerprint 0, which links like any other.  A row
    without a doc_id links nothing and gets the component of its fingerprint,
    null if no row with an id has one.  Repeated ids give one row each.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    marked = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(prints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = fingerprint_links(distinct.where("first_id is not null"), distance, part_size)
    components = connected_components(links)
    classes = distinct.join(components, distinct.first_id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(distinct: DataFrame, distance: int, part_size: int) -> DataFrame:
    """Links ``(node, other)`` between the ``first_id`` of distinct fingerprints, enough to
    connect all that are within ``distance`` bits of each other."""
    blocks = distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    bits = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
            for a, b in zip(cuts, cuts[1:])]
    width = max(b - a for a, b in zip(cuts, cuts[1:]))
    keys = [F.lit(n << 2 * width) + F.shiftleft(bits[i], width) + bits[j]
            for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    shards = distinct.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint", "first_id")
    large = (shards.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > part_size)
             .select("shard", F.ceil(F.col("size") / part_size).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    placed = (shards.join(large, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("own", own)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(F.when(F.col("parts") == 1, F.xxhash64("shard")).otherwise(
                  F.xxhash64("shard", F.least("own", "with"), F.greatest("own", "with"))).alias("shard"),
                  "fingerprint", "first_id"))
    return (placed.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(_linked(distance), "node long, other long").distinct())

"""Documents that share most of their n-grams, by a blocked sparse matrix product.

Documents are the rows of an incidence matrix and n-grams its columns.  Its
product with itself counts what two documents share.  Only blocks of it are
worked out that can hold a pair above the threshold: the sizes of two such
documents bound in how many n-grams they differ, so if the columns are dealt
into one range more than that bound, they agree in a whole range.  Documents
that agree in a range form a tile.  Inside a tile the overlap counts add up
over blocks of columns, and a pair is discarded as soon as the n-grams left
cannot lift it to the overlap that its sizes ask for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.llm.storage import stored
from tyrebook.llm.words import mixed, text_hashes
from tyrebook.operators.components import connected_components

#: Rows and columns of the matrix that are multiplied together.
ROWS, COLUMNS = 512, 4096
#: Documents of one tile that go to a task together.
PART_SIZE = 1000


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one n-gram, and one without words none."""
    hashes = text_hashes((text or "").encode().lower())
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    value = hashes[:len(hashes) - size + 1] + np.uint64(size)
    for i in range(1, size):
        value = mixed(value) + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mixed(value))


@lru_cache(maxsize=4096)
def column_ranges(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """For both size classes that a set of ``size`` belongs to: the largest size, and the number of column ranges.

    Two sets that may link have a class in common.  Classes where only equal
    sets can link are left out.
    """
    low, found = 1, []
    while len(found) < 2:
        high = low * 100 // percent
        if high >= size:
            found.append((high, 2 * high * (100 - percent) // (100 + percent) + 1))
        low = high + 1
    return tuple((high, ranges) for high, ranges in found if ranges > 1)


def tile_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """A key for what the set holds in each column range of its classes."""
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(ngrams + np.uint64(1)))))
    keys = [np.zeros(0, np.uint64)]
    for high, ranges in column_ranges(len(ngrams), percent):
        own = ((ngrams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = np.searchsorted(own, np.arange(ranges + 1, dtype=np.uint64))
        place = np.arange(ranges, dtype=np.uint64) + np.uint64(high << 32)
        keys.append(mixed(before[cuts[1:]] - before[cuts[:-1]] + mixed(place)))
    return np.concatenate(keys)


def overlapping(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest index it is linked to, directly or through others.

    ``groups`` tells which sets are known to hang together; those are not compared.
    """
    label = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], np.int64)
    columns, at = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(label, sizes)
    shared = np.bincount(at)[at] > 1  # an n-gram of one set alone adds nothing
    rank = np.cumsum(np.bincount(at[shared], minlength=len(columns)) > 0) - 1
    at, row = rank[at[shared]], row[shared]
    order = np.argsort(at, kind="stable")
    at, row = at[order], row[order]
    cuts = np.searchsorted(at, np.arange(0, (at[-1] if len(at) else 0) + 1 + COLUMNS, COLUMNS))
    for a in range(0, len(sets), ROWS):
        for b in range(a, len(sets), ROWS):
            left, right = slice(a, min(a + ROWS, len(sets))), slice(b, min(b + ROWS, len(sets)))
            both = sizes[left, None] + sizes[None, right]
            needed = -(-percent * both // (100 + percent))
            open_ = (groups[left, None] != groups[None, right]) & (np.minimum(sizes[left, None], sizes[None, right]) >= needed)
            overlap = np.zeros(open_.shape, np.float32)
            rest = np.bincount(row, minlength=len(sets))
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if not open_.any():
                    break
                own, cells = row[start:stop], at[start:stop] % COLUMNS
                blocks = []
                for part in (left, right):
                    inside = (own >= part.start) & (own < part.stop)
                    blocks.append(np.zeros((part.stop - part.start, COLUMNS), np.float32))
                    blocks[-1][own[inside] - part.start, cells[inside]] = 1
                overlap += blocks[0] @ blocks[1].T
                rest -= np.bincount(own, minlength=len(sets))
                open_ &= overlap + np.minimum(rest[left, None], rest[None, right]) >= needed
            i, j = np.nonzero(open_ & (overlap >= needed))
            i, j = i + a, j + b
            while (label[i] != label[j]).any():
                least = np.minimum(label[i], label[j])
                np.minimum.at(label, i, least)
                np.minimum.at(label, j, least)
                label = label[label]
    return label


def _marked(words: int, percent: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py(), words) for t in batch.column(1)]
            node = np.array([np.bitwise_xor.reduce(mixed(s + np.uint64(7))) if len(s) else 0 for s in sets], np.uint64)
            keys = [tile_keys(s, percent).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(node.view(np.int64)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.binary())], ["doc_id", "node", "n_shingles", "tiles"])

    return mark


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets with their tile keys -> one row for each tile."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            keys = [np.frombuffer(k.as_buffer(), np.int64) for k in part.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(
                np.repeat(part.column(0).to_numpy(), [len(k) for k in keys]))], ["tile", "node"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by tile and node -> those of tiles with several nodes, with the tile's first node."""
    open_tile, first, alone = None, None, False
    for batch in batches:
        tiles, nodes = (c.to_numpy() for c in batch.columns)
        if not len(tiles):
            continue
        new = np.concatenate(([tiles[0] != open_tile], tiles[1:] != tiles[:-1]))
        starts = np.flatnonzero(new)
        at = np.cumsum(new) - 1
        firsts = np.where(at >= 0, nodes[starts][at] if len(starts) else 0, first or 0)
        follows = ~new  # the first row of a tile is given with the second
        out = [np.stack((tiles, nodes, firsts))[:, follows]]
        second = np.flatnonzero(follows & np.concatenate(([alone], new[:-1])))
        out.append(np.stack((tiles, firsts, firsts))[:, second])
        open_tile, first, alone = tiles[-1], firsts[-1], bool(new[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["tile", "node", "first"])


def _sets(words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["node", "ngrams"])

    return build


def _linked(percent: int):
    """Rows sorted by block -> links found in each block, none of them twice."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, groups, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            label = overlapping(sets, np.array(groups), percent) if len(set(groups)) > 1 else np.arange(len(sets))
            moved, ids = np.flatnonzero(label != np.arange(len(label))), np.array(nodes, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["node", "other"])

        for batch in batches:
            for own, node, group, ngrams in zip(*batch.columns):
                if own != block:
                    if len(nodes) > 1:
                        yield links()
                    block, nodes, groups, sets = own, [], [], []
                nodes.append(node.as_py())
                groups.append(group.as_py())
                sets.append(np.frombuffer(ngrams.as_buffer(), np.uint64))
        if len(nodes) > 1:
            yield links()

    return link


def _products(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside ``blocks(block, node, component)``."""
    return (blocks.join(sets, "node").select("block", "node", "component", "ngrams")
            .repartition("block").sortWithinPartitions("block", "node")
            .mapInArrow(_linked(percent), "node long, other long"))


def _number(key: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(key), parts).cast("int")


def _homes(votes: DataFrame, part_size: int) -> DataFrame:
    """``(node, home, block)``: each node goes to a block of the first node that it shares most tiles with."""
    homes = votes.groupBy("node").agg(F.max_by("first", F.struct("tiles", "first")).alias("home"))
    parts = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts"))
    return homes.join(parts, "home").select("node", "home", F.xxhash64("home", _number("node", F.col("parts"))).alias("block"))


def _unsettled(members: DataFrame, known: DataFrame, homes: DataFrame) -> DataFrame:
    """``(tile, node, first, component)`` of tiles that hold several components and were not wholly in one block before."""
    rows = (members.join(known, "node", "left").join(homes, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    other = F.col("node") != F.col("first")
    tiles = rows.groupBy("tile", "first").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.min(F.when(other, F.col("block"))).alias("low"),
        F.max(F.when(other, F.col("block"))).alias("high"), F.max(F.when(other, F.col("home"))).alias("centre"),
        F.max(F.when(~other, F.col("block"))).alias("own"), F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes"))
    # A home is in all of its blocks, so it has met the nodes of each.
    met = (F.col("low") == F.col("high")) & ((F.col("centre") == F.col("first")) | F.coalesce(F.col("own") == F.col("low"), F.lit(False)))
    wanted = tiles.where((F.col("a") != F.col("b")) & ~met).groupBy("n", "nodes").agg(F.min("tile").alias("tile"))
    return rows.join(wanted, "tile", "left_semi").select("tile", "node", "first", "component")


def _last_blocks(open_: DataFrame, part_size: int) -> DataFrame:
    """Blocks ``(block, node, component)`` for all pairs that share an unsettled tile.

    Nodes that hang together over such tiles mostly share many of them.  They
    are one block if they are few enough, and else one for each tile.
    """
    crowds = connected_components(open_.select("node", F.col("first").alias("other"))).withColumnRenamed("component", "crowd")
    sizes = crowds.groupBy("crowd").agg(F.count(F.lit(1)).alias("size"))
    rows = open_.join(crowds, "node").join(sizes, "crowd")
    few = F.col("size") <= part_size
    return (rows.where(few).select(F.xxhash64("crowd").alias("block"), "node", "component").distinct()
            .union(_between_components(rows.where(~few).select("tile", "node", "component"), part_size)))


def _between_components(members: DataFrame, part_size: int) -> DataFrame:
    """Blocks ``(block, node, component)`` that bring all pairs of different components in a tile together.

    Nodes of the tile's largest component never meet each other, so a crowd
    of copies is sent once for each part of the others.
    """
    counts = members.groupBy("tile", "component").count()
    tiles = counts.groupBy("tile").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                       F.max("count").alias("n_main"), F.sum("count").alias("n"))
    cut = lambda n: F.ceil(n / part_size).cast("int")
    placed = members.join(tiles.select("tile", "main", cut(F.col("n_main")).alias("mains"),
                                       cut(F.col("n") - F.col("n_main")).alias("others")), "tile")
    is_main, mains, last = F.col("component") == F.col("main"), F.col("mains"), F.col("mains") + F.col("others") - 1
    own = F.when(is_main, _number("node", mains)).otherwise(mains + _number("node", F.col("others")))
    return (placed.withColumn("own", own)
            .withColumn("with", F.explode(F.sequence(F.when(is_main, mains).otherwise(0), last)))
            .select(F.xxhash64("tile", F.least("own", "with"), F.greatest("own", "with")).alias("block"), "node", "component"))


def similar_sets(docs: DataFrame, words: int = 3, percent: int = 90, part_size: int = PART_SIZE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two documents link if the n-grams of ``words`` words that both hold are at
    least ``percent`` of those that either holds.  ``component_id`` is the
    smallest doc_id reachable over links.  A-Z are lower-cased, words end at
    ASCII white space, and a text with fewer words is one n-gram.  Null, empty
    and blank texts hold none and link nothing.  Rows without an id link
    nothing themselves and get the component of their text.  Repeated rows
    give one row each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = stored(texts.mapInArrow(_marked(words, percent), "doc_id long, node long, n_shingles long, tiles binary"), "ngram-sets")
    # Equal sets are one row of the matrix from here on.
    distinct = stored(marked.where("n_shingles > 0 and doc_id is not null").groupBy("node")
                      .agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    rows = marked.where("length(tiles) > 0").join(
        distinct.withColumnRenamed("first_id", "doc_id"), ["node", "doc_id"]).select("node", "tiles")
    members = stored(rows.mapInArrow(_placed, "tile long, node long").repartition("tile").sortWithinPartitions("tile", "node")
                     .mapInArrow(_members, "tile long, node long, first long"), "tiles")
    needed = members.select("node").distinct().join(distinct, "node").select("node", F.col("first_id").alias("doc_id"))
    sets = stored(texts.join(needed, "doc_id").select("node", "text").mapInArrow(_sets(words), "node long, ngrams binary"), "rows")

    # Most pairs that link are found around one node of each crowd.
    votes = members.where("node <> first").groupBy("node", "first").agg(F.count(F.lit(1)).alias("tiles"))
    homes = stored(_homes(votes, part_size), "homes")
    near = homes.select("block", "node").union(homes.select("block", "home").distinct()).withColumn("component", F.col("node"))
    links = stored(_products(near, sets, percent), "links")
    known = connected_components(links)
    # What may still link lies in one tile, but in different components.
    open_ = stored(_unsettled(members, known, homes), "unsettled-tiles")
    more = stored(_products(_last_blocks(open_, part_size), sets, percent), "more-links")
    if not more.isEmpty():
        known = connected_components(links.union(more))
    classes = stored(distinct.join(known, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component")),
                     "classes")
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = classes.join(smallest, "component").select("node", "component_id")
    return marked.join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

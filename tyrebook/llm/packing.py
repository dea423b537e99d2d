"""Fixed-length training sequences whose neighbours are alike.

Every document gets a point in a few dimensions: the random projection of its
hashed byte trigrams' mean, which is close for documents of like wording.
Sorting by the points' place on a Hilbert curve puts like documents side by
side, and the sorted stream of token ids is cut into full sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tyrebook.llm.tokens import text_encoder

DIMENSIONS, BITS, SPREAD_BITS = 4, 12, 15
BYTES_AT_ONCE = 1_000_000
#: Sampled documents for each partition, to balance them.
SAMPLED = 200
#: A partition ends in one sequence that may be part-filled; with this many ids it wastes under 0.2 % on average.
LEAST_PARTITION_CHARS = 4_000_000
PIECE = "struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>"
SEQUENCE = f"sequence_id long, ids binary, pieces array<{PIECE}>"


def project(text: str | None) -> np.ndarray:
    """Grid point of a whole text's hashed trigram vector; shorter texts share the middle."""
    values = np.frombuffer((text or "").encode().lower(), np.uint8)
    count = len(values) - 2
    if count < 1:
        return np.full(DIMENSIONS, 1 << (BITS - 1))
    total = np.zeros(DIMENSIONS)
    for first in range(0, count, BYTES_AT_ONCE):
        part = values[first:first + BYTES_AT_ONCE + 2].astype(np.uint32)
        grams = ((part[:-2] << 16) + (part[1:-1] << 8) + part[2:]) * np.uint32(0x9E3779B1)
        grams = (grams ^ (grams >> 15)) * np.uint32(0x85EBCA6B)
        signs = (grams ^ (grams >> 13)).view(np.int8).reshape(-1, DIMENSIONS).astype(np.float32)
        total += np.ones(len(signs), np.float32) @ signs
    return (np.clip(total / count / 128 * 4 + 0.5, 0, 1) * ((1 << BITS) - 1)).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of grid points (rows, non-negative, below ``2**bits``) on the Hilbert curve.

    The axes are turned into the curve's transposed index by undoing, from the
    highest bit down, each level's exchange and reflection, then Gray-decoded;
    the index's bits lie interleaved over the axes.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(n):
            reflect = (x[axis] >> level) & 1 == 1
            swapped = (x[0] ^ x[axis]) & low
            x[0] = np.where(reflect, x[0] ^ low, x[0] ^ swapped)
            if axis:
                x[axis] = np.where(reflect, x[axis], x[axis] ^ swapped)
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips = np.where((x[n - 1] >> level) & 1 == 1, flips ^ ((1 << level) - 1), flips)
    x ^= flips
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            keys = (keys << 1) | ((x[axis] >> level) & 1)
    return keys


@F.arrow_udf(LongType())
def curve_place(texts: pa.Array, ids: pa.Array) -> pa.Array:
    """Place on the curve; the lowest bits spread equal texts by their id."""
    if not len(texts):
        return pa.array([], pa.int64())
    spread = [xxhash.xxh3_64_intdigest(str(i)) >> 64 - SPREAD_BITS for i in ids.to_pylist()]
    return pa.array((hilbert_keys(np.array([project(t.as_py()) for t in texts])) << SPREAD_BITS) + spread, pa.int64())


def _borders(texts: DataFrame, chars: int, parts: int) -> list[int]:
    """Places that cut the curve into stretches of about as much text each.

    They are quantiles of a sample of about ``SAMPLED`` documents a stretch,
    drawn with a chance that grows with a document's length.
    """
    if parts < 2:
        return []
    chance = F.octet_length("text") * (SAMPLED * parts / chars)
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < chance * 1_000_003)
    cuts = [i / parts for i in range(1, parts)]
    return sample.agg(F.percentile_approx(curve_place("text", "doc_id"), cuts, 20 * parts)).first()[0] or []


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096) -> DataFrame:
    """Sequences of ``length`` ids: ``sequence_id``, ``ids`` (packed unsigned 32-bit) and
    ``pieces`` (which part of which document lies at which offset).

    Every id of every document, its ``end_id`` included, lies in exactly one
    piece; a document is cut where a sequence is full.  Only the last sequence
    of a partition can be shorter, so small tables use few partitions.  A null
    text counts as empty and gives the end id alone; rows with a null or
    repeated id are packed like any other; an empty table gives no sequence.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // LEAST_PARTITION_CHARS))
    borders = np.array(_borders(texts, chars, parts), np.int64)

    @F.arrow_udf(IntegerType())
    def stretch(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, places.to_numpy(), side="right"), pa.int32())

    ordered = (texts.withColumn("place", curve_place("text", "doc_id")).withColumn("stretch", stretch("place"))
               .repartitionById(parts, "stretch").sortWithinPartitions("stretch", "place", "doc_id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, "I")
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        full, filled, pieces = bytearray(), 0, []
        rows: list[dict] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total, start = len(ids) // 4, 0
                while start < total:
                    taken = min(length - filled, total - start)
                    pieces.append({"doc_id": doc_id.as_py(), "start": start, "length": taken,
                                   "doc_tokens": total, "offset": filled})
                    full += ids[4 * start:4 * (start + taken)]
                    start, filled = start + taken, filled + taken
                    if filled == length:
                        rows.append({"sequence_id": sequence, "ids": bytes(full), "pieces": pieces})
                        sequence, full, filled, pieces = sequence + 1, bytearray(), 0, []
                if len(rows) >= 256:
                    yield pa.RecordBatch.from_pylist(rows, _sequence_schema())
                    rows = []
        if filled:
            rows.append({"sequence_id": sequence, "ids": bytes(full), "pieces": pieces})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _sequence_schema())

    return ordered.select("doc_id", "text").mapInArrow(pack, SEQUENCE)


def _sequence_schema() -> pa.Schema:
    piece = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")])
    return pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(piece))])


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece, with ``ids_crc32`` over its own slice of the sequence."""
    piece = F.col("piece")
    ids = F.substring(F.col("ids"), (piece["offset"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int"))
    return (sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
            .select(piece["doc_id"].alias("doc_id"), piece["start"].alias("start"), piece["length"].alias("length"),
                    F.crc32(ids).alias("ids_crc32"), piece["doc_tokens"].alias("doc_tokens"),
                    "sequence_id", piece["offset"].alias("offset")))

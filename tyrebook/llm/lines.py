"""Removal of lines that repeat an earlier line, word for word or with one word edited.

Equal lines meet by their hash.  For the others, every line sends out the
variants that it has with one word left out, as hashed keys, and lines that
share a variant are compared.  Variants are needed only where they can meet: a
line with one edited word keeps its first or its second half, so lines whose
halves nobody else has are left out before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from tyrebook.llm.storage import stored

#: One word in so many may be edited, up to one a line; in a shorter line a word makes another line.
LEAST_EDITED = 5

LINE = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("line", pa.int32()), ("hash", pa.int64()),
                  ("halves", pa.list_(pa.int64()))])
VARIANT = pa.schema([("key", pa.int64()), ("whole", pa.bool_()), ("doc_id", pa.int64()), ("version", pa.int64()),
                     ("line", pa.int32()), ("text", pa.binary())])


def _hash(words: list[bytes], seed: int = 0) -> int:
    value = xxhash.xxh64_intdigest(b" ".join(words), seed)
    return value - (1 << 64) if value >> 63 else value


def half_keys(words: list[bytes]) -> list[int]:
    """Hashes of two first halves, then of two last halves.

    Odd lengths are halved both ways, so that lines whose lengths differ by one meet.
    """
    half, less = len(words) // 2, (len(words) - 1) // 2
    return [_hash(words[:half], 1), _hash(words[:less], 1), _hash(words[half:], 2), _hash(words[len(words) - half:], 2)]


def variant_keys(words: list[bytes], front: bool = True, back: bool = True) -> tuple[list[int], list[int]]:
    """Hashed keys of a line and of its variants without one word: those that others may equal as they
    are, the whole line's first, and those that only whole lines may equal.

    Lines that differ in one replaced word share a variant left out at the same
    place; where one has a word more, its variant is the other whole line.
    ``front`` and ``back`` tell which halves another line has: the edited word
    is then in the other half.
    """
    line, hashed = b" ".join(words), xxhash.xxh64_intdigest
    whole, short = [hashed(line, 3)], set()
    first = 0 if back else (len(words) - 1) // 2
    last = len(words) if front else len(words) - len(words) // 2
    start = sum(map(len, words[:first])) + first
    for i in range(first, last) if len(words) >= LEAST_EDITED else ():
        stop = start + len(words[i]) + 1
        rest = line[:start] + line[stop:] if stop <= len(line) else line[:start - 1]
        short.add(hashed(rest, 3))
        whole.append(hashed(rest, 4 + i))
        start = stop
    return whole, list(short)


def one_edit_apart(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one replaced, added or missing word at most tells the two lists apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: tuple[list, ...] = ([], [], [], [], [])
        for doc_id, version, text in zip(*(c.to_pylist() for c in batch.columns)):
            for i, line in enumerate((text or "").encode().split(b"\n")):
                words = line.split()
                if words:
                    halves = half_keys(words) if len(words) >= LEAST_EDITED - 1 else []
                    for column, value in zip(columns, (doc_id, version, i, _hash(words), halves)):
                        column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, LINE)], schema=LINE)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, kinds, places, texts = [], [], [], []
        for text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            lines = text.encode().split(b"\n")
            for place in wanted:
                words = lines[place["line"]].split()
                whole, short = variant_keys(words, place["front"], place["back"])
                keys += whole + short
                kinds += [True] * len(whole) + [False] * len(short)
                places.append((place["doc_id"], place["version"], place["line"], len(whole) + len(short)))
                texts += [b" ".join(words)] + [None] * (len(whole) + len(short) - 1)
                if len(keys) > 50_000:
                    yield _variant_rows(keys, kinds, places, texts)
                    keys, kinds, places, texts = [], [], [], []
        if keys:
            yield _variant_rows(keys, kinds, places, texts)


def _variant_rows(keys: list[int], kinds: list[bool], places: list[tuple], texts: list[bytes | None]) -> pa.RecordBatch:
    docs, versions, lines, counts = np.array(places, np.int64).T
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(kinds), pa.array(np.repeat(docs, counts)),
         pa.array(np.repeat(versions, counts)), pa.array(np.repeat(lines, counts).astype(np.int32)), pa.array(texts, pa.binary())], schema=VARIANT)


@F.arrow_udf(BooleanType())
def _confirmed(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([one_edit_apart(x.as_py().split(), y.as_py().split()) for x, y in zip(a, b)], pa.bool_())


def _version(docs: DataFrame) -> Column:
    """What tells different texts of one id apart: their hash, or 0 for all where no id has two texts."""
    version = F.xxhash64("text")
    ids = docs.where("doc_id is not null and text is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    several = ids.agg(F.min(version).alias("least"), F.max(version).alias("most")).where("least <> most")
    return F.lit(0).cast("long") if several.isEmpty() else version


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line)`` of every line that an earlier one repeats, by document and then place in it.

    Rows without a doc_id take no part.  A line is judged on the input: it
    goes also if the earlier line goes itself.
    """
    return _repeated(docs, _version(docs)).select("doc_id", "line")


def _repeated(docs: DataFrame, version: Column) -> DataFrame:
    """``(doc_id, version, line)`` of every line that an earlier one repeats."""
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), version.alias("version"), "text")
    lines = stored(texts.mapInArrow(_lines, "doc_id long, version long, line int, hash long, halves array<long>"), "lines")
    place = F.struct("doc_id", "version", "line")
    distinct = stored(lines.groupBy("hash").agg(F.min(place).alias("first"), F.first("halves").alias("halves")),
                      "distinct-lines")
    near = _edited(texts, distinct)
    firsts = distinct.join(near, "first", "left").select("hash", "first", F.coalesce("edited", F.lit(False)).alias("edited"))
    return lines.join(firsts, "hash").where(F.col("edited") | (place != F.col("first"))).select("doc_id", "version", "line")


def _edited(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``(first, edited)`` of the distinct lines that are one edit away from an earlier one."""
    halves = distinct.select("first", F.posexplode("halves").alias("side", "half"))
    shared = halves.groupBy("half").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a <> b").select("half")
    wanted = (halves.join(shared, "half").groupBy("first")
              .agg(F.max(F.col("side") < 2).alias("front"), F.max(F.col("side") >= 2).alias("back"))
              .groupBy(F.col("first.doc_id").alias("of"), F.col("first.version").alias("of_version"))
              .agg(F.collect_list(F.struct("first.*", "front", "back")).alias("wanted")))
    variants = stored(texts.join(wanted, (F.col("doc_id") == F.col("of")) & (F.col("version") == F.col("of_version"))).select("text", "wanted").mapInArrow(
        _variants, "key long, whole boolean, doc_id long, version long, line int, text binary"), "line-variants")
    own = F.struct("doc_id", "version", "line")
    # A whole line, or a variant left out at one place, meets both kinds; shortened lines meet whole ones only.
    groups = variants.groupBy("key").agg(F.min(F.when(F.col("whole"), own)).alias("whole_first"),
                                         F.min(F.when(~F.col("whole"), own)).alias("short_first"),
                                         F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    earlier = F.when(F.col("whole"), F.least("whole_first", "short_first")).otherwise(F.col("whole_first"))
    pairs = (variants.join(groups, "key").select(own.alias("first"), earlier.alias("other"))
             .where("other < first").distinct())
    words = variants.where("text is not null").select(own.alias("first"), "text")
    others = words.select(F.col("first").alias("other"), F.col("text").alias("earlier"))
    return (pairs.join(words, "first").join(others, "other").where(_confirmed("text", "earlier"))
            .select("first", F.lit(True).alias("edited")).distinct())


@F.arrow_udf(StringType())
def _kept_text(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines at the given places; null places leave a text as it is."""
    kept = []
    for text, out in zip(texts.to_pylist(), gone.to_pylist()):
        if out:
            places = set(out)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in places)
        kept.append(text)
    return pa.array(kept, pa.string())


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, without its repeated lines; documents that have no word left go.

    Documents that lose no line stay as they are, also null and empty ones
    and rows without a doc_id.  Rows that repeat with one id and text lose the
    same lines.
    """
    version = _version(docs)
    gone = (_repeated(docs, version).groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version"))
            .agg(F.collect_set("line").alias("places")))
    rows = docs.select(F.struct("*").alias("row"), version.alias("version")).join(
        gone, (F.col("row.doc_id") == F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    return (rows.withColumn("kept", _kept_text("row.text", "places"))
            .where(F.col("places").isNull() | F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
            .select(F.col("row").withField("text", F.col("kept")).alias("row")).select("row.*"))

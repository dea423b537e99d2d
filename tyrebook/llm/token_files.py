"""Tokenised corpora as flat binary files that training jobs map into memory.

A corpus is a folder of shards.  Shard ``s`` has three files: ``s.ids`` (the
token ids as little-endian unsigned integers without any header),
``s.offsets`` (64-bit token offsets inside the shard, one more than it has
documents) and ``s.docs`` (the 64-bit document ids).  ``index.json`` lists the
shards in ascending document order with the number of tokens before each, so
that document ``i`` of a shard starts at ``base + offsets[i]``.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs as files
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.llm.tokens import array_kind, id_type, text_encoder

#: Stands for a missing document id in the ``docs`` files.
NO_ID = -(2**63)
SHARD = "name string, part int, documents long, tokens long"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> str:
    """Encode every whole text, end each with ``end_id`` and write the files to ``folder``.

    Documents are dealt out by ranges of their id and sorted, rows without an
    id first.  A null text counts as empty: it gets the end id alone.  An empty
    table gives an index without shards.  Repeated ids keep one entry for each
    row.  A task that runs again writes new files, and the index names only
    those of the attempt that succeeded.  Returns the folder.
    """
    dtype = id_type(tokenizer_path)
    kind = array_kind(dtype)
    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, kind)
        end = np.array([end_id], dtype).tobytes()
        store, path = files.FileSystem.from_uri(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}"
        offsets, ids, out = [0], [], None
        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}.ids")
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
            for text in batch.column(1):
                packed = encoder.encode(text.as_py())
                out.write(packed)
                out.write(end)
                offsets.append(offsets[-1] + len(packed) // len(end) + 1)
        if out is None:
            return
        out.close()
        for suffix, values in (("offsets", np.array(offsets, "<i8")), ("docs", np.concatenate(ids))):
            with store.open_output_stream(f"{path}/{name}.{suffix}") as side:
                side.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "name": [name], "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "documents": [len(offsets) - 1], "tokens": [offsets[-1]]})

    shards = sorted(ordered.mapInArrow(write, SHARD).collect(), key=lambda s: s.part)  # one row a task
    bases = [0, *accumulate(s.tokens for s in shards)]
    index = {"dtype": dtype, "tokens": bases[-1],
             "shards": [{"name": s.name, "documents": s.documents, "tokens": s.tokens, "base": base}
                        for s, base in zip(shards, bases)]}
    store, path = files.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/index.json") as out:
        out.write(json.dumps(index).encode())
    return folder


def _mapped(store: files.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's values: mapped into memory where the store is a mounted one, else read."""
    if store.type_name == "local":
        with pa.memory_map(path) as source:
            return np.frombuffer(source.read_buffer(), dtype)
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def read_index(folder: str) -> dict:
    store, path = files.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/index.json") as source:
        return json.loads(source.read())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (over its ids as little-endian unsigned 32-bit integers)."""
    index = read_index(folder)
    dtype = np.dtype(index["dtype"]).newbyteorder("<")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = files.FileSystem.from_uri(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                ids = _mapped(store, f"{path}/{shard['name']}.ids", dtype)
                offsets = _mapped(store, f"{path}/{shard['name']}.offsets", "<i8")
                docs = _mapped(store, f"{path}/{shard['name']}.docs", "<i8")
                for first in range(0, len(docs), 10_000):
                    own = docs[first:first + 10_000]
                    edges = offsets[first:first + len(own) + 1]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own, pa.int64(), mask=own == NO_ID),
                        "start": edges[:-1] + shard["base"], "n_tokens": np.diff(edges),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes())
                                               for a, b in zip(edges[:-1], edges[1:])], pa.int64())})

    shards = spark.createDataFrame([(s["name"], s["base"]) for s in index["shards"]], "name string, base long")
    return shards.repartition(max(1, len(index["shards"]))).mapInArrow(read, READ)

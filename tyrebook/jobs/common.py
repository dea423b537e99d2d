"""Shared shape of the batch jobs and their idempotent writes.

A job reads a batch of requests and the current snapshots and returns a
``JobResult``: the ``result`` DataFrame (one row per request or per changed
row) plus named outputs such as rows to append, rejected requests and new
snapshots.  Writing puts every output under ``<target>/<name>/batch=<id>``
with overwrite, so re-running a batch after a failure replaces its partial
output instead of adding rows twice.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Delta:
    """A change to a stored table: rows whose ``key`` is in ``keys`` are replaced by ``rows``.

    ``rows`` holds the new versions of the changed rows (none for a delete);
    applying it is an anti-join on the keys plus a union, both sized by the
    change, not by the table.
    """
    key: str
    keys: DataFrame
    rows: DataFrame

    def apply(self, table: DataFrame) -> DataFrame:
        kept = table.join(self.keys.select(self.key).distinct(), self.key, "left_anti")
        return kept.unionByName(self.rows.select(*table.columns))


@dataclass
class JobResult:
    """Result rows of a job plus its named outputs.

    ``appends`` are rows to add to stored tables and ``deltas`` replaced or
    removed rows of stored tables, both keyed by table name; ``outputs``
    additionally hold full new snapshots and reports such as rejects.
    """
    result: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)
    deltas: dict[str, Delta] = field(default_factory=dict)
    #: Numbers that must never be given out again: column -> the appended table that has them all.
    issues: dict[str, str] = field(default_factory=dict)

    def write_changes(self, target: str, batch_id: str) -> dict[str, str]:
        """Write only the batch's changes: appended rows and, per changed table,
        the replaced keys and their new rows, under ``<target>/<table>/...``.

        Overwriting per batch id keeps reruns harmless; applying the changes
        to a table is ``Delta.apply`` plus a union of the appended rows.
        """
        written = {}
        for name, rows in self.appends.items():
            path = os.path.join(target, name, "appended", f"batch={batch_id}")
            rows.write.mode("overwrite").parquet(path)
            written[f"{name}/appended"] = path
        for name, delta in self.deltas.items():
            keys = os.path.join(target, name, "replaced", f"batch={batch_id}")
            rows = os.path.join(target, name, "rows", f"batch={batch_id}")
            delta.keys.select(delta.key).distinct().write.mode("overwrite").parquet(keys)
            delta.rows.write.mode("overwrite").parquet(rows)
            written[f"{name}/replaced"] = keys
            written[f"{name}/rows"] = rows
        return written

    def write(self, target: str, batch_id: str) -> dict[str, str]:
        """Write every output for ``batch_id``; returns the written paths."""
        written = {}
        for name, df in self.outputs.items():
            path = os.path.join(target, name, f"batch={batch_id}")
            df.write.mode("overwrite").parquet(path)
            written[name] = path
        return written


def batch_id_of(requests: DataFrame) -> str:
    """A repeatable id for a batch of requests: a digest of its first and last request ids."""
    row = requests.agg(F.min("request_id").alias("lo"), F.max("request_id").alias("hi"),
                       F.count(F.lit(1)).alias("n")).first()
    text = f"{row['lo']}-{row['hi']}-{row['n']}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]

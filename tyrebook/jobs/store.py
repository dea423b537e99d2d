"""Job batches that are stored whole or not at all, and only once.

A batch writes the rows that it adds and replaces, its reports and its result
into a folder of its own.  One small commit record, written last, lists them
for all tables together, so a stop before it leaves every table as it was.
Running the batch again returns the stored result, and requests that another
batch of the same job has applied are left out of a new one.  The record also
keeps the largest numbers given out, which no later batch gives out again.

One writer at a time: records are numbered in the order of the commits.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tyrebook.jobs.common import Delta, JobResult
from tyrebook.sources.tables import SCHEMAS, Tables, conform

COMMIT = ("n int, job string, batch string, path string, appended array<string>, "
          "replaced map<string,string>, issued map<string,decimal(38,0)>")


def batch_of(requests: DataFrame) -> str:
    """The same text for the same requests, in any order."""
    own = F.xxhash64(*requests.columns).cast("decimal(38,0)")
    found = requests.agg(F.count(F.lit(1)), F.coalesce(F.sum(own), F.lit(0))).first()
    return f"{found[0]}:{found[1]}"


class JobStore:
    """Stored tables under ``base`` with the committed batches under ``root`` applied.

    ``store["inventory"]`` is a table as the last commit left it.
    """

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark, self.root, self.stored = spark, root.rstrip("/"), Tables(spark, base)

    def commits(self) -> list[Row]:
        """The commit records, oldest first: one row for each batch ever stored."""
        try:
            return self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits/n=*").orderBy("n").collect()
        except AnalysisException:
            return []

    def __getitem__(self, name: str) -> DataFrame:
        table = getattr(self.stored, name)
        for done in self.commits():
            rows = lambda kind: self.spark.read.schema(SCHEMAS[name]).parquet(f"{done.path}/{name}/{kind}")
            if name in done.replaced:
                keys = self.spark.read.parquet(f"{done.path}/{name}/keys")
                table = Delta(done.replaced[name], keys, rows("replaced")).apply(table)
            if name in done.appended:
                table = table.unionByName(rows("appended"))
        return table

    def issued(self, name: str) -> int:
        """The largest number of a kind that any batch has given out."""
        return max((int(c.issued[name] or 0) for c in self.commits() if name in c.issued), default=0)

    def run(self, job: str, requests: DataFrame, step: Callable[[DataFrame, JobStore], JobResult],
            key: str = "request_id") -> DataFrame:
        """Applies one batch and returns its result rows, as stored.

        ``step`` gets the requests that no earlier batch of ``job`` has
        applied, told apart by ``key``, and this store to read tables from.
        """
        batch, before = batch_of(requests), self.commits()
        for done in before:
            if (done.job, done.batch) == (job, batch):
                return self.spark.read.parquet(f"{done.path}/result")
        for done in before:
            if done.job == job:
                requests = requests.join(self.spark.read.parquet(f"{done.path}/requests"), key, "left_anti")
        path = f"{self.root}/batches/{uuid.uuid4().hex}"
        requests.select(key).write.parquet(f"{path}/requests")
        changes = step(requests, self)
        changes.result.write.parquet(f"{path}/result")
        for name, rows in changes.appends.items():
            conform(rows, name).write.parquet(f"{path}/{name}/appended")
        for name, delta in changes.deltas.items():
            delta.keys.select(delta.key).distinct().write.parquet(f"{path}/{name}/keys")
            conform(delta.rows, name).write.parquet(f"{path}/{name}/replaced")
        for name, rows in changes.outputs.items():
            if name not in SCHEMAS:
                rows.write.parquet(f"{path}/reports/{name}")
        issued = {number: self.spark.read.parquet(f"{path}/{table}/appended").agg(
            F.max(F.col(number).try_cast("decimal(38,0)"))).first()[0] for number, table in changes.issues.items()}
        n = max((c.n for c in before), default=0) + 1
        record = (n, job, batch, path, list(changes.appends), {k: d.key for k, d in changes.deltas.items()}, issued)
        # Appending passes over what a stopped write of the same record may have left.
        self.spark.createDataFrame([record], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits/n={n}")
        return self.spark.read.schema(changes.result.schema).parquet(f"{path}/result")

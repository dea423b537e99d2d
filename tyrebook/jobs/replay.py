"""Replay a day's request log against every snapshot and publish them together.

Endpoints are applied in dependency order, each in request order: master
data first (branches, products, users, customers, retirements), then stock
announcements and receipts, then orders (creation, status, documents,
approval), payments, transfers and notification reads.  Every job reads the
snapshots left by the previous ones.  The log is judged once and stored apart
by endpoint, so a job reads its own requests only.  Each intermediate snapshot is written
to the run's staging folder as its changes only (appended rows, replaced
keys and their new rows), which keeps both the writes and the plans small.
Publishing writes each changed table once, a manifest of the versions and
then a commit record, so readers see either all of the day's changes or
none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tyrebook.jobs import masters, orders, payments, stock
from tyrebook.jobs.common import Delta, JobResult
from tyrebook.jobs.maintenance import COMMIT_MARKER, commit
from tyrebook.sources.requests import judged
from tyrebook.sources.tables import SCHEMAS, conform

SNAPSHOTS = ["order_lines", "bill_details", "payment_history", "inventory", "inventory_log",
             "incoming_stock", "products", "customers", "branches", "staff_users"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("requests", T.LongType()),
    T.StructField("result_rows", T.LongType()),
])


Step = tuple[str, Callable[[DataFrame, dict[str, DataFrame]], JobResult]]


def _steps() -> list[Step]:
    """The jobs in dependency order, each reading the current snapshots."""
    return [
        ("branch/save", lambda r, t: masters.upsert_branches(r, t["branches"])),
        ("product/save", lambda r, t: masters.upsert_products(r, t["products"])),
        ("product/import",
         lambda r, t: masters.import_products(masters.import_rows(r), t["products"])),
        ("user/save", lambda r, t: masters.upsert_staff_users(r, t["staff_users"])),
        ("customer/add", lambda r, t: masters.import_customers(r, t["customers"])),
        ("customer/update", lambda r, t: masters.update_customers(r, t["customers"])),
        ("master/delete", lambda r, t: masters.apply_master_deletes(
            r, t["branches"], t["customers"], t["products"], t["staff_users"])),
        ("stock/incoming", lambda r, t: stock.register_incoming_stock(
            r, t["staff_users"], t["products"], t["incoming_stock"])),
        ("stock/receive", lambda r, t: stock.post_stock_receipts(
            r, t["products"], t["inventory"], t["inventory_log"])),
        ("order/create", lambda r, t: orders.create_orders(
            r, t["customers"], t["products"], t["order_lines"])),
        ("order/status", lambda r, t: orders.set_order_status(r, t["order_lines"])),
        ("despatch/upload", lambda r, t: orders.attach_despatch_documents(r, t["order_lines"])),
        ("order/approve", lambda r, t: orders.approve_sales(
            r, t["order_lines"], t["products"], t["inventory"], t["inventory_log"])),
        ("credit/payment", lambda r, t: payments.apply_credit_payments(
            r, t["bill_details"], t["payment_history"])),
        ("despatch/payment", lambda r, t: payments.apply_despatch_payments(
            r, t["order_lines"], t["payment_history"])),
        ("stock/transfer", lambda r, t: stock.allocate_stock_transfers(
            r, t["products"], t["inventory"])),
        ("notification/read", lambda r, t: stock.mark_notifications_read(r, t["inventory"])),
    ]


MANIFEST_SCHEMA = T.StructType([T.StructField("table", T.StringType()),
                                T.StructField("path", T.StringType())])


def _by_endpoint(api_requests: DataFrame, folder: str) -> DataFrame:
    """The replayed requests with judged bodies, stored in a folder for each endpoint."""
    log = judged(api_requests.where(F.col("endpoint").isin([endpoint for endpoint, _ in _steps()])))
    log.write.mode("overwrite").partitionBy("endpoint").parquet(folder)
    return api_requests.sparkSession.read.schema(log.schema).parquet(folder)


def nightly_request_replay(spark: SparkSession, api_requests: DataFrame,
                           tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Apply the log to all snapshots, publish them, and summarise each step.

    Each step stages only what it changed: appended rows, and for updates
    the replaced keys with the new versions of those rows.  The current
    snapshot of a table is its input with the staged changes applied (an
    anti-join and a union per change, sized by the change), so no table is
    rewritten per step.  Publishing writes every changed table once, then a
    manifest of where each table's version lives, then the commit record;
    ``published_tables`` reads a committed manifest.
    """
    current = {name: conform(tables[name], name) for name in SNAPSHOTS}
    changed: set[str] = set()
    counts = {r["endpoint"]: r["n"] for r in
              api_requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n")).collect()}
    requests = _by_endpoint(api_requests, f"{target}/staging/requests")
    summary = []
    for i, (endpoint, step) in enumerate(_steps(), start=1):
        result = step(requests, current)
        summary.append((i, endpoint, int(counts.get(endpoint, 0)), result.result.count()))
        stage = f"{target}/staging/step={i:02d}"
        for name, delta in result.deltas.items():
            keys = f"{stage}/{name}/replaced"
            rows = f"{stage}/{name}/rows"
            delta.keys.select(delta.key).distinct().write.mode("overwrite").parquet(keys)
            conform(delta.rows, name).write.mode("overwrite").parquet(rows)
            staged = Delta(delta.key, spark.read.parquet(keys),
                           spark.read.schema(SCHEMAS[name]).parquet(rows))
            current[name] = staged.apply(current[name])
            changed.add(name)
        for name, rows in result.appends.items():
            path = f"{stage}/{name}/appended"
            conform(rows, name).write.mode("overwrite").parquet(path)
            current[name] = current[name].unionByName(
                spark.read.schema(SCHEMAS[name]).parquet(path))
            changed.add(name)
    version = f"{target}/published"
    where = {}
    for name in SNAPSHOTS:
        where[name] = f"{version}/{name}" if name in changed else f"{target}/unchanged/{name}"
        current[name].write.mode("overwrite").parquet(where[name])
    (spark.createDataFrame(sorted(where.items()), MANIFEST_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{version}/manifest"))
    commit(spark, version)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def published_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The snapshots of a committed replay, read through its manifest."""
    version = f"{target}/published"
    spark.read.parquet(f"{version}/{COMMIT_MARKER}").count()
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{version}/manifest").collect()
    return {r["table"]: spark.read.schema(SCHEMAS[r["table"]]).parquet(r["path"])
            for r in manifest}

"""Table maintenance: a merged daily sales summary and a month-partitioned export.

Both keep reruns harmless.  A merge into the summary writes new versions of the
months that its lines touch and one small record, last, that makes them count;
a batch merged before changes nothing, and a stop in the middle leaves the
summary as it was.  The export overwrites only the month partitions present in
its input.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tyrebook.functions.values import amount_or_zero, month_of, total
from tyrebook.session import cut_lineage

SUMMARY_KEYS = ["day", "product_code"]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("sales", T.DecimalType(38, 2)),
])
MERGE_RECORD = "n int, batch string, path string, months array<string>"
COMMIT_MARKER = "committed"


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per (day, product_code): lines, quantity and GST-inclusive sales of order lines."""
    return (lines.groupBy(F.to_date("created_on").alias("day"), "product_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("qty"),
                 total(F.sum(amount_or_zero("final_amount"))).alias("sales")))


def merge_summaries(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's per-key figures to the current summary; a null key is a key like any other."""
    return (current.unionByName(batch).groupBy(*SUMMARY_KEYS)
            .agg(F.sum("lines").alias("lines"), F.sum("qty").alias("qty"), total(F.sum("sales")).alias("sales")))


COMMIT_SCHEMA = T.StructType([T.StructField("committed_at", T.TimestampNTZType())])


def commit(spark: SparkSession, version_path: str) -> None:
    """Mark a version folder complete by writing its commit record last."""
    (spark.range(1).select(F.localtimestamp().alias("committed_at"))
     .write.mode("overwrite").parquet(f"{version_path}/{COMMIT_MARKER}"))


class DailySalesSummary:
    """A daily product sales summary kept current by merging batches of order lines.

    One writer at a time: merges are numbered in their order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merges(self) -> list[Row]:
        """The records of all finished merges, oldest first."""
        try:
            return self.spark.read.schema(MERGE_RECORD).parquet(f"{self.path}/merges/n=*").orderBy("n").collect()
        except AnalysisException:
            return []

    def _months(self, merges: list[Row], wanted: set[str] | None = None) -> DataFrame:
        """The newest version of every month, or of the wanted ones."""
        newest = {month: f"{done.path}/month={month}" for done in merges for month in done.months}
        paths = [path for month, path in newest.items() if wanted is None or month in wanted]
        if not paths:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(*paths)

    def table(self) -> DataFrame:
        return self._months(self.merges())

    def merge(self, lines: DataFrame, batch_id: str) -> bool:
        """Merge one batch of order lines; returns False when the batch was merged before."""
        before = self.merges()
        if any(done.batch == batch_id for done in before):
            return False
        month = F.coalesce(month_of("day"), F.lit("none"))
        batch = cut_lineage(daily_sales(lines))
        touched = sorted(r[0] for r in batch.select(month).distinct().collect())
        path = f"{self.path}/months/{uuid.uuid4().hex}"
        (merge_summaries(self._months(before, set(touched)), batch).withColumn("month", month)
         .hint("rebalance", "month").write.partitionBy("month").parquet(path))
        n = max((done.n for done in before), default=0) + 1
        # Appending passes over what a stopped write of the same record may have left.
        (self.spark.createDataFrame([(n, batch_id, path, touched)], MERGE_RECORD).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/merges/n={n}"))
        return True


def export_monthly_order_partitions(orders: DataFrame, target: str, max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Write order lines partitioned by month and report what each written partition holds.

    Only the month partitions present in ``orders`` are replaced (dynamic
    partition overwrite); the report is read back from the written table.
    Adaptive execution gives a month as many writing tasks as its size asks
    for, and files are capped at ``max_rows_per_file`` rows.
    """
    spark = orders.sparkSession
    (orders.withColumn("month", month_of("created_on"))
     .hint("rebalance", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy("month").parquet(target))
    written = spark.read.schema(T.StructType(orders.schema.fields + [T.StructField("month", T.StringType())])).parquet(target)
    months = orders.select(month_of("created_on").alias("month")).distinct()
    return (written.join(months, "month", "left_semi")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("invoice_no").alias("invoices"),
                 F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("qty")))


# Reference SQL (DuckDB): the recount that merged summaries must equal, and the
# per-month report of the export.

DAILY_SALES_SUMMARY_SQL = """
select cast(created_on as date) as day, product_code, count(*) as lines,
  cast(sum(coalesce(quantity, 0)) as bigint) as qty,
  cast(sum(coalesce(round(try_cast(final_amount as decimal(38,18)), 2), 0)) as decimal(38,2))
    as sales
from order_lines group by 1, 2
"""

MONTHLY_ORDER_PARTITIONS_SQL = """
select strftime(created_on, '%Y-%m') as month, count(*) as lines,
  count(distinct invoice_no) as invoices, cast(sum(coalesce(quantity, 0)) as bigint) as qty
from order_lines group by 1
"""

"""Approximate analytics with bounded error: distinct counts, quantiles, heavy hitters.

These use Spark's mergeable sketches (HyperLogLog and the Greenwald-Khanna
percentile summary), which aggregate partially on every partition and merge
after the shuffle, so memory per group is fixed however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.values import amount_or_zero, branch_or_unknown, month_of

# The distinct-count sketch has 2 ** this many registers: an error under 1 % for
# large groups, and next to none for small ones.
SKETCH_BITS = 14
# Accuracy of the percentile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_branch_month(orders: DataFrame) -> DataFrame:
    """Estimated distinct customer ids per (month, normalised branch).

    Every group holds one HyperLogLog sketch of fixed size, merged after the shuffle.
    """
    return (orders.groupBy(month_of("created_on").alias("month"), branch_or_unknown("to_branch").alias("branch"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)), F.lit(0))
                 .cast("double").alias("customers")))


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Per month: invoice count and approximate median, 90th and 99th percentile value.

    An invoice's value is the sum of its lines' amounts; its month is that of
    its earliest line.
    """
    invoices = (orders.groupBy("invoice_no")
                .agg(F.sum(amount_or_zero("final_amount")).alias("value"),
                     F.min("created_on").alias("first")))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (invoices.groupBy(month_of("first").alias("month"))
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
            .select("month", "invoices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(orders: DataFrame, support: float = 0.01) -> DataFrame:
    """Product codes holding at least ``support`` of all order lines, with their counts.

    Counting per product code aggregates partially on every partition, so the
    shuffle carries one row per (partition, code); the counts are exact, which
    meets any error bound.  The total line count is a scalar sub-query.
    """
    n = orders.select(F.count(F.lit(1))).scalar()
    counts = orders.groupBy("product_code").agg(F.count(F.lit(1)).alias("c"))
    return (counts.where(F.col("c") >= F.lit(support) * n)
            .select("product_code", F.col("c").cast("double").alias("lines"),
                    (F.col("c") / n).cast("double").alias("share")))

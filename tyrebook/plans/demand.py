"""What sells: products ordered together, and the demand to expect next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.plans.filters import DateLike, as_date
from tyrebook.session import cut_lineage

# Products of one invoice that a task pairs with as many others.
PAIR_BLOCK = 1000

# A forecast is the mean of the last so many months; the number that was best
# over the last months tested is taken.  Each divides a year, so that errors
# can be compared in whole numbers.
SPANS = (1, 2, 3, 6, 12)
MONTHS_TESTED = 3


def products_bought_together(orders: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of products held by the same invoice, and how much more often than by chance.

    ``lift`` is 1 where two products meet as often as their own frequencies
    suggest.  The products of an invoice are cut into blocks and every two
    blocks are paired apart, so an invoice with very many products is spread
    over tasks; pairs are counted before they are shuffled.
    """
    held = orders.select("invoice_no", "product_code").distinct()
    sizes = held.groupBy("invoice_no").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = held.join(sizes, "invoice_no").withColumn("own", F.pmod(F.xxhash64("product_code"), F.col("blocks")).cast("int"))
    one = placed.select("invoice_no", F.col("product_code").alias("one"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    other = placed.select("invoice_no", F.col("product_code").alias("other"), F.col("own").alias("j"),
                          F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    pairs = (one.join(other, ["invoice_no", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("one") < F.col("other")))
             .groupBy(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("invoices")))
    alone = held.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    all_invoices = held.agg(F.count_distinct("invoice_no")).scalar()
    return (pairs.join(alone.select(F.col("product_code").alias("product_a"), F.col("n").alias("invoices_a")), "product_a")
            .join(alone.select(F.col("product_code").alias("product_b"), F.col("n").alias("invoices_b")), "product_b")
            .select("product_a", "product_b", "invoices", "invoices_a", "invoices_b",
                    (F.col("invoices").cast("double") * all_invoices
                     / (F.col("invoices_a").cast("double") * F.col("invoices_b"))).alias("lift")))


def _recent(span: int, ago: int) -> Column:
    """Demand of the ``span`` months before the month that lies ``ago`` months before the target."""
    return sum((F.col("demand")[m] for m in range(ago, ago + span)), F.lit(0))


def _best_span(demand: DataFrame, ago: int) -> int:
    """The span whose forecasts missed least, over all products, in the months before ``ago``."""
    year = max(SPANS)
    missed = demand.agg(*[
        F.sum(sum((F.abs(_recent(span, m) * (year // span) - F.col("demand")[m - 1] * year)
                   for m in range(ago + 1, ago + 1 + MONTHS_TESTED)), F.lit(0)).cast("decimal(38,0)"))
        for span in SPANS]).first()
    return min(zip(missed, SPANS), key=lambda m: (m[0] or 0, -m[1]))[1]


def forecast_product_demand(orders: DataFrame, month: DateLike = dt.date(2025, 4, 1)) -> DataFrame:
    """Expected demand per product in ``month``, and what the method gave for the month before.

    A product's monthly demand is summed once, into one short row; the
    forecast is the mean of its last months.  How many months is learned from
    earlier forecasts over all products.  The backtest learns only from lines
    before the month that it forecasts.  Months without lines count as 0.
    """
    first = as_date(month)
    ago = F.lit(first.year * 12 + first.month) - F.year("created_on") * 12 - F.month("created_on")
    months = range(1, 2 + MONTHS_TESTED + max(SPANS))
    demand = cut_lineage(orders.groupBy("product_code").agg(F.array(*[
        F.coalesce(F.sum(F.when(ago == m, F.col("quantity"))), F.lit(0)).cast("bigint") for m in months]).alias("demand")))
    expected = lambda months_ago: F.greatest(
        _recent(span := _best_span(demand, months_ago), months_ago) / F.lit(float(span)), F.lit(0.0))
    return demand.select("product_code", expected(0).alias("forecast"), expected(1).alias("backtest"),
                         F.col("demand")[0].alias("actual"))


# Reference SQL (DuckDB).

PRODUCTS_BOUGHT_TOGETHER_SQL = """
with held as (select distinct invoice_no, product_code from order_lines),
alone as (select product_code, count(*) as n from held group by 1)
select a.product_code as product_a, b.product_code as product_b, count(*) as invoices,
  any_value(x.n) as invoices_a, any_value(y.n) as invoices_b,
  count(*)::double * (select count(distinct invoice_no) from held) / (any_value(x.n) * any_value(y.n)) as lift
from held a join held b on a.invoice_no = b.invoice_no and a.product_code < b.product_code
join alone x on x.product_code = a.product_code join alone y on y.product_code = b.product_code
group by 1, 2
"""

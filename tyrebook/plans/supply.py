"""Stock against orders: what can be promised, and what should move between branches.

Names of products and branches are compared ignoring case and outer blanks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tyrebook.functions.values import norm_upper
from tyrebook.operators.ordering import running_totals
from tyrebook.plans.filters import DateLike, as_date
from tyrebook.plans.stock import ON_HAND_STATUSES


def _name(column: str) -> Column:
    return F.nullif(norm_upper(column), F.lit(""))


def _pieces(column: str) -> Column:
    return F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)).cast("bigint")


def _stock(inventory: DataFrame) -> DataFrame:
    """Pieces on hand per branch (null: at no branch) and product."""
    return (inventory.where(F.lower(F.trim("status")).isin(*ON_HAND_STATUSES))
            .groupBy(_name("to_branch").alias("branch"), _name("product_name").alias("product"))
            .agg(F.sum(_pieces("product_qty")).alias("stock")).where(F.col("product").isNotNull()))


def _served(wanted: str, stock: str) -> Column:
    """What a row gets of ``stock`` when all earlier rows of the queue were served first."""
    before = F.col(f"{wanted}_run") - F.col(wanted)
    return F.greatest(F.least(F.col(wanted), F.coalesce(stock, F.lit(0)) - before), F.lit(0))


def plan_order_supply(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Promise stock to open orders, first come first served.

    Every order takes what its own branch has left, then, in the same order,
    what is left of the product anywhere; the rest must be bought.  What the
    queue took before an order is a running sum by day, so a product that
    most orders want is spread over tasks.
    """
    queue = ["ordered_on", "invoice_no", F.col("branch").isNull(), "branch"]
    day = F.to_date("ordered_on")
    wanted = (orders.where(F.col("fulfilled") == 0)
              .groupBy("invoice_no", _name("to_branch").alias("branch"), _name("product_name").alias("product"))
              .agg(F.min("created_on").alias("ordered_on"), F.sum(_pieces("quantity")).alias("quantity"))
              .where(F.col("product").isNotNull()))
    stock = _stock(inventory)
    # An order without a branch waits in a queue of its own, which has no stock.
    at_branch = running_totals(wanted.withColumn("place", F.coalesce("branch", F.lit(""))),
                               ["product", "place"], queue, day, ["quantity"])
    first = (at_branch.join(stock.where(F.col("branch").isNotNull()).withColumnRenamed("branch", "place"),
                            ["product", "place"], "left")
             .withColumn("own_branch", _served("quantity", "stock"))
             .select("invoice_no", "branch", "product", "ordered_on", "quantity", "own_branch",
                     (F.col("quantity") - F.col("own_branch")).alias("lacking")))
    left = (stock.groupBy("product").agg(F.sum("stock").alias("stock"))
            .join(first.groupBy("product").agg(F.sum("own_branch").alias("taken")), "product")
            .select("product", (F.col("stock") - F.col("taken")).alias("left")))
    return (running_totals(first, ["product"], queue, day, ["lacking"]).join(left, "product", "left")
            .withColumn("elsewhere", _served("lacking", "left"))
            .select("invoice_no", "branch", "product", "ordered_on", "quantity", "own_branch", "elsewhere",
                    (F.col("lacking") - F.col("elsewhere")).alias("to_buy")))


def propose_stock_transfers(inventory: DataFrame, orders: DataFrame, date_from: DateLike = dt.date(2025, 1, 1),
                            date_to: DateLike = dt.date(2025, 3, 31)) -> DataFrame:
    """Transfers from branches that hold more of a product than they sell to those that hold less.

    A branch's need is what it delivered in the period.  Per product, spare
    pieces and lacking pieces are laid end to end, largest branch first; where
    a branch's stretch of the one overlaps a stretch of the other, the pieces
    move.  That needs fewer transfers than there are branches concerned.  A
    task holds one row per branch of a product, whatever the number of units.
    """
    sold = (orders.where((F.col("fulfilled") == 1) & F.to_date("created_on").between(as_date(date_from), as_date(date_to)))
            .groupBy(_name("to_branch").alias("branch"), _name("product_name").alias("product"))
            .agg(F.sum(_pieces("quantity")).alias("need")))
    gap = F.coalesce("stock", F.lit(0)) - F.coalesce("need", F.lit(0))
    sides = (_stock(inventory).join(sold, ["branch", "product"], "full")
             .where(F.col("branch").isNotNull() & F.col("product").isNotNull())
             .select("product", "branch", (gap > 0).alias("gives"), F.abs(gap).alias("pieces")).where("pieces > 0"))
    laid = Window.partitionBy("product", "gives").orderBy(F.desc("pieces"), "branch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ends = Window.partitionBy("product").orderBy("end", "gives")
    onward = ends.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    side = F.struct("branch", "pieces")
    return (sides.withColumn("end", F.sum("pieces").over(laid))
            .select("product", (F.col("end") - F.coalesce(F.lag("end").over(ends), F.lit(0))).alias("quantity"),
                    F.first(F.when(F.col("gives"), side), ignorenulls=True).over(onward).alias("giver"),
                    F.first(F.when(~F.col("gives"), side), ignorenulls=True).over(onward).alias("taker"))
            .where((F.col("quantity") > 0) & F.col("giver").isNotNull() & F.col("taker").isNotNull())
            .select("product", F.col("giver.branch").alias("from_branch"), F.col("taker.branch").alias("to_branch"),
                    "quantity", F.col("giver.pieces").alias("spare"), F.col("taker.pieces").alias("lack")))


# Reference SQL (DuckDB).

PLAN_ORDER_SUPPLY_SQL = """
with wanted as (
  select invoice_no, nullif(upper(trim(to_branch)), '') as branch, upper(trim(product_name)) as product,
    min(created_on) as ordered_on, sum(greatest(coalesce(quantity, 0), 0)) as quantity
  from order_lines where fulfilled = 0 and trim(product_name) <> '' group by 1, 2, 3),
stock as (
  select nullif(upper(trim(to_branch)), '') as branch, upper(trim(product_name)) as product,
    sum(greatest(coalesce(product_qty, 0), 0)) as pieces
  from inventory where lower(trim(status)) in ('received', 'invt_received') and trim(product_name) <> '' group by 1, 2),
near as (
  select w.*, case when w.branch is null then 0 else greatest(0, least(quantity, coalesce(s.pieces, 0) + quantity
    - sum(quantity) over (partition by w.product, w.branch order by ordered_on, invoice_no))) end as own_branch
  from wanted w left join stock s on s.product = w.product and s.branch = w.branch),
pool as (
  select product, sum(pieces) - coalesce((select sum(own_branch) from near n where n.product = s.product), 0) as pieces
  from stock s group by 1),
far as (
  select n.*, greatest(0, least(quantity - own_branch, coalesce(p.pieces, 0) + quantity - own_branch
    - sum(quantity - own_branch) over (partition by n.product order by ordered_on, invoice_no, n.branch nulls last))) as elsewhere
  from near n left join pool p on p.product = n.product)
select invoice_no, branch, product, ordered_on, cast(quantity as bigint), cast(own_branch as bigint),
  cast(elsewhere as bigint), cast(quantity - own_branch - elsewhere as bigint)
from far
"""

"""Stock analytics: stock on hand, valuation, ageing, running ledger, transfers, suppliers.

The running stock ledger is a cumulative window per product.  A window puts
all rows of one product in one task, so for the hot product the ledger is
computed in two passes instead: a per-(product, time bucket) total, a small
window over the bucket totals for the opening balance, and a window inside
each (product, bucket) partition for the running sum.  The result is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tyrebook.functions.values import average_price, norm_upper, total
from tyrebook.plans.filters import DateLike, as_date

ON_HAND_STATUSES = ("received", "invt_received")


def _on_hand(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.lower(F.trim("status")).isin(*ON_HAND_STATUSES))


def _qty_value(qty: str = "product_qty", price: str = "purchase_price"):
    return F.coalesce(F.col(qty) * F.col(price), F.lit(0).cast("decimal(18,2)"))


def stock_on_hand_by_branch_product(inventory: DataFrame) -> DataFrame:
    """Units and quantity on hand per branch and product, with ordered / free units."""
    return (_on_hand(inventory)
            .groupBy(norm_upper("to_branch").alias("branch"), "product_id")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.sum(F.coalesce("product_qty", F.lit(0))).cast("bigint").alias("qty"),
                 F.count(F.when(F.col("ordered") == "1", 1)).alias("ordered_units"),
                 F.count(F.when(F.col("ordered") == "0", 1)).alias("free_units")))


def stock_valuation_by_branch(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Value of stock on hand per branch and product category at purchase cost.

    Units are first reduced to one row per (branch, product) before the
    catalogue join, so the join input does not grow with the number of units.
    """
    per_product = (_on_hand(inventory)
                   .groupBy(norm_upper("to_branch").alias("branch"), "product_id")
                   .agg(F.count(F.lit(1)).alias("units"),
                        F.sum("product_qty").alias("qty"),
                        F.sum(_qty_value()).alias("value")))
    cats = products.select(F.col("id").alias("product_id"), F.upper("category").alias("cat"))
    j = per_product.join(cats, "product_id", "left")
    return (j.groupBy("branch", F.coalesce("cat", F.lit("UNKNOWN")).alias("category"))
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("qty").cast("bigint").alias("qty"),
                 total(F.sum("value")).alias("value")))


def slow_moving_stock(inventory: DataFrame, as_of: DateLike = dt.date(2025, 3, 31),
                      age_days: int = 180) -> DataFrame:
    """On-hand, never-transferred stock older than ``age_days`` as of a date."""
    cutoff = F.date_sub(F.lit(as_date(as_of)), age_days).cast("timestamp_ntz")
    return (_on_hand(inventory)
            .where((F.col("created_on") < cutoff) & F.col("transfer_id").isNull())
            .groupBy(norm_upper("to_branch").alias("branch"), "product_id")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.sum(F.coalesce("product_qty", F.lit(0))).cast("bigint").alias("qty"),
                 F.min("created_on").alias("oldest"),
                 total(F.sum(_qty_value())).alias("value")))


def current_weighted_average_cost(inventory: DataFrame) -> DataFrame:
    """Weighted average purchase cost and stock quantity per product over all stock rows."""
    both = F.col("product_qty").isNotNull() & F.col("purchase_price").isNotNull()
    agg = (inventory.where(F.col("product_id").isNotNull())
           .groupBy("product_id")
           .agg(F.sum("product_qty").alias("total_qty"),
                F.sum(F.when(both, F.col("product_qty") * F.col("purchase_price"))).alias("value")))
    return agg.select("product_id", F.col("total_qty").cast("bigint").alias("total_qty"),
                      total(F.col("value")).alias("value"),
                      average_price(F.col("value"), F.col("total_qty")).alias("average_price"))


def vendor_lead_times(incoming: DataFrame) -> DataFrame:
    """Per supplier: shipments received, how many late, mean and largest delay in days."""
    vendor = F.trim("vendor_name")
    vendor = F.when(vendor.isNull() | (vendor == ""), F.lit("UNKNOWN")).otherwise(vendor)
    delay = F.datediff("received_date", "expected_date")
    return (incoming.where(F.col("received_date").isNotNull())
            .select(vendor.alias("vendor"), delay.alias("delay"))
            .groupBy("vendor")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count(F.when(F.col("delay") > 0, 1)).alias("late"),
                 F.avg("delay").alias("avg_delay"),
                 F.max("delay").cast("int").alias("max_delay")))


def overdue_incoming_stock(incoming: DataFrame,
                           as_of: DateLike = dt.date(2025, 3, 31)) -> DataFrame:
    """Announced stock not received by its expected date, as of a date."""
    day = F.lit(as_date(as_of))
    return (incoming.where((F.col("expected_date") < day)
                           & (F.col("received_date").isNull() | (F.col("received_date") > day)))
            .select("inventory_id", "product_id", "vendor_name", "invoice_no", "expected_date",
                    F.datediff(day, "expected_date").cast("int").alias("days_late"),
                    "product_qty"))


def branch_transfer_flows(inventory: DataFrame) -> DataFrame:
    """Monthly units, transfers and products moved between each pair of branches."""
    return (inventory.where(F.col("transfer_id").isNotNull() & F.col("transfer_date").isNotNull())
            .groupBy(F.date_format("transfer_date", "yyyy-MM").alias("month"),
                     norm_upper("from_branch").alias("from_branch"),
                     norm_upper("to_branch").alias("to_branch"))
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count_distinct("transfer_id").alias("transfers"),
                 F.count_distinct("product_id").alias("products")))


def stock_movement(log: DataFrame) -> F.Column:
    """Signed quantity of a stock log row: receipts add, sales subtract, others 0."""
    s = F.lower("status")
    return (F.when(s == "invt_received", F.coalesce("product_qty", F.lit(0)))
            .when(s == "sales_inventory", -F.coalesce("qty", F.lit(0)))
            .otherwise(F.lit(0))).cast("bigint")


def running_stock_by_product(log: DataFrame, bucket: str = "day") -> DataFrame:
    """Every log movement with its product's running balance (by created_on, then id).

    The balance is split into an opening balance per (product, ``bucket``)
    from a small window over bucket totals, plus a running sum inside each
    (product, bucket) window partition, so no task holds a whole product.
    """
    rows = (log.where(F.col("product_id").isNotNull())
            .select("id", "product_id", "created_on", stock_movement(log).alias("movement"),
                    F.date_trunc(bucket, "created_on").alias("bucket")))
    totals = rows.groupBy("product_id", "bucket").agg(F.sum("movement").alias("bucket_total"))
    before = Window.partitionBy("product_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    opening = totals.select("product_id", "bucket",
                            F.coalesce(F.sum("bucket_total").over(before), F.lit(0))
                            .alias("opening"))
    inside = Window.partitionBy("product_id", "bucket").orderBy("created_on", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.join(opening, ["product_id", "bucket"], "inner")
            .select("id", "product_id", "created_on", "movement",
                    (F.col("opening") + F.sum("movement").over(inside)).cast("bigint")
                    .alias("balance")))


def cost_of_sales(log: DataFrame, slice_: str = "day") -> DataFrame:
    """Every sale with its cost at the product's average purchase price in force at that time.

    That price is the one of the latest earlier receipt (by created_on, then
    id) that has one.  Each time slice of a product starts from the last price
    of the slices before it, so no task holds a whole product, and a later
    receipt never changes an earlier sale.
    """
    kind = F.lower("status")
    rows = (log.where(F.col("product_id").isNotNull() & kind.isin("invt_received", "sales_inventory"))
            .select("id", "product_id", "created_on", "sale_price", F.coalesce("qty", F.lit(0)).alias("qty"),
                    (kind == "sales_inventory").alias("is_sale"), F.when(kind == "invt_received", F.col("average_price")).alias("price"),
                    F.date_trunc(slice_, "created_on").alias("slice")))
    last = rows.groupBy("product_id", "slice").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), F.struct("created_on", "id"))).alias("price"))
    earlier = Window.partitionBy("product_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = last.select("product_id", "slice", F.last("price", ignorenulls=True).over(earlier).alias("opening"))
    inside = Window.partitionBy("product_id", "slice").orderBy("created_on", "id").rowsBetween(Window.unboundedPreceding, -1)
    priced = rows.join(opening, ["product_id", "slice"]).withColumn(
        "unit_cost", F.coalesce(F.last("price", ignorenulls=True).over(inside), "opening"))
    sales, cost = F.coalesce("sale_price", F.lit(0)) * F.col("qty"), F.col("unit_cost") * F.col("qty")
    return priced.where("is_sale").select(
        "id", "product_id", "created_on", "qty", F.col("unit_cost").cast("decimal(18,2)").alias("unit_cost"),
        *[c.cast("decimal(38,2)").alias(n) for c, n in ((sales, "sales"), (cost, "cost"), (sales - cost, "margin"))])


def stock_cover_days(inventory: DataFrame, orders: DataFrame, products: DataFrame,
                     as_of: DateLike = dt.date(2025, 3, 31), window_days: int = 90) -> DataFrame:
    """Days of stock cover per branch and product as of a date.

    On hand: quantity of on-hand stock rows per (branch, product).  Demand:
    quantity of despatched order lines created in the ``window_days`` days up
    to ``as_of``, mapped to a product through the catalogue code (lowest id
    per code; lines whose code is not in the catalogue are left out), per
    normalised branch.  cover_days = on-hand quantity / (demand / window);
    null when there was no demand.  Both sides are aggregated before the
    join, which is one row per (branch, product).
    """
    day = F.lit(as_date(as_of))
    on_hand = (_on_hand(inventory).where(F.col("product_id").isNotNull() & (F.to_date("created_on") <= day))
               .groupBy(norm_upper("to_branch").alias("branch"), "product_id")
               .agg(F.sum(F.coalesce("product_qty", F.lit(0))).cast("bigint").alias("on_hand")))
    codes = (products.where(F.col("product_code").isNotNull())
             .groupBy("product_code").agg(F.min("id").alias("product_id")))
    recent = orders.where((F.col("fulfilled") == 1)
                          & F.to_date("created_on").between(F.date_sub(day, window_days - 1), day))
    demand = (recent.groupBy(norm_upper("to_branch").alias("branch"), "product_code")
              .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("qty"))
              .join(codes, "product_code", "inner")
              .groupBy("branch", "product_id").agg(F.sum("qty").cast("bigint").alias("sold")))
    h, d = on_hand.alias("h"), demand.alias("d")
    joined = h.join(d, F.col("h.branch").eqNullSafe(F.col("d.branch"))
                    & (F.col("h.product_id") == F.col("d.product_id")), "full")
    daily = F.col("sold") / F.lit(window_days)
    return joined.select(
        F.coalesce("h.branch", "d.branch").alias("branch"),
        F.coalesce("h.product_id", "d.product_id").alias("product_id"),
        F.coalesce("on_hand", F.lit(0)).cast("bigint").alias("on_hand"),
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold_in_window"),
        F.when(F.col("sold") > 0,
               F.round(F.coalesce("on_hand", F.lit(0)) / daily, 1)).cast("double")
        .alias("cover_days"))


# Reference SQL (DuckDB) with the standard parameters used by ``tyrebook.runs``.

_ON_HAND = "lower(trim(status)) in ('received', 'invt_received')"

STOCK_ON_HAND_BY_BRANCH_PRODUCT_SQL = f"""
select upper(trim(to_branch)) as branch, product_id, count(*) as units,
  cast(sum(coalesce(product_qty, 0)) as bigint) as qty,
  count(*) filter (where ordered = '1') as ordered_units,
  count(*) filter (where ordered = '0') as free_units
from inventory where {_ON_HAND} group by 1, 2
"""

STOCK_VALUATION_BY_BRANCH_SQL = f"""
select upper(trim(i.to_branch)) as branch, coalesce(upper(p.category), 'UNKNOWN') as category,
  count(*) as units, cast(sum(i.product_qty) as bigint) as qty,
  cast(sum(coalesce(i.product_qty * i.purchase_price, 0)) as decimal(38,2)) as value
from inventory i left join products p on p.id = i.product_id
where {_ON_HAND.replace('status', 'i.status')} group by 1, 2
"""

SLOW_MOVING_STOCK_SQL = f"""
select upper(trim(to_branch)) as branch, product_id, count(*) as units,
  cast(sum(coalesce(product_qty, 0)) as bigint) as qty, min(created_on) as oldest,
  cast(sum(coalesce(product_qty * purchase_price, 0)) as decimal(38,2)) as value
from inventory
where {_ON_HAND} and created_on < date '2025-03-31' - interval 180 day and transfer_id is null
group by 1, 2
"""

CURRENT_WEIGHTED_AVERAGE_COST_SQL = """
with g as (
  select product_id, sum(product_qty) as q,
    sum(case when product_qty is not null and purchase_price is not null
             then product_qty * purchase_price end) as v
  from inventory where product_id is not null group by 1)
select product_id, cast(q as bigint) as total_qty, cast(v as decimal(38,2)) as value,
  -- v / q rounded half away from zero to cents, in exact integer arithmetic
  cast(case when q > 0 then sign(coalesce(v, 0))
            * ((abs(cast(coalesce(v, 0) * 100 as hugeint)) * 2 + q) // (2 * q)) / 100.0
       else 0 end as decimal(18,2)) as average_price
from g
"""

VENDOR_LEAD_TIMES_SQL = """
with d as (
  select case when trim(vendor_name) is null or trim(vendor_name) = '' then 'UNKNOWN'
              else trim(vendor_name) end as vendor,
         date_diff('day', expected_date, received_date) as delay
  from incoming_stock where received_date is not null)
select vendor, count(*) as shipments, count(*) filter (where delay > 0) as late,
  avg(delay) as avg_delay, cast(max(delay) as integer) as max_delay
from d group by vendor
"""

OVERDUE_INCOMING_STOCK_SQL = """
select inventory_id, product_id, vendor_name, invoice_no, expected_date,
  cast(date_diff('day', expected_date, date '2025-03-31') as integer) as days_late, product_qty
from incoming_stock
where expected_date < date '2025-03-31'
  and (received_date is null or received_date > date '2025-03-31')
"""

BRANCH_TRANSFER_FLOWS_SQL = """
select strftime(transfer_date, '%Y-%m') as month, upper(trim(from_branch)) as from_branch,
  upper(trim(to_branch)) as to_branch, count(*) as units,
  count(distinct transfer_id) as transfers, count(distinct product_id) as products
from inventory where transfer_id is not null and transfer_date is not null group by 1, 2, 3
"""

RUNNING_STOCK_BY_PRODUCT_SQL = """
with m as (
  select id, product_id, created_on,
    cast(case when lower(status) = 'invt_received' then coalesce(product_qty, 0)
              when lower(status) = 'sales_inventory' then -coalesce(qty, 0) else 0 end
         as bigint) as movement
  from inventory_log where product_id is not null)
select id, product_id, created_on, movement,
  cast(sum(movement) over (partition by product_id order by created_on, id
                           rows between unbounded preceding and current row) as bigint) as balance
from m
"""

STOCK_COVER_DAYS_SQL = f"""
with h as (
  select upper(trim(to_branch)) as branch, product_id,
    sum(coalesce(product_qty, 0)) as on_hand
  from inventory where {_ON_HAND} and product_id is not null group by 1, 2),
c as (select product_code, min(id) as product_id from products
      where product_code is not null group by 1),
d as (
  select upper(trim(o.to_branch)) as branch, c.product_id, sum(coalesce(o.quantity, 0)) as sold
  from order_lines o join c on c.product_code = o.product_code
  where o.fulfilled = 1 and cast(o.created_on as date)
    between date '2025-03-31' - interval 89 day and date '2025-03-31'
  group by 1, 2)
select coalesce(h.branch, d.branch) as branch, coalesce(h.product_id, d.product_id) as product_id,
  cast(coalesce(h.on_hand, 0) as bigint) as on_hand,
  cast(coalesce(d.sold, 0) as bigint) as sold_in_window,
  case when d.sold > 0 then round(coalesce(h.on_hand, 0) / (d.sold / 90.0), 1) end as cover_days
from h full join d on h.branch is not distinct from d.branch and h.product_id = d.product_id
"""

COST_OF_SALES_SQL = """
with sold as (
  select id, product_id, created_on, coalesce(qty, 0) as qty, coalesce(sale_price, 0) as price
  from inventory_log where lower(status) = 'sales_inventory' and product_id is not null),
costed as (
  select s.*, (
    select r.average_price from inventory_log r
    where r.product_id = s.product_id and lower(r.status) = 'invt_received' and r.average_price is not null
      and (r.created_on < s.created_on or (r.created_on = s.created_on and r.id < s.id))
    order by r.created_on desc, r.id desc limit 1) as unit_cost
  from sold s)
select id, product_id, created_on, qty, unit_cost, cast(price * qty as decimal(38,2)) as sales,
  cast(unit_cost * qty as decimal(38,2)) as cost, cast(price * qty - unit_cost * qty as decimal(38,2)) as margin
from costed
"""

"""Sales reports over order lines: period summaries, line details, invoices, GST.

All money is summed as decimals; per-invoice and per-customer figures are
plain grouped aggregates (partial aggregation before the shuffle, so a hot
customer or product only adds one partial row per input partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tyrebook.functions.gst import gst_on_top, line_tax
from tyrebook.functions.values import (amount_or_zero, branch_or_unknown, dash_if_null,
                                       date_time_text, day_month_year, month_of, norm_upper,
                                       total)
from tyrebook.plans.filters import DateLike, as_date
from tyrebook.plans.sqltext import amount, branch_or_unknown as sql_branch

# Standard reporting period of the sales screens (one financial year).
PERIOD = ("2024-04-01", "2025-03-31")


def _sold_in(orders: DataFrame, date_from: DateLike, date_to: DateLike) -> DataFrame:
    """Approved lines (fulfilled = 1) whose creation day lies in the period.

    A period without a start begins a month ago, one without an end ends today.
    """
    lo = F.add_months(F.current_date(), -1) if date_from is None else F.lit(as_date(date_from))
    hi = F.current_date() if date_to is None else F.lit(as_date(date_to))
    return orders.where((F.col("fulfilled") == 1) & F.to_date("created_on").between(lo, hi))


def sales_by_party(orders: DataFrame, date_from: DateLike = None,
                   date_to: DateLike = None) -> DataFrame:
    """Quantity sold per customer over a period, with the last sale date."""
    return (_sold_in(orders, date_from, date_to)
            .groupBy("customer_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_qty"),
                 F.max("created_on").alias("last"))
            .select("customer_name", "total_qty", day_month_year("last").alias("order_date"))
            .orderBy(F.desc_nulls_last("total_qty"), "customer_name"))


def sales_by_product(orders: DataFrame, date_from: DateLike = None,
                     date_to: DateLike = None) -> DataFrame:
    """Quantity sold per product name over a period."""
    return (_sold_in(orders, date_from, date_to)
            .groupBy("product_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_qty"))
            .orderBy(F.desc_nulls_last("total_qty"), "product_name"))


def party_details(orders: DataFrame, party: str, date_from: DateLike = None,
                  date_to: DateLike = None) -> DataFrame:
    """Sold lines of customers whose trimmed name contains the trimmed party text."""
    text = party.strip(" ")
    return (_sold_in(orders, date_from, date_to)
            .where(F.trim("customer_name").contains(text))
            .orderBy(F.desc("created_on"), "invoice_no")
            .select("customer_name", "quantity", day_month_year("created_on").alias("order_date"),
                    F.col("invoice_no").alias("order_no"), "address"))


def product_sales_details(orders: DataFrame, product: str, date_from: DateLike = None,
                          date_to: DateLike = None) -> DataFrame:
    """Sold lines of one product (exact name) over a period; a blank product is refused."""
    if product is None or product.strip() == "":
        raise ValueError("a product name is required")
    return (_sold_in(orders, date_from, date_to)
            .where(F.col("product_name") == product)
            .orderBy(F.desc("created_on"), "customer_name")
            .select("customer_name", "quantity",
                    day_month_year("created_on").alias("order_date")))


def orders_in_progress(orders: DataFrame) -> DataFrame:
    """Unapproved orders per invoice with quantity, total and a flat 18 % GST estimate."""
    grouped = (orders.where(F.col("fulfilled") == 0)
               .groupBy("invoice_no", "customer_name", "to_branch")
               .agg(F.max("created_on").alias("created"),
                    F.sum("quantity").cast("bigint").alias("quantity"),
                    F.sum("total_price").alias("total_price"),
                    F.max("status").alias("status")))
    gst, final = gst_on_top(F.col("total_price"))
    return (grouped
            .select("invoice_no", "customer_name", "to_branch",
                    dash_if_null(date_time_text("created")).alias("created_on"),
                    "quantity", total(F.col("total_price")).alias("total_price"), "status",
                    total(gst).alias("gst"), total(final).alias("final_amount"))
            .orderBy(F.desc("invoice_no")))


_ITEM_FIELDS = ["product_name", "product_code", "quantity", "sale_price", "total_price",
                "final_amount"]


def invoice_documents(orders: DataFrame) -> DataFrame:
    """One nested document per invoice: header of the first line, GST figures, all lines.

    Lines are ordered by created_on, product_name, quantity, total_price,
    final_amount (nulls last), remaining columns breaking full ties.  The
    document's GST is the flat 18 % on the first line's amount, as printed on
    the invoice; ``subtotal_all`` gives the sum over every line.

    The lines are shuffled as plain rows: lists collected before the shuffle
    would be no shorter, and would carry the marks for nulls as well.
    """
    order_keys = ["created_on", "product_name", "quantity", "total_price", "final_amount",
                  "product_code", "sale_price", "customer_name", "address", "mobile", "gst_no"]
    line = F.struct(*[e for c in order_keys for e in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    docs = (orders.select("invoice_no", *order_keys).repartition("invoice_no").groupBy("invoice_no")
            .agg(F.array_sort(F.collect_list(line)).alias("lines"),
                 F.sum("total_price").alias("subtotal_all")))
    first = F.col("lines")[0]
    a = F.coalesce(first["total_price"], F.lit(0).cast("decimal(18,2)"))
    gst, final = gst_on_top(a)
    items = F.transform("lines", lambda x: F.struct(*[x[c].alias(c) for c in _ITEM_FIELDS]))
    return docs.select(
        "invoice_no",
        dash_if_null(first["customer_name"]).alias("customer_name"),
        dash_if_null(first["address"]).alias("address"),
        dash_if_null(first["mobile"]).alias("mobile"),
        dash_if_null(first["gst_no"]).alias("gst_no"),
        dash_if_null(date_time_text(first["created_on"])).alias("created_on"),
        a.cast("decimal(18,2)").alias("first_line_amount"),
        total(F.col("subtotal_all")).alias("subtotal_all"),
        gst.alias("gst"),
        (gst / 2).cast("decimal(18,3)").alias("cgst"),
        (gst / 2).cast("decimal(18,3)").alias("sgst"),
        final.alias("final_amount"),
        items.alias("items"))


def gst_summary_by_month(orders: DataFrame) -> DataFrame:
    """Monthly GST return figures per rate: taxable value, tax, central and state halves."""
    taxable, tax = line_tax(F.col("total_price"), F.col("gst_perc"), F.col("gst_type"))
    sums = (orders.where(F.col("fulfilled") == 1)
            .groupBy(month_of("created_on").alias("month"), "gst_perc")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(taxable).alias("taxable"),
                 F.sum(tax).alias("tax")))
    half = total(F.round(F.col("tax") / 2, 2))
    return sums.select("month", "gst_perc", "lines",
                       total(F.round("taxable", 2)).alias("taxable"),
                       total(F.round("tax", 2)).alias("tax"),
                       half.alias("cgst"), half.alias("sgst"))


def branch_sales_daily(orders: DataFrame) -> DataFrame:
    """Daily sales per normalised branch: invoices, lines, quantity, GST-inclusive value."""
    return (orders
            .groupBy(F.to_date("created_on").alias("day"),
                     branch_or_unknown("to_branch").alias("branch"))
            .agg(F.count_distinct("invoice_no").alias("invoices"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("qty"),
                 total(F.sum(amount_or_zero("final_amount"))).alias("sales")))


def customer_sales_summary(orders: DataFrame) -> DataFrame:
    """Per customer id: first and last order, invoices, lines, quantity, sales, name variants."""
    return (orders.groupBy("customer_id")
            .agg(F.min("created_on").alias("first_order"),
                 F.max("created_on").alias("last_order"),
                 F.count_distinct("invoice_no").alias("invoices"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("qty"),
                 total(F.sum(amount_or_zero("final_amount"))).alias("sales"),
                 F.count_distinct("customer_name").alias("names")))


def invoice_consistency_check(orders: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, branch, status or fulfilment, or repeat.

    Identical rows are recognised by two independent hashes of all columns
    (96 bits) within the invoice, so the first shuffle carries the invoice,
    the hashes and the four compared columns instead of whole rows.  Per
    invoice the distinct values are then collected from the de-duplicated
    rows, so nulls count as a value of their own.
    """
    # Hashes skip nulls, so the null flags are hashed as well.
    cols = [F.col(c) for c in orders.columns] + [F.col(c).isNull() for c in orders.columns]
    distinct_rows = (orders.groupBy("invoice_no", F.xxhash64(*cols).alias("h1"),
                                    F.hash(*cols).alias("h2"))
                     .agg(F.count(F.lit(1)).alias("copies"),
                          F.first("customer_name").alias("customer_name"),
                          F.first(norm_upper("to_branch")).alias("branch"),
                          F.first("status").alias("status"),
                          F.first("fulfilled").alias("fulfilled")))

    def distinct_count(c):
        return F.size(F.collect_set(F.struct(F.col(c).alias("v"))))

    per_invoice = (distinct_rows.groupBy("invoice_no")
                   .agg(F.sum("copies").alias("lines"),
                        F.count(F.lit(1)).alias("distinct_lines"),
                        distinct_count("customer_name").alias("customers"),
                        distinct_count("branch").alias("branches"),
                        distinct_count("status").alias("statuses"),
                        distinct_count("fulfilled").alias("fulfilled_values")))
    out = per_invoice.select(
        "invoice_no", F.col("lines").cast("bigint").alias("lines"),
        *[F.col(c).cast("bigint").alias(c)
          for c in ("customers", "branches", "statuses", "fulfilled_values")],
        (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("repeated_lines"))
    return out.where((F.greatest("customers", "branches", "statuses", "fulfilled_values") > 1)
                     | (F.col("repeated_lines") > 0))


def branch_monthly_sales_growth(orders: DataFrame) -> DataFrame:
    """Month-over-month GST-inclusive sales per normalised branch.

    Lines are aggregated to (branch, month) first; the window that looks up
    the previous month then runs over one row per branch and month.
    """
    monthly = (orders.groupBy(branch_or_unknown("to_branch").alias("branch"),
                              month_of("created_on").alias("month"))
               .agg(total(F.sum(amount_or_zero("final_amount"))).alias("sales"),
                    F.count_distinct("invoice_no").alias("invoices")))
    w = Window.partitionBy("branch").orderBy("month")
    # Months without sales have no row: only the month right before counts.
    follows = F.lag("month").over(w) == F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    prev = F.when(follows, F.lag("sales").over(w))
    return monthly.select(
        "branch", "month", "invoices", "sales", prev.alias("previous_sales"),
        F.when(prev > 0, F.round((F.col("sales") - prev) * 100 / prev, 2).cast("double"))
        .alias("growth_pct"))


def customer_value_segments(orders: DataFrame, as_of: DateLike = "2025-03-31") -> DataFrame:
    """Recency / frequency / value scores (1-4) per customer id over despatched lines.

    Score thresholds are approximate quartiles of all customers, computed as
    one mergeable percentile summary instead of a global sort, so no task
    holds all customers.  Recency scores 4 for the most recent buyers.
    """
    day = F.lit(as_date(as_of))
    per_customer = (orders.where((F.col("fulfilled") == 1) & F.col("customer_id").isNotNull()
                                 & (F.to_date("created_on") <= day))
                    .groupBy("customer_id")
                    .agg(F.datediff(day, F.to_date(F.max("created_on"))).alias("recency_days"),
                         F.count_distinct("invoice_no").alias("invoices"),
                         total(F.sum(amount_or_zero("final_amount"))).alias("value")))
    cuts = per_customer.select(F.struct(*[
        F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], 10_000).alias(c)
        for c in ("recency_days", "invoices", "value")])).scalar()

    def score(c: str, higher_is_better: bool) -> F.Column:
        q = cuts[c]
        v = F.col(c).cast("double")
        s = (F.when(v <= q[0], 1).when(v <= q[1], 2).when(v <= q[2], 3).otherwise(4))
        return s if higher_is_better else (F.lit(5) - s)

    return per_customer.select(
        "customer_id", "recency_days", "invoices", "value",
        score("recency_days", False).alias("recency_score"),
        score("invoices", True).alias("frequency_score"),
        score("value", True).alias("value_score"))


# Reference SQL (DuckDB) with the standard parameters used by ``tyrebook.runs``.

_SOLD = ("fulfilled = 1 and cast(created_on as date) between date '2024-04-01'"
         " and date '2025-03-31'")

SALES_BY_PARTY_SQL = f"""
select customer_name, cast(sum(quantity) as bigint) as total_qty,
       strftime(max(created_on), '%d %b %Y') as order_date
from order_lines where {_SOLD} group by customer_name
"""

SALES_BY_PRODUCT_SQL = f"""
select product_name, cast(sum(quantity) as bigint) as total_qty
from order_lines where {_SOLD} group by product_name
"""

PARTY_DETAILS_SQL = f"""
select customer_name, quantity, strftime(created_on, '%d %b %Y') as order_date,
       invoice_no as order_no, address
from order_lines where {_SOLD} and contains(trim(customer_name), 'Roadlines')
"""

PRODUCT_SALES_DETAILS_SQL = f"""
select customer_name, quantity, strftime(created_on, '%d %b %Y') as order_date
from order_lines where {_SOLD} and product_name = 'Roadmax HL Milestar 295/80R22.5 18PR'
"""

ORDERS_IN_PROGRESS_SQL = """
with g as (
  select invoice_no, customer_name, to_branch, max(created_on) as c,
         cast(sum(quantity) as bigint) as quantity, sum(total_price) as t, max(status) as status
  from order_lines where fulfilled = 0 group by 1, 2, 3)
select invoice_no, customer_name, to_branch,
       coalesce(strftime(c, '%Y-%m-%d %H:%M:%S'), '-') as created_on, quantity,
       cast(t as decimal(38,2)) as total_price, status,
       cast(round(coalesce(t, 0) * 0.18, 2) as decimal(38,2)) as gst,
       cast(round(coalesce(t, 0) + coalesce(t, 0) * 0.18, 2) as decimal(38,2)) as final_amount
from g
"""

INVOICE_DOCUMENT_LINES_SQL = """
with l as (
  select *, row_number() over (partition by invoice_no order by created_on nulls last,
      product_name nulls last, quantity nulls last, total_price nulls last,
      final_amount nulls last, product_code nulls last, sale_price nulls last,
      customer_name nulls last, address nulls last, mobile nulls last, gst_no nulls last) as pos,
    sum(total_price) over (partition by invoice_no) as subtotal_all
  from order_lines),
f as (select * from l where pos = 1)
select f.invoice_no, coalesce(f.customer_name, '-') as customer_name,
  coalesce(f.address, '-') as address, coalesce(f.mobile, '-') as mobile,
  coalesce(f.gst_no, '-') as gst_no,
  coalesce(strftime(f.created_on, '%Y-%m-%d %H:%M:%S'), '-') as created_on,
  coalesce(f.total_price, 0) as first_line_amount, f.subtotal_all,
  round(coalesce(f.total_price, 0) * 0.18, 2) as gst,
  round(coalesce(f.total_price, 0) * 0.18, 2) * 0.5 as cgst,
  round(coalesce(f.total_price, 0) * 0.18, 2) * 0.5 as sgst,
  round(coalesce(f.total_price, 0) + coalesce(f.total_price, 0) * 0.18, 2) as final_amount,
  l.pos, l.product_name, l.product_code, l.quantity, l.sale_price, l.total_price,
  l.final_amount as line_final_amount
from f join l on l.invoice_no = f.invoice_no
"""



def _half_away(num: str, den: str) -> str:
    """SQL: num / den rounded half away from zero, in exact integer arithmetic."""
    return f"(sign({num}) * ((abs({num}) * 2 + {den}) // (2 * {den})))"


# The rate is a grouping key, so a group's tax is an exact fraction of its
# summed cents: exclusive lines add p*g/1e6, inclusive ones p*g/(100*(10000+g))
# (p in cents, g the rate in hundredths).  Everything below is exact.
GST_SUMMARY_BY_MONTH_SQL = f"""
with c as (
  select strftime(created_on, '%Y-%m') as month, gst_perc,
    coalesce(gst_type = 'Exclusive', false) as excl,
    cast(round(coalesce(total_price, 0) * 100) as hugeint) as p,
    cast(round(gst_perc * 100) as hugeint) as g
  from order_lines where fulfilled = 1),
s as (
  select month, gst_perc, count(*) as lines, max(g) as g,
    sum(case when excl then p else 0 end) as pe, sum(case when excl then 0 else p end) as pi
  from c group by 1, 2),
r as (
  select month, gst_perc, lines,
    pe * g * (10000 + g) + pi * g * 10000 as n, 1000000 * (10000 + g) as d,
    (pe + pi) * (10000 + g) - pi * g as tn, 10000 + g as td
  from s)
select month, gst_perc, lines,
  {_half_away('tn', 'td')} / 100.0 as taxable,
  {_half_away('100 * n', 'd')} / 100.0 as tax,
  {_half_away('50 * n', 'd')} / 100.0 as cgst,
  {_half_away('50 * n', 'd')} / 100.0 as sgst
from r
"""

BRANCH_SALES_DAILY_SQL = f"""
select cast(created_on as date) as day, {sql_branch('to_branch')} as branch,
  count(distinct invoice_no) as invoices, count(*) as lines,
  cast(sum(coalesce(quantity, 0)) as bigint) as qty,
  cast(sum(coalesce({amount('final_amount')}, 0)) as decimal(38,2)) as sales
from order_lines group by 1, 2
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
select customer_id, min(created_on) as first_order, max(created_on) as last_order,
  count(distinct invoice_no) as invoices, count(*) as lines,
  cast(sum(coalesce(quantity, 0)) as bigint) as qty,
  cast(sum(coalesce({amount('final_amount')}, 0)) as decimal(38,2)) as sales,
  count(distinct customer_name) as names
from order_lines group by customer_id
"""


def _distinct_with_null(c: str) -> str:
    return f"(count(distinct {c}) + max(case when {c} is null then 1 else 0 end))"


INVOICE_CONSISTENCY_CHECK_SQL = f"""
with d as (select count(*) as n from (select distinct * from order_lines)),
g as (
  select invoice_no, count(*) as lines,
    {_distinct_with_null('customer_name')} as customers,
    {_distinct_with_null('upper(trim(to_branch))')} as branches,
    {_distinct_with_null('status')} as statuses,
    {_distinct_with_null('fulfilled')} as fulfilled_values
  from order_lines group by invoice_no),
r as (
  select invoice_no, count(*) as distinct_lines
  from (select distinct * from order_lines) group by invoice_no)
select g.invoice_no, g.lines, g.customers, g.branches, g.statuses, g.fulfilled_values,
  g.lines - r.distinct_lines as repeated_lines
from g join r using (invoice_no)
where greatest(g.customers, g.branches, g.statuses, g.fulfilled_values) > 1
   or g.lines - r.distinct_lines > 0
"""

BRANCH_MONTHLY_SALES_GROWTH_SQL = f"""
with m as (
  select {sql_branch('to_branch')} as branch, strftime(created_on, '%Y-%m') as month,
    cast(sum(coalesce({amount('final_amount')}, 0)) as decimal(38,2)) as sales,
    count(distinct invoice_no) as invoices
  from order_lines group by 1, 2),
p as (select m.*, b.sales as previous_sales from m left join m b on b.branch = m.branch
  and b.month = strftime(cast(m.month || '-01' as date) - interval 1 month, '%Y-%m')),
c as (select *, cast(round(sales * 100) as hugeint) as s_c,
        cast(round(previous_sales * 100) as hugeint) as p_c from p)
-- growth in hundredths of a percent, rounded half away from zero in integers
select branch, month, invoices, sales, previous_sales,
  case when p_c > 0 then sign(s_c - p_c) * ((abs(s_c - p_c) * 20000 + p_c) // (2 * p_c)) / 100.0
  end as growth_pct
from c
"""

"""Receivables: credit balances, ledgers, despatch list, outstanding and ageing.

The balance and ledger screens join order lines to bills and payments before
grouping, so each sum is multiplied by the number of rows on the other sides.
The joined reports reproduce those figures exactly but never build the
line x bill x payment product: lines, bills and payments are each reduced
to one row per invoice (count and sum) and the multiplied sums are computed
arithmetically, which keeps the work linear even for a bill with millions of
payments.  The "corrected" reports count every line, bill and payment once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tyrebook.functions.values import amount_or_zero, blank_if_null, strict, total
from tyrebook.operators.ordering import running_totals
from tyrebook.plans.filters import DateLike, as_date
from tyrebook.plans.sqltext import amount

CREDIT_STATUS = "Approve With Credit"


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def bill_sums(bills: DataFrame) -> DataFrame:
    """Per invoice_no: number of bill rows and their summed total."""
    return (bills.groupBy("invoice_no")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("total_amount").alias("bill_total")))


def payment_sums(payments: DataFrame) -> DataFrame:
    """Per exact bill_no: number of payment rows and the sum of non-null amounts."""
    return (payments.groupBy(F.col("bill_no").alias("invoice_no"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("paid_amount").alias("paid_total")))


def _at_least_one(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1))


def _credit_groups(orders: DataFrame) -> DataFrame:
    keys = ["invoice_no", "status", "customer_name", "email_id", "contact_no", "address"]
    return (orders.where((F.col("fulfilled") == 1) & (F.col("status") == CREDIT_STATUS))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty")))


def _credit_output(df: DataFrame, quantity: Column, billed: Column, paid: Column) -> DataFrame:
    billed = F.coalesce(billed, _zero())
    paid = F.coalesce(paid, _zero())
    return df.select(
        "invoice_no", "status", "customer_name",
        blank_if_null("email_id").alias("customer_email"),
        blank_if_null("contact_no").alias("customer_contact"),
        blank_if_null("address").alias("customer_address"),
        quantity.cast("bigint").alias("quantity"),
        F.lit(1).cast("bigint").alias("total_orders"),
        total(billed).alias("total_amount"), total(paid).alias("paid_amount"),
        total(billed - paid).alias("balance_amount"))


def credit_balance(orders: DataFrame, bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Credit invoices with billed, paid and balance exactly as the line/bill/payment join gives.

    With L lines in a group, B bills and P payments of the invoice the joined
    sums are: quantity x max(B,1) x max(P,1), bill totals x L x max(P,1),
    payments x L x max(B,1).
    """
    g = (_credit_groups(orders)
         .join(bill_sums(bills), "invoice_no", "left")
         .join(payment_sums(payments), "invoice_no", "left"))
    return _credit_output(
        g,
        F.col("qty") * _at_least_one("bills") * _at_least_one("payments"),
        F.col("bill_total") * F.col("lines") * _at_least_one("payments"),
        F.col("paid_total") * F.col("lines") * _at_least_one("bills"))


def credit_balance_corrected(orders: DataFrame, bills: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """Credit invoices with each line, bill and payment counted once."""
    g = (_credit_groups(orders)
         .join(bill_sums(bills), "invoice_no", "left")
         .join(payment_sums(payments), "invoice_no", "left"))
    return _credit_output(g, F.col("qty"), F.col("bill_total"), F.col("paid_total"))


def customer_ledger(orders: DataFrame, bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Despatched invoices with billed, paid and balance exactly as the joined ledger gives.

    The bill total is a grouping key of the ledger, so bills are reduced to
    (invoice, total) with their multiplicity m; a line group with L lines
    then has quantity x m x max(P,1) and payments x L x m.
    """
    keys = ["invoice_no", "status", "customer_name", "email_id", "contact_no", "to_branch",
            "created_on"]
    lines = (orders.where(F.col("fulfilled") == 1).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty")))
    bill_totals = (bills.groupBy("invoice_no", "total_amount")
                   .agg(F.count(F.lit(1)).alias("copies")))
    g = (lines.join(bill_totals, "invoice_no", "left")
         .join(payment_sums(payments), "invoice_no", "left"))
    m = F.coalesce(F.col("copies"), F.lit(1))
    final = F.coalesce(F.col("total_amount"), _zero())
    paid = F.coalesce(F.col("paid_total") * F.col("lines") * m, _zero())
    return g.select(
        "invoice_no", "status", "customer_name",
        blank_if_null("email_id").alias("customer_email"),
        blank_if_null("contact_no").alias("customer_contact"),
        "to_branch",
        (F.col("qty") * m * _at_least_one("payments")).cast("bigint").alias("quantity"),
        F.to_date("created_on").alias("order_date"),
        total(final).alias("final_amount"), total(paid).alias("paid_amount"),
        total(final - paid).alias("balance_amount"))


def customer_ledger_corrected(orders: DataFrame, bills: DataFrame,
                              payments: DataFrame) -> DataFrame:
    """One ledger row per despatched invoice; header fields from its latest line.

    The latest line is found with a ``min`` over an ordering struct, which
    aggregates partially before the shuffle instead of collecting lines.
    """
    pick = F.struct(
        (-F.unix_micros(F.col("created_on").cast("timestamp"))).alias("newest"),
        F.col("customer_name").isNull().alias("n1"), F.col("customer_name").alias("customer_name"),
        F.col("status").isNull().alias("n2"), F.col("status").alias("status"),
        F.col("to_branch").isNull().alias("n3"), F.col("to_branch").alias("to_branch"),
        F.col("created_on").alias("created_on"))
    lines = (orders.where(F.col("fulfilled") == 1).groupBy("invoice_no")
             .agg(F.min(pick).alias("h"), F.sum("quantity").alias("qty")))
    g = (lines.join(bill_sums(bills), "invoice_no", "left")
         .join(payment_sums(payments), "invoice_no", "left"))
    final = F.coalesce(F.col("bill_total"), _zero())
    paid = F.coalesce(F.col("paid_total"), _zero())
    return g.select(
        "invoice_no", F.col("h.customer_name").alias("customer_name"),
        F.col("h.status").alias("status"), F.col("h.to_branch").alias("to_branch"),
        F.col("qty").cast("bigint").alias("quantity"),
        F.to_date(F.col("h.created_on")).alias("order_date"),
        total(final).alias("final_amount"), total(paid).alias("paid_amount"),
        total(final - paid).alias("balance_amount"))


def despatch_list(orders: DataFrame, payments: DataFrame, offset: int = 0,
                  limit: int = 10) -> DataFrame:
    """One page of despatched invoices, newest first, with GST total, paid and balance.

    The page is cut before payments are joined: sorting needs no payment
    figures, so only the page's invoices (at most offset + limit, a proven
    bound) are broadcast to select their payments.
    """
    keys = ["invoice_no", "customer_name", "to_branch", "created_on", "order_date", "status"]
    order = [F.desc("created_on"), F.asc("invoice_no"), F.asc("customer_name"),
             F.asc("to_branch"), F.asc("order_date"), F.asc("status")]
    groups = (orders.where(F.col("fulfilled") == 1).groupBy(*keys)
              .agg(F.sum("quantity").alias("quantity"),
                   F.sum(strict(F.col("final_amount").try_cast("decimal(18,2)"),
                                F.col("final_amount"), "an amount")).alias("total_amount")))
    page = groups.orderBy(*order).offset(offset).limit(limit)
    page_invoices = page.select(F.col("invoice_no").alias("bill_no")).distinct()
    paid = payment_sums(payments.join(F.broadcast(page_invoices), "bill_no", "left_semi"))
    total_amount = F.col("total_amount")
    paid_amount = F.coalesce(F.col("paid_total"), _zero())
    w = Window.orderBy(*order)
    return (page.join(paid, "invoice_no", "left")
            .select((F.row_number().over(w) + offset).cast("int").alias("position"),
                    "invoice_no", "customer_name", "to_branch",
                    F.to_date("created_on").alias("fulfilled_date"), "order_date", "status",
                    F.col("quantity").cast("bigint").alias("quantity"),
                    total(total_amount).alias("total_amount"), total(paid_amount).alias("paid_amount"),
                    total(total_amount - paid_amount).alias("balance_amount")))


def customer_outstanding(orders: DataFrame, bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Outstanding receivable per customer over invoices with a despatched line."""
    invoices = (orders.groupBy("invoice_no")
                .agg(F.max((F.col("fulfilled") == 1).cast("int")).alias("despatched"),
                     F.min("customer_id").alias("customer_id"))
                .where(F.col("despatched") == 1))
    inv = (invoices.join(bill_sums(bills), "invoice_no", "left")
           .join(payment_sums(payments), "invoice_no", "left")
           .select("customer_id",
                   F.coalesce("bill_total", _zero()).alias("billed"),
                   F.coalesce("paid_total", _zero()).alias("paid")))
    return (inv.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 total(F.sum("billed")).alias("billed"),
                 total(F.sum("paid")).alias("paid"),
                 total(F.sum(F.col("billed") - F.col("paid"))).alias("balance"),
                 F.count(F.when(F.col("billed") - F.col("paid") > 0, 1)).alias("open_invoices")))


def customer_statements(orders: DataFrame, bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Statement of account: each day's bills and payments of an invoice, and the balance after them.

    Covers invoices with a despatched line; an invoice belongs to the smallest
    customer id among its lines, and those without one share an account.  The
    last balance of an account is what ``customer_outstanding`` reports.
    Running sums are split by day, so a large account is spread over tasks.
    """
    invoices = (orders.groupBy("invoice_no")
                .agg(F.max((F.col("fulfilled") == 1).cast("int")).alias("despatched"), F.min("customer_id").alias("customer_id"))
                .where(F.col("despatched") == 1).drop("despatched"))

    def entries(rows: DataFrame, kind: str, invoice: str, amount: Column) -> DataFrame:
        return (rows.groupBy(F.col(invoice).alias("invoice_no"), F.lit(kind).alias("kind"), F.to_date("created_on").alias("day"))
                .agg(total(F.coalesce(F.sum(amount), _zero())).alias("amount")))

    booked = (entries(bills, "bill", "invoice_no", F.col("total_amount"))
              .unionByName(entries(payments, "payment", "bill_no", -F.col("paid_amount")))
              .join(invoices, "invoice_no")
              .withColumn("account", F.coalesce(F.col("customer_id").cast("string"), F.lit(""))))
    return (running_totals(booked, ["account"], ["day", "kind", "invoice_no"], F.col("day"), ["amount"])
            .select("customer_id", "invoice_no", "kind", "day", "amount", total(F.col("amount_run")).alias("balance")))


def payment_reversals(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Bills with a refund (a negative payment), or whose payments still exceed their total.

    Bill numbers are compared without trailing blanks.  A number with several
    bills has the total of its first one; one without a bill has no total, and
    nothing to exceed.
    """
    paid, zero = F.col("paid_amount"), F.lit(0)
    sums = (payments.groupBy(F.rtrim("bill_no").alias("bill_no"))
            .agg(total(F.coalesce(F.sum(F.when(paid > 0, paid)), zero)).alias("paid"),
                 total(F.coalesce(F.sum(F.when(paid < 0, -paid)), zero)).alias("refunded")))
    totals = (bills.groupBy(F.rtrim("invoice_no").alias("bill_no"))
              .agg(F.min(F.struct("created_on", "total_amount")).alias("first"))
              .select("bill_no", F.col("first.total_amount").alias("total_amount")))
    net = F.col("paid") - F.col("refunded")
    over = F.when(F.col("total_amount").isNotNull(), F.greatest(net - F.col("total_amount"), zero))
    return (sums.join(totals, "bill_no", "left")
            .select("bill_no", "total_amount", "paid", "refunded", total(net).alias("net_paid"), total(over).alias("overpaid"))
            .where((F.col("refunded") > 0) | (F.col("overpaid") > 0)))


AGE_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")]
OLDEST_BUCKET = "181+"


def receivables_ageing(bills: DataFrame, payments: DataFrame,
                       as_of: DateLike = dt.date(2025, 3, 31)) -> DataFrame:
    """Open bill balances as of a date, bucketed by the bill's age in days."""
    day = F.lit(as_date(as_of))
    open_bills = (bills.where(F.to_date("created_on") <= day)
                  .groupBy("invoice_no")
                  .agg(F.min("created_on").alias("first"), F.sum("total_amount").alias("total")))
    paid = payment_sums(payments.where(F.to_date("created_on") <= day))
    b = (open_bills.join(paid, "invoice_no", "left")
         .select(F.datediff(day, F.to_date("first")).alias("age"),
                 (F.col("total") - F.coalesce("paid_total", _zero())).alias("due"))
         .where(F.col("due") > 0))
    bucket = F.lit(OLDEST_BUCKET)
    for limit, label in reversed(AGE_BUCKETS):
        bucket = F.when(F.col("age") <= limit, F.lit(label)).otherwise(bucket)
    return (b.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("bills"), total(F.sum("due")).alias("outstanding")))


def bill_line_reconciliation(orders: DataFrame, bills: DataFrame) -> DataFrame:
    """Invoices with no bill, no lines, several bills, or a bill total unlike the lines."""
    lines = (orders.groupBy("invoice_no")
             .agg(F.sum(amount_or_zero("final_amount")).alias("lines_total")))
    b = bill_sums(bills)
    j = lines.join(b, "invoice_no", "full")
    issue = (F.when(F.col("bills").isNull(), "no bill")
             .when(F.col("lines_total").isNull(), "no lines")
             .when(F.col("bills") > 1, "several bills")
             .when(F.col("bill_total") != F.col("lines_total"), "mismatch"))
    return (j.select("invoice_no", total(F.col("lines_total")).alias("lines_total"),
                     total(F.col("bill_total")).alias("bill_total"),
                     F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills"),
                     issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def payment_mode_summary(payments: DataFrame) -> DataFrame:
    """Monthly payments per normalised payment mode, with refund counts."""
    mode = F.lower(F.trim("_type"))
    mode = F.when(mode.isNull() | (mode == ""), F.lit("unknown")).otherwise(mode)
    return (payments.groupBy(F.date_format("created_on", "yyyy-MM").alias("month"),
                             mode.alias("mode"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 total(F.coalesce(F.sum("paid_amount"), _zero())).alias("amount"),
                 F.count(F.when(F.col("paid_amount") < 0, 1)).alias("refunds")))


# Reference SQL (DuckDB).

_BILLS = "(select invoice_no, sum(total_amount) as t from bill_details group by 1)"
_PAID = "(select bill_no, sum(paid_amount) as p from payment_history group by 1)"

CREDIT_BALANCE_CORRECTED_SQL = f"""
with g as (
  select invoice_no, status, customer_name, email_id, contact_no, address,
         sum(quantity) as q from order_lines
  where fulfilled = 1 and status = 'Approve With Credit' group by 1, 2, 3, 4, 5, 6)
select g.invoice_no, g.status, g.customer_name, coalesce(g.email_id, '') as customer_email,
  coalesce(g.contact_no, '') as customer_contact, coalesce(g.address, '') as customer_address,
  cast(g.q as bigint) as quantity, cast(1 as bigint) as total_orders,
  cast(coalesce(b.t, 0) as decimal(38,2)) as total_amount,
  cast(coalesce(p.p, 0) as decimal(38,2)) as paid_amount,
  cast(coalesce(b.t, 0) - coalesce(p.p, 0) as decimal(38,2)) as balance_amount
from g left join {_BILLS} b on b.invoice_no = g.invoice_no
left join {_PAID} p on p.bill_no = g.invoice_no
"""

CUSTOMER_LEDGER_CORRECTED_SQL = f"""
with r as (
  select *, row_number() over (partition by invoice_no order by created_on desc,
    customer_name nulls last, status nulls last, to_branch nulls last) as rn,
    sum(quantity) over (partition by invoice_no) as q
  from order_lines where fulfilled = 1)
select r.invoice_no, r.customer_name, r.status, r.to_branch, cast(r.q as bigint) as quantity,
  cast(r.created_on as date) as order_date,
  cast(coalesce(b.t, 0) as decimal(38,2)) as final_amount,
  cast(coalesce(p.p, 0) as decimal(38,2)) as paid_amount,
  cast(coalesce(b.t, 0) - coalesce(p.p, 0) as decimal(38,2)) as balance_amount
from r left join {_BILLS} b on b.invoice_no = r.invoice_no
left join {_PAID} p on p.bill_no = r.invoice_no
where r.rn = 1
"""

DESPATCH_LIST_SQL = f"""
with g as (
  select invoice_no, customer_name, to_branch, created_on, order_date, status,
    sum(quantity) as quantity, sum(cast(final_amount as decimal(18,2))) as total_amount
  from order_lines where fulfilled = 1 group by 1, 2, 3, 4, 5, 6),
o as (
  select g.*, coalesce(p.p, 0) as paid,
    row_number() over (order by created_on desc, invoice_no, customer_name, to_branch,
                       order_date, status) as position
  from g left join {_PAID} p on p.bill_no = g.invoice_no)
select cast(position as integer) as position, invoice_no, customer_name, to_branch,
  cast(created_on as date) as fulfilled_date, order_date, status,
  cast(quantity as bigint) as quantity, cast(total_amount as decimal(38,2)) as total_amount,
  cast(paid as decimal(38,2)) as paid_amount,
  cast(total_amount - paid as decimal(38,2)) as balance_amount
from o where position between 1 and 10
"""

CUSTOMER_OUTSTANDING_SQL = f"""
with i as (
  select invoice_no, min(customer_id) as customer_id from order_lines group by invoice_no
  having max(case when fulfilled = 1 then 1 else 0 end) = 1),
v as (
  select i.customer_id, coalesce(b.t, 0) as billed, coalesce(p.p, 0) as paid
  from i left join {_BILLS} b on b.invoice_no = i.invoice_no
  left join {_PAID} p on p.bill_no = i.invoice_no)
select customer_id, count(*) as invoices, cast(sum(billed) as decimal(38,2)) as billed,
  cast(sum(paid) as decimal(38,2)) as paid, cast(sum(billed - paid) as decimal(38,2)) as balance,
  count(*) filter (where billed - paid > 0) as open_invoices
from v group by customer_id
"""

RECEIVABLES_AGEING_SQL = """
with b as (
  select invoice_no, min(created_on) as first, sum(total_amount) as t from bill_details
  where cast(created_on as date) <= date '2025-03-31' group by 1),
p as (
  select bill_no, sum(paid_amount) as p from payment_history
  where cast(created_on as date) <= date '2025-03-31' group by 1),
d as (
  select date_diff('day', cast(b.first as date), date '2025-03-31') as age,
         b.t - coalesce(p.p, 0) as due
  from b left join p on p.bill_no = b.invoice_no)
select case when age <= 30 then '0-30' when age <= 60 then '31-60' when age <= 90 then '61-90'
            when age <= 180 then '91-180' else '181+' end as bucket,
  count(*) as bills, cast(sum(due) as decimal(38,2)) as outstanding
from d where due > 0 group by 1
"""

BILL_LINE_RECONCILIATION_SQL = f"""
with l as (
  select invoice_no, sum(coalesce({amount('final_amount')}, 0)) as lt
  from order_lines group by 1),
b as (select invoice_no, sum(total_amount) as bt, count(*) as n from bill_details group by 1),
j as (
  select coalesce(l.invoice_no, b.invoice_no) as invoice_no, l.lt, b.bt, coalesce(b.n, 0) as n,
    case when b.n is null then 'no bill' when l.lt is null then 'no lines'
         when b.n > 1 then 'several bills' when b.bt <> l.lt then 'mismatch' end as issue
  from l full join b on b.invoice_no = l.invoice_no)
select invoice_no, cast(lt as decimal(38,2)) as lines_total, cast(bt as decimal(38,2)) as bill_total,
  cast(n as bigint) as bills, issue
from j where issue is not null
"""

PAYMENT_MODE_SUMMARY_SQL = """
select strftime(created_on, '%Y-%m') as month,
  case when lower(trim(_type)) is null or lower(trim(_type)) = '' then 'unknown'
       else lower(trim(_type)) end as mode,
  count(*) as payments, cast(coalesce(sum(paid_amount), 0) as decimal(38,2)) as amount,
  count(*) filter (where paid_amount < 0) as refunds
from payment_history group by 1, 2
"""

CUSTOMER_STATEMENTS_SQL = """
with inv as (
  select invoice_no, min(customer_id) as customer_id from order_lines group by 1 having bool_or(fulfilled = 1)),
e as (
  select invoice_no, 'bill' as kind, cast(created_on as date) as day, sum(coalesce(total_amount, 0)) as amount
  from bill_details group by 1, 2, 3
  union all
  select bill_no, 'payment', cast(created_on as date), -sum(coalesce(paid_amount, 0)) from payment_history group by 1, 2, 3)
select inv.customer_id, e.invoice_no, kind, day, amount,
  sum(amount) over (partition by inv.customer_id order by day, kind, e.invoice_no) as balance
from e join inv on inv.invoice_no = e.invoice_no
"""

PAYMENT_REVERSALS_SQL = """
with p as (
  select rtrim(bill_no, ' ') as bill_no, coalesce(sum(paid_amount) filter (paid_amount > 0), 0) as paid,
    coalesce(-sum(paid_amount) filter (paid_amount < 0), 0) as refunded
  from payment_history group by 1),
b as (
  select distinct on (bill_no) rtrim(invoice_no, ' ') as bill_no, total_amount
  from bill_details order by 1, created_on, total_amount)
select p.bill_no, total_amount, paid, refunded, paid - refunded as net_paid,
  case when total_amount is not null then greatest(paid - refunded - total_amount, 0) end as overpaid
from p left join b on b.bill_no = p.bill_no
where refunded > 0 or paid - refunded > total_amount
"""

"""Single rules of the reports and jobs on small rows made up for the test."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tyrebook.functions.values import average_price, money
from tyrebook.plans import receivables, sales
from tyrebook.sources.requests import is_json_object
from tyrebook.sources.tables import SCHEMAS, Tables


def _rows(spark, table, rows):
    """A table with its declared schema; columns that a row does not name are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_bodies_must_be_one_json_object(spark):
    bodies = {'{"a":1}': True, ' {"a": {"b": [1, 2]}} ': True, "{}": True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False,
              "{'a':1}": False, '{"a":1,"a":2}': True, '{"a":1}] x': False, '{"a":"x\ny"}': False, '{"a":1},{"b":2}': False, '{"a":1': False, "[1]": False, "": False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in df.select("body", F.coalesce(is_json_object("body"), F.lit(False)).alias("ok")).collect()}
    assert got == bodies


def test_average_price_is_rounded_once(spark):
    cases = [("50.00", 10001, "0.00"), ("50.00", 10000, "0.01"), ("-0.05", 10, "-0.01"), ("10.00", 3, "3.33"),
             ("9.99", 0, "0.00"), (None, 5, "0.00"), ("99999999999999.99", 1, "99999999999999.99")]
    df = spark.createDataFrame([(i, v and Decimal(v), q) for i, (v, q, _) in enumerate(cases)], "i int, v decimal(38,2), q long")
    got = {r.i: r.a for r in df.select("i", average_price(F.col("v"), F.col("q")).alias("a")).collect()}
    assert got == {i: Decimal(want) for i, (_, _, want) in enumerate(cases)}


def test_amounts_too_large_for_money_are_null(spark):
    assert spark.range(1).select(money(F.lit("99999999999999999"))).first()[0] is None


def test_equal_values_in_other_columns_are_not_repeats(spark):
    line = {"invoice_no": "1", "customer_name": "A", "created_on": dt.datetime(2024, 5, 1)}
    lines = [{**line, "contact_no": "55"}, {**line, "mobile": "55"}, {**line, "invoice_no": "2"}, {**line, "invoice_no": "2"}]
    got = sales.invoice_consistency_check(_rows(spark, "order_lines", lines)).collect()
    assert [(r.invoice_no, r.repeated_lines) for r in got] == [("2", 1)]


def test_growth_compares_with_the_month_right_before(spark):
    lines = [{"invoice_no": str(m), "to_branch": "Pune", "final_amount": str(100 * m), "created_on": dt.datetime(2024, m, 3)}
             for m in (1, 2, 6)]
    got = {r.month: r.growth_pct for r in sales.branch_monthly_sales_growth(_rows(spark, "order_lines", lines)).collect()}
    assert got == {"2024-01": None, "2024-02": 100.0, "2024-06": None}


def test_segments_leave_out_later_sales(spark):
    lines = [{"invoice_no": str(d), "customer_id": 1, "fulfilled": 1, "final_amount": "10", "created_on": dt.datetime(2024, 5, d)}
             for d in (1, 9)]
    got = sales.customer_value_segments(_rows(spark, "order_lines", lines), "2024-05-05").collect()
    assert [(r.recency_days, r.invoices) for r in got] == [(4, 1)]


@pytest.mark.parametrize("corrected", [False, True])
def test_credit_balance_counts_pairs(spark, data_root, corrected):
    """Every line meets every bill and payment of its invoice, or each counts once."""
    t = Tables(spark, f"{data_root}/sf0.001")
    bills, paid = defaultdict(list), defaultdict(list)
    for r in t.bill_details.collect():
        bills[r.invoice_no].append(r.total_amount or 0)
    for r in t.payment_history.collect():
        paid[r.bill_no].append(r.paid_amount or 0)
    groups = defaultdict(list)
    for r in t.order_lines.where("fulfilled = 1 and status = 'Approve With Credit'").collect():
        groups[r.invoice_no, r.customer_name, r.email_id or "", r.contact_no or "", r.address or ""].append(r.quantity)
    want = sorted((no, name, sum(paid[no]) * (1 if corrected else len(lines) * max(1, len(bills[no]))),
                   sum(bills[no]) * (1 if corrected else len(lines) * max(1, len(paid[no]))))
                  for (no, name, *_), lines in groups.items())
    run = receivables.credit_balance_corrected if corrected else receivables.credit_balance
    got = run(t.order_lines, t.bill_details, t.payment_history).collect()
    assert sorted((r.invoice_no, r.customer_name, r.paid_amount, r.total_amount) for r in got) == want


def test_ledger_has_a_row_for_each_bill_total(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    bills, paid = defaultdict(list), defaultdict(list)
    for r in t.bill_details.collect():
        bills[r.invoice_no].append(r.total_amount)
    for r in t.payment_history.collect():
        paid[r.bill_no].append(r.paid_amount or 0)
    groups = defaultdict(int)
    for r in t.order_lines.where("fulfilled = 1").collect():
        groups[r.invoice_no, r.status, r.customer_name, r.email_id, r.contact_no, r.to_branch, r.created_on] += 1
    want = sorted((no, total or 0, sum(paid[no]) * lines * max(1, bills[no].count(total)))
                  for (no, *_), lines in groups.items() for total in (set(bills[no]) or {None}))
    got = receivables.customer_ledger(t.order_lines, t.bill_details, t.payment_history).collect()
    assert sorted((r.invoice_no, r.final_amount, r.paid_amount) for r in got) == want

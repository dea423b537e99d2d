"""Demand forecasts, products bought together, statements and proposed transfers."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tyrebook import runs
from tyrebook.plans import demand, supply
from tyrebook.sources.tables import Tables

STOCK = "to_branch string, product_name string, status string, product_qty int"
LINES = "invoice_no string, to_branch string, product_name string, fulfilled int, quantity int, created_on timestamp_ntz"


@pytest.mark.parametrize("base_name", ["sf0.01", "sf0.001", "odd"])
def test_forecast_beats_repeating_last_month(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    months = {(code, month): n or 0 for code, month, n in duck(base).execute(
        "select product_code, strftime(created_on, '%Y-%m'), sum(quantity) from order_lines group by 1, 2").fetchall()}
    rows = runs.forecast_product_demand(spark, base).collect()
    assert {r.product_code for r in rows} == {code for code, _ in months} and len(rows) == len({r.product_code for r in rows})
    assert all(r.actual == months.get((r.product_code, "2025-03"), 0) and r.forecast >= 0 and r.backtest >= 0 for r in rows)
    repeated = sum(abs(months.get((r.product_code, "2025-02"), 0) - r.actual) for r in rows)
    assert sum(abs(r.backtest - r.actual) for r in rows) <= repeated


def test_backtest_does_not_see_the_month_it_forecasts(spark, sf0001):
    lines = Tables(spark, sf0001).order_lines
    later = lines.withColumn("quantity", F.when(F.col("created_on") >= F.lit("2025-03-01").cast("timestamp_ntz"),
                                                F.col("quantity") * 100 + 7).otherwise(F.col("quantity")))
    backtest = lambda df: {r.product_code: r.backtest for r in demand.forecast_product_demand(df).collect()}
    assert backtest(lines) == backtest(later)


def test_products_of_a_large_invoice_are_paired_in_blocks(spark):
    lines = spark.createDataFrame([("big", f"p{i:02}") for i in range(40)] * 2 + [("small", "p01"), ("small", "p02"), ("one", "p01")],
                                  "invoice_no string, product_code string")
    whole = {tuple(r) for r in demand.products_bought_together(lines).collect()}
    assert {tuple(r) for r in demand.products_bought_together(lines, block=7).collect()} == whole
    assert len(whole) == 40 * 39 // 2 and ("p01", "p02", 2, 3, 2, 1.0) in whole


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_last_balance_is_what_a_customer_owes(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    last = {}
    for r in sorted(runs.customer_statements(spark, base).collect(), key=lambda r: (r.day, r.kind, r.invoice_no)):
        last[r.customer_id] = r.balance
    owed = {r.customer_id: r.balance for r in runs.customer_outstanding(spark, base).collect()}
    assert last and all(last.get(customer, 0) == balance for customer, balance in owed.items())


def test_orders_are_served_in_turn(spark):
    on = lambda day: datetime(2025, 3, day)
    stock = spark.createDataFrame([("Pune", "T1", "received", 5), (None, " t1", "INVT_RECEIVED ", 3), ("Goa", "T1", "received", 2),
                                   ("Pune", "T1", "sold", 50), ("Pune", None, "received", 9), ("Pune", "T1", "received", -4)], STOCK)
    lines = spark.createDataFrame([("a", "pune ", "t1", 0, 4, on(1)), ("b", None, "T1", 0, 4, on(2)), ("c", "PUNE", "T1", 0, 3, on(3)),
                                   ("d", "Goa", "T1", 0, 2, on(4)), ("e", "Goa", "T2", 0, 1, on(1)), ("f", "Pune", "T1", 1, 9, on(1)),
                                   ("g", "Pune", " ", 0, 9, on(1))], LINES)
    got = {r.invoice_no: (r.own_branch, r.elsewhere, r.to_buy) for r in supply.plan_order_supply(lines, stock).collect()}
    assert got == {"a": (4, 0, 0), "b": (0, 3, 1), "c": (1, 0, 2), "d": (2, 0, 0), "e": (0, 0, 1)}


def sides(base):
    """Stock less need per product and branch, straight from the tables."""
    name = lambda c: f"upper(trim({c}))"
    return {(p, b): n for p, b, n in duck(base).execute(f"""
        select p, b, sum(n) from (
          select {name('product_name')} p, {name('to_branch')} b, greatest(coalesce(product_qty, 0), 0) n from inventory
          where lower(trim(status)) in ('received', 'invt_received')
          union all select {name('product_name')}, {name('to_branch')}, -greatest(coalesce(quantity, 0), 0) from order_lines
          where fulfilled = 1 and created_on >= '2025-01-01' and created_on < '2025-04-01')
        where p <> '' and b <> '' group by 1, 2""").fetchall()}


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_transfers_level_out_stock(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    gap = sides(base)
    gives, gets, moved, count = (defaultdict(int) for _ in range(4))
    for r in runs.propose_stock_transfers(spark, base).collect():
        assert r.quantity > 0 and r.spare == gap[r.product, r.from_branch] and r.lack == -gap[r.product, r.to_branch]
        gives[r.product, r.from_branch] += r.quantity
        gets[r.product, r.to_branch] += r.quantity
        moved[r.product] += r.quantity
        count[r.product] += 1
    assert all(n <= gap[k] for k, n in gives.items()) and all(n <= -gap[k] for k, n in gets.items())
    for product in {p for p, _ in gap}:
        own = [n for (p, _), n in gap.items() if p == product and n]
        assert moved[product] == min(sum(n for n in own if n > 0), -sum(n for n in own if n < 0))
        assert not count[product] or count[product] < len(own)
    assert moved

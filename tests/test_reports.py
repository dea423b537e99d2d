from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tyrebook import runs
from tyrebook.plans import  masters, receivables, sales, stock
ORDERED = {"inventory_listing", "inventory_log_listing", "product_catalogue", "product_names",
           "search_products", "location_pincodes", "location_cities", "active_branches",
           "active_customers"}


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_invoice_documents_match_sql(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    docs = runs.invoice_documents(spark, base)
    flat = docs.select("*", F.posexplode("items").alias("pos", "item")).select(
        "invoice_no", "customer_name", "address", "mobile", "gst_no", "created_on",
        "first_line_amount", "subtotal_all", "gst", "cgst", "sgst", "final_amount",
        (F.col("pos") + 1).alias("pos"), "item.product_name", "item.product_code",
        "item.quantity", "item.sale_price", "item.total_price", "item.final_amount")
    assert_same(flat, base, sales.INVOICE_DOCUMENT_LINES_SQL)


def test_invoice_lines_are_shuffled_as_plain_rows(spark):
    # made up: an invoice with a repeated line and nulls in every column that can order its lines
    columns = ("invoice_no string, created_on timestamp_ntz, product_name string, quantity int, total_price decimal(18,2),"
               " final_amount string, product_code string, sale_price decimal(18,2), customer_name string, address string,"
               " mobile string, gst_no string")
    rows = [("A", None, None, None, None, None, None, None, None, None, None, None),
            ("A", None, "t", None, Decimal(5), "6", "c", None, None, None, "1", None),
            ("A", None, "t", 2, None, "6", "c", None, "Z", None, "1", None),
            ("A", None, "t", 2, None, "6", "c", None, "Y", None, None, "g"),
            ("A", None, "t", 2, None, "6", "c", None, "Y", None, None, "g"),
            (None, None, None, None, Decimal(7), None, None, None, None, None, None, None)]
    docs = sales.invoice_documents(spark.createDataFrame(rows, columns).repartition(3))
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(invoice_no") == 1
    assert "collect_list" not in plan[plan.index("Exchange hashpartitioning(invoice_no"):]
    found = {r.invoice_no: r for r in docs.collect()}
    assert [(i.product_name, i.quantity, i.total_price) for i in found["A"]["items"]] == [
        ("t", 2, None)] * 3 + [("t", None, Decimal(5)), (None, None, None)]
    assert (found["A"].customer_name, found["A"].mobile, found["A"].gst_no, found["A"].created_on) == ("Y", "-", "g", "-")
    assert (found["A"].subtotal_all, found[None].subtotal_all, found[None].final_amount) == (5, 7, Decimal("8.26"))


def test_users_resolved_lists(spark):
    # made-up users, e-mails and lists for the test
    users = spark.createDataFrame(
        [(1, "Asha", "a@x", "admin", "1, 99,Sales,, 1", "2,Pune , 2", "2,0, ,3"),
         (2, "Ravi", "r@x", "user", "0", None, "1"),
         (3, "Meena", "m@x", "user", "", "", "0")],
        "id bigint, fullname string, email string, role string, modules string,"
        " access_branch string, reporting_users string")
    modules = spark.createDataFrame([(1, "Sales")], "module_id bigint, module_name string")
    branches = spark.createDataFrame([(2, "Mumbai")], "id bigint, branch_name string")
    got = {r.id: r for r in masters.users_resolved(users, modules, branches).collect()}
    assert got[1].modules == ["Sales", "Sales", ""]
    assert got[1].access_branch == ["Mumbai", "Pune"]
    assert got[1].reporting_users == ["Ravi", "Meena"]
    assert got[2].modules == [] and got[2].access_branch == [] and got[2].reporting_users == ["Asha"]
    assert got[3].modules == [] and got[3].reporting_users == []


def test_credit_balance_fan_out(spark):
    # two lines, one bill, three payments: quantity x3, bill x6, payments x2
    orders = spark.createDataFrame(
        [("I1", 1, "Approve With Credit", "C", None, None, None, 2),
         ("I1", 1, "Approve With Credit", "C", None, None, None, 3)],
        "invoice_no string, fulfilled int, status string, customer_name string,"
        " email_id string, contact_no string, address string, quantity int")
    bills = spark.createDataFrame([("I1", Decimal(100))], "invoice_no string, total_amount decimal(18,2)")
    pays = spark.createDataFrame([("I1", Decimal(10)), ("I1", Decimal(20)), ("I1", None)],
                                 "bill_no string, paid_amount decimal(18,2)")
    r = receivables.credit_balance(orders, bills, pays).collect()[0]
    assert (r.quantity, float(r.total_amount), float(r.paid_amount)) == (15, 600.0, 60.0)
    c = receivables.credit_balance_corrected(orders, bills, pays).collect()[0]
    assert (c.quantity, float(c.total_amount), float(c.paid_amount)) == (5, 100.0, 30.0)
    assert c.customer_email == ""


def test_running_stock_matches_plain_window_across_buckets(spark, sf001):
    log = spark.read.parquet(f"{sf001}/inventory_log.parquet")
    by_month = stock.running_stock_by_product(log, bucket="month")
    by_day = stock.running_stock_by_product(log, bucket="day")
    assert by_month.exceptAll(by_day).isEmpty() and by_day.exceptAll(by_month).isEmpty()


def test_duck_views_exist(sf001):
    assert duck(sf001).execute("select count(*) from order_lines").fetchone()[0] > 0


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_customer_value_scores_follow_the_measures(spark, data_root, base_name):
    rows = runs.customer_value_segments(spark, f"{data_root}/{base_name}").collect()
    assert rows and len({r.customer_id for r in rows}) == len(rows)
    for measure, score, higher in (("recency_days", "recency_score", False),
                                   ("invoices", "frequency_score", True),
                                   ("value", "value_score", True)):
        ordered = sorted(rows, key=lambda r: getattr(r, measure))
        scores = [getattr(r, score) for r in ordered]
        assert all(1 <= x <= 4 for x in scores)
        assert scores == sorted(scores, reverse=not higher)


def test_period_defaults_to_the_last_month(spark):
    lines = spark.sql("""
        select 'C' as customer_name, 1 as fulfilled, q as quantity, cast(current_date() - d as timestamp_ntz) as created_on
        from values (1, 0), (2, 20), (4, 40), (8, -2) as t(q, d)""")
    assert sales.sales_by_party(lines).first().total_qty == 3
    assert sales.sales_by_party(lines, date_from="2020-01-01").first().total_qty == 7

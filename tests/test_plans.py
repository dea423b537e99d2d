"""Physical-plan properties that matter at scale."""

import os

import pytest

from tyrebook import runs
from tyrebook.jobs import masters, replay
from tyrebook.operators.ordering import max_of_earlier, positions
from tyrebook.sources.requests import requests_for
from tyrebook.sources.tables import Tables
from tyrebook.sources.template import read_import_template


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["top_products", "top_salespersons", "top_customers", "monthly_product_profit",
           "category_chart", "category_chart_by_branch", "credit_balance", "customer_ledger",
           "despatch_list", "invoice_documents", "gst_summary_by_month", "running_stock_by_product",
           "stock_valuation_by_branch", "users_resolved"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, sf001, name):
    plan = plan_of(getattr(runs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["top_products", "top_salespersons", "top_customers"])
def test_top_k_limits_before_the_shuffle(spark, sf001, name):
    plan = plan_of(getattr(runs, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(runs.top_products(spark, sf001))
    assert ("ReadSchema: struct<product_name:string,quantity:int,final_amount:string,"
            "order_date:string>") in plan
    assert "PushedFilters: [IsNotNull(final_amount)]" in plan


def test_despatch_page_is_a_top_n(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(runs.despatch_list(spark, sf001))


def _single_partition_free(df):
    plan = df._jdf.queryExecution().executedPlan().treeString()
    return "SinglePartition" not in plan


def test_positions_match_a_plain_row_number(spark):
    # made-up keyed rows with a hot key holding most rows
    rows = [(1 if i % 4 else 2, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(7)
    got = {(r.k, r.id): r.position for r in positions(df, ["k"], ["id"], n_partitions=5).collect()}
    want = {}
    for k in (1, 2):
        ids = sorted(i for kk, i in rows if kk == k)
        want.update({(k, i): n + 1 for n, i in enumerate(ids)})
    assert got == want
    assert _single_partition_free(positions(df, ["k"], ["id"], n_partitions=5))


def test_global_positions_and_running_max(spark):
    rows = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(5)
    got = {r.id: r.position for r in positions(df, [], ["id"], n_partitions=4).collect()}
    assert got == {i: i + 1 for i in range(300)}
    scanned = {r.id: r.best for r in max_of_earlier(df, "id", "v", "best", 4).collect()}
    running = None
    for i, v in rows:
        assert scanned[i] == running
        running = v if running is None else max(running, v)


def test_import_template_rows_feed_the_import(spark, scratch):
    path = os.path.join(scratch, "template.tsv")
    # made-up catalogue rows in the upload layout; the second repeats the first code
    with open(path, "w") as f:
        f.write("Product Name\tSKU Code\tCategory\tSize\tPrice\tGST Type\tGST Percentage\n")
        f.write("Tyre A\tA-1\tTBR\t295/80R22.5\t1180\tinclusive\t18\n")
        f.write("Tyre A copy\tA-1\tTBR\t295/80R22.5\t1180\tinclusive\t18\n")
        f.write("  \tB-1\tPCR\t185/65R15\t100\texclusive\t28\n")
        f.write("Tyre C\tC-1\tLTR\t7.50R16\t100\texclusive\t28\n")
    rows = read_import_template(spark, path, request_id=1)
    # a made-up catalogue holding one older code
    products = spark.createDataFrame([(1, "X", "OLD")], "id bigint, product_name string,"
                                     " product_code string")
    got = masters.import_products(rows, products).result.orderBy("position").collect()
    assert [(r.position, r.product_code, str(r.sale_price), str(r.mrp_price), r.gst_type)
            for r in got] == [(1, "A-1", "1000.00", "1180.00", "Inclusive"),
                              (4, "C-1", "100.00", "128.00", "Exclusive")]


def test_request_files_and_batch_lookup(spark, scratch, sf001):
    from tyrebook.plans.listings import lookup_rows
    from tyrebook.sources.requests import read_request_files
    from tyrebook.sources.tables import read_table

    path = os.path.join(scratch, "branch-saves.json")
    # made-up branch form posts, one truncated
    with open(path, "w") as f:
        f.write('{"id": 3, "branch_name": "Pune", "address": "Depot 3"}\n')
        f.write('{"id": null, "branch_name": "New"\n')
        f.write('{"id": "7", "branch_name": "Nashik"}\n')
    rows = read_request_files(spark, path, "branch/save").orderBy("position").collect()
    assert [(r.position, r.id, r.branch_name, r._corrupt_record is not None) for r in rows] == [
        (1, "3", "Pune", False), (2, None, None, True), (3, "7", "Nashik", False)]
    branches = read_table(spark, sf001, "branches")
    # made-up ids to look up, with a null and a repeat
    ids = spark.createDataFrame([(3,), (7,), (None,), (3,)], "id bigint")
    got = sorted(r.id for r in lookup_rows(branches, ids, "id", ["id", "branch_name"]).collect())
    assert got == [3, 7]


def test_positions_on_joined_tables_match_row_number(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tyrebook.sources.tables import read_table
    inv = read_table(spark, sf001, "inventory").select("inventory_id", "product_qty",
                                                       F.lower("product_name").alias("key"))
    keys = inv.groupBy("key").count()
    rows = (inv.join(keys, "key").withColumn("_no_qty", F.col("product_qty").isNull())
            .withColumn("_less", -F.col("product_qty")))
    got = positions(rows, ["key"], ["_no_qty", "_less", "inventory_id"], "rank")
    w = Window.partitionBy("key").orderBy("_no_qty", "_less", "inventory_id")
    want = rows.withColumn("rank", F.row_number().over(w))
    cols = ["key", "inventory_id", "rank"]
    assert got.select(cols).exceptAll(want.select(cols)).isEmpty()
    assert got.count() == want.count()


def test_replayed_requests_are_judged_once(spark, sf0001, scratch):
    log = Tables(spark, sf0001).api_requests
    stored = replay._by_endpoint(log, f"{scratch}/requests-by-endpoint")
    for endpoint in ("order/create", "order/approve", "master/delete"):
        own = requests_for(stored, endpoint)
        assert "json_object_keys" not in plan_of(own)
        columns = ["request_id", "user_id", "received_at", "body", "b"]
        assert sorted(own.select(columns).collect()) == sorted(requests_for(log, endpoint).select(columns).collect())

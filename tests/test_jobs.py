from decimal import Decimal

import pytest

from tests import models
from tests.oracle import _norm, assert_same, spark_rows
from tyrebook import runs
from tyrebook.jobs import maintenance
from tyrebook.jobs import requests as request_jobs
from tyrebook.jobs import stock as stock_jobs

SQL_CASES = [
    (runs.validate_request_log, request_jobs.VALIDATE_REQUEST_LOG_SQL),
    (runs.transfer_receipts, stock_jobs.TRANSFER_RECEIPTS_SQL),
    (runs.merge_daily_sales_summary, maintenance.DAILY_SALES_SUMMARY_SQL),
    (runs.export_monthly_order_partitions, maintenance.MONTHLY_ORDER_PARTITIONS_SQL),
]
SQL_IDS = [c[0].__name__ for c in SQL_CASES]
BASES = ["sf0.01", "odd"]


@pytest.mark.parametrize("base_name", BASES)
@pytest.mark.parametrize("run,sql", SQL_CASES, ids=SQL_IDS)
def test_matches_sql(spark, data_root, base_name, run, sql):
    base = f"{data_root}/{base_name}"
    assert_same(run(spark, base), base, sql)


def _same(got, want):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, f"\n spark {g}\n model {w}"


@pytest.mark.parametrize("base_name", BASES)
def test_credit_payments_match_sequential_model(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    _same(spark_rows(runs.apply_credit_payments(spark, base)),
          models.payments(base, "credit/payment"))


@pytest.mark.parametrize("base_name", BASES)
def test_despatch_payments_match_sequential_model(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    _same(spark_rows(runs.apply_despatch_payments(spark, base)),
          models.payments(base, "despatch/payment"))


@pytest.mark.parametrize("base_name", BASES)
def test_streamed_credit_payments_equal_batch(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    _same(spark_rows(runs.stream_credit_payment_application(spark, base)),
          models.payments(base, "credit/payment"))


@pytest.mark.parametrize("base_name", BASES)
def test_transfers_match_sequential_model(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    got = runs.allocate_stock_transfers(spark, base)
    _same(spark_rows(got), models.transfers(base))
    assert got.count() == got.select("inventory_id").distinct().count()


@pytest.mark.parametrize("base_name", BASES)
def test_approvals_match_sequential_model(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    _same(spark_rows(runs.approve_sales(spark, base)), models.approvals(base))


@pytest.mark.parametrize("base_name", BASES)
def test_customer_adds_match_sequential_model(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    got = runs.import_customers(spark, base).select("request_id", "accepted", "reason")
    _same(spark_rows(got), models.customer_adds(base))


@pytest.mark.parametrize("base_name", BASES)
def test_customer_updates_match_sequential_model(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    _same(spark_rows(runs.update_customers(spark, base)), models.customer_updates(base))


@pytest.mark.parametrize("base_name", BASES)
def test_receipts_match_sequential_model(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    _same(spark_rows(runs.post_stock_receipts(spark, base)), models.receipts(base))


MODEL_CASES = [
    (runs.create_orders, models.create_orders),
    (runs.register_incoming_stock, models.incoming),
    (runs.import_products, models.product_imports),
    (runs.upsert_branches, models.branch_saves),
    (runs.upsert_products, models.product_saves),
    (runs.upsert_staff_users, models.user_saves),
    (runs.apply_master_deletes, models.master_deletes),
    (runs.set_order_status, models.order_statuses),
    (runs.attach_despatch_documents, models.despatch_documents),
    (runs.mark_notifications_read, models.notification_reads),
]


@pytest.mark.parametrize("base_name", BASES)
@pytest.mark.parametrize("run,model", MODEL_CASES, ids=[c[0].__name__ for c in MODEL_CASES])
def test_job_matches_sequential_model(spark, data_root, base_name, run, model):
    base = f"{data_root}/{base_name}"
    _same(spark_rows(run(spark, base)), model(base))

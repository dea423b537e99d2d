"""Standard runs of every report and job over a folder of stored tables.

Each function takes ``(spark, base)`` where ``base`` is the folder holding one
Parquet table per name, reads the tables it needs with their declared
schemas and returns the result DataFrame with the standard parameters of the
report (the screens' defaults).  Parameterised versions live in
``tyrebook.plans`` and ``tyrebook.jobs``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.jobs import facts, maintenance, replay
from tyrebook.jobs import masters as master_jobs
from tyrebook.jobs import orders as orders_jobs
from tyrebook.jobs import payments as payment_jobs
from tyrebook.jobs import requests as request_jobs
from tyrebook.jobs import stock as stock_jobs
from tyrebook.jobs.common import JobResult
from tyrebook.jobs.store import JobStore
from tyrebook.plans import approx, dashboard, demand, listings, masters, receivables, sales, stock, supply
from tyrebook.session import shared_folder
from tyrebook.sources.tables import Tables, stream_table
from tyrebook.streaming import streams


# --- dashboard -------------------------------------------------------------

def top_products(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.top_products(Tables(spark, base).order_lines)


def top_salespersons(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dashboard.top_salespersons(t.order_lines, t.staff_users)


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.top_customers(Tables(spark, base).order_lines)


def monthly_product_profit(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.monthly_product_profit(Tables(spark, base).inventory_log)


def category_chart(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dashboard.category_chart(t.inventory, t.products)


def category_chart_by_branch(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dashboard.category_chart_by_branch(t.branches, t.inventory, t.products)


def category_counts_for_branch(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dashboard.category_counts_for_branch(t.inventory, t.products, "mumbai")


def products_by_branch_category(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.products_by_branch_category(Tables(spark, base).inventory, "Mumbai", "tbr")


def branch_category_details(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dashboard.branch_category_details(t.inventory, t.products, "Pune", "PCR")


def size_wise_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dashboard.size_wise_counts(t.inventory, t.products, "Mumbai", "TBR")


def order_customers(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.order_customers(Tables(spark, base).order_lines, branch=" mumbai ")


# --- sales -----------------------------------------------------------------

def sales_by_party(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_by_party(Tables(spark, base).order_lines, *sales.PERIOD)


def sales_by_product(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_by_product(Tables(spark, base).order_lines, *sales.PERIOD)


def party_details(spark: SparkSession, base: str) -> DataFrame:
    return sales.party_details(Tables(spark, base).order_lines, " Roadlines ", *sales.PERIOD)


def product_sales_details(spark: SparkSession, base: str) -> DataFrame:
    return sales.product_sales_details(Tables(spark, base).order_lines,
                                       "Roadmax HL Milestar 295/80R22.5 18PR", *sales.PERIOD)


def orders_in_progress(spark: SparkSession, base: str) -> DataFrame:
    return sales.orders_in_progress(Tables(spark, base).order_lines)


def invoice_documents(spark: SparkSession, base: str) -> DataFrame:
    return sales.invoice_documents(Tables(spark, base).order_lines)


def gst_summary_by_month(spark: SparkSession, base: str) -> DataFrame:
    return sales.gst_summary_by_month(Tables(spark, base).order_lines)


def branch_sales_daily(spark: SparkSession, base: str) -> DataFrame:
    return sales.branch_sales_daily(Tables(spark, base).order_lines)


def customer_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    return sales.customer_sales_summary(Tables(spark, base).order_lines)


def invoice_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    return sales.invoice_consistency_check(Tables(spark, base).order_lines)


# --- receivables -----------------------------------------------------------

def credit_balance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.credit_balance(t.order_lines, t.bill_details, t.payment_history)


def credit_balance_corrected(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.credit_balance_corrected(t.order_lines, t.bill_details, t.payment_history)


def customer_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.customer_ledger(t.order_lines, t.bill_details, t.payment_history)


def customer_ledger_corrected(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.customer_ledger_corrected(t.order_lines, t.bill_details,
                                                 t.payment_history)


def despatch_list(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.despatch_list(t.order_lines, t.payment_history, offset=0, limit=10)


def customer_outstanding(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.customer_outstanding(t.order_lines, t.bill_details, t.payment_history)


def receivables_ageing(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.receivables_ageing(t.bill_details, t.payment_history, "2025-03-31")


def bill_line_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.bill_line_reconciliation(t.order_lines, t.bill_details)


def payment_mode_summary(spark: SparkSession, base: str) -> DataFrame:
    return receivables.payment_mode_summary(Tables(spark, base).payment_history)


# --- listings --------------------------------------------------------------

def unread_notifications(spark: SparkSession, base: str) -> DataFrame:
    return listings.unread_notifications(Tables(spark, base).inventory)


def unread_notification_count(spark: SparkSession, base: str) -> DataFrame:
    return listings.unread_notification_count(Tables(spark, base).inventory)


def stock_in_transit(spark: SparkSession, base: str) -> DataFrame:
    return listings.stock_in_transit(Tables(spark, base).inventory)


def transfer_history(spark: SparkSession, base: str) -> DataFrame:
    return listings.transfer_history(Tables(spark, base).inventory)


def incoming_stock_list(spark: SparkSession, base: str) -> DataFrame:
    return listings.incoming_stock_list(Tables(spark, base).incoming_stock, 7)


def inventory_listing(spark: SparkSession, base: str) -> DataFrame:
    return listings.inventory_listing(Tables(spark, base).inventory)


def inventory_log_listing(spark: SparkSession, base: str) -> DataFrame:
    return listings.inventory_log_listing(Tables(spark, base).inventory_log)


def product_catalogue(spark: SparkSession, base: str) -> DataFrame:
    return listings.product_catalogue(Tables(spark, base).products)


def product_count_by_category(spark: SparkSession, base: str) -> DataFrame:
    return listings.product_count_by_category(Tables(spark, base).products)


def product_names(spark: SparkSession, base: str) -> DataFrame:
    return listings.product_names(Tables(spark, base).products)


def search_products(spark: SparkSession, base: str) -> DataFrame:
    return listings.search_products(Tables(spark, base).products, "R22.5")


def location_pincodes(spark: SparkSession, base: str) -> DataFrame:
    return listings.location_pincodes(Tables(spark, base).pincode_list)


def location_cities(spark: SparkSession, base: str) -> DataFrame:
    return listings.location_cities(Tables(spark, base).pincode_list)


def location_triples(spark: SparkSession, base: str) -> DataFrame:
    return listings.location_triples(Tables(spark, base).pincode_list)


def master_pick_lists(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return listings.master_pick_lists(t.access_modules, t.branches, t.staff_users)


def active_branches(spark: SparkSession, base: str) -> DataFrame:
    return listings.active_branches(Tables(spark, base).branches)


def active_customers(spark: SparkSession, base: str) -> DataFrame:
    return listings.active_customers(Tables(spark, base).customers)


def profile_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return listings.profile_lookup(t.api_requests, t.staff_users)


def customer_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return listings.customer_lookup(t.order_lines, t.customers)


# --- stock -----------------------------------------------------------------

def stock_on_hand_by_branch_product(spark: SparkSession, base: str) -> DataFrame:
    return stock.stock_on_hand_by_branch_product(Tables(spark, base).inventory)


def stock_valuation_by_branch(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.stock_valuation_by_branch(t.inventory, t.products)


def slow_moving_stock(spark: SparkSession, base: str) -> DataFrame:
    return stock.slow_moving_stock(Tables(spark, base).inventory, "2025-03-31", 180)


def current_weighted_average_cost(spark: SparkSession, base: str) -> DataFrame:
    return stock.current_weighted_average_cost(Tables(spark, base).inventory)


def vendor_lead_times(spark: SparkSession, base: str) -> DataFrame:
    return stock.vendor_lead_times(Tables(spark, base).incoming_stock)


def overdue_incoming_stock(spark: SparkSession, base: str) -> DataFrame:
    return stock.overdue_incoming_stock(Tables(spark, base).incoming_stock, "2025-03-31")


def branch_transfer_flows(spark: SparkSession, base: str) -> DataFrame:
    return stock.branch_transfer_flows(Tables(spark, base).inventory)


def running_stock_by_product(spark: SparkSession, base: str) -> DataFrame:
    return stock.running_stock_by_product(Tables(spark, base).inventory_log)


# --- masters ---------------------------------------------------------------

def users_resolved(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return masters.users_resolved(t.staff_users, t.access_modules, t.branches)


def duplicate_customer_contacts(spark: SparkSession, base: str) -> DataFrame:
    return masters.duplicate_customer_contacts(Tables(spark, base).customers)


def duplicate_product_codes(spark: SparkSession, base: str) -> DataFrame:
    return masters.duplicate_product_codes(Tables(spark, base).products)


def reporting_chains(spark: SparkSession, base: str) -> DataFrame:
    return masters.reporting_chains(Tables(spark, base).staff_users)


# --- approximate analytics -------------------------------------------------

def approx_distinct_customers_by_branch_month(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_customers_by_branch_month(Tables(spark, base).order_lines)


def approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_order_value_quantiles(Tables(spark, base).order_lines)


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_products(Tables(spark, base).order_lines)


# --- batch jobs over the request log -----------------------------------------

def _applied(spark: SparkSession, base: str, endpoint: str,
             step: Callable[[DataFrame, JobStore], JobResult]) -> DataFrame:
    """Apply all requests of an endpoint as one batch: its changes and reports are written to a
    store of this run's own and committed, and the stored result comes back."""
    store = JobStore(spark, base, _fresh_folder(spark, "jobs"))
    return store.run(endpoint, store["api_requests"].where(F.col("endpoint") == endpoint), step)


def create_orders(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "order/create", lambda r, t: orders_jobs.create_orders(
        r, t["customers"], t["products"], t["order_lines"], t.issued("invoice_no")))


def approve_sales(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "order/approve", lambda r, t: orders_jobs.approve_sales(
        r, t["order_lines"], t["products"], t["inventory"], t["inventory_log"]))


def set_order_status(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "order/status", lambda r, t: orders_jobs.set_order_status(
        r, t["order_lines"]))


def attach_despatch_documents(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "despatch/upload", lambda r, t: orders_jobs.attach_despatch_documents(
        r, t["order_lines"]))


def apply_credit_payments(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "credit/payment", lambda r, t: payment_jobs.apply_credit_payments(
        r, t["bill_details"], t["payment_history"]))


def apply_despatch_payments(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "despatch/payment", lambda r, t: payment_jobs.apply_despatch_payments(
        r, t["order_lines"], t["payment_history"]))


def post_stock_receipts(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "stock/receive", lambda r, t: stock_jobs.post_stock_receipts(
        r, t["products"], t["inventory"], t["inventory_log"]))


def register_incoming_stock(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "stock/incoming", lambda r, t: stock_jobs.register_incoming_stock(
        r, t["staff_users"], t["products"], t["incoming_stock"]))


def allocate_stock_transfers(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "stock/transfer", lambda r, t: stock_jobs.allocate_stock_transfers(
        r, t["products"], t["inventory"]))


def mark_notifications_read(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "notification/read", lambda r, t: stock_jobs.mark_notifications_read(
        r, t["inventory"]))


def import_products(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "product/import", lambda r, t: master_jobs.import_products(
        master_jobs.import_rows(r), t["products"]))


def import_customers(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "customer/add", lambda r, t: master_jobs.import_customers(
        r, t["customers"]))


def update_customers(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "customer/update", lambda r, t: master_jobs.update_customers(
        r, t["customers"]))


def upsert_branches(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "branch/save", lambda r, t: master_jobs.upsert_branches(
        r, t["branches"]))


def upsert_products(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "product/save", lambda r, t: master_jobs.upsert_products(
        r, t["products"]))


def upsert_staff_users(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "user/save", lambda r, t: master_jobs.upsert_staff_users(
        r, t["staff_users"]))


def apply_master_deletes(spark: SparkSession, base: str) -> DataFrame:
    return _applied(spark, base, "master/delete", lambda r, t: master_jobs.apply_master_deletes(
        r, t["branches"], t["customers"], t["products"], t["staff_users"]))


def validate_request_log(spark: SparkSession, base: str) -> DataFrame:
    """Judges the whole log; well-formed requests of each endpoint and refused ones are stored apart."""
    store = JobStore(spark, base, _fresh_folder(spark, "jobs"))
    return store.run("validate", store["api_requests"], lambda r, t: request_jobs.validate_request_log(r))


# --- maintenance -----------------------------------------------------------

def _fresh_folder(spark: SparkSession, name: str) -> str:
    return shared_folder(spark, f"{name}/{uuid.uuid4().hex}")


def export_monthly_order_partitions(spark: SparkSession, base: str) -> DataFrame:
    target = _fresh_folder(spark, "exports/order_lines_by_month")
    return maintenance.export_monthly_order_partitions(Tables(spark, base).order_lines, target)


def merge_daily_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Merge order lines half-year by half-year, newest first, then one half-year again.

    The batches arrive out of order (late lines correct earlier days) and the
    repeated batch is recognised and skipped; the final table equals a full
    recount.
    """
    lines = Tables(spark, base).order_lines
    half = (F.year("created_on").alias("year"), (F.month("created_on") > 6).alias("second"))
    halves = [tuple(r) for r in lines.where("created_on is not null").select(*half).distinct()
              .orderBy(F.desc("year"), F.desc("second")).collect()]
    summary = maintenance.DailySalesSummary(spark, _fresh_folder(spark, "daily_sales_summary"))
    for year, second in halves + halves[:1]:
        start = dt.datetime(year, 7 if second else 1, 1)
        end = dt.datetime(year + second, 1 if second else 7, 1)
        # A range of the stored column lets the scan skip what lies outside it.
        arrived = lines.where((F.col("created_on") >= F.lit(start).cast("timestamp_ntz"))
                              & (F.col("created_on") < F.lit(end).cast("timestamp_ntz")))
        summary.merge(arrived, f"{year}-{2 if second else 1}")
    return summary.table()


# --- streams -----------------------------------------------------------------

def stream_hourly_branch_sales(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_hourly_branch_sales(
        stream_table(spark, base, "order_lines"), _fresh_folder(spark, "streams/hourly_sales"))


def stream_stock_movement_totals(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_stock_movement_totals(
        stream_table(spark, base, "inventory_log"), _fresh_folder(spark, "streams/stock_totals"))


def stream_request_validation(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_request_validation(
        stream_table(spark, base, "api_requests"),
        _fresh_folder(spark, "streams/request_validation"))


def stream_credit_payment_application(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return streams.stream_credit_payment_application(
        stream_table(spark, base, "api_requests"), t.bill_details, t.payment_history,
        _fresh_folder(spark, "streams/credit_payments"))


def nightly_request_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay the whole request log against every stored snapshot and publish the result."""
    t = Tables(spark, base)
    tables = {name: getattr(t, name) for name in replay.SNAPSHOTS}
    return replay.nightly_request_replay(spark, t.api_requests, tables,
                                         _fresh_folder(spark, "replay"))


# --- further sales analytics -----------------------------------------------

def branch_monthly_sales_growth(spark: SparkSession, base: str) -> DataFrame:
    return sales.branch_monthly_sales_growth(Tables(spark, base).order_lines)


def customer_value_segments(spark: SparkSession, base: str) -> DataFrame:
    return sales.customer_value_segments(Tables(spark, base).order_lines, "2025-03-31")


def stock_cover_days(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.stock_cover_days(t.inventory, t.order_lines, t.products, "2025-03-31", 90)


def cost_of_sales(spark: SparkSession, base: str) -> DataFrame:
    return stock.cost_of_sales(Tables(spark, base).inventory_log)


def transfer_receipts(spark: SparkSession, base: str) -> DataFrame:
    store = JobStore(spark, base, _fresh_folder(spark, "jobs"))
    return store.run("transfer receipts", store["transfer_arrivals"], lambda arrivals, t: stock_jobs.receive_transfers(
        arrivals, t["inventory"], t["branches"]), key="arrival_id")


def merge_duplicate_customers(spark: SparkSession, base: str) -> DataFrame:
    store = JobStore(spark, base, _fresh_folder(spark, "jobs"))
    return store.run("merge customers", store["customers"], lambda _, t: master_jobs.merge_duplicate_customers(
        t["customers"], t["order_lines"]), key="customer_id")


def build_sales_facts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return facts.build_sales_facts(t.order_lines, t.customers, t.products, t.branches, _fresh_folder(spark, "sales_facts"))


def stream_validated_requests(spark: SparkSession, base: str) -> DataFrame:
    return streams.stream_validated_requests(
        stream_table(spark, base, "api_requests"), _fresh_folder(spark, "streams/validated_requests"))


# --- accounts and supply planning ------------------------------------------

def customer_statements(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.customer_statements(t.order_lines, t.bill_details, t.payment_history)


def payment_reversals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receivables.payment_reversals(t.payment_history, t.bill_details)


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return demand.products_bought_together(Tables(spark, base).order_lines)


def forecast_product_demand(spark: SparkSession, base: str) -> DataFrame:
    return demand.forecast_product_demand(Tables(spark, base).order_lines, "2025-04-01")


def plan_order_supply(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return supply.plan_order_supply(t.order_lines, t.inventory)


def propose_stock_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return supply.propose_stock_transfers(t.inventory, t.order_lines, "2025-01-01", "2025-03-31")

"""Batches that are stored once and whole, busy keys, and the rows that jobs store."""

import json
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tyrebook.jobs import  stock
from tyrebook.jobs.store import JobStore
from tyrebook.plans import listings
from tyrebook.sources.tables import SCHEMAS

START = datetime(2025, 4, 1, 9)


def table(spark, name, rows):
    """A table with its declared schema; columns that a row does not name are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])


def requests(spark, endpoint, bodies, first=1):
    # made up: posted request bodies
    return table(spark, "api_requests", [
        {"request_id": first + i, "endpoint": endpoint, "user_id": 1, "received_at": START + timedelta(minutes=i), "body": json.dumps(b)}
        for i, b in enumerate(bodies)])


def folder(spark, scratch, name, **tables):
    base = os.path.join(scratch, name)
    for table_name, rows in tables.items():
        table(spark, table_name, rows).write.parquet(f"{base}/{table_name}.parquet")
    return base


def plain_verdicts(rows):
    left, out = {}, {}
    for key, place, amount, balance in sorted(rows, key=lambda r: r[1]):
        now = left.get(key, balance)
        left[key] = now - amount if amount <= now else now
        out[place] = (amount <= now, left[key])
    return out


def test_registered_stock_is_in_its_users_list(spark):
    users = table(spark, "staff_users", [{"id": 6, "fullname": "U", "city": "Pune"}])
    products = table(spark, "products", [{"id": 3, "product_name": "RMX", "category": "TBR", "vendor_name": "V", "sku_code": "S"}])
    body = {"user_id": "6", "product_name": "RMX", "quantity": "5"}
    done = stock.register_incoming_stock(requests(spark, "stock/incoming", [body]), users, products, table(spark, "incoming_stock", []))
    row = done.appends["incoming_stock"].first()
    assert (row.created_by, row.vendor_name, row.sku_code, row.category, row.from_branch) == (6, "V", "S", "TBR", "Pune")
    stored = table(spark, "incoming_stock", []).unionByName(done.appends["incoming_stock"], allowMissingColumns=True)
    assert listings.incoming_stock_list(stored, 6).count() == 1


def test_received_stock_names_category_and_vendor(spark):
    products = table(spark, "products", [{"id": 3, "product_name": "RMX", "category": "TBR", "vendor_name": "V", "sku_code": "S"}])
    done = stock.post_stock_receipts(requests(spark, "stock/receive", [{"product_name": "RMX", "qty": "5"}]), products, table(spark, "inventory", []))
    row = done.appends["inventory"].first()
    assert (row.category, row.vendor_name, row.sku_code, row.product_qty) == ("TBR", "V", "S", 5)


def test_transferred_units_arrive_once(spark, scratch):
    sent = {"status": "intransit", "to_branch": "pune "}
    base = folder(spark, scratch, "arrivals", branches=[{"id": 1, "branch_name": "Pune"}, {"id": 2, "branch_name": "Delhi"}],
                  inventory=[sent | {"inventory_id": 1}, sent | {"inventory_id": 2}, {"inventory_id": 3, "status": "received"}],
                  transfer_arrivals=[{"arrival_id": i, "inventory_id": unit, "branch_id": branch, "received_at": START - timedelta(days=i)}
                                     for i, (unit, branch) in enumerate([(1, 2), (1, 1), (1, 1), (1, 2), (9, 1), (2, 7), (3, 1), (None, 1)])])
    store = JobStore(spark, base, f"{scratch}/arrivals-batches")
    for _ in range(2):
        found = store.run("arrivals", store["transfer_arrivals"], lambda a, t: stock.receive_transfers(a, t["inventory"], t["branches"]),
                          "arrival_id")
        assert [r.reason for r in found.orderBy("arrival_id").collect()] == [
            "wrong branch", None, "not in transit", "not in transit", "unknown unit", "unknown branch", "not in transit", "unknown unit"]
    assert {r.inventory_id: (r.status, r.to_branch) for r in store["inventory"].collect()} == {
        1: ("received", "Pune"), 2: ("intransit", "pune "), 3: ("received", None)}

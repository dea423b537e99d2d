"""Property tests: random small batches against plain one-at-a-time Python."""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tyrebook.jobs import  stock

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])
REQUEST_SCHEMA = "request_id bigint, endpoint string, user_id bigint, received_at timestamp_ntz, body string"


def _requests(spark, endpoint, bodies):
    import datetime as dt
    rows = [(i + 1, endpoint, 1, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


amounts = st.decimals(min_value=-5, max_value=60, places=2, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(units=st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from(["A", "B"]),
                                st.sampled_from(["received", "sold"])), max_size=30),
       reqs=st.lists(st.tuples(st.sampled_from(["P1", "P2", "P3"]), st.integers(-1, 6),
                               st.sampled_from(["A", "B"])), max_size=12))
def test_transfers_take_oldest_free_units_all_or_nothing(spark, units, reqs):
    # made-up stock units and transfer requests
    inv = spark.createDataFrame(
        [(i + 1, p, b, s) for i, (p, b, s) in enumerate(units)],
        "inventory_id bigint, product_id bigint, to_branch string, status string")
    products = spark.createDataFrame([(1, "P1", None), (2, "P2", None)],
                                     "id bigint, product_name string, purchase_price decimal(18,2)")
    api = _requests(spark, "stock/transfer",
                    [{"user_id": 5, "product_name": n, "quantity": q, "from_branch": b,
                      "to_branch": "X", "invoice_no": f"T{i}", "vehicle_no": "V"}
                     for i, (n, q, b) in enumerate(reqs)])
    got = sorted((r.inventory_id, r.request_id)
                 for r in stock.allocate_stock_transfers(api, products, inv).result.collect())
    free = {}
    for i, (p, b, s) in enumerate(units, start=1):
        if s == "received":
            free.setdefault((p, b), []).append(i)
    want = []
    for rid, (name, qty, branch) in enumerate(reqs, start=1):
        pool = free.get(({"P1": 1, "P2": 2}.get(name), branch), [])
        if name == "P3" or qty <= 0 or len(pool) < qty:
            continue
        want += [(u, rid) for u in pool[:qty]]
        del pool[:qty]
    assert got == sorted(want)

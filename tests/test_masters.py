"""Merged customer records and the cleaned sales table."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tyrebook import runs
from tyrebook.jobs import facts, masters
from tyrebook.jobs.store import JobStore
from tyrebook.sources.tables import Tables


def plain_masters(rows):
    """Records joined one at a time: (id, e-mail, phone) -> smallest id of the group."""
    group = {r[0]: r[0] for r in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holder = {}
    for i, email, phone in rows:
        for value in (("e", (email or "").strip(" ").lower()), ("p", (phone or "").strip(" "))):
            if value[1]:
                a, b = sorted((root(i), root(holder.setdefault(value, i))))
                group[b] = a
    return {i: root(i) for i in group}


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_merged_customers(spark, data_root, scratch, base_name):
    base = f"{data_root}/{base_name}"
    want = plain_masters(duck(base).execute("select customer_id, email_id, phone from customers").fetchall())
    lines = dict(duck(base).execute("select customer_id, count(*) from order_lines group by 1").fetchall())
    sizes = Counter(want.values())
    store = JobStore(spark, base, os.path.join(scratch, f"merge-{base_name}"))
    merge = lambda: store.run("merge", store["customers"], lambda _, t: masters.merge_duplicate_customers(
        t["customers"], t["order_lines"]), key="customer_id")
    got = {r.customer_id: (r.master_id, r.group_size, r.lines) for r in merge().collect()}
    assert got == {i: (m, sizes[m], lines.get(i, 0)) for i, m in want.items()}
    assert {r[0] for r in store["customers"].select("customer_id").collect()} == set(sizes)
    moved = Counter()
    for i, n in lines.items():
        moved[want.get(i, i)] += n
    assert {r[0]: r[1] for r in store["order_lines"].groupBy("customer_id").count().collect()} == moved
    assert all(r.customer_id == r.master_id for r in merge().collect())  # nothing is left to merge


def test_chain_of_customer_records(spark):
    # made-up contacts
    rows = [(4, " A@x ", None), (2, "a@X", "1"), (9, "b@x", " 1 "), (7, "", " "), (5, None, ""), (8, "c@x", None)]
    customers = spark.createDataFrame(rows, "customer_id long, email_id string, phone string")
    got = {r.customer_id: r.master_id for r in masters.same_customers(customers).collect()}
    assert got == {4: 2, 2: 2, 9: 2, 7: 7, 5: 5, 8: 8} == plain_masters(rows)


def test_unresolved_lines_are_listed(spark, odd_dir, scratch):
    t, target = Tables(spark, odd_dir), os.path.join(scratch, "facts")
    table = facts.build_sales_facts(t.order_lines, t.customers, t.products, t.branches, target)
    listed = spark.read.parquet(f"{target}/unresolved")
    missing = {what: table.where(F.col(key).isNull()).count() for what, (key, _) in facts.RESOLVED.items()}
    named = {r[0]: r[1] for r in listed.select(F.explode("unresolved").alias("what")).groupBy("what").count().collect()}
    assert named == {what: n for what, n in missing.items() if n} and named


def test_days_in_both_spellings(spark):
    days = spark.createDataFrame([("2024-02-29",), ("29-02-2024",), ("30-02-2024",), ("2024/02/01",), ("1-2-2024",), (None,)], "d string")
    assert [str(r[0]) for r in days.select(facts.typed_day("d")).collect()] == ["2024-02-29"] * 2 + ["None"] * 4

"""Reruns and restarts do not double-count; approximate answers stay within their bounds."""

import os

import pytest
from pyspark.sql import functions as F
from tests.oracle import duck, spark_rows
from tyrebook import runs
from tyrebook.jobs import maintenance
from tyrebook.sources.tables import read_table


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_export_rerun_leaves_identical_output(spark, sf001, scratch):
    target = os.path.join(scratch, "export-rerun")
    orders = read_table(spark, sf001, "order_lines")
    first = _sorted(maintenance.export_monthly_order_partitions(orders, target))
    again = _sorted(maintenance.export_monthly_order_partitions(orders, target))
    assert first == again
    assert spark.read.parquet(target).count() == orders.count()


def test_export_replaces_only_partitions_in_the_input(spark, sf001, scratch):
    target = os.path.join(scratch, "export-partial")
    orders = read_table(spark, sf001, "order_lines")
    maintenance.export_monthly_order_partitions(orders, target)
    one_month = orders.where(F.date_format("created_on", "yyyy-MM") == "2024-01")
    maintenance.export_monthly_order_partitions(one_month, target)
    assert spark.read.parquet(target).count() == orders.count()


def test_summary_merge_is_idempotent_and_equals_recount(spark, sf001, scratch):
    orders = read_table(spark, sf001, "order_lines")
    summary = maintenance.DailySalesSummary(spark, os.path.join(scratch, "summary"))
    late = F.year("created_on") == 2024
    assert summary.merge(orders.where(late), "late-batch")
    assert summary.merge(orders.where(~late), "early-batch")
    before = _sorted(summary.table())
    assert not summary.merge(orders.where(late), "late-batch")
    assert _sorted(summary.table()) == before
    assert before == _sorted(maintenance.daily_sales(orders))


def test_merge_of_one_day_replaces_one_month(spark, sf0001, scratch):
    orders = read_table(spark, sf0001, "order_lines")
    path = os.path.join(scratch, "summary-by-month")
    summary = maintenance.DailySalesSummary(spark, path)
    one_day = F.to_date("created_on") == F.lit("2024-05-17").cast("date")
    assert summary.merge(orders.where(~one_day), "most")
    os.makedirs(f"{path}/merges/n=2/_temporary")  # what a stopped merge leaves
    late = orders.where(one_day).unionByName(orders.limit(1).withColumn("created_on", F.lit("2024-05-17").cast("timestamp_ntz")))
    assert summary.merge(late, "late")
    assert [len(done.months) for done in summary.merges()] == [24, 1]
    assert _sorted(summary.table()) == _sorted(maintenance.daily_sales(orders.where(~one_day).unionByName(late)))


@pytest.mark.parametrize("base_name", ["sf0.01", "sf0.1"])
def test_distinct_customer_estimates_within_five_percent(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    exact = {(m, b): n for m, b, n in duck(base).execute("""
        select strftime(created_on, '%Y-%m'),
          case when upper(trim(to_branch)) is null or upper(trim(to_branch)) = '' then 'UNKNOWN'
               else upper(trim(to_branch)) end, count(distinct customer_id)
        from order_lines group by 1, 2""").fetchall()}
    got = {(r.month, r.branch): r.customers
           for r in runs.approx_distinct_customers_by_branch_month(spark, base).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_order_value_quantiles_within_one_percent_of_rank(spark, data_root, base_name):
    base = f"{data_root}/{base_name}"
    values = {}
    for month, v in duck(base).execute("""
        with i as (
          select invoice_no, min(created_on) as first,
            sum(coalesce(round(try_cast(final_amount as decimal(38,18)), 2), 0)) as v
          from order_lines group by 1)
        select strftime(first, '%Y-%m'), cast(v as double) from i""").fetchall():
        values.setdefault(month, []).append(v)
    for r in runs.approx_order_value_quantiles(spark, base).collect():
        vals = sorted(values[r.month])
        n = len(vals)
        assert r.invoices == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_keep_the_promised_products(spark, sf001):
    con = duck(sf001)
    n = con.execute("select count(*) from order_lines").fetchone()[0]
    counts = dict(con.execute(
        "select product_code, count(*) from order_lines group by 1").fetchall())
    got = {r.product_code: r.lines for r in runs.approx_top_products(spark, sf001).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.005 * n for c in got)


def test_replay_publishes_every_snapshot(spark, sf0001, scratch):
    from tyrebook.jobs import replay
    from tyrebook.sources.tables import Tables
    t = Tables(spark, sf0001)
    target = os.path.join(scratch, "replay")
    tables = {name: getattr(t, name) for name in replay.SNAPSHOTS}
    summary = replay.nightly_request_replay(spark, t.api_requests, tables, target).collect()
    assert [r.step for r in summary] == list(range(1, 18))
    published = replay.published_tables(spark, target)
    assert set(published) == set(replay.SNAPSHOTS)
    assert published["order_lines"].count() >= t.order_lines.count()
    ids = published["inventory"].select("inventory_id")
    assert ids.count() == ids.distinct().count()


def test_replay_deltas_equal_full_snapshot_chaining(spark, sf0001, scratch):
    from tyrebook.jobs import replay
    from tyrebook.session import cut_lineage
    from tyrebook.sources.tables import Tables
    t = Tables(spark, sf0001)
    target = os.path.join(scratch, "replay-compare")
    tables = {name: getattr(t, name) for name in replay.SNAPSHOTS}
    replay.nightly_request_replay(spark, t.api_requests, tables, target)
    published = replay.published_tables(spark, target)
    # the same day applied by chaining each job's full new snapshots
    current = {name: replay.conform(tables[name], name) for name in replay.SNAPSHOTS}
    for _, step in replay._steps():
        result = step(t.api_requests, current)
        for name in result.deltas:
            current[name] = cut_lineage(replay.conform(result.outputs[name], name))
        for name, rows in result.appends.items():
            if name not in result.deltas:
                current[name] = cut_lineage(current[name].unionByName(replay.conform(rows, name)))
    for name in replay.SNAPSHOTS:
        assert _sorted(published[name]) == _sorted(current[name]), name


def test_job_changes_rewrite_identically(spark, sf001, scratch):
    from tyrebook.jobs import stock
    from tyrebook.jobs.common import Delta
    from tyrebook.sources.tables import Tables
    t = Tables(spark, sf001)
    from tyrebook.jobs.common import batch_id_of
    job = stock.allocate_stock_transfers(t.api_requests, t.products, t.inventory)
    target = os.path.join(scratch, "changes")
    batch = batch_id_of(t.api_requests)
    assert batch == batch_id_of(t.api_requests)
    paths = job.write_changes(target, batch)
    job.write_changes(target, batch)
    keys = spark.read.parquet(paths["inventory/replaced"])
    rows = spark.read.schema(t.inventory.schema).parquet(paths["inventory/rows"])
    assert keys.count() == job.result.count()
    applied = Delta("inventory_id", keys, rows).apply(t.inventory)
    assert _sorted(applied) == _sorted(job.outputs["inventory"])

"""Stock jobs: receipts, announced incoming stock, transfers between branches, read flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.values import average_price, app_trim, is_blank, leading_decimal, leading_integer, money, norm_lower
from tyrebook.jobs.common import Delta, JobResult
from tyrebook.operators.greedy import BUSY, accept_in_order
from tyrebook.operators.ordering import first_by, positions, running_totals
from tyrebook.session import cut_lineage, few_rows
from tyrebook.sources.requests import requests_for

# What a new stock row takes from its product.
PRODUCT_COLUMNS = ("sku_code", "category", "vendor_name")

# Request-id block used to split a hot product's running sums across tasks.
REQUEST_BLOCK = 1 << 16


def lowest_id_by_name(products: DataFrame, name_expr, columns: tuple[str, ...] = ()) -> DataFrame:
    """The lowest-id product per name expression: its id, price and the named ``columns``."""
    named = (products.select(name_expr.alias("match_name"), F.col("id").alias("product_id"),
                             F.col("purchase_price").alias("product_price"),
                             *[F.col(c).alias(f"product_{c}") for c in columns])
             .where(F.col("match_name").isNotNull()))
    return first_by(named, ["match_name"], ["product_id"])


def new_ids(df: DataFrame, existing: DataFrame, id_col: str,
            order: tuple[str, ...] = ("request_id",), existing_col: str | None = None) -> DataFrame:
    """Give each row a new id after the largest existing one, in ``order`` (which must be total)."""
    largest = existing.select(F.max(existing_col or id_col)).scalar()
    return (positions(df, [], order, "_n")
            .withColumn(id_col, (F.coalesce(largest, F.lit(0)) + F.col("_n")).cast("bigint"))
            .drop("_n"))


def generated_barcode(id_col: str) -> F.Column:
    """A repeatable barcode derived from a new row's id."""
    return F.concat(F.lit("BC"), F.upper(F.substring(F.sha2(F.col(id_col).cast("string"), 256),
                                                     1, 12)))


def post_stock_receipts(api_requests: DataFrame, products: DataFrame, inventory: DataFrame,
                        log: DataFrame | None = None) -> JobResult:
    """Post received stock with the product's running stock and weighted average cost.

    After each accepted receipt (in request order) the product's stock is the
    sum of quantities over its stored rows and the receipts so far, and the
    average cost is their quantity-weighted mean price.  Running sums use
    ``running_totals`` so a hot product is not held in one task.  With the
    stored stock ``log`` given, new log rows get ids after its largest id.
    """
    reqs = requests_for(api_requests, "stock/receive")
    name = app_trim(F.col("b.product_name"))
    qty = leading_integer(F.col("b.qty"))
    parsed = reqs.select("request_id", "received_at", "b", name.alias("name"),
                         qty.alias("qty"))
    prod = lowest_id_by_name(products, F.col("product_name"), PRODUCT_COLUMNS)
    j = parsed.join(prod, parsed["name"] == prod["match_name"], "left")
    reason = (F.when(is_blank("name") | (F.col("qty") <= 0), "bad request")
              .when(F.col("product_id").isNull(), "unknown product"))
    j = j.withColumn("reason", reason)
    price = F.when(F.col("b.purchase_price").isNotNull(),
                   leading_decimal(F.col("b.purchase_price")))
    accepted = (j.where(F.col("reason").isNull())
                .withColumn("purchase_price",
                            money(F.coalesce(price, F.col("product_price"), F.lit(0))))
                .withColumn("value", F.col("qty") * F.col("purchase_price")))
    opening = (inventory.join(accepted.select("product_id").distinct(), "product_id", "left_semi")
               .groupBy("product_id")
               .agg(F.sum("product_qty").alias("q0"),
                    F.sum(F.col("product_qty") * F.col("purchase_price")).alias("v0")))
    run = running_totals(accepted, ["product_id"], ["request_id"],
                         F.floor(F.col("request_id") / REQUEST_BLOCK), ["qty", "value"])
    run = run.join(opening, "product_id", "left")
    q = F.coalesce("q0", F.lit(0)) + F.col("qty_run")
    v = F.coalesce("v0", F.lit(0)) + F.col("value_run")
    avg = average_price(v, q)
    result = run.select("request_id", "product_id", F.col("qty").cast("int").alias("qty"),
                        "purchase_price", q.cast("bigint").alias("totalproduct_qty"),
                        avg.alias("average_price"))
    details = run.select("request_id", "received_at", "b", "name", "qty", "product_id",
                         F.coalesce("b.sku_code", "product_sku_code").alias("sku_code"),
                         F.col("product_category").alias("category"),
                         F.col("product_vendor_name").alias("vendor_name"),
                         "purchase_price", q.cast("bigint").alias("total_qty"),
                         avg.alias("average_price"))
    rows = new_ids(details, inventory, "inventory_id")
    status = F.when(is_blank(F.col("b.status")), F.lit("invt_received")).otherwise(F.col("b.status"))
    barcode = F.when(is_blank(F.col("b.barcode")), generated_barcode("inventory_id")).otherwise(
        F.col("b.barcode"))
    new_units = rows.select(
        "inventory_id", F.col("name").alias("product_name"), "product_id",
        "sku_code", "category", "vendor_name", barcode.alias("barcode"), "purchase_price",
        F.col("qty").cast("int").alias("product_qty"), F.col("b.container_no").alias("container_no"),
        F.col("b.bl_no").alias("bl_no"), F.col("b.invoice_no").alias("invoice_no"),
        F.col("b.invoice_date").try_cast("date").alias("invoice_date"),
        F.col("b.created_by").try_cast("bigint").alias("created_by"),
        F.col("received_at").alias("created_on"), status.alias("status"),
        F.lit(1).alias("active"), F.lit(1).alias("readable"))
    log_rows = rows.select(
        "inventory_id", F.col("name").alias("product_name"), "product_id", "sku_code", "category",
        "purchase_price", F.col("qty").cast("int").alias("product_qty"),
        F.col("total_qty").cast("int").alias("totalproduct_qty"), "average_price",
        F.col("b.invoice_no").alias("invoice_no"),
        F.col("b.created_by").try_cast("bigint").alias("created_by"),
        F.col("received_at").alias("created_on"), F.lit("Invt_Received").alias("status"),
        "request_id")
    if log is not None:
        log_rows = new_ids(log_rows, log, "id")
    log_rows = log_rows.drop("request_id")
    rejected = j.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return JobResult(result, {"inventory": new_units, "inventory_log": log_rows,
                              "rejected": rejected},
                     appends={"inventory": new_units, "inventory_log": log_rows})


def register_incoming_stock(api_requests: DataFrame, users: DataFrame, products: DataFrame,
                            incoming: DataFrame) -> JobResult:
    """Register announced supplier stock after checking user, product and quantity.

    Both branches of an accepted row are the user's city; new rows get ids
    after the largest stored incoming id.
    """
    reqs = requests_for(api_requests, "stock/incoming")
    uid = leading_integer(F.col("b.user_id"), None)
    parsed = reqs.select("request_id", "received_at", "b", uid.alias("uid"),
                         F.col("b.product_name").alias("name"),
                         leading_integer(F.col("b.quantity")).alias("quantity"))
    people = (users.select(F.col("id").alias("uid"),
                                             F.col("city").alias("branch")))
    prod = lowest_id_by_name(products, F.col("product_name"), PRODUCT_COLUMNS)
    j = (parsed.join(people.withColumn("known_user", F.lit(True)), "uid", "left")
         .join(prod, parsed["name"] == prod["match_name"], "left"))
    reason = (F.when(F.col("uid").isNull() | (F.col("uid") == 0) | F.col("known_user").isNull(),
                     "invalid user")
              .when(F.col("name").isNull() | (F.col("name") == ""), "product_name missing")
              .when(F.col("product_id").isNull(), "product not found")
              .when(F.col("quantity") <= 0, "invalid quantity"))
    price = F.when(F.col("b.purchase_price").isNotNull(),
                   leading_decimal(F.col("b.purchase_price")))
    out = j.select("request_id", "received_at", "b", "name", "uid", reason.alias("reason"),
                   *[F.col(f"product_{c}").alias(c) for c in PRODUCT_COLUMNS],
                   "product_id", F.col("quantity").cast("int").alias("quantity"),
                   money(F.coalesce(price, F.col("product_price"), F.lit(0))).alias("purchase_price"),
                   "branch")
    result = out.select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                        "product_id", "quantity", "purchase_price", "branch")
    accepted = new_ids(out.where(F.col("reason").isNull()), incoming, "inventory_id")
    new_rows = _incoming_rows(accepted)
    return JobResult(result, {"incoming_stock": new_rows,
                              "rejected": result.where(~F.col("accepted"))},
                     appends={"incoming_stock": new_rows})


def _incoming_rows(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "inventory_id", F.col("b.bill_type").alias("bill_type"),
        F.col("b.invoice_no").alias("invoice_no"), F.col("name").alias("product_name"),
        "product_id", *PRODUCT_COLUMNS, "purchase_price",
        money(leading_decimal(F.col("b.sale_price"))).alias("sale_price"),
        generated_barcode("inventory_id").alias("barcode"),
        F.col("uid").cast("bigint").alias("created_by"), F.col("received_at").alias("created_on"),
        F.lit("N").alias("ordered"),
        F.lit("received").alias("status"), F.col("branch").alias("from_branch"),
        F.col("branch").alias("to_branch"), F.lit(0).alias("active"),
        F.col("b.expected_date").try_cast("date").alias("expected_date"),
        F.col("b.invoice_date").try_cast("date").alias("invoice_date"),
        F.col("b.container_no").alias("container_no"), F.col("b.bl_no").alias("bl_no"),
        F.col("b.received_date").try_cast("date").alias("received_date"),
        F.col("quantity").alias("product_qty"))


def allocate_stock_transfers(api_requests: DataFrame, products: DataFrame,
                             inventory: DataFrame, busy: int = BUSY) -> JobResult:
    """Move the oldest received units of a product at a branch into transit, all or nothing.

    Units are numbered per (product, branch) in inventory_id order with the
    distributed ``positions`` operator; requests are settled per (product,
    branch) over the remaining unit count only (``tyrebook.operators.greedy``), giving each accepted request
    a range of unit numbers, which is exploded and equi-joined to the units.
    """
    reqs = requests_for(api_requests, "stock/transfer")
    parsed = reqs.select(
        "request_id", "received_at",
        leading_integer(F.col("b.user_id")).alias("uid"),
        app_trim(F.col("b.product_name")).alias("name"),
        leading_integer(F.col("b.quantity")).alias("quantity"),
        app_trim(F.col("b.from_branch")).alias("from_branch"),
        app_trim(F.col("b.to_branch")).alias("to_branch"),
        app_trim(F.col("b.invoice_no")).alias("transfer_no"),
        app_trim(F.col("b.vehicle_no")).alias("vehicle_no"))
    prod = lowest_id_by_name(products, app_trim(F.col("product_name")))
    j = parsed.join(prod.drop("product_price"), parsed["name"] == prod["match_name"], "left")
    reason = (F.when((F.col("uid") <= 0) | is_blank("name") | (F.col("quantity") <= 0),
                     "bad request")
              .when(F.col("product_id").isNull(), "unknown product"))
    j = j.withColumn("reason", reason)
    valid = j.where(F.col("reason").isNull())
    eligible = (inventory.where(F.col("status") == "received")
                .select("inventory_id", "product_id", F.col("to_branch").alias("from_branch")))
    wanted_keys = valid.select("product_id", "from_branch").distinct()
    eligible = eligible.join(wanted_keys, ["product_id", "from_branch"], "left_semi")
    counts = eligible.groupBy("product_id", "from_branch").agg(F.count(F.lit(1)).alias("units"))
    asked = (valid.join(counts, ["product_id", "from_branch"], "left")
             .select("request_id", "product_id", "from_branch", F.col("quantity").alias("amount"),
                     F.coalesce("units", F.lit(0)).alias("balance")))
    settled = accept_in_order(asked, ["product_id", "from_branch"], "request_id", busy)
    used = F.when(F.col("accepted"), F.col("amount")).otherwise(0)
    # An accepted request takes the units from position ``start`` + 1 on.
    folded = cut_lineage(asked.join(settled, "request_id").select(
        "request_id", "accepted", (F.col("left") + used).alias("available"),
        F.when(F.col("accepted"), F.col("balance") - F.col("left") - used).alias("start")))
    decided = valid.join(folded, "request_id")
    granted = decided.where("accepted").select(
        "request_id", "product_id", "from_branch", "to_branch", "vehicle_no", "transfer_no",
        F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("quantity")))
        .alias("position"))
    numbered = positions(eligible, ["product_id", "from_branch"], ["inventory_id"])
    units = numbered.join(granted, ["product_id", "from_branch", "position"], "inner")
    result = units.select("inventory_id", "request_id", "from_branch", "to_branch", "vehicle_no",
                          "transfer_no")
    transfer_id = F.substring(F.md5(F.concat(F.lit("transfer-"),
                                             F.col("request_id").cast("string"))), 1, 10)
    moves = few_rows(units.join(reqs.select("request_id", "received_at"), "request_id")
                     .select("inventory_id", F.lit("intransit").alias("status"), "from_branch",
                             "to_branch", "vehicle_no", "transfer_no", transfer_id.alias("transfer_id"),
                             F.col("received_at").alias("transfer_date")))
    new_inventory = (inventory.alias("i").join(moves.alias("m"), "inventory_id", "left")
                     .select(*[F.coalesce(F.col(f"m.{c}"), F.col(f"i.{c}")).alias(c)
                               if c in moves.columns and c != "inventory_id" else F.col(f"i.{c}")
                               for c in inventory.columns]))
    rejected = (j.where(F.col("reason").isNotNull()).select("request_id", "reason",
                                                            F.lit(None).cast("bigint")
                                                            .alias("available"))
                .unionByName(decided.where(~F.col("accepted")).select(
                    "request_id", F.lit("short stock").alias("reason"), "available")))
    moved = moves.select("inventory_id")
    return JobResult(result, {"inventory": new_inventory, "rejected": rejected},
                     deltas={"inventory": Delta("inventory_id", moved,
                                                new_inventory.join(moved, "inventory_id",
                                                                   "left_semi"))})


def mark_notifications_read(api_requests: DataFrame, inventory: DataFrame) -> JobResult:
    """Mark named stock units' notifications as read and give the new unread count."""
    ids = few_rows(requests_for(api_requests, "notification/read")
                   .select(leading_integer(F.col("b.inventory_id"), None).alias("inventory_id"))
                   .where(F.col("inventory_id").isNotNull()).distinct()
                   .withColumn("read_now", F.lit(True)))
    j = inventory.join(ids, "inventory_id", "left")
    now_read = F.col("read_now").isNotNull()
    result = j.agg(F.count(F.when(now_read & (F.col("readable") == 0), 1)).alias("marked"),
                   F.count(F.when(~now_read & (F.col("readable") == 0), 1)).alias("unread"))
    new_inventory = (j.withColumn("readable", F.when(now_read, F.lit(1)).otherwise(F.col("readable")))
                     .select(*inventory.columns))
    read = inventory.join(ids, "inventory_id", "left_semi").select("inventory_id")
    return JobResult(result, {"inventory": new_inventory},
                     deltas={"inventory": Delta("inventory_id", read,
                                                new_inventory.join(read, "inventory_id",
                                                                   "left_semi"))})


def receive_transfers(arrivals: DataFrame, inventory: DataFrame, branches: DataFrame) -> JobResult:
    """Take units in transit into the stock of the branch they were sent to.

    Arrivals count in the order of their ids.  One that names an unknown unit
    or branch, a unit that is not (or no longer) in transit, or a branch that
    the unit was not sent to, is refused and changes nothing.  Only a unit's
    first fitting arrival can be accepted, so no arrival waits for another.
    """
    units = inventory.select("inventory_id", F.lit(True).alias("known_unit"), "status", F.col("to_branch").alias("sent_to"))
    places = branches.select(F.col("id").alias("branch_id"), F.lit(True).alias("known_branch"), "branch_name")
    told = (arrivals.select("arrival_id", "inventory_id", "branch_id").join(units, "inventory_id", "left")
            .join(places, "branch_id", "left")
            .withColumn("reason", F.when(F.col("known_unit").isNull(), "unknown unit")
                        .when(F.col("known_branch").isNull(), "unknown branch")
                        .when(~F.coalesce(F.col("status") == "intransit", F.lit(False)), "not in transit")
                        .when(~F.coalesce(norm_lower("sent_to") == norm_lower("branch_name"), F.lit(False)), "wrong branch")))
    told = cut_lineage(told)
    first = told.where("reason is null").groupBy("inventory_id").agg(F.min("arrival_id").alias("taken"))
    late = F.coalesce(F.col("arrival_id") > F.col("taken"), F.lit(False)) & F.col("known_branch").isNotNull()
    judged = told.join(first, "inventory_id", "left").withColumn("reason", F.when(late, "not in transit").otherwise(F.col("reason")))
    accepted = F.col("reason").isNull()
    result = cut_lineage(judged.select("arrival_id", "inventory_id", accepted.alias("accepted"), "reason",
                                       F.when(accepted, F.col("branch_name")).alias("to_branch")))
    moved = result.where("accepted").select("inventory_id", F.col("to_branch").alias("_branch"))
    rows = (inventory.join(moved, "inventory_id").withColumns({"status": F.lit("received"), "to_branch": F.col("_branch")})
            .select(*inventory.columns))
    return JobResult(result, {"rejected": result.where("not accepted")}, deltas={"inventory": Delta("inventory_id", moved, rows)})


# Reference SQL (DuckDB): every arrival against the unit's state after the arrivals before it.
TRANSFER_RECEIPTS_SQL = """
with told as (
  select a.arrival_id, a.inventory_id, b.branch_name, b.id is not null as branch_known,
    case when i.inventory_id is null then 'unknown unit' when b.id is null then 'unknown branch'
      when i.status is distinct from 'intransit' then 'not in transit'
      when i.to_branch is null or lower(trim(i.to_branch)) <> lower(trim(b.branch_name)) then 'wrong branch' end as reason
  from transfer_arrivals a left join inventory i using (inventory_id) left join branches b on b.id = a.branch_id),
judged as (
  select *, min(arrival_id) filter (where reason is null) over (partition by inventory_id) as taken from told)
select arrival_id, inventory_id, reason is null and arrival_id = taken as accepted,
  case when arrival_id > taken and branch_known then 'not in transit' else reason end as reason,
  case when reason is null and arrival_id = taken then branch_name end as to_branch
from judged
"""

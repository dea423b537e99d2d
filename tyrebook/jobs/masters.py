"""Master-data jobs: catalogue and customer imports, upserts and retirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tyrebook.functions.gst import import_prices
from tyrebook.functions.values import (app_trim, is_blank, leading_decimal, leading_integer,
                                       money, upper_first)
from tyrebook.jobs.common import Delta, JobResult
from tyrebook.jobs.orders import last_request_per
from tyrebook.jobs.stock import new_ids
from tyrebook.operators.components import connected_components
from tyrebook.operators.ordering import first_by, running_totals
from tyrebook.operators.settle import settle
from tyrebook.session import cut_lineage
from tyrebook.sources.requests import requests_for


def import_rows(api_requests: DataFrame) -> DataFrame:
    """Catalogue rows of the product import requests, one per list item."""
    reqs = requests_for(api_requests, "product/import")
    return (reqs.select("request_id", F.posexplode("b.data").alias("pos", "r"))
            .select("request_id", (F.col("pos") + 1).cast("int").alias("position"), "r.*"))


def import_products(rows: DataFrame, products: DataFrame) -> JobResult:
    """Import catalogue rows, skipping known or repeated codes; prices derived from GST.

    ``rows`` has request_id, position and the template's text columns
    (product, sku, category, size, price, gst, gst_type, gstPerc, gst_perc);
    see ``import_rows`` and ``tyrebook.sources.template``.
    """
    clean = rows.select(
        "request_id", "position",
        app_trim(F.coalesce("product", F.lit(""))).alias("product_name"),
        app_trim(F.coalesce("sku", F.lit(""))).alias("product_code"), "category", "size",
        F.lower(F.trim(F.coalesce("gst", "gst_type", F.lit("exclusive")))).alias("type"),
        leading_decimal(F.coalesce("gstPerc", "gst_perc")).alias("g"),
        leading_decimal("price").alias("price"))
    named = clean.where(~is_blank("product_name"))
    inclusive = F.col("type") == "inclusive"
    bad_rate = inclusive & (F.col("g") == -100)
    known = products.select(F.col("product_code").alias("code")).distinct()
    fresh = (named.join(known, named["product_code"] == known["code"], "left_anti")
             .where(~bad_rate))
    imported = first_by(fresh, ["product_code"], ["request_id", "position"])
    sale, mrp = import_prices(F.col("price"), F.col("g"), inclusive)
    result = imported.select("request_id", "position", "product_name", "product_code",
                             "category", F.col("size").alias("type"), mrp.alias("mrp_price"),
                             sale.alias("sale_price"), upper_first("type").alias("gst_type"),
                             F.col("g").try_cast("decimal(5,2)").alias("gst_perc"))
    flags = (named.join(imported.select("request_id", "position")
                        .withColumn("ok", F.lit(1)), ["request_id", "position"], "left"))
    counts = flags.groupBy("request_id").agg(F.count("ok").alias("inserted"),
                                             (F.count(F.lit(1)) - F.count("ok")).alias("skipped"))
    rejected = named.where(bad_rate).select("request_id", "position",
                                            F.lit("bad gst rate").alias("reason"))
    new_rows = new_ids(result, products.select(F.col("id").alias("id")), "id",
                       order=("request_id", "position"))
    return JobResult(result, {"products": new_rows, "counts": counts, "rejected": rejected},
                     appends={"products": new_rows})


# --- customers ---------------------------------------------------------------

def import_customers(api_requests: DataFrame, customers: DataFrame) -> JobResult:
    """Add customers, refusing an e-mail (any case) or phone already in use.

    Clashes with stored customers are plain joins.  Clashes between requests
    depend on which earlier requests were accepted; they are settled by guess
    and verify (``tyrebook.operators.settle``): under a guess of accepted
    requests, a request clashes when an earlier guessed request holds its
    e-mail or phone, a grouped minimum per key.  No step holds a key's
    requests in one task.
    """
    reqs = requests_for(api_requests, "customer/add")
    email = app_trim(F.col("b.email_id"))
    phone = app_trim(F.col("b.phone"))
    parsed = reqs.select("request_id", "received_at", "b", email.alias("email_id"),
                         phone.alias("phone"),
                         F.when(~is_blank(email), F.lower(email)).alias("email_key"),
                         F.when(~is_blank(phone), phone).alias("phone_key"))
    stored_emails = customers.select(F.lower("email_id").alias("email_key")).distinct() \
        .withColumn("email_taken", F.lit(True))
    stored_phones = customers.select(F.col("phone").alias("phone_key")).distinct() \
        .withColumn("phone_taken", F.lit(True))
    j = (parsed.join(stored_emails, "email_key", "left").join(stored_phones, "phone_key", "left"))
    stored_reason = (F.when(F.col("email_taken"), "email exists")
                     .when(F.col("phone_taken"), "phone exists"))
    j = j.withColumn("stored_reason", stored_reason)
    open_ = cut_lineage(j.where(F.col("stored_reason").isNull())
                        .select("request_id", "email_key", "phone_key"))

    def evaluate(guess: DataFrame) -> DataFrame:
        held = open_.join(guess.where("accepted"), "request_id", "left_semi")
        first_email = held.groupBy("email_key").agg(F.min("request_id").alias("email_owner"))
        first_phone = held.groupBy("phone_key").agg(F.min("request_id").alias("phone_owner"))
        checked = (open_.join(first_email, "email_key", "left")
                   .join(first_phone, "phone_key", "left"))
        reason = (F.when(F.col("email_owner") < F.col("request_id"), "email exists")
                  .when(F.col("phone_owner") < F.col("request_id"), "phone exists"))
        return checked.select("request_id", reason.alias("reason"),
                              reason.isNull().alias("accepted"))

    folded = settle(open_.select("request_id", F.lit(True).alias("accepted")), evaluate)
    decided = (j.join(folded, "request_id", "left")
               .withColumn("reason", F.coalesce("stored_reason", "reason"))
               .withColumn("accepted", F.col("reason").isNull()))
    result = decided.select("request_id", "accepted", "reason",
                            F.col("b.customer_name").alias("customer_name"), "email_id", "phone")
    added = new_ids(decided.where("accepted"), customers, "customer_id")
    new_rows = added.select(
        "customer_id", F.col("b.customer_name").alias("customer_name"), "email_id", "phone",
        F.col("b.address").alias("address"), F.col("b.city").alias("city"),
        F.col("b.pincode").alias("pincode"), F.col("b.gst_no").alias("gst_no"),
        F.col("received_at").alias("created_on"), F.lit("N").alias("hide"))
    return JobResult(result, {"customers": new_rows,
                              "rejected": result.where(~F.col("accepted"))},
                     appends={"customers": new_rows})


def _holders_at_requests(stored: DataFrame, updates: DataFrame, queries: DataFrame,
                         field: str) -> DataFrame:
    """Per query request: how many customers other than its own hold its value of ``field``.

    A customer holds its stored value until its first applied update, then
    each update's value until the next one.  Holding intervals become +1 / -1
    events on the request axis; a running sum per value, read just before
    each query request, counts the holders (``running_totals`` splits a value
    held by many customers into request blocks).
    """
    w = Window.partitionBy("id").orderBy("request_id")
    changes = (updates.select("id", "request_id", F.col(field).alias("value"))
               .withColumn("next", F.lead("request_id").over(w)))
    first = changes.groupBy("id").agg(F.min("request_id").alias("first_change"))
    stored_iv = (stored.join(first, "id", "left")
                 .select("id", F.col(field).alias("value"), F.lit(-1).cast("bigint").alias("start"),
                         F.col("first_change").alias("end")))
    update_iv = changes.select("id", "value", F.col("request_id").alias("start"),
                               F.col("next").alias("end"))
    intervals = stored_iv.unionByName(update_iv)
    events = (intervals.select("value", F.col("start").alias("t"), F.lit(1).alias("kind"),
                               F.lit(1).alias("delta"))
              .unionByName(intervals.where(F.col("end").isNotNull())
                           .select("value", F.col("end").alias("t"), F.lit(1).alias("kind"),
                                   F.lit(-1).alias("delta")))
              .unionByName(queries.select(F.col(field).alias("value"),
                                          F.col("request_id").alias("t"), F.lit(0).alias("kind"),
                                          F.lit(0).alias("delta"))))
    counted = running_totals(events, ["value"], ["t", "kind"],
                             F.floor(F.col("t") / (1 << 16)), ["delta"])
    holders = (counted.where(F.col("kind") == 0)
               .select("value", F.col("t").alias("request_id"),
                       F.col("delta_run").alias("holders")).distinct())
    # the requester's own value just before its request
    own = (queries.select("request_id", "id")
           .join(intervals.select("id", F.col("value").alias("own_value"), "start", "end"), "id")
           .where((F.col("start") < F.col("request_id"))
                  & (F.col("end").isNull() | (F.col("end") >= F.col("request_id"))))
           .select("request_id", "own_value"))
    return (queries.select("request_id", F.col(field).alias("value"))
            .join(holders, ["request_id", "value"], "left")
            .join(own, "request_id", "left")
            .select("request_id",
                    (F.coalesce("holders", F.lit(0))
                     - F.when(F.col("own_value") == F.col("value"), 1).otherwise(0))
                    .alias(f"{field}_others")))


def update_customers(api_requests: DataFrame, customers: DataFrame) -> JobResult:
    """Update customers one request at a time, refusing an e-mail or phone held by another.

    Comparisons are exact (case and blanks count; empty matches empty).  The
    verdicts are settled by guess and verify: under a guess of accepted
    updates every customer's e-mail and phone are known at every request,
    and a request is refused when another customer holds its value just
    before it.
    """
    reqs = requests_for(api_requests, "customer/update")
    parsed = reqs.select("request_id", "received_at", "b",
                         leading_integer(F.col("b.id")).alias("id"),
                         F.coalesce(F.col("b.email_id"), F.lit("")).alias("email_id"),
                         F.coalesce(F.col("b.phone"), F.lit("")).alias("phone"))
    stored = customers.select(F.col("customer_id").alias("id"),
                              F.coalesce("email_id", F.lit("")).alias("email_id"),
                              F.coalesce("phone", F.lit("")).alias("phone"))
    queries = cut_lineage(parsed.select("request_id", "id", "email_id", "phone"))
    known = stored.select("id").withColumn("known", F.lit(True))

    def evaluate(guess: DataFrame) -> DataFrame:
        applied = (queries.join(guess.where("accepted"), "request_id", "left_semi")
                   .join(known, "id", "inner"))
        emails = _holders_at_requests(stored, applied, queries, "email_id")
        phones = _holders_at_requests(stored, applied, queries, "phone")
        reason = (F.when(F.col("email_id_others") > 0, "email exists")
                  .when(F.col("phone_others") > 0, "phone exists"))
        return (queries.join(emails, "request_id").join(phones, "request_id")
                .join(known, "id", "left")
                .select("request_id", "id", reason.isNull().alias("accepted"),
                        reason.alias("reason"),
                        (reason.isNull() & F.col("known").isNotNull()).alias("matched")))

    folded = settle(queries.select("request_id", F.lit(True).alias("accepted")), evaluate)
    result = folded.select("request_id", "id", "accepted", "reason", "matched")
    fields = ["customer_name", "address", "city", "pincode", "contactable_person", "pancard_no",
              "gst_no", "gst_code", "bank_name", "ifsc_code"]
    last = last_request_per(parsed.join(folded.where("matched").select("request_id"),
                                        "request_id"), "id")
    changes = last.select(F.col("id").alias("customer_id"), "email_id", "phone",
                          *[F.coalesce(F.col(f"b.{c}"), F.lit("")).alias(c) for c in fields],
                          F.col("received_at").alias("modified_on"))
    new_customers = (customers.alias("c").join(changes.alias("u"), "customer_id", "left")
                     .select(*[F.when(F.col("u.modified_on").isNotNull(), F.col(f"u.{c}"))
                               .otherwise(F.col(f"c.{c}")).alias(c)
                               if c in changes.columns and c != "customer_id"
                               else F.col(f"c.{c}") for c in customers.columns]))
    changed = changes.select("customer_id")
    return JobResult(result, {"customers": new_customers,
                              "rejected": result.where(~F.col("accepted"))},
                     deltas={"customers": Delta("customer_id", changed,
                                                new_customers.join(changed, "customer_id",
                                                                   "left_semi"))})


# --- upserts -----------------------------------------------------------------

def upsert_branches(api_requests: DataFrame, branches: DataFrame) -> JobResult:
    """Add or update branches; a blank proof image keeps the stored one."""
    reqs = requests_for(api_requests, "branch/save")
    parsed = reqs.select("request_id", "received_at", "b",
                         leading_integer(F.col("b.id"), None).alias("id"))
    adds = parsed.where(F.col("b.id").isNull())
    refused = adds.where(is_blank(F.col("b.branch_name")))
    added = new_ids(adds.where(~is_blank(F.col("b.branch_name"))), branches, "id")
    updates = parsed.where(F.col("b.id").isNotNull()).join(branches.select("id"), "id",
                                                          "left_semi")
    last = last_request_per(updates, "id")
    proof = (updates.where(~is_blank(F.col("b.address_proof_img")))
             .groupBy("id").agg(F.max_by("b.address_proof_img", "request_id").alias("proof")))
    fields = ["branch_name", "address", "city", "email", "pincode", "contact_no",
              "contact_person", "company_authorization_img"]
    changed = (last.join(proof, "id", "left")
               .select("id", *[F.col(f"b.{c}").alias(c) for c in fields], "proof",
                       F.col("received_at").alias("modified_on"), F.lit(True).alias("_upd")))
    cur = branches.alias("s").join(changed.alias("u"), "id", "left")
    kept = cur.select(*[
        F.when(F.col("u._upd"), F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        if c in fields + ["modified_on"] else
        (F.coalesce(F.col("u.proof"), F.col("s.address_proof_img")).alias(c)
         if c == "address_proof_img" else F.col(f"s.{c}"))
        for c in branches.columns])
    new_rows = added.select("id", *[F.col(f"b.{c}").alias(c) for c in fields],
                            F.col("b.address_proof_img").alias("address_proof_img"),
                            F.lit("N").alias("hide"), F.col("received_at").alias("created_on"))
    snapshot = kept.unionByName(new_rows, allowMissingColumns=True)
    result = snapshot.select("id", "branch_name", "address", "address_proof_img", "hide")
    updated = changed.select("id")
    return JobResult(result, {"branches": snapshot, "refused": refused.select("request_id")},
                     appends={"branches": new_rows},
                     deltas={"branches": Delta("id", updated,
                                               kept.join(updated, "id", "left_semi"))})


def upsert_products(api_requests: DataFrame, products: DataFrame) -> JobResult:
    """Add or update catalogue products; new products get defaults for absent fields."""
    reqs = requests_for(api_requests, "product/save")
    parsed = reqs.select("request_id", "received_at", "b",
                         leading_integer(F.col("b.id"), None).alias("id"))
    text = ["product_name", "product_code", "category", "subcategory", "type", "unit"]
    adds = new_ids(parsed.where(F.col("b.id").isNull()), products, "id")
    zero = F.lit(0).cast("decimal(18,2)")
    new_rows = adds.select(
        "id", *[F.coalesce(F.col(f"b.{c}"), F.lit("")).alias(c) for c in text],
        F.coalesce(money(leading_decimal(F.col("b.mrp_price"), None)), zero).alias("mrp_price"),
        F.coalesce(money(leading_decimal(F.col("b.sale_price"), None)), zero).alias("sale_price"),
        F.coalesce(F.col("b.gst_type"), F.lit("Exclusive")).alias("gst_type"),
        F.coalesce(leading_decimal(F.col("b.gst_perc"), None), F.lit(0)).try_cast("decimal(5,2)")
        .alias("gst_perc"),
        F.coalesce(leading_integer(F.col("b.active"), None).cast("int"), F.lit(1)).alias("active"),
        F.col("received_at").alias("created_on"))
    updates = parsed.where(F.col("b.id").isNotNull()).join(products.select("id"), "id",
                                                          "left_semi")
    last = last_request_per(updates, "id").select(
        "id", *[F.col(f"b.{c}").alias(c) for c in text],
        money(leading_decimal(F.col("b.mrp_price"), None)).alias("mrp_price"),
        money(leading_decimal(F.col("b.sale_price"), None)).alias("sale_price"),
        F.col("b.gst_type").alias("gst_type"),
        leading_decimal(F.col("b.gst_perc"), None).try_cast("decimal(5,2)").alias("gst_perc"),
        leading_integer(F.col("b.active"), None).cast("int").alias("active"),
        F.col("received_at").alias("modified_on"), F.lit(True).alias("_upd"))
    changed_cols = set(last.columns) - {"id", "_upd"}
    cur = products.alias("s").join(last.alias("u"), "id", "left")
    kept = cur.select(*[F.when(F.col("u._upd"), F.col(f"u.{c}")).otherwise(F.col(f"s.{c}"))
                        .alias(c) if c in changed_cols else F.col(f"s.{c}")
                        for c in products.columns])
    snapshot = kept.unionByName(new_rows, allowMissingColumns=True)
    result = snapshot.select("id", "product_name", "product_code", "category", "type",
                             "sale_price", "gst_type", "active")
    updated = last.select("id")
    return JobResult(result, {"products": snapshot}, appends={"products": new_rows},
                     deltas={"products": Delta("id", updated,
                                               kept.join(updated, "id", "left_semi"))})


def _joined_list(c: str) -> F.Column:
    """List without exact repeats (first kept), joined with ','; absent -> ''."""
    return F.coalesce(F.array_join(F.array_distinct(F.col(c)), ","), F.lit(""))


def upsert_staff_users(api_requests: DataFrame, users: DataFrame) -> JobResult:
    """Add or update application users with de-duplicated comma lists."""
    reqs = requests_for(api_requests, "user/save")
    parsed = reqs.select("request_id", "received_at", "b",
                         leading_integer(F.col("b.id"), None).alias("id"))
    known = users.select("id").withColumn("_known", F.lit(True))
    j = parsed.join(known, "id", "left")
    lists = [_joined_list("b.modules").alias("modules"),
             _joined_list("b.branches").alias("access_branch"),
             _joined_list("b.reporting_users").alias("reporting_users")]
    scalars = ["fullname", "email", "phone", "city", "role"]
    last = last_request_per(j.where(F.col("_known").isNotNull()), "id").select(
        "id", *[F.col(f"b.{c}").alias(c) for c in scalars], *lists, F.lit(True).alias("_upd"))
    cur = users.alias("s").join(last.alias("u"), "id", "left")
    changed = set(last.columns) - {"id", "_upd"}
    kept = cur.select(*[F.when(F.col("u._upd"), F.col(f"u.{c}")).otherwise(F.col(f"s.{c}"))
                        .alias(c) if c in changed else F.col(f"s.{c}") for c in users.columns])
    adds = new_ids(j.where(F.col("_known").isNull()), users, "id_new", existing_col="id")
    new_rows = adds.select(F.col("id_new").alias("id"),
                           *[F.col(f"b.{c}").alias(c) for c in scalars], *lists)
    snapshot = kept.unionByName(new_rows, allowMissingColumns=True)
    result = snapshot.select("id", "fullname", "modules", "access_branch", "reporting_users")
    updated = last.select("id")
    return JobResult(result, {"staff_users": snapshot}, appends={"staff_users": new_rows},
                     deltas={"staff_users": Delta("id", updated,
                                                  kept.join(updated, "id", "left_semi"))})


MASTER_KEYS = {"branch": "id", "customer": "customer_id", "product": "id", "user": "id"}


def apply_master_deletes(api_requests: DataFrame, branches: DataFrame, customers: DataFrame,
                         products: DataFrame, users: DataFrame) -> JobResult:
    """Hide branches and customers, delete products and users named by delete requests."""
    reqs = requests_for(api_requests, "master/delete").select(
        "request_id", "received_at", F.col("b.entity").alias("entity"),
        leading_integer(F.col("b.id"), None).alias("id"))
    tables = {"branch": branches, "customer": customers, "product": products, "user": users}
    found = None
    for entity, table in tables.items():
        ids = table.select(F.col(MASTER_KEYS[entity]).alias("id"))
        hits = reqs.where(F.col("entity") == entity).join(ids, "id", "left_semi")
        found = hits if found is None else found.unionByName(hits)
    latest = found.groupBy("entity", "id").agg(F.max_by("received_at", "request_id").alias("at"))
    action = F.when(F.col("entity").isin("branch", "customer"), "hide").otherwise("delete")
    result = latest.select("entity", "id", action.alias("action"))

    def ids_of(entity):
        return latest.where(F.col("entity") == entity).select(
            F.col("id").alias(MASTER_KEYS[entity]), "at")

    b = branches.join(ids_of("branch"), "id", "left")
    new_branches = (b.withColumn("hide", F.when(F.col("at").isNotNull(), "Y").otherwise(F.col("hide")))
                    .withColumn("disabled_on", F.coalesce("at", "disabled_on"))
                    .select(*branches.columns))
    c = customers.join(ids_of("customer"), "customer_id", "left")
    new_customers = (c.withColumn("hide", F.when(F.col("at").isNotNull(), "Y")
                                  .otherwise(F.col("hide"))).select(*customers.columns))
    new_products = products.join(ids_of("product"), "id", "left_anti")
    new_users = users.join(ids_of("user"), "id", "left_anti")
    hidden_b, hidden_c = ids_of("branch").select("id"), ids_of("customer").select("customer_id")
    gone_p, gone_u = ids_of("product").select("id"), ids_of("user").select("id")
    return JobResult(result, {"branches": new_branches, "customers": new_customers,
                              "products": new_products, "staff_users": new_users},
                     deltas={"branches": Delta("id", hidden_b,
                                               new_branches.join(hidden_b, "id", "left_semi")),
                             "customers": Delta("customer_id", hidden_c,
                                                new_customers.join(hidden_c, "customer_id",
                                                                   "left_semi")),
                             "products": Delta("id", gone_p, products.where(F.lit(False))),
                             "staff_users": Delta("id", gone_u, users.where(F.lit(False)))})


__all__ = ["import_rows", "import_products", "import_customers", "update_customers",
           "upsert_branches", "upsert_products", "upsert_staff_users", "apply_master_deletes"]


def same_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, master_id): the smallest id among all records of the same customer.

    Records that share an e-mail address (ignoring case) or a phone number are
    one customer, and so are chains of such records.  Every record is linked
    to the smallest one with its value only, so a number that very many
    records share gives one link for each, not one for each pair.
    """
    values = (customers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email_id")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.trim("phone").alias("value")))).alias("c"))
        .select("customer_id", "c.*").where(F.col("value") != ""))
    first = values.groupBy("kind", "value").agg(F.min("customer_id").alias("other"))
    links = values.join(first, ["kind", "value"]).select(F.col("customer_id").alias("node"), "other")
    groups = connected_components(links).withColumnRenamed("node", "customer_id")
    return (customers.select("customer_id").distinct().join(groups, "customer_id", "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("master_id")))


def merge_duplicate_customers(customers: DataFrame, order_lines: DataFrame) -> JobResult:
    """Keep one record per customer, under the group's smallest id, and move order lines to it.

    The result has, for every record, the one that stays, the number of
    records in its group and its own order lines before the merge.  Lines
    without a customer id, or with one that no record has, stay as they are.
    """
    masters = cut_lineage(same_customers(customers))
    sizes = (customers.select("customer_id").join(masters, "customer_id")
             .groupBy("master_id").agg(F.count(F.lit(1)).alias("group_size")))
    lines = order_lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    result = (customers.select("customer_id").join(masters, "customer_id").join(sizes, "master_id")
              .join(lines, "customer_id", "left")
              .select("customer_id", "master_id", "group_size", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))
    merged = masters.where(F.col("customer_id") != F.col("master_id"))
    moved = (order_lines.join(merged, "customer_id").withColumn("customer_id", F.col("master_id"))
             .select(*order_lines.columns))
    return JobResult(result, deltas={"customers": Delta("customer_id", merged, customers.limit(0)),
                                     "order_lines": Delta("customer_id", merged, moved)})

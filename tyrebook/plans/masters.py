"""Master-data analyses: resolved user lists, duplicate keys, reporting chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.session import cut_lineage

WHITESPACE = " \t\n\r\x0b\x0c"


def split_list(raw: str | Column) -> Column:
    """Comma list -> trimmed items with repeats removed (first kept); null, '' or '0' -> []."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    items = F.transform(F.split(raw, ","), lambda x: F.btrim(x, F.lit(WHITESPACE)))
    empty = raw.isNull() | (raw == "") | (raw == "0")
    return F.when(empty, F.array().cast("array<string>")).otherwise(F.array_distinct(items))


def _resolve(users: DataFrame, column: str, dim: DataFrame, keep_text: bool,
             drop_items: tuple[str, ...] = ()) -> DataFrame:
    """(id, resolved list) for one list column; ``dim`` has columns (key, name)."""
    items = split_list(column)
    if drop_items:
        items = F.filter(items, lambda x: ~x.isin(*drop_items))
    exploded = users.select("id", F.posexplode(items).alias("pos", "item"))
    numeric = F.col("item").rlike("^[0-9]+$")
    keyed = exploded.withColumn("key", F.when(numeric, F.col("item").try_cast("bigint")))
    joined = keyed.join(dim, "key", "left")
    name = F.when(numeric, F.col("name"))
    if keep_text:
        name = F.when(numeric, F.col("name")).otherwise(F.col("item"))
    resolved = joined.select("id", "pos", name.alias("name")).where(F.col("name").isNotNull())
    return (resolved.groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("pairs"))
            .select("id", F.transform("pairs", lambda p: p["name"]).alias(column)))


def users_resolved(users: DataFrame, modules: DataFrame, branches: DataFrame) -> DataFrame:
    """Users with module, branch and reporting-manager lists resolved to names.

    The three dimensions are fixed-size masters, broadcast into the joins.
    Numeric module / branch items without a match disappear, other text
    stays; reporting items must be positive ids of known users.
    """
    mods = modules.select(F.col("module_id").alias("key"), F.col("module_name").alias("name"))
    brs = branches.select(F.col("id").alias("key"), F.col("branch_name").alias("name"))
    people = users.select(F.col("id").alias("key"), F.col("fullname").alias("name"))
    base = users.select("id", "fullname", "email", "role")
    out = base
    for column, dim, keep, drop in (("modules", mods, True, ()),
                                    ("access_branch", brs, True, ()),
                                    ("reporting_users", people.where(F.col("key") > 0), False,
                                     ("", "0"))):
        out = out.join(_resolve(users, column, dim, keep, drop), "id", "left").withColumn(
            column, F.coalesce(F.col(column), F.array().cast("array<string>")))
    return out


def duplicate_customer_contacts(customers: DataFrame) -> DataFrame:
    """E-mail addresses (case-insensitive, trimmed) and phones shared by several customers."""
    email = customers.select(F.lit("email").alias("kind"),
                             F.lower(F.trim("email_id")).alias("value"), "customer_id")
    phone = customers.select(F.lit("phone").alias("kind"), F.trim("phone").alias("value"),
                             "customer_id")
    keys = email.unionByName(phone).where(F.col("value").isNotNull() & (F.col("value") != ""))
    return (keys.groupBy("kind", "value")
            .agg(F.count(F.lit(1)).alias("customers"), F.min("customer_id").alias("first_id"),
                 F.array_sort(F.collect_list("customer_id")).alias("ids"))
            .where(F.col("customers") >= 2))


def duplicate_product_codes(products: DataFrame) -> DataFrame:
    """Trimmed product codes held by two or more catalogue rows ('' counts, null does not)."""
    return (products.where(F.col("product_code").isNotNull())
            .groupBy(F.trim("product_code").alias("product_code"))
            .agg(F.count(F.lit(1)).alias("products"),
                 F.array_sort(F.collect_list("id")).alias("ids"),
                 F.array_sort(F.collect_set("product_name")).alias("names"))
            .where(F.col("products") >= 2))


def reporting_edges(users: DataFrame) -> DataFrame:
    """Direct (user_id, manager_id) edges from the reporting lists."""
    items = F.transform(F.split("reporting_users", ","), lambda x: F.btrim(x, F.lit(WHITESPACE)))
    exploded = users.select(F.col("id").alias("user_id"), F.explode(items).alias("item"))
    ids = users.select(F.col("id").alias("manager_id"))
    return (exploded.where(F.col("item").rlike("^[0-9]+$"))
            .select("user_id", F.col("item").try_cast("bigint").alias("manager_id"))
            .where((F.col("manager_id") > 0) & (F.col("manager_id") != F.col("user_id")))
            .join(ids, "manager_id", "left_semi")
            .distinct())


def reporting_chains(users: DataFrame) -> DataFrame:
    """Every (user, manager above them) pair with the fewest reporting steps.

    Shortest distances by path doubling: each round joins the known pairs
    with themselves (user -> m -> manager) and keeps the smallest depth per
    pair, so after k rounds every chain of up to 2^k steps is found with its
    true shortest depth.  Rounds stop when the pairs and depths no longer
    change; each round's result is checkpointed to keep the plan short.
    """
    reached = cut_lineage(reporting_edges(users).withColumn("depth", F.lit(1)))
    size = reached.agg(F.count(F.lit(1)), F.sum("depth")).first()
    while True:
        a = reached.alias("a")
        b = reached.alias("b")
        longer = (a.join(b, F.col("a.manager_id") == F.col("b.user_id"))
                  .select(F.col("a.user_id").alias("user_id"),
                          F.col("b.manager_id").alias("manager_id"),
                          (F.col("a.depth") + F.col("b.depth")).alias("depth"))
                  .where(F.col("user_id") != F.col("manager_id")))
        merged = cut_lineage(reached.unionByName(longer)
                             .groupBy("user_id", "manager_id").agg(F.min("depth").alias("depth")))
        new_size = merged.agg(F.count(F.lit(1)), F.sum("depth")).first()
        reached = merged
        if tuple(new_size) == tuple(size):
            break
        size = new_size
    return reached.select("user_id", "manager_id", F.col("depth").cast("int").alias("depth"))


# Reference SQL (DuckDB).

DUPLICATE_CUSTOMER_CONTACTS_SQL = """
with k as (
  select 'email' as kind, lower(trim(email_id)) as value, customer_id from customers
  union all select 'phone', trim(phone), customer_id from customers)
select kind, value, count(*) as customers, min(customer_id) as first_id,
  list(customer_id order by customer_id) as ids
from k where value is not null and value <> '' group by 1, 2 having count(*) >= 2
"""

DUPLICATE_PRODUCT_CODES_SQL = """
select trim(product_code) as product_code, count(*) as products, list(id order by id) as ids,
  list(distinct product_name order by product_name) as names
from products where product_code is not null group by 1 having count(*) >= 2
"""

REPORTING_CHAINS_SQL = r"""
with recursive e as (
  select distinct u.id as user_id, cast(trim(x.item) as bigint) as manager_id
  from staff_users u, unnest(string_split(u.reporting_users, ',')) as x(item)
  where regexp_full_match(trim(x.item, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[0-9]+')
    and cast(trim(x.item, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as bigint) > 0
    and cast(trim(x.item, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as bigint) <> u.id
    and cast(trim(x.item, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as bigint)
        in (select id from staff_users)),
r(user_id, manager_id, depth) as (
  select user_id, manager_id, 1 from e
  union
  select r.user_id, e.manager_id, r.depth + 1 from r join e on e.user_id = r.manager_id
  where r.depth < (select count(*) from staff_users) and e.manager_id <> r.user_id)
select user_id, manager_id, cast(min(depth) as integer) as depth from r group by 1, 2
"""

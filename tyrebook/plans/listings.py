"""Listings and lookups of stock units, catalogue, locations, masters.

Listings are filters and projections that Catalyst pushes into the Parquet
scan; sorted listings end in one global sort (range-partitioned, no single
task), and batch lookups are semi joins against the set of wanted keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.values import collapse_spaces, date_time_text

TRIM_WHITESPACE = " \t\n\r\x0b\x0c"


def unread_notifications(inventory: DataFrame) -> DataFrame:
    """Stock units with an unread arrival notification (readable = 0), newest first."""
    return (inventory.where(F.col("readable") == 0)
            .select(F.col("inventory_id").alias("id"),
                    F.btrim("product_name", F.lit(TRIM_WHITESPACE)).alias("product_name"),
                    collapse_spaces("invoice_no").alias("invoice_no"),
                    F.col("created_on").alias("date"))
            .orderBy(F.desc("id")))


def unread_notification_count(inventory: DataFrame) -> DataFrame:
    """Number of stock units whose notification is unread; always one row."""
    return inventory.agg(F.count(F.when(F.col("readable") == 0, 1)).alias("total"))


def stock_in_transit(inventory: DataFrame) -> DataFrame:
    """Stock units in transit (status exactly 'intransit'), newest transfer first."""
    return (inventory.where(F.col("status") == "intransit")
            .select("inventory_id", "product_id", "product_name", "from_branch", "to_branch",
                    "transfer_id", "transfer_no", "vehicle_no", "transfer_date")
            .orderBy(F.desc("transfer_date"), F.desc("inventory_id")))


def transfer_history(inventory: DataFrame) -> DataFrame:
    """Every stock unit that was ever transferred, newest transfer first."""
    return (inventory.where(F.col("transfer_id").isNotNull())
            .select("inventory_id", "product_name", "status", "from_branch", "to_branch",
                    "transfer_id", "transfer_no", "vehicle_no", "transfer_date")
            .orderBy(F.desc("transfer_date"), F.desc("inventory_id")))


def incoming_stock_list(incoming: DataFrame, user_id: int) -> DataFrame:
    """Incoming stock registered by one user, newest first, dates as text."""
    return (incoming.where(F.col("created_by") == user_id)
            .select("inventory_id", "product_name", "sku_code", "invoice_no", "container_no",
                    "bl_no", "purchase_price", "sale_price", "product_qty", "status",
                    F.date_format("created_on", "yyyy-MM-dd").alias("created_on"))
            .orderBy(F.desc("inventory_id")))


def inventory_listing(inventory: DataFrame) -> DataFrame:
    """All stock units, every stored column, newest first."""
    return inventory.orderBy(F.desc("inventory_id"))


def inventory_log_listing(log: DataFrame) -> DataFrame:
    """The whole stock movement log, every stored column, newest first."""
    return log.orderBy(F.desc("id"))


def product_catalogue(products: DataFrame) -> DataFrame:
    """Catalogue with display defaults for missing values, newest first."""
    zero = F.lit(0)
    return (products.select(
        "id",
        F.coalesce("product_name", F.lit("")).alias("product_name"),
        F.coalesce("product_code", F.lit("")).alias("product_code"),
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("subcategory", F.lit("General")).alias("subcategory"),
        F.coalesce("type", F.lit("Standard")).alias("type"),
        F.coalesce("unit", F.lit("pcs")).alias("unit"),
        F.coalesce("mrp_price", zero.cast("decimal(18,2)")).alias("mrp_price"),
        F.coalesce("sale_price", zero.cast("decimal(18,2)")).alias("sale_price"),
        F.coalesce("gst_type", F.lit("")).alias("gst_type"),
        F.coalesce("gst_perc", zero.cast("decimal(5,2)")).alias("gst_perc"),
        F.coalesce("active", zero).alias("active"),
        F.coalesce(date_time_text("created_on"), F.lit("")).alias("created_on"))
        .orderBy(F.desc("id")))


def product_count_by_category(products: DataFrame) -> DataFrame:
    """Number of catalogue rows per stored category; a null category shows as ''."""
    return (products.groupBy("category").agg(F.count(F.lit(1)).alias("total"))
            .select(F.coalesce("category", F.lit("")).alias("type"), "total"))


def product_names(products: DataFrame) -> DataFrame:
    """Distinct non-blank product names, sorted, for pick lists."""
    return (products.where(F.col("product_name").isNotNull() & (F.col("product_name") != ""))
            .select("product_name").distinct().orderBy("product_name"))


def search_products(products: DataFrame, term: str, limit: int = 20) -> DataFrame:
    """Up to ``limit`` products whose name contains ``term`` literally (first by name, id)."""
    return (products.where(F.col("product_name").contains(term))
            .orderBy("product_name", "id").limit(limit)
            .select("product_name", "product_code"))


def location_pincodes(pincodes: DataFrame) -> DataFrame:
    """Distinct postal codes as text, in numeric order."""
    return (pincodes.where(F.col("pincode").isNotNull()).select("pincode").distinct()
            .orderBy("pincode").select(F.col("pincode").cast("string").alias("pincode")))


def location_cities(pincodes: DataFrame) -> DataFrame:
    """Distinct city names, sorted."""
    return (pincodes.where(F.col("city_name").isNotNull()).select("city_name").distinct()
            .orderBy("city_name"))


def location_triples(pincodes: DataFrame) -> DataFrame:
    """Every (postal code, city, state) row with a postal code, duplicates kept."""
    return (pincodes.where(F.col("pincode").isNotNull())
            .select(F.col("pincode").cast("string").alias("pincode"), "city_name", "state_name"))


def master_pick_lists(modules: DataFrame, branches: DataFrame, users: DataFrame) -> DataFrame:
    """Id / name pairs of modules, branches (hidden included) and users."""
    return (modules.select(F.lit("modules").alias("list"), F.col("module_id").alias("id"),
                           F.col("module_name").alias("name"))
            .unionByName(branches.select(F.lit("branches").alias("list"), "id",
                                         F.col("branch_name").alias("name")))
            .unionByName(users.select(F.lit("users").alias("list"), "id",
                                      F.col("fullname").alias("name"))))


def active_branches(branches: DataFrame) -> DataFrame:
    """Branches not hidden (hide exactly 'N'), newest first."""
    return branches.where(F.col("hide") == "N").orderBy(F.desc("id"))


def active_customers(customers: DataFrame) -> DataFrame:
    """Customers not hidden (hide exactly 'N'), newest first."""
    return (customers.where(F.col("hide") == "N")
            .select("customer_id", "customer_name", "email_id", "phone", "city", "gst_no", "hide")
            .orderBy(F.desc("customer_id")))


def lookup_rows(table: DataFrame, ids: DataFrame, key: str, columns: list[str] | None = None,
                visible_only: bool = False) -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``ids`` (a one-column DataFrame of keys).

    A batch of single-row reads as one semi join; ``visible_only`` keeps rows
    with hide exactly 'N'.
    """
    wanted = ids.toDF(key).where(F.col(key).isNotNull()).distinct()
    rows = table.where(F.col("hide") == "N") if visible_only else table
    found = rows.join(wanted, key, "left_semi")
    return found.select(*columns) if columns else found


def profile_lookup(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Profiles (id, name, e-mail, role) of every user who sent a request."""
    return lookup_rows(users, requests.select("user_id"), "id",
                       ["id", "fullname", "email", "role"])


def customer_lookup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Visible customer records referenced by order lines."""
    return lookup_rows(customers, orders.select("customer_id"), "customer_id",
                       ["customer_id", "customer_name", "email_id", "phone", "address", "city",
                        "gst_no"], visible_only=True)


# Reference SQL (DuckDB) with the standard parameters used by ``tyrebook.runs``.

UNREAD_NOTIFICATIONS_SQL = r"""
select inventory_id as id, trim(product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as product_name,
  trim(regexp_replace(invoice_no, '\s+', ' ', 'g')) as invoice_no, created_on as date
from inventory where readable = 0
"""

UNREAD_NOTIFICATION_COUNT_SQL = "select count(*) filter (where readable = 0) as total from inventory"

STOCK_IN_TRANSIT_SQL = """
select inventory_id, product_id, product_name, from_branch, to_branch, transfer_id, transfer_no,
  vehicle_no, transfer_date from inventory where status = 'intransit'
"""

TRANSFER_HISTORY_SQL = """
select inventory_id, product_name, status, from_branch, to_branch, transfer_id, transfer_no,
  vehicle_no, transfer_date from inventory where transfer_id is not null
"""

INCOMING_STOCK_LIST_SQL = """
select inventory_id, product_name, sku_code, invoice_no, container_no, bl_no, purchase_price,
  sale_price, product_qty, status, strftime(created_on, '%Y-%m-%d') as created_on
from incoming_stock where created_by = 7
"""

INVENTORY_LISTING_SQL = "select * from inventory order by inventory_id desc"

INVENTORY_LOG_LISTING_SQL = "select * from inventory_log order by id desc"

PRODUCT_CATALOGUE_SQL = """
select id, coalesce(product_name, '') as product_name, coalesce(product_code, '') as product_code,
  coalesce(category, '') as category, coalesce(subcategory, 'General') as subcategory,
  coalesce(type, 'Standard') as type, coalesce(unit, 'pcs') as unit,
  coalesce(mrp_price, 0) as mrp_price, coalesce(sale_price, 0) as sale_price,
  coalesce(gst_type, '') as gst_type, coalesce(gst_perc, 0) as gst_perc,
  coalesce(active, 0) as active,
  coalesce(strftime(created_on, '%Y-%m-%d %H:%M:%S'), '') as created_on
from products order by id desc
"""

PRODUCT_COUNT_BY_CATEGORY_SQL = """
select coalesce(category, '') as type, count(*) as total from products group by category
"""

PRODUCT_NAMES_SQL = """
select distinct product_name from products
where product_name is not null and product_name <> '' order by product_name
"""

SEARCH_PRODUCTS_SQL = """
select product_name, product_code from products where contains(product_name, 'R22.5')
order by product_name, id limit 20
"""

LOCATION_PINCODES_SQL = """
select cast(pincode as varchar) as pincode from
  (select distinct pincode from pincode_list where pincode is not null) order by pincode
"""

LOCATION_CITIES_SQL = """
select distinct city_name from pincode_list where city_name is not null order by city_name
"""

LOCATION_TRIPLES_SQL = """
select cast(pincode as varchar) as pincode, city_name, state_name from pincode_list
where pincode is not null
"""

MASTER_PICK_LISTS_SQL = """
select 'modules' as list, module_id as id, module_name as name from access_modules
union all select 'branches', id, branch_name from branches
union all select 'users', id, fullname from staff_users
"""

ACTIVE_BRANCHES_SQL = "select * from branches where hide = 'N' order by id desc"

ACTIVE_CUSTOMERS_SQL = """
select customer_id, customer_name, email_id, phone, city, gst_no, hide from customers
where hide = 'N' order by customer_id desc
"""

PROFILE_LOOKUP_SQL = """
select id, fullname, email, role from staff_users
where id in (select user_id from api_requests where user_id is not null)
"""

CUSTOMER_LOOKUP_SQL = """
select customer_id, customer_name, email_id, phone, address, city, gst_no from customers
where hide = 'N' and customer_id in (select customer_id from order_lines
                                     where customer_id is not null)
"""

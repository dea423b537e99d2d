"""One clean sales table: typed dates and amounts, and keys instead of typed names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.values import iso_date, money, norm_lower, norm_upper

FACTS = ["invoice_no", "created_on", "order_day", "customer_id", "product_id", "branch_id", "status", "fulfilled",
         "quantity", "total_price", "amount"]
# What a line may fail to name, and the columns that should have named it.
RESOLVED = {
    "customer": ("customer_id", ["customer_name"]),
    "product": ("product_id", ["product_name", "product_code"]),
    "branch": ("branch_id", ["to_branch"]),
    "date": ("order_day", ["order_date"]),
    "amount": ("amount", ["final_amount"]),
}


def typed_day(text: str) -> Column:
    """A real day written yyyy-MM-dd or dd-MM-yyyy, else null."""
    other = F.when(F.col(text).rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_date(text, "dd-MM-yyyy"))
    return F.coalesce(iso_date(text), other)


def _smallest_id(rows: DataFrame, key: Column, id_column: str, name: str) -> DataFrame:
    """(``name``, ``name``_id): the smallest id per key; blank keys are left out, so they match nothing."""
    return (rows.select(key.alias(name), F.col(id_column).alias("id")).where(F.trim(name) != "")
            .groupBy(name).agg(F.min("id").alias(f"{name}_id")))


def sales_facts(orders: DataFrame, customers: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """Every order line with typed values and resolved keys, what stayed open, and its source text.

    Names are compared ignoring case and outer blanks; of several matches the
    smallest id counts.  A customer id that the customer table knows goes
    before the name, a product name before the product code.  Each look-up
    has one row per key, so no line is dropped or repeated; small ones are
    broadcast by Spark itself and hot names are split by adaptive execution.
    """
    known = customers.select(F.col("customer_id").alias("known_id")).distinct()
    lines = (orders.withColumn("by_customer", norm_upper("customer_name")).withColumn("by_product", norm_upper("product_name"))
             .withColumn("by_code", F.col("product_code")).withColumn("by_branch", norm_upper("to_branch")))
    found = (lines.join(known, F.col("customer_id") == F.col("known_id"), "left")
             .join(_smallest_id(customers, norm_upper("customer_name"), "customer_id", "by_customer"), "by_customer", "left")
             .join(_smallest_id(products, norm_upper("product_name"), "id", "by_product"), "by_product", "left")
             .join(_smallest_id(products, F.col("product_code"), "id", "by_code"), "by_code", "left")
             .join(_smallest_id(branches, norm_upper("branch_name"), "id", "by_branch"), "by_branch", "left"))
    typed = (found.withColumn("customer_id", F.coalesce("known_id", "by_customer_id"))
             .withColumn("product_id", F.coalesce("by_product_id", "by_code_id"))
             .withColumn("branch_id", F.col("by_branch_id"))
             .withColumn("order_day", typed_day("order_date"))
             .withColumn("status", norm_lower("status"))
             .withColumn("amount", money(F.col("final_amount"))))
    unresolved = F.array_compact(F.array(*[F.when(F.col(key).isNull(), F.lit(what)) for what, (key, _) in RESOLVED.items()]))
    source = F.struct(*[text for _, texts in RESOLVED.values() for text in texts])
    return typed.select(*FACTS, unresolved.alias("unresolved"), F.when(F.size(unresolved) > 0, source).alias("source"))


def build_sales_facts(orders: DataFrame, customers: DataFrame, products: DataFrame, branches: DataFrame,
                      target: str) -> DataFrame:
    """Write the sales table to ``target``/sales and the list of unresolved lines to ``target``/unresolved.

    Neither may exist yet.  The look-ups run once: the list is read from the
    table just written.  Returns the sales table.
    """
    spark = orders.sparkSession
    sales_facts(orders, customers, products, branches).write.parquet(f"{target}/sales")
    written = spark.read.parquet(f"{target}/sales")
    (written.where(F.col("source").isNotNull()).select("invoice_no", "created_on", "unresolved", "source.*")
     .write.parquet(f"{target}/unresolved"))
    return written.select(*FACTS)


# Reference SQL (DuckDB).
SALES_FACTS_SQL = """
with day as (
  select o.*, case when regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(order_date as date)
    when regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    then cast(try_strptime(order_date, '%d-%m-%Y') as date) end as order_day
  from order_lines o),
c as (select upper(trim(customer_name)) as name, min(customer_id) as id from customers where trim(customer_name) <> '' group by 1),
p as (select upper(trim(product_name)) as name, min(id) as id from products where trim(product_name) <> '' group by 1),
k as (select product_code as code, min(id) as id from products where trim(product_code) <> '' group by 1),
b as (select upper(trim(branch_name)) as name, min(id) as id from branches where trim(branch_name) <> '' group by 1)
select invoice_no, created_on, order_day,
  case when customer_id in (select customer_id from customers) then customer_id else c.id end as customer_id,
  coalesce(p.id, k.id) as product_id, b.id as branch_id, lower(trim(status)) as status, fulfilled, quantity, total_price,
  round(try_cast(final_amount as decimal(38,18)), 2) as amount
from day left join c on c.name = upper(trim(day.customer_name)) left join p on p.name = upper(trim(day.product_name))
left join k on k.code = day.product_code left join b on b.name = upper(trim(day.to_branch))
"""

"""Declared schemas of the stored tables and a reader that never infers.

Every table is Parquet, one folder or file per table under a base path.
Reading with a declared schema keeps types stable across files and lets the
scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)
TS = T.TimestampNTZType()


def _schema(spec: str) -> T.StructType:
    """Build a StructType from 'name type, name type, ...' text."""
    kinds = {
        "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
        "money": MONEY, "rate": RATE, "ts": TS, "date": T.DateType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, kinds[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        "invoice_no string, customer_id bigint, customer_name string, address string,"
        " contact_no string, gst_no string, email_id string, mobile string,"
        " product_name string, product_code string, quantity int, sale_price money,"
        " total_price money, final_amount string, gst_perc rate, cgst rate, sgst rate,"
        " gst_type string, order_date string, fulfilled int, status string,"
        " to_branch string, created_by bigint, created_on ts, image1 string"),
    "bill_details": _schema(
        "invoice_no string, customer_name string, total_amount money, created_on ts"),
    "payment_history": _schema(
        "bill_no string, paid_amount money, payment_date date, uid bigint, _type string,"
        " _id string, bank_name string, created_on ts"),
    "inventory": _schema(
        "inventory_id bigint, product_name string, product_id bigint, sku_code string,"
        " category string, subcategory string, size string, color string, barcode string,"
        " purchase_price money, product_qty int, container_no string, bl_no string,"
        " bill_type string, invoice_no string, invoice_date date, vendor_name string,"
        " created_by bigint, created_on ts, status string, active int, readable int,"
        " received_date date, ordered string, to_branch string, from_branch string,"
        " transfer_id string, transfer_no string, vehicle_no string, transfer_date ts"),
    "transfer_arrivals": _schema(
        "arrival_id bigint, inventory_id bigint, branch_id bigint, received_by bigint, received_at ts"),
    "inventory_log": _schema(
        "id bigint, inventory_id bigint, product_name string, product_id bigint,"
        " sku_code string, category string, purchase_price money, product_qty int,"
        " totalproduct_qty int, average_price money, invoice_no string, created_by bigint,"
        " created_on ts, status string, sale_price money, qty int, sales_inv_no string,"
        " order_no string, order_date ts, active int, to_branch string"),
    "incoming_stock": _schema(
        "inventory_id bigint, bill_type string, invoice_no string, vendor_name string,"
        " product_name string, product_id bigint, sku_code string, category string,"
        " purchase_price money, sale_price money, barcode string, created_by bigint,"
        " created_on ts, ordered string, status string, from_branch string,"
        " to_branch string, active int, expected_date date, invoice_date date,"
        " container_no string, bl_no string, received_date date, product_qty int"),
    "products": _schema(
        "id bigint, product_name string, product_code string, category string,"
        " subcategory string, type string, unit string, mrp_price money, sale_price money,"
        " purchase_price money, gst_type string, gst_perc rate, active int,"
        " vendor_name string, sku_code string, created_by bigint, created_on ts,"
        " modified_on ts"),
    "customers": _schema(
        "customer_id bigint, customer_name string, email_id string, address string,"
        " phone string, city string, pincode string, contactable_person string,"
        " pancard_no string, gst_no string, gst_code string, bank_name string,"
        " ifsc_code string, created_by bigint, created_on ts, hide string,"
        " modified_on ts, modified_by bigint"),
    "branches": _schema(
        "id bigint, branch_name string, address string, city string, email string,"
        " pincode string, contact_no string, contact_person string,"
        " address_proof_img string, company_authorization_img string, hide string,"
        " created_by bigint, created_on ts, modified_on ts, disabled_on ts"),
    "staff_users": _schema(
        "id bigint, fullname string, email string, phone string, city string, role string,"
        " modules string, access_branch string, reporting_users string, last_logout ts"),
    "access_modules": _schema("module_id bigint, module_name string"),
    "pincode_list": _schema("pincode int, city_name string, state_name string"),
    "api_requests": _schema(
        "request_id bigint, endpoint string, user_id bigint, received_at ts, body string"),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (a folder or a single Parquet file)."""
    single = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(single):
        return single
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Rows in the declared column order and types of table ``name`` (missing columns null)."""
    schema = SCHEMAS[name]
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the stored tables under one base path: ``Tables(spark, p).orders``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def stream_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table as a file stream with its declared schema.

    New Parquet files landing in the table's folder are picked up by later
    micro-batches; a table kept as one file is addressed by a glob pattern.
    """
    single = os.path.join(base, f"{name}.parquet")
    path = single[:-len("parquet")] + "parq[u]et" if os.path.isfile(single) else table_path(
        base, name)
    return spark.readStream.schema(SCHEMAS[name]).parquet(path)

"""The product import template: a tab-separated file with a header row.

Header: Product Name, SKU Code, Category, Size, Price, GST Type, GST
Percentage.  Rows are returned in the same shape as the items of a product
import request (product, sku, category, size, price, gst_type, gst_perc), with
``request_id`` naming the upload and ``position`` the 1-based row in the file,
so ``tyrebook.jobs.masters.import_products`` takes either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tyrebook.operators.ordering import positions

# Column headers of the import template, in file order.
TEMPLATE_HEADERS = ["Product Name", "SKU Code", "Category", "Size", "Price", "GST Type",
                    "GST Percentage"]
TEMPLATE_FIELDS = ["product", "sku", "category", "size", "price", "gst_type", "gst_perc"]


def read_import_template(spark: SparkSession, path: str, request_id: int) -> DataFrame:
    """Rows of one uploaded template file (all columns read as text)."""
    schema = T.StructType([T.StructField(h, T.StringType()) for h in TEMPLATE_HEADERS])
    raw = (spark.read.schema(schema).option("header", True).option("sep", "\t")
           .option("mode", "PERMISSIVE").csv(path)
           .withColumn("_file", F.input_file_name())
           .withColumn("_seq", F.monotonically_increasing_id()))
    numbered = positions(raw, [], ["_file", "_seq"], "position")
    return numbered.select(
        F.lit(request_id).cast("bigint").alias("request_id"),
        F.col("position").cast("int").alias("position"),
        *[F.col(h).alias(f) for h, f in zip(TEMPLATE_HEADERS, TEMPLATE_FIELDS)],
        F.lit(None).cast("string").alias("gst"), F.lit(None).cast("string").alias("gstPerc"))

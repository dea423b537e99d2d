"""The raw request log: declared body schemas per endpoint and a parser.

Bodies are JSON text as posted.  A body is valid when it parses as a JSON
object; it is then read with the endpoint's declared schema, every scalar
declared as text so that values such as ``"4 nos"`` or ``18`` survive and
are read leniently later (``tyrebook.functions.values.leading_decimal``).
Missing fields are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text_fields(names: str) -> list[T.StructField]:
    return [T.StructField(n.strip(), T.StringType()) for n in names.split(",")]


def _text_lists(names: str) -> list[T.StructField]:
    return [T.StructField(n.strip(), T.ArrayType(T.StringType())) for n in names.split(",")]


IMPORT_ROW = T.StructType(_text_fields(
    "product, sku, category, size, price, gst, gst_type, gstPerc, gst_perc"))

CUSTOMER_FIELDS = ("customer_name, email_id, phone, address, city, pincode, contactable_person,"
                   " pancard_no, gst_no, gst_code, bank_name, ifsc_code")

BODY_SCHEMAS: dict[str, T.StructType] = {
    "order/create": T.StructType(
        _text_fields("customer_name, address, contact_no, gst_no, order_date, to_branch,"
                     " created_by")
        + _text_lists("product_name, product_code, quantity, price, gst_percent, gst_type")),
    "order/approve": T.StructType(_text_fields("invoice_no")),
    "credit/payment": T.StructType(_text_fields("bill_no, amount, uid, _type, _id, bank_name")),
    "despatch/payment": T.StructType(_text_fields("bill_no, amount, uid, _type, _id, bank_name")),
    "stock/receive": T.StructType(_text_fields(
        "product_name, qty, barcode, sku_code, purchase_price, container_no, bl_no, invoice_no,"
        " invoice_date, created_by, status")),
    "stock/incoming": T.StructType(_text_fields(
        "user_id, product_name, quantity, purchase_price, sale_price, bill_type, invoice_no,"
        " container_no, bl_no, expected_date, invoice_date, received_date")),
    "stock/transfer": T.StructType(_text_fields(
        "user_id, product_name, quantity, from_branch, to_branch, invoice_no, vehicle_no")),
    "product/import": T.StructType([T.StructField("data", T.ArrayType(IMPORT_ROW))]),
    "customer/add": T.StructType(_text_fields(CUSTOMER_FIELDS)),
    "customer/update": T.StructType(_text_fields(CUSTOMER_FIELDS + ", id")),
    "branch/save": T.StructType(_text_fields(
        "id, branch_name, address, city, email, pincode, contact_no, contact_person,"
        " address_proof_img, company_authorization_img")),
    "product/save": T.StructType(_text_fields(
        "id, product_name, product_code, category, subcategory, type, unit, mrp_price,"
        " sale_price, gst_type, gst_perc, active")),
    "user/save": T.StructType(
        _text_fields("id, fullname, email, phone, city, role, password")
        + _text_lists("modules, branches, reporting_users")),
    "master/delete": T.StructType(_text_fields("entity, id")),
    "order/status": T.StructType(_text_fields("invoice_no, status")),
    "notification/read": T.StructType(_text_fields("inventory_id")),
    "despatch/upload": T.StructType(_text_fields("invoice_no, image1, image2, image3")),
}

# Says in a judged log whether the body is a JSON object.
JUDGED = "well_formed"

# A double-quoted JSON string in strict syntax.
JSON_STRING = r'"(?:[^"\\\x00-\x1F]|\\.)*"'


def is_json_object(body) -> F.Column:
    """True when the whole text is one JSON object in strict syntax; a name may repeat in it.

    The lenient readers stop after the first value: text after it makes a
    list around the body longer, or hides what the list holds behind it.
    They also take single quotes and raw control characters, which are left
    over once all strict strings are gone.
    """
    def values(after: str) -> F.Column:
        return F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit(after)))

    strict = ~F.regexp_replace(body, JSON_STRING, "").rlike("[\"']")
    return (F.json_object_keys(body).isNotNull() & strict & F.coalesce(values("]") == 1, F.lit(False))
            & F.coalesce(values(",0]") == 2, F.lit(False)))


def judged(api_requests: DataFrame) -> DataFrame:
    """The log with a column that tells well-formed bodies, for logs that are read many times."""
    return api_requests.withColumn(JUDGED, is_json_object("body"))


def _well_formed(api_requests: DataFrame) -> F.Column:
    return F.col(JUDGED) if JUDGED in api_requests.columns else is_json_object("body")


def requests_for(api_requests: DataFrame, endpoint: str) -> DataFrame:
    """Valid requests of one endpoint with the body parsed as column ``b``.

    Only rows of ``endpoint`` whose body is a JSON object are returned; the
    filter on the endpoint is pushed into the Parquet scan.
    """
    return (api_requests.where((F.col("endpoint") == endpoint) & _well_formed(api_requests))
            .drop(JUDGED).withColumn("b", F.from_json("body", BODY_SCHEMAS[endpoint])))


def quarantined(api_requests: DataFrame) -> DataFrame:
    """Requests whose body is not a JSON object, with the reason."""
    return (api_requests.where(~_well_formed(api_requests))
            .drop(JUDGED).withColumn("reason", F.lit("bad json")))


def read_request_files(spark, path: str, endpoint: str) -> DataFrame:
    """Request bodies of one endpoint posted as JSON files (one object per line).

    Read with the endpoint's declared schema; lines that are not JSON objects
    are kept in ``_corrupt_record`` for quarantine.  Each body gets the
    1-based ``position`` of its line within the files as its arrival order.
    """
    from tyrebook.operators.ordering import positions

    schema = T.StructType(BODY_SCHEMAS[endpoint].fields
                          + [T.StructField("_corrupt_record", T.StringType())])
    raw = (spark.read.schema(schema).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record").json(path)
           .withColumn("_file", F.input_file_name())
           .withColumn("_seq", F.monotonically_increasing_id()))
    return positions(raw, [], ["_file", "_seq"], "position").drop("_file", "_seq")

"""Orders and checkout requests as JSON documents, one per line, as other systems send and read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import is_json_object
from tillroll.operators.changes import ChangeResult
from tillroll.operators.dedupe import once_per
from tillroll.plans.orders import enriched_rows
from tillroll.sources.tables import SCHEMAS, read_tables

# Document key -> column of the enriched order list.
ORDER_DOCUMENT_KEYS = {
    "orderID": "order_number", "paymentStatus": "payment_status", "pickupStatus": "pickup_status", "address": "address",
    "contactNumber": "contact_number", "notes": "notes", "purpose": "purpose", "customerName": "customer_name",
    "orderDate": "order_date", "purchasedProduct": "purchased_product", "totalAmount": "total_amount",
    "originalAmount": "original_amount", "discountAmount": "discount_amount", "discountReason": "discount_reason",
    "items": "items", "paymentMethod": "payment_method", "pickupMethod": "pickup_method", "companyName": "company_name",
}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DEFAULT_PICKUP_METHOD = "processing"
UNREADABLE = "_unreadable"


def order_documents(enriched: DataFrame) -> DataFrame:
    """One JSON text per order; nulls are written, times are shop-local without zone."""
    fields = F.struct(*[F.col(column).alias(key) for key, column in ORDER_DOCUMENT_KEYS.items()])
    return enriched.select("id", F.to_json(fields, {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT})
                           .alias("document"))


def checkout_requests_from_documents(documents: DataFrame) -> ChangeResult:
    """Typed checkout requests from JSON texts (column ``value``).

    A text that is not one whole JSON object, has a value of the wrong type
    or lacks its request id gives no request; it is kept unchanged in the
    table ``quarantine``.  Requests sent twice count once, and an absent or
    empty pickup method becomes 'processing'.
    """
    schema = T.StructType([*SCHEMAS["checkout_requests"].fields, T.StructField(UNREADABLE, T.StringType())])
    parsed = documents.select("value", F.from_json("value", schema, {"columnNameOfCorruptRecord": UNREADABLE}).alias("doc"))
    readable = is_json_object("value") & F.col(f"doc.{UNREADABLE}").isNull() & F.col("doc.request_id").isNotNull()
    pickup = F.when(F.col("pickup_method") != "", F.col("pickup_method")).otherwise(F.lit(DEFAULT_PICKUP_METHOD))
    requests = (once_per(parsed.where(readable).select("doc.*").drop(UNREADABLE), "request_id")
                .withColumn("pickup_method", pickup))
    return ChangeResult(requests, {"checkout_requests": requests, "quarantine": parsed.where(~readable).select("value")})


def run_export_order_documents(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return order_documents(enriched_rows(t.shop_orders, t.shop_users, t.order_items, t.product_variants, t.products))

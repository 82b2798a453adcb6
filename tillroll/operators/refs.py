"""Resolution of order references sent with requests.

A reference made only of digits is an order id; anything else is an
order number.  Order numbers are not unique (date plus a random suffix),
so a number held by several orders is ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_digits

NOT_FOUND = "not found"
AMBIGUOUS = "ambiguous"


def resolve_order_refs(requests: DataFrame, orders: DataFrame, ref: str = "order_ref") -> DataFrame:
    """Add ``order_id`` (null unless exactly one order matches) and
    ``ref_problem`` ('not found', 'ambiguous' or null) to each request."""
    digits = F.coalesce(is_digits(F.col(ref)), F.lit(False))
    ids = orders.select(F.col("id").alias("_oid"))
    by_id = (requests.where(digits).withColumn("_ref_id", F.expr(f"try_cast({ref} AS BIGINT)"))
             .join(ids, F.col("_ref_id") == F.col("_oid"), "left")
             .select(*requests.columns, F.col("_oid").alias("order_id"),
                     F.when(F.col("_oid").isNull(), F.lit(NOT_FOUND)).alias("ref_problem")))
    # Only orders with a number that was asked for are grouped.
    named = requests.where(~digits)
    asked = named.select(F.col(ref).alias("order_number")).where(F.col(ref).isNotNull()).distinct()
    numbers = (orders.join(asked, "order_number", "left_semi").groupBy(F.col("order_number").alias("_num"))
               .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_nid")))
    by_number = (named.join(numbers, F.col(ref) == F.col("_num"), "left")
                 .select(*requests.columns, F.when(F.col("_n") == 1, F.col("_nid")).alias("order_id"),
                         F.when(F.col("_n").isNull(), F.lit(NOT_FOUND))
                         .when(F.col("_n") > 1, F.lit(AMBIGUOUS)).alias("ref_problem")))
    return by_id.unionByName(by_number)


def orders_matching_refs(refs: DataFrame, orders: DataFrame, ref: str = "ref") -> DataFrame:
    """Ids of orders matched by any reference: digits match the id, other
    text every order with exactly that number (no ambiguity rule)."""
    digits = is_digits(F.col(ref))
    by_id = (refs.where(digits).select(F.expr(f"try_cast({ref} AS BIGINT)").alias("order_id"))
             .join(orders.select(F.col("id").alias("order_id")), "order_id", "inner"))
    by_num = (refs.where(~digits).select(F.col(ref).alias("order_number")).distinct()
              .join(orders.select("order_number", F.col("id").alias("order_id")), "order_number", "inner")
              .select("order_id"))
    return by_id.unionByName(by_num).distinct()

"""Per-product view of the variants table.

Several reports need, per product, its first variant (lowest id), the
total stock and the number of variants.  All of it comes from one
``groupBy(product_ref)`` whose aggregates combine map-side, so the
variants table is read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_VARIANT_FIELDS = ("id", "sku", "variant_name", "store_price", "quantity", "image_url")


def variant_summary(variants: DataFrame, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per product_ref: ``first`` variant struct, total stock, count.

    Columns: product_ref, first (struct of FIRST_VARIANT_FIELDS, the
    variant with the lowest id), total_quantity bigint, variant_count bigint,
    plus any ``extra_aggs`` given by the caller.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in FIRST_VARIANT_FIELDS]), F.col("id"))
    aggs = [first.alias("first"),
            F.sum("quantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("variant_count")]
    aggs += [expr.alias(name) for name, expr in (extra_aggs or {}).items()]
    return (variants.where(F.col("product_ref").isNotNull())
            .groupBy("product_ref").agg(*aggs))

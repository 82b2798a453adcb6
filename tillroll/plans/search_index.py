"""Catalogue search through a stored index of trigrams.

A text that contains the query contains every three consecutive characters
of it.  The index lists, for each trigram, the products that have it in a
name, category, brand, variant name or SKU.  It is sorted by trigram, so a
query reads a few row groups of it.  Products that have all trigrams of the
query are then searched like the whole catalogue would be, which gives the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.catalog import catalog_search, variant_search
from tillroll.sources.sinks import write_new

GRAM = 3


def trigram_index(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Every trigram (``gram``) of a product's searchable texts, in lower case, with its product_id."""
    texts = products.select(F.col("id").alias("product_id"), F.explode(F.array("product_name", "category", "brand")).alias("text")).union(
        variants.select("product_ref", F.explode(F.array("variant_name", "sku"))))
    lower = texts.select("product_id", F.lower("text").alias("text")).where(F.length("text") >= GRAM).distinct()
    grams = F.expr(f"transform(sequence(1, length(text) - {GRAM - 1}), at -> substring(text, at, {GRAM}))")
    return lower.select(F.explode(F.array_distinct(grams)).alias("gram"), "product_id").distinct()


def write_trigram_index(products: DataFrame, variants: DataFrame, path: str) -> str:
    """Write the index, sorted by trigram, to a new folder."""
    return write_new(trigram_index(products, variants).repartitionByRange("gram", "product_id").sortWithinPartitions("gram", "product_id"), path)


def candidates(index: DataFrame, query: str) -> DataFrame | None:
    """Products (product_id) that have every trigram of ``query``; None if it is too short to have any."""
    text = (query or "").lower()
    grams = sorted({text[at:at + GRAM] for at in range(len(text) - GRAM + 1)})
    if not grams or not text.strip():
        return None
    found = index.where(F.col("gram").isin(grams)).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n") == len(grams)).select("product_id")


def _search(search, products: DataFrame, variants: DataFrame, index: DataFrame, query: str) -> DataFrame:
    few = candidates(index, query)
    if few is not None:
        products = products.join(few, products["id"] == few["product_id"], "left_semi")
        variants = variants.join(few, variants["product_ref"] == few["product_id"], "left_semi")
    return search(products, variants, query)


def indexed_catalog_search(products: DataFrame, variants: DataFrame, index: DataFrame, query: str) -> DataFrame:
    """The rows of ``catalog_search``, from candidate products only."""
    return _search(catalog_search, products, variants, index, query)


def indexed_variant_search(products: DataFrame, variants: DataFrame, index: DataFrame, query: str) -> DataFrame:
    """The rows of ``variant_search``, from candidate products only."""
    return _search(variant_search, products, variants, index, query)

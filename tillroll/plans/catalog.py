"""Catalogue and stock reports.

The catalogue head (``products``) carries names and categories; price,
stock and images live on ``product_variants``.  Reports that show "the"
price or image of a product use its first variant, the one with the
lowest id.  Per-product figures come from one aggregate over variants
(``operators.variants.variant_summary``) joined to products on the same
key, so Spark shuffles each table once and reuses that partitioning for
the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import contains_ci, falsy_default
from tillroll.functions.domain import DEFAULT_SKU, DEFAULT_VARIANT_NAME, UNKNOWN_PRODUCT
from tillroll.operators.keys import key_frame, restrict
from tillroll.operators.variants import FIRST_VARIANT_FIELDS, variant_summary
from tillroll.sources.tables import read_tables

LISTING_COLUMNS = ("product_id", "category", "brand", "product_name", "created_at", "updated_at",
                   "store_price", "image_url", "total_quantity", "variant_count")


def _listing(products: DataFrame, summary: DataFrame) -> DataFrame:
    joined = products.join(summary, products["id"] == summary["product_ref"], "left")
    return joined.select(
        F.col("id").alias("product_id"), "category", "brand", "product_name",
        "created_at", "updated_at",
        F.col("first.store_price").alias("store_price"),
        F.col("first.image_url").alias("image_url"),
        F.coalesce(F.col("total_quantity"), F.lit(0).cast("bigint")).alias("total_quantity"),
        F.coalesce(F.col("variant_count"), F.lit(0).cast("bigint")).alias("variant_count"),
        *[c for c in summary.columns if c.startswith("hit_")])


def catalog_listing(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Every product with its first variant's price and image, total stock
    (negative stock included) and variant count, newest first."""
    return (_listing(products, variant_summary(variants))
            .orderBy(F.col("created_at").desc(), F.col("product_id")))


def catalog_search(products: DataFrame, variants: DataFrame, q: str = "brass") -> DataFrame:
    """Listing rows of products matching ``q`` (literal, case-insensitive).

    A product matches on its name, category or brand, or on the name or
    SKU of any variant.  The variant test is folded into the same
    aggregate that builds the listing, so variants are read once.  Blank
    ``q`` gives the whole listing.
    """
    if q is None or q.strip() == "":
        return catalog_listing(products, variants)
    hit = contains_ci("variant_name", q) | contains_ci("sku", q)
    summary = variant_summary(variants, {"hit_variant": F.bool_or(F.coalesce(hit, F.lit(False)))})
    product_hit = F.lit(False)
    for c in ("product_name", "category", "brand"):
        product_hit = product_hit | F.coalesce(contains_ci(c, q), F.lit(False))
    return (_listing(products, summary).where(product_hit | F.coalesce(F.col("hit_variant"), F.lit(False)))
            .select(*LISTING_COLUMNS)
            .orderBy(F.col("created_at").desc(), F.col("product_id")))


def product_detail(products: DataFrame, variants: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Products with all their variants nested (ordered by id) and total stock."""
    chosen = restrict(products, "id", ids)
    var = restrict(variants, "product_ref", ids)
    nested = (var.groupBy("product_ref").agg(
        F.array_sort(F.collect_list(F.struct("id", "sku", "variant_name", "description",
                                             "store_price", "quantity", "image_url"))).alias("variants"),
        F.sum("quantity").alias("total_quantity")))
    joined = chosen.join(nested, chosen["id"] == nested["product_ref"], "left")
    empty = F.array().cast(nested.schema["variants"].dataType)
    return joined.select(
        F.col("id").alias("product_id"), "category", "brand", "product_name", "created_at", "updated_at",
        F.coalesce(F.col("variants"), empty).alias("variants"),
        F.coalesce(F.col("total_quantity"), F.lit(0).cast("bigint")).alias("total_quantity"))


def product_base_details(products: DataFrame, variants: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Name, category, brand and first variant's price, stock and image;
    price and stock 0 for a product without variants."""
    chosen = restrict(products, "id", ids)
    summary = variant_summary(restrict(variants, "product_ref", ids))
    joined = chosen.join(summary, chosen["id"] == summary["product_ref"], "left")
    has = F.col("product_ref").isNotNull()
    return joined.select(
        F.col("id").alias("product_id"), "product_name", "category", "brand",
        F.when(has, F.col("first.store_price")).otherwise(F.lit(0).cast("decimal(18,2)")).alias("store_price"),
        F.when(has, F.col("first.quantity")).otherwise(F.lit(0)).alias("quantity"),
        F.col("first.image_url").alias("image_url"))


def product_summaries(products: DataFrame, variants: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Short product cards: name, first variant's price and image, stock."""
    chosen = restrict(products, "id", ids)
    summary = variant_summary(restrict(variants, "product_ref", ids))
    joined = chosen.join(summary, chosen["id"] == summary["product_ref"], "left")
    return joined.select(
        F.col("id").alias("product_id"), "product_name",
        F.col("first.store_price").alias("store_price"), F.col("first.image_url").alias("image_url"),
        F.coalesce(F.col("total_quantity"), F.lit(0).cast("bigint")).alias("stock"))


def variant_search(products: DataFrame, variants: DataFrame, q: str = "oak") -> DataFrame:
    """Product-variant rows whose product name, variant name or SKU contains ``q``.

    Blank ``q`` is refused by giving no rows.
    """
    shown_name = falsy_default("variant_name", DEFAULT_VARIANT_NAME)
    joined = variants.join(products.select(F.col("id").alias("pid"), "product_name"),
                           variants["product_ref"] == F.col("pid"), "inner")
    if q is None or q.strip() == "":
        joined = joined.where(F.lit(False))
        cond = F.lit(False)
    else:
        cond = (F.coalesce(contains_ci("product_name", q), F.lit(False))
                | F.coalesce(contains_ci("variant_name", q), F.lit(False))
                | F.coalesce(contains_ci("sku", q), F.lit(False)))
    return (joined.where(cond).select(
        F.col("id").alias("variant_id"), F.col("pid").alias("product_id"), "product_name", "sku",
        shown_name.alias("variant_name"), "store_price", "quantity", "image_url")
        .orderBy("product_name", "variant_name", "variant_id"))


def _sku_lookups(cart_events: DataFrame, with_null_sku: bool) -> DataFrame:
    events = cart_events if with_null_sku else cart_events.where(F.col("sku").isNotNull())
    return events.select("product_id", "sku").distinct()


def _exact_sku_variant(pairs: DataFrame, variants: DataFrame) -> DataFrame:
    """Per (product_id, sku) the lowest-id variant of that product with that SKU."""
    v = variants.select(F.col("product_ref"), F.col("sku").alias("v_sku"),
                        F.struct(*FIRST_VARIANT_FIELDS).alias("v"))
    matched = pairs.join(v, (pairs["product_id"] == v["product_ref"]) & (pairs["sku"] == v["v_sku"]), "inner")
    return matched.groupBy("product_id", "sku").agg(F.min_by("v", F.col("v.id")).alias("exact"))


def variant_by_sku(products: DataFrame, variants: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Variant of a product by exact SKU for every (product, SKU) the cart sends."""
    found = _exact_sku_variant(_sku_lookups(cart_events, False), variants)
    names = products.select(F.col("id").alias("pid"), "product_name")
    joined = found.join(names, found["product_id"] == names["pid"], "left")
    return joined.select(
        "product_id", "sku", F.col("exact.id").alias("variant_id"),
        F.coalesce(F.col("product_name"), F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
        F.col("exact.variant_name").alias("variant_name"), F.col("exact.store_price").alias("store_price"),
        F.col("exact.image_url").alias("image_url"), F.col("exact.quantity").alias("stock"))


def cart_variant_details(products: DataFrame, variants: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Resolve each (product, SKU) of the cart to a variant.

    Exact SKU first, else the product's first variant, else defaults
    (SKU 'default', price and stock 0).  Unknown products give no row.
    """
    pairs = _sku_lookups(cart_events, True)
    known = pairs.join(products.select(F.col("id").alias("pid"), "product_name"),
                       pairs["product_id"] == F.col("pid"), "inner")
    exact = _exact_sku_variant(pairs.where(F.col("sku").isNotNull()), variants)
    exact = exact.select(F.col("product_id").alias("e_pid"), F.col("sku").alias("e_sku"), "exact")
    first = variant_summary(variants).select(F.col("product_ref").alias("f_pid"), F.col("first"))
    joined = (known.join(exact, (known["product_id"] == exact["e_pid"]) & (known["sku"] == exact["e_sku"]), "left")
              .join(first, known["product_id"] == first["f_pid"], "left"))
    chosen = F.coalesce(F.col("exact"), F.col("first"))
    return joined.select(
        "product_id", F.col("sku").alias("requested_sku"),
        F.coalesce(chosen["sku"], F.lit(DEFAULT_SKU)).alias("sku"),
        "product_name", chosen["variant_name"].alias("variant_name"),
        F.coalesce(chosen["store_price"], F.lit(0).cast("decimal(18,2)")).alias("store_price"),
        chosen["image_url"].alias("image_url"),
        F.coalesce(chosen["quantity"], F.lit(0)).alias("stock"))


def variants_of_product(variants: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """All variants of the given products (every product by default), by id."""
    chosen = restrict(variants.where(F.col("product_ref").isNotNull()), "product_ref", ids)
    return chosen.orderBy("id")


def categories(products: DataFrame) -> DataFrame:
    """Distinct non-null categories exactly as stored, ascending."""
    return products.where(F.col("category").isNotNull()).select("category").distinct().orderBy("category")


def category_products(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Per category, its products (id, name, first-variant image) by name then id."""
    first = variant_summary(variants).select("product_ref", F.col("first.image_url").alias("image_url"))
    joined = (products.where(F.col("category").isNotNull())
              .join(first, products["id"] == first["product_ref"], "left"))
    grouped = joined.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct("product_name", F.col("id").alias("product_id"), "image_url")))
        .alias("sorted"))
    return grouped.select("category", F.transform(
        "sorted", lambda s: F.struct(s["product_id"].alias("product_id"), s["product_name"].alias("product_name"),
                                     s["image_url"].alias("image_url"))).alias("products"))


def _with_product(variants: DataFrame, products: DataFrame) -> DataFrame:
    names = products.select(F.col("id").alias("pid"), "product_name")
    return variants.join(names, variants["product_ref"] == names["pid"], "inner")


def lowest_stock(products: DataFrame, variants: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` variants with the lowest stock (ties by variant id)."""
    return (_with_product(variants, products)
            .select(F.col("pid").alias("id"), F.col("id").alias("variant_id"), "product_name",
                    "variant_name", "quantity")
            .orderBy("quantity", "variant_id").limit(k))


def product_count(products: DataFrame) -> DataFrame:
    return products.agg(F.count(F.lit(1)).alias("count"))


def inventory_stats(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Variant count, low (1-5) and out (0) of stock counts for variants of
    existing products, and the stock value over all variants."""
    exists = products.select(F.col("id").alias("pid"), F.lit(True).alias("known")).distinct()
    joined = variants.join(exists, variants["product_ref"] == exists["pid"], "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    q = F.col("quantity")
    return joined.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(known & q.between(1, 5)).alias("low_stock_items"),
        F.count_if(known & (q == 0)).alias("out_of_stock_items"),
        F.coalesce(F.sum(F.col("store_price") * q), F.lit(0)).cast("decimal(38,2)").alias("total_inventory_value"))


def low_stock_products(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Per product its lowest-stock variant among those with 1 to 5 units."""
    low = variants.where(F.col("quantity").between(1, 5))
    picked = low.groupBy("product_ref").agg(F.min(F.struct("quantity", "id", "variant_name")).alias("v"))
    return (_with_product(picked, products)
            .select(F.col("pid").alias("id"), "product_name", F.col("v.variant_name").alias("variant_name"),
                    F.col("v.quantity").alias("quantity")))


def out_of_stock_products(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Per product its sold-out variant with the smallest id."""
    out = variants.where(F.col("quantity") == 0)
    picked = out.groupBy("product_ref").agg(F.min(F.struct("id", "variant_name", "quantity")).alias("v"))
    return (_with_product(picked, products)
            .select(F.col("pid").alias("id"), "product_name", F.col("v.variant_name").alias("variant_name"),
                    F.col("v.quantity").alias("quantity")))


def catalog_sku_duplicates(variants: DataFrame) -> DataFrame:
    """SKUs used by variants of two or more products, with all their variant ids."""
    v = variants.where(F.col("sku").isNotNull() & (F.col("sku") != ""))
    counts = v.groupBy("sku").agg(F.count_distinct("product_ref").alias("products"))
    shared = counts.where(F.col("products") >= 2)
    ids = (v.join(shared.select("sku"), "sku", "left_semi")
           .groupBy("sku").agg(F.array_sort(F.collect_list("id")).alias("variant_ids")))
    return shared.join(ids, "sku").select("sku", "products", "variant_ids")


# ---------------------------------------------------------------- runners

def run_catalog_listing(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return catalog_listing(t.products, t.product_variants)


def run_catalog_search(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return catalog_search(t.products, t.product_variants)


def run_product_detail(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return product_detail(t.products, t.product_variants)


def run_product_base_details(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return product_base_details(t.products, t.product_variants)


def run_product_summaries(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return product_summaries(t.products, t.product_variants)


def run_variant_search(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return variant_search(t.products, t.product_variants)


def run_variant_by_sku(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return variant_by_sku(t.products, t.product_variants, t.cart_events)


def run_cart_variant_details(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return cart_variant_details(t.products, t.product_variants, t.cart_events)


def run_variants_of_product(spark: SparkSession, base: str) -> DataFrame:
    return variants_of_product(read_tables(spark, base).product_variants)


def run_categories(spark: SparkSession, base: str) -> DataFrame:
    return categories(read_tables(spark, base).products)


def run_category_products(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return category_products(t.products, t.product_variants)


def run_lowest_stock(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return lowest_stock(t.products, t.product_variants)


def run_product_count(spark: SparkSession, base: str) -> DataFrame:
    return product_count(read_tables(spark, base).products)


def run_inventory_stats(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return inventory_stats(t.products, t.product_variants)


def run_low_stock_products(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return low_stock_products(t.products, t.product_variants)


def run_out_of_stock_products(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return out_of_stock_products(t.products, t.product_variants)


def run_catalog_sku_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return catalog_sku_duplicates(read_tables(spark, base).product_variants)


# ------------------------------------------ expected results in SQL (DuckDB)
# Each statement states, over the raw tables, what the report above
# returns with its default parameters; tests compare the two.

_FIRST_VARIANT_CTE = """
first_variant AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_ref ORDER BY id) AS rn
                 FROM product_variants WHERE product_ref IS NOT NULL) WHERE rn = 1),
variant_totals AS (
  SELECT product_ref, sum(quantity) AS total_quantity, count(*) AS variant_count
  FROM product_variants WHERE product_ref IS NOT NULL GROUP BY product_ref)"""

CATALOG_LISTING_SQL = f"""
WITH {_FIRST_VARIANT_CTE}
SELECT p.id AS product_id, p.category, p.brand, p.product_name, p.created_at, p.updated_at,
       f.store_price, f.image_url, coalesce(t.total_quantity, 0)::BIGINT AS total_quantity,
       coalesce(t.variant_count, 0)::BIGINT AS variant_count
FROM products p LEFT JOIN first_variant f ON f.product_ref = p.id
LEFT JOIN variant_totals t ON t.product_ref = p.id
ORDER BY p.created_at DESC, p.id
"""

CATALOG_SEARCH_SQL = f"""
WITH {_FIRST_VARIANT_CTE}
SELECT p.id AS product_id, p.category, p.brand, p.product_name, p.created_at, p.updated_at,
       f.store_price, f.image_url, coalesce(t.total_quantity, 0)::BIGINT AS total_quantity,
       coalesce(t.variant_count, 0)::BIGINT AS variant_count
FROM products p LEFT JOIN first_variant f ON f.product_ref = p.id
LEFT JOIN variant_totals t ON t.product_ref = p.id
WHERE contains(lower(p.product_name), 'brass') OR contains(lower(p.category), 'brass')
   OR contains(lower(p.brand), 'brass')
   OR p.id IN (SELECT product_ref FROM product_variants
               WHERE contains(lower(variant_name), 'brass') OR contains(lower(sku), 'brass'))
ORDER BY p.created_at DESC, p.id
"""

PRODUCT_BASE_DETAILS_SQL = f"""
WITH {_FIRST_VARIANT_CTE}
SELECT p.id AS product_id, p.product_name, p.category, p.brand,
       CASE WHEN f.id IS NULL THEN 0::DECIMAL(18,2) ELSE f.store_price END AS store_price,
       CASE WHEN f.id IS NULL THEN 0 ELSE f.quantity END AS quantity, f.image_url
FROM products p LEFT JOIN first_variant f ON f.product_ref = p.id
"""

PRODUCT_SUMMARIES_SQL = f"""
WITH {_FIRST_VARIANT_CTE}
SELECT p.id AS product_id, p.product_name, f.store_price, f.image_url,
       coalesce(t.total_quantity, 0)::BIGINT AS stock
FROM products p LEFT JOIN first_variant f ON f.product_ref = p.id
LEFT JOIN variant_totals t ON t.product_ref = p.id
"""

PRODUCT_DETAIL_SQL = """
SELECT p.id AS product_id, p.category, p.brand, p.product_name, p.created_at, p.updated_at,
       coalesce((SELECT list({'id': v.id, 'sku': v.sku, 'variant_name': v.variant_name,
                               'description': v.description, 'store_price': v.store_price,
                               'quantity': v.quantity, 'image_url': v.image_url} ORDER BY v.id)
                 FROM product_variants v WHERE v.product_ref = p.id), []) AS variants,
       coalesce((SELECT sum(v.quantity) FROM product_variants v WHERE v.product_ref = p.id), 0)::BIGINT
         AS total_quantity
FROM products p
"""

VARIANT_SEARCH_SQL = """
SELECT v.id AS variant_id, p.id AS product_id, p.product_name, v.sku,
       CASE WHEN v.variant_name IS NULL OR v.variant_name = '' THEN 'Default' ELSE v.variant_name END
         AS variant_name,
       v.store_price, v.quantity, v.image_url
FROM product_variants v JOIN products p ON p.id = v.product_ref
WHERE contains(lower(p.product_name), 'oak') OR contains(lower(v.variant_name), 'oak')
   OR contains(lower(v.sku), 'oak')
ORDER BY 3, 5, 1
"""

VARIANT_BY_SKU_SQL = """
WITH pairs AS (SELECT DISTINCT product_id, sku FROM cart_events WHERE sku IS NOT NULL),
m AS (SELECT pr.product_id, pr.sku, v.*, row_number() OVER (PARTITION BY pr.product_id, pr.sku ORDER BY v.id) rn
      FROM pairs pr JOIN product_variants v ON v.product_ref = pr.product_id AND v.sku = pr.sku)
SELECT m.product_id, m.sku, m.id AS variant_id, coalesce(p.product_name, 'Unknown Product') AS product_name,
       m.variant_name, m.store_price, m.image_url, m.quantity AS stock
FROM m LEFT JOIN products p ON p.id = m.product_id WHERE m.rn = 1
"""

CART_VARIANT_DETAILS_SQL = f"""
WITH {_FIRST_VARIANT_CTE},
pairs AS (SELECT DISTINCT product_id, sku FROM cart_events),
exact AS (SELECT * FROM (SELECT pr.product_id AS pid, pr.sku AS psku, v.*,
                         row_number() OVER (PARTITION BY pr.product_id, pr.sku ORDER BY v.id) rn2
                         FROM pairs pr JOIN product_variants v ON v.product_ref = pr.product_id AND v.sku = pr.sku)
          WHERE rn2 = 1)
SELECT pr.product_id, pr.sku AS requested_sku,
       coalesce(CASE WHEN e.id IS NOT NULL THEN e.sku ELSE f.sku END, 'default') AS sku,
       p.product_name,
       CASE WHEN e.id IS NOT NULL THEN e.variant_name ELSE f.variant_name END AS variant_name,
       coalesce(CASE WHEN e.id IS NOT NULL THEN e.store_price ELSE f.store_price END, 0) AS store_price,
       CASE WHEN e.id IS NOT NULL THEN e.image_url ELSE f.image_url END AS image_url,
       coalesce(CASE WHEN e.id IS NOT NULL THEN e.quantity ELSE f.quantity END, 0) AS stock
FROM pairs pr JOIN products p ON p.id = pr.product_id
LEFT JOIN exact e ON e.pid = pr.product_id AND e.psku = pr.sku
LEFT JOIN first_variant f ON f.product_ref = pr.product_id
"""

VARIANTS_OF_PRODUCT_SQL = """
SELECT * FROM product_variants WHERE product_ref IS NOT NULL ORDER BY id
"""

CATEGORIES_SQL = """
SELECT DISTINCT category FROM products WHERE category IS NOT NULL ORDER BY category
"""

CATEGORY_PRODUCTS_SQL = f"""
WITH {_FIRST_VARIANT_CTE}
SELECT p.category,
       list({{'product_id': p.id, 'product_name': p.product_name, 'image_url': f.image_url}}
            ORDER BY p.product_name, p.id) AS products
FROM products p LEFT JOIN first_variant f ON f.product_ref = p.id
WHERE p.category IS NOT NULL GROUP BY p.category
"""

LOWEST_STOCK_SQL = """
SELECT p.id, v.id AS variant_id, p.product_name, v.variant_name, v.quantity
FROM product_variants v JOIN products p ON p.id = v.product_ref
ORDER BY v.quantity, v.id LIMIT 8
"""

PRODUCT_COUNT_SQL = "SELECT count(*) AS count FROM products"

INVENTORY_STATS_SQL = """
SELECT count(*) AS total_products,
       count(*) FILTER (WHERE p.id IS NOT NULL AND v.quantity BETWEEN 1 AND 5) AS low_stock_items,
       count(*) FILTER (WHERE p.id IS NOT NULL AND v.quantity = 0) AS out_of_stock_items,
       coalesce(sum(v.store_price * v.quantity), 0)::DECIMAL(38,2) AS total_inventory_value
FROM product_variants v LEFT JOIN (SELECT DISTINCT id FROM products) p ON p.id = v.product_ref
"""

LOW_STOCK_PRODUCTS_SQL = """
SELECT id, product_name, variant_name, quantity FROM (
  SELECT p.id, p.product_name, v.variant_name, v.quantity,
         row_number() OVER (PARTITION BY p.id ORDER BY v.quantity, v.id) rn
  FROM product_variants v JOIN products p ON p.id = v.product_ref
  WHERE v.quantity BETWEEN 1 AND 5) WHERE rn = 1
"""

OUT_OF_STOCK_PRODUCTS_SQL = """
SELECT id, product_name, variant_name, quantity FROM (
  SELECT p.id, p.product_name, v.variant_name, v.quantity,
         row_number() OVER (PARTITION BY p.id ORDER BY v.id) rn
  FROM product_variants v JOIN products p ON p.id = v.product_ref
  WHERE v.quantity = 0) WHERE rn = 1
"""

CATALOG_SKU_DUPLICATES_SQL = """
SELECT sku, count(DISTINCT product_ref) AS products, list(id ORDER BY id) AS variant_ids
FROM product_variants WHERE sku IS NOT NULL AND sku <> ''
GROUP BY sku HAVING count(DISTINCT product_ref) >= 2
"""

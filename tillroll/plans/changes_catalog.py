"""Catalogue change batches: product creates and edits, variant lists,
deletions, image removal and SKU validation.

Each batch is judged set-wise against the tables as given.  Partial
updates keep a field unless a change gives it; when several changes give
the same field, the one with the highest ``seq`` wins, which is what
applying them in ``seq`` order yields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import public_id
from tillroll.operators.changes import ChangeResult, replace_rows
from tillroll.operators.dedupe import once_per
from tillroll.sources.sinks import next_id_base, with_fresh_ids
from tillroll.sources.tables import read_tables

PRODUCT_FIELDS = ("category", "brand", "product_name")
VARIANT_FIELDS = ("sku", "variant_name", "description", "store_price", "quantity", "image_url")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _latest_given(field: str) -> Column:
    """Value of ``field`` from the highest-seq change that gives it."""
    return F.max(F.when(F.col(field).isNotNull(), F.struct(F.col("seq"), F.col(field).alias("v"))))["v"]


def upsert_products(products: DataFrame, changes: DataFrame, id_base: int) -> ChangeResult:
    """Apply creates and partial updates.

    New products get id ``id_base + change_id`` (unique because change ids
    are, and above every existing id when ``id_base`` is the current
    maximum id).
    """
    ch = once_per(changes, "change_id")
    creates = ch.where(F.col("kind") == "create")
    updates = ch.where(F.col("kind") == "update")
    create_bad = _blank(F.col("category")) | _blank(F.col("brand")) | _blank(F.col("product_name"))
    created = creates.where(~create_bad).select(
        (F.lit(id_base) + F.col("change_id")).alias("id"), *PRODUCT_FIELDS,
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    known = products.select(F.col("id").alias("pid"))
    upd = updates.join(known, updates["product_id"] == known["pid"], "left")
    gives = F.lit(False)
    for f in PRODUCT_FIELDS:
        gives = gives | F.col(f).isNotNull()
    upd = upd.withColumn("gives", gives)
    valid_upd = upd.where(F.col("pid").isNotNull() & F.col("gives"))
    merged = valid_upd.groupBy(F.col("product_id").alias("mid")).agg(
        *[_latest_given(f).alias(f"n_{f}") for f in PRODUCT_FIELDS],
        F.max("requested_at").alias("n_at"))
    changed = (products.join(merged, products["id"] == merged["mid"], "inner")
               .select("id", *[F.coalesce(f"n_{f}", f).alias(f) for f in PRODUCT_FIELDS],
                       "created_at", F.col("n_at").alias("updated_at")))
    new_products = replace_rows(products, changed, "id").unionByName(created)
    after = new_products.select(F.col("id").alias("a_id"), *[F.col(f).alias(f"a_{f}") for f in PRODUCT_FIELDS])
    outcome_create = creates.select("change_id", "kind", (F.lit(id_base) + F.col("change_id")).alias("target"),
                                    F.when(create_bad, F.lit("missing field")).otherwise(F.lit("created"))
                                    .alias("outcome"))
    outcome_update = upd.select("change_id", "kind", F.col("product_id").alias("target"),
                                F.when(F.col("pid").isNull(), F.lit("not found"))
                                .when(F.col("gives"), F.lit("updated")).otherwise(F.lit("unchanged"))
                                .alias("outcome"))
    outcomes = outcome_create.unionByName(outcome_update)
    ok = F.col("outcome").isin("created", "updated", "unchanged")
    result = (outcomes.join(after, outcomes["target"] == after["a_id"], "left")
              .select("change_id", "kind", "outcome",
                      *[F.when(ok, F.col(f"a_{f}")).alias(f) for f in PRODUCT_FIELDS]))
    rejected = result.where(~ok).select("change_id", F.col("outcome").alias("reason"))
    return ChangeResult(result, {"products": new_products}, rejected)


def _variant_targets(products: DataFrame, changes: DataFrame, id_base: int) -> DataFrame:
    """Changes that replace a product's variants: the latest (by seq) per
    product among accepted creates and updates of existing products."""
    ch = once_per(changes, "change_id").where(F.col("variants").isNotNull())
    creates = (ch.where((F.col("kind") == "create") & ~(_blank(F.col("category")) | _blank(F.col("brand"))
                                                        | _blank(F.col("product_name"))))
               .withColumn("target", F.lit(id_base) + F.col("change_id")))
    updates = (ch.where(F.col("kind") == "update")
               .join(products.select(F.col("id").alias("target")), F.col("product_id") == F.col("target"), "inner"))
    both = creates.select("change_id", "seq", "target", "main_image_url", "variants", "product_name", "requested_at") \
        .unionByName(updates.select("change_id", "seq", "target", "main_image_url", "variants", "product_name", "requested_at"))
    latest = both.groupBy("target").agg(F.max(F.struct("seq", "change_id")).alias("top"))
    return both.join(latest, "target").where(F.struct("seq", "change_id") == F.col("top")).drop("top")


def replace_variants(products: DataFrame, variants: DataFrame, changes: DataFrame, id_base: int,
                     name_after: DataFrame | None = None) -> ChangeResult:
    """Replace the variants of products named by create/update changes.

    Incomplete variants are skipped; the first kept variant without an
    image takes the main image; with none kept and a main image, one
    'Default' variant is made with a SKU built from the product name.
    ``name_after`` gives product names after the batch (id, product_name).
    """
    targets = _variant_targets(products, changes, id_base)
    if name_after is None:
        name_after = products.select("id", "product_name")
    names = name_after.select(F.col("id").alias("n_id"), F.col("product_name").alias("n_name"))
    targets = targets.join(names, targets["target"] == names["n_id"], "left").withColumn(
        "product_name", F.coalesce("n_name", "product_name"))
    items = targets.select("change_id", "target", "main_image_url", "product_name", "requested_at",
                           F.posexplode("variants").alias("position", "v"))
    keep = ~(_blank(F.col("v.sku")) | F.col("v.variant_name").isNull() | F.col("v.store_price").isNull()
             | F.col("v.quantity").isNull())
    kept = items.where(keep)
    skipped = items.where(~keep).select("change_id", "position", F.lit("incomplete").alias("reason"))
    first_no_image = (kept.where(F.col("v.image_url").isNull()).groupBy("change_id")
                      .agg(F.min("position").alias("img_pos")))
    kept = kept.join(first_no_image, "change_id", "left")
    image = F.when(F.col("position") == F.col("img_pos"), F.col("main_image_url")).otherwise(F.col("v.image_url"))
    given = kept.select("change_id", "target", "requested_at", "position", F.col("v.sku").alias("sku"),
                        F.col("v.variant_name").alias("variant_name"), F.col("v.description").alias("description"),
                        F.col("v.store_price").alias("store_price"), F.col("v.quantity").alias("quantity"),
                        image.alias("image_url"))
    none_kept = targets.join(kept.select("change_id").distinct(), "change_id", "left_anti") \
        .where(F.col("main_image_url").isNotNull())
    sku = F.concat(F.regexp_replace(F.substring("product_name", 1, 10), " ", "-"), F.lit("-"),
                   F.col("target").cast("string"))
    made = none_kept.select("change_id", "target", "requested_at", F.lit(-1).alias("position"), sku.alias("sku"),
                            F.lit("Default").alias("variant_name"), F.lit(None).cast("string").alias("description"),
                            F.lit(0).cast("decimal(18,2)").alias("store_price"), F.lit(0).alias("quantity"),
                            F.col("main_image_url").alias("image_url"))
    resulting = given.unionByName(made)
    result = resulting.select("change_id", "position", "sku", "variant_name", "store_price", "quantity", "image_url")
    replaced = variants.join(targets.select(F.col("target").alias("t")), variants["product_ref"] == F.col("t"),
                             "left_anti")
    new_rows = with_fresh_ids(resulting, next_id_base(variants), ["change_id", "position"]).select(
        "id", F.col("target").alias("product_ref"), "sku", "variant_name", "description", "store_price",
        "quantity", "image_url", F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    return ChangeResult(result, {"product_variants": replaced.unionByName(new_rows)}, skipped)


def delete_products(products: DataFrame, variants: DataFrame, changes: DataFrame) -> ChangeResult:
    """Delete products with their variants; list the images to purge."""
    ch = once_per(changes, "change_id").where(F.col("kind") == "delete")
    known = products.select(F.col("id").alias("pid"))
    judged = ch.join(known, ch["product_id"] == known["pid"], "left")
    rejected = judged.where(F.col("pid").isNull()).select("change_id", F.lit("not found").alias("reason"))
    gone = judged.where(F.col("pid").isNotNull()).select(F.col("pid").alias("gone_id")).distinct()
    doomed = variants.join(gone, variants["product_ref"] == gone["gone_id"], "left_semi")
    purge = (doomed.where(F.col("image_url").isNotNull())
             .select(F.col("product_ref").alias("product_id"), public_id("image_url").alias("public_id"))
             .where(F.col("public_id").isNotNull()).distinct())
    tables = {"products": products.join(gone, products["id"] == gone["gone_id"], "left_anti"),
              "product_variants": variants.join(gone, variants["product_ref"] == gone["gone_id"], "left_anti")}
    return ChangeResult(purge, tables, rejected)


def clear_variant_images(variants: DataFrame, changes: DataFrame) -> ChangeResult:
    """Remove variant images; the first request per variant (by seq) clears it."""
    ch = once_per(changes, "change_id").where(F.col("kind") == "clear_image")
    v = variants.select(F.col("id").alias("vid"), "image_url")
    first = ch.groupBy("variant_id").agg(F.min(F.struct("seq", "change_id")).alias("first"))
    judged = ch.join(v, ch["variant_id"] == v["vid"], "left").join(first, "variant_id", "left")
    outcome = (F.when(F.col("vid").isNull(), F.lit("not found"))
               .when(F.col("image_url").isNull() | (F.struct("seq", "change_id") > F.col("first")), F.lit("no image"))
               .otherwise(F.lit("cleared")))
    result = judged.select("change_id", "variant_id", outcome.alias("outcome"),
                           F.when(outcome == "cleared", public_id("image_url")).alias("public_id"))
    cleared = result.where(F.col("outcome") == "cleared").select(F.col("variant_id").alias("cid"))
    new_variants = (variants.join(cleared, variants["id"] == cleared["cid"], "left")
                    .select(*[F.when(F.col("cid").isNotNull(), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                              if c == "image_url" else F.col(c) for c in variants.columns]))
    rejected = result.where(F.col("outcome") != "cleared").select("change_id", F.col("outcome").alias("reason"))
    return ChangeResult(result, {"product_variants": new_variants}, rejected)


def sku_conflicts(variants: DataFrame, changes: DataFrame) -> DataFrame:
    """SKU problems of every variant element in every change."""
    ch = once_per(changes, "change_id").where(F.col("variants").isNotNull())
    el = ch.select("change_id", "product_id", F.posexplode("variants").alias("position", "v")) \
        .select("change_id", "product_id", "position", F.col("v.sku").alias("sku"))
    missing = el.where(_blank(F.col("sku"))).select("change_id", "position", "sku", F.lit("missing").alias("problem"))
    counts = el.where(F.col("sku").isNotNull()).groupBy("change_id", "sku").agg(F.count(F.lit(1)).alias("n"))
    repeated = (el.join(counts.where(F.col("n") > 1), ["change_id", "sku"], "inner")
                .select("change_id", "position", "sku", F.lit("repeated").alias("problem")))
    owners = variants.select(F.col("sku").alias("o_sku"), F.col("product_ref").alias("o_ref")).distinct()
    taken = (el.join(owners, (el["sku"] == owners["o_sku"])
                     & (el["product_id"].isNull() | (owners["o_ref"] != el["product_id"])), "left_semi")
             .select("change_id", "position", "sku", F.lit("taken").alias("problem")))
    return missing.unionByName(repeated).unionByName(taken)


# ---------------------------------------------------------------- runners

def run_upsert_products(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return upsert_products(t.products, t.catalog_changes, next_id_base(t.products)).result


def run_replace_variants(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    id_base = next_id_base(t.products)
    upserted = upsert_products(t.products, t.catalog_changes, id_base).tables["products"]
    return replace_variants(t.products, t.product_variants, t.catalog_changes, id_base,
                            upserted.select("id", "product_name")).result


def run_delete_products(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return delete_products(t.products, t.product_variants, t.catalog_changes).result


def run_clear_variant_images(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return clear_variant_images(t.product_variants, t.catalog_changes).result


def run_sku_conflicts(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return sku_conflicts(t.product_variants, t.catalog_changes)


# ------------------------------------------ expected results in SQL (DuckDB)

DELETE_PRODUCTS_SQL = r"""
SELECT DISTINCT v.product_ref AS product_id,
       nullif(regexp_extract(v.image_url, '/upload/(.+?)(\.[^/.]+)?$', 1), '') AS public_id
FROM product_variants v
WHERE v.product_ref IN (SELECT product_id FROM catalog_changes WHERE kind = 'delete')
  AND v.product_ref IN (SELECT id FROM products)
  AND v.image_url IS NOT NULL
  AND nullif(regexp_extract(v.image_url, '/upload/(.+?)(\.[^/.]+)?$', 1), '') IS NOT NULL
"""

CLEAR_VARIANT_IMAGES_SQL = r"""
WITH ch AS (SELECT * FROM catalog_changes WHERE kind = 'clear_image'),
f AS (SELECT variant_id, min(seq) AS fs FROM ch GROUP BY 1)
SELECT ch.change_id, ch.variant_id,
       CASE WHEN v.id IS NULL THEN 'not found'
            WHEN v.image_url IS NULL OR ch.seq > f.fs THEN 'no image' ELSE 'cleared' END AS outcome,
       CASE WHEN v.id IS NOT NULL AND v.image_url IS NOT NULL AND ch.seq = f.fs
            THEN nullif(regexp_extract(v.image_url, '/upload/(.+?)(\.[^/.]+)?$', 1), '') END AS public_id
FROM ch LEFT JOIN product_variants v ON v.id = ch.variant_id LEFT JOIN f ON f.variant_id IS NOT DISTINCT FROM ch.variant_id
"""

SKU_CONFLICTS_SQL = """
WITH el AS (SELECT change_id, product_id, unnest(range(len(variants)))::INT AS position,
                   unnest(variants) AS v FROM catalog_changes WHERE variants IS NOT NULL),
e AS (SELECT change_id, product_id, position, v.sku AS sku FROM el)
SELECT change_id, position, sku, 'missing' AS problem FROM e WHERE sku IS NULL OR sku = ''
UNION ALL
SELECT e.change_id, e.position, e.sku, 'repeated' FROM e
WHERE e.sku IS NOT NULL AND (SELECT count(*) FROM e e2 WHERE e2.change_id = e.change_id AND e2.sku = e.sku) > 1
UNION ALL
SELECT e.change_id, e.position, e.sku, 'taken' FROM e
WHERE EXISTS (SELECT 1 FROM product_variants pv WHERE pv.sku = e.sku
              AND (e.product_id IS NULL OR pv.product_ref <> e.product_id))
"""

"""Replay of all catalogue changes in sequence, each judged against the catalogue the earlier ones left.

The batches in ``changes_catalog`` judge one kind of change against the
tables as given.  Here a product can be gone, or a SKU taken or free again,
because of an earlier change.  Changes affect each other only through a
product or a SKU that they share, so they are split into groups that share
neither, and each group is walked through in sequence.  A task holds the
changed products of one group at a time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.functions.columns import public_id
from tillroll.operators.changes import ChangeResult
from tillroll.operators.components import connected_components, shared_links
from tillroll.operators.dedupe import once_per
from tillroll.plans.changes_catalog import PRODUCT_FIELDS, VARIANT_FIELDS
from tillroll.session import checkpoint_dir
from tillroll.sources.sinks import next_id_base, with_fresh_ids
from tillroll.sources.tables import SCHEMAS, read_tables

APPLIED = "applied"
KINDS = ("create", "update", "delete", "clear_image")
VARIANTS = T.ArrayType(T.StructType([SCHEMAS["product_variants"][name] for name in ("id", *VARIANT_FIELDS, "created_at", "updated_at")]))
PRODUCT = [SCHEMAS["products"][name] for name in (*PRODUCT_FIELDS, "created_at", "updated_at")]
LOG = T.StructType([
    *(SCHEMAS["catalog_changes"][name] for name in ("change_id", "seq", "kind")), T.StructField("outcome", T.StringType()),
    T.StructField("product_id", T.LongType()), *PRODUCT, T.StructField("variants", VARIANTS),
    T.StructField("purged", T.ArrayType(T.StringType()))])


class Catalogue:
    """The products of one group, and which of them hold each SKU."""

    def __init__(self):
        self.products: dict[int, dict] = {}     # as given; changes never name products made in the same batch
        self.holders: dict[str, Counter] = defaultdict(Counter)
        self.variants: dict[int, dict] = {}
        self.owner: dict[int, int] = {}

    def hold(self, product_id: int, variants: list[dict], by: int) -> None:
        for variant in variants:
            self.holders[variant["sku"]][product_id] += by
            if variant["id"] is not None and by > 0:
                self.variants[variant["id"]], self.owner[variant["id"]] = variant, product_id
            elif variant["id"] is not None:
                del self.variants[variant["id"]], self.owner[variant["id"]]

    def judge(self, change: dict) -> str | None:
        """The first reason to reject a change, if any."""
        kind = change["kind"]
        if kind not in KINDS:
            return "unknown kind"
        if kind == "create" and not all(change[name] for name in PRODUCT_FIELDS):
            return "missing field"
        if kind in ("create", "update"):
            own = change["product_id"] if kind == "update" else None
            seen = set()
            for sku in ((variant or {}).get("sku") for variant in change["variants"] or []):
                if not sku:
                    return "sku missing"
                if sku in seen:
                    return "sku repeated"
                if any(count > 0 and product != own for product, count in self.holders[sku].items()):
                    return "sku taken"
                seen.add(sku)
        if kind in ("update", "delete") and change["product_id"] not in self.products:
            return "not found"
        if kind == "clear_image":
            if change["variant_id"] not in self.variants:
                return "not found"
            if self.variants[change["variant_id"]]["image_url"] is None:
                return "no image"
        return None

    def apply(self, change: dict) -> tuple[int, dict, list[str]]:
        """Carry out a change that was not rejected; return the product's id, the product after it, and images to purge."""
        kind, at = change["kind"], change["requested_at"]
        if kind == "clear_image":
            variant = self.variants[change["variant_id"]]
            image, variant["image_url"] = variant["image_url"], None
            product_id = self.owner[change["variant_id"]]
            return product_id, self.products[product_id], [image]
        if kind == "delete":
            product = self.products.pop(change["product_id"])
            self.hold(change["product_id"], product["variants"], -1)
            images = [variant["image_url"] for variant in product["variants"] if variant["image_url"] is not None]
            return change["product_id"], {"variants": []}, images
        if kind == "create":
            product_id, product = change["new_id"], {"created_at": at, "variants": []}
        else:
            product_id, product = change["product_id"], self.products[change["product_id"]]
        given = {name: change[name] for name in PRODUCT_FIELDS if change[name] is not None}
        if given:
            product.update(given, updated_at=at)
        if change["variants"] is not None:
            self.hold(product_id, product["variants"], -1)
            product["variants"] = self.new_variants(change, product_id, product["product_name"])
            self.hold(product_id, product["variants"], 1)
        return product_id, product, []

    @staticmethod
    def new_variants(change: dict, product_id: int, name: str) -> list[dict]:
        """The complete variants of a change; the first without image takes the main one.  Without any, one for the main image."""
        stamps = {"id": None, "created_at": change["requested_at"], "updated_at": change["requested_at"]}
        kept = [{**variant, **stamps} for variant in change["variants"]
                if all(variant[field] is not None for field in ("variant_name", "store_price", "quantity"))]
        image = change["main_image_url"]
        bare = next((variant for variant in kept if variant["image_url"] is None), None)
        if bare:
            bare["image_url"] = image
        if not kept and image is not None:
            kept = [{**dict.fromkeys(VARIANT_FIELDS), **stamps, "sku": f"{name[:10].replace(' ', '-')}-{product_id}",
                     "variant_name": "Default", "store_price": 0, "quantity": 0, "image_url": image}]
        return kept


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, catalogue, schema = None, Catalogue(), to_arrow_schema(LOG)
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["group"] != group:
                group, catalogue = row["group"], Catalogue()
            if row["change_id"] is None:
                product = {field.name: row[field.name] for field in PRODUCT} | {"variants": row["current"] or []}
                catalogue.products[row["product_id"]] = product
                catalogue.hold(row["product_id"], product["variants"], 1)
                continue
            problem = catalogue.judge(row)
            product_id, after, purged = (None, {}, []) if problem else catalogue.apply(row)
            rows.append({"change_id": row["change_id"], "seq": row["seq"], "kind": row["kind"], "outcome": problem or APPLIED,
                         "product_id": product_id, "purged": purged, **after, "variants": [dict(v) for v in after["variants"]] if after else None})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _node(kind: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(F.lit(kind), value))


def replay_log(products: DataFrame, variants: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct change with its outcome and the product as it left it."""
    checkpoint_dir(products.sparkSession)
    owners = variants.select(F.col("id").alias("variant_id"), "product_ref")
    asked = (once_per(changes, "change_id").withColumn("new_id", F.lit(next_id_base(products)) + F.col("change_id"))
             .join(owners, "variant_id", "left")
             .withColumn("target", F.when(F.col("kind") == "create", F.col("new_id")).when(F.col("kind") == "clear_image", F.col("product_ref"))
                         .otherwise(F.col("product_id")))
             .withColumn("node", F.coalesce(_node("product", F.col("target")), F.xxhash64("change_id"))).drop("product_ref").checkpoint())
    skus = asked.where(F.col("kind").isin("create", "update")).select("node", F.explode("variants.sku").alias("sku")).where("sku is not null")
    # A variant made for a main image has a SKU that ends with its product's id.
    made_for = F.regexp_extract("sku", "-([0-9]{1,18})$", 1)
    made = skus.where(made_for != "").select(_node("product", made_for.cast("bigint")), _node("sku", F.col("sku")))
    held = variants.join(skus.select("sku").distinct(), "sku", "left_semi").select("product_ref", "sku")
    edges = (skus.select("node", _node("sku", F.col("sku"))).union(made)
             .union(held.select(_node("product", F.col("product_ref")), _node("sku", F.col("sku")))).toDF("node", "root"))
    groups = connected_components(shared_links(edges)).toDF("node", "group")

    involved = asked.select("target").where("target is not null").union(held.select("product_ref")).distinct()
    current = (variants.join(involved, variants["product_ref"] == involved["target"], "left_semi").groupBy(F.col("product_ref").alias("id"))
               .agg(F.sort_array(F.collect_list(F.struct(*VARIANTS.elementType.names))).alias("current")))
    given = (products.join(involved, products["id"] == involved["target"], "left_semi").join(current, "id", "left")
             .withColumn("node", _node("product", F.col("id"))).withColumnRenamed("id", "product_id"))
    rows = asked.drop("target").unionByName(given, allowMissingColumns=True).join(groups, "node", "left")
    placed = rows.withColumn("group", F.coalesce("group", "node")).drop("node")
    return (placed.repartition("group").sortWithinPartitions("group", F.col("change_id").isNotNull(), "seq", "change_id")
            .mapInArrow(_walk, LOG))


def report(log: DataFrame) -> DataFrame:
    units = F.aggregate("variants", F.lit(0).cast("bigint"), lambda total, variant: total + F.coalesce(variant["quantity"], F.lit(0)))
    applied = F.col("outcome") == APPLIED
    return log.select("change_id", "outcome", F.when(applied, F.size("variants").cast("bigint")).alias("variant_count"),
                      F.when(applied, units).alias("units"))


def replay_catalog_changes(products: DataFrame, variants: DataFrame, changes: DataFrame) -> ChangeResult:
    """The log, both tables as the last change left them, images to purge (``purge``), and the rejected changes."""
    checkpoint_dir(products.sparkSession)
    log = replay_log(products, variants, changes).checkpoint()
    applied = log.where(F.col("outcome") == APPLIED)
    fields = [field.name for field in PRODUCT]
    last = (applied.groupBy("product_id").agg(F.max_by(F.struct("kind", "variants", *fields), F.struct("seq", "change_id")).alias("after"))
            .select("product_id", "after.*"))
    left = last.where("kind != 'delete'")
    untouched = products.join(last, products["id"] == last["product_id"], "left_anti")
    listed = left.select(F.col("product_id").alias("product_ref"), F.posexplode("variants").alias("position", "v")).select("product_ref", "position", "v.*")
    fresh = with_fresh_ids(listed.where("id is null").drop("id"), next_id_base(variants), ["product_ref", "position"])
    tables = {"products": untouched.unionByName(left.select(F.col("product_id").alias("id"), *fields)),
              "product_variants": (variants.join(last, variants["product_ref"] == last["product_id"], "left_anti")
                                   .unionByName(listed.where("id is not null").select(variants.columns)).unionByName(fresh.select(variants.columns))),
              "purge": applied.select("product_id", F.explode("purged").alias("url")).select("product_id", public_id("url").alias("public_id"))
              .where("public_id is not null").distinct()}
    rejected = log.where(F.col("outcome") != APPLIED).select("change_id", F.col("outcome").alias("reason"))
    return ChangeResult(report(log), tables, rejected)


def run_replay_catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return report(replay_log(t.products, t.product_variants, t.catalog_changes))

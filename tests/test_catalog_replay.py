"""All catalogue changes in sequence against a plain replay over two lists."""

import random

import pytest

from tillroll.plans.catalog_replay import replay_catalog_changes
from tillroll.sources.tables import SCHEMAS, read_tables


def plain_replay(products, variants, changes):
    names = {p["id"]: p["product_name"] for p in products}
    base, stock, outcomes = max(names, default=0), [dict(v) for v in variants], {}
    given = set(names)
    for c in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["seq"], c["change_id"])):
        kind, own, problem = c["kind"], c["product_id"], None
        if kind == "create":
            own = base + c["change_id"]
        if kind not in ("create", "update", "delete", "clear_image"):
            problem = "unknown kind"
        elif kind == "create" and not (c["category"] and c["brand"] and c["product_name"]):
            problem = "missing field"
        elif kind in ("create", "update"):
            skus = [v["sku"] for v in c["variants"] or []]
            for at, sku in enumerate(skus):
                problem = problem or ("sku missing" if not sku else "sku repeated" if sku in skus[:at] else
                                      "sku taken" if any(v["sku"] == sku and v["product_ref"] != own for v in stock) else None)
        if not problem and kind in ("update", "delete") and own not in given:
            problem = "not found"
        if not problem and kind == "clear_image":
            hit = [v for v in stock if v["id"] is not None and v["id"] == c["variant_id"]]
            problem = "not found" if not hit else "no image" if hit[0]["image_url"] is None else None
            if not problem:
                hit[0]["image_url"], own = None, hit[0]["product_ref"]
        if problem:
            outcomes[c["change_id"]] = (problem, None, None)
            continue
        if kind in ("create", "update"):
            names[own] = c["product_name"] if c["product_name"] is not None else names[own]
        if kind == "delete":
            given.discard(own)
            del names[own]
        if kind == "delete" or kind in ("create", "update") and c["variants"] is not None:
            stock = [v for v in stock if v["product_ref"] != own]
        if kind in ("create", "update") and c["variants"] is not None:
            kept = [dict(v, id=None, product_ref=own) for v in c["variants"] if None not in (v["variant_name"], v["store_price"], v["quantity"])]
            bare = [v for v in kept if v["image_url"] is None]
            if bare:
                bare[0]["image_url"] = c["main_image_url"]
            if not kept and c["main_image_url"] is not None:
                kept = [{"id": None, "product_ref": own, "sku": names[own][:10].replace(" ", "-") + f"-{own}", "quantity": 0, "image_url": c["main_image_url"]}]
            stock += kept
        mine = [v for v in stock if v["product_ref"] == own]
        outcomes[c["change_id"]] = ("applied", len(mine), sum(v["quantity"] for v in mine))
    return outcomes, names, stock


def check(products, variants, changes):
    outcomes, names, stock = plain_replay(*([r.asDict(recursive=True) for r in df.collect()] for df in (products, variants, changes)))
    got = replay_catalog_changes(products, variants, changes)
    assert {r.change_id: tuple(r)[1:] for r in got.result.collect()} == outcomes
    assert {r.id: r.product_name for r in got.tables["products"].collect()} == names
    rows = got.tables["product_variants"].collect()
    assert len({r.id for r in rows}) == len(rows)
    content = lambda v: repr((v["product_ref"], v["sku"], v["quantity"], v["image_url"]))
    assert sorted(map(content, rows)) == sorted(map(content, stock))
    return outcomes


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_tables(spark, request, folder):
    t = read_tables(spark, request.getfixturevalue(folder))
    check(t.products, t.product_variants, t.catalog_changes)


def test_skus_are_taken_and_freed_in_sequence(spark):
    # Made-up products and changes over few SKUs; some are those that the shop makes itself.
    rng, at = random.Random(3), "timestamp_ntz'2025-12-01 10:00:00'"
    sku = lambda: rng.choice([None, "", *"abcdefghijkl", "name-1", "name-2", "new-109"])
    image = lambda: rng.choice([None, "https://x/upload/v1/a.png"])

    def table(name, rows, schema):
        given = spark.createDataFrame(rows, schema)
        filler = lambda f: f.name if f.name in given.columns else at if f.name.endswith("_at") else "null"
        return given.selectExpr(*[f"cast({filler(f)} as {f.dataType.simpleString()}) {f.name}" for f in SCHEMAS[name]])
    products = table("products", [(i, "c", "b", "name") for i in range(1, 9)], "id long, category string, brand string, product_name string")
    variants = table("product_variants", [(i, 1 + i % 8, "abcdefghijkl"[i], rng.randrange(9), image()) for i in range(12)],
                     "id long, product_ref long, sku string, quantity int, image_url string")
    given = [(i, rng.randrange(99), rng.choice(["create", "update", "update", "delete", "clear_image", "merge"]), rng.randint(1, 10), rng.randrange(13),
              "c", rng.choice(["b", "b", "b", None]), rng.choice(["new", "other name", None]), image(),
              rng.choice([None, [(sku(), rng.choice(["v", "v", None]), 1.0, rng.randrange(5), image()) for _ in range(rng.randrange(3))]])) for i in range(250)]
    items = "transform(variants, v -> named_struct('sku', v.sku, 'variant_name', v.variant_name, 'description', '', 'store_price', v.store_price, 'quantity', v.quantity, 'image_url', v.image_url)) variants"
    raw = spark.createDataFrame(given, "change_id long, seq long, kind string, product_id long, variant_id long, category string, brand string, product_name string, "
                                "main_image_url string, variants array<struct<sku: string, variant_name: string, store_price: double, quantity: int, image_url: string>>")
    raw = raw.selectExpr(*[c for c in raw.columns if c != "variants"], items, f"{at} requested_at")
    changes = raw.selectExpr(*[f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" for f in SCHEMAS["catalog_changes"]])
    outcomes = check(products, variants, changes)
    assert {o[0] for o in outcomes.values()} >= {"applied", "unknown kind", "missing field", "sku missing", "sku repeated", "sku taken", "not found"}

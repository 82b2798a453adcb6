import json
import random

import pytest
from pyspark.sql import functions as F

from tillroll.plans import checkout
from tillroll.sources.tables import read_tables


def sequential_checkout(requests, variants):
    """Plain replay of the checkout rules, one request at a time."""
    by_sku = {}
    for v in sorted(variants, key=lambda v: v["id"]):
        if v["sku"] is not None and v["sku"] not in by_sku:
            by_sku[v["sku"]] = v
    stock = {v["id"]: v["quantity"] or 0 for v in variants}
    seen, out = set(), {}
    for r in sorted(requests, key=lambda r: (r["seq"], r["request_id"])):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        items = r["items"]
        reason = None
        if not items or r["payment_method"] is None or any(it is None or it["quantity"] is None for it in items):
            reason = "invalid request"
        elif r["user_id"] is None:
            try:
                info = json.loads(r["customer_info"]) if r["customer_info"] is not None else None
            except ValueError:
                info = None
            if not isinstance(info, dict) or any(not isinstance(info.get(k), str) or info.get(k) == ""
                                                 for k in ("name", "email", "phone")):
                reason = "missing guest info"
        if reason is None and any(it["sku"] not in by_sku for it in items):
            reason = "no variant"
        if reason is None and any(it["quantity"] > stock[by_sku[it["sku"]]["id"]] for it in items):
            reason = "insufficient stock"
        if reason is None:
            total = sum(by_sku[it["sku"]]["store_price"] * it["quantity"] for it in items)
            for it in items:
                stock[by_sku[it["sku"]]["id"]] -= it["quantity"]
            out[r["request_id"]] = (True, None, total, len(items))
        else:
            out[r["request_id"]] = (False, reason, None, None)
    return out, stock


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_checkout_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = read_tables(spark, base)
    reqs = [r.asDict(recursive=True) for r in t.checkout_requests.collect()]
    variants = [r.asDict() for r in t.product_variants.collect()]
    want, want_stock = sequential_checkout(reqs, variants)
    out = checkout.checkout_orders(spark, t.checkout_requests, t.product_variants)
    got = {r.request_id: (r.accepted, r.reason, r.total_amount, r.line_count) for r in out.result.collect()}
    assert got == want
    got_stock = {r.id: r.quantity for r in out.tables["product_variants"].collect()}
    assert got_stock == want_stock


def test_contention_on_one_variant_is_first_come(spark):
    # made-up requests for the test: three orders on a variant with 5 units
    variants = spark.createDataFrame(
        [(1, 1, "A", 2.0, 5), (2, 1, "B", 3.0, 1)],
        "id long, product_ref long, sku string, store_price double, quantity int"
    ).withColumn("store_price", F.col("store_price").cast("decimal(18,2)"))
    rows = [(10, 1, 7, [(1, "A", 3)]), (11, 2, 7, [(1, "A", 3), (1, "B", 1)]), (12, 3, 7, [(1, "A", 2)]),
            (13, 4, 7, [(1, "B", 1)])]
    reqs = spark.createDataFrame(
        rows, "request_id long, seq long, user_id long, items array<struct<product_id:long,sku:string,quantity:int>>"
    ).selectExpr("*", "timestamp_ntz'2025-12-01 10:00:00' AS received_at", "'cash' AS payment_method",
                 "'pickup' AS pickup_method", "CAST(NULL AS string) AS purpose",
                 "CAST(NULL AS string) AS customer_info", "CAST(NULL AS string) AS company_name")
    out = checkout.checkout_orders(spark, reqs, variants)
    got = {r.request_id: (r.accepted, r.reason) for r in out.result.collect()}
    assert got == {10: (True, None), 11: (False, "insufficient stock"), 12: (True, None), 13: (True, None)}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_batches_with_negative_repeated_and_missing_quantities(spark, seed):
    # made-up requests for the test: few variants, many conflicts
    rng = random.Random(seed)
    stock = [(i, 1, f"S{i}", 2.0, rng.randint(0, 6)) for i in range(3)] + [(3, 1, "S3", 2.0, None)]
    variants = spark.createDataFrame(stock, "id long, product_ref long, sku string, store_price double, quantity int"
                                     ).withColumn("store_price", F.col("store_price").cast("decimal(18,2)"))
    rows = [(i, i, 7, [(1, f"S{rng.randrange(4)}", rng.choice([None, *range(-5, 7)])) for _ in range(rng.randint(1, 3))]) for i in range(40)]
    requests = spark.createDataFrame(
        rows, "request_id long, seq long, user_id long, items array<struct<product_id:long,sku:string,quantity:int>>"
    ).selectExpr("*", "timestamp_ntz'2025-12-01 10:00:00' AS received_at", "'cash' AS payment_method",
                 "'pickup' AS pickup_method", "CAST(NULL AS string) AS purpose",
                 "CAST(NULL AS string) AS customer_info", "CAST(NULL AS string) AS company_name")
    want, _ = sequential_checkout([r.asDict(recursive=True) for r in requests.collect()],
                                  [v.asDict() for v in variants.collect()])
    got = checkout.checkout_orders(spark, requests, variants).result.collect()
    assert {r.request_id: (r.accepted, r.reason) for r in got} == {k: v[:2] for k, v in want.items()}


@pytest.mark.parametrize("block_lines", [100_000, 40])
def test_units_given_back_to_a_sold_out_variant_take_few_rounds(spark, monkeypatch, caplog, block_lines):
    # made-up requests for the test: one best-seller with many buyers, some of whom give a unit back
    monkeypatch.setattr(checkout, "BLOCK_LINES", block_lines)
    rng = random.Random(3)
    variants = spark.createDataFrame([(i, 1, f"S{i}", 2.0, 30 if i == 0 else 1) for i in range(60)],
                                     "id long, product_ref long, sku string, store_price double, quantity int"
                                     ).withColumn("store_price", F.col("store_price").cast("decimal(18,2)"))
    rows = [(i, i, 7, [(1, "S0", -1 if i % 8 == 7 else rng.choice([1, 1, 1, 2]))]
             + [(1, f"S{rng.randrange(60)}", 1) for _ in range(rng.choice([0, 0, 1]))]) for i in range(400)]
    requests = spark.createDataFrame(
        rows, "request_id long, seq long, user_id long, items array<struct<product_id:long,sku:string,quantity:int>>"
    ).selectExpr("*", "timestamp_ntz'2025-12-01 10:00:00' AS received_at", "'cash' AS payment_method",
                 "'pickup' AS pickup_method", "CAST(NULL AS string) AS purpose",
                 "CAST(NULL AS string) AS customer_info", "CAST(NULL AS string) AS company_name")
    want, _ = sequential_checkout([r.asDict(recursive=True) for r in requests.collect()],
                                  [v.asDict() for v in variants.collect()])
    with caplog.at_level("INFO", "tillroll.plans.checkout"):
        got = checkout.checkout_orders(spark, requests, variants).result.collect()
    assert {r.request_id: (r.accepted, r.reason) for r in got} == {k: v[:2] for k, v in want.items()}
    assert sum("stock round" in message for message in caplog.messages) <= 25

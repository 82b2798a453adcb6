import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.plans import changes_catalog as cc
from tillroll.plans import changes_users as cu

CASES = [
    (cc.run_delete_products, cc.DELETE_PRODUCTS_SQL),
    (cc.run_clear_variant_images, cc.CLEAR_VARIANT_IMAGES_SQL),
    (cc.run_sku_conflicts, cc.SKU_CONFLICTS_SQL),
    (cu.run_user_conflicts, cu.USER_CONFLICTS_SQL),
    (cu.run_register_users, cu.REGISTER_USERS_SQL),
    (cu.run_apply_role_changes, cu.APPLY_ROLE_CHANGES_SQL),
    (cu.run_delete_users, cu.DELETE_USERS_SQL),
    (cu.run_touch_last_login, cu.TOUCH_LAST_LOGIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_matches_expected_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


T0 = dt.datetime(2025, 12, 1, 9, 0)
CHANGE_SCHEMA = ("change_id long, seq long, requested_at timestamp_ntz, kind string, product_id long, "
                 "category string, brand string, product_name string, main_image_url string, "
                 "variants array<struct<sku:string,variant_name:string,description:string,"
                 "store_price:decimal(18,2),quantity:int,image_url:string>>, variant_id long")


def _products(spark):
    return spark.createDataFrame(
        [(1, "Paint", "Acme", "Wall paint white", T0, T0), (2, "Tools", "Bolt", "Hammer", T0, T0)],
        "id long, category string, brand string, product_name string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")


def test_upsert_applies_partial_updates_in_seq_order(spark):
    t = lambda m: T0 + dt.timedelta(minutes=m)
    # made-up catalogue edits for the test
    changes = spark.createDataFrame([
        (10, 2, t(2), "update", 1, None, "", None, None, None, None),
        (11, 1, t(1), "update", 1, "Décor", None, "Old name", None, None, None),
        (12, 3, t(3), "update", 1, None, None, "New name", None, None, None),
        (13, 4, t(4), "update", 2, None, None, None, None, None, None),
        (14, 5, t(5), "update", 99, "X", None, None, None, None, None),
        (15, 6, t(6), "create", None, "Garden", "Leaf", "Rake", None, None, None),
        (16, 7, t(7), "create", None, "Garden", "", "Spade", None, None, None),
    ], CHANGE_SCHEMA)
    out = cc.upsert_products(_products(spark), changes, id_base=100)
    got = {r.change_id: tuple(r)[1:] for r in out.result.collect()}
    after1 = ("Décor", "", "New name")
    assert got[10] == ("update", "updated") + after1
    assert got[11] == ("update", "updated") + after1
    assert got[12] == ("update", "updated") + after1
    assert got[13] == ("update", "unchanged", "Tools", "Bolt", "Hammer")
    assert got[14] == ("update", "not found", None, None, None)
    assert got[15] == ("create", "created", "Garden", "Leaf", "Rake")
    assert got[16] == ("create", "missing field", None, None, None)
    rows = {r.id: r for r in out.tables["products"].collect()}
    assert rows[1].updated_at == t(3) and rows[2].updated_at == T0 and rows[115].created_at == t(6)


def test_replace_variants_skips_incomplete_and_makes_default(spark):
    variants = spark.createDataFrame(
        [(5, 1, "OLD", "old", None, 1.0, 3, None, T0, T0)],
        "id long, product_ref long, sku string, variant_name string, description string, store_price double, "
        "quantity int, image_url string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ).withColumn("store_price", F.col("store_price").cast("decimal(18,2)"))
    v = lambda sku, name, price, qty, img: (sku, name, None, price, qty, img)
    from decimal import Decimal as D
    # made-up catalogue edits for the test
    changes = spark.createDataFrame([
        (20, 1, T0, "update", 1, None, None, None, "main.jpg",
         [v("A", "a", D("2.00"), 1, "a.jpg"), v("", "b", D("1.00"), 1, None), v("C", "c", D("3.00"), 2, None),
          v("D", "d", D("4.00"), 2, None)], None),
        (21, 2, T0, "update", 2, None, None, None, "https://x/image/upload/v1/h.png",
         [v("E", None, D("1.00"), 1, None)], None),
    ], CHANGE_SCHEMA)
    out = cc.replace_variants(_products(spark), variants, changes, id_base=100)
    got = sorted(tuple(r) for r in out.result.collect())
    assert got == [
        (20, 0, "A", "a", D("2.00"), 1, "a.jpg"),
        (20, 2, "C", "c", D("3.00"), 2, "main.jpg"),
        (20, 3, "D", "d", D("4.00"), 2, None),
        (21, -1, "Hammer-2", "Default", D("0.00"), 0, "https://x/image/upload/v1/h.png"),
    ]
    table = out.tables["product_variants"].collect()
    assert 5 not in [r.id for r in table] and len({r.id for r in table}) == len(table) == 4


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_updates_keep_null_fields(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(cu.run_update_user_profiles(spark, base)),
                     rows_of_duckdb(duckdb_over(base), cu.UPDATE_USER_PROFILES_SQL))

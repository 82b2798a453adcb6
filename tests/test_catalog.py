import pytest

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.plans import catalog as c

CASES = [
    (c.run_catalog_listing, c.CATALOG_LISTING_SQL),
    (c.run_catalog_search, c.CATALOG_SEARCH_SQL),
    (c.run_product_detail, c.PRODUCT_DETAIL_SQL),
    (c.run_product_base_details, c.PRODUCT_BASE_DETAILS_SQL),
    (c.run_product_summaries, c.PRODUCT_SUMMARIES_SQL),
    (c.run_variant_search, c.VARIANT_SEARCH_SQL),
    (c.run_variant_by_sku, c.VARIANT_BY_SKU_SQL),
    (c.run_cart_variant_details, c.CART_VARIANT_DETAILS_SQL),
    (c.run_variants_of_product, c.VARIANTS_OF_PRODUCT_SQL),
    (c.run_categories, c.CATEGORIES_SQL),
    (c.run_category_products, c.CATEGORY_PRODUCTS_SQL),
    (c.run_lowest_stock, c.LOWEST_STOCK_SQL),
    (c.run_product_count, c.PRODUCT_COUNT_SQL),
    (c.run_inventory_stats, c.INVENTORY_STATS_SQL),
    (c.run_low_stock_products, c.LOW_STOCK_PRODUCTS_SQL),
    (c.run_out_of_stock_products, c.OUT_OF_STOCK_PRODUCTS_SQL),
    (c.run_catalog_sku_duplicates, c.CATALOG_SKU_DUPLICATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_matches_expected_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


def test_search_is_literal_and_unicode_case_insensitive(spark):
    products = spark.createDataFrame(
        [(1, "Tools", "Ünlü", "Hammer 50%"), (2, "Paint", None, "brush"), (3, "x", "y", "z")],
        "id long, category string, brand string, product_name string"
    ).selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS created_at", "created_at AS updated_at")
    variants = spark.createDataFrame(
        [(10, 3, "AB_C", "oak", 1.5, 2, None)],
        "id long, product_ref long, sku string, variant_name string, store_price double, quantity int, image_url string",
    ).selectExpr("id", "product_ref", "sku", "variant_name", "cast(store_price as decimal(18,2)) store_price",
                 "quantity", "image_url")
    ids = lambda q: sorted(r.product_id for r in c.catalog_search(products, variants, q).collect())
    assert ids("ünlü") == [1]
    assert ids("50%") == [1]
    assert ids("%") == [1]
    assert ids("b_c") == [3]
    assert ids("   ") == [1, 2, 3]
    assert ids("OAK") == [3]

"""Key parameters may be lists; repeated and unknown keys change nothing."""

from tillroll.plans import catalog, orders, sales
from tillroll.sources.tables import read_tables


def test_reports_take_lists_of_keys(spark, sf0001):
    t = read_tables(spark, sf0001)
    ids = sorted(row.id for row in t.products.select("id").limit(3).collect())
    wanted = [*ids, ids[0], -5]
    for report in (catalog.product_detail, catalog.product_base_details, catalog.product_summaries):
        assert sorted(r.product_id for r in report(t.products, t.product_variants, wanted).collect()) == ids
    variants = catalog.variants_of_product(t.product_variants, wanted).collect()
    assert {v.product_ref for v in variants} <= set(ids)
    order = t.shop_orders.where("user_id is not null").first()
    rest = (t.shop_users, t.order_items, t.product_variants, t.products)
    assert [r.id for r in orders.order_detail(t.shop_orders, *rest, [str(order.id), "no such"]).collect()] == [order.id]
    assert order.id in [r.id for r in orders.orders_by_user(t.shop_orders, *rest, [order.user_id]).collect()]


def test_an_empty_list_does_not_restrict_the_sales_listing(spark, sf0001):
    records = read_tables(spark, sf0001).sales_records
    one = records.first()
    assert sales.sales_records_listing(records, [], []).count() == records.count()
    assert [r.id for r in sales.sales_records_listing(records, [one.id, one.id]).collect()] == [one.id]

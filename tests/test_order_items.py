"""Order lines with names: what comes out per order, and how the lines get there."""

from decimal import Decimal

from tillroll.operators.order_items import order_item_summary

ITEMS = "id long, order_id long, product_id long, quantity int, price_at_time decimal(18,2)"
VARIANTS = "id long, product_ref long, variant_name string, image_url string"
PRODUCTS = "id long, product_name string"


def summary_of(spark, lines, variants, products):
    return order_item_summary(spark.createDataFrame([(*line[:4], Decimal(line[4])) for line in lines], ITEMS),
                              spark.createDataFrame(variants, VARIANTS), spark.createDataFrame(products, PRODUCTS))


def test_odd_lines_keep_their_place(spark):
    lines = [(3, 1, 11, 2, "1.50"), (1, 1, 10, 1, "4.00"), (2, 1, 99, 1, "0.25"),       # variant 99 is gone
             (4, 2, 12, 1, "1.00"), (4, 2, 12, 1, "1.00"),                              # a line that comes twice
             (5, 3, 13, None, "7.00"), (6, 3, None, 1, "2.00"),
             (7, None, 10, 1, "9.00"), (8, 4, 14, 1, "3.00")]
    variants = [(10, 1, "red", "r.jpg"), (11, 2, None, None), (12, 3, "", ""), (13, 77, "lost", None),
                (14, 1, "a", None), (14, 1, "a", None), (None, 1, "none", None)]        # variant 14 comes twice
    products = [(1, "Cup"), (2, "Pan"), (3, ""), (None, "Nothing")]
    got = {row.order_id: ([(i.product_id, i.quantity, i.product_name, i.variant_name, i.image_url) for i in row["items"]],
                          row.original_amount, row.purchased_product, row.line_count)
           for row in summary_of(spark, lines, variants, products).collect()}
    assert got == {
        1: ([(10, 1, "Cup", "red", "r.jpg"), (99, 1, None, None, None), (11, 2, "Pan", None, None)], Decimal("7.25"), "Cup, Pan", 3),
        2: ([(12, 1, "", "", "")] * 2, Decimal("2.00"), "", 2),
        3: ([(13, None, None, "lost", None), (None, 1, None, None, None)], Decimal("2.00"), "", 2),
        None: ([(10, 1, "Cup", "red", "r.jpg")], Decimal("9.00"), "Cup", 1),
        4: ([(14, 1, "Cup", "a", None)] * 2, Decimal("6.00"), "Cup, Cup", 2)}


def test_lines_reach_their_order_in_variant_sequence(spark):
    plan = summary_of(spark, [(1, 1, 10, 1, "1.00")], [(10, 1, "red", None)], [(1, "Cup")])._jdf.queryExecution().executedPlan().toString()
    above, dealt_out, below = plan.partition("Exchange hashpartitioning(order_id")
    assert dealt_out and "Aggregate" in above and "Aggregate" not in below

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.functions.columns import is_json_object, parse_contact_json
from tillroll.operators.cart import fold_cart_events
from tillroll.plans import carts, documents
from tillroll.plans.orders import run_orders_enriched
from tillroll.sources.tables import read_table


def test_order_documents_hold_the_enriched_orders(spark, odd, workdir):
    path = os.path.join(workdir, "orders")
    documents.run_export_order_documents(spark, odd).select("document").write.text(path)
    want = [row.asDict(recursive=True) for row in run_orders_enriched(spark, odd).collect()]
    for row in want:
        row["order_date"] = row["order_date"].isoformat(timespec="microseconds")
        del row["id"]
    got = []
    for line in spark.read.text(path).collect():
        doc = json.loads(line.value, parse_float=Decimal)
        assert set(doc) == set(documents.ORDER_DOCUMENT_KEYS)
        got.append({column: doc[key] for key, column in documents.ORDER_DOCUMENT_KEYS.items()})
    plain = lambda rows: sorted(json.dumps(row, default=float, sort_keys=True) for row in rows)
    assert plain(got) == plain(want)


def test_only_one_whole_object_counts_as_json(spark):
    texts = {'{"name": "Jo"}': True, ' {"name": "Jo", "a": [1]}\n': True, '{"name": "Jo"} junk': False, '{"name": "Jo"}, {}': False,
             '{"name": "Jo"}, "b": 2': False, '{"name": "Jo"}] x': False, '{"name": "Jo"}} x': False, '{"name": "Jo"': False,
             "[]": False, "": False, None: False}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = frame.select("t", is_json_object("t"), parse_contact_json("t")["name"]).collect()
    assert {t: ok for t, ok, _ in rows} == texts
    assert {t: name for t, _, name in rows} == {t: "Jo" if ok else None for t, ok in texts.items()}


def test_requests_survive_the_way_through_documents(spark, odd):
    table = read_table(spark, odd, "checkout_requests")
    docs = table.select(F.to_json(F.struct("*"), {"timestampNTZFormat": documents.TIME_FORMAT}).alias("value"))
    want = table.dropDuplicates(["request_id"]).withColumn(
        "pickup_method", F.when(F.col("pickup_method") != "", F.col("pickup_method")).otherwise("processing"))
    outcome = documents.checkout_requests_from_documents(docs)
    assert outcome.result.dtypes == table.dtypes
    assert outcome.tables["quarantine"].isEmpty()
    assert_same_rows(rows_of_spark(outcome.result), rows_of_spark(want))


def test_unreadable_documents_are_set_aside_unchanged(spark):
    # Made-up documents: one good, the others broken in different ways.
    good = '{"request_id": 1, "seq": 2, "items": []}'
    broken = ['{"request_id": 3, "seq": 2', '{"request_id": 4} junk', '{"request_id": "x", "seq": 1}', '{"seq": 5}', "", "7",
              '[{"request_id": 6}]', '{"request_id": 8, "items": [{"quantity": "many"}]}']
    outcome = documents.checkout_requests_from_documents(spark.createDataFrame([(v,) for v in [good, *broken]], "value string"))
    (row,) = outcome.result.collect()
    assert (row.request_id, row.seq, row["items"], row.user_id, row.pickup_method) == (1, 2, [], None, "processing")
    assert sorted(r.value for r in outcome.tables["quarantine"].collect()) == sorted(broken)


def test_abandoned_carts_match_expected_sql(spark, sf001):
    con = duckdb_over(sf001)
    cart = fold_cart_events(read_table(spark, sf001, "cart_events")).toPandas()
    con.register("cart", cart)
    got = rows_of_spark(carts.run_abandoned_carts(spark, sf001))
    assert got
    assert_same_rows(got, rows_of_duckdb(con, carts.ABANDONED_CARTS_SQL))

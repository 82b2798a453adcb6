"""Batch jobs that write their results (``spark-submit`` entry points).

Each job reads table folders, computes its rows with the functions in
``tillroll.plans`` and writes them.  Appending jobs compute only rows the
target lacks (anti join on the key), so rerunning after a completed or an
interrupted run adds nothing twice; snapshot outputs go to new folders.

    spark-submit -m tillroll.jobs daily-sales --orders O --sales S
"""

from __future__ import annotations

import argparse
import json
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cart import fold_cart_events
from tillroll.operators.changes import ChangeResult
from tillroll.plans import (account_replay, catalog_replay, changes_catalog, changes_orders, changes_users, checks, checkout,
                            documents, forecast, history, order_replay)
from tillroll.plans.history import append_new_sales, new_sales_rows
from tillroll.session import build_session, checkpoint_dir, scratch_path
from tillroll.sources.registry import save_missing_models
from tillroll.sources.sinks import append, next_id_base, publish, published, with_fresh_ids, write_new
from tillroll.sources.tables import SCHEMAS, Tables, read_table, read_tables, table_path


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def daily_sales(spark: SparkSession, orders_path: str, sales_path: str, by_month: bool = False) -> int:
    """Append a sales row for every paid order without one; return the count."""
    return append_new_sales(_read(spark, orders_path, "shop_orders"), sales_path, by_month)


def close_month(spark: SparkSession, orders_path: str, history_path: str, as_of, force: bool = False) -> dict:
    """Append the month's new days to the history; flag retraining when any day was added."""
    orders = _read(spark, orders_path, "shop_orders")
    hist = _read(spark, history_path, "historical_sales")
    if not history.month_close_due(as_of, force):
        return {"due": False, "days_added": 0, "retrain": False}
    checkpoint_dir(spark)
    rows = (history.close_month_history(orders, hist, as_of, force)
            .select("date", F.col("actualsales").cast("decimal(18,2)").alias("actualsales")).checkpoint())
    n = rows.count()
    if n:
        append(rows, history_path)
    return {"due": True, "days_added": n, "retrain": n > 0}


def month_end(spark: SparkSession, orders_path: str, sales_path: str, history_path: str, registry: str, out: str,
              as_of="2025-12-31") -> DataFrame:
    """Book missing sales, close the month, retrain the forecast if days were added, and predict; report each stage.

    Every stage publishes its rows under ``out`` before they reach the table
    or the registry, and only what is missing there is added.  Run again
    after a stop, the job takes the rows of finished stages as they are;
    the next month gets an ``out`` of its own.
    """
    orders = _read(spark, orders_path, "shop_orders")

    def stage(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        path = os.path.join(out, name)
        return spark.read.parquet((published(spark, path) or publish(spark, path, {"rows": rows()}))["rows"])

    def append_missing(rows: DataFrame, path: str, table: str, key: str) -> None:
        missing = rows.join(_read(spark, path, table), key, "left_anti").select(rows.columns).checkpoint()
        if not missing.isEmpty():
            append(missing, path)

    checkpoint_dir(spark)
    sales = stage("sales", lambda: new_sales_rows(orders, _read(spark, sales_path, "sales_records")))
    append_missing(sales, sales_path, "sales_records", "order_id")
    days = stage("history", lambda: history.close_month_history(
        orders, _read(spark, history_path, "historical_sales"), as_of).withColumn("actualsales", F.col("actualsales").cast("decimal(18,2)")))
    append_missing(days, history_path, "historical_sales", "date")
    series = forecast.training_input(forecast.history_monthly(_read(spark, history_path, "historical_sales")))
    retrain = series if not days.isEmpty() else series.limit(0)
    models = stage("model", lambda: forecast.train_models(retrain).withColumn("created_at", F.current_timestamp()))
    save_missing_models(spark, models, registry)
    months = stage("forecast", lambda: forecast.revenue_forecast(spark, series, registry))
    amount = lambda rows, column: rows.agg(F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)")).first()[0]
    return spark.createDataFrame(
        [("sales", sales.count(), amount(sales, "amount")), ("history", days.count(), amount(days, "actualsales")),
         ("model", models.count(), None), ("forecast", months.count(), None)],
        "stage string, rows_written bigint, amount decimal(38,2)")


def run_month_end(spark: SparkSession, base: str) -> DataFrame:
    """The month-end run on copies of the tables that it appends to, so that ``base`` stays as it is."""
    work = scratch_path(spark, "month-end")
    sales, days = os.path.join(work, "sales_records"), os.path.join(work, "historical_sales")
    read_table(spark, base, "sales_records").write.parquet(sales)
    read_table(spark, base, "historical_sales").write.parquet(days)
    return month_end(spark, table_path(base, "shop_orders"), sales, days, os.path.join(work, "models"), os.path.join(work, "run"))


def quarantine_issues(spark: SparkSession, base: str, out: str) -> str:
    """Write the order integrity issues as a quarantine table (new folder)."""
    t = {n: read_table(spark, base, n) for n in ("shop_orders", "order_items", "product_variants", "shop_users",
                                                  "sales_records")}
    issues = checks.order_integrity_issues(t["shop_orders"], t["order_items"], t["product_variants"],
                                           t["shop_users"], t["sales_records"])
    return write_new(issues, out)


def write_cart_table(spark: SparkSession, events_path: str, out: str) -> str:
    """Rebuild the cart table from the cart event log into a new folder."""
    return write_new(fold_cart_events(_read(spark, events_path, "cart_events")), out)


def book_checkout(spark: SparkSession, requests_path: str, variants_path: str, orders_path: str, items_path: str,
                  out: str) -> dict[str, str]:
    """Judge a checkout batch and publish its outputs under ``out``.

    These are the new orders, their lines, the variants with reduced stock
    and the rejected requests.  A finished batch is not booked again, so a
    restart after a stop books no request twice.
    """
    done = published(spark, out)
    if done is not None:
        return done
    tables = _booked(spark, *(_read(spark, path, name) for path, name in (
        (requests_path, "checkout_requests"), (variants_path, "product_variants"), (orders_path, "shop_orders"), (items_path, "order_items"))))
    tables.pop("changes")
    return publish(spark, out, tables)


def _booked(spark: SparkSession, requests: DataFrame, variants: DataFrame, orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """What a checkout batch adds to and changes in the tables, its report (``changes``) and the rejected requests."""
    outcome = checkout.checkout_orders(spark, requests, variants)
    new_orders = with_fresh_ids(outcome.tables["new_orders"], next_id_base(orders), "request_id").checkpoint()
    ids = new_orders.select("request_id", F.col("id").alias("order_id"))
    lines = with_fresh_ids(outcome.tables["new_order_items"].join(ids, "request_id"), next_id_base(items), ["request_id", "pos"])
    return {"orders": new_orders.drop("request_id"),
            "order_items": lines.select("id", "order_id", "product_id", "quantity", "price_at_time"),
            "product_variants": outcome.tables["product_variants"], "rejected": outcome.rejected, "changes": outcome.result}


def nightly_run(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Work through the night's account, catalogue, checkout and order batches, book the sales, and report each stage.

    Every stage works on what the earlier ones left and publishes its tables
    under ``out``; run again after a stop, finished stages are taken as they
    are.  The tables as the run leaves them are: ``shop_users`` of accounts,
    ``products`` of catalogue, and ``shop_orders``, ``order_items`` and
    ``product_variants`` of requests.  ``sales`` holds the rows to append to
    the sales table.  Order requests mean orders from before the run only.
    """
    t = read_tables(spark, base)

    def stage(name: str, run: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        path = os.path.join(out, name)
        written = published(spark, path) or publish(spark, path, run())
        return {table: spark.read.parquet(folder) for table, folder in written.items()}

    def with_tonight(outcome: ChangeResult) -> dict[str, DataFrame]:
        tables = _all_tables(outcome)
        return tables | {"shop_orders": tables["shop_orders"].unionByName(booked["orders"]),
                         "order_items": tables["order_items"].unionByName(booked["order_items"])}

    accounts = stage("accounts", lambda: _all_tables(account_replay.replay_account_changes(t.shop_users, t.user_changes)))
    catalogue = stage("catalogue", lambda: _all_tables(catalog_replay.replay_catalog_changes(t.products, t.product_variants, t.catalog_changes)))
    booked = stage("checkout", lambda: _booked(spark, t.checkout_requests, catalogue["product_variants"], t.shop_orders, t.order_items))
    requests = stage("requests", lambda: with_tonight(order_replay.replay_order_requests(
        t.shop_orders, t.order_items, booked["product_variants"], t.order_requests)))
    sales = stage("sales", lambda: {"sales_records": new_sales_rows(requests["shop_orders"], t.sales_records)})["sales_records"]

    def row(name: str, report: DataFrame, applied, amount) -> DataFrame:
        return report.agg(F.lit(name).alias("stage"), F.count_if(applied).alias("applied"), F.count_if(~applied).alias("rejected"),
                          amount.cast("decimal(38,2)").alias("amount"))
    worked = F.col("outcome") == "applied"
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    rows = [row("accounts", accounts["changes"], worked, F.lit(None)), row("catalogue", catalogue["changes"], worked, F.lit(None)),
            row("checkout", booked["changes"], F.col("accepted"), total("total_amount")), row("requests", requests["changes"], worked, F.lit(None)),
            row("sales", sales, F.lit(True), total("amount"))]
    return reduce(DataFrame.union, rows)


def run_nightly(spark: SparkSession, base: str) -> DataFrame:
    return nightly_run(spark, base, scratch_path(spark, "nightly"))


def _all_tables(outcome: ChangeResult) -> dict[str, DataFrame]:
    """New tables, the report (``changes``) and the rejects of a batch."""
    tables = {**outcome.tables, "changes": outcome.result}
    return tables if outcome.rejected is None else {**tables, "rejected": outcome.rejected}


def _replaced_variants(t: Tables) -> ChangeResult:
    id_base = next_id_base(t.products)
    upserted = changes_catalog.upsert_products(t.products, t.catalog_changes, id_base).tables["products"]
    return changes_catalog.replace_variants(t.products, t.product_variants, t.catalog_changes, id_base,
                                            upserted.select("id", "product_name"))


CHANGE_BATCHES: dict[str, Callable[[Tables], ChangeResult]] = {
    "order-status": lambda t: changes_orders.order_status_changes(t.shop_orders, t.order_requests),
    "cancel-orders": lambda t: changes_orders.cancel_orders(t.shop_orders, t.order_items, t.product_variants, t.order_requests),
    "delete-orders": lambda t: changes_orders.delete_orders(t.shop_orders, t.order_items, t.product_variants, t.order_requests),
    "apply-discounts": lambda t: changes_orders.apply_discounts(t.shop_orders, t.order_requests),
    "remove-discounts": lambda t: changes_orders.remove_discounts(t.shop_orders, t.order_items, t.order_requests),
    "replay-order-requests": lambda t: order_replay.replay_order_requests(t.shop_orders, t.order_items, t.product_variants,
                                                                          t.order_requests),
    "upsert-products": lambda t: changes_catalog.upsert_products(t.products, t.catalog_changes, next_id_base(t.products)),
    "replace-variants": _replaced_variants,
    "delete-products": lambda t: changes_catalog.delete_products(t.products, t.product_variants, t.catalog_changes),
    "clear-variant-images": lambda t: changes_catalog.clear_variant_images(t.product_variants, t.catalog_changes),
    "register-users": lambda t: changes_users.register_users(t.shop_users, t.user_changes),
    "update-user-profiles": lambda t: changes_users.update_user_profiles(t.shop_users, t.user_changes),
    "apply-role-changes": lambda t: changes_users.apply_role_changes(t.shop_users, t.user_changes),
    "delete-users": lambda t: changes_users.delete_users(t.shop_users, t.user_changes),
    "touch-last-login": lambda t: changes_users.touch_last_login(t.shop_users, t.user_changes),
    "replay-account-changes": lambda t: account_replay.replay_account_changes(t.shop_users, t.user_changes),
    "replay-catalog-changes": lambda t: catalog_replay.replay_catalog_changes(t.products, t.product_variants, t.catalog_changes),
    "user-conflicts": lambda t: ChangeResult(changes_users.user_conflicts(t.shop_users, t.user_changes)),
}


def apply_changes(spark: SparkSession, batch: str, base: str, out: str) -> dict[str, str]:
    """Apply one batch of change requests and publish the new tables, the report of changes and the rejects."""
    done = published(spark, out)
    if done is not None:
        return done
    return publish(spark, out, _all_tables(CHANGE_BATCHES[batch](read_tables(spark, base))))


def load_checkout_documents(spark: SparkSession, documents_path: str, out: str) -> dict[str, str]:
    """Publish the typed requests of JSON documents (one per line) for the checkout job, and the unreadable ones as they came."""
    return publish(spark, out, documents.checkout_requests_from_documents(spark.read.text(documents_path)).tables)


def export_order_documents(spark: SparkSession, base: str, out: str) -> None:
    """Write every order as a JSON document, one per line."""
    documents.run_export_order_documents(spark, base).select("document").write.text(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("daily-sales")
    p.add_argument("--orders", required=True)
    p.add_argument("--sales", required=True)
    p.add_argument("--by-month", action="store_true", help="the sales table has one folder per month")
    p = sub.add_parser("close-month")
    p.add_argument("--orders", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--force", action="store_true")
    p = sub.add_parser("month-end")
    for name in ("orders", "sales", "history", "registry", "out", "as-of"):
        p.add_argument(f"--{name}", required=True)
    p = sub.add_parser("nightly")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("quarantine")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("carts")
    p.add_argument("--events", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("checkout")
    for name in ("requests", "variants", "orders", "items", "out"):
        p.add_argument(f"--{name}", required=True)
    p = sub.add_parser("load-checkout-documents")
    p.add_argument("--documents", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("export-order-documents")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("apply-changes")
    p.add_argument("batch", choices=sorted(CHANGE_BATCHES))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session(f"tillroll-{args.job}")
    if args.job == "daily-sales":
        print(json.dumps({"written": daily_sales(spark, args.orders, args.sales, args.by_month)}))
    elif args.job == "close-month":
        print(json.dumps(close_month(spark, args.orders, args.history, args.as_of, args.force)))
    elif args.job == "month-end":
        month_end(spark, args.orders, args.sales, args.history, args.registry, args.out, args.as_of).show()
    elif args.job == "nightly":
        nightly_run(spark, args.tables, args.out).show()
    elif args.job == "quarantine":
        print(quarantine_issues(spark, args.tables, args.out))
    elif args.job == "carts":
        print(write_cart_table(spark, args.events, args.out))
    elif args.job == "checkout":
        print(json.dumps(book_checkout(spark, args.requests, args.variants, args.orders, args.items, args.out)))
    elif args.job == "load-checkout-documents":
        print(json.dumps(load_checkout_documents(spark, args.documents, args.out)))
    elif args.job == "export-order-documents":
        export_order_documents(spark, args.tables, args.out)
    elif args.job == "apply-changes":
        print(json.dumps(apply_changes(spark, args.batch, args.tables, args.out)))


if __name__ == "__main__":
    main()

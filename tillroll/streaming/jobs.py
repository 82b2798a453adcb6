"""Structured Streaming forms of the roll-up jobs, cart state and order status.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint folder.  Paid orders are appended to the sales table itself.
The other jobs write each micro-batch into its own ``batch_id=<n>`` folder of the sink with a dynamic partition overwrite,
so a micro-batch replayed after a failure replaces its own output
instead of adding to it.  The current table is read from the sink by
taking, per key, the row of the latest batch (``latest_rows``).  Every
SNAPSHOT_EVERY batches the current table is written beside the sink, and
readers then open that snapshot and the batches after it only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.domain import DAILY_SALES_STATUSES_LOWER, MONTH_CLOSE_STATUSES, VALID_ORDER_STATUSES
from tillroll.operators.refs import resolve_order_refs
from tillroll.plans.history import SALES_COLUMNS, append_new_sales
from tillroll.session import scratch_path
from tillroll.sources.sinks import latest_snapshot, publish, snapshot_path, write_new
from tillroll.sources.tables import SCHEMAS, path_kind, read_table, table_path
from tillroll.streaming.cart_state import CART_LINE_SCHEMA, changed_lines

SNAPSHOT_EVERY = 100
REVENUE_SCHEMA = "day date, revenue decimal(28,2), order_count bigint"
STATUS_SCHEMA = "order_id bigint, target string, status string, seq bigint"


def table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A shop table folder read as a stream of its Parquet files, in file order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for path in (table_path(base, name), os.path.join(base, name)):
        if path_kind(spark, path) == "folder":
            return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _batch_writer(sink: str, schema: str, current, transform=None):
    """Writes each batch to ``sink``; ``current`` reduces the sink's rows to those that still count."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        (out.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            spark = batch.sparkSession
            rows = current(sink_rows(spark, sink, schema)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            publish(spark, snapshot_path(sink, batch_id), {"rows": rows})
    return write


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def sink_rows(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The last snapshot of a sink and the batches since; a stream without output leaves an empty table."""
    schema = f"{schema}, batch_id bigint"
    if path_kind(spark, sink) is None:
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(schema).parquet(sink)
    version, snapshot = latest_snapshot(spark, sink)
    if snapshot is None:
        return batches
    return spark.read.schema(schema).parquet(snapshot["rows"]).unionByName(batches.where(F.col("batch_id") > version))


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of a sink written by the latest micro-batch."""
    values = F.struct(*[name for name in rows.columns if name not in (*keys, "batch_id")])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("_latest")).select(*keys, "_latest.*")


def latest_revenue(rows: DataFrame) -> DataFrame:
    return latest_rows(rows, ["day"])


def latest_lines(rows: DataFrame) -> DataFrame:
    """Cart lines, and what later events can need of them, as the latest batch that changed them left them."""
    return latest_rows(rows, ["user_id", "product_id"]).where("size(events) > 0")


# ------------------------------------------------------------ paid orders

def paid_orders_to_sales(spark: SparkSession, orders: DataFrame, sales_path: str, log: str, checkpoint: str, once: bool = True):
    """Each paid order of the stream becomes one row of the sales table at ``sales_path``, never twice.

    A batch books only orders that the table lacks at that moment, so the
    stream and the daily job can take turns on one table and no state is
    kept for orders seen.  Batches that are done are noted under ``log``; a
    batch that is run again after that appends nothing, even if its sales
    were removed since.
    """
    def book(batch: DataFrame, batch_id: int) -> None:
        done = os.path.join(log, f"batch-{batch_id}")
        if path_kind(batch.sparkSession, done) is None:
            count = append_new_sales(batch.dropDuplicates(["id"]), sales_path)
            write_new(batch.sparkSession.createDataFrame([(count,)], "rows_written bigint").coalesce(1), done)

    paid = orders.where(F.lower(F.col("payment_status")).isin(*DAILY_SALES_STATUSES_LOWER))
    return _run(paid.writeStream.foreachBatch(book), checkpoint, once)


def run_stream_paid_orders_to_sales(spark: SparkSession, base: str) -> DataFrame:
    """The sales that the stream adds to a copy of the sales table, so that ``base`` stays as it is."""
    work = scratch_path(spark, "paid-sales")
    sales_path, log, checkpoint = (os.path.join(work, name) for name in ("sales_records", "log", "checkpoint"))
    before = read_table(spark, base, "sales_records")
    before.write.parquet(sales_path)
    paid_orders_to_sales(spark, table_stream(spark, base, "shop_orders"), sales_path, log, checkpoint)
    added = spark.read.schema(SCHEMAS["sales_records"]).parquet(sales_path)
    return added.join(before.select("id"), "id", "left_anti").select(*SALES_COLUMNS)


# ---------------------------------------------------------- daily revenue

def daily_revenue(spark: SparkSession, orders: DataFrame, sink: str, checkpoint: str, once: bool = True):
    """Revenue and order count per calendar day of creation of paid orders.

    Orders count however late they arrive, so no day is ever closed; the
    state is one row per day.  Each batch writes the days it changed, and
    the sink's latest row of a day is that day's total.
    """
    per_day = (orders.where(F.col("payment_status").isin(*MONTH_CLOSE_STATUSES))
               .groupBy(F.to_date("created_at").alias("day"))
               .agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("order_count")))
    return _run(per_day.writeStream.outputMode("update").foreachBatch(_batch_writer(sink, REVENUE_SCHEMA, latest_revenue)),
                checkpoint, once)


def run_stream_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = scratch_path(spark, "daily-revenue"), scratch_path(spark, "daily-revenue-ckpt")
    daily_revenue(spark, table_stream(spark, base, "shop_orders"), sink, ckpt)
    return latest_revenue(sink_rows(spark, sink, REVENUE_SCHEMA)).orderBy("day")


# -------------------------------------------------------------- cart state

def cart_state(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str, once: bool = True):
    """Keep every user's cart current; late and repeated events take their
    place by (ts, event_id).  The sink holds the state (``cart_state``): a
    batch reads the lines of its users there and writes those that it changed."""
    def changed(batch: DataFrame) -> DataFrame:
        return changed_lines(batch, latest_lines(sink_rows(batch.sparkSession, sink, CART_LINE_SCHEMA)))
    return _run(events.writeStream.foreachBatch(_batch_writer(sink, CART_LINE_SCHEMA, latest_lines, changed)), checkpoint, once)


def current_carts(spark: SparkSession, sink: str) -> DataFrame:
    """Every user's cart lines now."""
    return latest_lines(sink_rows(spark, sink, CART_LINE_SCHEMA)).where("quantity > 0").drop("events")


def run_stream_cart_state(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = scratch_path(spark, "cart-state"), scratch_path(spark, "cart-state-ckpt")
    cart_state(spark, table_stream(spark, base, "cart_events"), sink, ckpt)
    return current_carts(spark, sink)


# ------------------------------------------------------------ order status

def order_status(spark: SparkSession, requests: DataFrame, orders: DataFrame, sink: str, checkpoint: str,
                 once: bool = True):
    """Latest valid status per (order, target column) of each micro-batch of status requests."""
    valid = requests.where((F.col("kind") == "status") & F.col("status").isin(*VALID_ORDER_STATUSES))
    target = F.when(F.col("field") == "pickupStatus", F.lit("pickup_status")).otherwise(F.lit("payment_status"))

    def latest(batch: DataFrame) -> DataFrame:
        resolved = resolve_order_refs(batch, orders).where(F.col("order_id").isNotNull())
        return latest_status(resolved.withColumn("target", target))
    return _run(valid.writeStream.foreachBatch(_batch_writer(sink, STATUS_SCHEMA, latest_status, latest)), checkpoint, once)


def latest_status(rows: DataFrame) -> DataFrame:
    """Per order and target column the status with the highest seq."""
    return rows.groupBy("order_id", "target").agg(F.max_by("status", "seq").alias("status"), F.max("seq").alias("seq"))


def run_stream_order_status(spark: SparkSession, base: str) -> DataFrame:
    sink, ckpt = scratch_path(spark, "order-status"), scratch_path(spark, "order-status-ckpt")
    order_status(spark, table_stream(spark, base, "order_requests"), read_table(spark, base, "shop_orders"), sink, ckpt)
    return latest_status(sink_rows(spark, sink, STATUS_SCHEMA))


STREAM_PAID_ORDERS_TO_SALES_SQL = """
SELECT id AS order_id, updated_at AS date, total_amount AS amount, order_number, user_id, payment_method,
       'completed' AS status
FROM (SELECT DISTINCT ON (id) * FROM shop_orders)
WHERE lower(payment_status) IN ('paid', 'paid (discounted)')
  AND id NOT IN (SELECT order_id FROM sales_records)
"""

STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS day, sum(total_amount)::DECIMAL(28,2) AS revenue, count(*) AS order_count
FROM shop_orders WHERE payment_status IN ('Paid', 'Paid (Discounted)') GROUP BY 1 ORDER BY 1
"""

STREAM_ORDER_STATUS_SQL = """
WITH nums AS (SELECT order_number, count(*) AS n, min(id) AS nid FROM shop_orders GROUP BY 1),
r AS (SELECT q.*, CASE WHEN regexp_full_match(q.order_ref, '[0-9]+') THEN o.id
                       ELSE CASE WHEN nm.n = 1 THEN nm.nid END END AS order_id
      FROM order_requests q
      LEFT JOIN shop_orders o ON regexp_full_match(q.order_ref, '[0-9]+') AND o.id = TRY_CAST(q.order_ref AS BIGINT)
      LEFT JOIN nums nm ON NOT regexp_full_match(q.order_ref, '[0-9]+') AND nm.order_number = q.order_ref
      WHERE q.kind = 'status' AND q.status IN ('Paid', 'Processing', 'Cancelled', 'Preparing', 'On Delivery',
            'Claimed', 'Refunded', 'Paid (Discounted)', 'Discounted'))
SELECT order_id, CASE WHEN field = 'pickupStatus' THEN 'pickup_status' ELSE 'payment_status' END AS target,
       arg_max(status, seq) AS status, max(seq) AS seq
FROM r WHERE order_id IS NOT NULL GROUP BY 1, 2
"""

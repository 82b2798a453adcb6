"""Checkout job: price a batch of order placements against variant stock.

Requests are judged one at a time in ``seq`` order against the stock
left by earlier *accepted* requests.  Acceptance of one request depends
on the acceptance of earlier ones that share a variant, which looks
sequential, but it can be settled in a few rounds:

A round walks through the requests of each variant in order and keeps the
least and the most stock that the variant can have at that moment.  A line
that fits the least stock fits; one that exceeds the most stock fails, and
its request with it.  Where a request hangs on this variant alone, both
bounds follow what it does in either case, so they meet again soon after an
open request.  Other requests wait until a later round knows how their
lines on other variants went.  The answer is exactly that of the sequential
replay.

Variants with enough stock for everyone turn nobody away and are settled
before the rounds.  The other lines are cut into blocks of equal size,
sorted by variant and sequence, and each block is walked through by one
task that holds two numbers.  A best-selling variant fills several blocks;
each starts from the stock that the one before ended with in the last round.

A line without quantity makes its request invalid.  A variant without
quantity has no stock.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import parse_contact_json
from tillroll.operators.changes import ChangeResult, add_to_column
from tillroll.operators.dedupe import once_per
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_tables

INVALID = "invalid request"
MISSING_GUEST = "missing guest info"
NO_VARIANT = "no variant"
NO_STOCK = "insufficient stock"
NEW_ORDER_STATUS = "Processing"

# Whether a line fits the stock left for it.
OPEN, YES, NO = 0, 1, 2
UNKNOWN = 1 << 60       # beyond any stock
BLOCK_LINES = 100_000   # lines that one task walks through in a round
LINE = ["block", "variant_id", "seq", "request_id", "d", "qmax", "stock0"]
WALKED = ["block", "variant_id", "d", "qmax", "stock0", "fits", "refused", "waiting"]
WALK_SCHEMA = ("block int, variant_id bigint, seq bigint, request_id bigint, d bigint, qmax bigint, stock0 bigint,"
               " fits int, least bigint, most bigint")

log = logging.getLogger(__name__)


def _lines_with_variants(reqs: DataFrame, variants: DataFrame) -> DataFrame:
    """One row per request line with its variant (lowest id per SKU) or nulls."""
    by_sku = (variants.where(F.col("sku").isNotNull()).groupBy("sku")
              .agg(F.min_by(F.struct("id", "store_price", "quantity"), F.col("id")).alias("v")))
    lines = reqs.select("request_id", "seq", F.posexplode("items").alias("pos", "item")).select(
        "request_id", "seq", "pos", F.col("item.sku").alias("sku"), F.col("item.quantity").alias("q"))
    return lines.join(by_sku, "sku", "left").select(
        "request_id", "seq", "pos", "sku", "q", F.col("v.id").alias("variant_id"),
        F.col("v.store_price").alias("store_price"), F.coalesce("v.quantity", F.lit(0)).alias("stock0"))


def _static_problems(reqs: DataFrame, lines: DataFrame) -> DataFrame:
    """Checks that do not depend on other requests, first failing wins."""
    guest = parse_contact_json("customer_info")
    blank = lambda c: c.isNull() | (c == "")
    guest_bad = F.col("user_id").isNull() & (blank(guest["name"]) | blank(guest["email"]) | blank(guest["phone"]))
    per_req = lines.groupBy("request_id").agg(F.max(F.col("variant_id").isNull().cast("int")).alias("missing"))
    joined = reqs.join(per_req, "request_id", "left")
    unclear = F.exists("items", lambda item: item["quantity"].isNull())
    problem = (F.when(F.col("items").isNull() | (F.size("items") == 0) | unclear | F.col("payment_method").isNull(),
                      F.lit(INVALID))
               .when(guest_bad, F.lit(MISSING_GUEST))
               .when(F.col("missing") == 1, F.lit(NO_VARIANT)))
    return joined.select("request_id", "seq", problem.alias("problem"))


def _walk(starts: dict[int, tuple]):
    """Judge the lines of blocks in order; ``starts`` has the variant and its stock bounds that each block takes over."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, least, most = None, 0, 0
        for batch in batches:
            judged = []
            for block, variant, d, qmax, stock, fits, refused, waiting in zip(*(batch[c].tolist() for c in WALKED)):
                if place != (block, variant):
                    place = block, variant
                    before, *bounds = starts.get(block, (None,))
                    least, most = bounds if before == variant else (stock, stock)
                if not refused:
                    fits = YES if fits == YES or qmax <= least else NO if qmax > most else OPEN
                    if fits == YES and not waiting:
                        least, most = max(least, qmax) - d, most - d
                    elif fits != NO:    # accepted with qmax units or more in stock, or else left out
                        left_out = most if waiting else qmax - 1
                        least, most = min(least, max(least, qmax) - d), max(left_out, most - d)
                judged.append((fits, least, most))
            yield pd.concat([batch[LINE].reset_index(drop=True), pd.DataFrame(judged, columns=["fits", "least", "most"])], axis=1)
    return walk


def _settle_stock(spark: SparkSession, demand: DataFrame) -> DataFrame:
    """Accept or reject eligible requests in sequence semantics.

    ``demand`` has one row per (request, variant): request_id, seq,
    variant_id, d (units of the request on the variant), qmax (its
    largest single line) and stock0.  Returns request_id, accepted.
    """
    demand = demand.checkpoint()
    everyone = F.sum(F.greatest("d", "qmax", F.lit(0)))
    scarce = demand.groupBy("variant_id").agg((F.max("stock0") < everyone).alias("scarce")).where("scarce").select("variant_id")
    contested = demand.join(scarce, "variant_id", "left_semi").checkpoint()
    blocks = 1 + contested.count() // BLOCK_LINES
    order = ("variant_id", "seq", "request_id")
    lines = contested.repartitionByRange(blocks, *order).select(
        F.spark_partition_id().alias("block"), *[F.col(c).cast("bigint") for c in (*order, "d", "qmax", "stock0")],
        F.lit(OPEN).alias("fits"), F.lit(-UNKNOWN).alias("least"), F.lit(UNKNOWN).alias("most"))
    request, rounds, before = Window.partitionBy("request_id"), 0, None
    while True:
        is_open = F.col("fits") == OPEN
        lines = lines.withColumns({
            "refused": F.max(F.col("fits") == NO).over(request),
            "waiting": F.count_if(is_open).over(request) > is_open.cast("int")}).checkpoint()
        ends = sorted(lines.groupBy("block").agg(
            F.count_if(is_open & ~F.col("refused")).alias("left"),
            F.max_by(F.struct("variant_id", "least", "most"), F.struct(*order)).alias("end")).collect())
        left = sum(end.left for end in ends)
        log.info("stock round %d: %d lines undecided", rounds, left)
        if not left:
            break
        if ends == before:      # cannot be: the earliest undecided request is always decided
            raise RuntimeError(f"{left} lines of checkout requests cannot be decided")
        before, rounds = ends, rounds + 1
        starts = {following.block: tuple(end.end) for end, following in zip(ends, ends[1:])}
        lines = (lines.repartition(blocks, "block").sortWithinPartitions("block", *order)
                 .mapInPandas(_walk(starts), WALK_SCHEMA))
    refused = lines.where("refused").select("request_id", F.lit(False).alias("accepted")).distinct()
    return (demand.select("request_id").distinct().join(refused, "request_id", "left")
            .select("request_id", F.coalesce("accepted", F.lit(True)).alias("accepted")))


def checkout_orders(spark: SparkSession, requests: DataFrame, variants: DataFrame) -> ChangeResult:
    """Judge a batch of order placements; book accepted ones.

    ``result``: request_id, accepted, reason, total_amount, line_count
    (the last two for accepted requests).  ``tables``: new orders, their
    lines, and variants with reduced stock.  ``rejected``: request_id,
    reason.
    """
    checkpoint_dir(spark)
    reqs = once_per(requests, "request_id").checkpoint()
    lines = _lines_with_variants(reqs, variants).checkpoint()
    static = _static_problems(reqs, lines)
    eligible = static.where(F.col("problem").isNull()).select("request_id")
    el_lines = lines.join(eligible, "request_id", "left_semi")
    demand = el_lines.groupBy("request_id", "seq", "variant_id").agg(
        F.sum("q").alias("d"), F.max("q").alias("qmax"), F.first("stock0").alias("stock0"))
    settled = _settle_stock(spark, demand)
    totals = el_lines.groupBy("request_id").agg(
        F.sum(F.col("store_price") * F.col("q")).cast("decimal(28,2)").alias("total_amount"),
        F.count(F.lit(1)).cast("int").alias("line_count"))
    judged = (static.join(settled, "request_id", "left").join(totals, "request_id", "left")
              .withColumn("reason", F.coalesce(F.col("problem"),
                                               F.when(~F.col("accepted"), F.lit(NO_STOCK))))
              .withColumn("accepted", F.col("reason").isNull())).checkpoint()
    result = judged.select("request_id", "accepted", "reason",
                           F.when(F.col("accepted"), F.col("total_amount")).alias("total_amount"),
                           F.when(F.col("accepted"), F.col("line_count")).alias("line_count"))
    ok = result.where(F.col("accepted")).select("request_id", "total_amount")
    booked = reqs.join(ok, "request_id")
    suffix = F.lpad(F.pmod(F.xxhash64("request_id"), F.lit(10000)).cast("string"), 4, "0")
    new_orders = booked.select(
        "request_id", F.concat(F.date_format("received_at", "ddMMyyyy"), F.lit("-"), suffix).alias("order_number"),
        "user_id", F.col("total_amount").cast("decimal(18,2)").alias("total_amount"), "payment_method",
        "pickup_method", "purpose", F.lit(NEW_ORDER_STATUS).alias("payment_status"),
        F.lit(NEW_ORDER_STATUS).alias("pickup_status"),
        F.when(F.col("user_id").isNull(), F.col("customer_info")).alias("guest_info"),
        F.when(F.col("user_id").isNull(), F.col("company_name")).alias("company_name"),
        F.lit(None).cast("decimal(10,2)").alias("discount_amount"), F.lit(None).cast("string").alias("discount_reason"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    new_lines = (lines.join(ok.select("request_id"), "request_id", "left_semi")
                 .select("request_id", "pos", F.col("variant_id").alias("product_id"),
                         F.col("q").alias("quantity"), F.col("store_price").alias("price_at_time")))
    taken = new_lines.groupBy(F.col("product_id").alias("id")).agg((-F.sum("quantity")).alias("delta"))
    tables = {"new_orders": new_orders, "new_order_items": new_lines,
              "product_variants": add_to_column(variants, taken, "id", "quantity", "delta")}
    rejected = result.where(~F.col("accepted")).select("request_id", "reason")
    return ChangeResult(result, tables, rejected)


def run_checkout_orders(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return checkout_orders(spark, t.checkout_requests, t.product_variants).result

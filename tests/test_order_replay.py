from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tillroll.plans.order_replay import replay_order_requests, run_replay_order_requests
from tillroll.sources.tables import SCHEMAS, read_tables
from tests.oracle import normalise

STATUSES = {"Paid", "Processing", "Cancelled", "Preparing", "On Delivery", "Claimed", "Refunded", "Paid (Discounted)", "Discounted"}


def one_by_one(t):
    """The shop's way: one request after the other against live rows."""
    orders = {o.id: o.asDict() for o in t.shop_orders.collect()}
    by_number, lines, log, returned = defaultdict(list), defaultdict(list), {}, Counter()
    for o in orders.values():
        by_number[o["order_number"]].append(o["id"])
    for line in t.order_items.collect():
        lines[line.order_id].append(line)
    for r in sorted({r.request_id: r for r in t.order_requests.collect()}.values(), key=lambda r: (r.seq, r.request_id)):
        ref = r.order_ref
        found = [int(ref)] if ref.isascii() and ref.isdigit() else by_number[ref]
        if len(found) != 1 or found[0] not in orders:
            log[r.request_id] = (None, "ambiguous" if len(found) > 1 else "not found", None, None, None, None)
            continue
        o, staff = orders[found[0]], r.actor_role in ("admin", "SUPER_ADMIN", "warehouse")
        outcome = "applied"
        if r.kind == "status":
            if r.status in STATUSES:
                o["pickup_status" if r.field == "pickupStatus" else "payment_status"] = r.status
            else:
                outcome = "invalid status"
        elif r.kind == "cancel":
            if r.actor_role != "admin" and (o["user_id"] is None or o["user_id"] != r.actor_user_id):
                outcome = "not allowed"
            elif o["payment_status"] in ("Cancelled", "Claimed"):
                outcome = "already final"
            else:
                o["payment_status"] = o["pickup_status"] = "Cancelled"
        elif r.kind == "delete":
            outcome = "applied" if r.actor_role in ("admin", "SUPER_ADMIN", "accountant") else "not allowed"
        elif r.kind == "discount":
            amount = r.discount_amount
            outcome = ("not allowed" if not staff else "invalid amount" if amount is None or amount <= 0
                       else "too large" if amount >= o["total_amount"] else "applied")
            if outcome == "applied":
                o["total_amount"] -= amount
                o["discount_amount"] = amount
        elif r.kind == "remove_discount":
            outcome = "not allowed" if not staff else "applied" if o["discount_amount"] else "no discount"
            if outcome == "applied":
                o["total_amount"], o["discount_amount"] = sum(x.price_at_time * x.quantity for x in lines[o["id"]]), 0
        else:
            outcome = "unknown kind"
        log[r.request_id] = (o["id"], outcome, o["payment_status"], o["pickup_status"], o["total_amount"], o["discount_amount"])
        if outcome == "applied" and r.kind in ("cancel", "delete"):
            for x in lines[o["id"]]:
                returned[x.product_id] += x.quantity
        if outcome == "applied" and r.kind == "delete":
            log[r.request_id] = (o["id"], outcome, None, None, None, None)
            del orders[o["id"]]
    return log, orders, returned


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_working_through_the_requests_one_by_one(spark, request, folder):
    base = request.getfixturevalue(folder)
    want, _, _ = one_by_one(read_tables(spark, base))
    got = {row.request_id: tuple(normalise(v) for v in row[1:]) for row in run_replay_order_requests(spark, base).collect()}
    assert got == {k: tuple(normalise(v) for v in row) for k, row in want.items()}


def test_tables_are_as_the_last_request_left_them(spark, sf0001):
    t = read_tables(spark, sf0001)
    _, orders, returned = one_by_one(t)
    tables = replay_order_requests(t.shop_orders, t.order_items, t.product_variants, t.order_requests).tables
    state = lambda o: tuple(normalise(o[c]) for c in ("payment_status", "pickup_status", "total_amount", "discount_amount"))
    left = tables["shop_orders"]
    assert left.schema.names == t.shop_orders.schema.names
    assert {o.id: state(o) for o in left.collect()} == {k: state(o) for k, o in orders.items()}
    deleted = {o.id for o in t.shop_orders.select("id").collect()} - set(orders)
    assert {x.id for x in tables["order_items"].collect()} == {x.id for x in t.order_items.collect() if x.order_id not in deleted}
    before = {v.id: v.quantity for v in t.product_variants.collect()}
    assert {v.id: v.quantity - before[v.id] for v in tables["product_variants"].collect()} == {v: returned[v] for v in before}


def test_few_requests_leave_orders_and_lines_in_place(spark, capsys):
    """Each order is cancelled by its id, then its pickup is set by its number; large tables are not shuffled for that."""
    def table(name, rows):
        return spark.createDataFrame([tuple(row.get(field) for field in SCHEMAS[name].names) for row in rows], SCHEMAS[name])
    at, ids = datetime(2025, 12, 1), range(1, 41)
    orders = table("shop_orders", [{"id": i, "order_number": f"n{i}", "payment_status": "Paid", "created_at": at, "updated_at": at} for i in ids])
    items = table("order_items", [{"id": i, "order_id": i, "product_id": 1, "quantity": 2} for i in ids])
    asked = {"requested_at": at, "actor_user_id": 1, "actor_role": "admin"}
    requests = table("order_requests", [
        *[asked | {"request_id": i, "seq": i, "kind": "cancel", "order_ref": str(i)} for i in ids],
        *[asked | {"request_id": 100 + i, "seq": 100 + i, "kind": "status", "field": "pickupStatus", "status": "Paid", "order_ref": f"n{i}"} for i in ids]])
    size = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}
    before = {key: spark.conf.get(key, None) for key in size}
    try:
        for key, value in size.items():     # as with tables too large to broadcast
            spark.conf.set(key, value)
        done = replay_order_requests(orders, items, table("product_variants", [{"id": 1, "quantity": 0}]), requests)
        assert {(o.payment_status, o.pickup_status) for o in done.tables["shop_orders"].collect()} == {("Cancelled", "Paid")}
        assert [v.quantity for v in done.tables["product_variants"].collect()] == [80]
        capsys.readouterr()
        for name in ("shop_orders", "order_items"):
            done.tables[name].explain()
        plans = capsys.readouterr().out
        assert "BroadcastHashJoin" in plans and "hashpartitioning" not in plans
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

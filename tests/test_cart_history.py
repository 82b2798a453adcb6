"""Cart history against a replay of the log up to the end of every day."""

import datetime as dt
import random

import pytest

from tillroll.operators.cart import replay_in_order
from tillroll.plans.cart_history import days_seen, history_of, summarise_days, update_cart_history
from tillroll.sources.tables import read_table


def history_by_replay(rows):
    days = [row[1].date() for row in rows]
    day, found = min(days), []
    while day <= max(days):
        cart = replay_in_order([row for row in rows if row[1].date() <= day])
        found.append((day, len({user for user, _ in cart}), len(cart), sum(cart.values())))
        day += dt.timedelta(days=1)
    return found


def made_up_events(seed, count):
    """Few users and products over two weeks, so that every rule meets every other; some events come late or twice."""
    rng, start = random.Random(seed), dt.datetime(2025, 1, 1)
    rows = []
    for event_id in range(count):
        ts = start + dt.timedelta(hours=rng.randrange(24 * 14) // 5 * 5)
        late = dt.timedelta(hours=rng.choice([0, 0, 0, 30, 100]))
        op = rng.choices(["add", "set", "remove", "clear", "update"], [6, 5, 2, 1, 1])[0]
        rows.append((event_id, ts, ts + late, rng.randrange(4), rng.randrange(3), op, rng.choice([None, 0, 1, 2, 3])))
    return rows + rows[:count // 10]


SCHEMA = "event_id long, ts timestamp_ntz, received_at timestamp_ntz, user_id long, product_id long, op string, quantity int"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_equals_a_replay_of_every_day(spark, seed):
    rows = made_up_events(seed, 150)
    got = history_of(summarise_days(spark.createDataFrame(rows, SCHEMA))).orderBy("day").collect()
    assert [tuple(r) for r in got] == history_by_replay([(r[0], r[1], *r[3:]) for r in rows])


def test_odd_table_and_no_events(spark, odd):
    events = read_table(spark, odd, "cart_events")
    got = [tuple(r) for r in history_of(summarise_days(events)).orderBy("day").collect()]
    assert len(got) == (got[-1][0] - got[0][0]).days + 1
    last = replay_in_order([tuple(r) for r in events.select("event_id", "ts", "user_id", "product_id", "op", "quantity").collect()])
    assert got[-1][1:] == (len({user for user, _ in last}), len(last), sum(last.values()))
    assert history_of(summarise_days(events.where("false"))).count() == 0


def test_events_with_missing_values(spark):
    day = lambda number: dt.datetime(2025, 1, number, 9)
    rows = [(1, day(2), day(2), 7, 1, "add", 2), (1, day(2), day(2), 7, 1, "add", 2),
            (None, day(1), day(1), 7, 1, "add", 5),             # no event id: does not count, nor does its day
            (2, day(3), day(3), None, 1, "add", 4), (3, day(6), day(6), None, 1, "clear", None),    # no user: only the days count
            (4, day(3), day(3), 7, None, "add", None), (5, day(4), day(4), 7, None, "set", 3),
            (6, None, day(4), 8, 1, "add", 6), (7, day(4), day(4), 8, 1, "add", 1),     # no time: comes first, on no day
            (8, day(5), day(5), 7, 1, None, 1), (9, day(5), day(5), 7, 1, "clear", None), (10, day(5), day(5), 7, 2, "add", 1)]
    events = spark.createDataFrame(rows, SCHEMA)
    summary = summarise_days(events)
    for history in (history_of(summary), history_of(summary, days_seen(events))):
        assert [(r.day.day, *r[1:]) for r in history.orderBy("day").collect()] == [
            (2, 1, 1, 2), (3, 1, 2, 3), (4, 2, 3, 12), (5, 2, 2, 8), (6, 2, 2, 8)]


def test_the_log_is_dealt_out_once(spark):
    events = spark.createDataFrame(made_up_events(5, 10), SCHEMA)
    plan = history_of(summarise_days(events), days_seen(events))._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(f"Exchange hashpartitioning({column}#") for column in ("event_id", "user_id")] == [1, 1]


def test_nightly_updates_take_in_late_events(spark, workdir):
    rows = made_up_events(4, 120)
    events = spark.createDataFrame(rows, SCHEMA)
    since = None
    for night in (dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 13), dt.datetime(2025, 2, 1)):
        for _ in range(2 if night.day == 6 else 1):     # a repeated run changes nothing
            got = update_cart_history(spark, events, workdir, since, night)
        known = [(r[0], r[1], *r[3:]) for r in rows if r[2] < night]
        assert [tuple(r) for r in got.orderBy("day").collect()] == history_by_replay(known)
        since = night

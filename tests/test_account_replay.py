"""All account changes in sequence against a plain replay over one list of accounts."""

import random

import pytest

from tillroll.functions.domain import ACTIVE_ROLES
from tillroll.plans.account_replay import replay_account_changes
from tillroll.plans.changes_users import PROFILE_FIELDS
from tillroll.sources.tables import SCHEMAS, read_tables


def plain_replay(users, changes):
    accounts, new, outcomes = {u["id"]: dict(u) for u in users}, [], {}
    for c in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["seq"], c["change_id"])):
        kind, own = c["kind"], accounts.get(c["user_id"]) if c["kind"] != "register" else None
        others = [a for a in [*accounts.values(), *new] if a is not own]
        names = kind in ("register", "update")
        if kind not in ("register", "update", "role", "delete", "login"):
            outcome = "unknown kind"
        elif kind == "role" and c["role"] not in ACTIVE_ROLES:
            outcome = "invalid role"
        elif kind != "register" and own is None:
            outcome = "not found"
        elif names and c["email"] is not None and any(a["email"] == c["email"] for a in others):
            outcome = "email taken"
        elif kind == "register" and not (c["username"] and c["email"] and c["password_set"]):
            outcome = "missing"
        elif names and c["username"] is not None and any(a["username"] == c["username"] for a in others):
            outcome = "username taken"
        else:
            outcome = "applied"
        after = None
        if outcome == "applied":
            at = c["requested_at"]
            if kind == "register":
                after = {f: c[f] for f in PROFILE_FIELDS} | {
                    "id": None, "role": c["role"] if c["role"] in ACTIVE_ROLES else "customer", "created_at": at, "updated_at": at, "last_login": None}
                new.append(after)
            elif kind == "delete":
                del accounts[c["user_id"]]
            else:
                after = own
                if kind == "update":
                    own.update({f: c[f] for f in PROFILE_FIELDS if c[f] is not None}, updated_at=at)
                elif kind == "role":
                    own.update(role=c["role"], updated_at=at)
                else:
                    own["last_login"] = max(filter(None, [own["last_login"], at]))
        outcomes[c["change_id"]] = (outcome, *(after[f] if after else None for f in ("username", "email", "role")))
    return outcomes, [*accounts.values(), *new]


def check(users, changes):
    rows, asked = ([r.asDict() for r in df.collect()] for df in (users, changes))
    outcomes, accounts = plain_replay(rows, asked)
    got = replay_account_changes(users, changes)
    assert {r.change_id: tuple(r)[1:] for r in got.result.collect()} == outcomes
    table = [r.asDict() for r in got.tables["shop_users"].collect()]
    assert len({a["id"] for a in table}) == len(table)
    old = {r["id"] for r in rows}
    content = lambda a: tuple(str(a["id"] if a["id"] in old else None) if f == "id" else str(a[f]) for f in SCHEMAS["shop_users"].names)
    assert sorted(map(content, table)) == sorted(map(content, accounts))
    return outcomes


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_given_tables(spark, request, folder):
    t = read_tables(spark, request.getfixturevalue(folder))
    check(t.shop_users, t.user_changes)


def test_names_are_taken_and_freed_in_sequence(spark):
    # Made-up accounts and changes: few names, so that nearly every change collides with others.
    rng = random.Random(6)
    name = lambda chance=0.8: rng.choice("abcdefgh") if rng.random() < chance else None
    t = "2025-12-01 10:00:00"
    users = spark.createDataFrame([(i, f"u{i}", name(1), name(1) + "@x", "customer") for i in range(8)],
                                  "id long, first_name string, username string, email string, role string")
    users = users.selectExpr(*[f"cast({f.name if f.name in users.columns else 'null' if f.name != 'created_at' else repr(t)} as {f.dataType.simpleString()}) {f.name}"
                               for f in SCHEMAS["shop_users"]])
    rows = [(i, rng.randrange(150), rng.choice(["register", "update", "update", "role", "delete", "login", "merge"]), rng.choice([None, *range(9)]),
             name(), None if (e := name()) is None else e + "@x", rng.random() < 0.9, rng.choice([None, "admin", "root"])) for i in range(300)]
    given = spark.createDataFrame(rows + rows[:20], "change_id long, seq long, kind string, user_id long, username string, email string, password_set boolean, role string")
    changes = given.selectExpr(*[f"cast({f.name if f.name in given.columns else 'null' if f.name != 'requested_at' else repr(t)} as {f.dataType.simpleString()}) {f.name}"
                                 for f in SCHEMAS["user_changes"]])
    outcomes = check(users, changes)
    assert {o[0] for o in outcomes.values()} == {"applied", "unknown kind", "invalid role", "not found", "email taken", "missing", "username taken"}

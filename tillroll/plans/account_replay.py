"""Replay of all account changes in sequence, each judged against what the earlier ones left.

The batches in ``changes_users`` judge one kind of change against the
accounts as given.  Here an earlier change can take a username or email, or
free it.  Changes can affect each other only through an account, a username
or an email that they share, so changes and accounts are first split into
groups that share none of these.  Each group is then walked through in
sequence: partitions are sorted by group, and a task holds the accounts of
one group at a time, however many changes it has.  Accounts that no change
touches or collides with are never read into a group.
"""

from __future__ import annotations

from collections import defaultdict, namedtuple
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.functions.domain import ACTIVE_ROLES, DEFAULT_ROLE
from tillroll.operators.changes import ChangeResult
from tillroll.operators.components import connected_components, shared_links
from tillroll.operators.dedupe import once_per
from tillroll.operators.joins import measured
from tillroll.plans.changes_users import PROFILE_FIELDS
from tillroll.session import checkpoint_dir
from tillroll.sources.sinks import next_id_base, with_fresh_ids
from tillroll.sources.tables import SCHEMAS, read_tables

APPLIED = "applied"
KINDS = ("register", "update", "role", "delete", "login")
STATE = (*PROFILE_FIELDS, "role", "created_at", "updated_at", "last_login")
LOG = T.StructType([
    *(SCHEMAS["user_changes"][name] for name in ("change_id", "seq", "kind")), T.StructField("outcome", T.StringType()),
    T.StructField("user_id", T.LongType()), *(SCHEMAS["shop_users"][name] for name in STATE)])


class Accounts:
    """The accounts of one group, and who holds which username and email."""

    def __init__(self):
        self.by_id: dict[int, dict] = {}
        self.holders = {"username": defaultdict(int), "email": defaultdict(int)}

    def hold(self, account: dict, by: int) -> None:
        for field, holders in self.holders.items():
            holders[account[field]] += by

    def taken(self, field: str, value: str | None, account: dict | None) -> bool:
        own = account is not None and account[field] == value
        return value is not None and self.holders[field][value] > own

    def judge(self, change, account: dict | None) -> str | None:
        """The first reason to reject a change, if any."""
        if change.kind not in KINDS:
            return "unknown kind"
        if change.kind == "role" and change.role not in ACTIVE_ROLES:
            return "invalid role"
        if change.kind != "register" and account is None:
            return "not found"
        if change.kind in ("register", "update"):
            if self.taken("email", change.email, account):
                return "email taken"
            if change.kind == "register" and not (change.username and change.email and change.password_set):
                return "missing"
            if self.taken("username", change.username, account):
                return "username taken"
        return None

    def apply(self, change, account: dict | None) -> dict:
        """Carry out a change that was not rejected; return the account after it."""
        if change.kind == "register":
            account = {name: getattr(change, name) for name in PROFILE_FIELDS}
            account.update(role=change.role if change.role in ACTIVE_ROLES else DEFAULT_ROLE, created_at=change.requested_at,
                           updated_at=change.requested_at, last_login=None)
            self.hold(account, 1)
            return account
        if change.kind == "delete":
            self.hold(account, -1)
            del self.by_id[change.user_id]
            return dict.fromkeys(STATE)
        if change.kind == "update":
            self.hold(account, -1)
            account.update({name: value for name in PROFILE_FIELDS if (value := getattr(change, name)) is not None})
            self.hold(account, 1)
            account["updated_at"] = change.requested_at
        elif change.kind == "role":
            account.update(role=change.role, updated_at=change.requested_at)
        else:
            account["last_login"] = max(filter(None, [account["last_login"], change.requested_at]))
        return account


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, accounts, schema = None, Accounts(), to_arrow_schema(LOG)
    for batch in batches:
        rows, as_row = [], namedtuple("Row", batch.schema.names)._make
        columns = [column.to_pandas(integer_object_nulls=True, timestamp_as_object=True).tolist() for column in batch.columns]
        for row in map(as_row, zip(*columns)):
            if row.group != group:
                group, accounts = row.group, Accounts()
            if row.change_id is None:
                accounts.by_id[row.user_id] = {name: getattr(row, name) for name in STATE}
                accounts.hold(accounts.by_id[row.user_id], 1)
                continue
            account = accounts.by_id.get(row.user_id) if row.kind != "register" else None
            problem = accounts.judge(row, account)
            after = dict.fromkeys(STATE) if problem else accounts.apply(row, account)
            rows.append((row.change_id, row.seq, row.kind, problem or APPLIED, row.user_id if row.kind != "register" else None, *after.values()))
        columns = zip(*rows) if rows else [()] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _node(field: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(F.lit(field), value))


def replay_log(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct change with its outcome and the account's fields after it (null if rejected or deleted)."""
    checkpoint_dir(users.sparkSession)
    asked = once_per(changes, "change_id").withColumn("user_id", F.when(F.col("kind") != "register", F.col("user_id")))
    naming = F.col("kind").isin("register", "update")
    names = [_node("username", F.col("username")), _node("email", F.col("email"))]
    wanted = measured(
        asked.select(F.explode(F.array(_node("id", F.col("user_id")), *[F.when(naming, name) for name in names])).alias("wanted"))
        .where("wanted is not null").distinct())
    involved = measured(users.select("id", F.explode(F.array(_node("id", F.col("id")), *names)).alias("wanted"))
                        .join(wanted, "wanted", "left_semi").select("id").distinct())
    accounts = users.join(involved, "id", "left_semi").withColumnRenamed("id", "user_id")

    # A change belongs to its account; one without an account stands for itself.
    rows = (asked.unionByName(accounts, allowMissingColumns=True)
            .withColumn("node", F.coalesce(_node("id", F.col("user_id")), F.xxhash64("change_id"))).checkpoint())
    links = (rows.where(naming | F.col("change_id").isNull()).select("node", F.explode(F.array(*names)).alias("root"))
             .where("root is not null"))
    groups = connected_components(shared_links(links)).toDF("node", "group")
    placed = rows.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")).drop("node")
    return (placed.repartition("group").sortWithinPartitions("group", F.col("change_id").isNotNull(), "seq", "change_id")
            .mapInArrow(_walk, LOG))


def report(log: DataFrame) -> DataFrame:
    return log.select("change_id", "outcome", "username", "email", "role")


def replay_account_changes(users: DataFrame, changes: DataFrame) -> ChangeResult:
    """The log, the accounts as the last change left them (new ones with fresh ids), and the rejected changes."""
    checkpoint_dir(users.sparkSession)
    log = replay_log(users, changes).checkpoint()
    applied = log.where(F.col("outcome") == APPLIED)
    last = (applied.where("user_id is not null").groupBy("user_id")
            .agg(F.max_by(F.struct("kind", *STATE), F.struct("seq", "change_id")).alias("after")))
    changed = last.where("after.kind != 'delete'").select(F.col("user_id").alias("id"), *[f"after.{name}" for name in STATE])
    created = with_fresh_ids(applied.where("kind = 'register'").select("change_id", *STATE), next_id_base(users), "change_id")
    touched = measured(last.select("user_id"))
    accounts = (users.join(touched, users["id"] == touched["user_id"], "left_anti")
                .unionByName(changed.select(users.columns)).unionByName(created.select(users.columns)))
    rejected = log.where(F.col("outcome") != APPLIED).select("change_id", F.col("outcome").alias("reason"))
    return ChangeResult(report(log), {"shop_users": accounts}, rejected)


def run_replay_account_changes(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return report(replay_log(t.shop_users, t.user_changes))

"""Account change batches: validation, registration, profile edits, role
changes, deletions and last-login updates.

Uniqueness checks ("username taken", "email taken") are equi-joins on
the name with an inequality on the account id, never a scan of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.domain import ACTIVE_ROLES, DEFAULT_ROLE
from tillroll.operators.changes import ChangeResult, replace_rows
from tillroll.operators.dedupe import once_per
from tillroll.sources.sinks import next_id_base, with_fresh_ids
from tillroll.sources.tables import read_tables

PROFILE_FIELDS = ("username", "email", "first_name", "last_name", "address", "phone")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _taken(ch: DataFrame, users: DataFrame, field: str, problem: str) -> DataFrame:
    """Changes whose ``field`` another account already holds exactly."""
    owners = users.select(F.col(field).alias("o_val"), F.col("id").alias("o_id"))
    cond = (ch[field] == owners["o_val"]) & (ch["user_id"].isNull() | (owners["o_id"] != ch["user_id"]))
    return ch.join(owners, cond, "left_semi").select("change_id", "kind", F.lit(problem).alias("problem"))


def user_conflicts(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Problems of registrations and profile edits, one row per (change, problem)."""
    ch = once_per(changes, "change_id").where(F.col("kind").isin("register", "update"))
    registers = ch.where(F.col("kind") == "register")
    missing = (registers.where(_blank(F.col("username")) | _blank(F.col("email"))
                               | ~F.coalesce(F.col("password_set"), F.lit(False)))
               .select("change_id", "kind", F.lit("missing").alias("problem")))
    for_names = ch.withColumn("user_id", F.when(F.col("kind") == "update", F.col("user_id")))
    updates = ch.where(F.col("kind") == "update")
    unknown = (updates.join(users.select(F.col("id").alias("uid")), F.col("user_id") == F.col("uid"), "left_anti")
               .select("change_id", "kind", F.lit("unknown user").alias("problem")))
    return (missing.unionByName(_taken(for_names, users, "username", "username taken"))
            .unionByName(_taken(for_names, users, "email", "email taken")).unionByName(unknown))


def _clean(changes: DataFrame, users: DataFrame, kind: str) -> DataFrame:
    ch = once_per(changes, "change_id").where(F.col("kind") == kind)
    bad = user_conflicts(users, changes).select("change_id").distinct()
    return ch.join(bad, "change_id", "left_anti")


def register_users(users: DataFrame, changes: DataFrame) -> ChangeResult:
    """Accept clean registrations; within the batch the lowest seq wins a
    shared username or email."""
    regs = _clean(changes, users, "register")
    first_name = regs.groupBy("username").agg(F.min("seq").alias("u_seq"))
    first_email = regs.groupBy("email").agg(F.min("seq").alias("e_seq"))
    judged = regs.join(first_name, "username").join(first_email, "email")
    ok = (F.col("seq") == F.col("u_seq")) & (F.col("seq") == F.col("e_seq"))
    role = F.when(F.col("role").isin(*ACTIVE_ROLES), F.col("role")).otherwise(F.lit(DEFAULT_ROLE))
    result = judged.where(ok).select("change_id", *PROFILE_FIELDS, role.alias("role"),
                                     F.col("requested_at").alias("created_at"))
    refused = user_conflicts(users, changes).where(F.col("kind") == "register").select(
        "change_id", F.col("problem").alias("reason"))
    rejected = refused.unionByName(judged.where(~ok).select("change_id", F.lit("duplicate in batch").alias("reason")))
    accounts = with_fresh_ids(result, next_id_base(users), "change_id").select(
        "id", *PROFILE_FIELDS, "role", "created_at", F.col("created_at").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_login"))
    return ChangeResult(result, {"shop_users": users.unionByName(accounts)}, rejected)


def update_user_profiles(users: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply clean profile edits; per field the highest-seq given value wins."""
    upd = _clean(changes, users, "update")
    latest = lambda f: F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("seq"), F.col(f).alias("v"))))["v"]
    merged = upd.groupBy(F.col("user_id").alias("mid")).agg(
        *[latest(f).alias(f"n_{f}") for f in PROFILE_FIELDS], F.max("requested_at").alias("n_at"))
    joined = users.join(merged, users["id"] == merged["mid"], "inner")
    changed = joined.select(*[F.coalesce(f"n_{c}", c).alias(c) if c in PROFILE_FIELDS
                              else F.col("n_at").alias(c) if c == "updated_at" else F.col(c)
                              for c in users.columns])
    result = changed.select("id", *PROFILE_FIELDS, "updated_at")
    return ChangeResult(result, {"shop_users": replace_rows(users, changed, "id")})


def apply_role_changes(users: DataFrame, changes: DataFrame) -> ChangeResult:
    """Role changes to active roles of known users; the highest seq wins."""
    ch = once_per(changes, "change_id").where(F.col("kind") == "role")
    judged = ch.join(users.select(F.col("id").alias("uid")), F.col("user_id") == F.col("uid"), "left").withColumn(
        "problem", F.when(~F.coalesce(F.col("role").isin(*ACTIVE_ROLES), F.lit(False)), F.lit("invalid role"))
        .when(F.col("uid").isNull(), F.lit("not found")))
    wins = (judged.where(F.col("problem").isNull()).groupBy(F.col("user_id").alias("wid"))
            .agg(F.max_by(F.struct("role", "requested_at"), F.col("seq")).alias("w")))
    joined = users.join(wins, users["id"] == wins["wid"], "inner")
    changed = joined.select(*[F.col("w.role").alias(c) if c == "role"
                              else F.col("w.requested_at").alias(c) if c == "updated_at" else F.col(c)
                              for c in users.columns])
    result = changed.select("id", "role", "updated_at")
    rejected = judged.where(F.col("problem").isNotNull()).select("change_id", F.col("problem").alias("reason"))
    return ChangeResult(result, {"shop_users": replace_rows(users, changed, "id")}, rejected)


def delete_users(users: DataFrame, changes: DataFrame) -> ChangeResult:
    """Delete known accounts on request; orders keep their user id."""
    ch = once_per(changes, "change_id").where(F.col("kind") == "delete")
    judged = ch.join(users.select(F.col("id").alias("uid")), F.col("user_id") == F.col("uid"), "left")
    gone = judged.where(F.col("uid").isNotNull()).select(F.col("uid").alias("gone")).distinct()
    result = users.join(gone, users["id"] == gone["gone"], "left_semi").select("id", "username", "email")
    rejected = judged.where(F.col("uid").isNull()).select("change_id", F.lit("not found").alias("reason"))
    return ChangeResult(result, {"shop_users": users.join(gone, users["id"] == gone["gone"], "left_anti")}, rejected)


def touch_last_login(users: DataFrame, changes: DataFrame) -> ChangeResult:
    """Last login = the latest of the stored one and the login events."""
    logins = (changes.where(F.col("kind") == "login").groupBy(F.col("user_id").alias("lid"))
              .agg(F.max("requested_at").alias("seen")))
    joined = users.join(logins, users["id"] == logins["lid"], "inner")
    newest = F.greatest("last_login", "seen")
    changed = joined.select(*[newest.alias(c) if c == "last_login" else F.col(c) for c in users.columns])
    result = changed.select("id", "last_login")
    return ChangeResult(result, {"shop_users": replace_rows(users, changed, "id")})


# ---------------------------------------------------------------- runners

def run_user_conflicts(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return user_conflicts(t.shop_users, t.user_changes)


def run_register_users(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return register_users(t.shop_users, t.user_changes).result


def run_update_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return update_user_profiles(t.shop_users, t.user_changes).result


def run_apply_role_changes(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return apply_role_changes(t.shop_users, t.user_changes).result


def run_delete_users(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return delete_users(t.shop_users, t.user_changes).result


def run_touch_last_login(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return touch_last_login(t.shop_users, t.user_changes).result


# ------------------------------------------ expected results in SQL (DuckDB)

_CH = "ch AS (SELECT DISTINCT ON (change_id) * FROM user_changes WHERE kind IN ('register', 'update'))"

USER_CONFLICTS_SQL = f"""
WITH {_CH}
SELECT change_id, kind, 'missing' AS problem FROM ch
WHERE kind = 'register' AND (username IS NULL OR username = '' OR email IS NULL OR email = ''
                             OR NOT coalesce(password_set, false))
UNION ALL
SELECT change_id, kind, 'username taken' FROM ch WHERE EXISTS (
  SELECT 1 FROM shop_users u WHERE u.username = ch.username AND (ch.kind = 'register' OR u.id <> ch.user_id))
UNION ALL
SELECT change_id, kind, 'email taken' FROM ch WHERE EXISTS (
  SELECT 1 FROM shop_users u WHERE u.email = ch.email AND (ch.kind = 'register' OR u.id <> ch.user_id))
UNION ALL
SELECT change_id, kind, 'unknown user' FROM ch
WHERE kind = 'update' AND (user_id IS NULL OR user_id NOT IN (SELECT id FROM shop_users))
"""

REGISTER_USERS_SQL = f"""
WITH {_CH},
bad AS ({USER_CONFLICTS_SQL.replace("WITH " + _CH, "")}),
r AS (SELECT * FROM ch WHERE kind = 'register' AND change_id NOT IN (SELECT change_id FROM bad))
SELECT change_id, username, email, first_name, last_name, address, phone,
       CASE WHEN role IN ('SUPER_ADMIN', 'admin', 'accountant', 'warehouse', 'customer') THEN role
            ELSE 'customer' END AS role,
       requested_at AS created_at
FROM r WHERE seq = (SELECT min(seq) FROM r r2 WHERE r2.username = r.username)
         AND seq = (SELECT min(seq) FROM r r2 WHERE r2.email = r.email)
"""

UPDATE_USER_PROFILES_SQL = f"""
WITH {_CH},
bad AS ({USER_CONFLICTS_SQL.replace("WITH " + _CH, "")}),
ok AS (SELECT * FROM ch WHERE kind = 'update' AND change_id NOT IN (SELECT change_id FROM bad))
SELECT u.id,
       coalesce(arg_max(ok.username, ok.seq) FILTER (WHERE ok.username IS NOT NULL), u.username) AS username,
       coalesce(arg_max(ok.email, ok.seq) FILTER (WHERE ok.email IS NOT NULL), u.email) AS email,
       coalesce(arg_max(ok.first_name, ok.seq) FILTER (WHERE ok.first_name IS NOT NULL), u.first_name) AS first_name,
       coalesce(arg_max(ok.last_name, ok.seq) FILTER (WHERE ok.last_name IS NOT NULL), u.last_name) AS last_name,
       coalesce(arg_max(ok.address, ok.seq) FILTER (WHERE ok.address IS NOT NULL), u.address) AS address,
       coalesce(arg_max(ok.phone, ok.seq) FILTER (WHERE ok.phone IS NOT NULL), u.phone) AS phone,
       max(ok.requested_at) AS updated_at
FROM ok JOIN shop_users u ON u.id = ok.user_id
GROUP BY u.id, u.username, u.email, u.first_name, u.last_name, u.address, u.phone
"""

APPLY_ROLE_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM user_changes WHERE kind = 'role'),
ok AS (SELECT * FROM ch WHERE role IN ('SUPER_ADMIN', 'admin', 'accountant', 'warehouse', 'customer')
       AND user_id IN (SELECT id FROM shop_users))
SELECT user_id AS id, arg_max(role, seq) AS role, arg_max(requested_at, seq) AS updated_at FROM ok GROUP BY user_id
"""

DELETE_USERS_SQL = """
SELECT id, username, email FROM shop_users
WHERE id IN (SELECT user_id FROM user_changes WHERE kind = 'delete')
"""

TOUCH_LAST_LOGIN_SQL = """
SELECT u.id, greatest(u.last_login, l.seen) AS last_login
FROM shop_users u JOIN (SELECT user_id, max(requested_at) AS seen FROM user_changes WHERE kind = 'login'
                        GROUP BY 1) l ON l.user_id = u.id
"""

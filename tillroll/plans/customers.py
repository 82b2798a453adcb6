"""Customer and account reports.

``as_of`` stands for "now" in every report that needs it, so results
repeat; "now" is the midnight that starts ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import short_month_label
from tillroll.functions.domain import CUSTOMER_PAID_STATUSES_LOWER
from tillroll.operators.dedupe import once_per
from tillroll.sources.tables import read_tables

CUSTOMER_ROLE = "customer"
CHURN_MONTHS = 3
NEW_CUSTOMER_DAYS = 30


def _now(as_of):
    return F.to_timestamp_ntz(F.lit(str(as_of)).cast("date"))


def _churned(as_of) -> F.Column:
    """Last login before now minus three calendar months; never-logged-in
    accounts do not count as churned."""
    cutoff = F.to_timestamp_ntz(F.add_months(F.lit(str(as_of)).cast("date"), -CHURN_MONTHS))
    return F.col("last_login").isNotNull() & (F.col("last_login") < cutoff)


def acquisition_churn(users: DataFrame, as_of="2025-12-31", months: int = 6) -> DataFrame:
    """For the latest signup months: new customers minus those who churned."""
    customers = users.where(F.col("role") == CUSTOMER_ROLE)
    monthly = customers.groupBy(F.trunc("created_at", "month").alias("month_start")).agg(
        (F.count(F.lit(1)) - F.count_if(_churned(as_of))).alias("count"))
    latest = monthly.orderBy(F.col("month_start").desc()).limit(months)
    return latest.select("month_start", short_month_label("month_start").alias("month"),
                         "count").orderBy("month_start")


def customer_metrics(users: DataFrame, as_of="2025-12-31") -> DataFrame:
    """All customers, those new in the last 30 days, and churned ones."""
    customers = users.where(F.col("role") == CUSTOMER_ROLE)
    since = F.to_timestamp_ntz(F.date_sub(F.lit(str(as_of)).cast("date"), NEW_CUSTOMER_DAYS))
    return customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("created_at") >= since).alias("new_customers"),
        F.count_if(_churned(as_of)).alias("churned_customers"))


def users_listing(users: DataFrame) -> DataFrame:
    """Accounts without secrets or contact details, newest first."""
    return (users.select("id", "username", "email", "first_name", "last_name", "role", "created_at", "last_login")
            .orderBy(F.col("created_at").desc(), F.col("id")))


LOOKUP_COLUMNS = ("id", "username", "email", "first_name", "last_name", "role", "created_at", "last_login",
                  "address", "phone")


def user_lookup(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Accounts found by the lookups account changes make.

    Changes on an existing account look it up by id; registrations look
    up their username and their email as a login name, which matches an
    account's email or username exactly.  Each form is an equi-join.
    """
    ch = once_per(changes, "change_id")
    accounts = users.select(*LOOKUP_COLUMNS)
    by_id = (ch.where(F.col("kind").isin("login", "update", "role", "delete"))
             .select("change_id", F.col("user_id").alias("id"))
             .join(accounts, "id", "inner"))
    names = (ch.where(F.col("kind") == "register")
             .select("change_id", F.explode(F.array("username", "email")).alias("login_name"))
             .where(F.col("login_name").isNotNull()))
    by_email = names.join(accounts, names["login_name"] == accounts["email"], "inner")
    by_username = names.join(accounts, names["login_name"] == accounts["username"], "inner")
    by_name = (by_email.select("change_id", *LOOKUP_COLUMNS)
               .unionByName(by_username.select("change_id", *LOOKUP_COLUMNS))
               .dropDuplicates(["change_id", "id"]))
    return by_id.select("change_id", *LOOKUP_COLUMNS).unionByName(by_name)


def customer_order_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per registered buyer: order counts, paid spend, first and last order."""
    paid = F.lower(F.trim(F.col("payment_status"))).isin(*CUSTOMER_PAID_STATUSES_LOWER)
    per_user = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(paid).alias("paid_orders"),
        F.coalesce(F.sum(F.when(paid, F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)").alias("paid_spend"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"))
    u = users.select(F.col("id").alias("uid"), "username")
    return (per_user.join(u, per_user["user_id"] == u["uid"], "left")
            .select("user_id", "username", "orders", "paid_orders", "paid_spend", "first_order_at", "last_order_at"))


def email_case_conflicts(users: DataFrame) -> DataFrame:
    """Normalised emails (trimmed, lower case) held by two or more accounts."""
    norm = users.select("id", F.lower(F.trim(F.col("email"))).alias("email_normalized")) \
        .where(F.col("email_normalized").isNotNull())
    counts = norm.groupBy("email_normalized").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= 2)
    ids = (norm.join(counts.select("email_normalized"), "email_normalized", "left_semi")
           .groupBy("email_normalized").agg(F.array_sort(F.collect_list("id")).alias("user_ids")))
    return counts.join(ids, "email_normalized").select("email_normalized", "accounts", "user_ids")


# ---------------------------------------------------------------- runners

def run_acquisition_churn(spark: SparkSession, base: str) -> DataFrame:
    return acquisition_churn(read_tables(spark, base).shop_users)


def run_customer_metrics(spark: SparkSession, base: str) -> DataFrame:
    return customer_metrics(read_tables(spark, base).shop_users)


def run_users_listing(spark: SparkSession, base: str) -> DataFrame:
    return users_listing(read_tables(spark, base).shop_users)


def run_user_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return user_lookup(t.shop_users, t.user_changes)


def run_customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return customer_order_summary(t.shop_orders, t.shop_users)


def run_email_case_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return email_case_conflicts(read_tables(spark, base).shop_users)


# ------------------------------------------ expected results in SQL (DuckDB)

ACQUISITION_CHURN_SQL = """
WITH m AS (
  SELECT date_trunc('month', created_at)::DATE AS month_start,
         count(*) - count(*) FILTER (WHERE last_login < TIMESTAMP '2025-09-30 00:00:00') AS count
  FROM shop_users WHERE role = 'customer' GROUP BY 1 ORDER BY 1 DESC LIMIT 6)
SELECT month_start, strftime(month_start, '%b %Y') AS month, count FROM m ORDER BY month_start
"""

CUSTOMER_METRICS_SQL = """
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00') AS new_customers,
       count(*) FILTER (WHERE last_login < TIMESTAMP '2025-09-30 00:00:00') AS churned_customers
FROM shop_users WHERE role = 'customer'
"""

USERS_LISTING_SQL = """
SELECT id, username, email, first_name, last_name, role, created_at, last_login
FROM shop_users ORDER BY created_at DESC, id
"""

USER_LOOKUP_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM user_changes),
names AS (SELECT change_id, username AS n FROM ch WHERE kind = 'register' AND username IS NOT NULL
          UNION ALL SELECT change_id, email FROM ch WHERE kind = 'register' AND email IS NOT NULL)
SELECT ch.change_id, u.id, u.username, u.email, u.first_name, u.last_name, u.role, u.created_at,
       u.last_login, u.address, u.phone
FROM ch JOIN shop_users u ON u.id = ch.user_id WHERE ch.kind IN ('login', 'update', 'role', 'delete')
UNION
SELECT DISTINCT names.change_id, u.id, u.username, u.email, u.first_name, u.last_name, u.role, u.created_at,
       u.last_login, u.address, u.phone
FROM names JOIN shop_users u ON u.email = names.n OR u.username = names.n
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT o.user_id, u.username, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(o.payment_status)) IN ('paid', 'paid (discounted)', 'claimed', 'completed'))
         AS paid_orders,
       coalesce(sum(o.total_amount) FILTER (WHERE lower(trim(o.payment_status))
                IN ('paid', 'paid (discounted)', 'claimed', 'completed')), 0)::DECIMAL(28,2) AS paid_spend,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
WHERE o.user_id IS NOT NULL GROUP BY o.user_id, u.username
"""

EMAIL_CASE_CONFLICTS_SQL = """
SELECT lower(trim(email)) AS email_normalized, count(*) AS accounts, list(id ORDER BY id) AS user_ids
FROM shop_users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

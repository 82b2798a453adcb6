"""Declared schemas of the shop tables and their Parquet readers.

Tables are read with an explicit schema, never inferred, so a job fails
early when a file drifts.  Timestamps are stored without zone (shop-local
wall clock) and read as ``timestamp_ntz``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ts = T.TimestampNTZType()
_money = T.DecimalType(18, 2)
_discount = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("id", T.LongType()), ("category", T.StringType()), ("brand", T.StringType()),
        ("product_name", T.StringType()), ("created_at", _ts), ("updated_at", _ts)),
    "product_variants": _schema(
        ("id", T.LongType()), ("product_ref", T.LongType()), ("sku", T.StringType()),
        ("variant_name", T.StringType()), ("description", T.StringType()),
        ("store_price", _money), ("quantity", T.IntegerType()), ("image_url", T.StringType()),
        ("created_at", _ts), ("updated_at", _ts)),
    "shop_users": _schema(
        ("id", T.LongType()), ("username", T.StringType()), ("email", T.StringType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()), ("address", T.StringType()),
        ("phone", T.StringType()), ("role", T.StringType()), ("created_at", _ts),
        ("updated_at", _ts), ("last_login", _ts)),
    "shop_orders": _schema(
        ("id", T.LongType()), ("order_number", T.StringType()), ("user_id", T.LongType()),
        ("total_amount", _money), ("payment_method", T.StringType()),
        ("pickup_method", T.StringType()), ("purpose", T.StringType()),
        ("payment_status", T.StringType()), ("pickup_status", T.StringType()),
        ("guest_info", T.StringType()), ("company_name", T.StringType()),
        ("discount_amount", _discount), ("discount_reason", T.StringType()),
        ("created_at", _ts), ("updated_at", _ts)),
    "order_items": _schema(
        ("id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("price_at_time", _money)),
    "sales_records": _schema(
        ("id", T.LongType()), ("date", _ts), ("amount", _money), ("order_id", T.LongType()),
        ("order_number", T.StringType()), ("user_id", T.LongType()),
        ("payment_method", T.StringType()), ("status", T.StringType()),
        ("created_at", _ts), ("updated_at", _ts)),
    "historical_sales": _schema(("date", T.DateType()), ("actualsales", _money)),
    "cart_events": _schema(
        ("event_id", T.LongType()), ("ts", _ts), ("received_at", _ts), ("user_id", T.LongType()),
        ("product_id", T.LongType()), ("sku", T.StringType()), ("op", T.StringType()),
        ("quantity", T.IntegerType())),
    "checkout_requests": _schema(
        ("request_id", T.LongType()), ("seq", T.LongType()), ("received_at", _ts),
        ("user_id", T.LongType()),
        ("items", T.ArrayType(_schema(("product_id", T.LongType()), ("sku", T.StringType()),
                                      ("quantity", T.IntegerType())))),
        ("payment_method", T.StringType()), ("pickup_method", T.StringType()),
        ("purpose", T.StringType()), ("customer_info", T.StringType()),
        ("company_name", T.StringType())),
    "order_requests": _schema(
        ("request_id", T.LongType()), ("seq", T.LongType()), ("requested_at", _ts),
        ("kind", T.StringType()), ("order_ref", T.StringType()), ("field", T.StringType()),
        ("status", T.StringType()), ("discount_amount", _discount),
        ("discount_reason", T.StringType()), ("actor_user_id", T.LongType()),
        ("actor_role", T.StringType())),
    "catalog_changes": _schema(
        ("change_id", T.LongType()), ("seq", T.LongType()), ("requested_at", _ts),
        ("kind", T.StringType()), ("product_id", T.LongType()), ("category", T.StringType()),
        ("brand", T.StringType()), ("product_name", T.StringType()),
        ("main_image_url", T.StringType()),
        ("variants", T.ArrayType(_schema(
            ("sku", T.StringType()), ("variant_name", T.StringType()),
            ("description", T.StringType()), ("store_price", _money),
            ("quantity", T.IntegerType()), ("image_url", T.StringType())))),
        ("variant_id", T.LongType())),
    "user_changes": _schema(
        ("change_id", T.LongType()), ("seq", T.LongType()), ("requested_at", _ts),
        ("kind", T.StringType()), ("user_id", T.LongType()), ("username", T.StringType()),
        ("email", T.StringType()), ("password_set", T.BooleanType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("address", T.StringType()), ("phone", T.StringType()), ("role", T.StringType())),
}


def table_path(base: str, name: str) -> str:
    """Location of a table under a data folder (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'folder', 'file' or None if nothing is there, on whatever file system holds the path."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    return "folder" if files.getFileStatus(target).isDirectory() else "file"


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``; none if it does not exist."""
    if path_kind(spark, path) != "folder":
        return []
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(target) if entry.isDirectory()]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazily read shop tables of one data folder, by attribute name."""

    def __init__(self, spark: SparkSession, base: str):
        self._spark = spark
        self._base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._base, name)
        return self._cache[name]


def read_tables(spark: SparkSession, base: str) -> Tables:
    """All shop tables of a data folder, read on first use."""
    return Tables(spark, base)

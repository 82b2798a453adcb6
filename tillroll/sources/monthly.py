"""Tables kept in one folder per month, so that a period reads only its own months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import day_range_filter
from tillroll.sources.tables import SCHEMAS

MONTH = "month"
MONTH_FORMAT = "yyyy-MM"


def append_by_month(rows: DataFrame, path: str, time: str = "date") -> None:
    """Append rows to the folders of their months; rows without time get one of their own."""
    month = F.date_format(time, MONTH_FORMAT)
    rows.withColumn(MONTH, month).repartition(MONTH).write.mode("append").partitionBy(MONTH).parquet(path)


def read_months(spark: SparkSession, path: str, name: str, first: dt.date, last: dt.date, time: str = "date") -> DataFrame:
    """The rows of table ``name`` from ``first`` to ``last``, both included; other months are not opened."""
    schema = T.StructType([*SCHEMAS[name], T.StructField(MONTH, T.StringType())])
    stored = spark.read.schema(schema).parquet(path)
    months = F.col(MONTH).between(f"{first:%Y-%m}", f"{last:%Y-%m}")
    return stored.where(months & day_range_filter(time, first.isoformat(), last.isoformat())).drop(MONTH)

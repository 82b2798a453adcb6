"""Key sets given as parameters, and restriction of tables to them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_frame(spark: SparkSession, keys, name: str = "key",
              dtype: T.DataType = T.LongType()) -> DataFrame | None:
    """Normalise a key parameter into a one-column DataFrame.

    ``None`` means "no restriction" and stays ``None``.  A DataFrame is
    used as is (its first column); any other iterable becomes a small
    literal frame.
    """
    if keys is None:
        return None
    if isinstance(keys, DataFrame):
        first = keys.columns[0]
        return keys.select(F.col(first).cast(dtype).alias(name))
    one = isinstance(keys, str) or not isinstance(keys, Iterable)
    rows = [(k,) for k in ([keys] if one else keys)]
    schema = T.StructType([T.StructField(name, dtype, True)])
    return spark.createDataFrame(rows, schema)


def restrict(df: DataFrame, column: str, keys) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``keys``, a list or a one-column frame (a semi join).

    A semi join never duplicates rows, so repeated keys give one row.
    """
    if keys is None:
        return df
    wanted = key_frame(df.sparkSession, keys, "_wanted", df.schema[column].dataType)
    return df.join(wanted, df[column] == wanted["_wanted"], "left_semi")

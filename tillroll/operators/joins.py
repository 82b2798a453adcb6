"""Join helpers that keep hot or null keys from piling into one task, and large tables from being shuffled for a few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

FEW_VALUES = 1_500_000      # rows times columns that every executor can hold


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer join where many left rows may have a null key.

    Rows with a null key can never match, yet a shuffle join sends them
    all to one partition.  They bypass the join instead and are appended
    with null right-hand columns.
    """
    keyed = left.where(F.col(left_key).isNotNull())
    unkeyed = left.where(F.col(left_key).isNull())
    joined = keyed.join(right, keyed[left_key] == right[right_key], "left")
    nulls = unkeyed.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return joined.unionByName(nulls)


def measured(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and counted, and broadcast to joins if they are few.

    Adaptive execution learns that one side of a join is small only after it
    has shuffled the other.  A night's changes touch few rows of a large
    table, which need not move at all.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() * len(rows.columns) <= FEW_VALUES else rows

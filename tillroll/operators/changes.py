"""Shared shape of a change batch: judged requests, the new table and rejects."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ChangeResult:
    """Outcome of applying a batch of requests.

    ``result`` is the report of what changed; ``tables`` maps table names
    to their new snapshots; ``rejected`` lists (request key, reason).
    """
    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None




def replace_rows(base: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``base`` with the rows whose ``key`` appears in ``changed`` replaced."""
    kept = base.join(changed.select(F.col(key).alias("_k")), base[key] == F.col("_k"), "left_anti")
    return kept.unionByName(changed.select(*base.columns))


def add_to_column(base: DataFrame, deltas: DataFrame, key: str, column: str, delta: str) -> DataFrame:
    """``base`` with ``deltas[delta]`` added to ``column`` for matching keys
    (keys missing from ``base`` are ignored)."""
    d = deltas.select(F.col(key).alias("_k"), F.col(delta).alias("_d"))
    joined = base.join(d, base[key] == d["_k"], "left")
    new = (F.col(column) + F.coalesce(F.col("_d"), F.lit(0))).cast(base.schema[column].dataType)
    return joined.select(*[new.alias(c) if c == column else F.col(c) for c in base.columns])

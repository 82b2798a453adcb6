"""Writers for the shop tables.

Tables are folders of Parquet files.  Appends go through Spark's file
commit protocol, so a failed job leaves no committed files; jobs that
append compute their rows with an anti join against the target, so a
rerun after a stop adds nothing twice.  Snapshot tables are written to a
new folder per version and never overwritten in place.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import path_kind, subfolders


def next_id_base(table: DataFrame, id_col: str = "id") -> int:
    """Largest id in a table (0 when empty): a one-row aggregate."""
    row = table.agg(F.max(id_col).alias("m")).first()
    return int(row["m"] or 0)


def with_fresh_ids(rows: DataFrame, base: int, order_by: str | list[str], id_col: str = "id",
                   partitions: int | None = None) -> DataFrame:
    """Give rows unique ids above ``base``.

    Rows are range-partitioned and sorted by ``order_by`` so that the ids
    are deterministic when a task is recomputed after an executor loss.
    Ids are unique but not dense (each partition has its own id block).
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    n = partitions or rows.sparkSession.sparkContext.defaultParallelism
    ordered = rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return ordered.select((F.lit(base + 1) + F.monotonically_increasing_id()).alias(id_col), *rows.columns)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_new(df: DataFrame, path: str) -> str:
    """Write a table to a new folder (fails if it exists) and return it."""
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write tables under ``out`` as one unit; return the folder of each.

    Every attempt writes into a folder of its own; the list of folders,
    written last, makes the attempt count.  A job that stopped on the way
    can therefore be run again, and one that is done returns what it wrote.
    The tables are written side by side, so that small ones use the cores
    that the last tasks of large ones leave idle.
    """
    done = published(spark, out)
    if done is None:
        attempt = os.path.join(out, f"attempt-{uuid.uuid4().hex}")
        with ThreadPoolExecutor(len(tables)) as pool:
            writes = [pool.submit(inheritable_thread_target(spark)(partial(write_new, table, os.path.join(attempt, name))))
                      for name, table in tables.items()]
        for write in writes:
            write.result()
        folders = [F.struct(F.lit(name).alias("name"), F.lit(os.path.join(attempt, name)).alias("path")) for name in tables]
        write_new(spark.range(1, numPartitions=1).select(F.inline(F.array(*folders))), os.path.join(out, f"published-{os.path.basename(attempt)}"))
        done = published(spark, out)
    return done


def published(spark: SparkSession, out: str) -> dict[str, str] | None:
    """Folder of each table of a finished job, or None if it has not finished."""
    if path_kind(spark, out) is None:
        return None
    marks = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "part-*").load(out).select("path").where("path like '%/published-attempt-%'")
    first = marks.agg(F.min("path")).first()[0]
    return None if first is None else {row.name: row.path for row in spark.read.parquet(os.path.dirname(first)).collect()}


def snapshot_path(table: str, version: int) -> str:
    """Where ``publish`` puts a snapshot of a growing table: beside the table, by version."""
    return os.path.join(table.rstrip("/") + "-snapshots", f"{version:012}")


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, dict[str, str] | None]:
    """Version and tables of the newest finished snapshot, or (-1, None)."""
    folder = os.path.dirname(snapshot_path(table, 0))
    for version in sorted(subfolders(spark, folder), reverse=True):
        done = published(spark, os.path.join(folder, version))
        if done is not None:
            return int(version), done
    return -1, None

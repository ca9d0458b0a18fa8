"""Keyed tables updated by merging batches, kept as immutable versions.

Each merge writes a complete new version folder (``version=<n>``) beside
the old ones and the writer's ``_SUCCESS`` marker makes it current.  Readers
take the newest complete version, so a job that dies mid-write leaves the
previous version in force, and nothing is ever deleted or rewritten in
place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.sources import fs

_PREFIX = "version="


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete version numbers under ``root``, ascending."""
    out = []
    for name in fs.list_dirs(spark, root):
        if name.startswith(_PREFIX) and fs.is_complete(spark, f"{root}/{name}"):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return f"{root}/{_PREFIX}{vs[-1]:06d}" if vs else None


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete version, or an empty frame with ``schema``."""
    p = current_path(spark, root)
    if p is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(p)


def commit(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version and return its folder."""
    spark = df.sparkSession
    names = [n for n in fs.list_dirs(spark, root) if n.startswith(_PREFIX)]
    nxt = 1 + max([int(n[len(_PREFIX):]) for n in names], default=0)
    path = f"{root}/{_PREFIX}{nxt:06d}"
    df.write.mode("error").parquet(path)
    return path


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (then all columns).

    ``max`` over a struct is combined partially before the shuffle, so the
    merge is one aggregation and a key with many rows never meets in one
    task's memory all at once.  Exact repeats collapse to one row.
    """
    value_cols = [c for c in rows.columns]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*value_cols).alias("v"))
    best = rows.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best.v.{c}").alias(c) for c in value_cols])


def merge_latest(spark: SparkSession, root: str, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> str:
    """Upsert ``batch``: a row replaces the stored one only if it orders later.

    Rerunning the same batch gives the same rows (the merge is idempotent).
    """
    current = read_current(spark, root, batch.schema)
    merged = latest_per_key(current.unionByName(batch), keys, order)
    return commit(merged, root)

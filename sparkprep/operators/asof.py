"""For every row, what its key reported last before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_before(rows: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among earlier rows of the same keys, or null.

    ``order`` must tell all rows of a key apart, and ``bucket`` must grow with it (the
    day of a time, for instance).  Rows are ordered within a key and bucket only, so
    a key with very many rows is spread over tasks.  What an earlier bucket reported
    last comes from one row per key and bucket.  ``rows`` is read twice: give it a
    stored table.
    """
    place = [*keys, bucket]
    ordering = F.struct(*order)
    reports = rows.groupBy(*place).agg(F.max_by(value, F.when(value.isNotNull(), ordering)).alias("_reported"))
    buckets = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = reports.select(*place, F.last("_reported", ignorenulls=True).over(buckets).alias("_carried"))
    earlier = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn(name, F.last(value, ignorenulls=True).over(earlier)).join(carried, place)
    return found.withColumn(name, F.coalesce(name, "_carried")).drop("_carried")

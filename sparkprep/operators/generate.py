"""Row generators: number, date and label series, dense grids, panels.

Series are built with ``spark.range`` (parallel, no array in one task) where
the length can grow, and with ``sequence``/``explode`` per row where each row
only expands into a bounded run (days of a calendar range, marks of a
duration).  A dense entity-by-day grid is produced by expanding each entity
row into its days (and labels), so it needs no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.hashing import hashed_int


def int_series(spark: SparkSession, lo: int, hi: int, step: int = 1, name: str = "id") -> DataFrame:
    """One row per integer from ``lo`` to ``hi``, both included (bigint)."""
    if step <= 0:
        raise ValueError("step must be positive")
    return spark.range(lo, hi + 1, step).withColumnRenamed("id", name)


def int_series_upto(spark: SparkSession, n_col: DataFrame, name: str = "id") -> DataFrame:
    """One row per integer 1..n where ``n_col`` is a one-row frame holding ``n``.

    The count stays inside the plan (no action on the driver); each of the n
    values is produced by ``explode(sequence(1, n))`` on that single row.
    """
    n = F.col(n_col.columns[0])
    return n_col.select(
        F.explode(F.when(n >= 1, F.sequence(F.lit(1).cast(n_col.schema[0].dataType), n))).alias(name)
    )


def date_series(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    n_days = (end_d - start_d).days
    if n_days < 0:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(0, n_days + 1).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias(name)
    )


def days_between(lo: Column | str, hi: Column | str) -> Column:
    """Array of every date from ``lo`` to ``hi`` inclusive (empty if hi < lo)."""
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    return F.when(
        hi_c >= lo_c, F.sequence(lo_c, hi_c, F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))


def label_series(spark: SparkSession, prefix: str, n: int, name: str = "col_name") -> DataFrame:
    """Labels ``prefix1`` .. ``prefix{n}``, unpadded."""
    return spark.range(1, n + 1).select(F.concat(F.lit(prefix), F.col("id")).alias(name))


def labels(prefix: str, n: int) -> list[str]:
    """The label values ``prefix1`` .. ``prefix{n}`` as a Python list."""
    return [f"{prefix}{k}" for k in range(1, n + 1)]


def text_order(values: list[str]) -> list[str]:
    """Labels in the order a data-driven pivot gives them (plain text order)."""
    return sorted(values)


def expand_days(entities: DataFrame, start: dt.date | str, end: dt.date | str, name: str = "calendar_date") -> DataFrame:
    """Every entity row repeated for every day from ``start`` to ``end``.

    A per-row generator: the output keeps the entity partitioning and needs
    neither a join nor a shuffle.
    """
    return entities.withColumn(
        name, F.explode(days_between(F.lit(dt.date.fromisoformat(str(start))), F.lit(dt.date.fromisoformat(str(end)))))
    )


def expand_labels(rows: DataFrame, values: list[str], name: str = "col_name") -> DataFrame:
    """Every row repeated once per label of a fixed list (a per-row generator)."""
    return rows.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def synthetic_panel(
    spark: SparkSession,
    n_entities: int,
    start: dt.date | str,
    end: dt.date | str,
    attribute_labels: list[str],
    seed: int = 1,
    entity: str = "client_id",
    day: str = "calendar_date",
    digits: int = 10,
    tag: str | None = "table_id",
    tag_range: int = 1_000_000,
) -> DataFrame:
    """Dense entity-by-day panel with one repeatable digit per attribute.

    Each cell is ``hashed_int(seed, entity, day, label) % digits`` and the
    optional row tag is ``hashed_int(seed, tag, entity, day) % tag_range``,
    so values never depend on partitioning.  Attribute columns come in
    plain text order of their labels, as a pivot would give them.  The panel
    is generated wide directly: one projected column per attribute, no long
    grid and no pivot shuffle.
    """
    ids = spark.range(1, n_entities + 1).select(F.col("id").cast("int").alias(entity))
    panel = expand_days(ids, start, end, day)
    day_text = F.date_format(F.col(day), "yyyy-MM-dd")
    cols = [F.col(entity), F.col(day)]
    for label in text_order(list(attribute_labels)):
        cols.append(
            (hashed_int(seed, F.col(entity), day_text, F.lit(label)) % digits).cast("int").alias(label)
        )
    if tag is not None:
        cols.append((hashed_int(seed, F.lit(tag), F.col(entity), day_text) % tag_range).cast("int").alias(tag))
    return panel.select(*cols)


def long_grid_panel(
    spark: SparkSession,
    n_entities: int,
    start: dt.date | str,
    end: dt.date | str,
    attribute_labels: list[str],
    seed: int = 1,
) -> DataFrame:
    """The long form of the panel: entity x day x label with a digit each.

    Kept for jobs that want the long grid itself (counts per day, pivots);
    days and labels are generated per entity row, with no join.
    """
    ids = spark.range(1, n_entities + 1).select(F.col("id").cast("int").alias("client_id"))
    g = expand_labels(expand_days(ids, start, end), list(attribute_labels))
    return g.withColumn(
        "val",
        (hashed_int(seed, F.col("client_id"), F.date_format("calendar_date", "yyyy-MM-dd"), F.col("col_name")) % 10).cast("int"),
    )

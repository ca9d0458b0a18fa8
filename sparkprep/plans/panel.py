"""Synthetic dense panels, their key joins, and number/date/label series.

The synthetic panel stands in for wide client readings: its layout (the
attribute labels) is taken from ``client_readings``, its size from
parameters.  Values are hashed from the seed and cell key, so two runs, or
two cluster layouts, give the same panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators.generate import days_between, synthetic_panel as make_panel
from sparkprep.operators.reshape import deduplicate, join_on_keys
from sparkprep.plans.readings import PANEL_END, PANEL_LABELS, PANEL_START
from sparkprep.session import prepare, read_table

N_CLIENTS = 200


def _panel(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    prepare(spark)
    return make_panel(spark, N_CLIENTS, PANEL_START, PANEL_END, PANEL_LABELS, seed=seed)


def synthetic_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 clients x 84 days, a hashed digit per attribute, and a row tag."""
    return _panel(spark, data_dir, seed=1)


def joined_panels(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Panels with seeds 1 and 2 joined on client and day (right names get ``_r``)."""
    left = _panel(spark, data_dir, seed=1)
    right = _panel(spark, data_dir, seed=2)
    return join_on_keys(left, right, ["client_id", "calendar_date"], how=how, suffix="_r")


def panel_join_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left join of two tagged panels with whole-row duplicates removed."""
    return deduplicate(joined_panels(spark, data_dir, "left"))


def panel_inner_join_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join of two tagged panels with whole-row duplicates removed."""
    return deduplicate(joined_panels(spark, data_dir, "inner"))


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last order date, both included."""
    prepare(spark)
    orders = read_table(spark, data_dir, "orders")
    bounds = orders.agg(F.to_date(F.min("o_orderdate")).alias("lo"), F.to_date(F.max("o_orderdate")).alias("hi"))
    return bounds.select(F.explode(days_between("lo", "hi")).alias("day"))


def id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers 1..n, n the number of customers.

    The count is a scalar action; the series itself is ``spark.range``, built
    in parallel with no array in any single task.
    """
    prepare(spark)
    n = read_table(spark, data_dir, "customer").count()
    return spark.range(1, n + 1).select(F.col("id").cast("bigint").alias("id"))


_DIGIT = "CAST(('0x' || substr(md5(concat_ws(':', {parts})), 1, 8))::BIGINT % {m} AS INT)"


def _panel_sql(seed: int, suffix: str = "") -> str:
    cols = []
    for lab in sorted(PANEL_LABELS):
        parts = f"'{seed}', CAST(c AS VARCHAR), strftime(d, '%Y-%m-%d'), '{lab}'"
        cols.append(_DIGIT.format(parts=parts, m=10) + f" AS {lab}{suffix}")
    tag = _DIGIT.format(parts=f"'{seed}', 'table_id', CAST(c AS VARCHAR), strftime(d, '%Y-%m-%d')", m=1000000)
    return (
        f"SELECT CAST(c AS INT) AS client_id, CAST(d AS DATE) AS calendar_date, {', '.join(cols)}, {tag} AS table_id{suffix} "
        "FROM range(1, 201) a(c), generate_series(DATE '2024-01-01', DATE '2024-03-24', INTERVAL 1 DAY) b(d)"
    )


SYNTHETIC_PANEL_SQL = _panel_sql(1)
PANEL_JOIN_DEDUP_SQL = (
    f"SELECT DISTINCT * FROM ({_panel_sql(1)}) l LEFT JOIN ({_panel_sql(2, '_r')}) r USING (client_id, calendar_date)"
)
CALENDAR_DAYS_SQL = (
    "SELECT CAST(g.d AS DATE) AS day FROM (SELECT CAST(min(o_orderdate) AS DATE) lo, CAST(max(o_orderdate) AS DATE) hi "
    "FROM orders) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)"
)
ID_RANGE_SQL = "SELECT id FROM range(1, 1 + (SELECT count(*) FROM customer)) t(id)"

"""The daily panel over time: what late readings changed, and gaps filled forward."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.operators.generate import text_order
from sparkprep.plans.readings import CELL, COUNTED_READINGS_SQL, PANEL_END, PANEL_LABELS, PANEL_START, counted_readings, daily_panel
from sparkprep.session import prepare, read_table


def restated_cells(readings: DataFrame) -> DataFrame:
    """Cells whose value at the end of their day differs from the value known now.

    The last recorded reading counts; among readings of the same time, the
    smallest value.  Both views come from one aggregation that combines on the
    map side.  Cells first read after their day have a null ``on_time_val``.
    """
    r = counted_readings(readings).where(F.col("val").isNotNull())
    latest = F.struct(F.col("recorded_at").alias("at"), (-F.col("val").cast("bigint")).alias("minus_val"))
    on_time = F.to_date("recorded_at") <= F.col("calendar_date")
    cells = r.groupBy(*CELL).agg(F.max(F.when(on_time, latest)).alias("then"), F.max(latest).alias("now"))
    return cells.select(
        *CELL,
        (-F.col("then.minus_val")).cast("int").alias("on_time_val"),
        (-F.col("now.minus_val")).cast("int").alias("final_val"),
        F.col("now.at").alias("final_at"),
    ).where(~F.col("on_time_val").eqNullSafe(F.col("final_val")))


def carried_forward(
    readings: DataFrame, start: dt.date = PANEL_START, end: dt.date = PANEL_END, labels: list[str] = PANEL_LABELS
) -> DataFrame:
    """Every client on every day, each attribute holding its last known value.

    Values are carried over the days that have readings; each such day is then
    repeated up to the next one.  Days before a client's first reading are null.
    """
    day = F.col("calendar_date")
    known = daily_panel(readings.where(F.col("val").isNotNull() & day.between(F.lit(start), F.lit(end))), labels)
    by_day = Window.partitionBy("client_id").orderBy("calendar_date")
    columns = text_order(labels)
    filled = known.select(
        "client_id",
        "calendar_date",
        *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in columns],
        F.when(F.lag("calendar_date").over(by_day).isNull(), F.lit(start)).otherwise(day).alias("from_day"),
        F.coalesce(F.date_sub(F.lead("calendar_date").over(by_day), 1), F.lit(end)).alias("to_day"),
    )
    days = filled.withColumn("panel_day", F.explode(F.sequence("from_day", "to_day")))
    return days.select(
        "client_id",
        F.col("panel_day").alias("calendar_date"),
        *[F.when(F.col("panel_day") >= day, F.col(c)).alias(c) for c in columns],
    )


def panel_restated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel cell that late readings added or changed."""
    return restated_cells(read_table(prepare(spark), data_dir, "client_readings"))


def panel_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily client panel without gaps."""
    return carried_forward(read_table(prepare(spark), data_dir, "client_readings"))


# DuckDB statements of the same jobs, used by the tests.
PANEL_RESTATED_CELLS_SQL = f"""
WITH r AS (
  SELECT *, CAST(recorded_at AS DATE) <= calendar_date AS on_time FROM ({COUNTED_READINGS_SQL}) WHERE val IS NOT NULL
), final AS (
  SELECT client_id, calendar_date, attribute, val, recorded_at FROM r
  QUALIFY row_number() OVER (PARTITION BY client_id, calendar_date, attribute ORDER BY recorded_at DESC, val) = 1
), early AS (
  SELECT client_id, calendar_date, attribute, val FROM r WHERE on_time
  QUALIFY row_number() OVER (PARTITION BY client_id, calendar_date, attribute ORDER BY recorded_at DESC, val) = 1
)
SELECT client_id, calendar_date, attribute, early.val, final.val, final.recorded_at
FROM final LEFT JOIN early USING (client_id, calendar_date, attribute)
WHERE early.val IS DISTINCT FROM final.val
"""
PANEL_CARRY_FORWARD_SQL = f"""
WITH r AS (
  SELECT client_id, calendar_date, attribute, val FROM ({COUNTED_READINGS_SQL})
  WHERE val IS NOT NULL AND calendar_date BETWEEN DATE '{PANEL_START}' AND DATE '{PANEL_END}'
  QUALIFY row_number() OVER (PARTITION BY client_id, calendar_date, attribute ORDER BY recorded_at, val) = 1
), days AS (
  SELECT client_id, CAST(d AS DATE) AS calendar_date FROM (SELECT DISTINCT client_id FROM r),
    generate_series(DATE '{PANEL_START}', DATE '{PANEL_END}', INTERVAL 1 DAY) g(d)
)
SELECT d.client_id, d.calendar_date,
  {", ".join(f"max_by(val, r.calendar_date) FILTER (WHERE attribute = '{c}') AS {c}" for c in text_order(PANEL_LABELS))}
FROM days d LEFT JOIN r ON r.client_id = d.client_id AND r.calendar_date <= d.calendar_date
GROUP BY d.client_id, d.calendar_date
"""

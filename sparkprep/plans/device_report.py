"""The daily report of every device: activity, errors, time open and firmware."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.plans.device_periods import DAY, DEVICE_EVENTS_SQL, timed_events
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources.files import write_then_read

DAY_SECONDS = 86_400
HOUR_SECONDS = 3600
#: Silent days are made in blocks, so that a device with one date far off needs no long array.
BLOCK_DAYS = 1000


def _activity(events: DataFrame) -> DataFrame:
    """Counts, mean value and last firmware of each device and day, combined before the shuffle."""
    reported = F.when(F.col("firmware").isNotNull(), F.struct("time", "event_id"))
    return events.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("action") == "error").alias("n_errors"),
        F.avg("value").alias("mean_value"),
        F.max("time").alias("last_time"),
        F.max_by("firmware", reported).alias("firmware"),
    )


def _merged(spells: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Unite a key's spells, which follow each other in ``order``, with the time open between them."""
    until_next = F.lead("first_switch").over(Window.partitionBy(*keys).orderBy(*order)) - F.col("last_switch")
    gap = F.when(F.col("left_open"), F.coalesce(until_next, F.lit(0))).otherwise(0)
    return spells.withColumn("open_between", F.col("open_between") + gap).groupBy(*keys).agg(
        F.min("first_switch").alias("first_switch"),
        F.max("last_switch").alias("last_switch"),
        F.max_by("left_open", F.struct(*order)).alias("left_open"),
        F.sum("open_between").alias("open_between"),
    )


def _switches(events: DataFrame) -> DataFrame:
    """First and last open or close of each device and day, and the seconds open between them.

    Only the switches of one hour are ordered in one task; a day unites 24 hours at most.
    """
    single = events.where(F.col("action").isin("open", "close")).select(
        *DAY, F.floor(F.col("time") / HOUR_SECONDS).alias("hour"), "time", "event_id",
        F.col("time").alias("first_switch"), F.col("time").alias("last_switch"),
        (F.col("action") == "open").alias("left_open"), F.lit(0).cast("bigint").alias("open_between"),
    )
    return _merged(_merged(single, [*DAY, "hour"], ["time", "event_id"]), DAY, ["hour"])


def daily_report(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """One row per device and UTC day, from its first event to its last.

    Events are first reduced to one row per device and active day.  What lasts
    beyond a day (an open device, its firmware) is carried over those rows, and
    each then fills the silent days up to the next, so no step orders all events
    of a device, and none orders its silent days.  A device that is never closed
    again counts as open until its last event.
    """
    events = write_then_read(timed_events(lines, "value", "firmware"), new_run_dir(spark, "device_events"))
    by_day = Window.partitionBy("device_id").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = _activity(events).join(_switches(events), DAY, "left").select(
        "*",
        F.lead("day").over(by_day).alias("next_day"),
        F.coalesce(F.last("left_open", ignorenulls=True).over(before), F.lit(False)).alias("found_open"),
        F.last("firmware", ignorenulls=True).over(by_day).alias("known_firmware"),
    )
    start = F.col("day") * DAY_SECONDS
    end = F.when(F.col("next_day").isNull(), F.col("last_time")).otherwise(start + DAY_SECONDS)
    stays_open = F.coalesce("left_open", "found_open")
    before_first = F.when(F.col("found_open"), F.coalesce("first_switch", end) - start).otherwise(0)
    after_last = F.when(F.col("left_open"), end - F.col("last_switch")).otherwise(0)
    open_seconds = before_first + F.coalesce("open_between", F.lit(0)) + after_last

    until = F.coalesce(F.col("next_day") - 1, F.col("day"))
    blocks = days.select(
        "*", stays_open.alias("stays_open"), open_seconds.alias("open_seconds"), until.alias("until"),
        F.explode(F.sequence("day", until, F.lit(BLOCK_DAYS).cast("bigint"))).alias("block"),
    )
    filled = blocks.select("*", F.explode(F.sequence("block", F.least("until", F.col("block") + BLOCK_DAYS - 1))).alias("on"))
    active = F.col("on") == F.col("day")
    return filled.select(
        "device_id",
        F.date_from_unix_date(F.col("on").cast("int")).alias("day"),
        F.when(active, F.col("n_events")).otherwise(0).alias("n_events"),
        F.when(active, F.col("n_errors")).otherwise(0).alias("n_errors"),
        F.when(active, F.col("mean_value")).alias("mean_value"),
        F.when(active, F.col("open_seconds")).when(F.col("stays_open"), DAY_SECONDS).otherwise(0).alias("open_seconds"),
        F.col("known_firmware").alias("firmware"),
    )


def device_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every device did on each day, silent days included."""
    return daily_report(spark, read_table(prepare(spark), data_dir, "event_lines"))


# DuckDB statement of the same job, used by the tests.
DEVICE_DAILY_REPORT_SQL = f"""
WITH e AS (
  SELECT d.device_id, d.event_id, d.action, d.time, d.value, l.body->>'$.firmware' AS firmware, d.time // 86400 AS d
  FROM ({DEVICE_EVENTS_SQL}) d JOIN event_lines l USING (file_path, line_no)
), grid AS (
  SELECT device_id, unnest(generate_series(min(d), max(d))) AS d, max(time) AS last_time FROM e GROUP BY device_id
), switches AS (
  SELECT *, lag(action) OVER (PARTITION BY device_id ORDER BY time, event_id) AS before FROM e WHERE action IN ('open', 'close')
), periods AS (
  SELECT device_id, action, time AS opened, lead(time) OVER (PARTITION BY device_id ORDER BY time, event_id) AS closed
  FROM switches WHERE before IS NULL OR before <> action
), open_days AS (
  SELECT g.device_id, g.d,
    sum(least(coalesce(closed, last_time), (g.d + 1) * 86400) - greatest(opened, g.d * 86400)) AS open_seconds
  FROM grid g JOIN periods p ON p.device_id = g.device_id AND p.action = 'open'
    AND opened < (g.d + 1) * 86400 AND coalesce(closed, last_time) > g.d * 86400
  GROUP BY ALL
), daily AS (
  SELECT device_id, d, count(*) AS n, count(*) FILTER (WHERE action = 'error') AS n_errors, avg(value) AS mean_value,
    last(firmware ORDER BY time, event_id) FILTER (WHERE firmware IS NOT NULL) AS firmware
  FROM e GROUP BY ALL
)
SELECT device_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, coalesce(n, 0) AS n_events, coalesce(n_errors, 0) AS n_errors, mean_value,
  coalesce(open_seconds, 0) AS open_seconds, last_value(firmware IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY d) AS firmware
FROM grid LEFT JOIN daily USING (device_id, d) LEFT JOIN open_days USING (device_id, d)
"""

"""Sessions and open periods of devices, from their landed event lines.

One device may send a large share of all events, so no step orders all events
of a device in one task.  Events are ordered within a device and UTC day; what
crosses midnight is settled afterwards on a few rows per device and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.plans.events import PARSED_EVENTS_SQL, first_occurrences
from sparkprep.session import prepare, read_table

SESSION_GAP_SECONDS = 1800
DAY = ["device_id", "day"]


def utc_time(seconds: Column | str) -> Column:
    """Epoch seconds as a UTC timestamp without zone."""
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def timed_events(lines: DataFrame, *more: str) -> DataFrame:
    """Each event once, with its UTC day and ``more`` fields; events without device or time are left out."""
    events = first_occurrences(lines, ["event_id", "device_id", "action", "time", *more])
    events = events.where(F.col("device_id").isNotNull() & F.col("time").isNotNull())
    return events.select("device_id", F.floor(F.col("time") / 86400).alias("day"), "time", "event_id", "action", *more)


def _merge_runs(runs: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join runs (``start``, ``end``, ``n``) of a key that lie less than ``gap`` seconds apart."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    new_run = F.coalesce(F.col("start") - F.lag("end").over(order) >= gap, F.lit(True))
    numbered = runs.withColumn("new_run", new_run.cast("int")).withColumn("run", F.sum("new_run").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")
    )


def device_sessions(lines: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of a device's events with less than ``gap`` seconds between neighbours.

    Sessions are first formed within each day, which leaves at most one run per
    ``gap`` seconds of the day, and then joined across midnight.
    """
    moments = timed_events(lines).groupBy(*DAY, "time").agg(F.count(F.lit(1)).alias("n"))
    within_day = _merge_runs(moments.select(*DAY, F.col("time").alias("start"), F.col("time").alias("end"), "n"), DAY, gap)
    sessions = _merge_runs(within_day, ["device_id"], gap)
    return sessions.select(
        "device_id", utc_time("start").alias("session_start"), utc_time("end").alias("session_end"), F.col("n").alias("n_events")
    )


def open_periods(lines: DataFrame) -> DataFrame:
    """From each opening of a device to its next close; null when none follows.

    Within a day only changes between open and close are kept, so the row after
    an open is its close.  The first change of a day depends on how the last
    earlier day ended, and an open left at the end of a day on the first close
    of a later day; both come from one row per device and day.
    """
    switches = timed_events(lines).where(F.col("action").isin("open", "close"))
    in_order = Window.partitionBy(*DAY).orderBy("time", "event_id")
    changes = (
        switches.withColumn("before", F.lag("action").over(in_order))
        .where(F.col("before").isNull() | (F.col("before") != F.col("action")))
        .withColumn("closed", F.lead("time").over(in_order))
    )
    days = changes.groupBy(*DAY).agg(
        F.max_by("action", F.struct("time", "event_id")).alias("last_action"),
        F.min(F.when(F.col("action") == "close", F.col("time"))).alias("first_close"),
    )
    by_day = Window.partitionBy("device_id").orderBy("day")
    later_days = Window.partitionBy("device_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    edges = days.select(
        *DAY,
        F.lag("last_action").over(by_day).alias("day_before"),
        F.last("first_close", ignorenulls=True).over(later_days).alias("later_close"),
    )
    begins = (F.col("action") == "open") & (F.coalesce("before", "day_before", F.lit("close")) == "close")
    closed = F.coalesce("closed", "later_close")
    return changes.join(edges, DAY).where(begins).select(
        F.col("event_id").alias("open_event_id"),
        "device_id",
        utc_time("time").alias("opened_at"),
        utc_time(closed).alias("closed_at"),
        (closed - F.col("time")).alias("open_seconds"),
    )


def events_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and event count of every device session."""
    return device_sessions(read_table(prepare(spark), data_dir, "event_lines"))


def events_open_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods during which each device was open."""
    return open_periods(read_table(prepare(spark), data_dir, "event_lines"))


# DuckDB statements of the same jobs, used by the tests.
DEVICE_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_path, line_no) AS rn
  FROM ({PARSED_EVENTS_SQL}) WHERE event_id IS NOT NULL)
WHERE rn = 1 AND device_id IS NOT NULL AND time IS NOT NULL
"""
EVENTS_DEVICE_SESSIONS_SQL = f"""
WITH gaps AS (
  SELECT device_id, time, event_id,
    CASE WHEN time - lag(time) OVER (PARTITION BY device_id ORDER BY time, event_id) < 1800 THEN 0 ELSE 1 END AS starts
  FROM ({DEVICE_EVENTS_SQL})
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY time, event_id ROWS UNBOUNDED PRECEDING) AS s FROM gaps
)
SELECT device_id, to_timestamp(min(time)) AT TIME ZONE 'UTC', to_timestamp(max(time)) AT TIME ZONE 'UTC', count(*)
FROM numbered GROUP BY device_id, s
"""
EVENTS_OPEN_PERIODS_SQL = f"""
WITH a AS (
  SELECT *, lag(action) OVER (PARTITION BY device_id ORDER BY time, event_id) AS before,
    min(CASE WHEN action = 'close' THEN time END) OVER (
      PARTITION BY device_id ORDER BY time, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed
  FROM ({DEVICE_EVENTS_SQL}) WHERE action IN ('open', 'close')
)
SELECT event_id, device_id, to_timestamp(time) AT TIME ZONE 'UTC', to_timestamp(closed) AT TIME ZONE 'UTC', closed - time
FROM a WHERE action = 'open' AND (before IS NULL OR before = 'close')
"""

"""Errors of devices, with what the device was doing and running at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators.asof import with_last_before
from sparkprep.plans.device_periods import DEVICE_EVENTS_SQL, timed_events, utc_time
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources.files import write_then_read

ORDER = ["time", "event_id"]


def firmware_at_errors(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Each error event with the firmware that its device last reported before it."""
    events = timed_events(lines, "firmware").where((F.col("action") == "error") | F.col("firmware").isNotNull())
    events = write_then_read(events, new_run_dir(spark, "firmware_reports"))
    report = F.when(F.col("firmware").isNotNull(), F.struct("firmware", "time"))
    found = with_last_before(events, ["device_id"], "day", ORDER, report, "report")
    return found.where("action = 'error'").select(
        "event_id", "device_id", utc_time("time").alias("error_at"),
        F.col("report.firmware").alias("firmware"), utc_time("report.time").alias("firmware_at"),
    )


def errors_while_open(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Errors that happened while their device was open, with the opening that began the period.

    A device is open while the last switch before is an ``open``.  The period began
    with the last ``open`` that itself found the device closed.
    """
    events = timed_events(lines).where(F.col("action").isin("open", "close", "error"))
    events = write_then_read(events, new_run_dir(spark, "device_switches"))
    switch = F.when(F.col("action") != "error", F.col("action"))
    known = with_last_before(events, ["device_id"], "day", ORDER, switch, "state")
    # Opens of an open device, and errors of a closed one, tell nothing more.
    is_open = F.coalesce(F.col("state") == "open", F.lit(False))
    known = write_then_read(
        known.where(((F.col("action") == "open") & ~is_open) | ((F.col("action") == "error") & is_open)),
        new_run_dir(spark, "device_openings"),
    )
    opening = F.when(F.col("action") == "open", F.struct("event_id", "time"))
    found = with_last_before(known, ["device_id"], "day", ORDER, opening, "opening")
    return found.where("action = 'error'").select(
        "event_id", "device_id", utc_time("time").alias("error_at"),
        F.col("opening.event_id").alias("open_event_id"), utc_time("opening.time").alias("opened_at"),
    )


def events_firmware_at_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmware that every failing device was last known to run."""
    return firmware_at_errors(spark, read_table(prepare(spark), data_dir, "event_lines"))


def events_errors_while_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of open devices, each with the period it falls in."""
    return errors_while_open(spark, read_table(prepare(spark), data_dir, "event_lines"))


# DuckDB statements of the same jobs, used by the tests.
EVENTS_FIRMWARE_AT_ERROR_SQL = f"""
WITH e AS (
  SELECT d.*, l.body->>'$.firmware' AS firmware FROM ({DEVICE_EVENTS_SQL}) d JOIN event_lines l USING (file_path, line_no)
), r AS (
  SELECT *, last_value(CASE WHEN firmware IS NOT NULL THEN {{'f': firmware, 't': time}} END IGNORE NULLS) OVER (
    PARTITION BY device_id ORDER BY time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS report
  FROM e
)
SELECT event_id, device_id, to_timestamp(time) AT TIME ZONE 'UTC', report.f, to_timestamp(report.t) AT TIME ZONE 'UTC'
FROM r WHERE action = 'error'
"""
EVENTS_ERRORS_WHILE_OPEN_SQL = f"""
WITH s AS (
  SELECT *, lag(action) OVER (PARTITION BY device_id ORDER BY time, event_id) AS before
  FROM ({DEVICE_EVENTS_SQL}) WHERE action IN ('open', 'close')
), p AS (
  SELECT *, lead(time) OVER w AS end_time, lead(event_id) OVER w AS end_id
  FROM s WHERE before IS NULL OR before <> action WINDOW w AS (PARTITION BY device_id ORDER BY time, event_id)
)
SELECT e.event_id, e.device_id, to_timestamp(e.time) AT TIME ZONE 'UTC', p.event_id, to_timestamp(p.time) AT TIME ZONE 'UTC'
FROM ({DEVICE_EVENTS_SQL}) e JOIN p ON e.device_id = p.device_id AND e.action = 'error' AND p.action = 'open'
  AND (e.time, e.event_id) > (p.time, p.event_id)
  AND (p.end_time IS NULL OR (e.time, e.event_id) < (p.end_time, p.end_id))
"""

"""Device event jobs: file ingestion with a stored schema, reconciliation,
per-file lateness, daily action counts and a keyed upsert.

The ingestion jobs take the landing folder of JSON-lines files; the others
work on the landing table (``event_lines``: one row per landed line with its
file, line number and landing time), parsing each line with ``from_json``.

Skew: one device sends about a tenth of all lines.  Per-device counts group
by (device, day) and combine partially on the map side, so the hot device is
split by day and pre-aggregated before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.temporal import known_epoch
from sparkprep.operators.reshape import first_by_order, pivot_wide
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources import fs
from sparkprep.streaming import ingest

EVENT_FIELDS = "event_id bigint, device_id string, action string, time bigint, value double, firmware string, message string"
ACTIONS = ["open", "close", "ping", "update", "error"]
WAVE_CUTS = [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]


# --- jobs on a landing folder ----------------------------------------------------


def autoload(spark: SparkSession, landing: str, table: str, state_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One ingestion run over the JSON files in ``landing``."""
    prepare(spark)
    return ingest.ingest_files(spark, landing, table, state_root, "json", max_files_per_trigger=max_files_per_trigger)


def schema_report(spark: SparkSession, landing: str, state_root: str) -> DataFrame:
    """The fields (name and Spark SQL type) the stream uses, stored on first call."""
    state = ingest.IngestState(state_root)
    sch = ingest.ensure_schema(spark, landing, state, "json")
    rows = [(f.name, f.dataType.simpleString()) for f in sch.fields]
    return spark.createDataFrame(rows, "field_name string, field_type string")


def source_file_counts(table: DataFrame, landing: str) -> DataFrame:
    """Ingested rows per source file, the path relative to the landing folder."""
    return ingest.loaded_row_counts(table, landing).withColumnRenamed("n_loaded", "n_rows")


def batch_scan_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Whole landing folder read once as a batch: rows, devices and firmware per action."""
    prepare(spark)
    ev = spark.read.option("recursiveFileLookup", "true").json(landing)
    firmware = F.col("firmware") if "firmware" in ev.columns else F.lit(None).cast("string")
    return ev.groupBy("action").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("device_id").alias("n_devices"),
        F.count(firmware).alias("n_firmware"),
    )


# --- jobs on the landing table ---------------------------------------------------


def parsed_lines(lines: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Landing lines with their JSON fields; malformed lines give null fields.

    A field of another type is null, and so is a ``time`` that no timestamp can hold.
    Lines without one of the ``required`` fields are left out.  They are told
    apart on the parsed record, so each line is parsed once.
    """
    timed = lambda e: e.withField("time", known_epoch(e["time"]))
    event = F.transform(F.array(F.from_json("body", EVENT_FIELDS)), timed)
    present = lambda e: reduce(and_, [e[f].isNotNull() for f in required], F.lit(True))
    return lines.select("file_path", "landed_at", "line_no", F.inline(F.filter(event, present)))


def device_daily_actions(lines: DataFrame) -> DataFrame:
    """Per device and UTC event day, lines of each action."""
    ev = parsed_lines(lines, required=("time", "device_id"))
    ev = ev.withColumn("day", F.to_date(F.timestamp_seconds("time")))
    wide = pivot_wide(ev, ["device_id", "day"], "action", ACTIONS, agg="count")
    return wide.select("device_id", "day", *[F.col(a).cast("bigint").alias(a) for a in ACTIONS])


def late_arrivals(lines: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per landed file: lines, lines older than the threshold at landing, largest lag."""
    ev = parsed_lines(lines)
    landed_us = F.unix_micros(F.col("landed_at").cast("timestamp"))
    lag_s = F.unix_seconds(F.col("landed_at").cast("timestamp")) - F.col("time")
    late = F.col("time").isNotNull() & ((landed_us - F.col("time") * 1_000_000) > threshold_seconds * 1_000_000)
    return ev.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(late).alias("n_late"),
        F.max(lag_s).cast("bigint").alias("max_lag_seconds"),
    )


def _waves(lines: DataFrame, cuts=WAVE_CUTS) -> list[DataFrame]:
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.lit(hi))
        out.append(lines.where(cond))
    return out


UPSERT_COLUMNS = ["event_id", "device_id", "action", "time", "value", "landed_at"]


def first_occurrences(lines: DataFrame, columns: list[str] = UPSERT_COLUMNS) -> DataFrame:
    """One row per event_id: its first occurrence by landing time, file, line."""
    ev = parsed_lines(lines, required=("event_id",))
    order = [("landed_at", "asc_nulls_last"), ("file_path", "asc_nulls_last"), ("line_no", "asc_nulls_last")]
    return first_by_order(ev, ["event_id"], order, [c for c in columns if c != "event_id"]).select(*columns)


def upsert_new_keys(spark: SparkSession, table_root: str, batch_lines: DataFrame) -> None:
    """Append the batch's events whose event_id the table does not hold yet.

    The table is an append-only Parquet folder; each merge writes only new
    keys (an anti-join against the stored keys, which are the only column
    read), so rerunning a batch or a redelivered file adds nothing.
    """
    new = first_occurrences(batch_lines)
    if fs.exists(spark, table_root):
        # The declared schema also fits a folder that a failed first merge left empty.
        stored = spark.read.schema("event_id bigint").parquet(table_root)
        new = new.join(stored, "event_id", "left_anti")
    new.write.mode("append").parquet(table_root)


def dedup_upsert(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Merge the landing table wave by wave (by landing time) into one row per event_id."""
    for wave in _waves(lines):
        upsert_new_keys(spark, table_root, wave)
    return spark.read.parquet(table_root).select(*UPSERT_COLUMNS)


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per landed file: landing time, line count and two content hashes.

    Each hash folds (line number, text) of every line, so a file with the
    same lines in the same places gets the same fingerprint whatever its
    name.  Both are plain aggregates (xor and sum of hashes), combined on the
    map side; no file's lines are ever gathered in one place.
    """
    return lines.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "body")).alias("_h1"),
        F.sum(F.hash("line_no", "body").cast("bigint")).alias("_h2"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Per landed file: the first-landed file with the same lines, and whether this is a copy.

    Files are grouped by fingerprint (file-level rows only, so the grouping
    is as small as the file list); the original of a group is the file that
    landed first, ties broken by path.
    """
    fp = file_fingerprints(lines)
    key = ["n_lines", "_h1", "_h2"]
    groups = fp.groupBy(*key).agg(
        F.min(F.struct("landed_at", "file_path")).getField("file_path").alias("original_file"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    out = fp.join(groups, key)
    return out.select(
        "file_path", "landed_at", "n_lines", "original_file",
        (F.col("file_path") != F.col("original_file")).alias("is_redelivery"), "n_copies",
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that cannot become an event, with the reason.

    ``unparsable``: the text is not a JSON object; ``missing_event_id``: it
    parses but has no integer ``event_id``.  Other fields of an unexpected type
    leave an event an event.  A projection and a filter, no shuffle.
    """
    bad = lines.where(F.from_json("body", "event_id bigint")["event_id"].isNull())
    reason = F.when(F.json_object_keys("body").isNull(), "unparsable").otherwise("missing_event_id")
    return bad.select("file_path", "line_no", "landed_at", "body", reason.alias("reason"))


def events_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file's lines under another name."""
    prepare(spark)
    return redelivered_files(read_table(spark, data_dir, "event_lines"))


def events_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters: landed event lines that cannot be loaded, with file, line and reason."""
    prepare(spark)
    return malformed_lines(read_table(spark, data_dir, "event_lines"))


def events_device_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action counts per device and event day."""
    prepare(spark)
    return device_daily_actions(read_table(spark, data_dir, "event_lines"))


def events_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late event lines per landed file."""
    prepare(spark)
    return late_arrivals(read_table(spark, data_dir, "event_lines"))


def events_dedup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event_id, merged from the landed lines in landing order."""
    prepare(spark)
    lines = read_table(spark, data_dir, "event_lines")
    return dedup_upsert(spark, lines, new_run_dir(spark, "events_by_id"))


# DuckDB statements of the same jobs, used by the tests.
PARSED_EVENTS_SQL = """
SELECT file_path, landed_at, line_no,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN TRY_CAST(body->>'$.event_id' AS BIGINT) END AS event_id,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body->>'$.device_id' END AS device_id,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body->>'$.action' END AS action,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN TRY_CAST(body->>'$.time' AS BIGINT) END AS time,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN TRY_CAST(body->>'$.value' AS DOUBLE) END AS value
FROM event_lines
"""
EVENTS_DEVICE_DAILY_ACTIONS_SQL = f"""
SELECT device_id, CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day,
  {", ".join(f"count(*) FILTER (WHERE action = '{a}') AS \"{a}\"" for a in ACTIONS)}
FROM ({PARSED_EVENTS_SQL}) WHERE time IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL
"""
EVENTS_LATE_ARRIVALS_SQL = f"""
SELECT file_path, count(*) AS n_lines,
  count(*) FILTER (WHERE time IS NOT NULL AND epoch_us(landed_at) - time * 1000000 > 3600000000) AS n_late,
  max(CAST(floor(epoch_us(landed_at) / 1000000) AS BIGINT) - time) AS max_lag_seconds
FROM ({PARSED_EVENTS_SQL}) GROUP BY file_path
"""
EVENTS_DEDUP_UPSERT_SQL = f"""
SELECT event_id, device_id, action, time, value, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_path, line_no) AS rn
  FROM ({PARSED_EVENTS_SQL}) WHERE event_id IS NOT NULL) WHERE rn = 1
"""
EVENTS_REDELIVERED_FILES_SQL = """
WITH f AS (
  SELECT file_path, min(landed_at) AS landed_at, count(*) AS n_lines,
         string_agg(CAST(line_no AS VARCHAR) || ':' || body, chr(10) ORDER BY line_no) AS content
  FROM event_lines GROUP BY file_path
), g AS (
  SELECT content, first(file_path ORDER BY landed_at, file_path) AS original_file, count(*) AS n_copies
  FROM f GROUP BY content
)
SELECT f.file_path, f.landed_at, f.n_lines, g.original_file, f.file_path <> g.original_file AS is_redelivery, g.n_copies
FROM f JOIN g USING (content)
"""
EVENTS_MALFORMED_LINES_SQL = """
SELECT file_path, line_no, landed_at, body,
  CASE WHEN NOT json_valid(body) THEN 'unparsable'
       WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
       ELSE 'missing_event_id' END AS reason
FROM event_lines
WHERE NOT json_valid(body)
   OR CASE WHEN json_valid(body) THEN json_type(body) <> 'OBJECT'
           OR try_cast(json_extract(body, '$.event_id') AS BIGINT) IS NULL ELSE false END
"""

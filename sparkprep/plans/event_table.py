"""An event table that takes landed files run by run and grows with their fields.

Below one root folder lie ``events`` (one row per event), ``quarantine`` (lines
that are no events) and ``files`` (the files loaded so far).  A run appends to
each of them, the file list last.  A run that stopped half-way is repeated
whole: events and bad lines already stored are recognised by their keys, so
nothing is stored twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.temporal import epoch_seconds_to_timestamp, known_epoch
from sparkprep.operators.reshape import first_by_order, found_labels, quoted
from sparkprep.plans.events import EVENT_FIELDS, PARSED_EVENTS_SQL, WAVE_CUTS
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources import fs

FIELD_TYPES = dict(f.split() for f in EVENT_FIELDS.split(", "))
MAX_FIELDS = 1000
LINE = ["file_path", "line_no"]


def _not_stored(spark: SparkSession, rows: DataFrame, folder: str, key: str) -> DataFrame:
    """Rows whose key (a column list with types) the folder does not hold yet."""
    if not fs.exists(spark, folder):
        return rows
    stored = spark.read.schema(key).parquet(folder)
    return rows.join(stored, stored.columns, "left_anti")


def event_fields(lines: DataFrame) -> dict[str, str]:
    """Name and type of every field in the lines; fields without a known type are text.

    Names that differ only in case are one column.  The names of the landing table's own
    columns are taken.  More than ``MAX_FIELDS`` is an error.
    """
    names = found_labels(lines.select(F.explode(F.json_object_keys("body")).alias("field")), "field", MAX_FIELDS)
    known = {n.lower() for n in FIELD_TYPES}
    new = {n.lower(): n for n in reversed(names) if n.lower() not in known | {"landed_at", *LINE}}
    return {n: t for n, t in FIELD_TYPES.items() if n in names or n == "event_id"} | {n: "string" for n in sorted(new.values())}


def load_new_files(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Add the events of files not loaded before; lines that are no events go to the quarantine.

    An event is a JSON object with an integer ``event_id``.  Its other fields are
    null where their type is not the declared one.
    """
    fresh = _not_stored(spark, lines, f"{root}/files", "file_path string")
    if fresh.isEmpty():
        return
    fields = event_fields(fresh)
    event = F.from_json("body", ", ".join(f"{quoted(n)} {t}" for n, t in fields.items()))
    parsed = fresh.select(*LINE, "landed_at", "body", F.explode(F.array(event)).alias("event"))
    is_event = F.col("event.event_id").isNotNull()

    good = parsed.where(is_event).select(*LINE, "landed_at", *[F.col(f"event.{quoted(n)}").alias(n) for n in fields])
    order = [(c, "asc_nulls_last") for c in ("landed_at", *LINE)]
    once = first_by_order(good, ["event_id"], order, ["landed_at", *[n for n in fields if n != "event_id"]])
    _not_stored(spark, once, f"{root}/events", "event_id bigint").write.mode("append").parquet(f"{root}/events")

    bad = parsed.where(~is_event).select(*LINE, "landed_at", "body")
    bad = _not_stored(spark, bad, f"{root}/quarantine", "file_path string, line_no int")
    bad.write.mode("append").parquet(f"{root}/quarantine")
    fresh.select("file_path").distinct().write.mode("append").parquet(f"{root}/files")


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    """The event table with the fields of all runs; a field never seen is null."""
    events = spark.read.option("mergeSchema", True).parquet(f"{root}/events")
    missing = {n: F.lit(None).cast(t) for n, t in FIELD_TYPES.items() if n not in events.columns}
    return events.withColumns(missing) if missing else events


def events_table_evolve(spark: SparkSession, data_dir: str, cuts: list[dt.datetime] = WAVE_CUTS) -> DataFrame:
    """One row per event, loaded in successive runs as files land."""
    lines = read_table(prepare(spark), data_dir, "event_lines")
    root = new_run_dir(spark, "event_table")
    for cut in cuts:
        load_new_files(spark, lines.where(F.col("landed_at") < F.lit(cut)), root)
    load_new_files(spark, lines, root)
    at = epoch_seconds_to_timestamp(known_epoch("time")).alias("event_time")
    return stored_events(spark, root).select("event_id", "device_id", "action", at, "value", "message", "firmware", "landed_at")


# DuckDB statement of the same job, used by the tests.
EVENTS_TABLE_EVOLVE_SQL = f"""
SELECT p.event_id, p.device_id, p.action, to_timestamp(p.time) AT TIME ZONE 'UTC', p.value,
  l.body->>'$.message', l.body->>'$.firmware', p.landed_at
FROM ({PARSED_EVENTS_SQL}) p JOIN event_lines l USING (file_path, line_no)
WHERE p.event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY p.landed_at, file_path, line_no) = 1
"""

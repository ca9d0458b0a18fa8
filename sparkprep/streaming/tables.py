"""Tables that a stream of Parquet files keeps up to date, batch by batch.

Spark numbers the batches of a stream and repeats one that it could not finish.
Each batch therefore writes to folders that carry its number, or merges in a way
that changes nothing the second time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.operators.reshape import first_by_order
from sparkprep.plans.device_periods import utc_time
from sparkprep.plans.events import parsed_lines
from sparkprep.session import new_run_dir, prepare, table_path
from sparkprep.sources import fs, versioned

WEEK_SECONDS = 7 * 86_400
LANDED = ["landed_at", "file_path", "line_no"]


def take_new_files(
    spark: SparkSession, source: str, checkpoint: str, handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None
) -> None:
    """Give the files of ``source`` that no earlier run took to ``handle(rows, batch_number)``, then stop.

    ``source`` is a table: a folder, or one file.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams one file only where the path is a pattern.
    stream = reader.parquet(f"{source[:-1]}[{source[-1]}]").writeStream.foreachBatch(handle)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


# --- events, once each -------------------------------------------------------------


def _batch(folder: str, number: int) -> str:
    return f"{folder}/batch={number}"


class EventsOnce:
    """Stores landed events once each and remembers only those that may come again.

    Below ``root``, ``events`` holds the result and ``recent`` the events of which a
    further copy would not be late yet.  Files must come in the order in which they
    landed.  A batch reads what the batch before it remembered, so its cost doesn't
    grow with the table.  Memories that this object wrote are removed once two
    later batches are stored.
    """

    def __init__(self, spark: SparkSession, root: str, late_after: int = WEEK_SECONDS):
        self.spark, self.root, self.late_after = spark, root, late_after
        self.written: set[int] = set()

    def add(self, lines: DataFrame, number: int) -> None:
        """Store a batch of landing lines: each new event once, and every late line."""
        events = parsed_lines(lines, required=("event_id",))
        landed = F.unix_micros(F.col("landed_at").cast("timestamp"))
        late = F.coalesce(landed - F.col("time") * 1_000_000 > self.late_after * 1_000_000, F.lit(True))
        events = events.select(*LANDED, "event_id", "time", "device_id", "action", late.alias("late"))
        first = first_by_order(
            events.where("NOT late"), ["event_id", "time"], [(c, "asc_nulls_last") for c in LANDED], [*LANDED, "device_id", "action", "late"]
        )
        recent, before = f"{self.root}/recent", None
        if number and fs.exists(self.spark, _batch(recent, number - 1)):
            before = self.spark.read.schema("event_id bigint, time bigint").parquet(_batch(recent, number - 1))
            first = first.join(before, ["event_id", "time"], "left_anti")
        stored = first.unionByName(events.where("late")).drop("landed_at")
        stored.write.mode("overwrite").parquet(_batch(f"{self.root}/events", number))

        seen = self.spark.read.schema(stored.schema).parquet(_batch(f"{self.root}/events", number)).where("NOT late").select("event_id", "time")
        seen = seen.unionByName(before) if before else seen
        newest = lines.agg(F.unix_seconds(F.max("landed_at").cast("timestamp"))).first()[0]
        if newest is not None:
            seen = seen.where(F.col("time") >= newest - self.late_after)
        seen.write.mode("overwrite").parquet(_batch(recent, number))
        self.written.add(number)
        if number - 2 in self.written:
            self.written.remove(number - 2)
            fs.delete(self.spark, _batch(recent, number - 2))

    def events(self) -> DataFrame:
        """All stored rows; ``late`` ones may repeat an event."""
        schema = "file_path string, line_no int, event_id bigint, time bigint, device_id string, action string, late boolean"
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/events")
        return rows.select("file_path", "line_no", "event_id", "device_id", "action", utc_time("time").alias("event_time"), "late")


def events_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events once each, and every late line, taken from a stream."""
    table = EventsOnce(prepare(spark), new_run_dir(spark, "events_once"))
    take_new_files(spark, table_path(data_dir, "event_lines"), f"{table.root}/checkpoint", table.add)
    return table.events()


# --- which rating held when --------------------------------------------------------

SNAPSHOT = ["title_id", "snapshot_at", "total_votes", "weighted_average_vote"]
PERIODS = "title_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, rating double"


def rating_periods(snapshots: DataFrame) -> DataFrame:
    """Unbroken periods of equal rating per title, the last one open.

    Of rows with equal title and time the one with most votes counts, then the best rating.
    """
    votes = [F.col("total_votes"), F.col("weighted_average_vote")]
    one = versioned.latest_per_key(snapshots.select(*SNAPSHOT), ["title_id", "snapshot_at"], votes)
    in_order = Window.partitionBy("title_id").orderBy("snapshot_at")
    before = F.lag(F.struct("weighted_average_vote")).over(in_order)
    changes = one.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.weighted_average_vote").eqNullSafe(F.col("weighted_average_vote"))
    )
    until = F.lead("snapshot_at").over(in_order)
    return changes.select("title_id", F.col("snapshot_at").alias("valid_from"), until.alias("valid_to"), F.col("weighted_average_vote").alias("rating"))


def add_snapshots(spark: SparkSession, root: str, rows: DataFrame, number: int) -> None:
    """Merge a batch of rating snapshots into the history below ``root``.

    The snapshots are kept too, as one that comes late may split a period or move its
    ends.  Only the titles of the batch are worked out anew.
    """
    rows.select(*SNAPSHOT).distinct().write.mode("overwrite").parquet(_batch(f"{root}/snapshots", number))
    snapshots = spark.read.schema(rows.select(*SNAPSHOT).schema).parquet(f"{root}/snapshots")
    touched = spark.read.schema("title_id string").parquet(_batch(f"{root}/snapshots", number)).distinct()
    settled = versioned.read_current(spark, f"{root}/history", PERIODS).join(touched, "title_id", "left_anti")
    versioned.commit(settled.unionByName(rating_periods(snapshots.join(touched, "title_id", "left_semi"))), f"{root}/history")


def ratings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each title had which rating, kept by a stream of snapshots."""
    root = new_run_dir(prepare(spark), "rating_history")
    take_new_files(spark, table_path(data_dir, "title_ratings"), f"{root}/checkpoint", partial(add_snapshots, spark, root))
    return versioned.read_current(spark, f"{root}/history", PERIODS)


# DuckDB statements of the same jobs, used by the tests.
EVENTS_STREAM_DEDUP_SQL = """
WITH e AS (
  SELECT file_path, line_no, landed_at, TRY_CAST(body->>'$.event_id' AS BIGINT) AS event_id, body->>'$.device_id' AS device_id,
    body->>'$.action' AS action, TRY_CAST(body->>'$.time' AS BIGINT) AS time
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM event_lines)
), m AS (
  SELECT *, coalesce(epoch_us(landed_at) - time * 1000000 > 7 * 86400 * 1000000::BIGINT, true) AS late FROM e WHERE event_id IS NOT NULL
)
SELECT file_path, line_no, event_id, device_id, action, to_timestamp(time) AT TIME ZONE 'UTC', late FROM m
QUALIFY late OR row_number() OVER (PARTITION BY event_id, time, late ORDER BY landed_at, file_path, line_no) = 1
"""
RATINGS_HISTORY_SQL = """
WITH one AS (
  SELECT title_id, snapshot_at, weighted_average_vote AS rating FROM title_ratings
  QUALIFY row_number() OVER (PARTITION BY title_id, snapshot_at
    ORDER BY total_votes DESC NULLS LAST, weighted_average_vote DESC NULLS LAST) = 1
), changes AS (
  SELECT * FROM one WINDOW w AS (PARTITION BY title_id ORDER BY snapshot_at)
  QUALIFY row_number() OVER w = 1 OR rating IS DISTINCT FROM lag(rating) OVER w
)
SELECT title_id, snapshot_at, lead(snapshot_at) OVER (PARTITION BY title_id ORDER BY snapshot_at), rating FROM changes
"""

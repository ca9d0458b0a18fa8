"""Incremental ingestion of files landing in a folder, into a named table.

One ingestion unit is a *state folder* holding three things that belong
together:

* ``schema/`` -- the schema inferred once from the files present at the
  first run, stored as JSON text and reused by every later run;
* ``checkpoint/`` -- Structured Streaming's record of the files already
  taken, so a restart reads only files it has not seen;
* ``data/`` -- the table's Parquet files (the table is registered with this
  explicit location, so it survives a catalog that forgets it).

A run reads the folder with Spark's file source, tags each row with the file
it came from (``_metadata.file_path``), appends to the table, processes what
is present and stops (``availableNow``).  ``maxFilesPerTrigger`` bounds the
files per micro-batch.  Every micro-batch commits to the checkpoint, so a
lost executor or driver costs at most the batch in flight.  The record of files
taken is seldom rewritten, so that late batches take hardly longer than the first.

Spark silently skips batches when a new checkpoint meets an old table (or
writes nothing when an old checkpoint meets a new table), so a mismatched
pair is refused; :func:`full_refresh` replaces all three parts together by
moving to a new state folder instead of deleting anything.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkprep.sources import catalog, fs
from sparkprep.sources.files import CORRUPT, TS_FORMAT, TS_NTZ_FORMAT

SOURCE_FILE = "source_file"

#: By default every tenth batch rewrites the list of all files taken so far, and each one looks through
#: the lists of the last ten minutes.  The table's own list keeps its interval, which its readers must know.
LOG_SETTINGS = {
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "30s",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "30s",
}

#: Most tasks that look up landed files at once.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class IngestState:
    """The folders of one ingestion unit."""

    root: str

    @property
    def schema_dir(self) -> str:
        return f"{self.root}/schema"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def data(self) -> str:
        return f"{self.root}/data"


def _reader_options(fmt: str) -> dict[str, str]:
    opts = {"recursiveFileLookup": "true", "timestampFormat": TS_FORMAT, "timestampNTZFormat": TS_NTZ_FORMAT}
    if fmt in ("json", "csv"):
        opts["columnNameOfCorruptRecord"] = CORRUPT
    if fmt == "csv":
        opts.update({"header": "true", "escape": '"'})
    return opts


def stored_schema(spark: SparkSession, state: IngestState) -> StructType | None:
    """The schema kept in the state folder, if one was stored."""
    if not fs.is_complete(spark, state.schema_dir):
        return None
    text = spark.read.text(state.schema_dir).first()[0]
    return StructType.fromJson(json.loads(text))


def infer_schema(spark: SparkSession, source: str, fmt: str = "json", options: dict | None = None) -> StructType:
    """Infer the schema of the files now present in ``source``."""
    if not fs.exists(spark, source):
        raise FileNotFoundError(f"no landing folder at {source} and no stored schema")
    reader = spark.read.format(fmt).options(**_reader_options(fmt)).options(**(options or {}))
    try:
        with _settings(spark, _listing(spark)):
            return reader.load(source).schema
    except Exception as exc:
        raise ValueError(f"cannot infer a schema: no readable {fmt} files in {source} and no stored schema") from exc


def ensure_schema(
    spark: SparkSession, source: str, state: IngestState, fmt: str = "json", schema: StructType | None = None,
    options: dict | None = None,
) -> StructType:
    """The stored schema; on the first run infer (or take ``schema``) and store it."""
    found = stored_schema(spark, state)
    if found is not None:
        return found
    sch = schema if schema is not None else infer_schema(spark, source, fmt, options)
    if not sch.fields:
        raise ValueError(f"cannot infer a schema: no fields found in {source}")
    spark.createDataFrame([(sch.json(),)], "value string").coalesce(1).write.mode("error").text(state.schema_dir)
    return sch


def ordered_columns(schema: StructType) -> list[str]:
    """Data fields in schema order, the corrupt-record column last."""
    names = [f.name for f in schema.fields if f.name != CORRUPT]
    if any(f.name == CORRUPT for f in schema.fields):
        names.append(CORRUPT)
    return names


def check_pair(spark: SparkSession, table: str, state: IngestState) -> None:
    """Refuse a table and checkpoint that do not belong together."""
    loc = catalog.table_location(spark, table)
    if loc is not None and loc.rstrip("/") != fs.qualified(spark, state.data).rstrip("/"):
        raise ValueError(f"table {table} lives at {loc}, not in the state folder {state.root}")
    has_progress = fs.exists(spark, f"{state.checkpoint}/commits")
    has_output = fs.exists(spark, f"{state.data}/_spark_metadata")
    if has_progress and not has_output:
        raise ValueError(f"checkpoint {state.checkpoint} has progress but the table data is missing")
    if has_output and not has_progress:
        raise ValueError(f"table data at {state.data} exists without its checkpoint")


def file_stream(
    spark: SparkSession, source: str, schema: StructType, fmt: str = "json",
    max_files_per_trigger: int | None = None, options: dict | None = None,
) -> DataFrame:
    """Streaming rows of the landed files, each tagged with its source file."""
    reader = spark.readStream.format(fmt).schema(schema).options(**_reader_options(fmt)).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source)
    return stream.select(*ordered_columns(schema), F.col("_metadata.file_path").alias(SOURCE_FILE))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """These settings for as long as a stream or a look at its files runs; both read them from the session."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _listing(spark: SparkSession) -> dict[str, str]:
    """Look files up in no more tasks than a shuffle has partitions.

    By default each file gets a task of its own (up to 10,000), every time that a schema is
    inferred or a batch is read, and scheduling them takes longer than what they do.
    """
    return {LISTING_TASKS: str(min(int(spark.conf.get(k)) for k in (LISTING_TASKS, "spark.sql.shuffle.partitions")))}


def ingest_files(
    spark: SparkSession,
    source: str,
    table: str,
    state_root: str,
    fmt: str = "json",
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Append every not yet ingested file of ``source`` to ``table``, then stop.

    Returns the table as it stands after the run.
    """
    state = IngestState(state_root.rstrip("/"))
    check_pair(spark, table, state)
    sch = ensure_schema(spark, source, state, fmt, schema, options)
    stream = file_stream(spark, source, sch, fmt, max_files_per_trigger, options)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", state.checkpoint)
        .option("path", state.data)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with _settings(spark, LOG_SETTINGS | _listing(spark)):
        query = writer.toTable(table)
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingestion into {table} failed: {query.exception()}")
    return spark.table(table)


def new_state(parent: str) -> str:
    """A fresh state folder below ``parent``."""
    return f"{parent.rstrip('/')}/state-{uuid.uuid4().hex[:12]}"


def full_refresh(
    spark: SparkSession, source: str, table: str, state_parent: str, fmt: str = "json",
    max_files_per_trigger: int | None = None, options: dict | None = None,
) -> tuple[DataFrame, str]:
    """Rebuild ``table`` from every landed file with a freshly inferred schema.

    A new table is built in a new state folder (schema, checkpoint and data
    together) and takes the name only when complete, so a failed refresh leaves
    the old table in use.  The old folder is left as it is.  Returns the table
    and the new state folder, which later incremental runs must use.
    """
    root = new_state(state_parent)
    fresh = f"{table}_{uuid.uuid4().hex[:12]}"
    ingest_files(spark, source, fresh, root, fmt, None, max_files_per_trigger, options)
    catalog.drop_table(spark, table)
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    return spark.table(table), root


def relative_path(path: Column, root: str) -> Column:
    """``path`` (a file URI) decoded and made relative to the folder ``root``."""
    bare = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    bare = "/" + bare.lstrip("/")
    # A plus sign stands for itself in a path, unlike in a query string.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(decoded, r"\Q" + bare.rstrip("/") + r"\E/(.*)$", 1)


def landed_line_counts(spark: SparkSession, source: str) -> DataFrame:
    """Non-blank lines per landed file (what a line-based reader will load).

    Files of blank lines and files without a single byte count zero.  The latter
    give a scan no rows, so the names come from the file list that Spark's scan makes.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(source)
    filled = F.count_if(F.col("value").rlike(r"\S"))
    counts = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(filled.alias("n"))
    files = spark.createDataFrame([(f, 0) for f in lines.inputFiles()], "file string, n bigint")
    return _per_path(counts.unionAll(files), source, "n_landed")


def loaded_row_counts(table: DataFrame, source: str) -> DataFrame:
    """Rows per source file recorded in an ingested table."""
    counts = table.groupBy(F.col(SOURCE_FILE).alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return _per_path(counts, source, "n_loaded")


def _per_path(counts: DataFrame, source: str, name: str) -> DataFrame:
    """Counts ``n`` per file URI, summed by relative path.

    Counting by URI first means that each path is decoded once per file instead of once per line.
    """
    return counts.groupBy(relative_path(F.col("file"), source).alias("file_path")).agg(F.sum("n").alias(name))


def reconcile(spark: SparkSession, source: str, table: DataFrame) -> DataFrame:
    """Per file: lines landed against rows loaded, with a status.

    Both sides are aggregated to one row per file before the full outer
    join, so the join is as small as the file list.
    """
    landed = landed_line_counts(spark, source)
    loaded = loaded_row_counts(table, source)
    both = landed.join(loaded, "file_path", "full")
    n_landed = F.coalesce("n_landed", F.lit(0)).cast("bigint")
    n_loaded = F.coalesce("n_loaded", F.lit(0)).cast("bigint")
    status = F.when(n_landed == n_loaded, "ok").when((n_loaded == 0) & (n_landed != 0), "not_loaded").otherwise("mismatch")
    return both.select("file_path", n_landed.alias("n_landed"), n_loaded.alias("n_loaded"), status.alias("status"))

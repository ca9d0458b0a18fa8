"""Stage raw datasets into Parquet once, and load the stations file.

``load_once`` walks a manifest of ``(name, uri, format, schema_ddl)``.  Each
target is a folder of immutable versions (see ``sources.versioned``); a
target counts as complete when one version carries the writer's
``_SUCCESS`` marker.  Complete targets are skipped, so a rerun costs only
the existence checks; absent or half-written targets get a new version,
and a half-written attempt is left aside, never read and never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import prepare
from sparkprep.sources import versioned
from sparkprep.sources.files import read_csv, read_json, write_then_read

STATION_SCHEMA = (
    "station_id int, name string, lat double, long double, dockcount int, landmark string, installation string"
)


def read_source(spark: SparkSession, uri: str, fmt: str, schema_ddl: str) -> DataFrame:
    """Read one source with its declared schema."""
    fmt = fmt.lower()
    if fmt == "csv":
        return read_csv(spark, uri, schema_ddl, mode="PERMISSIVE", header=True)
    if fmt == "json":
        return read_json(spark, uri, schema_ddl)
    if fmt == "parquet":
        return spark.read.schema(schema_ddl).parquet(uri)
    raise ValueError(f"unsupported format {fmt}")


def load_once(spark: SparkSession, manifest: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Stage each manifest dataset once; report ``name, status, n_rows``.

    The manifest is a small control table (one row per dataset), so its rows
    are read on the driver; the data itself moves only between executors and
    storage.
    """
    prepare(spark)
    report = []
    for m in manifest.select("name", "uri", "format", "schema_ddl").orderBy("name").collect():
        target = f"{target_root.rstrip('/')}/{m['name']}"
        if versioned.current_path(spark, target) is not None:
            status = "skipped"
        else:
            src = read_source(spark, f"{source_root.rstrip('/')}/{m['uri']}", m["format"], m["schema_ddl"])
            versioned.commit(src, target)
            status = "loaded"
        n_rows = spark.read.parquet(versioned.current_path(spark, target)).count()
        report.append((m["name"], status, n_rows))
    return spark.createDataFrame(report, "name string, status string, n_rows bigint")


def load_stations(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Stations CSV read with its declared schema, installation date parsed, written as Parquet."""
    prepare(spark)
    st = read_csv(spark, csv_path, STATION_SCHEMA, mode="PERMISSIVE", header=True)
    out = st.withColumn("installed", F.try_to_date(F.col("installation"), "M/d/yyyy"))
    return write_then_read(out, target, "parquet")

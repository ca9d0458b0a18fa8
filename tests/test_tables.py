"""Sinks, load-once staging, versioned upserts and catalog tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkprep.plans.datasets import load_once
from sparkprep.sources import versioned
from sparkprep.sources.files import write_dataset, write_then_read

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [
        (1, dt.date(2024, 2, 29), " col_1\t", 3, dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
        (1, dt.date(2024, 2, 29), " col_1\t", 3, dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
        (2, None, None, None, dt.datetime(1969, 12, 31, 23, 59, 59, 999999)),
        (3, dt.date(1, 1, 1), "COL_2 ", 9, dt.datetime(9999, 12, 31, 23, 59, 59, 123456)),
    ]
    return spark.createDataFrame(rows, "client_id bigint, calendar_date date, attribute string, val int, recorded_at timestamp_ntz")


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet"])
def test_round_trip_loses_nothing(spark, tmp_path, odd_rows, fmt):
    back = write_then_read(odd_rows, str(tmp_path / fmt), fmt, odd_rows.schema)
    assert back.schema == odd_rows.schema
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, odd_rows.collect()))


def test_sink_refuses_existing_path(spark, tmp_path, odd_rows):
    write_dataset(odd_rows, str(tmp_path / "t"))
    with pytest.raises(SPARK_ERRORS):
        write_dataset(odd_rows, str(tmp_path / "t"))
    write_dataset(odd_rows, str(tmp_path / "t"), mode="overwrite")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 4


def test_partitioned_sink(spark, tmp_path, odd_rows):
    write_dataset(odd_rows, str(tmp_path / "p"), partition_by=["client_id"])
    assert {"client_id=1", "client_id=2", "client_id=3"} <= set(os.listdir(tmp_path / "p"))
    assert spark.read.parquet(str(tmp_path / "p")).where("client_id = 1").count() == 2


def test_load_once_absent_complete_half_written(spark, tmp_path):
    src = tmp_path / "src"
    for name in ("a", "b", "c"):
        write_dataset(spark.range(5 if name != "c" else 3).selectExpr("CAST(id AS STRING) AS id"), str(src / name), "csv")
    manifest = spark.createDataFrame(
        [(n, n, "csv", "id string") for n in ("a", "b", "c")], "name string, uri string, format string, schema_ddl string"
    )
    targets = str(tmp_path / "targets")
    versioned.commit(spark.range(2).selectExpr("CAST(id AS STRING) AS id"), f"{targets}/a")
    half = tmp_path / "targets" / "b" / "version=000001"
    os.makedirs(half)
    (half / "part-00000.parquet").write_bytes(b"not finished")
    first = {r.name: (r.status, r.n_rows) for r in load_once(spark, manifest, str(src), targets).collect()}
    assert first == {"a": ("skipped", 2), "b": ("loaded", 5), "c": ("loaded", 3)}
    assert (half / "part-00000.parquet").exists()
    again = {r.name: (r.status, r.n_rows) for r in load_once(spark, manifest, str(src), targets).collect()}
    assert again == {"a": ("skipped", 2), "b": ("skipped", 5), "c": ("skipped", 3)}


def test_merge_latest_is_idempotent_and_keeps_latest(spark, tmp_path):
    root = str(tmp_path / "cur")
    schema = "k string, at int, v string"
    b1 = spark.createDataFrame([("x", 1, "old"), ("y", 1, "y1"), ("y", 1, "y1")], schema)
    b2 = spark.createDataFrame([("x", 2, "new"), ("z", 1, "z1"), ("y", 0, "stale")], schema)
    order = [F.col("at")]
    versioned.merge_latest(spark, root, b1, ["k"], order)
    versioned.merge_latest(spark, root, b2, ["k"], order)
    once = sorted(map(tuple, versioned.read_current(spark, root, schema).collect()))
    assert once == [("x", 2, "new"), ("y", 1, "y1"), ("z", 1, "z1")]
    versioned.merge_latest(spark, root, b2, ["k"], order)
    assert sorted(map(tuple, versioned.read_current(spark, root, schema).collect())) == once
    assert versioned.versions(spark, root) == [1, 2, 3]

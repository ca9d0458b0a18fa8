"""Timestamp parsing, formatting, epoch units and zone shifts on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkprep.functions import temporal as T
from sparkprep.session import prepare


@pytest.fixture(scope="module")
def samples(spark):
    prepare(spark)
    rows = [("2019-07-04T23:30:00", 1_000_000_000_999, "Feb, 2020"), ("2020-12-31T08:05:09", -2_999, "Nov, 1999")]
    return spark.createDataFrame(rows, ["iso", "millis", "label"])


def test_inline_rows_infer_types(samples):
    assert [(f.name, f.dataType.simpleString()) for f in samples.schema] == [
        ("iso", "string"), ("millis", "bigint"), ("label", "string"),
    ]


def test_epoch_seconds_and_wall_clock(samples):
    out = samples.select(
        T.to_epoch_seconds("iso").alias("s"),
        T.to_unix_seconds("iso").alias("s2"),
        T.millis_to_text("millis").alias("m"),
        T.format_timestamp(T.utc_to_wall_clock(T.parse_timestamp("iso"))).alias("waw"),
        T.reformat("iso").alias("plain"),
        T.leading_date("iso").alias("d"),
        T.parse_month_label("label").alias("month"),
        *[c.alias(n) for n, c in T.calendar_parts_text(T.parse_timestamp("iso")).items()],
    ).collect()
    moments = [dt.datetime(2019, 7, 4, 23, 30), dt.datetime(2020, 12, 31, 8, 5, 9)]
    seconds = [int(m.replace(tzinfo=dt.timezone.utc).timestamp()) for m in moments]
    assert [r.s for r in out] == [r.s2 for r in out] == seconds
    assert [r.m for r in out] == ["2001-09-09 01:46:40", "1969-12-31 23:59:58"]  # the fraction is dropped toward zero
    assert [r.waw for r in out] == ["2019-07-05 01:30:00", "2020-12-31 09:05:09"]
    assert [r.plain for r in out] == [str(m) for m in moments]
    assert [r.d for r in out] == [m.date() for m in moments]
    assert [r.month for r in out] == [dt.date(2020, 2, 1), dt.date(1999, 11, 1)]
    assert [(r.year_text, r.month_text, r.day_of_year_text) for r in out] == [("2019", "07", "185"), ("2020", "12", "366")]


def test_lenient_parse_gives_null(spark):
    prepare(spark)
    bad = ["x", "", "n/a", "2024-02-30T00:00:00", "2024-02-03T00:00:00.5", " 2024-02-03T00:00:00", None]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    out = df.select(T.parse_timestamp("t").alias("ts"), T.to_epoch_seconds("t").alias("s"),
                    T.to_unix_seconds("t").alias("s2"), T.reformat("t").alias("p")).collect()
    assert all(r.ts is None and r.s is None and r.s2 is None and r.p is None for r in out)


def test_strict_parse_raises(spark):
    prepare(spark)
    df = spark.createDataFrame([("x",)], "t string")
    with pytest.raises(PySparkException):
        df.select(T.parse_timestamp("t", strict=True)).collect()


def test_day_of_year_unpadded_and_leap(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 3),), (dt.date(2024, 12, 31),)], "d date")
    assert [r[0] for r in df.select(F.date_format("d", "D")).collect()] == ["34", "366"]


def test_negative_millis(spark):
    prepare(spark)
    df = spark.createDataFrame([(-1500,)], "m bigint")
    r = df.select(T.millis_to_text("m").alias("t"), T.epoch_millis_to_timestamp("m").alias("ts")).first()
    assert r.t == "1969-12-31 23:59:59"
    assert r.ts == dt.datetime(1969, 12, 31, 23, 59, 58, 500000)


def test_daylight_saving_changes(spark):
    prepare(spark)
    rows = [(dt.datetime(2024, 3, 31, 0, 59, 59),), (dt.datetime(2024, 3, 31, 1, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(T.utc_to_wall_clock("ts")).collect()]
    assert got == [dt.datetime(2024, 3, 31, 1, 59, 59), dt.datetime(2024, 3, 31, 3, 0, 0)]
    local = spark.createDataFrame(
        [(dt.datetime(2024, 3, 31, 2, 30), "Europe/Warsaw"), (dt.datetime(2024, 10, 27, 2, 30), "Europe/Warsaw"),
         (dt.datetime(2024, 7, 1, 12, 0), "America/New_York"), (dt.datetime(2024, 7, 1, 12, 0), None)],
        "ts timestamp_ntz, zone string",
    )
    got = [r[0] for r in local.select(T.wall_clock_to_utc("ts", F.col("zone"))).collect()]
    assert got == [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 10, 27, 0, 30), dt.datetime(2024, 7, 1, 16, 0), None]


def test_month_labels(spark):
    df = spark.createDataFrame([("Feb, 2024",), ("feb, 2024",), ("Feb 2024",), ("February, 2024",), ("??",), (None,)], "m string")
    got = [r[0] for r in df.select(T.parse_month_label("m")).collect()]
    assert got[0] == dt.date(2024, 2, 1)
    assert got[2:] == [None, None, None, None]


def test_leading_date_shapes(spark):
    vals = ["2024-02-03", "2024-02-03 10:00:00", " 2024-02-03T10:00:00 ", "2024-02-30", "20240203", "x"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(T.leading_date("t")).collect()]
    assert got == [dt.date(2024, 2, 3)] * 3 + [None, None, None]


def test_whole_years_between(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2024, 2, 28)), (dt.date(2000, 2, 29), dt.date(2024, 2, 29)), (dt.date(1990, 5, 1), None)],
        "a date, b date",
    )
    assert [r[0] for r in df.select(T.whole_years_between("a", "b")).collect()] == [23, 24, None]


@settings(max_examples=25, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31)).map(lambda d: d.replace(microsecond=0)))
def test_format_then_parse_is_identity(spark, moment):
    prepare(spark)
    df = spark.createDataFrame([(moment,)], "ts timestamp_ntz")
    back = df.select(T.parse_timestamp(T.format_timestamp("ts", T.ISO), T.ISO)).first()[0]
    assert back == moment

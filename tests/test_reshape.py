"""Pivots, key joins, duplicate removal and keep-first on small rows."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plan_text import physical_plan
from sparkprep.operators.reshape import deduplicate, earliest_value, first_by_order, join_on_keys, pivot_wide


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame([(0, 1), (1, 1), (2, 1), (None, 1)], "id int, v int")
    right = spark.createDataFrame([(0, 5), (0, 6), (0, 6), (None, 7)], "id int, v int")
    return left, right


def test_inner_join_repeated_keys(sides):
    left, right = sides
    out = join_on_keys(left, right, ["id"], "inner")
    assert out.columns == ["id", "v", "v_r"]
    rows = [tuple(r) for r in out.collect()]
    assert Counter(rows) == Counter([(0, 1, 5), (0, 1, 6), (0, 1, 6)])
    assert deduplicate(out).count() == 2


def test_left_join_keeps_unmatched_and_null_keys(sides):
    left, right = sides
    out = join_on_keys(left, right, ["id"], "left")
    rows = Counter(tuple(r) for r in out.collect())
    assert rows == Counter([(0, 1, 5), (0, 1, 6), (0, 1, 6), (1, 1, None), (2, 1, None), (None, 1, None)])
    assert deduplicate(out).count() == 5


def test_join_rejects_other_kinds(sides):
    with pytest.raises(ValueError):
        join_on_keys(*sides, ["id"], "full")


def test_joined_frame_can_be_written(spark, sides, tmp_path):
    out = join_on_keys(*sides, ["id"], "left")
    out.write.parquet(str(tmp_path / "j"))
    assert spark.read.parquet(str(tmp_path / "j")).count() == 6


def test_deduplicate_idempotent_and_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (2, "b")], "k int, s string")
    once = deduplicate(df)
    assert once.count() == 3
    assert Counter(map(tuple, deduplicate(once).collect())) == Counter(map(tuple, once.collect()))
    assert deduplicate(df, ["k"]).count() == 2


@pytest.fixture(scope="module")
def long_rows(spark):
    rows = [
        (1, "k1", 1, 10), (1, "k2", 2, 20), (1, "k2", 1, 21),  # a cell with two rows
        (1, "k10", 3, None), (1, "k10", 4, 40),                # first value is null
        (2, "k1", 1, None),                                    # k2 and k10 empty for g=2
        (3, "zz", 1, 5),                                       # a label that is not asked for
    ]
    return spark.createDataFrame(rows, "g int, k string, seq int, v int")


def test_pivot_first_by_order(long_rows):
    out = pivot_wide(long_rows, ["g"], "k", ["k1", "k10", "k2"], value="v", agg="first", order=[("seq", "asc_nulls_last")])
    assert out.columns == ["g", "k1", "k10", "k2"]
    got = {r.g: (r.k1, r.k10, r.k2) for r in out.collect()}
    assert got == {1: (10, None, 21), 2: (None, None, None), 3: (None, None, None)}


def test_pivot_counts_and_fill(long_rows):
    out = pivot_wide(long_rows, ["g"], "k", ["k1", "k2", "k10"], agg="count")
    assert {r.g: tuple(r)[1:] for r in out.collect()} == {1: (1, 2, 2), 2: (1, 0, 0), 3: (0, 0, 0)}
    vals = pivot_wide(long_rows, ["g"], "k", ["k1", "k10"], value="v", agg="count_values")
    assert {r.g: tuple(r)[1:] for r in vals.collect()} == {1: (1, 1), 2: (0, 0), 3: (0, 0)}
    summed = pivot_wide(long_rows, ["g"], "k", ["k2"], value="v", agg="sum", fill=0)
    assert {r.g: r.k2 for r in summed.collect()} == {1: 41, 2: 0, 3: 0}


def test_pivot_runs_no_job_and_one_shuffle(spark, long_rows):
    before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    out = pivot_wide(long_rows, ["g"], "k", ["k1", "k2"], agg="count")
    after = spark.sparkContext.statusTracker().getJobIdsForGroup()
    assert before == after
    plan = physical_plan(out)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_by_order_ignores_partitioning(spark):
    rows = [(k % 5, i % 7, i) for i, k in enumerate(range(200))]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    a = first_by_order(df.repartition(1), ["k"], [("o", "asc_nulls_last")], ["v"])
    b = first_by_order(df.repartition(13, "v"), ["k"], [("o", "asc_nulls_last")], ["v"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    expected = {}
    for k, o, v in rows:
        if k not in expected or (o, v) < expected[k]:
            expected[k] = (o, v)
    assert {r.k: r.v for r in a.collect()} == {k: ov[1] for k, ov in expected.items()}


def test_first_by_order_nulls_last(spark):
    df = spark.createDataFrame([(1, None, 9), (1, 5, 3), (2, None, 4)], "k int, o int, v int")
    out = first_by_order(df, ["k"], [("o", "asc_nulls_last")], ["v", "o"])
    assert {r.k: (r.v, r.o) for r in out.collect()} == {1: (3, 5), 2: (4, None)}


def test_earliest_value_ties_and_null_times(spark):
    rows = [
        ("a", 2, 7), ("a", 1, None), ("a", 1, 5), ("a", 1, 3),  # tie at time 1: smallest value wins
        ("b", 1, None),                                          # the earliest value is null
        ("c", None, 4), ("c", None, 2), ("c", 9, None),          # null times come last
        ("d", None, 6), ("d", None, 1),                          # only null times
    ]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = earliest_value(df, ["k"], "t", "v")
    got = {r.k: (r.first_val, r.first_at) for r in out.collect()}
    assert got == {"a": (3, 1), "b": (None, 1), "c": (None, 9), "d": (1, None)}
    plan = physical_plan(out)
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_earliest_value_equals_first_by_order(spark):
    rows = [(k % 7, (i * 31) % 11, (i * 17) % 5 if i % 9 else None) for i, k in enumerate(range(300))]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    a = earliest_value(df, ["k"], "t", "v")
    b = first_by_order(df, ["k"], [("t", "asc_nulls_last"), ("v", "asc_nulls_last")], ["v", "t"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.mark.parametrize(
    "time_type, times",
    [
        ("bigint", [-(2**63), 2**63 - 1, 0, -1, None]),
        ("date", ["1900-01-01", "2024-03-10", "9999-12-31", None]),
        ("timestamp", ["1969-12-31 23:59:59.999999", "2024-03-10 02:30:00", "2024-03-10 02:30:00.000001", None]),
        ("timestamp_ntz", ["0001-01-01 00:00:00", "2024-03-10 02:30:00", "2024-03-10 02:30:00.000001", None]),
    ],
)
def test_earliest_value_packed_types_match_general_form(spark, time_type, times):
    values = [-(2**31), 2**31 - 1, 0, None, -5]
    rows = [(k, t, v) for k in range(3) for t in times[k:] for v in values[k:]]
    rows += [(9, None, None), (9, times[0], None)]
    raw = spark.createDataFrame(rows, "k int, t string, v int")
    df = raw.select("k", F.col("t").cast(time_type).alias("t"), "v")
    a = earliest_value(df, ["k"], "t", "v")
    b = first_by_order(df, ["k"], [("t", "asc_nulls_last"), ("v", "asc_nulls_last")], ["v", "t"])
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert "SortAggregate" not in physical_plan(a)


def test_earliest_value_keeps_value_type(spark):
    df = spark.createDataFrame([(1, 3, "2024-01-02"), (1, 2, "2024-01-05")], "k int, t int, d string")
    df = df.withColumn("d", F.col("d").cast("date")).withColumn("s", F.col("t").cast("smallint"))
    out = earliest_value(df, ["k"], "t", "d")
    assert dict(out.dtypes)["first_val"] == "date"
    assert [tuple(r) for r in out.collect()][0][1:] == (datetime.date(2024, 1, 5), 2)
    out = earliest_value(df, ["k"], "t", "s")
    assert dict(out.dtypes)["first_val"] == "smallint"
